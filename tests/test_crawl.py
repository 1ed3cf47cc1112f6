"""Tests for parsing, indexing and merging crawl files. All files, valid or corrupt, are synthetic."""

import json

import pytest

from docketry import Inputs, Table, Warehouse
from docketry.functions.json_text import is_json_object, top_level_types
from docketry.operators import crawl
from docketry.operators.case_index import build_index_rows
from docketry.operators.extra_fields import CrawlFields, with_extra_columns
from docketry.operators.rows import estimate_source_bytes
from docketry.plans import global_index
from docketry.reports.quality import file_problems
from docketry.sources.case_tree import read_case_tree
from docketry.sources.schemas import CASE_INDEX_SCHEMA
from tests import awkward_data
from tests.builders import (
    make_case_file,
    make_courts_df,
    make_delivery,
    document,
    make_input_df,
    make_index_df,
    values,
    write_tree,
)

VALID_JSON = [
    "{}",
    ' \n{"a": [1, {"b": null}]}\r\n',
    '{"a": 1, "a": 2}',
    '{"end of text": 1}',
]
# These inputs are synthetic and intentionally malformed.
MALFORMED_JSON = [
    *(
        "",
        " ",
        "null",
        "5",
        '"x"',
        '""',
        "[]",
        "[{}]",
        "<html></html>",
        "\ufeff{}",
        '{"a": 1',
    ),
    *(
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        '{},{"end of text":1}]',
        "{'a': 1}",
        "{a: 1}",
        '{"a": 1,}',
    ),
    *(
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": ["\\x"]}',
        '{"a": "x\n,"b": 1}',
        '{"a": [1,]}',
        "{} // x",
    ),
]


def test_is_json_object_accepts_only_a_single_complete_object(spark):
    texts_df = spark.createDataFrame(
        [(text,) for text in [*VALID_JSON, *MALFORMED_JSON, None]], "text string"
    )
    actual = dict(values(texts_df.select("text", is_json_object("text"))))
    assert actual == dict.fromkeys(VALID_JSON, True) | dict.fromkeys(
        [*MALFORMED_JSON, None], False
    )


def test_top_level_types_treats_quoted_values_as_strings(spark):
    fields = {
        "n": True,
        "s": "12",
        "t": "true",
        "e": "",
        'q"': "[1]",
        "a": [],
        "o": {},
        "f": -1.5,
    }
    text = json.dumps(fields)[:-1] + ', "twice": 1, "twice": null}'
    texts_df = spark.createDataFrame([(text,)], "text string")
    (types,) = texts_df.select(top_level_types("text")).first()
    assert types == dict.fromkeys(["s", "t", "e", 'q"'], "string") | {
        "n": "boolean",
        "a": "array",
        "o": "object",
        "f": "number",
        "twice": "null",
    }


def test_closed_flag_matching_depends_on_json_type(spark):
    flags = {
        "list": ["CLOSED"],
        "other": ["CLOSED_APPEAL"],
        "text": "CLOSED_APPEAL",
        "null": None,
    }
    flags["text like a list"] = '["CLOSED_APPEAL"]'
    files = [
        make_case_file(ucid, case_flags=flags[ucid], terminating_date=None)
        for ucid in flags
    ]
    index_df = crawl.index_files(make_input_df(spark, "case_files", files))
    assert values(index_df.filter("is_closed"), "ucid") == [
        "list",
        "text",
        "text like a list",
    ]


def test_type_mismatch_does_not_reject_file(spark):
    files = [make_case_file("A", docket="sealed", parties={"name": 1}, related_cases=7)]
    index_df = crawl.filter_accepted(
        crawl.index_files(make_input_df(spark, "case_files", files))
    )
    assert values(index_df, "ucid", "num_entries", "nature_suit_code") == [
        ("A", 0, 440)
    ]


def test_index_case_tree_quarantines_malformed_files(spark, tmp_path):
    root = write_tree(
        tmp_path / "crawl é",
        [
            make_case_file("plain"),
            make_case_file("hidden", file_path="_x/json/.y/1:16 100%.json"),
            make_case_file("too deep", file_path="nord/json/2016/old/1.json"),
            make_case_file("draft", file_path="nord/json/2016/1.json.tmp"),
            make_case_file("upper", file_path="sud/JSON/2016/1.json"),
            make_delivery("notes.txt", "a file beside the courts"),
            make_delivery("nord/json/2016/empty.json", ""),
        ],
    )
    (tmp_path / "crawl é/nord/json/2016/latin.json").write_bytes(b'{"ucid": "\xe9"}')
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    index_table = warehouse.global_index
    rejects_table = warehouse.table("rejects")
    global_index.index_case_tree(
        root, make_courts_df(spark), index_table, rejects_table
    )
    expected = [
        ("hidden", "_x/json/.y/1:16 100%.json"),
        ("plain", "nord/json/2016/plain.json"),
    ]
    assert values(index_table.read(), "ucid", "file_path") == expected
    assert values(rejects_table.read(), "file_path") == [
        "nord/json/2016/empty.json",
        "nord/json/2016/latin.json",
    ]

    with pytest.raises(
        global_index.MalformedCaseFileError, match=r"(empty|latin)\.json"
    ):
        global_index.index_case_tree(
            root, make_courts_df(spark), index_table, rejects_table, strict=True
        )
    assert values(index_table.read(), "ucid", "file_path") == expected


def test_each_case_file_is_read_once_regardless_of_name(spark, tmp_path):
    names = [
        "plain",
        "a;;b",
        "1:16-cv-1",
        "_hidden",
        ".hidden",
        "a b",
        "100%",
        "é",
        "[1]",
    ]
    expected_files = {f"nord/json/2016/{name}.json": name for name in names}
    expected_files |= {
        "nord/json/2016/empty.json": "",
        "nord/json/y=1/a.json": "in an odd folder",
    }
    ignored_files = {
        "nord/json/2016/a=b/c.json": "deep",
        "nord/json/2016/sud/json/2016/a.json": "deep",
    }
    root = write_tree(
        tmp_path / "é [1] %",
        [make_delivery(*file) for file in (expected_files | ignored_files).items()],
    )
    assert sorted(read_case_tree(spark, root).collect()) == sorted(
        expected_files.items()
    )


def test_case_tree_size_is_always_estimated_as_large(spark, tmp_path):
    assert (
        estimate_source_bytes(
            read_case_tree(spark, write_tree(tmp_path, [make_case_file("A")]))
        )
        > 1 << 60
    )


def test_index_from_parquet_archive_matches_index_from_files(spark, tmp_path):
    files = awkward_data.tables()["case_files"]
    root = write_tree(tmp_path / "tree", files)
    rejects_table = Table(spark, tmp_path / "rejects")
    global_index.convert_case_tree_to_parquet(
        root, f"{tmp_path}/case_documents.parquet", rejects_table
    )
    documents_df = Inputs(spark, tmp_path).whole_documents()
    assert "jurisdiction" in documents_df.columns

    expected_df = crawl.filter_accepted(
        crawl.index_and_deduplicate_files(make_input_df(spark, "case_files", files))
    )
    columns = [name for name in CASE_INDEX_SCHEMA.names if name in expected_df.columns]
    assert values(build_index_rows(documents_df), *columns) == values(
        expected_df, *columns
    )


def index_case_files(spark, *files, fields=CrawlFields(), stored=None):
    index_df = crawl.index_files(
        make_input_df(spark, "case_files", files), fields.dropped
    )
    return with_extra_columns(crawl.filter_accepted(index_df), fields, stored)


def test_unknown_fields_become_typed_columns_with_original_names(spark):
    field_cases = {
        "Judge": ("Roe", None, "string"),
        "mdl-code": (7, -(2**63), "bigint"),
        "a.b": (2**63, 1, "double"),
        "whole": (1.0, 2, "double"),
        "quoted": ("12", "true", "string"),
        "sealed": (True, None, "boolean"),
        "is_multi": (False, True, "boolean"),
    }
    files = [
        make_case_file(n, **{key: case[n] for key, case in field_cases.items()})
        for n in (0, 1)
    ]
    index_df = index_case_files(
        spark, *files, fields=CrawlFields(dropped=["download_url"])
    )
    first, second = index_df.orderBy("ucid").collect()
    assert {
        key: (first[key], second[key], dict(index_df.dtypes)[key])
        for key in field_cases
    } == field_cases
    assert "download_url" not in index_df.columns


def test_declared_types_are_enforced_and_conflicting_names_are_prefixed(spark):
    fields = CrawlFields(
        types={"demand": "bigint", "tags": "array<int>", "absent": "date"}
    )
    conflicting_fields = {
        "is_closed": "no",
        "UCID": [1],
        "judge": "a",
        "Judge": "b",
        "": 1,
    }
    files = [
        make_case_file("A", demand=5, tags=[1], **conflicting_fields),
        make_case_file("B", demand="25", tags="x"),
    ]
    index_df = index_case_files(spark, *files, fields=fields)
    assert values(index_df, "demand", "tags", "absent") == [
        (5, [1], None),
        (None, None, None),
    ]
    columns = [
        "is_closed",
        "extra_is_closed",
        "extra_UCID",
        "Judge",
        "extra_judge",
        "extra_",
    ]
    assert values(index_df.filter("ucid = 'A'"), *columns) == [
        (True, "no", "[1]", "b", "a", 1)
    ]
    with pytest.raises(TypeError, match="demand is stored as bigint"):
        index_case_files(spark, files[1], stored=index_df.schema)


def test_field_to_column_mapping_is_stable_when_frequency_changes(spark, tmp_path):
    table = Table(spark, tmp_path)
    keys = [*(f"field {n}" for n in range(248)), "judge", "Judge"]
    batches = [
        {"A": keys[:249], "B": keys[:9]},
        {"C": keys, "D": keys[200:], "E": keys[200:]},
    ]
    for batch in batches:
        files = [
            make_case_file(ucid, **{key: key for key in case_keys})
            for ucid, case_keys in batch.items()
        ]
        table.append(index_case_files(spark, *files, stored=table.schema))
    assert values(table.read(), "ucid", *keys[:-1], "extra_Judge") == [
        (ucid, *(key if key in case_keys else None for key in keys))
        for batch in batches
        for ucid, case_keys in batch.items()
    ]


def test_validation_requires_caller_specified_crawler_fields(spark):
    files_df = make_input_df(spark, "case_files", [make_case_file("A", case_no=1)])
    problems_df = file_problems(files_df, ["case_no", "clerk's id"])
    assert values(problems_df, "problem") == ["missing:clerk's id"]


def test_merge_crawl_is_idempotent_and_upserts_only_newer_downloads(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    current_table = warehouse.current_index
    rejects_table = warehouse.table("rejects")
    archive_df = make_index_df(spark, *map(document, ["older", "tied", "untouched"]))
    global_index.write_current_index(archive_df, current_table)

    def merge(crawl_name, *files):
        crawl_df = make_input_df(spark, "case_files", files)
        merged_df = global_index.merge_crawl(
            crawl_df, crawl_name, make_courts_df(spark), current_table, rejects_table
        )
        return values(merged_df, "ucid", "merge_action", "nature_suit_code")

    january_files = [
        make_case_file("older", download_timestamp="2019-01-01", nature_suit="1"),
        make_case_file("tied", download_timestamp="2020-01-01", nature_suit=None),
        make_case_file("new", nature_suit="2"),
        make_case_file(None),
        make_delivery("nord/json/2016/cut.json", "{"),
    ]
    expected = [
        ("new", "inserted", 2),
        ("older", "kept", 440),
        ("tied", "updated", None),
    ]
    assert merge("january", *january_files) == [*expected, ("untouched", "kept", 440)]
    assert merge("january", *january_files)[:3] == expected
    assert values(rejects_table.read(), "reason") == ["malformed", "no_ucid"]
    assert merge("february", make_case_file("older", nature_suit="3"))[:3] == [
        ("new", "kept", 2),
        ("older", "updated", 3),
        ("tied", "kept", None),
    ]
