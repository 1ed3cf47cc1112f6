"""Small input rows for tests. All names and cases are made up."""

import datetime
import json
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from docketry.operators.case_index import build_index_rows
from docketry.operators.courts import build_court_dimension
from docketry.sources.schemas import INPUT_SCHEMAS, biography_column

COURTS = [
    {
        "abbreviation": "nord",
        "name": "North Court",
        "circuit": "First",
        "cardinal": "Northern",
    },
    {
        "abbreviation": "sud",
        "name": "South Court",
        "circuit": "First",
        "cardinal": "Southern",
    },
    {"abbreviation": "old", "name": "Old Court", "circuit": None, "cardinal": None},
]
CASELOAD = [
    '"Pending cases, from sheets ""A"" and ""B""",,,,',
    "criminal,sheet A,,,",
    "civil,sheet B,,,",
    ",,,,",
    "abbreviation,civil,criminal,total,",
    "nord,150,30,180,",
    " sud\t,#N/A,7,#N/A,",
]


def parse_iso_date(text):
    return datetime.date.fromisoformat(text)


def make_party(name, party_type="plaintiff", *counsel):
    return {
        "name": name,
        "party_type": party_type,
        "counsel": [{"name": c} for c in counsel],
    }


def make_docket_entries(*dates):
    return [{"date_filed": date, "docket_text": "Entry."} for date in dates]


def document(ucid, **fields):
    """A closed civil case that both presets select, unless `fields` say otherwise."""
    return {
        "file_path": f"nord/json/2016/{ucid}.json",
        "ucid": ucid,
        "court": "nord",
        "case_type": "cv",
        "filing_date": "01/04/2016",
        "terminating_date": "2016-06-01",
        "download_timestamp": "2020-01-01 00:00:00",
        "nature_suit": "440 Civil Rights",
        "case_flags": [],
        "docket": make_docket_entries("2016-01-04", "2016-06-01"),
        "parties": [],
        "is_multi": False,
        "case_system_id": "1",
        "download_url": "https://court.example/1",
        "n_docket_reports": 1,
    } | fields


def make_case_file(ucid, received="2022-01-05", **fields):
    body = document(ucid, **{"download_timestamp": "2022-01-05 00:00:00"} | fields)
    return make_delivery(body.pop("file_path"), json.dumps(body), received)


def make_delivery(path, text, received="2022-01-05"):
    received_at = datetime.datetime.fromisoformat(received)
    return {"file_path": path, "file_text": text, "received_at": received_at}


def make_mention(seq, ucid, sjid, label="District Judge", assigned=False, index=None):
    return {
        "mention_seq": seq,
        "ucid": ucid,
        "sjid": sjid,
        "judge_label": label,
        "_entity_extraction_method": "assigned_judge" if assigned else "text_model",
        "docket_source": "header_metadata" if assigned else "line_entry",
        "docket_index": index,
    }


def make_biography(nid, *slots):
    """Each slot is a district court's commission date, a (court type, date) pair, or None."""
    row = {
        "nid": nid,
        "first_name": f"First{nid}",
        "last_name": f"Last{nid}",
        "gender": "Female",
    }
    for number, slot in enumerate(slots, start=1):
        if slot:
            court_type, date = (
                ("U.S. District Court", slot) if isinstance(slot, str) else slot
            )
            row |= {
                f"court_type_{number}": court_type,
                f"court_name_{number}": f"Court {number}",
                f"party_of_appointing_president_{number}": f"Party {number % 2}",
                f"commission_date_{number}": date,
            }
    return row


def caseload_lines(lines):
    return [{"line_no": 10 * n, "line_text": text} for n, text in enumerate(lines)][
        ::-1
    ]


def make_arrow_table(name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[name]))


def make_input_df(spark, name, rows):
    """The rows as `Inputs` would give that table."""
    table = spark.createDataFrame(make_arrow_table(name, rows), INPUT_SCHEMAS[name])
    return (
        table.toDF(*map(biography_column, table.columns))
        if name == "judge_bios"
        else table
    )


def make_courts_df(spark, lines=CASELOAD):
    caseload = make_input_df(spark, "caseload_lines", caseload_lines(lines))
    return build_court_dimension(make_input_df(spark, "courts", COURTS), caseload)


def make_index_df(spark, *documents):
    return build_index_rows(make_input_df(spark, "case_documents", documents))


def write_tree(root, files):
    for file in files:
        path = root / file["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(file["file_text"], encoding="utf-8")
    return str(root)


def append_parquet_file(folder, name, rows):
    """Add one Parquet file to an input table."""
    table = Path(folder) / f"{name}.parquet"
    table.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows), table / f"{len(list(table.iterdir()))}.parquet"
    )


def write_inputs(folder, **tables):
    """An input folder. Tables not given are empty, except those of courts; None leaves one out."""
    tables = {"courts": COURTS, "caseload_lines": caseload_lines(CASELOAD)} | tables
    for name in INPUT_SCHEMAS:
        if (rows := tables.get(name, [])) is not None:
            append_parquet_file(folder, name, rows)
    return str(folder)


def values(rows, *columns):
    """The columns of a DataFrame as sorted tuples, or as plain values if there is only one."""
    selected = (rows.select(*columns) if columns else rows).collect()
    ordered = sorted(
        selected, key=lambda row: [(value is None, value) for value in row]
    )
    return [row[0] if len(row) == 1 else tuple(row) for row in ordered]


@contextmanager
def settings(spark, changed):
    before = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


@contextmanager
def large_input_plans(spark):
    """Make small inputs take the paths of large ones: no broadcasts, and hot keys split."""
    with (
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        mock.patch.multiple("docketry.operators.joins", SLICE_ROWS=5, LOOKUP_BYTES=0),
        mock.patch("docketry.operators.rows.MIN_SPLIT_BYTES", 0),
    ):
        yield
