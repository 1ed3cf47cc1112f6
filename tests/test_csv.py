import itertools
from contextlib import nullcontext

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from docketry import Inputs
from docketry.operators.appointments import unpivot_appointments
from docketry.operators.case_index import with_courts
from docketry.plans import exchange
from docketry.sources import deliveries
from docketry.sources.csv_files import (
    MISSING_TOKENS,
    append_csv,
    read_csv,
    read_raw_csv,
    write_csv,
)
from tests import builders
from tests.builders import (
    make_courts_df,
    parse_iso_date,
    document,
    make_index_df,
    settings,
    values,
)


def test_round_trip_preserves_strings_except_missing_tokens(spark, tmp_path):
    texts = ["".join(parts) for parts in itertools.product(',"\\\n\r #é', repeat=3)]
    df = spark.createDataFrame(
        [(text, n, text) for n, text in enumerate([*texts, *MISSING_TOKENS, None])],
        "first string, n bigint, last string",
    )
    write_csv(df, str(tmp_path / "out"))
    loaded_df = read_csv(spark, str(tmp_path / "out"), df.schema)
    expected = texts + [None] * (len(MISSING_TOKENS) + 1)
    assert values(loaded_df, "n", "first", "last") == [
        (n, t, t) for n, t in enumerate(expected)
    ]


def test_index_round_trip_preserves_types_in_any_column_order(spark, tmp_path):
    case = document(
        "A", download_timestamp="2020-01-01T01:02:03.000004", case_flags=["a,b", None]
    )
    index_df = with_courts(make_index_df(spark, case), make_courts_df(spark))
    write_csv(index_df.select(*reversed(index_df.columns)), str(tmp_path / "out"))
    loaded_df = exchange.read_index_csv(spark, str(tmp_path / "out")).select(
        *index_df.columns
    )
    assert (loaded_df.dtypes, loaded_df.collect()) == (
        index_df.dtypes,
        index_df.collect(),
    )


def test_reads_legacy_index_formats(spark, tmp_path):
    index_pdf = (
        with_courts(make_index_df(spark, document("A")), make_courts_df(spark))
        .drop("file_path")
        .toPandas()
    )
    legacy_pdf = index_pdf.assign(
        pending_cases_civil=150.0, case_flags="['JURY', 'CLOSED']"
    )
    legacy_pdf.to_csv(tmp_path / "index.csv", index=False)
    legacy_pdf.assign(case_flags="JURY,CLOSED").to_csv(
        tmp_path / "other.csv", index=False
    )
    loaded_df = exchange.read_index_csv(spark, str(tmp_path))
    assert values(
        loaded_df, "file_path", "pending_cases_civil", "is_closed", "case_flags"
    ) == 2 * [(None, 150, True, ["JURY", "CLOSED"])]


@pytest.mark.parametrize(
    ("column", "text"), [("fjc_commission_date", "soon"), ("fjc_nid", "1.5")]
)
def test_read_fails_on_uncastable_value(spark, tmp_path, column, text):
    (tmp_path / "judges.csv").write_text(f"ucid,{column}\nA,{text}\n")
    with pytest.raises(PySparkException, match=f"unreadable .* {column}: {text}"):
        exchange.read_judges_csv(spark, str(tmp_path / "judges.csv")).collect()


def test_integers_written_as_decimals_keep_precision(spark, tmp_path):
    header = "UCID,judge_count_u.s._judge,fjc_nid_x,fjc_nid_y"
    (tmp_path / "judges.csv").write_text(f"{header}\nA,2.0,{2**60 + 1}.0,\n")
    loaded_df = exchange.read_judges_csv(spark, str(tmp_path / "judges.csv"))
    assert values(loaded_df) == [("A", 2, 2**60 + 1)]


def test_append_aligns_by_name_and_rejects_new_columns(spark, tmp_path):
    path = str(tmp_path / "table")
    append_csv(spark.sql("SELECT 'a1' AS a, 'b1' AS b, 'c1' AS c"), path)
    append_csv(spark.sql("SELECT 'c2' AS c, 'a2' AS A"), path)
    with pytest.raises(ValueError, match=r"no columns \['d'\]"):
        append_csv(spark.sql("SELECT 'a3' AS a, 'd3' AS d"), path)
    assert values(read_raw_csv(spark, path)) == [("a1", "b1", "c1"), ("a2", None, "c2")]


@pytest.mark.parametrize("split_bytes", ["700", "1000000"])
def test_mentions_are_numbered_across_files_and_splits(
    spark, tmp_path, as_if_large, split_bytes
):
    header = "Extra,SJID,UCID,Judge_Label,_entity_extraction_method,Docket_Source\r\n"
    ids_by_file = {
        "a b.csv": range(1, 301),
        "a!.csv": range(0),
        "a#.csv": range(301, 303),
        "b": [303],
    }
    for name, ids in ids_by_file.items():
        (tmp_path / name).write_text(
            header + "".join(f'"x,y",J{n},N/A,L,M,S\r\n' for n in ids)
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        mentions_df = deliveries.read_mentions_csv(spark, str(tmp_path))
    assert "Extra" not in mentions_df.columns
    assert values(mentions_df, "mention_seq", "sjid", "ucid", "docket_source") == [
        (n, f"J{n}", None, "S") for n in range(1, 304)
    ]


@pytest.mark.parametrize("split_bytes", ["300", "1000000"])
@pytest.mark.parametrize("line_breaks", [False, True])
class TestAtEverySplitSize:
    @pytest.fixture
    def scan(self, spark, tmp_path, split_bytes, line_breaks):
        def write_and_read(text):
            (tmp_path / "file.csv").write_bytes(text.encode())
            return read_raw_csv(
                spark, str(tmp_path / "file.csv"), quoted_line_breaks=line_breaks
            )

        with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
            yield write_and_read

    @pytest.mark.parametrize(("first", "usual"), [("\r\n", "\n"), ("\n", "\r\n")])
    def test_handles_mixed_line_endings(
        self, scan, split_bytes, line_breaks, first, usual
    ):
        df = scan(f"a,b{first}" + 49 * f'1,x{usual}1,"x"{usual}' + f'1,"x"{first}1,x')
        assert values(df, "a", "b") == 100 * [("1", "x")]
        assert (df.rdd.getNumPartitions() > 1) == (
            split_bytes == "300" and not line_breaks
        )

    @pytest.mark.parametrize("record", ["1", "1,2,3"])
    def test_wrong_field_count_fails_despite_column_pruning(self, scan, record):
        with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
            scan("a,b\n" + 100 * "1,2\n" + record).select("a").collect()

    def test_quoted_line_breaks_fail_unless_enabled(self, scan, line_breaks):
        df = scan("a,b,c\n" + 40 * '5" pipe,"x\ny",6" pipe\n')
        with (
            nullcontext()
            if line_breaks
            else pytest.raises(Py4JJavaError, match="MALFORMED")
        ):
            assert values(df) == 40 * [('5" pipe', "x\ny", '6" pipe')]

    def test_whitespace_only_line_is_skipped_or_rejected(self, scan, line_breaks):
        df = scan("a,b\n" + 100 * "1,2\n" + "   \n1,2\n")
        with (
            pytest.raises(Py4JJavaError, match="MALFORMED")
            if line_breaks
            else nullcontext()
        ):
            assert values(df) == 101 * [("1", "2")]


def test_error_names_missing_column(spark, tmp_path):
    (tmp_path / "judge_crosswalk.csv").write_text("SJID,Other\nJ1,1\n")
    with pytest.raises(ValueError, match="nid"):
        Inputs(spark, tmp_path)["judge_crosswalk"]


def test_inputs_fall_back_to_raw_source_csvs(spark, tmp_path):
    slot_header = "Court Type (1),COURT NAME (1),Party of Appointing President (1),Commission Date (1)"
    bio_header = (
        "First Name,Middle Name,Last Name,Suffix,Birth Year,Gender,Race or Ethnicity"
    )
    judge_row = "7.0,T,N,P,1/2/03,Al, ,NA,,,,"
    (tmp_path / "judge_bios.csv").write_text(
        f"NID,{slot_header},{bio_header}\n{judge_row}\n"
    )
    (tmp_path / "judge_crosswalk.csv").write_text("NID,Other,SJID\n7.0,x,J1\n,x,J2\n")
    (tmp_path / "caseload_lines.csv").write_text("\n".join(builders.CASELOAD))
    inputs = Inputs(spark, tmp_path)

    assert values(inputs["judge_crosswalk"]) == [("J1", 7, None), ("J2", None, None)]
    assert values(inputs["caseload_lines"]) == list(
        enumerate(builders.CASELOAD, start=1)
    )
    assert "fjc_court_name_(1)" in inputs["judge_bios"].columns
    columns = ["fjc_nid", "fjc_commission_date", "fjc_middle_name", "fjc_last_name"]
    appointments_df = unpivot_appointments(inputs["judge_bios"], max_slot=1)
    assert values(appointments_df, *columns) == [
        (7, parse_iso_date("2003-01-02"), " ", None)
    ]
    assert "courts" not in inputs
    with pytest.raises(FileNotFoundError, match="courts"):
        inputs["courts"]
