from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import PySparkException

from docketry import Table
from docketry.sources import tables
from docketry.sources.csv_files import write_csv
from docketry.sources.scratch import materialize, create_scratch_folder
from docketry.sources.tables import IdempotencyKey, TableNotBuiltError
from tests.builders import values


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, tmp_path / "table")


@pytest.fixture
def rows(spark):
    def make_df(*pairs):
        return spark.sql(
            f"SELECT string(k) AS k, v FROM VALUES {', '.join(pairs)} AS t(k, v)"
        )

    return make_df


def test_replace_overwrites_existing_rows(spark, table, rows):
    table.replace(rows("('a', 1)"))
    table.append(rows("('b', 2)"))
    previous_version = table.version
    table.replace(rows("('c', 3)"))
    latest_commit_df = spark.read.parquet(
        f"{table.path}/{tables.COMMIT_COLUMN}={table.version.commit}"
    )
    assert values(table.read()) == values(latest_commit_df) == [("c", 3)]
    assert table.version.build != previous_version.build


def test_failed_replace_leaves_table_unchanged(table, rows):
    failing_df = table.spark.range(4).selectExpr("1 / (id - 3) AS v")
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert not table.exists()
    with pytest.raises(TableNotBuiltError):
        table.read()
    table.replace(rows("('a', 1)"))
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert values(table.read()) == [("a", 1)]


@pytest.mark.parametrize(
    ("limit", "joins"), [(1 << 20, 1), (0, 0)], ids=["small", "large"]
)
def test_reads_after_upserts_do_not_shuffle(
    table, rows, as_if_large, monkeypatch, limit, joins
):
    monkeypatch.setattr(tables, "MAX_HIDDEN_BYTES", limit)
    table.replace(rows("('a', 1)", "('b', 1)"))
    start_version = table.version
    table.upsert(rows("('a', 2)"), ["k"])
    plan = table.read()._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and plan.count("Join") == joins
    assert values(table.read()) == [("a", 2), ("b", 1)]
    assert values(table.keys_changed_since(start_version, "k")) == ["a"]


def test_compaction_bounds_commit_dirs_and_preserves_those_of_other_runs(
    spark, table, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 3)
    monkeypatch.setattr(tables, "HISTORY", 3)
    previous_run_table = Table(spark, table.path)
    expected = {k: 0 for k in range(5_000)}
    previous_run_table.replace(spark.range(1))
    previous_run_table.replace(
        spark.range(5_000, numPartitions=1).selectExpr("id AS k", "0 AS v")
    )
    start_version = table.version
    for batch in range(1, 6):
        table.upsert(spark.sql(f"SELECT {batch % 3}L AS k, {batch} AS v"), ["k"])
        table.append(spark.sql(f"SELECT -{batch}L AS k, {batch} AS v"))
        expected |= {batch % 3: batch, -batch: batch}
    assert values(table.read()) == sorted(expected.items())
    scanned_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert len(scanned_dirs) <= 4 and f"{tables.COMMIT_COLUMN}=1" in scanned_dirs
    remaining_dirs = {
        commit_dir.name
        for commit_dir in Path(table.path).glob(f"{tables.COMMIT_COLUMN}=*")
    }
    assert len(remaining_dirs) <= 7 and f"{tables.COMMIT_COLUMN}=0" in remaining_dirs
    assert table.keys_changed_since(start_version, "k") is None


def test_does_not_overwrite_unrelated_files(spark, tmp_path, rows):
    (tmp_path / "thesis.txt").write_text("years of work")
    with pytest.raises(FileExistsError):
        Table(spark, tmp_path).replace(rows("('a', 1)"))
    with pytest.raises(FileExistsError):
        write_csv(rows("('a', 1)"), str(tmp_path / "thesis.txt"))
    assert (tmp_path / "thesis.txt").read_text() == "years of work"


def test_uncommitted_write_is_invisible_and_can_be_retried(table, rows):
    table.replace(rows("('a', 1)"))
    with mock.patch.object(Table, "_publish", side_effect=KeyboardInterrupt):
        with pytest.raises(KeyboardInterrupt):
            table.upsert(rows("('a', 2)"), ["k"], delivery=IdempotencyKey("x"))
    assert values(table.read()) == [("a", 1)]
    table.append(rows("('b', 3)"), delivery=IdempotencyKey("x"))
    assert values(table.read()) == [("a", 1), ("b", 3)]


def test_append_merges_schema_by_name_and_is_idempotent_per_key(spark, table, rows):
    for _ in range(2):
        table.append(rows("('a', 1)"), delivery=IdempotencyKey("first"))
        table.append(
            spark.sql("SELECT 'new' AS extra, 'a' AS k"),
            delivery=IdempotencyKey("second"),
        )
    assert values(table.read()) == [("a", 1, None), ("a", None, "new")]
    with pytest.raises(TypeError, match="stored as int"):
        table.append(rows("('a', 'text')"))


@pytest.mark.parametrize("large", [False, True])
def test_upsert_replaces_all_rows_for_matching_keys(monkeypatch, table, rows, large):
    if large:
        monkeypatch.setattr(tables, "MAX_HIDDEN_BYTES", 0)
    table.replace(rows(*20 * ["('hot', 0)"], "(null, 0)", "('gone', 0)", "('kept', 0)"))
    start_version = table.version
    table.upsert(
        rows("('hot', 1)", "('hot', 2)", "(null, 1)"),
        ["k"],
        removed=rows("('gone', 0)"),
    )
    table.append(rows("('hot', 3)"))
    table.upsert(rows("('new', 4)"), ["k"], removed=rows("('new', 0)"))
    expected = [("hot", 1), ("hot", 2), ("hot", 3), ("kept", 0), ("new", 4), (None, 1)]
    assert values(table.read()) == expected
    assert values(table.keys_changed_since(start_version, "k")) == [
        "gone",
        "hot",
        "new",
        None,
    ]

    latest_version = table.version
    table.compact()
    assert values(table.read()) == expected
    assert table.version == latest_version
    table.append(rows("('later', 5)"))
    assert values(table.keys_changed_since(latest_version, "k")) == ["later"]


def test_empty_partitioned_table_preserves_schema(table, rows):
    table.replace(rows("('a', 1)").filter("v > 1"), partition_by=["k"])
    assert (table.read().columns, table.read().count()) == (["k", "v"], 0)


def test_table_path_may_contain_glob_characters(spark, tmp_path, rows):
    table = Table(spark, tmp_path / "study [2016] {a}")
    table.replace(rows("('a', 1)"))
    table.upsert(rows("('a', 2)"), ["k"])
    assert values(table.read()) == [("a", 2)]


def test_materialize_writes_to_checkpoint_dir(spark):
    file, *_ = materialize(spark.range(1)).inputFiles()
    assert Path(file.removeprefix("file://")).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark)
