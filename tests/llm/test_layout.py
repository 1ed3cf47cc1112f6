from pathlib import Path

import pyarrow as pa
from pyspark.sql.functions import lit

from docketry.llm import layout
from docketry.llm.staging import staging, store
from tests.builders import values


def test_bloom_filter_split_preserves_all_rows_without_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(layout, "_FILTER_WORDS", 16)
    df = spark.range(2_000).selectExpr("int(id) AS doc_id")
    candidate_ids, rejected_ids = map(
        values, layout.split_by_bloom_filter(df, spark.range(100).toDF("doc_id"))
    )
    assert sorted(candidate_ids + rejected_ids) == list(range(2_000))
    assert candidate_ids[:100] == list(range(100)) and len(candidate_ids) < 300


def test_skewed_cell_splits_into_small_tiles_covering_each_pair_once(spark):
    df = spark.range(3_000).selectExpr(
        "id", "if(id < 2000, 0, id) AS cell", "id % 4 = 0 AS left"
    )

    def count_rows_per_side(tile):
        is_left = tile["left"].to_pylist()
        return pa.table(
            {"lefts": [sum(is_left)], "rights": [len(is_left) - sum(is_left)]}
        )

    tiles = layout.tiles(df, "id", lit(1 / 100), store)
    tile_sizes = values(
        tiles.applyInArrow(count_rows_per_side, "lefts long, rights long")
    )
    assert sum(n_left * n_right for n_left, n_right in tile_sizes) == 500 * 1_500
    assert max(map(max, tile_sizes)) < 150


def test_staged_tables_are_written_to_checkpoint_dir_and_deleted_on_exit(spark):
    with staging(spark) as stage:
        staged_file = Path(
            stage(spark.range(1)).inputFiles()[0].removeprefix("file://")
        )
        assert staged_file.exists() and staged_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not staged_file.exists()
