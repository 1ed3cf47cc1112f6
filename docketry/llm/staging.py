"""Temporary staging tables on shared storage, deleted once a job no longer needs them."""

import itertools
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from docketry.session import session_setting
from docketry.sources.filesystem import escape_glob
from docketry.sources.scratch import create_scratch_folder, short_lived_folder
from docketry.sources.tables import MAX_OPEN_FILES

Stage = Callable[[DataFrame], DataFrame]

_LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Both the executor and its Python worker keep off-heap buffers of this size.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}


@contextmanager
def frugally(spark: SparkSession) -> Iterator[None]:
    """Temporarily use small Arrow batches and clean up shuffle files after each action."""
    original_conf = {name: spark.conf.get(name) for name in _LOW_FOOTPRINT_CONF}
    try:
        for name, value in _LOW_FOOTPRINT_CONF.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def store(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize rows as Parquet in a new folder and read them back, cleaning up shuffle files.

    By default the folder is in `spark.checkpoint.dir` and is kept until the application ends.
    """
    spark = rows.sparkSession
    path = path or f"{create_scratch_folder(spark)}/rows"
    with frugally(spark):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like `store` whose tables are deleted when the context exits."""
    table_ids = itertools.count()
    with short_lived_folder(spark) as folder:
        yield lambda rows: store(rows, f"{folder}/{next(table_ids)}")


@contextmanager
def staging_by(spark: SparkSession, key: str, partitions: int) -> Iterator[Stage]:
    """Like `staging`, but bucket by `key` so joins and aggregations on it shuffle no staged rows.

    Spark tracks bucketing only in its catalog, so tables stay registered until the context exits.
    Each task writes one file per bucket it has rows for, so a task should contain few keys.
    """
    partitions = min(
        partitions, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    with short_lived_folder(spark) as folder, ExitStack() as cleanup_stack:

        def stage(rows: DataFrame) -> DataFrame:
            table_name = f"docketry_{uuid.uuid4().hex}"
            # Spark would otherwise treat the table's path as a glob pattern when reading it.
            options = {"path": f"{folder}/{table_name}", "__globPaths__": False}
            # Below this number of open files, a task does not need to sort its rows by bucket.
            max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
            with frugally(spark), session_setting(
                spark, max_writers_key, MAX_OPEN_FILES + 1
            ):
                rows.write.bucketBy(partitions, key).saveAsTable(
                    table_name, "parquet", **options
                )
            cleanup_stack.callback(spark.sql, f"DROP TABLE {table_name}")
            return spark.table(table_name)

        yield stage
