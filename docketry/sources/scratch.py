"""Storage for intermediate results that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from docketry.operators.rows import get_task_count
from docketry.sources import filesystem


def create_scratch_folder(spark: SparkSession) -> str:
    """A new folder under `spark.checkpoint.dir` that lasts until the application ends.

    Only a local session may leave that setting out; it then uses the machine's temporary folder.
    """
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        base_dir = tempfile.gettempdir()
    folder = f"{base_dir.rstrip('/')}/docketry-{uuid.uuid4().hex}"
    filesystem.make_temporary_folder(spark, folder)
    return folder


@contextmanager
def short_lived_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch folder and delete it when the `with` block exits."""
    folder = create_scratch_folder(spark)
    try:
        yield folder
    finally:
        fs, hadoop_path = filesystem.locate(spark, folder)
        fs.delete(hadoop_path, True)


def materialize(
    rows: DataFrame, partition_by: str | list[str] | None = None
) -> DataFrame:
    """Write a DataFrame to a scratch folder and read it back.

    This truncates its lineage, lets downstream steps reuse the result, and provides an on-disk
    size that joins can use to decide whether to broadcast it.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(filesystem.escape_glob(path))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a `with` block, e.g. to reuse a micro-batch."""
    # Coalesce to drop a streaming aggregate's output ordering, which would make caching fail.
    rows = rows.coalesce(get_task_count(rows.sparkSession))
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
