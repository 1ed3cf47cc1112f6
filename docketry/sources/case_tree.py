"""Reader for the crawler's directory tree, `<court>/json/<year>/<case>.json`.

Spark's file readers are a poor fit for this layout. They list every file in one process before the
first task starts, and they silently skip empty files and names that begin with `_` or `.`, although
an empty case file is a failed download that must be reported. This reader lists the year
directories in tasks, then repartitions by file path so that a large court does not skew the read.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from docketry.operators.rows import get_task_count
from docketry.sources import filesystem

_BATCH_BYTES = 32 << 20


def resolve_arrow_filesystem(
    spark: SparkSession, path: str
) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path to an Arrow file system usable in tasks and the path within it."""
    uri = filesystem.qualified_uri(spark, path)
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def read_case_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read every file matching `*/json/*/*.json` as `file_path` and `file_text`.

    The path is relative to `root`. The text is null if the file is not valid UTF-8.
    """
    arrow_fs, base_path = resolve_arrow_filesystem(spark, root)
    base_path = base_path.rstrip("/")

    def list_children(folder: str, file_type: fs.FileType) -> list[str]:
        if (
            arrow_fs.get_file_info(f"{base_path}/{folder}").type
            != fs.FileType.Directory
        ):
            return []
        entries = arrow_fs.get_file_info(fs.FileSelector(f"{base_path}/{folder}"))
        return [
            f"{folder}/{entry.base_name}"
            for entry in entries
            if entry.type == file_type
        ]

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for year_dir in batch["folder"].to_pylist():
                paths = [
                    p
                    for p in list_children(year_dir, fs.FileType.File)
                    if p.endswith(".json")
                ]
                yield pa.record_batch({"file_path": pa.array(paths, pa.string())})

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths, contents, buffered_bytes = [], [], 0
        for batch in batches:
            for path in batch["file_path"].to_pylist():
                with arrow_fs.open_input_file(f"{base_path}/{path}") as file:
                    contents.append(file.read())
                paths.append(path)
                buffered_bytes += len(path) + len(contents[-1])
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.record_batch({"file_path": paths, "content": contents})
                    paths, contents, buffered_bytes = [], [], 0
        if paths:
            yield pa.record_batch({"file_path": paths, "content": contents})

    courts = [
        entry.base_name for entry in arrow_fs.get_file_info(fs.FileSelector(base_path))
    ]
    year_dirs = [
        year_dir
        for court in courts
        for year_dir in list_children(f"{court}/json", fs.FileType.Directory)
    ]
    num_partitions = get_task_count(spark)
    # Create the DataFrame from a list so that it has no size estimate. With an Arrow table, Spark
    # would use the size of the folder names as its estimate for the whole tree.
    return (
        spark.createDataFrame([(year_dir,) for year_dir in year_dirs], "folder string")
        .repartition(num_partitions, "folder")
        .mapInArrow(list_files, "file_path string")
        .repartition(num_partitions, "file_path")
        .mapInArrow(read_files, "file_path string, content binary")
        .selectExpr("file_path", "try_validate_utf8(string(content)) AS file_text")
    )
