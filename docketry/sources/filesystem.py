"""Small-file access through the session's Hadoop file systems (local, HDFS, object stores)."""

import re

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat paths as glob patterns."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a full URI, resolved against the cluster's default file system."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def read_last_matching_file(spark: SparkSession, pattern: str) -> str | None:
    """Read the matching file whose name sorts last, or return None if nothing matches."""
    fs, hadoop_path = locate(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    if not matches:
        return None
    stream = fs.open(matches[-1].getPath())
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a file atomically by writing to a temporary path and renaming it."""
    fs, hadoop_path = locate(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = fs.create(temp_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(
            f"could not publish {path}; is another job writing there?"
        )


def check_safe_to_overwrite(
    spark: SparkSession, path: str, allowed_pattern: str
) -> None:
    """Raise if the path is a file or has non-hidden entries that do not match `allowed_pattern`.

    Overwriting clears a folder, so this keeps a mistyped path from deleting unrelated data.
    """
    fs, hadoop_path = locate(spark, path)
    if not fs.exists(hadoop_path):
        return

    def count_matches(pattern: str) -> int:
        return len(fs.globStatus(locate(spark, f"{escape_glob(path)}/{pattern}")[1]))

    if fs.getFileStatus(hadoop_path).isFile() or count_matches(
        "[^_.]*"
    ) > count_matches(allowed_pattern):
        raise FileExistsError(f"{path} holds other data and will not be replaced")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = locate(spark, path)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted on application exit. Raise if the path already exists."""
    fs, hadoop_path = locate(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def locate(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
