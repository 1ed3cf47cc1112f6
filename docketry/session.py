"""Spark session setup for the CLI. The library itself works with any session."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Streaming state covers every file and case, so store it on disk rather than on the heap.
_DEFAULT_SPARK_CONF = {
    "spark.sql.streaming.stateStore.providerClass": _STATE_STORE_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_spark_session(*, web_ui: bool = False) -> SparkSession:
    """Get or create a session with the library's defaults, unless overridden by `spark-submit`."""
    builder = SparkSession.builder.appName("docketry").config(
        "spark.ui.enabled", web_ui
    )
    spark = builder.getOrCreate()
    submitted_conf = spark.sparkContext.getConf()
    for name, value in _DEFAULT_SPARK_CONF.items():
        if not submitted_conf.contains(name):
            spark.conf.set(name, value)
    return spark


@contextmanager
def session_setting(spark: SparkSession, name: str, value: int | str) -> Iterator[None]:
    """Temporarily override a session config that has no per-read or per-write option."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
