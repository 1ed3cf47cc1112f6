import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward_data
from tests.builders import large_input_plans, write_inputs

# Reduce codegen and plan description overhead, which dominates the runtime on tiny inputs.
_FAST_STARTUP_CONF = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
    "spark.python.sql.dataFrameDebugging.enabled": False,
    "spark.sql.codegen.cache.maxEntries": 3_000,
    "spark.sql.codegen.useIdInClassName": False,
    "spark.sql.shuffle.partitions": 3,
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": 20,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .config(map=_FAST_STARTUP_CONF)
        .config("spark.ui.enabled", False)
        .config("spark.ui.showConsoleProgress", False)
        .config("spark.driver.memory", "6g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the generated tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("awkward"), **awkward_data.tables())


@pytest.fixture
def as_if_large(spark):
    with large_input_plans(spark):
        yield
