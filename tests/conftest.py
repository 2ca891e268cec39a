import os
from dataclasses import replace

import pytest
from pyspark.sql import SparkSession

from tests.awkward_chain import write_edge_case_dataset

FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC -Xmn400m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "3g")
        # The tables are tiny, so fast JIT compilation and small memory pages matter more than peak throughput.
        .config("spark.driver.extraJavaOptions", FAST_JVM_OPTIONS)
        .config("spark.buffer.pageSize", "1m")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a large UTC offset so that tests fail if a result depends on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Kiritimati")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the smallest sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample data set sf0.001.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def preset():
    """Return a function that limits a model preset to 25 trees unless ``TEST_ALL_TREES`` is set."""
    return lambda config: (
        config if os.environ.get("TEST_ALL_TREES") else replace(config, n_estimators=25)
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write the synthetic edge-case retail dataset and return its directory."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(data_dir)
    return str(data_dir)
