import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from churnmill.session import build_session
from churnmill.sources.catalog import Namespace
from tests.extracts import write_edge_case_extract, write_empty_extract
from tests.helpers import LARGE_DATA_SETTINGS, settings

# Test queries are too short to benefit from the JVM's optimizing compiler or a concurrent garbage collector.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseSerialGC",
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:+UseTransparentHugePages",
    "-Xmn1g",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
            "spark.buffer.pageSize": "1m",
            "spark.sql.ui.explainMode": "simple",
            "spark.checkpoint.dir": str(tmp_path_factory.getbasetemp() / "shared"),
            "spark.sql.warehouse.dir": str(
                tmp_path_factory.getbasetemp() / "warehouse"
            ),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def namespace(spark: SparkSession) -> Namespace:
    return Namespace.scratch(spark)


@pytest.fixture(params=["small-data plan", "large-data plan"])
def either_plan(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test twice: with default settings, then as if every table and group were too large for one task."""
    with settings(
        spark, LARGE_DATA_SETTINGS if request.param == "large-data plan" else {}
    ):
        yield


@pytest.fixture(scope="session")
def extract() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds the extract sf0.01")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_extract(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return write_edge_case_extract(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_extract(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_empty_extract(tmp_path_factory.mktemp("empty"))
