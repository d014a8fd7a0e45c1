import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyard.session import build_session
from tests import tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    spark_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(spark_dir / "derby.log")
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(spark_dir / "checkpoints"))
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator:
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure) -> None:
    """Disable automatic broadcast joins and partition coalescing so small tables are planned like large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def get_test_data_path(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small_source() -> str:
    return get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_source() -> str:
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def worked_source(tmp_path_factory: pytest.TempPathFactory) -> str:
    return tables.write_source(
        tmp_path_factory.mktemp("worked"), **tables.WORKED_EXAMPLE
    )


@pytest.fixture(scope="session")
def messy_source(tmp_path_factory: pytest.TempPathFactory) -> str:
    return tables.write_source(
        tmp_path_factory.mktemp("messy"), **tables.make_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory: pytest.TempPathFactory) -> str:
    return tables.write_source(tmp_path_factory.mktemp("empty"))
