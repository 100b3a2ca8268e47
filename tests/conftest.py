"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from curbstar.plans.catalog import all_queries
from curbstar.session import build_session
from tests.builders import reports, write_messy_tables, write_tables
from tests.comparing import rows


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Use a time zone with daylight saving to expose results that depend on the session time zone.
    settings = {
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def data_dir(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[[str], str]:
    """Map a scale factor such as ``sf0.01``, or ``messy`` for edge cases, to its data directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    root = os.environ["TEST_DATA_DIR"]
    messy_dir = write_messy_tables(tmp_path_factory.mktemp("messy"))
    return lambda dataset: messy_dir if dataset == "messy" else f"{root}/{dataset}"


@pytest.fixture
def query(spark: SparkSession, tmp_path: Path) -> Callable[..., list[tuple]]:
    """Run a catalog query on one report per dict of overrides, plus any other given tables."""

    def run_query(name: str, changes: list[dict], **tables: list) -> list[tuple]:
        input_dir = write_tables(tmp_path, dumping_reports=reports(*changes), **tables)
        return rows(all_queries()[name](spark, input_dir))

    return run_query


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure: Callable[[str, object], None]) -> None:
    """Disable AQE partition coalescing so small shuffles span multiple tasks, as large ones do."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
