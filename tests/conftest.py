from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from loadbay.operators.journal import RunLogger
from loadbay.session import build_session
from loadbay.sources.store import StoredTable
from loadbay.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.log.level": "OFF",
    }
    return build_session("local[*]", settings)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for one test and restore them on teardown."""
    original_settings = {}

    def apply_overrides(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    return StoredTable(spark, tmp_path / "table")


@pytest.fixture
def journal(spark, tmp_path) -> RunLogger:
    return RunLogger(Warehouse(spark, tmp_path / "warehouse"))
