"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.support import samples
from tillsight.operators.cleaning import clean_lines
from tillsight.plans import joins
from tillsight.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Local Spark session, in a time zone with daylight saving to expose time zone dependencies."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/London",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_data() -> str:
    """Retail dataset with 150 customers."""
    return _test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    """Retail dataset with 1,500 customers and more products than fit in a catalog."""
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    """Retail dataset with 15,000 customers."""
    return _test_data_path("sf0.1")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Synthetic edge-case dataset with nulls, ties, duplicates and extreme values."""
    return samples.write_data_dir(
        tmp_path_factory.mktemp("odd"), samples.edge_case_tables()
    )


@pytest.fixture(scope="session")
def patterned_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Edge-case dataset plus synthetic customers with learnable purchase patterns."""
    tables = samples.edge_case_tables()
    tables["invoice_lines"] += samples.patterned_lines()
    return samples.write_data_dir(tmp_path_factory.mktemp("patterned"), tables)


@pytest.fixture(params=["patterned_data", "medium_data"])
def shop(request: pytest.FixtureRequest) -> str:
    """Each of the two datasets with enough customers to evaluate a model or an estimate."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Dataset with a deployed model but no sales or requests."""
    return samples.write_data_dir(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def gift_shop(spark: SparkSession) -> DataFrame:
    """Twelve purchases whose expected results can be calculated by hand."""
    return clean_lines(
        samples.make_dataframe(spark, "invoice_lines", samples.gift_shop_lines())
    )


@pytest.fixture
def output(tmp_path: Path) -> str:
    """Unused output path for a job to publish to."""
    return str(tmp_path / "output")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcasts(monkeypatch: pytest.MonkeyPatch, configure: Callable) -> None:
    """Disable size-based broadcast joins in both the library and Spark."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
