"""Shared Spark session and test data fixtures."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from solerow.operators.skew import MIN_SLICE_ROWS_SETTING
from solerow.session import get_local_session
from tests.awkward_tables import to_arrow_table, generate_edge_case_tables, write_tables

settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=HealthCheck,
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Return a session in a time zone with daylight saving, which must not affect any result."""
    session = get_local_session(cores=8)
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return str(
        write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())
    )


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return str(write_tables(tmp_path_factory.mktemp("empty"), {}))


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[[list[tuple], str], DataFrame]:
    """Return a factory that builds a DataFrame from rows and a DDL schema."""
    return lambda rows, ddl: spark.createDataFrame(
        to_arrow_table(rows, ddl), StructType.fromDDL(ddl)
    )


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def split_keys(configure) -> None:
    """Lower the skew threshold so that frequent keys count as hot even in tiny tables."""
    configure(MIN_SLICE_ROWS_SETTING, 3)
