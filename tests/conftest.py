"""Shared pytest fixtures for the Spark session and test warehouses."""

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.run import Run
from tallyhouse.session import build_session
from tallyhouse.sources.files import Location
from tallyhouse.sources.schemas import SCHEMAS
from tests.awkward_data import generate_edge_case_tables
from tests.support import write_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_dir = tmp_path_factory.mktemp("spark")
    # Queries on small tables finish too quickly to benefit from the optimising JIT compiler.
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": (
                f"{java_options} -Dderby.stream.error.file={spark_dir}/derby.log"
            ),
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.warehouse.dir": str(spark_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Australia/Sydney",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write a small edge-case warehouse with nulls, ties, duplicates and period boundary values."""
    return write_warehouse(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Write a warehouse of empty tables."""
    return write_warehouse(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    """Return the Location of an empty temporary directory."""
    return Location(spark, str(tmp_path))


@pytest.fixture
def run(spark, awkward, tmp_path) -> Run:
    """Return a Run on the edge-case warehouse with its own output directory."""
    return Run(spark, awkward, output=str(tmp_path / "output"))


@pytest.fixture
def table(spark) -> Callable[..., DataFrame]:
    """Return a factory for DataFrames with a warehouse table's schema; omitted columns are null."""
    return lambda name, *rows: spark.createDataFrame(list(rows), SCHEMAS[name])


@pytest.fixture
def setting(spark) -> Iterator[Callable[[str, object], None]]:
    """Yield a setter for Spark config values, and restore the originals on teardown."""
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
