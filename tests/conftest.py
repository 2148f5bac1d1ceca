"""Shared Spark session and dataset fixtures."""

import os
from contextlib import chdir

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from shoptrail import schemas
from shoptrail.sources.parquet import table_path
from tests.awkward_shop import EdgeCaseDataGenerator
from tests.support import make_arrow_table, make_sessions_df

MODEL_TABLES = ("item_vectors", "encoder_weights")

# Reduce the fixed overhead of many tiny jobs without changing any query plan.
FAST_SPARK_CONF = {
    "spark.buffer.pageSize": "2m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local Spark session.

    The time zones are deliberately unusual, since no result may depend on them. The session starts
    outside the repository so that, as on a cluster, its Python workers cannot import the library.
    """
    work_dir = tmp_path_factory.mktemp("spark")
    builder = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", "-Duser.timezone=America/New_York")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=FAST_SPARK_CONF)
    )
    with chdir(work_dir):
        session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configured(spark):
    """Provide a function that sets Spark config values for the duration of one test."""
    overridden_keys = []

    def set_conf(key: str, value) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


def _write_dataset(data_dir, tables: dict[str, list]) -> str:
    for name, ddl in schemas.TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), ddl), table_path(data_dir, name)
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def sample_shop() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_shop(spark, tmp_path_factory) -> str:
    return _write_dataset(
        tmp_path_factory.mktemp("awkward"), EdgeCaseDataGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty_shop(spark, tmp_path_factory) -> str:
    """Write a dataset with only the model tables populated and return its path."""
    tables = EdgeCaseDataGenerator(seed=1).tables()
    return _write_dataset(
        tmp_path_factory.mktemp("empty"), {name: tables[name] for name in MODEL_TABLES}
    )


@pytest.fixture(params=["sample_shop", "awkward_shop", "empty_shop"])
def shop(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def five_sessions(spark):
    """Session 1 repeats an item, 4 has no click and a gap of exactly a day, and 5 is empty."""
    sessions = {
        1: [
            (10, 0, "clicks"),
            (11, 1000, "clicks"),
            (10, 2000, "carts"),
            (10, 3000, "orders"),
        ],
        2: [(10, 4000, "clicks"), (12, 5000, "carts"), (11, 6000, "carts")],
        3: [(13, 7000, "clicks")],
        4: [(11, 8000, "orders"), (12, 86_408_000, "orders")],
        5: [],
    }
    return make_sessions_df(spark, sessions)
