import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark import SparkConf
from pyspark.sql import SparkSession

from salesfolio.operators.joins import BROADCAST_LIMIT_SETTING
from salesfolio.sources.scratch import SHARED_FOLDER_SETTING
from tests.messy import generate_messy_tables
from tests.warehouses import write_warehouse

# The tests run thousands of tiny stages, too short to benefit from the optimising JIT compiler.
FAST_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)
NO_BROADCAST_SETTINGS = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", FAST_JVM_OPTIONS)
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.buffer.pageSize", "2m")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    if not SparkConf().contains(SHARED_FOLDER_SETTING):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """The folder that holds the sample warehouses sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_source(tmp_path_factory) -> str:
    """Write a small synthetic warehouse with nulls, ties, duplicates and hot keys, and return its path."""
    return write_warehouse(tmp_path_factory.mktemp("messy"), **generate_messy_tables())


@pytest.fixture
def with_settings(spark):
    """Provide a function that overrides session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def without_broadcasts(with_settings):
    """Disable broadcast joins so that every lookup uses its large-table code path."""
    with_settings(NO_BROADCAST_SETTINGS)


@pytest.fixture
def source_with(tmp_path):
    """Provide a function that writes a warehouse from the given and default tables and returns its path."""
    return lambda **tables: write_warehouse(tmp_path / "warehouse", **tables)


@pytest.fixture
def delivery(tmp_path):
    """Provide a function that writes a warehouse snapshot to a new directory on each call."""
    snapshot_ids = count()
    return lambda **tables: write_warehouse(
        tmp_path / f"delivery{next(snapshot_ids)}", **tables
    )


@pytest.fixture
def stopping(monkeypatch):
    """Provide a context manager, ``stopping(owner, name)``, that injects a failure into a method and expects it."""

    def simulate_crash(*_):
        raise OSError("power cut")

    @contextmanager
    def inject_failure(owner: type, name: str):
        with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
            patch.setattr(owner, name, simulate_crash)
            yield

    return inject_failure


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
