"""Shared fixtures for the Spark session and test tables."""

import os
from pathlib import Path

import duckdb
import pytest

from postlens.schemas import TABLES
from postlens.session import start_session
from tests.support.odd_rows import EDGE_CASE_ROWS
from tests.support.tables import read_rows, write_rows

SMALL_DATA_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.default.parallelism": "2",
    "spark.driver.memory": "6g",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session("local[*]", SMALL_DATA_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the folder of standard tables at the smallest scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def odd_dir(sample_dir, tmp_path_factory):
    """Return a folder of the sample tables with edge-case rows appended."""
    folder = tmp_path_factory.mktemp("odd")
    for name in TABLES:
        write_rows(
            folder, name, read_rows(sample_dir, name) + EDGE_CASE_ROWS.get(name, [])
        )
    return str(folder)


@pytest.fixture(scope="session")
def odd_db(odd_dir):
    """Yield an in-process DuckDB connection with a view for each table in ``odd_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(f"CREATE VIEW {name} AS FROM '{odd_dir}/{name}.parquet'")
        yield connection


@pytest.fixture
def make_dir(sample_dir, tmp_path_factory):
    """Return a factory that builds a data folder from the given rows per table, defaulting to the sample data."""

    def build(**tables):
        folder = tmp_path_factory.mktemp("tables")
        for name in TABLES:
            write_rows(
                folder,
                name,
                tables[name] if name in tables else read_rows(sample_dir, name),
            )
        return str(folder)

    return build


@pytest.fixture
def output(tmp_path):
    """Return the path of an output folder that does not exist yet."""
    return str(tmp_path / "output")


@pytest.fixture
def session_setting(spark):
    """Yield a function that overrides session settings for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def quick_config():
    """Return the path of a config file with small ensembles, for integration tests that do not check accuracy."""
    return str(Path(__file__).parent / "support" / "quick.toml")
