"""Shared fixtures for the Spark session and test data directories."""

import itertools

import pytest

from playlog.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import (
    FORCE_SHUFFLE_CONF,
    session_settings,
    get_test_data_dir,
    write_archive,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.host": "127.0.0.1",
            "spark.driver.bindAddress": "127.0.0.1",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables_dir():
    """Return a function that maps a scale factor to its shared test data directory."""
    return lambda scale_factor: str(get_test_data_dir() / f"sf{scale_factor}")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_archive(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def archive(tmp_path):
    """Return a function that writes the given tables to a new directory, leaving all other tables empty."""
    counter = itertools.count()
    return lambda **tables: write_archive(
        tmp_path / f"archive-{next(counter)}", **tables
    )


@pytest.fixture
def split_everything(spark):
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        yield
