"""Compare every query that has an exact result with the reference SQL in its package.

Each query runs on the shared tables, on empty tables, and on edge-case rows with all hot-key handling forced on.
"""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from playlog.cli import discover_queries
from playlog.session import clone_session
from tests.support import FORCE_SHUFFLE_CONF, assert_matches_sql, write_archive

QUERIES = discover_queries()
MAX_CONCURRENT_QUERIES = 5


def get_reference_sql(query_name):
    package = QUERIES[query_name].__module__.rpartition(".")[0]
    if package == "playlog.predictions":
        return None
    return getattr(
        importlib.import_module(f"{package}.sql"), f"{query_name.upper()}_SQL", None
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, tables_dir, awkward_dir, tmp_path_factory):
    """Run the selected comparisons concurrently, since a single small query leaves most cores idle."""
    inputs = {
        "shared": (spark, tables_dir(0.01)),
        "awkward": (clone_session(spark, FORCE_SHUFFLE_CONF), awkward_dir),
        "empty": (spark, write_archive(tmp_path_factory.mktemp("empty"))),
    }

    def compare(name, tables):
        session, data_dir = inputs[tables]
        assert_matches_sql(
            QUERIES[name](session, data_dir),
            data_dir,
            get_reference_sql(name),
            may_be_empty=tables == "empty",
        )

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield {
        test.name: pool.submit(compare, **test.callspec.params)
        for test in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
@pytest.mark.parametrize("tables", ["shared", "awkward", "empty"])
def test_query_matches_reference_sql(request, comparisons, name, tables):
    comparisons[request.node.name].result()
