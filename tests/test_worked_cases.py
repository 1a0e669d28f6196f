"""Tests for query output against hand-computed rows covering each verdict or branch."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from repolink.catalog import all_queries
from tests import worked_docs, worked_links
from tests.support import assert_rows

CASES = worked_links.CASES | worked_docs.CASES


@pytest.fixture(scope="module")
def results(request, spark, make_snapshot):
    """Run the selected cases concurrently and yield their futures, keyed by case name.

    The first word of a case name is the name of the query to run.
    """

    def run_case(name, snapshot_dir):
        return all_queries()[name.split()[0]](spark, snapshot_dir).toArrow()

    module_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    names = [test.callspec.params["name"] for test in module_tests]
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(run_case, name, make_snapshot(**CASES[name][0]).folder)
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    assert_rows(results[name].result(), CASES[name][1])
