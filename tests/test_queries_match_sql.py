"""Tests that each query returns the same rows as its reference SQL, where one is defined."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfcast import queries
from tests.comparison import assert_matches_sql


def _discover_queries_with_sql():
    for module_info in pkgutil.iter_modules(queries.__path__):
        members = vars(
            importlib.import_module(f"{queries.__name__}.{module_info.name}")
        )
        for name, query in members.items():
            if f"{name.upper()}_SQL" in members:
                yield name, (query, members[f"{name.upper()}_SQL"])


CASES = dict(_discover_queries_with_sql())


@pytest.fixture(scope="module")
def comparisons(request, spark, tiny_dir, odd_dir):
    """Run the selected comparisons concurrently, since a single query on small tables leaves cores idle."""

    def compare(name, tables):
        query, sql = CASES[name]
        data_dir = {"tiny": tiny_dir, "odd": odd_dir}[tables]
        assert_matches_sql(query(spark, data_dir), sql, data_dir)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["tiny", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
