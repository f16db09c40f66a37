"""Compare each built-in query with its reference SQL on sample and dirty releases."""

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from darkhours import queries
from darkhours.queries import inputs
from darkhours.queries.detection import versions
from darkhours.queries.statements import has_statement, build_statement
from tests.comparison import assert_matches_sql, connect
from tests.rough_data import write_dirty_data


def _discover_queries() -> dict:
    queries_by_name = {}
    for module_info in pkgutil.walk_packages(queries.__path__, f"{queries.__name__}."):
        if module_info.name.count(".") == 3:
            members = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            queries_by_name |= {
                name: fn
                for name, fn in members
                if fn.__module__ == module_info.name and name[0] != "_"
            }
    return queries_by_name


QUERIES = _discover_queries()
QUERIES_WITH_SQL = sorted(filter(has_statement, QUERIES))


@pytest.fixture(scope="module", params=["sample", "rough"])
def data_dir(request, data_root, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(data_root / "sf0.01")
    output_dir = tmp_path_factory.mktemp("rough")
    write_dirty_data(output_dir)
    return str(output_dir)


@pytest.fixture(scope="module")
def loadable_dir(data_dir, data_root, tmp_path_factory) -> str:
    """Provide the same releases without the rows that make a stream or store reject an entire release."""
    if data_dir == str(data_root / "sf0.01"):
        return data_dir
    write_dirty_data(output_dir := tmp_path_factory.mktemp("loadable"), loadable=True)
    return str(output_dir)


@pytest.fixture(scope="module", autouse=True)
def shared_histories():
    """Cache release histories across tests, since most queries start from the same one."""
    cached_history = cache(inputs.history)

    def get_history(spark, data_dir, periods=None):
        return cached_history(
            spark, data_dir, None if periods is None else tuple(periods)
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(inputs, "history", get_history)
        patch.setattr(versions, "_two_runs", cache(versions._two_runs))
        yield


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, loadable_dir):
    """Yield a comparison future per selected query. Small jobs use one core each, so they run concurrently."""

    def compare_with_sql(name: str) -> int:
        input_dir = loadable_dir if name.startswith(("stream_", "serve_")) else data_dir
        return assert_matches_sql(
            QUERIES[name](spark, input_dir), connect(input_dir), build_statement(name)
        )

    test_items = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    selected_queries = dict.fromkeys(
        item.callspec.params["name"] for item in test_items
    )
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(compare_with_sql, name) for name in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    rows_compared = comparisons[name].result()
    assert rows_compared > 0
