"""Tests that compare built-in queries with their DuckDB reference SQL on the sample, edge-case and empty datasets."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

from tests.compare import assert_tables_equal, connect
from tickloom.plans.catalog import discover_queries, load_duckdb_sql
from tickloom.plans.dataset import SCHEMAS

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if load_duckdb_sql(query)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a result future per selected test case. Small queries are latency-bound, so they run concurrently."""

    def run_query(name: str, data_dir: str) -> pa.Table:
        return QUERIES[name](spark.newSession(), data_dir).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["dataset"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["dataset"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


def test_every_query_is_documented():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    documented_names = re.findall(r"^\| `(\w+)` \|", docs_text, re.MULTILINE)
    assert set(documented_names) == set(QUERIES) | set(SCHEMAS)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("dataset", ["sample_dir", "odd_dir", "empty_dir"])
def test_query_matches_reference_sql(request, results, dataset, name):
    sql = load_duckdb_sql(QUERIES[name])
    expected = connect(request.getfixturevalue(dataset)).sql(sql).to_arrow_table()
    assert expected.num_rows > 0 or dataset == "empty_dir"
    assert_tables_equal(
        results[name, dataset].result(), expected, rounded="round_even" in sql
    )
