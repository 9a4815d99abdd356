"""Invariant checks on the edge-case dataset for queries that have no single correct result."""

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_tables_equal, connect
from tickloom.plans.catalog import discover_queries, prepend_shared_ctes

SCORED_CASES_SQL = """
    FROM minute_returns AS this
    JOIN minute_returns AS next
      ON next.symbol = this.symbol AND next.minute_start = this.minute_start + INTERVAL 1 MINUTE
    WHERE this.minute_start >= TIMESTAMP '2025-03-05'"""


@pytest.fixture
def run(spark, odd_dir):
    """Run a query, compare the columns selected by `sql` against DuckDB, and return the full result."""

    def run_and_compare(name: str, sql: str) -> pa.Table:
        result = discover_queries()[name](spark, odd_dir).toArrow()
        expected = connect(odd_dir).sql(prepend_shared_ctes(sql)).to_arrow_table()
        assert expected.num_rows > 0
        assert_tables_equal(result.select(expected.column_names), expected)
        return result

    return run_and_compare


def test_direction_scores_every_minute_with_nonzero_next_return(run):
    columns = "this.symbol, this.minute_start, next.log_return > 0 AS went_up"
    result = run(
        "next_minute_direction",
        f"SELECT {columns} {SCORED_CASES_SQL} AND next.log_return <> 0",
    )
    assert result["up_probability"].to_pandas().between(0, 1).all()


def test_volatility_forecast_covers_every_minute_with_next_return(run):
    columns = "this.symbol, this.minute_start, abs(next.log_return) AS actual_move"
    result = run("volatility_forecast", f"SELECT {columns} {SCORED_CASES_SQL}")
    assert result["forecast_move"].to_pandas().between(0, 0.1).all()


def test_every_symbol_with_at_least_ten_returns_is_clustered(run):
    sql = """SELECT symbol, sqrt(avg(log_return ** 2)) AS volatility, avg((log_return = 0)::INTEGER) AS flat_share
             FROM minute_returns GROUP BY symbol HAVING count(*) >= 10"""
    assert set(run("symbol_clusters", sql)["cluster_no"].to_pylist()) == {0, 1, 2, 3}


def test_market_factor_loadings_attain_largest_singular_value(run, odd_dir):
    result = run(
        "market_factor_loadings",
        "SELECT symbol, count(*) AS return_count FROM minute_returns GROUP BY ALL",
    )
    returns = (
        connect(odd_dir).sql(prepend_shared_ctes("SELECT * FROM minute_returns")).df()
    )
    matrix = returns.pivot(
        index="minute_start", columns="symbol", values="log_return"
    ).fillna(0)
    factor_returns = (
        matrix[result["symbol"].to_pylist()].to_numpy() @ result["loading"].to_numpy()
    )
    assert np.linalg.norm(factor_returns) == pytest.approx(np.linalg.norm(matrix, 2))


def test_every_new_tick_gets_one_bounded_score(run):
    result = run(
        "tick_anomaly_scores",
        "SELECT * EXCLUDE (is_new) FROM merged_ticks WHERE is_new",
    )
    assert result["anomaly_score"].to_pandas().between(0, 1000).all()


def test_per_symbol_sample_has_expected_size_and_no_duplicates(run):
    sql = """SELECT symbol, unnest(range(1, least(count(*), 200) + 1))::INTEGER AS draw_no, count(*) AS symbol_ticks
             FROM valid_ticks GROUP BY symbol"""
    sampled = (
        run("sample_ticks_per_symbol", sql)
        .drop_columns(["draw_no", "symbol_ticks"])
        .to_pandas()
    )
    assert not sampled.duplicated().any()
