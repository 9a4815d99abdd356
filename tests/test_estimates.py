"""Check approximate aggregations and sampling against exact results."""

from collections import Counter

import numpy as np
import pytest

from tests.compare import connect
from tests.rows import at, make_df, collect_rows, make_ticks_df
from tickloom import schemas
from tickloom.operators import history, sketches
from tickloom.plans.catalog import prepend_shared_ctes
from tickloom.plans.estimates import queries

VALID_ROWS_SQL = "FROM stored_rows WHERE symbol IS NOT NULL AND event_time IS NOT NULL AND NOT isnan(price)"


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_reference_sql(data_dir: str, sql: str) -> list[tuple]:
    return connect(data_dir).sql(prepend_shared_ctes(sql)).fetchall()


def index_by_period(df) -> dict[tuple, tuple]:
    """Index rows by their first two columns, converting the second to a naive timestamp to match DuckDB."""
    return {
        (name, start and start.replace(tzinfo=None)): tuple(rest)
        for name, start, *rest in collect_rows(df)
    }


def assert_within_rank_error(
    values: list[float], estimates: dict[float, float], relative_error: float
) -> None:
    values, count = np.array(values), len(values)
    for quantile, estimate in estimates.items():
        assert (values < estimate).sum() <= (quantile + relative_error) * count + 1
        assert (values <= estimate).sum() >= (quantile - relative_error) * count - 1


def test_price_quantiles_are_within_rank_error(spark, data_dir):
    daily_prices = run_reference_sql(
        data_dir,
        f"SELECT symbol, event_time::DATE, list(price) {VALID_ROWS_SQL} AND isfinite(price) GROUP BY ALL",
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(queries.approx_price_quantiles(spark, data_dir))
    }
    assert len(actual) == len(daily_prices)
    for symbol, day, prices in daily_prices:
        count, *estimates = actual[symbol, day]
        assert count == len(prices) and estimates == sorted(estimates)
        assert_within_rank_error(prices, dict(zip((0.05, 0.5, 0.95), estimates)), 0.002)


def test_append_delay_quantiles_are_within_rank_error(spark, data_dir):
    delay_expr = "(epoch_us(appended_at) - epoch_us(event_time)) / 1e6"
    sql = f"SELECT topic, date_trunc('hour', appended_at), list({delay_expr}) FROM tick_records GROUP BY ALL"
    hourly_delays = run_reference_sql(data_dir, sql)
    actual = index_by_period(queries.approx_append_delays(spark, data_dir))
    assert len(actual) == len(hourly_delays)
    for topic, hour, delays in hourly_delays:
        count, max_delay, *estimates = actual[topic, hour]
        assert (count, max_delay) == (len(delays), max(delays))
        assert_within_rank_error(
            delays, dict(zip((0.5, 0.95, 0.99), estimates)), 0.0005
        )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    expected = run_reference_sql(
        data_dir,
        f"""SELECT grain, CASE WHEN grain <> 'all' THEN date_trunc(grain, event_time) END, count(*),
                   count(DISTINCT (symbol, price, event_time, log_partition, log_offset)), count(DISTINCT symbol)
            FROM (SELECT *, unnest(['hour', 'day', 'all']) AS grain {VALID_ROWS_SQL}) GROUP BY ALL""",
    )
    actual = index_by_period(queries.approx_distinct_counts(spark, data_dir))
    assert len(actual) == len(expected)
    for grain, start, row_count, distinct_ticks, distinct_symbols in expected:
        assert actual[grain, start][0] == row_count
        assert actual[grain, start][1:] == pytest.approx(
            (distinct_ticks, distinct_symbols), rel=0.05, abs=2
        )


def test_top_symbols_are_exact_on_small_input(spark, data_dir):
    counts = dict(
        run_reference_sql(
            data_dir,
            "SELECT symbol, count(*) FROM tick_records WHERE topic = 'raw_events' GROUP BY ALL",
        )
    )
    actual = sorted(collect_rows(queries.approx_busiest_symbols(spark, data_dir)))
    top_counts = sorted(counts.values(), reverse=True)[:20]
    assert [
        (rank, counts[symbol], count, total) for rank, symbol, count, total in actual
    ] == [
        (rank, count, count, sum(counts.values()))
        for rank, count in enumerate(top_counts, 1)
    ]


def test_top_symbols_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    symbol_expr = "CASE WHEN id < 30000 THEN repeat('B', int(sqrt(id) / 40)) ELSE string(id) END AS symbol"
    ticks = spark.range(600_000).selectExpr(symbol_expr)
    true_counts = Counter("B" * int(np.sqrt(n) / 40) for n in range(30_000))
    actual = dict(
        collect_rows(sketches.estimate_top_symbols(ticks, 5), "symbol", "approx_count")
    )
    assert actual == {
        symbol: pytest.approx(count, abs=600) for symbol, count in true_counts.items()
    }


def test_sampling_is_uniform_deterministic_and_ignores_duplicates(spark):
    rows = [("busy", 1.0 + second, at(second), 0, second) for second in range(2000)]
    rows += [("quiet", 1.0, at(second), 1, second) for second in range(3)]
    sample = sorted(
        collect_rows(
            history.sample_per_symbol(make_df(spark, schemas.TICK_SCHEMA, rows))
        )
    )
    assert sample == sorted(
        collect_rows(
            history.sample_per_symbol(
                make_df(spark, schemas.TICK_SCHEMA, rows[::-1] + rows[:500] * 3)
            )
        )
    )
    assert {row[:5] for row in sample} <= set(rows)
    expected_ranks = [("busy", n, 2000) for n in range(1, 201)] + [
        ("quiet", n, 3) for n in (1, 2, 3)
    ]
    assert sorted((row[0], *row[5:]) for row in sample) == expected_ranks
    assert 75 <= sum(row[0] == "busy" and row[4] < 1000 for row in sample) <= 125


def test_different_seeds_produce_different_samples(spark):
    ticks = make_ticks_df(spark, [("A", 1.0, second) for second in range(100)])
    first_sample, second_sample = (
        set(collect_rows(history.sample_per_symbol(ticks, 10, seed), "log_offset"))
        for seed in (1, 2)
    )
    assert first_sample != second_sample
