"""Check code paths that the built-in queries only take on large data against NumPy and pandas references."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.rows import at, make_df, collect_rows, make_ticks_df
from tickloom.operators import bars, comovement, quality

CLOSES_SCHEMA = "symbol string, minute_start timestamp, close_price double"
RETURNS_SCHEMA = "symbol string, minute_start timestamp, log_return double"


def make_returns_df(spark, matrix: pd.DataFrame):
    """Build a returns DataFrame from a minute-by-symbol matrix, where NaN marks a missing return."""
    rows = [
        (symbol, at(60 * minute), value)
        for (minute, symbol), value in matrix.stack().dropna().items()
    ]
    return make_df(spark, RETURNS_SCHEMA, rows)


@pytest.fixture(scope="module")
def matrix():
    """Three days of returns for 12 symbols, with gaps and a common factor. S00 is constant where it overlaps S01."""
    rng = np.random.default_rng(5)
    minutes = np.sort(rng.choice(3 * 1440, 200, replace=False))
    values = 0.002 * (
        rng.normal(size=(200, 1)) * rng.uniform(-1, 2, 12) + rng.normal(size=(200, 12))
    )
    values[rng.random(values.shape) < 0.4] = np.nan
    values[:, 0] = np.where(np.isnan(values[:, 1]), values[:, 0], 0.001)
    return pd.DataFrame(
        values, index=minutes.tolist(), columns=[f"S{n:02d}" for n in range(12)]
    )


def test_correlations_aggregate_across_blocks_and_days(spark, matrix):
    actual = comovement.compute_correlations(
        make_returns_df(spark, matrix), block_size=4
    ).toPandas()
    actual = actual.set_index(["symbol_a", "symbol_b"])
    assert len(actual) == 12 * 11 / 2 and np.isnan(
        actual.loc[("S00", "S01"), "correlation"]
    )
    for (a, b), row in actual.drop(("S00", "S01")).iterrows():
        assert row["shared_minutes"] == len(matrix[[a, b]].dropna())
        assert row["correlation"] == pytest.approx(matrix[a].corr(matrix[b]), abs=1e-12)


@pytest.mark.parametrize("symbols", [1, 2, 12, 150])
def test_market_factor_is_the_leading_singular_vector(spark, symbols):
    rng = np.random.default_rng(symbols)
    values = 0.001 * (
        rng.normal(size=(60, 1)) * rng.uniform(-0.5, 1, symbols)
        + rng.normal(size=(60, symbols))
    )
    matrix = pd.DataFrame(values).add_prefix("S").mask(rng.random(values.shape) < 0.3)
    actual = (
        comovement.compute_factor_loadings(make_returns_df(spark, matrix))
        .toPandas()
        .set_index("symbol")
        .loc[matrix.columns]
    )
    loadings = actual["loading"].to_numpy()
    dense = matrix.fillna(0).to_numpy()
    assert actual["return_count"].tolist() == matrix.count().tolist()
    assert loadings @ loadings == pytest.approx(1) and loadings.sum() >= 0
    assert np.linalg.norm(dense @ loadings) == pytest.approx(np.linalg.norm(dense, 2))


def test_market_factor_has_unit_norm_for_zero_returns(spark):
    zero_returns = pd.DataFrame(0.0, index=range(3), columns=["A", "B", "C", "D"])
    assert (
        collect_rows(
            comovement.compute_factor_loadings(make_returns_df(spark, zero_returns)),
            "loading",
        )
        == [(0.5,)] * 4
    )


@pytest.mark.parametrize("one_task_prices", [0, 38, 1000])
def test_sigma_clipping_matches_on_single_task_and_join_paths(spark, one_task_prices):
    heavy_tailed_prices = (
        [100 + n / 100 for n in range(36)] + [100.1] * 9 + [103, 130, 1000]
    )
    prices = {"tails": heavy_tailed_prices, "flat": [0.1] * 7, "lone": [-3.0]}
    expected = {}
    for symbol, values in prices.items():
        remaining, iterations = np.array(values), 0
        while (
            is_outlier := abs(remaining - remaining.mean())
            > 3 * remaining.std() + 1e-9 * abs(remaining.mean())
        ).any():
            remaining = remaining[~is_outlier]
            iterations = iterations + 1
        expected[symbol] = (
            len(values),
            len(remaining),
            pytest.approx(remaining.mean()),
            iterations,
        )
    assert expected["tails"][-1] == 3
    ticks = make_ticks_df(
        spark,
        [
            (symbol, float(price), 5)
            for symbol, values in prices.items()
            for price in values
        ],
    )
    actual = quality.sigma_clipped_means(ticks, one_task_prices=one_task_prices)
    assert {
        row[0]: row[1:] for row in collect_rows(actual.drop("hour_start"))
    } == expected


@pytest.mark.parametrize("weight", [0.01, 0.1, 0.9])
def test_ema_carries_over_between_blocks(spark, weight):
    closes = pd.Series(np.exp(np.random.default_rng(1).normal(0, 3, 1500)))
    rows = [("A", at(180 * i), close) for i, close in closes.items()]
    actual = bars.with_ema(make_df(spark, CLOSES_SCHEMA, rows), weight)
    expected = closes.ewm(alpha=weight, adjust=False).mean()
    np.testing.assert_allclose(
        actual.orderBy("minute_start").toPandas()["ema"], expected, rtol=1e-11
    )


def test_stuck_price_runs_span_gaps_but_end_on_price_change(spark):
    before = [("A", 1.0, second) for second in range(0, 61, 5)]
    after = [("A", 1.0, 600 + 7 * n) for n in range(12)]
    across_gap = [("B", 2.0, second) for second in (*range(6), *range(9000, 9006))]
    too_short = [("C", 3.0, second) for second in range(30, 90)]
    ticks = make_ticks_df(
        spark, [*before, ("A", 5.0, 300), *after, *across_gap, *too_short]
    )
    assert sorted(collect_rows(quality.find_stuck_price_runs(ticks.union(ticks)))) == [
        ("A", at(0), at(60), 1.0, 13),
        ("A", at(600), at(677), 1.0, 12),
        ("B", at(0), at(9005), 2.0, 12),
    ]


def test_downsample_is_idempotent(spark):
    rng = np.random.default_rng(2)
    ticks = make_ticks_df(
        spark,
        [("A", float(rng.integers(5)), int(rng.integers(1800))) for _ in range(300)],
    )
    downsampled = bars.downsample(ticks)
    assert sorted(collect_rows(bars.downsample(downsampled))) == sorted(
        collect_rows(downsampled)
    )


def test_ema_matches_pandas_on_a_year_of_minute_bars(spark):
    prices = pd.Series(
        100 + np.random.default_rng(1).normal(size=525_600).cumsum() / 100
    )
    minutes = pd.date_range(at(0), periods=len(prices), freq="min")
    table = pa.table(
        {"symbol": ["A"] * len(prices), "minute_start": minutes, "close_price": prices}
    )
    closes = spark.createDataFrame(table)
    ema = bars.with_ema(closes).orderBy("minute_start").toArrow()["ema"].to_numpy()
    np.testing.assert_allclose(
        ema, prices.ewm(alpha=0.1, adjust=False).mean(), rtol=1e-9
    )
