"""Tests that evaluate the models on held-out data."""

import math
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.compare import connect
from tests.rows import at, make_df, collect_rows, make_ticks_df
from tickloom import schemas
from tickloom.models import anomalies, clusters, forecasts
from tickloom.operators.bars import minute_returns
from tickloom.plans.catalog import prepend_shared_ctes
from tickloom.plans.learning import queries

JOIN_KEYS = ["symbol", "minute_start"]
CUTOFF = pd.Timestamp(queries.SCORE_FROM).tz_localize(None)


@pytest.fixture(scope="module")
def cases(sample_dir):
    """Minute returns that have a next-minute return, with the rolling mean of the last ten absolute returns."""
    sql = """SELECT *, lead(log_return) OVER series AS next_return,
                    avg(abs(log_return)) OVER (series ROWS 9 PRECEDING) AS recent
             FROM minute_returns WINDOW series AS (PARTITION BY symbol ORDER BY minute_start)
             QUALIFY lead(minute_start) OVER series = minute_start + INTERVAL 1 MINUTE"""
    return connect(sample_dir).sql(prepend_shared_ctes(sql)).df()


def join_with_expected(scored_df, expected: pd.DataFrame) -> pd.DataFrame:
    actual = (
        scored_df.toArrow()
        .to_pandas()
        .assign(minute_start=lambda pdf: pdf["minute_start"].dt.tz_localize(None))
    )
    joined = actual.merge(expected, on=JOIN_KEYS, validate="one_to_one")
    assert len(joined) == len(actual) == len(expected) > 1000
    return joined


def test_direction_model_is_no_worse_than_per_sign_base_rates(spark, sample_dir, cases):
    nonzero = cases[cases["next_return"] != 0].assign(
        sign=lambda pdf: np.sign(pdf["log_return"])
    )
    train = nonzero[nonzero["minute_start"] + pd.Timedelta(minutes=1) < CUTOFF]
    scored = join_with_expected(
        queries.next_minute_direction(spark, sample_dir),
        nonzero[nonzero["minute_start"] >= CUTOFF],
    )
    base_rates = scored["sign"].map(
        (train["next_return"] > 0).groupby(train["sign"]).mean()
    )
    assert scored["went_up"].equals(scored["next_return"] > 0)
    assert ((scored["up_probability"] - scored["went_up"]) ** 2).mean() <= (
        (base_rates - scored["went_up"]) ** 2
    ).mean() + 0.001


def test_move_forecast_beats_rolling_mean_baseline(spark, sample_dir, cases):
    scored = join_with_expected(
        queries.volatility_forecast(spark, sample_dir),
        cases[cases["minute_start"] >= CUTOFF],
    )
    np.testing.assert_allclose(
        scored["actual_move"], scored["next_return"].abs(), atol=1e-15
    )
    assert scored["forecast_move"].between(0, 0.02).all()
    mae = (
        scored[["forecast_move", "recent"]]
        .sub(scored["actual_move"], axis=0)
        .abs()
        .mean()
    )
    assert mae["forecast_move"] < 0.98 * mae["recent"]


@pytest.fixture(scope="module")
def walk(spark):
    prices = 100 * np.exp(np.cumsum(np.random.default_rng(4).normal(0, 0.001, 120)))
    return make_ticks_df(
        spark, [("A", float(price), 60 * minute) for minute, price in enumerate(prices)]
    )


def test_future_ticks_do_not_leak_into_training_examples_or_features(walk):
    def build_examples_before(minute: int):
        return forecasts.build_minute_examples(
            minute_returns(walk.where(col("event_time") < at(60 * minute)))
        )

    train_df, test_df = forecasts.split_train_test(build_examples_before(120), at(3600))
    assert sorted(collect_rows(train_df)) == sorted(
        collect_rows(build_examples_before(60))
    )
    assert set(
        collect_rows(forecasts.split_train_test(build_examples_before(90), at(3600))[1])
    ) < set(collect_rows(test_df))


def test_models_fall_back_to_priors_without_training_data(walk, tmp_path):
    examples_df = forecasts.build_minute_examples(minute_returns(walk))
    forecasts.train_direction(examples_df.limit(0), f"{tmp_path}/direction")
    forecasts.train_move(examples_df.limit(0), f"{tmp_path}/move")
    directions = forecasts.score_direction(
        examples_df, f"{tmp_path}/direction"
    ).toPandas()
    assert directions["up_probability"].tolist() == pytest.approx([0.5] * 118)
    moves = forecasts.score_move(examples_df, f"{tmp_path}/move").toPandas()
    assert moves["forecast_move"].mean() == pytest.approx(
        moves["actual_move"].mean(), rel=0.2
    )


def get_cluster_assignments(spark, points) -> list[int]:
    features_df = make_df(
        spark, "symbol string, volatility double, flat_share double", points
    )
    return [
        label
        for (label,) in collect_rows(
            clusters.cluster_symbols(features_df).orderBy("symbol"), "cluster_no"
        )
    ]


def spread(points: np.ndarray, labels) -> float:
    labels = np.array(labels)
    return sum(
        ((points[labels == n] - points[labels == n].mean(axis=0)) ** 2).sum()
        for n in set(labels)
    )


def test_clustering_is_near_optimal_and_deterministic(spark):
    raw_points = np.random.default_rng(6).random((8, 2)) ** 3 * [0.01, 1]
    rows = [(f"S{n}", *map(float, point)) for n, point in enumerate(raw_points)]
    labels = get_cluster_assignments(spark, rows)
    points = (raw_points - raw_points.mean(axis=0)) / raw_points.std(axis=0)
    assert set(labels) == {0, 1, 2, 3} and labels == get_cluster_assignments(
        spark, rows[::-1]
    )
    assert spread(points, labels) <= 1.1 * min(
        spread(points, (0, *rest)) for rest in product(range(4), repeat=7)
    )


def test_cluster_count_does_not_exceed_distinct_points(spark):
    first, second, third = get_cluster_assignments(
        spark, [("A", 0.001, 0.1), ("B", 0.001, 0.1), ("C", 0.002, 0.1)]
    )
    assert first == second != third


def test_anomaly_scoring_flags_only_injected_anomalies(spark, tmp_path):
    rng = np.random.default_rng(8)
    prices = (100 * np.exp(np.cumsum(rng.normal(0, 0.0005, 500)))).tolist()
    rows = [
        ("A", price, at(5 * n + (900 if n >= 470 else 0)), 0, n)
        for n, price in enumerate(prices)
    ]
    multipliers = {420: 1.2, 440: 0.0, 450: math.inf}
    history_df = make_df(spark, schemas.TICK_SCHEMA, rows[:400])
    incoming_rows = [
        (symbol, price * multipliers.get(offset, 1), *rest, offset)
        for symbol, price, *rest, offset in rows[390:]
    ]
    new_symbol_rows = [
        ("NEW", price, at(5 * n), 1, 1000 + n)
        for n, price in enumerate([2.0, 2.001, 3.0])
    ]
    late_rows = [("A", prices[100], at(502), 1, 2000)]

    anomalies.train_profiles(history_df, f"{tmp_path}/profiles")
    arrivals_df = make_df(
        spark, schemas.TICK_SCHEMA, incoming_rows * 2 + new_symbol_rows + late_rows
    )
    scored_df = anomalies.score_ticks(arrivals_df, history_df, f"{tmp_path}/profiles")
    reasons = collect_rows(scored_df, "log_offset", "reason")
    assert sorted(offset for offset, _ in reasons) == [
        *range(400, 500),
        1000,
        1001,
        1002,
        2000,
    ]
    assert {offset: reason for offset, reason in reasons if reason} == {
        420: "price_step",
        440: "impossible_price",
        450: "impossible_price",
        470: "long_silence",
        1002: "price_step",
    }


def test_tick_after_end_of_minute_price_outlier_is_not_anomalous(spark, tmp_path):
    prices = [100.0 + n % 2 for n in range(60)] + [50.0, 100.0, 101.0, 500.0, 500.0]
    rows = [
        ("A", price, at(5 * min(n, 63)), 0, min(n, 63))
        for n, price in enumerate(prices)
    ]
    history_df = make_df(spark, schemas.TICK_SCHEMA, rows)
    arrivals_df = make_df(spark, schemas.TICK_SCHEMA, [("A", 101.0, at(360), 0, 99)])
    anomalies.train_profiles(history_df, f"{tmp_path}/profiles")
    assert collect_rows(
        anomalies.score_ticks(arrivals_df, history_df, f"{tmp_path}/profiles"),
        "price_score",
    ) == [(0.0,)]
