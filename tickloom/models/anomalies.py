"""Unsupervised anomaly scoring of new ticks against each symbol's typical price steps and inter-arrival times."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    greatest,
    least,
    lit,
    log,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from tickloom.functions.clock import MINUTE, floor_timestamp, seconds_between
from tickloom.functions.numbers import is_finite
from tickloom.operators.cleaning import deduplicate_ticks, positive_ticks
from tickloom.operators.ordered import with_running_aggregates, highest
from tickloom.operators.series import with_tick_deltas
from tickloom.schemas import SERIES_ORDER, TICK_COLUMNS
from tickloom.sources.files import read_parquet, write_parquet
from tickloom.workspace import broadcast_if_small

PROFILE_SCHEMA = "symbol string, steps bigint, usual_step double, usual_wait double, wait_spread double"
MIN_STEPS = 30
ALERT_SCORE = 6.0
MAX_SCORE = 1000.0
# Lower bounds for the fitted scales, so that a flat or perfectly regular history does not make every tick an alert.
STEP_SIZE_FLOOR = 1e-5
WAIT_SPREAD_FLOOR = 0.5


def train_profiles(ticks: DataFrame, path: str, min_steps: int = MIN_STEPS) -> None:
    """Compute and save a baseline profile for each symbol with enough positive-price ticks.

    The baselines use percentiles so that bad prints and outages in the history do not skew them.
    """
    deltas = with_tick_deltas(ticks).where(col("log_return").isNotNull())
    wait_percentiles = percentile_approx(log1p("elapsed_seconds"), [0.5, 0.9], 200)
    step_p90 = percentile_approx(
        _time_scaled_step(col("log_return"), col("elapsed_seconds")), 0.9, 200
    )
    profiles = deltas.groupBy("symbol").agg(
        count("*").alias("steps"),
        greatest(step_p90, lit(STEP_SIZE_FLOOR)).alias("usual_step"),
        wait_percentiles[0].alias("usual_wait"),
        greatest(
            wait_percentiles[1] - wait_percentiles[0], lit(WAIT_SPREAD_FLOOR)
        ).alias("wait_spread"),
    )
    write_parquet(profiles.where(col("steps") >= min_steps), path)


def score_ticks(
    new_ticks: DataFrame,
    history: DataFrame,
    path: str,
    alert_score: float = ALERT_SCORE,
) -> DataFrame:
    """Score each valid tick in `new_ticks` that is not already in `history`, using the profiles saved at `path`.

    `price_score` is the smaller of the steps from the two preceding ticks, in multiples of `usual_step`, so the tick
    that reverts a bad print is not flagged. `rhythm_score` measures how much longer than usual the preceding gap was.
    `anomaly_score` is the greater of the two, and `reason` gives the cause when it reaches `alert_score`.
    Symbols without a profile fall back to the median of all profiles.
    """
    ticks_with_lags = _with_previous_two_ticks(new_ticks, history).where("is_new")
    profiles = read_parquet(new_ticks.sparkSession, path, PROFILE_SCHEMA)
    stat_columns = ("usual_step", "usual_wait", "wait_spread")
    symbol_profiles = profiles.select("symbol", struct(*stat_columns).alias("own"))
    median_profile = profiles.select(
        struct(*(percentile_approx(name, 0.5).alias(name) for name in stat_columns))
    )
    baseline = coalesce("own", median_profile.scalar())

    def step_from(lag_column: str) -> Column:
        log_return = log("price") - log(f"{lag_column}.price")
        return _time_scaled_step(
            log_return, seconds_between(f"{lag_column}.event_time", "event_time")
        )

    step_score = least(step_from("previous"), step_from("before_previous")) / col(
        "usual.usual_step"
    )
    log_wait = log1p(seconds_between("previous.event_time", "event_time"))
    wait_score = (log_wait - col("usual.usual_wait")) / col("usual.wait_spread")
    reason = (
        when(~_is_valid_price(), "impossible_price")
        .when(
            col("price_score") >= greatest("rhythm_score", lit(alert_score)),
            "price_step",
        )
        .when(col("rhythm_score") >= alert_score, "long_silence")
    )
    return (
        ticks_with_lags.join(symbol_profiles, "symbol", "left")
        .withColumn("usual", baseline)
        .select(
            *TICK_COLUMNS,
            when(_is_valid_price(), _clamp_score(step_score))
            .otherwise(MAX_SCORE)
            .alias("price_score"),
            _clamp_score(wait_score).alias("rhythm_score"),
        )
        .withColumns(
            {"anomaly_score": greatest("price_score", "rhythm_score"), "reason": reason}
        )
    )


def _with_previous_two_ticks(new_ticks: DataFrame, history: DataFrame) -> DataFrame:
    """Union new ticks with the history that could precede them, and add each row's two previous positive-price ticks.

    The history is pruned to the minutes in which a symbol has new ticks, plus the last two ticks of all other minutes.
    """
    minute = floor_timestamp("event_time", MINUTE).alias("minute")
    new_minutes = broadcast_if_small(new_ticks.select("symbol", minute).distinct())
    same_minute = history.select("*", minute).join(
        new_minutes, ["symbol", "minute"], "left_semi"
    )
    tick_struct = struct(*SERIES_ORDER)
    latest_first = Window.partitionBy("symbol", "minute").orderBy(
        *(desc(column) for column in SERIES_ORDER)
    )
    ranked = (
        positive_ticks(history)
        .select(*TICK_COLUMNS, minute)
        .withColumn("age", dense_rank().over(latest_first))
    )
    pruned_history = same_minute.select(*TICK_COLUMNS).union(
        ranked.where(col("age") <= 2).select(*TICK_COLUMNS)
    )
    series = (
        pruned_history.withColumn("is_new", lit(False))
        .unionByName(deduplicate_ticks(new_ticks).withColumn("is_new", lit(True)))
        .groupBy(*TICK_COLUMNS)
        .agg(F.min("is_new").alias("is_new"))
    )
    for name, source_column in (
        ("previous", tick_struct),
        ("before_previous", col("previous")),
    ):
        latest = highest(when(_is_valid_price(), source_column))
        series = with_running_aggregates(
            series, ["symbol"], SERIES_ORDER, before={name: latest}
        )
    return series


def _time_scaled_step(log_return: Column, seconds: Column) -> Column:
    """Scale the absolute return by the square root of elapsed time (at least one second), as for a random walk."""
    return F.abs(log_return) / sqrt(greatest(seconds, lit(1.0)))


def _is_valid_price() -> Column:
    return is_finite(col("price")) & (col("price") > 0)


def _clamp_score(score: Column) -> Column:
    """Clamp the score to [0, MAX_SCORE]. A null score (no previous tick or baseline) becomes 0."""
    return least(greatest(score, lit(0.0)), lit(MAX_SCORE))
