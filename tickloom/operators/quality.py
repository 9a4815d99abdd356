"""Data quality checks for a price feed: outliers, gaps, stuck prices and missing symbols."""

from datetime import timedelta
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lag,
    lead,
    lit,
    pandas_udf,
    sort_array,
    sqrt,
    struct,
    when,
)

from tickloom.functions.clock import (
    HOUR,
    MINUTE,
    floor_timestamp,
    to_micros,
    micros_between,
    seconds_between,
    shift,
)
from tickloom.functions.kernels import clip_to_the_end
from tickloom.functions.numbers import exceeds_tolerance
from tickloom.operators.bars import first_price, last_price
from tickloom.operators.ordered import with_running_aggregates, runs, total
from tickloom.operators.views import SUMMARY_SPAN
from tickloom.schemas import SERIES_ORDER, TICK_COLUMNS
from tickloom.workspace import (
    truncate_lineage,
    broadcast_if_small,
    materialize_to_parquet,
)

PRICE_TOLERANCE = 0.02
MAX_SILENCE = 2 * MINUTE
# Fraction of the mean added to the clipping radius, so that rounding error alone never clips a price.
CLIP_EPSILON = 1e-9
# Maximum number of distinct prices per symbol and hour to process in a single task.
MAX_PRICES_PER_TASK = 20_000

_HOUR_KEY = ["symbol", "hour_start"]


def price_outliers(
    ticks: DataFrame, tolerance: float = PRICE_TOLERANCE, min_ticks: int = 3
) -> DataFrame:
    """Return the distinct ticks that deviate by more than `tolerance` from the median for their symbol and minute.

    Uses the exact lower median, computed from running counts of distinct prices and only for minutes whose price
    range is wide enough to contain an outlier. Expects finite prices; duplicates are allowed.
    """
    keys = ["symbol", "minute"]
    price = col("price")
    low = col("low")
    high = col("high")
    ticks = ticks.select(
        *TICK_COLUMNS, floor_timestamp("event_time", MINUTE).alias("minute")
    )
    price_ranges = ticks.groupBy(*keys).agg(
        F.min(price).alias("low"), F.max(price).alias("high")
    )
    candidate_minutes = price_ranges.where(
        (low <= 0)
        | exceeds_tolerance(high, low, tolerance)
        | exceeds_tolerance(low, high, tolerance)
    )
    candidate_ticks = ticks.join(
        broadcast_if_small(candidate_minutes.select(*keys)), keys, "left_semi"
    )

    price_counts = (
        candidate_ticks.distinct()
        .groupBy(*keys, "price")
        .agg(count("*").alias("ticks"))
    )
    running_count = total(col("ticks"))
    ranked = with_running_aggregates(
        price_counts,
        keys,
        ["price"],
        before={"below": running_count},
        after={"above": running_count},
    )
    tick_count = col("below") + col("ticks") + col("above")
    is_median = (2 * col("below") < tick_count) & (2 * col("above") <= tick_count)
    medians = ranked.where(is_median & (tick_count >= min_ticks) & (price > 0)).select(
        *keys, price.alias("median_price")
    )
    return (
        ticks.join(broadcast_if_small(medians), keys)
        .where(exceeds_tolerance(price, col("median_price"), tolerance))
        .select(*TICK_COLUMNS, "median_price")
        .distinct()
    )


def sigma_clipped_means(
    ticks: DataFrame,
    deviations: float = 3.0,
    one_task_prices: int = MAX_PRICES_PER_TASK,
) -> DataFrame:
    """Compute the mean price per symbol and hour after iterative sigma clipping at `deviations` standard deviations.

    Groups with at most `one_task_prices` distinct prices are clipped in a single task. Larger groups are clipped
    with joins and aggregations, one iteration at a time, until they converge or become small enough.
    """
    if deviations < 1:
        raise ValueError("Clipping at less than one deviation could drop every price.")
    hour_start = floor_timestamp("event_time", HOUR).alias("hour_start")
    price_counts = truncate_lineage(
        ticks.groupBy("symbol", hour_start, "price").agg(count("*").alias("ticks"))
    )
    tick_counts = price_counts.groupBy(*_HOUR_KEY).agg(
        F.sum("ticks").alias("tick_count")
    )
    results = []
    while True:
        completed_rounds = len(results)
        group_stats = price_counts.groupBy(*_HOUR_KEY).agg(
            count("*").alias("size"),
            F.sum("ticks").alias("kept_count"),
            _weighted_mean(),
        )
        large_groups = broadcast_if_small(
            group_stats.where(col("size") > one_task_prices)
        )
        small_group_results = _clip_in_tasks(
            price_counts.join(large_groups, _HOUR_KEY, "left_anti"),
            deviations,
            completed_rounds,
        )
        if large_groups.isEmpty():
            results.append(small_group_results)
            break
        converged, price_counts = _clip_once(price_counts, large_groups, deviations)
        results.append(
            small_group_results.unionByName(
                converged.withColumn("rounds", lit(completed_rounds))
            )
        )
    return tick_counts.join(reduce(DataFrame.unionByName, results), _HOUR_KEY)


def _weighted_mean() -> Column:
    return (F.sum(col("price") * col("ticks")) / F.sum("ticks")).alias("clipped_mean")


def _clip_once(
    price_counts: DataFrame, group_stats: DataFrame, deviations: float
) -> tuple[DataFrame, DataFrame]:
    """Run one clipping iteration and return the converged groups and the remaining prices of the other groups."""
    distance = F.abs(col("price") - col("clipped_mean"))
    stddev = sqrt(F.sum(distance * distance * col("ticks")) / col("kept_count"))
    radius = deviations * stddev + CLIP_EPSILON * F.abs("clipped_mean")
    bounds = broadcast_if_small(
        price_counts.join(group_stats, _HOUR_KEY)
        .groupBy(*_HOUR_KEY, "kept_count", "clipped_mean")
        .agg(radius.alias("radius"), F.max(distance).alias("farthest"))
    )
    has_outliers = col("farthest") > col("radius")
    remaining = (
        price_counts.join(bounds.where(has_outliers), _HOUR_KEY)
        .where(distance <= col("radius"))
        .select(*price_counts.columns)
    )
    return bounds.where(~has_outliers).drop(
        "radius", "farthest"
    ), materialize_to_parquet(remaining)


def _clip_in_tasks(
    price_counts: DataFrame, deviations: float, completed_rounds: int
) -> DataFrame:
    @pandas_udf("kept_count bigint, clipped_mean double, rounds int")
    def clip(prices: pd.Series, counts: pd.Series) -> pd.DataFrame:
        results = [
            clip_to_the_end(*group, deviations, CLIP_EPSILON)
            for group in zip(prices, counts)
        ]
        return pd.DataFrame(results, columns=["kept_count", "clipped_mean", "rounds"])

    hourly_prices = price_counts.groupBy(*_HOUR_KEY).agg(
        sort_array(collect_list(struct("price", "ticks"))).alias("levels")
    )
    clipped = hourly_prices.select(
        *_HOUR_KEY, clip("levels.price", "levels.ticks").alias("outcome")
    )
    return clipped.select(*_HOUR_KEY, "outcome.*").withColumn(
        "rounds", col("rounds") + completed_rounds
    )


def feed_gaps(ticks: DataFrame, max_silence: timedelta = MAX_SILENCE) -> DataFrame:
    """Find gaps longer than `max_silence` between consecutive ticks of a symbol.

    Such a gap cannot fit in a time bucket of that length, so only each bucket's first and last times are compared.
    """
    buckets = ticks.groupBy("symbol", floor_timestamp("event_time", max_silence)).agg(
        F.min("event_time").alias("gap_end"), F.max("event_time").alias("last")
    )
    return (
        buckets.withColumn(
            "gap_start",
            lag("last").over(Window.partitionBy("symbol").orderBy("gap_end")),
        )
        .where(micros_between("gap_start", "gap_end") > to_micros(max_silence))
        .select(
            "symbol",
            "gap_start",
            "gap_end",
            seconds_between("gap_start", "gap_end").alias("gap_seconds"),
        )
    )


def find_stuck_price_runs(
    ticks: DataFrame, min_ticks: int = 12, min_span: timedelta = MINUTE
) -> DataFrame:
    """Find runs in which a symbol's price is unchanged for at least `min_ticks` ticks and at least `min_span`.

    Such a run cannot fit in a period of length `min_span`, so one period's close must equal the next period's open.
    Only chains of periods linked this way are searched. Expects finite prices; duplicates are allowed.
    """
    if min_span <= timedelta(0):
        raise ValueError("The least span must be positive.")
    ticks = ticks.select(
        *TICK_COLUMNS, floor_timestamp("event_time", min_span).alias("period")
    )
    period_window = Window.partitionBy("symbol").orderBy("period")
    continuation_flags = {
        "continues": lag("close").over(period_window).eqNullSafe(col("open")),
        "is_continued": lead("open").over(period_window).eqNullSafe(col("close")),
    }
    candidate_periods = (
        ticks.groupBy("symbol", "period")
        .agg(first_price().alias("open"), last_price().alias("close"))
        .withColumns(continuation_flags)
        .withColumn("chain", count_if(~col("continues")).over(period_window))
        .where(col("continues") | col("is_continued"))
        .select("symbol", "period", "chain")
    )
    candidate_ticks = ticks.join(
        broadcast_if_small(candidate_periods), ["symbol", "period"]
    ).distinct()
    return (
        runs(candidate_ticks, ["symbol", "chain"], SERIES_ORDER, "price", min_ticks)
        .select(
            "symbol",
            col("first.event_time").alias("run_start"),
            col("last.event_time").alias("run_end"),
            "price",
            col("length").alias("tick_count"),
        )
        .where(micros_between("run_start", "run_end") >= to_micros(min_span))
    )


def compute_symbol_coverage(
    ticks: DataFrame, pairs: DataFrame, live_span: timedelta = SUMMARY_SPAN
) -> DataFrame:
    """Return every listed or observed symbol with its `feed_state`: `unlisted`, `silent`, `live` or `stale`."""
    symbol_stats = ticks.groupBy("symbol").agg(
        count("*").alias("tick_count"), F.max("event_time").alias("last_event")
    )
    live_cutoff = ticks.select(shift(F.max("event_time"), -live_span)).scalar()
    feed_state = (
        when(col("listed").isNull(), "unlisted")
        .when(col("last_event").isNull(), "silent")
        .when(col("last_event") >= live_cutoff, "live")
        .otherwise("stale")
    )
    return symbol_stats.join(
        pairs.select("symbol", lit(True).alias("listed")), "symbol", "full"
    ).select(
        "symbol",
        feed_state.alias("feed_state"),
        coalesce("tick_count", lit(0)).alias("tick_count"),
        "last_event",
    )
