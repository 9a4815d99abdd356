"""Approximate aggregations using mergeable sketches. Input is not deduplicated, so raw ticks are never shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    sort_array,
    transform,
    xxhash64,
)

from tickloom.functions.clock import (
    DAY,
    HOUR,
    floor_timestamp,
    seconds_between,
    to_utc_date,
)
from tickloom.functions.structs import make_struct
from tickloom.schemas import TICK_COLUMNS

# 2**14 registers give a standard error of 0.8% and use at most 16 KB.
HLL_BITS = 14
# Shard symbols across this many frequent-item sketches to parallelize the merge.
SKETCH_SHARDS = 16
TRACKED_PER_SHARD = 10_000


def daily_price_percentiles(ticks: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate the 5th, 50th and 95th price percentiles per symbol and day, within `rank_error` of the true rank."""
    return (
        ticks.groupBy("symbol", to_utc_date("event_time").alias("event_date"))
        .agg(
            F.count("*").alias("tick_count"),
            _approx_percentiles(col("price"), (5, 50, 95), rank_error),
        )
        .select("symbol", "event_date", "tick_count", "percentiles.*")
    )


def append_latency_percentiles(
    records: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate percentiles of the latency from event time to log append, in seconds, per topic and append hour."""
    latency = seconds_between("event_time", "appended_at")
    return (
        records.groupBy(
            "topic", floor_timestamp("appended_at", HOUR).alias("hour_start")
        )
        .agg(
            F.count("*").alias("tick_count"),
            F.max(latency).alias("max_delay"),
            _approx_percentiles(latency, (50, 95, 99), rank_error),
        )
        .select("topic", "hour_start", "tick_count", "max_delay", "percentiles.*")
    )


def build_hourly_sketches(ticks: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of distinct ticks and symbols for each hour.

    Symbols are hashed first because the sketch ignores empty strings.
    """
    return ticks.groupBy(floor_timestamp("event_time", HOUR).alias("hour_start")).agg(
        F.count("*").alias("row_count"),
        hll_sketch_agg(xxhash64(*TICK_COLUMNS), HLL_BITS).alias("ticks"),
        hll_sketch_agg(xxhash64("symbol"), HLL_BITS).alias("symbols"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ticks and symbols per hour, per day and overall, using only `build_hourly_sketches` output."""
    aggregates = [
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        hll_sketch_estimate(hll_union_agg("ticks")).alias("approx_ticks"),
        hll_sketch_estimate(hll_union_agg("symbols")).alias("approx_symbols"),
    ]
    periods = array(
        make_struct(grain=lit("hour"), period_start=col("hour_start")),
        make_struct(grain=lit("day"), period_start=floor_timestamp("hour_start", DAY)),
    )
    period_counts = (
        sketches.select("*", inline(periods))
        .groupBy("grain", "period_start")
        .agg(*aggregates)
    )
    return period_counts.unionByName(
        sketches.agg(lit("all").alias("grain"), *aggregates), allowMissingColumns=True
    )


def estimate_top_symbols(ticks: DataFrame, count: int = 20) -> DataFrame:
    """Estimate the top `count` symbols by tick count using frequent-item sketches, and include the exact tick total."""
    shard_top_k = call_function(
        "approx_top_k", col("symbol"), lit(count), lit(max(count, TRACKED_PER_SHARD))
    )
    shards = ticks.groupBy(pmod(F.hash("symbol"), lit(SKETCH_SHARDS))).agg(
        shard_top_k.alias("busiest"), F.count("*").alias("ticks")
    )
    candidates = transform(
        flatten(collect_list("busiest")),
        lambda entry: make_struct(order=-entry["count"], symbol=entry["item"]),
    )
    global_top_k = F.slice(sort_array(candidates), 1, count)
    top_symbols = shards.agg(
        global_top_k.alias("leaders"), F.sum("ticks").alias("total_ticks")
    )
    return top_symbols.select(
        posexplode("leaders").alias("place", "leader"), "total_ticks"
    ).select(
        (col("place") + 1).alias("busy_rank"),
        "leader.symbol",
        (-col("leader.order")).alias("approx_count"),
        "total_ticks",
    )


def _approx_percentiles(
    value: Column, percentiles: Sequence[int], rank_error: float
) -> Column:
    estimates = percentile_approx(
        value, [percentile / 100 for percentile in percentiles], round(1 / rank_error)
    )
    return make_struct(
        **{
            f"p{percentile:02d}": estimates[i]
            for i, percentile in enumerate(percentiles)
        }
    ).alias("percentiles")
