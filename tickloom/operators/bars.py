"""Time-bucketed tick aggregations: OHLC bars, closes, returns and derived series.

Ticks are partially aggregated before the shuffle. This leaves one row per symbol and period regardless of
tick volume, so downstream windows partitioned by symbol are safe from skew.
"""

import math
from datetime import timedelta
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    floor,
    inline,
    lag,
    lead,
    least,
    lit,
    log,
    row_number,
    sequence,
    sqrt,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from tickloom.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    floor_timestamp,
    to_micros,
    micros_between,
    shift,
)
from tickloom.functions.structs import make_struct
from tickloom.schemas import SERIES_ORDER, TICK_COLUMNS

# One-minute log returns of a larger magnitude are treated as bad ticks.
MAX_MINUTE_RETURN = 0.02
GRAINS = {"minute": MINUTE, "hour": HOUR, "day": DAY}


def first_price() -> Column:
    """Return the aggregate expression for the price of a group's first tick."""
    return F.min(struct(*SERIES_ORDER))["price"]


def last_price() -> Column:
    """Return the aggregate expression for the price of a group's last tick."""
    return F.max(struct(*SERIES_ORDER))["price"]


def ohlc_aggregates() -> list[Column]:
    """Return the aggregate expressions for the open, high, low and close prices."""
    return [
        first_price().alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        last_price().alias("close_price"),
    ]


def partial_aggregates(price: Column) -> list[Column]:
    """Return the partial aggregates `points`, `total`, `high` and `low`, which can be merged into coarser groups."""
    agg_functions = {"points": count, "total": F.sum, "high": F.max, "low": F.min}
    return [aggregate(price).alias(name) for name, aggregate in agg_functions.items()]


def merge_partial_aggregates(count_name: str) -> list[Column]:
    """Return the expressions that merge `partial_aggregates` into the mean, max and min price and the tick count."""
    return [
        try_divide(F.sum("total"), F.sum("points")).alias("avg_price"),
        F.max("high").alias("max_price"),
        F.min("low").alias("min_price"),
        F.sum("points").alias(count_name),
    ]


def ohlc_bars(ticks: DataFrame, length: timedelta = MINUTE) -> DataFrame:
    """Build one OHLC bar per symbol and non-empty period."""
    bar_start = floor_timestamp("event_time", length).alias("bar_start")
    return ticks.groupBy("symbol", bar_start).agg(
        *ohlc_aggregates(), count("*").alias("tick_count")
    )


def minute_closes(ticks: DataFrame) -> DataFrame:
    """Return the close price per symbol and non-empty minute."""
    minute_start = floor_timestamp("event_time", MINUTE).alias("minute_start")
    return ticks.groupBy("symbol", minute_start).agg(last_price().alias("close_price"))


def minute_returns(
    ticks: DataFrame, max_return: float = MAX_MINUTE_RETURN
) -> DataFrame:
    """Compute the close-to-close `log_return` of consecutive minutes, dropping magnitudes above `max_return`.

    Expects ticks with positive prices.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("minute_start")
    is_consecutive = lag("minute_start").over(symbol_window) == shift(
        "minute_start", -MINUTE
    )
    log_return = when(
        is_consecutive, log(col("close_price") / lag("close_price").over(symbol_window))
    )
    returns = minute_closes(ticks).select(
        "symbol", "minute_start", log_return.alias("log_return")
    )
    return returns.where(F.abs("log_return") <= max_return)


def realized_volatility(returns: DataFrame) -> DataFrame:
    """Compute the square root of the sum of squared minute returns per symbol and hour."""
    return returns.groupBy(
        "symbol", floor_timestamp("minute_start", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("return_count"),
        sqrt(F.sum(col("log_return") * col("log_return"))).alias("volatility"),
    )


def price_rollup(ticks: DataFrame) -> DataFrame:
    """Roll up price statistics per symbol by minute, hour and day. Coarser grains merge the per-minute aggregates."""
    minute_partials = ticks.groupBy(
        "symbol", floor_timestamp("event_time", MINUTE).alias("minute")
    ).agg(*partial_aggregates(col("price")))
    periods = [
        make_struct(grain=lit(grain), period_start=floor_timestamp("minute", length))
        for grain, length in GRAINS.items()
    ]
    return (
        minute_partials.select("*", inline(array(*periods)))
        .groupBy("grain", "period_start", "symbol")
        .agg(*merge_partial_aggregates(count_name="tick_count"))
    )


def forward_fill_minutes(ticks: DataFrame, max_fill_minutes: int = 5) -> DataFrame:
    """Forward-fill minute closes for up to `max_fill_minutes`, but not past the end of the feed."""
    feed_end = ticks.select(floor_timestamp(F.max("event_time"), MINUTE)).scalar()
    next_close = lead("minute_start").over(
        Window.partitionBy("symbol").orderBy("minute_start")
    )
    fill_end = coalesce(shift(col("next_close"), -MINUTE), feed_end)
    fill_minutes = least(
        micros_between("minute_start", fill_end) / to_micros(MINUTE),
        lit(max_fill_minutes),
    ).cast("int")
    filled_minute_micros = unix_micros("minute_start") + col("age_minutes").cast(
        "long"
    ) * to_micros(MINUTE)
    return (
        minute_closes(ticks)
        .withColumn("next_close", next_close)
        .withColumn("reach", fill_minutes)
        .withColumn("age_minutes", explode(sequence(lit(0), "reach")))
        .select(
            "symbol",
            timestamp_micros(filled_minute_micros).alias("minute_start"),
            col("close_price").alias("price"),
            "age_minutes",
        )
    )


def downsample(ticks: DataFrame, bucket: timedelta = 5 * MINUTE) -> DataFrame:
    """Keep the first, last, lowest and highest tick per symbol and `bucket` (M4 downsampling for line charts).

    Price ties go to the earliest tick.
    """
    tick = struct(*SERIES_ORDER)
    extremes = array(
        F.min(tick),
        F.max(tick),
        F.min(make_struct(key=col("price"), tick=tick))["tick"],
        F.min(make_struct(key=-col("price"), tick=tick))["tick"],
    )
    sampled = ticks.groupBy("symbol", floor_timestamp("event_time", bucket)).agg(
        array_distinct(extremes).alias("kept")
    )
    return sampled.select("symbol", inline("kept")).select(*TICK_COLUMNS)


def top_movers(ticks: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` symbols per hour by magnitude of relative price change. Expects positive prices."""
    price_changes = (
        ticks.groupBy(floor_timestamp("event_time", HOUR).alias("hour_start"), "symbol")
        .agg(
            F.min(struct(*SERIES_ORDER)).alias("first"),
            F.max(struct(*SERIES_ORDER)).alias("last"),
        )
        .where(col("first") != col("last"))
        .withColumns(
            {"first_price": col("first.price"), "last_price": col("last.price")}
        )
        .withColumn("price_change", col("last_price") / col("first_price") - 1)
    )
    rank_window = Window.partitionBy("hour_start").orderBy(
        F.abs("price_change").desc(), "symbol"
    )
    return (
        price_changes.withColumn("move_rank", row_number().over(rank_window))
        .where(col("move_rank") <= top_n)
        .select(
            "hour_start",
            "move_rank",
            "symbol",
            "first_price",
            "last_price",
            "price_change",
        )
    )


def with_ema(closes: DataFrame, weight: float = 0.1) -> DataFrame:
    """Add the exponential moving average `ema = weight * close + (1 - weight) * previous`, seeded with the first close.

    Unrolled, the recurrence is a running sum of closes scaled by powers of the decay. The series is split into
    blocks short enough for those powers to fit in a double, and each block is seeded with the previous block's
    final value. Only those final values, one row per block, are processed sequentially.
    """
    if not 0 < weight < 1:
        raise ValueError("The weight must lie between 0 and 1.")
    decay = 1 - weight
    block_length = max(1, int(math.log(1e-20) / math.log(decay)))
    symbol_window = Window.partitionBy("symbol").orderBy("minute_start")
    block_window = Window.partitionBy("symbol", "block").orderBy("minute_start")

    index = row_number().over(symbol_window) - 1
    indexed = closes.withColumns(
        {"block": floor(index / block_length), "step": index % block_length + 1}
    )
    row_weight = when((col("block") == 0) & (col("step") == 1), 1.0).otherwise(weight)
    decay_to_end = F.pow(lit(decay), block_length - col("step"))
    partial_emas = indexed.withColumn(
        "own",
        F.sum(row_weight * col("close_price") * decay_to_end).over(block_window)
        / decay_to_end,
    )

    def compute_block_seeds(ends_pdf: pd.DataFrame) -> pd.DataFrame:
        ends_pdf = ends_pdf.sort_values("block")
        seeds = accumulate(
            ends_pdf["own"],
            lambda acc, partial_ema: partial_ema + acc * decay**block_length,
        )
        return pd.DataFrame(
            {
                "symbol": ends_pdf["symbol"],
                "block": ends_pdf["block"] + 1,
                "start": list(seeds),
            }
        )

    block_ends = partial_emas.where(col("step") == block_length).select(
        "symbol", "block", "own"
    )
    block_seeds = block_ends.groupBy("symbol").applyInPandas(
        compute_block_seeds, "symbol string, block bigint, start double"
    )
    ema = col("own") + coalesce("start", lit(0.0)) * F.pow(lit(decay), col("step"))
    return partial_emas.join(block_seeds, ["symbol", "block"], "left").select(
        *closes.columns, ema.alias("ema")
    )
