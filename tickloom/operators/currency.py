"""Currency conversion and cross rates.

Expects ticks with positive prices and a `pairs` listing with the columns `symbol`, `base_asset` and `quote_asset`.
"""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from tickloom.functions.clock import MINUTE, shift
from tickloom.functions.structs import make_struct
from tickloom.operators.bars import minute_closes
from tickloom.operators.ordered import with_running_aggregates, highest
from tickloom.operators.views import get_latest_ticks
from tickloom.schemas import SERIES_ORDER, TICK_COLUMNS
from tickloom.workspace import truncate_lineage, broadcast_if_small

COMMON_UNIT = "DOLQ"


def convert_to_common_unit(
    ticks: DataFrame,
    pairs: DataFrame,
    unit: str = COMMON_UNIT,
    max_rate_age: timedelta = 2 * MINUTE,
) -> DataFrame:
    """Return each listed tick with its quote asset's `rate` in `unit` as of its event time, and its `unit_price`.

    The as-of join is implemented as a running aggregate: ticks that provide an asset's rate and ticks that need it
    are sorted into one series per asset, rates first on ties, and each tick takes the latest preceding rate.
    """
    needs_rate = col("quote_asset") != unit
    provides_rate = col("gives_rate")
    rate_pairs = _get_conversion_pairs(pairs, unit).select(
        "symbol", lit(True).alias("gives_rate")
    )
    listed_ticks = ticks.join(
        broadcast_if_small(pairs.join(rate_pairs, "symbol", "left")), "symbol"
    ).select(
        *TICK_COLUMNS,
        "quote_asset",
        "gives_rate",
        needs_rate.alias("needs_rate"),
        when(needs_rate, col("quote_asset"))
        .otherwise(col("base_asset"))
        .alias("asset"),
    )
    order = [
        "event_time",
        "needs_rate",
        "log_partition",
        "log_offset",
        "symbol",
        "price",
    ]
    with_rates = with_running_aggregates(
        listed_ticks,
        ["asset"],
        order,
        before={"known": highest(when(provides_rate, struct(*SERIES_ORDER)))},
    )
    is_fresh = col("known.event_time") >= shift("event_time", -max_rate_age)
    rate = when(~needs_rate, 1.0).when(is_fresh, col("known.price"))
    return with_rates.select(
        *TICK_COLUMNS,
        "quote_asset",
        rate.alias("rate"),
        (col("price") * rate).alias("unit_price"),
    )


def cross_rate_checks(
    ticks: DataFrame, pairs: DataFrame, unit: str = COMMON_UNIT
) -> DataFrame:
    """Compare each cross pair's minute close with the price implied by its two legs in `unit` for the same minute."""
    closes = minute_closes(ticks)
    legs = closes.join(_get_conversion_pairs(pairs, unit), "symbol")

    def select_leg(side: str) -> DataFrame:
        return legs.select(
            col("base_asset").alias(f"{side}_asset"),
            "minute_start",
            col("close_price").alias(side),
        )

    cross_pairs = pairs.where(
        (col("base_asset") != unit) & (col("quote_asset") != unit)
    )
    return (
        closes.join(cross_pairs, "symbol")
        .join(select_leg("base"), ["base_asset", "minute_start"])
        .join(select_leg("quote"), ["quote_asset", "minute_start"])
        .select(
            "symbol",
            "minute_start",
            "close_price",
            (col("base") / col("quote")).alias("implied_price"),
        )
        .withColumn("price_ratio", try_divide("close_price", "implied_price"))
    )


def asset_values(
    ticks: DataFrame, pairs: DataFrame, unit: str = COMMON_UNIT
) -> DataFrame:
    """Compute each listed asset's value in `unit` along the shortest path of pairs that have a price.

    Runs a breadth-first search until no new asset is reached. Ties between equally short paths go to the
    smallest symbol.
    """
    directions = array(
        make_struct(
            near=col("quote_asset"), asset=col("base_asset"), is_base=lit(True)
        ),
        make_struct(
            near=col("base_asset"), asset=col("quote_asset"), is_base=lit(False)
        ),
    )
    edges = truncate_lineage(
        get_latest_ticks(ticks)
        .join(pairs, "symbol")
        .select("symbol", "price", inline(directions))
    )
    assets = pairs.select(
        explode(array("base_asset", "quote_asset")).alias("asset")
    ).distinct()
    root = assets.where(col("asset") == unit).select(
        "asset",
        lit(0).alias("hops"),
        lit(None).cast("string").alias("via_symbol"),
        lit(1.0).alias("unit_value"),
    )
    parent_value = col("near_value")
    price = col("price")
    unit_value = when(col("is_base"), parent_value * price).otherwise(
        parent_value / price
    )
    levels = [truncate_lineage(root)]
    while not levels[-1].isEmpty():
        frontier = levels[-1].select(
            col("asset").alias("near"), col("unit_value").alias("near_value")
        )
        # Edges are bidirectional, so any neighbour that was already visited is in one of the last two levels.
        visited = reduce(DataFrame.unionByName, levels[-2:])
        next_level = (
            edges.join(frontier, "near")
            .join(visited, "asset", "left_anti")
            .groupBy("asset")
            .agg(
                F.min(
                    make_struct(via_symbol=col("symbol"), unit_value=unit_value)
                ).alias("best")
            )
            .select("asset", lit(len(levels)).alias("hops"), "best.*")
        )
        levels.append(truncate_lineage(next_level))
    return assets.join(reduce(DataFrame.unionByName, levels), "asset", "left")


def _get_conversion_pairs(pairs: DataFrame, unit: str) -> DataFrame:
    """Return the pair that quotes each asset in `unit`, choosing the smallest symbol if several are listed."""
    return (
        pairs.where(col("quote_asset") == unit)
        .groupBy("base_asset")
        .agg(F.min("symbol").alias("symbol"))
    )
