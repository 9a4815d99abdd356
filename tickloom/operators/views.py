"""Dashboard views that work on either a bounded history or a table of any size."""

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    struct,
    when,
)

from tickloom.functions.clock import MINUTE, shift, format_utc_timestamp
from tickloom.functions.numbers import round_half_even
from tickloom.operators.history import get_newest_ticks
from tickloom.operators.ordered import with_running_aggregates, row_count
from tickloom.schemas import FEED_ORDER, SERIES_ORDER, TICK_COLUMNS

# Default dashboard settings.
RATE_SPAN = MINUTE
SUMMARY_SPAN = 3 * MINUTE
SUMMARY_DIGITS = 5
TAPE_LENGTH = 40
NO_DATA_TEXT = "No data yet"


def select_symbols(ticks: DataFrame, symbols: Iterable[str] | None) -> DataFrame:
    """Filter ticks to the given symbols. An empty selection keeps all ticks."""
    selected_symbols = list(symbols or ())
    return (
        ticks.where(col("symbol").isin(selected_symbols)) if selected_symbols else ticks
    )


def available_symbols(ticks: DataFrame) -> DataFrame:
    """Return the distinct symbols, sorted by code point."""
    return ticks.select("symbol").distinct().orderBy("symbol")


def number_symbols(ticks: DataFrame) -> DataFrame:
    """Return the distinct symbols with their 1-based `list_position` in sort order."""
    ranked_symbols = with_running_aggregates(
        ticks.select("symbol").distinct(),
        [],
        ["symbol"],
        before={"earlier": row_count()},
    )
    return ranked_symbols.select(
        "symbol", (col("earlier") + 1).alias("list_position")
    ).orderBy("symbol")


def is_recent(ticks: DataFrame, span: timedelta) -> Column:
    """Check whether a tick is within `span` of the latest event time across all symbols, not of wall-clock time."""
    return col("event_time") >= ticks.select(shift(F.max("event_time"), -span)).scalar()


def feed_kpis(ticks: DataFrame, span: timedelta = RATE_SPAN) -> DataFrame:
    """Compute one row of KPIs: tick count, symbol count, latest event time and tick count in the trailing `span`."""
    per_symbol = (
        ticks.withColumn("recent", is_recent(ticks, span))
        .groupBy("symbol")
        .agg(
            count("*").alias("ticks"),
            F.max("event_time").alias("last"),
            count_if("recent").alias("recent"),
        )
    )
    return per_symbol.agg(
        coalesce(F.sum("ticks"), lit(0)).alias("total_events"),
        count("*").alias("tracked_symbols"),
        F.max("last").alias("last_event"),
        coalesce(
            concat(format_utc_timestamp(F.max("last")), lit(" UTC")), lit(NO_DATA_TEXT)
        ).alias("last_event_text"),
        coalesce(F.sum("recent"), lit(0)).alias("events_per_min"),
    )


def get_latest_ticks(ticks: DataFrame) -> DataFrame:
    """Return the latest tick per symbol by event time, not arrival order. Also supports streaming input."""
    latest_ticks = ticks.groupBy("symbol").agg(
        F.max(struct(*SERIES_ORDER)).alias("last")
    )
    return latest_ticks.select("symbol", "last.*").select(*TICK_COLUMNS)


def price_trend(ticks: DataFrame) -> DataFrame:
    """Return one trend chart point per tick, ordered by event time."""
    return ticks.orderBy(*FEED_ORDER).select("event_time", "symbol", "price")


def summary_aggregates(price: Column, digits: int = SUMMARY_DIGITS) -> list[Column]:
    """Build aggregates for the rounded average, maximum and minimum `price`, and its non-null count (`points`)."""
    return [
        round_half_even(avg(price), digits).alias("avg_price"),
        round_half_even(F.max(price), digits).alias("max_price"),
        round_half_even(F.min(price), digits).alias("min_price"),
        count(price).alias("points"),
    ]


def trailing_summary(
    ticks: DataFrame, span: timedelta = SUMMARY_SPAN, digits: int = SUMMARY_DIGITS
) -> DataFrame:
    """Compute price statistics per symbol over the feed's last `span`, sorted by symbol. Omits inactive symbols."""
    recent_ticks = ticks.where(is_recent(ticks, span))
    return (
        recent_ticks.groupBy("symbol")
        .agg(*summary_aggregates(col("price"), digits))
        .orderBy("symbol")
    )


def price_board(
    ticks: DataFrame, span: timedelta = SUMMARY_SPAN, digits: int = SUMMARY_DIGITS
) -> DataFrame:
    """Return each symbol's latest price and trailing summary. Inactive symbols have null statistics and 0 `points`."""
    return (
        ticks.withColumn("recent_price", when(is_recent(ticks, span), col("price")))
        .groupBy("symbol")
        .agg(
            F.max(struct(*SERIES_ORDER)).alias("last"),
            *summary_aggregates(col("recent_price"), digits)
        )
        .select(
            "symbol",
            col("last.price").alias("last_price"),
            col("last.event_time").alias("last_event"),
            "points",
            "avg_price",
            "max_price",
            "min_price",
        )
        .orderBy("symbol")
    )


def symbol_overview(ticks: DataFrame, span: timedelta = SUMMARY_SPAN) -> DataFrame:
    """Return each symbol's tick count, first event time, latest price and tick count in the trailing `span`."""
    return (
        ticks.withColumn("recent", is_recent(ticks, span))
        .groupBy("symbol")
        .agg(
            count("*").alias("tick_count"),
            F.min("event_time").alias("first_event"),
            F.max(struct(*SERIES_ORDER))["price"].alias("last_price"),
            count_if("recent").alias("points"),
        )
    )


def tape_columns(rank_col: str) -> list[Column | str]:
    """Return the tape's output columns for a ranked tick, with the event time formatted to second precision."""
    formatted_time = format_utc_timestamp("event_time").alias("event_time")
    return [
        col(rank_col).alias("tape_rank"),
        formatted_time,
        "symbol",
        "price",
        "log_partition",
        "log_offset",
    ]


def event_tape(ticks: DataFrame, length: int = TAPE_LENGTH) -> DataFrame:
    """Return the `length` most recent ticks, newest first. Sorts by the full timestamp, not the formatted one."""
    return (
        get_newest_ticks(ticks, length)
        .select(*tape_columns("age_rank"))
        .orderBy("tape_rank")
    )
