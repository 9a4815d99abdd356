"""Time series metrics over each symbol's tick prices."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    log,
    regr_slope,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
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
from tickloom.functions.structs import make_struct
from tickloom.operators.bars import (
    last_price,
    partial_aggregates,
    merge_partial_aggregates,
)
from tickloom.operators.history import HISTORY_LIMIT
from tickloom.operators.ordered import (
    SLICE_COLUMN,
    with_running_aggregates,
    highest,
    assign_slices,
    lowest,
    row_count,
    total,
    slice_window,
)
from tickloom.operators.views import SUMMARY_SPAN
from tickloom.schemas import SERIES_ORDER
from tickloom.workspace import broadcast_if_small


def number_series_points(ticks: DataFrame) -> DataFrame:
    """Number each symbol's ticks in series order, with `point_no` starting at 1."""
    ranked = with_running_aggregates(
        ticks, ["symbol"], SERIES_ORDER, before={"earlier": row_count()}
    )
    return ranked.select(
        "symbol", (col("earlier") + 1).alias("point_no"), "event_time", "price"
    )


def with_tick_deltas(ticks: DataFrame) -> DataFrame:
    """Add `point_no`, plus `log_return` and `elapsed_seconds` since the symbol's previous tick, regardless of age."""
    folds = {"earlier": row_count(), "previous": highest(struct(*SERIES_ORDER))}
    return with_running_aggregates(
        ticks, ["symbol"], SERIES_ORDER, before=folds
    ).select(
        *ticks.columns,
        (col("earlier") + 1).alias("point_no"),
        log(col("price") / col("previous.price")).alias("log_return"),
        seconds_between("previous.event_time", "event_time").alias("elapsed_seconds"),
    )


def compute_tick_returns(ticks: DataFrame) -> DataFrame:
    """Compute the log return and elapsed time between consecutive ticks of each symbol. Expects positive prices."""
    return with_tick_deltas(ticks).select(
        "symbol", "point_no", "event_time", "price", "log_return", "elapsed_seconds"
    )


def max_drawdown(ticks: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown, reported at the first tick that reached it.

    Only ticks in the few minutes that could contain it are shuffled. Expects positive prices; duplicates are allowed.
    """
    ticks = ticks.withColumn("minute", floor_timestamp("event_time", MINUTE))
    candidate_ticks = ticks.join(
        broadcast_if_small(_drawdown_candidate_minutes(ticks)), ["symbol", "minute"]
    ).distinct()
    running_peaks = with_running_aggregates(
        candidate_ticks,
        ["symbol", "minute"],
        SERIES_ORDER,
        before={"peak": highest(col("price"))},
    )
    peak = greatest("earlier_peak", "peak", "price")
    drawdown = 1 - col("price") / peak
    sort_key = struct(
        (-drawdown).alias("rank"),
        *SERIES_ORDER,
        drawdown.alias("drawdown"),
        peak.alias("peak"),
    )
    return (
        running_peaks.groupBy("symbol")
        .agg(F.min(sort_key).alias("worst"))
        .select(
            "symbol",
            "worst.drawdown",
            col("worst.peak").alias("peak_price"),
            col("worst.price").alias("trough_price"),
            col("worst.event_time").alias("trough_time"),
        )
    )


def _drawdown_candidate_minutes(ticks: DataFrame) -> DataFrame:
    """Return the minutes that could contain the maximum drawdown, each with the symbol's `earlier_peak`.

    A minute's drawdown has a lower bound measured from the earlier peak, and an upper bound measured from the greater
    of that peak and its own high. Minutes whose upper bound is below the symbol's largest lower bound are pruned.
    """
    symbol_window = Window.partitionBy("symbol")
    preceding_window = symbol_window.orderBy("minute").rowsBetween(
        Window.unboundedPreceding, -1
    )
    lower_bound = 1 - col("low") / greatest("earlier_peak", "low")
    upper_bound = 1 - col("low") / greatest("earlier_peak", "high")
    return (
        ticks.groupBy("symbol", "minute")
        .agg(F.min("price").alias("low"), F.max("price").alias("high"))
        .withColumn("earlier_peak", F.max("high").over(preceding_window))
        .withColumn("certain", F.max(lower_bound).over(symbol_window))
        .where(upper_bound >= col("certain"))
        .select("symbol", "minute", "earlier_peak")
    )


def time_weighted_price(
    ticks: DataFrame, max_hold: timedelta = 2 * MINUTE
) -> DataFrame:
    """Compute the hourly time-weighted average price, holding each price until the next tick, up to `max_hold`."""
    prices = ticks.groupBy("symbol", "event_time").agg(last_price().alias("price"))
    prices = assign_slices(prices, ["symbol"], ["event_time"]).withColumn(
        "hour", floor_timestamp("event_time", HOUR)
    )
    next_time = lead("event_time").over(
        slice_window(["symbol", "hour"], ["event_time"])
    )
    micros_to_next = micros_between("event_time", "next_time")
    hold_micros = when(
        micros_to_next > to_micros(max_hold), to_micros(max_hold)
    ).otherwise(micros_to_next)
    segments = (
        prices.withColumn("next_time", next_time)
        .groupBy(SLICE_COLUMN, "symbol", "hour")
        .agg(
            F.sum(hold_micros).alias("held"),
            F.sum(hold_micros * col("price")).alias("weighted"),
            F.min("event_time").alias("first_time"),
            F.max(struct("event_time", "price")).alias("last"),
        )
    )

    # The hold time of a segment's last price depends on the next segment and may extend into later hours.
    next_segment_start = lead("first_time").over(
        Window.partitionBy("symbol").orderBy("first_time")
    )
    segments = segments.withColumn(
        "until", least(next_segment_start, shift("last.event_time", max_hold))
    )
    covered_hours = explode(
        sequence(
            unix_micros("hour"), unix_micros("until"), lit(to_micros(HOUR)).cast("long")
        )
    )
    segments = segments.withColumn("hour_micros", covered_hours).withColumn(
        "hour_start", timestamp_micros("hour_micros")
    )
    last_hold_micros = micros_between(
        greatest("last.event_time", "hour_start"),
        least("until", shift("hour_start", HOUR)),
    )

    def zero_outside_segment_hour(column: str) -> Column:
        return coalesce(when(col("hour_start") == col("hour"), col(column)), lit(0))

    return (
        segments.groupBy("symbol", "hour_start")
        .agg(
            F.sum(
                zero_outside_segment_hour("weighted")
                + last_hold_micros * col("last.price")
            ).alias("weighted"),
            F.sum(zero_outside_segment_hour("held") + last_hold_micros).alias("held"),
        )
        .where(col("held") > 0)
        .select(
            "symbol",
            "hour_start",
            (col("weighted") / col("held")).alias("weighted_price"),
            (col("held") / 1e6).alias("covered_seconds"),
        )
    )


def moving_price_stats(ticks: DataFrame, span: timedelta = SUMMARY_SPAN) -> DataFrame:
    """Compute price statistics over the trailing `span`, both ends inclusive, for each symbol and event time.

    Spark recomputes a sliding frame for every row, which is quadratic for a hot symbol. Instead, time is split into
    blocks of length `span`, so each frame is a prefix of its own block plus a suffix of the previous one. A copy of
    each row (`echo`), shifted forward by `span`, moves that suffix into the same block, where two running aggregates
    cover the frame.
    """
    timestamp_stats = ticks.groupBy("symbol", "event_time").agg(
        *partial_aggregates(col("price"))
    )
    is_shifted = col("echo")
    expanded = (
        timestamp_stats.withColumn("echo", explode(array(lit(False), lit(True))))
        .withColumn(
            "event_time",
            when(is_shifted, shift("event_time", span)).otherwise(col("event_time")),
        )
        .withColumn("block", floor_timestamp("event_time", span))
    )
    folds = {"points": total, "total": total, "high": highest, "low": lowest}
    running_stats = with_running_aggregates(
        expanded,
        ["symbol", "block"],
        ["event_time", "echo"],
        before={
            f"head_{name}": fold(when(~is_shifted, col(name)))
            for name, fold in folds.items()
        },
        after={
            f"tail_{name}": fold(when(is_shifted, col(name)))
            for name, fold in folds.items()
        },
    )
    point_count = col("tail_points") + col("head_points") + col("points")
    return running_stats.where(~is_shifted).select(
        "symbol",
        "event_time",
        ((col("tail_total") + col("head_total") + col("total")) / point_count).alias(
            "avg_price"
        ),
        greatest("tail_high", "head_high", "high").alias("max_price"),
        least("tail_low", "head_low", "low").alias("min_price"),
        point_count.alias("points"),
    )


def summary_replay(ticks: DataFrame, span_minutes: int = 3) -> DataFrame:
    """Compute the trailing summary as of each minute's `anchor_time`, the latest event time in that minute.

    An anchor's window covers `span_minutes` full minutes, including its own, plus the end of the minute before them.
    Each minute is therefore aggregated twice, in full and from the cutoff of the one window that starts in it, which
    avoids joining a tick to multiple anchors.
    """
    span = span_minutes * MINUTE
    ticks = ticks.withColumn("minute", floor_timestamp("event_time", MINUTE))
    anchors = broadcast_if_small(
        ticks.groupBy("minute").agg(F.max("event_time").alias("anchor_time"))
    )
    cutoffs = anchors.select(
        shift("minute", -span).alias("minute"), shift("anchor_time", -span).alias("cut")
    )
    price = col("price")
    price_after_cutoff = when(col("event_time") >= col("cut"), price)
    minute_stats = (
        ticks.join(cutoffs, "minute", "left")
        .groupBy("symbol", "minute")
        .agg(
            struct(*partial_aggregates(price)).alias("whole"),
            struct(*partial_aggregates(price_after_cutoff)).alias("end"),
        )
    )
    contributions = [
        make_struct(
            minute=shift("minute", offset * MINUTE),
            part=col("whole" if offset < span_minutes else "end"),
        )
        for offset in range(span_minutes + 1)
    ]
    return (
        minute_stats.select("symbol", inline(array(*contributions)))
        .select("symbol", "minute", "part.*")
        .where(col("points") > 0)
        .join(anchors, "minute")
        .groupBy("anchor_time", "symbol")
        .agg(*merge_partial_aggregates(count_name="points"))
    )


def compute_required_history_size(
    summaries: DataFrame, limit: int = HISTORY_LIMIT
) -> DataFrame:
    """Compute, per hour of `summary_replay` output, the history size needed to avoid truncating any summary.

    A summary reads only the bounded history, so it silently covers less time when its window has more ticks than fit.
    `summaries_cut` counts the minutes in which a history of `limit` ticks was too small.
    """
    tick_counts = summaries.groupBy("anchor_time").agg(F.sum("points").alias("ticks"))
    return tick_counts.groupBy(
        floor_timestamp("anchor_time", HOUR).alias("hour_start")
    ).agg(
        F.max("ticks").alias("size_needed"),
        count("*").alias("summaries"),
        count_if(col("ticks") > limit).alias("summaries_cut"),
    )


def fit_hourly_trends(ticks: DataFrame, min_span: timedelta = MINUTE) -> DataFrame:
    """Fit the least-squares slope of price over time for each symbol and hour whose ticks span at least `min_span`."""
    hour_start = floor_timestamp("event_time", HOUR)
    elapsed_minutes = micros_between(hour_start, "event_time") / to_micros(MINUTE)
    slope = when(F.min("price") == F.max("price"), 0.0).otherwise(
        regr_slope("price", elapsed_minutes)
    )
    return (
        ticks.groupBy("symbol", hour_start.alias("hour_start"))
        .agg(
            count("*").alias("tick_count"),
            avg("price").alias("mean_price"),
            slope.alias("slope_per_minute"),
            micros_between(F.min("event_time"), F.max("event_time")).alias("span"),
        )
        .where(col("span") >= to_micros(min_span))
        .drop("span")
    )
