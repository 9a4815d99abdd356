"""Price statistics over sliding event-time windows, for batch and streaming DataFrames."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    count,
    lit,
    pmod,
    try_divide,
    unix_micros,
    when,
    window,
)

from tickloom.functions.clock import (
    DAY,
    MINUTE,
    SECOND,
    format_duration,
    to_micros,
    shift,
)
from tickloom.operators.bars import partial_aggregates, merge_partial_aggregates
from tickloom.workspace import broadcast_if_small

WINDOW_KEY = ("window_start", "symbol")
# Spark's initial watermark is the Unix epoch, so it drops rows from before 1970. Streaming event times are shifted
# forward by this amount, which puts even year 0 after the epoch.
STREAM_TIME_SHIFT = 2000 * 365 * DAY


@dataclass(frozen=True)
class Windows:
    """Epoch-aligned windows of `length` that start every `slide`. Equal values give tumbling windows.

    `delay` is the watermark delay: a stream closes a window once the latest event time is that far past its end.
    """

    length: timedelta = MINUTE
    slide: timedelta = 30 * SECOND
    delay: timedelta = 2 * MINUTE

    def __post_init__(self) -> None:
        if not timedelta(0) < self.slide <= self.length or self.delay < timedelta(0):
            raise ValueError(
                "Windows need 0 < slide <= length and a delay that is not negative."
            )

    @property
    def lead(self) -> timedelta:
        """The streaming time shift, rounded down to a multiple of `slide` to preserve window boundaries."""
        return STREAM_TIME_SHIFT // self.slide * self.slide

    def holding(self, time_col: str) -> Column:
        """Return a grouping column of the windows that contain `time_col`."""
        return window(
            time_col, format_duration(self.length), format_duration(self.slide)
        )

    def bounds(self, streaming: bool) -> list[Column]:
        """Extract `window_start` and `window_end` from the `window` column, undoing the time shift if `streaming`."""
        boundaries = {
            f"window_{edge}": col(f"window.{edge}") for edge in ("start", "end")
        }
        return [
            (shift(time, -self.lead) if streaming else time).alias(name)
            for name, time in boundaries.items()
        ]

    def count_of(self, time_col: str) -> Column:
        """Count the windows that contain `time_col`."""
        return self._last_from(unix_micros(time_col)) - self._last_from(
            unix_micros(time_col) - to_micros(self.length)
        )

    def closed_of(self, time_col: str, watermark_micros: int | None) -> Column:
        """Count the windows containing `time_col` that end at or before `watermark_micros`; <= 0 or null if none."""
        event_micros = unix_micros(time_col)
        max_closed_start = lit(watermark_micros).cast("long") - to_micros(self.length)
        upper_bound = when(event_micros < max_closed_start, event_micros).otherwise(
            max_closed_start
        )
        return self._last_from(upper_bound) - self._last_from(
            event_micros - to_micros(self.length)
        )

    def settings(self) -> dict[str, float]:
        """Return the settings that a stream's checkpointed window state depends on, in seconds."""
        durations = {
            "window": self.length,
            "slide": self.slide,
            "delay": self.delay,
            "lead": STREAM_TIME_SHIFT,
        }
        return {
            f"{name}_seconds": span / SECOND if span % SECOND else span // SECOND
            for name, span in durations.items()
        }

    def _last_from(self, epoch_micros: Column) -> Column:
        """Return the index of the last window that starts at or before `epoch_micros`."""
        slide_micros = lit(to_micros(self.slide))
        return call_function(
            "div", epoch_micros - pmod(epoch_micros, slide_micros), slide_micros
        )


def watermarked(
    rows: DataFrame, delay: timedelta, lead: timedelta = STREAM_TIME_SHIFT
) -> DataFrame:
    """Shift a stream's `event_time` forward by `lead` and add a watermark with the given `delay`."""
    return rows.withColumn("event_time", shift("event_time", lead)).withWatermark(
        "event_time", format_duration(delay)
    )


def price_aggregates() -> list[Column]:
    """Build aggregates for the unweighted average, maximum and minimum price."""
    return [
        avg("price").alias("avg_price"),
        F.max("price").alias("max_price"),
        F.min("price").alias("min_price"),
    ]


def window_price_stats(
    ticks: DataFrame, windows: Windows = Windows(), *extra_aggregates: Column
) -> DataFrame:
    """Compute the average, maximum and minimum price per window and symbol, plus any `extra_aggregates`.

    The input is not cleaned: duplicates are counted, null symbols form their own group, null prices are ignored
    and NaN sorts highest. Rows with a null event time are dropped.
    """
    if ticks.isStreaming:
        ticks = watermarked(ticks, windows.delay, windows.lead)
    stats = ticks.groupBy(windows.holding("event_time"), "symbol").agg(
        *price_aggregates(), *extra_aggregates
    )
    return stats.select(*windows.bounds(ticks.isStreaming), *stats.columns[1:])


def late_ticks(
    ticks: DataFrame, max_event_micros: int | None, windows: Windows = Windows()
) -> DataFrame:
    """Return rows with a window already closed at event time `max_event_micros`, with a `windows_missed` count."""
    watermark_micros = (
        None
        if max_event_micros is None
        else max_event_micros - to_micros(windows.delay)
    )
    windows_missed = windows.closed_of("event_time", watermark_micros)
    return ticks.where(windows_missed > 0).withColumn(
        "windows_missed", windows_missed.cast("int")
    )


def compute_late_corrections(
    arrivals: DataFrame, windows: Windows = Windows()
) -> DataFrame:
    """Return the reported average and corrected statistics for windows that closed before all their rows arrived.

    Batches are processed in `batch_no` order. `missed_rows` counts the late rows.
    """
    partials = arrivals.groupBy(
        windows.holding("event_time"), "symbol", "batch_no"
    ).agg(count("*").alias("rows"), *partial_aggregates(col("price")))
    max_event_times = arrivals.groupBy("batch_no").agg(
        F.max("event_time").alias("newest")
    )
    preceding_batches = Window.orderBy("batch_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermarks = max_event_times.select(
        "batch_no",
        shift(F.max("newest").over(preceding_batches), -windows.delay).alias("horizon"),
    )
    is_late = coalesce(col("window.end") <= col("horizon"), lit(False))
    reported_mean = try_divide(
        F.sum(when(~is_late, col("total"))), F.sum(when(~is_late, col("points")))
    )
    return (
        partials.join(broadcast_if_small(watermarks), "batch_no")
        .groupBy(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "symbol",
        )
        .agg(
            F.sum(when(is_late, col("rows"))).alias("missed_rows"),
            reported_mean.alias("reported_avg_price"),
            *merge_partial_aggregates(count_name="price_count"),
        )
        .where(col("missed_rows") > 0)
    )
