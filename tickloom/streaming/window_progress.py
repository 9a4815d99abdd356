"""Progress log for the window job: the watermark and the late row counts of each batch.

Spark's progress reports count dropped partial aggregates rather than rows, and a report can be lost in a crash. Event
times are therefore passed through alongside the aggregate and compared with the batch's checkpointed watermark.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
)

from tickloom.functions.clock import format_duration, to_micros
from tickloom.functions.structs import make_struct
from tickloom.operators.windows import Windows, watermarked
from tickloom.sources.table import Table
from tickloom.streaming.checkpoints import Checkpoint
from tickloom.streaming.runtime import Batch

PROGRESS_SCHEMA = (
    "batch_no int, input_rows bigint, closed_until timestamp, "
    "late_rows bigint, dropped_rows bigint, open_windows bigint"
)
# A union of two DataFrames would open the source twice, and each side could read different rows in the same batch.
_REVISIONS_AND_TICKS_SQL = """
    WITH ticks AS (SELECT * FROM {stream})
    SELECT window, symbol, avg(price) AS avg_price, max(price) AS max_price, min(price) AS min_price, NULL AS taken
    FROM ticks
    GROUP BY window(event_time, {length}, {slide}), symbol
    UNION ALL
    SELECT NULL, NULL, NULL, NULL, NULL, taken FROM ticks
"""


class ProgressLog:
    """Logs one row per non-empty batch, identified by the ticks' highest `batch_no`, or by Spark's batch ID if absent.

    `late_rows` counts rows that missed at least one of their windows, and `dropped_rows` those that missed all of them.
    `open_windows` counts the (symbol, window) pairs that end after `closed_until`. A tick dated far in the future
    appears as a jump in `closed_until`.
    """

    def __init__(self, path: str, checkpoint: Checkpoint, windows: Windows):
        self.table = Table(checkpoint.spark, path, PROGRESS_SCHEMA)
        self._checkpoint = checkpoint
        self._windows = windows

    def revisions_and_ticks(self, ticks: DataFrame) -> DataFrame:
        """Return the window statistics stream, unioned with one row per tick in which only `taken` is populated."""
        batch_no = (
            col("batch_no") if "batch_no" in ticks.columns else lit(None).cast("int")
        )
        tick_metadata = make_struct(
            event_time=col("event_time"), batch_no=batch_no
        ).alias("taken")
        windows = self._windows
        ticks = watermarked(
            ticks.select("symbol", "price", "event_time", tick_metadata),
            windows.delay,
            windows.lead,
        )
        durations = {
            "length": format_duration(windows.length),
            "slide": format_duration(windows.slide),
        }
        combined = ticks.sparkSession.sql(
            _REVISIONS_AND_TICKS_SQL, stream=ticks, **durations
        )
        return combined.select(*windows.bounds(streaming=True), *combined.columns[1:])

    def add(self, batch: Batch, recent_windows: DataFrame) -> None:
        """Log a `batch` from `revisions_and_ticks`. `recent_windows` must include all windows still open after it."""
        if batch.is_in(self.table):
            return
        # Spark filters late rows using the watermark from the start of the previous batch.
        previous_watermark, current_watermark = (
            self._watermark(batch.batch_id - lag) for lag in (1, 0)
        )
        missed_window_count = self._windows.closed_of("event_time", previous_watermark)
        batch_no, input_count, max_event_micros, late_count, dropped_count = (
            batch.rows.where(col("taken").isNotNull())
            .select("taken.*")
            .select(
                coalesce(F.max("batch_no"), lit(batch.batch_id)),
                count("*"),
                unix_micros(F.max("event_time")),
                count_if(missed_window_count > 0),
                count_if(missed_window_count == self._windows.count_of("event_time")),
            )
            .first()
        )
        if not input_count:
            return
        watermarks = (
            lit(micros).cast("long")
            for micros in (current_watermark, self._moved_to(max_event_micros))
        )
        closed_until = timestamp_micros(greatest(*watermarks))
        metrics = recent_windows.select(
            lit(batch_no).alias("batch_no"),
            lit(input_count).cast("long").alias("input_rows"),
            closed_until.alias("closed_until"),
            lit(late_count).cast("long").alias("late_rows"),
            lit(dropped_count).cast("long").alias("dropped_rows"),
            count_if(col("window_end") > closed_until).alias("open_windows"),
        )
        self.table.append(metrics, progress=batch.progress)

    def _watermark(self, batch_id: int) -> int | None:
        shifted_watermark = self._checkpoint.watermark_micros(batch_id)
        return (
            None
            if shifted_watermark is None
            else shifted_watermark - to_micros(self._windows.lead)
        )

    def _moved_to(self, max_event_micros: int | None) -> int | None:
        """Return the watermark implied by `max_event_micros`, rounded down to Spark's millisecond precision."""
        return (
            None
            if max_event_micros is None
            else (max_event_micros - to_micros(self._windows.delay)) // 1000 * 1000
        )
