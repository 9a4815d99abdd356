"""Stateful jobs with watermark-based state eviction: window revisions, candles, sessions and publish latency."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, session_window
from pyspark.sql.streaming import StreamingQuery

from tickloom import schemas
from tickloom.functions.clock import (
    MINUTE,
    SECOND,
    format_duration,
    to_micros,
    micros_between,
    shift,
)
from tickloom.operators.bars import ohlc_aggregates
from tickloom.operators.cleaning import finite_ticks, thin_out_copies, valid_ticks
from tickloom.operators.ingest import (
    validate_records,
    validate_responses,
    filter_valid_responses,
    filter_valid_records,
)
from tickloom.operators.quality import MAX_SILENCE
from tickloom.operators.windows import (
    STREAM_TIME_SHIFT,
    Windows,
    watermarked,
    window_price_stats,
)
from tickloom.schemas import TICK_COLUMNS
from tickloom.sources.files import Location, empty_dataframe, read_parquet
from tickloom.sources.table import Table
from tickloom.streaming.runtime import (
    CONTINUOUS_TRIGGER,
    Batch,
    Trigger,
    start_foreach_batch,
    start_file_sink,
)

_CANDLE_PRICE_FIELDS = (
    "open_price double, high_price double, low_price double, close_price double"
)
_SESSION_STATS_FIELDS = "first_event timestamp, last_event timestamp, tick_count bigint, min_price double, max_price double"
# Spark stores session state as the grouping columns followed by the aggregates, which are named only by function.
_SESSION_STATE_SCHEMA = f"struct<symbol string, session_window struct<start timestamp, end timestamp>, {_SESSION_STATS_FIELDS}>"

CANDLE_SCHEMA = f"symbol string, bar_start timestamp, {_CANDLE_PRICE_FIELDS}"
SESSION_SCHEMA = f"symbol string, {_SESSION_STATS_FIELDS}"
PUBLISH_DELAY_SCHEMA = "response_id bigint, log_partition int, log_offset bigint, symbol string, delay_micros bigint"


class RevisionLogJob:
    """Logs every revision of a tick stream's window statistics, tagged with the `batch_no` that caused it."""

    def __init__(self, spark: SparkSession, folder: str, windows: Windows = Windows()):
        self.table = Table(
            spark, f"{folder}/revisions", f"batch_no int, {schemas.WINDOW_STATS_SCHEMA}"
        )
        self._folder = folder
        self._windows = windows

    def start(
        self, batched_ticks: DataFrame, trigger: Trigger = CONTINUOUS_TRIGGER
    ) -> StreamingQuery:
        revisions = window_price_stats(
            batched_ticks, self._windows, F.max("batch_no").alias("batch_no")
        )
        return start_foreach_batch(
            revisions, self._log, f"{self._folder}/checkpoint", trigger, "update"
        )

    def result(self) -> DataFrame:
        return self.table.read()

    def _log(self, batch: Batch) -> None:
        if batch.is_in(self.table):
            batch.compute_only()
        else:
            self.table.append(batch.rows, progress=batch.progress)


class _FileSinkJob:
    """Base class for jobs that append rows with the given `schema` to the `output` folder."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.output = f"{folder}/output"
        self._checkpoint = f"{folder}/checkpoint"
        self._spark = spark
        self._schema = schema

    def result(self) -> DataFrame:
        """Return the rows appended so far."""
        if not Location(self._spark, self.output).exists():
            return empty_dataframe(self._spark, self._schema)
        return read_parquet(self._spark, self.output, self._schema)


class ClosedBarsJob(_FileSinkJob):
    """Appends each candle once, when the latest event time is `delay` past its end. Late ticks for it are then dropped."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: timedelta = MINUTE,
        delay: timedelta = 2 * MINUTE,
    ):
        super().__init__(spark, folder, CANDLE_SCHEMA)
        self._bars = Windows(length, length, delay)

    def start(
        self, ticks: DataFrame, trigger: Trigger = CONTINUOUS_TRIGGER
    ) -> StreamingQuery:
        candles = (
            watermarked(finite_ticks(ticks), self._bars.delay, self._bars.lead)
            .groupBy(self._bars.holding("event_time"), "symbol")
            .agg(*ohlc_aggregates())
            .withColumn("bar_start", shift("window.start", -self._bars.lead))
            .select(
                "symbol",
                "bar_start",
                "open_price",
                "high_price",
                "low_price",
                "close_price",
            )
        )
        return start_file_sink(candles, self.output, self._checkpoint, trigger)


class SessionJob(_FileSinkJob):
    """Groups each symbol's ticks into session windows with gaps of at most `max_gap`, and appends closed sessions.

    Ticks may be out of order by less than `delay`, and are deduplicated within the same interval.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_gap: timedelta = MAX_SILENCE,
        delay: timedelta = 2 * MINUTE,
    ):
        super().__init__(spark, folder, SESSION_SCHEMA)
        self._max_silence = max_gap
        self._delay = delay

    def start(
        self, ticks: DataFrame, trigger: Trigger = CONTINUOUS_TRIGGER
    ) -> StreamingQuery:
        sessions = (
            thin_out_copies(valid_ticks(ticks).select(*TICK_COLUMNS))
            .transform(watermarked, self._delay)
            .dropDuplicates(list(TICK_COLUMNS))
            .groupBy(
                "symbol",
                session_window("event_time", format_duration(self._max_silence)),
            )
            .agg(
                F.min("event_time").alias("first_event"),
                F.max("event_time").alias("last_event"),
                count("*").alias("tick_count"),
                F.min("price").alias("min_price"),
                F.max("price").alias("max_price"),
            )
            .transform(_restore_event_times)
        )
        # Merge sessions before the shuffle to avoid skew from sending all of a hot symbol's ticks to one task.
        local_merge_conf = {
            "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
        }
        return start_file_sink(
            sessions, self.output, self._checkpoint, trigger, local_merge_conf
        )

    def open_sessions(self) -> DataFrame:
        """Return the sessions that are still open, read from the checkpoint's state store."""
        if not Location(self._spark, f"{self._checkpoint}/commits").last_name("[0-9]*"):
            return empty_dataframe(self._spark, SESSION_SCHEMA)
        state = (
            self._spark.read.format("statestore")
            .option("operatorId", 0)
            .load(self._checkpoint)
        )
        return state.select(
            inline(array(col("value").cast(_SESSION_STATE_SCHEMA)))
        ).transform(_restore_event_times)


def _restore_event_times(sessions: DataFrame) -> DataFrame:
    restored_times = {
        name: shift(name, -STREAM_TIME_SHIFT) for name in ("first_event", "last_event")
    }
    return sessions.drop("session_window").withColumns(restored_times)


class PublishDelayJob(_FileSinkJob):
    """Joins valid responses to their topic records and appends the publish latency of each match.

    Only records appended within `max_delay` of their event time can match, so older rows are evicted from the state.
    Either stream may be out of order by less than `allowed_lateness`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_delay: timedelta = 2 * MINUTE,
        allowed_lateness: timedelta = 30 * SECOND,
    ):
        super().__init__(spark, folder, PUBLISH_DELAY_SCHEMA)
        self._max_delay = max_delay
        self._slack = allowed_lateness

    def start(
        self,
        responses: DataFrame,
        records: DataFrame,
        trigger: Trigger = CONTINUOUS_TRIGGER,
    ) -> StreamingQuery:
        join_keys = ["symbol", "price", "event_time"]
        valid_responses = (
            filter_valid_responses(validate_responses(responses))
            .select("response_id", *join_keys)
            .transform(watermarked, self._slack)
        )
        # In append order, one tick can be `max_delay` ahead and the next `max_delay` behind, so the watermark allows both.
        valid_records = (
            filter_valid_records(validate_records(records))
            .withColumn("delay_micros", micros_between("event_time", "appended_at"))
            .select("log_partition", "log_offset", *join_keys, "delay_micros")
            .where(F.abs("delay_micros") <= to_micros(self._max_delay))
            .transform(thin_out_copies)
            .transform(watermarked, 2 * self._max_delay + self._slack)
            .dropDuplicates(["log_partition", "log_offset", "event_time"])
        )
        matches = valid_responses.join(valid_records, join_keys).select(
            "response_id", "log_partition", "log_offset", "symbol", "delay_micros"
        )
        # The inner join emits a match as soon as both sides arrive, so no-data micro-batches would have nothing to emit.
        skip_empty_batches_conf = {
            "spark.sql.streaming.noDataMicroBatches.enabled": "false"
        }
        return start_file_sink(
            matches, self.output, self._checkpoint, trigger, skip_empty_batches_conf
        )
