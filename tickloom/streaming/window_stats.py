"""Streaming job that computes sliding-window price statistics per symbol from a topic."""

from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from tickloom import schemas
from tickloom.functions.clock import shift, to_utc_date
from tickloom.operators.ingest import decode_records
from tickloom.operators.windows import WINDOW_KEY, Windows, window_price_stats
from tickloom.sources.table import Table
from tickloom.sources.topic import Intake, Topic
from tickloom.streaming.checkpoints import Checkpoint
from tickloom.streaming.consumer import Consumer
from tickloom.streaming.paced import RateLimitedQuery
from tickloom.streaming.producer import start_producer
from tickloom.streaming.runtime import (
    CONTINUOUS_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    Batch,
    Trigger,
    start_foreach_batch,
)
from tickloom.streaming.window_progress import ProgressLog
from tickloom.workspace import cached

OPEN = "open"
# Spark tracks watermarks with millisecond precision.
_WATERMARK_STEP = timedelta(milliseconds=1)


def resolve_run_folder(root: str, mode: str) -> str:
    """Return `root` if `mode` is `reuse` (case-insensitive), otherwise the path of a new timestamped subfolder."""
    if mode.lower() == "reuse":
        return root
    return f"{root}/run_{datetime.now(UTC):%Y%m%d_%H%M%S_%f}"


class WindowStatsJob:
    """Maintains the latest statistics per window and symbol, from a strictly decoded topic or a stream of ticks.

    Each batch emits the windows it updated. Closed windows are evicted from the state and accept no more ticks.
    Windows that can still change are stored in the `open` partition, which every batch rewrites. Closed windows are
    appended once to their date partition, so the cost per batch stays constant throughout the day.
    In `fresh` mode, the job starts with empty state in a new folder. In `reuse` mode, it resumes from `root`, unless
    that was written with different window settings or another topic. With `log_progress`, the job also writes its
    `progress` log, at the cost of a second pass over every batch.

    A single tick dated far in the future advances the watermark and closes every window up to that time. With
    `max_ahead`, topic records whose event time exceeds their append time by more than that duration are filtered out;
    `ingest.find_future_dated_records` lists them.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Topic | DataFrame,
        root: str,
        mode: str = "fresh",
        intake: Intake = Intake(),
        windows: Windows = Windows(),
        console: bool = False,
        log_progress: bool = False,
        max_ahead: timedelta | None = None,
    ):
        if max_ahead is not None and isinstance(source, DataFrame):
            raise ValueError("Only a topic's records say when they were appended.")
        self.folder = resolve_run_folder(root, mode)
        self.table = Table(
            spark,
            f"{self.folder}/window_stats",
            f"{schemas.WINDOW_STATS_SCHEMA}, period string",
            "period",
        )
        self.consumer = (
            None
            if isinstance(source, DataFrame)
            else Consumer(spark, source, intake, self.folder)
        )
        self._checkpoint = Checkpoint(spark, f"{self.folder}/checkpoint")
        self.progress = ProgressLog(
            f"{self.folder}/progress", self._checkpoint, windows
        )
        # Whether the last start resumed from a checkpoint with matching settings.
        self.resumed = False
        self._source = source
        self._windows = windows
        self._console = console
        self._log_progress = log_progress
        self._max_ahead = max_ahead

    def start(
        self, trigger: Trigger = CONTINUOUS_TRIGGER
    ) -> StreamingQuery | RateLimitedQuery:
        """Start the job, or raise `CheckpointMismatchError` or `DataLossError` before any data is read or written."""
        topic = self.consumer and self.consumer.topic.name
        self.resumed = self._checkpoint.claim(
            {**self._windows.settings(), "topic": topic}
        )
        if self.consumer:
            return self.consumer.start_aggregate(
                self._record_revisions, self._handle, self._checkpoint.path, trigger
            )
        return start_foreach_batch(
            self._revisions(self._source),
            self._handle,
            self._checkpoint.path,
            trigger,
            "update",
        )

    def result(self) -> DataFrame:
        """Return the latest revision of every window, including open windows."""
        return self.table.read().drop("period")

    def _record_revisions(self, records: DataFrame) -> DataFrame:
        return self._revisions(decode_records(records, self._max_ahead))

    def _revisions(self, ticks: DataFrame) -> DataFrame:
        if self._log_progress:
            return self.progress.revisions_and_ticks(ticks)
        return window_price_stats(
            ticks.select("symbol", "price", "event_time"), self._windows
        )

    def _handle(self, batch: Batch) -> None:
        write_batch = self._show_and_store if self._console else self._store
        if not self._log_progress:
            write_batch(batch)
            return
        with cached(batch.rows):
            write_batch(
                replace(
                    batch, rows=batch.rows.where(col("taken").isNull()).drop("taken")
                )
            )
            self.progress.add(batch, self.table.read([OPEN]))

    def _store(self, batch: Batch) -> None:
        if batch.is_in(self.table):
            batch.compute_only()
        else:
            revisions = batch.rows.withColumn("period", lit(OPEN))
            self.table.upsert(
                revisions, WINDOW_KEY, self._close, progress=batch.progress
            )

    def _close(self, stored_windows: DataFrame) -> DataFrame:
        """Assign closed windows to their date partition.

        Earlier batches contained a tick at or after the latest window start, which gives a lower bound on the watermark.
        """
        min_watermark = stored_windows.select(
            shift(F.max("window_start"), -self._windows.delay - _WATERMARK_STEP)
        ).scalar()
        window_date = to_utc_date("window_start").cast("string")
        return stored_windows.withColumn(
            "period",
            when(col("window_end") <= min_watermark, window_date).otherwise(OPEN),
        )

    def _show_and_store(self, batch: Batch) -> None:
        with cached(batch.rows):
            self._store(batch)
            batch.print()


def run_feed(
    responses: DataFrame,
    topic: Topic,
    folder: str,
    trigger: Trigger = CONTINUOUS_TRIGGER,
) -> WindowStatsJob:
    """Run the producer and the window job on one topic, with separate checkpoints, until they terminate.

    With `AVAILABLE_NOW_TRIGGER`, the window job starts after the producer finishes so that it sees the whole backlog.
    """
    spark = responses.sparkSession
    job = WindowStatsJob(
        spark, topic, f"{folder}/window_job", "reuse", Intake("earliest")
    )
    queries = [start_producer(responses, topic, f"{folder}/producer", trigger)]
    try:
        if trigger == AVAILABLE_NOW_TRIGGER:
            queries.pop().awaitTermination()
        queries.append(job.start(trigger))
        while not any(query.awaitTermination(1) for query in queries):
            continue
    finally:
        for query in queries:
            query.stop()
    return job
