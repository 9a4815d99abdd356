"""Backfill, incremental and streaming queries for sliding-window average, max and min prices per symbol."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tickloom.errors import CheckpointMismatchError
from tickloom.functions.clock import SECOND
from tickloom.operators import windows as operators
from tickloom.operators.archive import IncrementalWindowStats, TickArchive
from tickloom.operators.cleaning import valid_ticks
from tickloom.operators.windows import Windows
from tickloom.plans.dataset import Dataset
from tickloom.plans.replays import await_landed_files, batch_size_for, run_per_batch_no
from tickloom.sources.replay import Replay
from tickloom.sources.topic import DEFAULT_TOPIC, FolderTopic, Intake
from tickloom.streaming.alerts import LateTicksJob
from tickloom.streaming.runtime import AVAILABLE_NOW_TRIGGER
from tickloom.streaming.window_stats import WindowStatsJob, run_feed
from tickloom.streaming.windowed import RevisionLogJob
from tickloom.workspace import new_temp_path

RESTART_TIME = datetime(2025, 3, 9, tzinfo=UTC)
# (window, slide) in seconds: the default, two settings incompatible with its checkpoint, then the default again.
RESTART_SETTINGS = ((60, 30), (60, 20), (120, 30), (60, 30))

_BEFORE, _AFTER = 0, 1
_START_REPORT_SCHEMA = "start_no int, window_seconds int, slide_seconds int, outcome string, rows_read bigint, result_rows bigint"


def window_price_stats(
    spark: SparkSession, data_dir: str, windows: Windows = Windows()
) -> DataFrame:
    """Compute window statistics over the full history. Matches the streaming job when there is no late data."""
    return operators.window_price_stats(Dataset(spark, data_dir).ticks, windows)


def upsert_window_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill window statistics from the history, upsert the arrivals, and report how each window changed."""
    dataset = Dataset(spark, data_dir)
    output = output or new_temp_path(spark, "window-stats")
    archive = TickArchive(spark, f"{output}/ticks")
    stats = IncrementalWindowStats(archive, f"{output}/window_stats")
    for ticks in (dataset.ticks, dataset.arrivals):
        archive.merge(valid_ticks(ticks))
        stats.catch_up()
    return stats.changes_since(load=1)


def stream_window_price_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the window job over the topic's full backlog and return the latest revision of each window."""
    topic = FolderTopic(Dataset(spark, data_dir).path("topic_records"))
    job = WindowStatsJob(
        spark,
        topic,
        output or new_temp_path(spark, "window-job"),
        intake=Intake("earliest"),
    )
    job.start(AVAILABLE_NOW_TRIGGER).awaitTermination()
    return job.result()


def stream_paced_window_stats(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Run the window job over the topic in `batches` equal-sized micro-batches; windows close between batches."""
    topic = FolderTopic(Dataset(spark, data_dir).path("topic_records"))
    consumer_config = Intake("earliest", batch_size_for(topic.read(spark), batches))
    job = WindowStatsJob(
        spark, topic, new_temp_path(spark, "window-job"), intake=consumer_config
    )
    job.start(AVAILABLE_NOW_TRIGGER).awaitTermination()
    return job.result()


def stream_window_stats_resume(
    spark: SparkSession, data_dir: str, restart: datetime = RESTART_TIME
) -> DataFrame:
    """Stop the window job at `restart` and resume it: open windows keep their state, closed ones drop late ticks."""
    job_dir = new_temp_path(spark, "window-job")
    with _split_at_restart(Dataset(spark, data_dir).records, restart) as replay:
        for delivery_number in (_BEFORE, _AFTER):
            replay.land(delivery_number)
            job = WindowStatsJob(
                spark, FolderTopic(replay.path), job_dir, "reuse", Intake("earliest")
            )
            job.start(AVAILABLE_NOW_TRIGGER).awaitTermination()
    return job.result()


def stream_window_stats_fresh_start(
    spark: SparkSession, data_dir: str, restart: datetime = RESTART_TIME
) -> DataFrame:
    """Restart the window job at `restart` with a fresh checkpoint, so it reads only records appended from then on."""
    job_dir = new_temp_path(spark, "window-job")
    with _split_at_restart(Dataset(spark, data_dir).records, restart) as replay:
        topic = FolderTopic(replay.path)
        replay.land(_BEFORE)
        WindowStatsJob(spark, topic, job_dir, intake=Intake("earliest")).start(
            AVAILABLE_NOW_TRIGGER
        ).awaitTermination()
        job = WindowStatsJob(spark, topic, job_dir)
        query = job.start()
        try:
            replay.land(_AFTER)
            await_landed_files(query)
        finally:
            query.stop()
    return job.result()


def stream_checkpoint_guard(
    spark: SparkSession, data_dir: str, restart_batch: int = 3
) -> DataFrame:
    """Start the window job on one checkpoint with compatible and incompatible windows, and report each outcome.

    Batches numbered `restart_batch` or higher are delivered after the first run.
    """
    job_dir = new_temp_path(spark, "window-job")
    report_rows = []
    prev_rows_read = 0
    delivery_number = when(col("batch_no") < restart_batch, _BEFORE).otherwise(_AFTER)
    with Replay(Dataset(spark, data_dir).arrivals, delivery_number) as replay:
        replay.land(_BEFORE)
        for start_no, (window_seconds, slide_seconds) in enumerate(RESTART_SETTINGS, 1):
            windows = Windows(window_seconds * SECOND, slide_seconds * SECOND)
            job = WindowStatsJob(
                spark,
                replay.stream(),
                job_dir,
                "reuse",
                windows=windows,
                log_progress=True,
            )
            try:
                job.start(AVAILABLE_NOW_TRIGGER).awaitTermination()
                outcome = "resumed" if job.resumed else "new"
            except CheckpointMismatchError:
                outcome = "refused"
            rows_read = (
                job.progress.table.read().select(F.sum("input_rows")).first()[0] or 0
            )
            report_rows.append(
                (
                    start_no,
                    window_seconds,
                    slide_seconds,
                    outcome,
                    rows_read - prev_rows_read,
                    job.result().count(),
                )
            )
            prev_rows_read = rows_read
            if start_no == 1:
                replay.land(_AFTER)
    return spark.createDataFrame(report_rows, _START_REPORT_SCHEMA)


def stream_window_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the window job's progress log for each delivery: watermark, late rows and open windows."""
    with Replay(Dataset(spark, data_dir).arrivals, col("batch_no")) as replay:
        job = WindowStatsJob(
            spark,
            replay.stream(),
            new_temp_path(spark, "window-job"),
            "reuse",
            log_progress=True,
        )
        for _ in replay:
            job.start(AVAILABLE_NOW_TRIGGER).awaitTermination()
    return job.progress.table.read()


def quotes_to_window_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the producer and window job end to end, from landed quote responses through a topic to window statistics."""
    output = output or new_temp_path(spark, "feed")
    responses = Dataset(spark, data_dir).stream("quote_responses")
    return run_feed(
        responses, FolderTopic(f"{output}/log"), output, AVAILABLE_NOW_TRIGGER
    ).result()


def stream_window_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revision history of the window statistics across deliveries."""
    job = RevisionLogJob(spark, new_temp_path(spark, "revisions"))
    run_per_batch_no(Dataset(spark, data_dir).arrivals, job.start)
    return job.result()


def stream_late_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticks that arrived after one or both of their windows had closed."""
    job = LateTicksJob(spark, new_temp_path(spark, "late-ticks"))
    run_per_batch_no(Dataset(spark, data_dir).arrivals, job.start)
    return job.result()


def late_window_corrections(
    spark: SparkSession, data_dir: str, windows: Windows = Windows()
) -> DataFrame:
    """Return windows that missed late ticks, with the originally reported mean and the corrected statistics."""
    return operators.compute_late_corrections(
        Dataset(spark, data_dir).arrivals, windows
    )


def _split_at_restart(records: DataFrame, restart: datetime) -> Replay:
    delivery_number = when(col("appended_at") < restart, _BEFORE).otherwise(_AFTER)
    return Replay(records.where(col("topic") == DEFAULT_TOPIC), delivery_number)
