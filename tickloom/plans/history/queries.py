"""Batch and streaming queries that build bounded or full tick histories."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from tickloom.functions.clock import DAY
from tickloom.operators import compaction, history
from tickloom.operators.archive import TickArchive
from tickloom.operators.cleaning import valid_ticks
from tickloom.plans.dataset import Dataset
from tickloom.plans.replays import (
    as_backlog,
    batch_size_for,
    replay_in_time_order,
    rate_limited_intake,
    run_per_batch_no,
)
from tickloom.schemas import TICK_COLUMNS
from tickloom.sources.cursor import report_consumer_positions, read_committed_offsets
from tickloom.sources.topic import DEFAULT_TOPIC, FolderTopic, Intake
from tickloom.streaming.archive import ArchiveJob, DedupJob
from tickloom.streaming.consumer import RawIngestJob
from tickloom.streaming.history import HistoryJob
from tickloom.streaming.runtime import AVAILABLE_NOW_TRIGGER
from tickloom.workspace import new_temp_path

BACKUP_TOPIC = "backup_events"
REPLAY_TIME = datetime(2025, 3, 9, tzinfo=UTC)


def bounded_history(
    spark: SparkSession, data_dir: str, limit: int = history.HISTORY_LIMIT
) -> DataFrame:
    """Return the most recent deduplicated ticks across all symbols from the union of the history and arrivals."""
    dataset = Dataset(spark, data_dir)
    all_ticks = dataset.ticks.unionByName(dataset.arrivals.select(*TICK_COLUMNS))
    return history.bounded_history(valid_ticks(all_ticks), limit).drop("age_rank")


def history_per_symbol(
    spark: SparkSession, data_dir: str, limit: int = history.SYMBOL_HISTORY_LIMIT
) -> DataFrame:
    """Return the most recent ticks per symbol, so high-volume symbols cannot evict low-volume ones."""
    return history.history_per_symbol(
        valid_ticks(Dataset(spark, data_dir).ticks), limit
    )


def sample_ticks_per_symbol(
    spark: SparkSession, data_dir: str, sample_size: int = history.SAMPLE_SIZE
) -> DataFrame:
    """Draw a reproducible, fixed-size random sample from each symbol's history."""
    return history.sample_per_symbol(
        valid_ticks(Dataset(spark, data_dir).ticks), sample_size
    )


def merge_tick_arrivals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the history by day, merge in the arrivals, and return all ticks with an `is_new` flag."""
    dataset = Dataset(spark, data_dir)
    archive = TickArchive(spark, output or new_temp_path(spark, "archive"))
    for ticks in (dataset.ticks, dataset.arrivals):
        archive.merge(valid_ticks(ticks))
    return archive.read().select(*TICK_COLUMNS, (col("load") > 1).alias("is_new"))


def trim_tick_archive(
    spark: SparkSession, data_dir: str, retention: timedelta = DAY
) -> DataFrame:
    """Archive the raw history by day, delete ticks older than `retention`, and report the deletions per day."""
    archive = TickArchive(spark, new_temp_path(spark, "archive"))
    archive.store(Dataset(spark, data_dir).ticks)
    report = archive.trim(retention)
    archive.table.vacuum(grace=timedelta(0))
    return report


def compact_tick_archive(
    spark: SparkSession, data_dir: str, rows_per_file: int = compaction.ROWS_PER_FILE
) -> DataFrame:
    """Append the raw history and each arrival batch to an archive, compact it, and report row and file counts."""
    dataset = Dataset(spark, data_dir)
    archive = TickArchive(spark, new_temp_path(spark, "archive"))
    archive.store(dataset.ticks)
    for (batch_no,) in (
        dataset.arrivals.select("batch_no")
        .distinct()
        .orderBy("batch_no")
        .toLocalIterator()
    ):
        archive.store(dataset.arrivals.where(col("batch_no") == batch_no))
    file_stats = compaction.compact(archive, rows_per_file).withColumnRenamed(
        "event_date", "day"
    )
    archive.table.vacuum(grace=timedelta(0))
    return (
        archive.day_totals()
        .join(file_stats, col("event_date").eqNullSafe(col("day")))
        .drop("day")
    )


def stream_backlog_drain(
    spark: SparkSession, data_dir: str, num_batches: int = 6, stop_after: int = 2
) -> DataFrame:
    """Consume the topic in place in `num_batches` equal batches, restarting once, and return the ingested records."""
    topic = FolderTopic(Dataset(spark, data_dir).path("topic_records"))
    job_dir = new_temp_path(spark, "drain")
    consumer_config = Intake("earliest", batch_size_for(topic.read(spark), num_batches))
    for max_batches in (stop_after, None):
        job = RawIngestJob(spark, topic, job_dir, consumer_config)
        job.start(AVAILABLE_NOW_TRIGGER, max_batches).awaitTermination()
    payload_bytes = octet_length("payload").alias("payload_bytes")
    return job.result().select(
        "log_partition", "log_offset", "appended_at", payload_bytes, "batch_no"
    )


def consumer_positions(
    spark: SparkSession, data_dir: str, num_batches: int = 6, stop_after: int = 2
) -> DataFrame:
    """Consume part of the backlog, oldest records first, and report the consumer's position in each partition."""
    topic = FolderTopic(Dataset(spark, data_dir).path("topic_records"))
    consumer_config = Intake(
        "earliest", batch_size_for(topic.read(spark), num_batches), oldest_first=True
    )
    job = RawIngestJob(spark, topic, new_temp_path(spark, "drain"), consumer_config)
    job.start(AVAILABLE_NOW_TRIGGER, stop_after).awaitTermination()
    return report_consumer_positions(
        topic.read(spark), read_committed_offsets(spark, job.checkpoint)
    )


def stream_archive_from_time(
    spark: SparkSession, data_dir: str, since: datetime = REPLAY_TIME
) -> DataFrame:
    """Rebuild an archive starting from each partition's offset at `since`, and summarise it per day and symbol."""
    topic = FolderTopic(Dataset(spark, data_dir).path("topic_records"))
    job = ArchiveJob(
        spark, topic, new_temp_path(spark, "archive"), Intake(since.isoformat())
    )
    job.start(AVAILABLE_NOW_TRIGGER).awaitTermination()
    return job.archive.daily_summary()


def stream_rolling_history(
    spark: SparkSession, data_dir: str, limit: int = history.HISTORY_LIMIT
) -> DataFrame:
    """Consume the topic in rate-limited batches and return the final rolling history."""
    with as_backlog(Dataset(spark, data_dir).records, DEFAULT_TOPIC) as (
        topic,
        consumer_config,
    ):
        job = HistoryJob(
            spark, topic, new_temp_path(spark, "history"), limit, consumer_config
        )
        job.start(AVAILABLE_NOW_TRIGGER).awaitTermination()
    return job.history.read()


def stream_history_source_switch(
    spark: SparkSession, data_dir: str, switch_to: str = BACKUP_TOPIC
) -> DataFrame:
    """Build the default topic's history, restart the job on another topic, and return the resulting history."""
    log_path = Dataset(spark, data_dir).path("topic_records")
    job_dir = new_temp_path(spark, "history")
    for topic_name in (DEFAULT_TOPIC, switch_to):
        job = HistoryJob(
            spark, FolderTopic(log_path, topic_name), job_dir, intake=Intake("earliest")
        )
        job.start(AVAILABLE_NOW_TRIGGER).awaitTermination()
    return job.history.read()


def stream_tick_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a date-partitioned archive, restarting once, and summarise it per day and symbol."""
    job_dir = new_temp_path(spark, "archive")
    records = Dataset(spark, data_dir).records.where(col("topic") == DEFAULT_TOPIC)
    with replay_in_time_order(records, "appended_at") as replay:
        for batch_numbers in (replay.deliveries[:-1], replay.deliveries[-1:]):
            consumer_config = rate_limited_intake(
                replay.land(*batch_numbers), max(1, len(batch_numbers))
            )
            job = ArchiveJob(spark, FolderTopic(replay.path), job_dir, consumer_config)
            job.start(AVAILABLE_NOW_TRIGGER).awaitTermination()
    return job.archive.daily_summary()


def stream_dedup_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the streamed arrivals and return each tick with the batch it first arrived in."""
    job = DedupJob(spark, new_temp_path(spark, "dedup"))
    run_per_batch_no(Dataset(spark, data_dir).arrivals, job.start)
    return job.result()
