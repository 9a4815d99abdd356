"""Queries that find data lost, duplicated, corrupted or delayed by the pollers, producer or log."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.operators import audit, ingest, lag
from tickloom.operators.cleaning import deduplicate_ticks
from tickloom.plans.dataset import Dataset
from tickloom.plans.replays import NUM_BATCHES, replay_in_time_order
from tickloom.sources.replay import get_time_range
from tickloom.sources.topic import DEFAULT_TOPIC, POLL_SECONDS, RECORDS_PER_POLL
from tickloom.streaming.runtime import AVAILABLE_NOW_TRIGGER
from tickloom.streaming.windowed import PublishDelayJob
from tickloom.workspace import new_temp_path

# The dashboard's default and slowest poll rates.
POLL_RATES = (
    lag.PollRate(RECORDS_PER_POLL, POLL_SECONDS),
    lag.PollRate(max_records=20, refresh_seconds=20),
)


def payload_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payload errors per topic and day, including string-encoded prices that the window job cannot use."""
    return audit.payload_faults(Dataset(spark, data_dir).records)


def consumer_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minutes in which the window job and the dashboard report different average prices, with the cause."""
    return audit.find_consumer_mismatches(Dataset(spark, data_dir).records)


def partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report records read, duplicate reads and missing offsets per log partition."""
    return audit.audit_partitions(Dataset(spark, data_dir).records)


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing offset ranges that consumers silently skip, so they can be refetched."""
    return audit.find_offset_gaps(Dataset(spark, data_dir).records)


def resent_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticks that retries wrote at multiple log positions, which deduplication does not catch."""
    return audit.find_resent_ticks(Dataset(spark, data_dir).clean_ticks)


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how far ticks lag their partition's latest event time, to help choose a watermark delay."""
    return audit.compute_lateness_profile(
        deduplicate_ticks(
            Dataset(spark, data_dir).ticks.where(col("event_time").isNotNull())
        )
    )


def consumer_lag(
    spark: SparkSession, data_dir: str, poll_rates: Sequence[lag.PollRate] = POLL_RATES
) -> DataFrame:
    """Compute hourly consumer lag, as record wait time, for a dashboard polling at each of the `poll_rates`."""
    return lag.compute_consumer_lag(
        Dataset(spark, data_dir).records.where(col("topic") == DEFAULT_TOPIC),
        poll_rates,
    )


def ticks_dated_ahead(
    spark: SparkSession, data_dir: str, max_ahead: timedelta = timedelta(0)
) -> DataFrame:
    """Find records whose event time is after their log append time. Such clock skew closes windows too early."""
    return ingest.find_future_dated_records(Dataset(spark, data_dir).records, max_ahead)


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful and failed polls per requested symbol and hour."""
    return audit.poll_health(Dataset(spark, data_dir).responses)


def poller_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each poller's periods of consecutive failed requests, with their recovery times."""
    return audit.find_poller_outages(Dataset(spark, data_dir).responses)


def publish_reconciliation(
    spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Find valid responses that were never published to the topic or were published more than once."""
    dataset = Dataset(spark, data_dir)
    return audit.reconcile_published_messages(
        dataset.responses, dataset.records.where(col("topic") == topic)
    )


def stream_publish_delay(
    spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Measure each quote's publish latency with a stream-stream join of responses and log records."""
    dataset = Dataset(spark, data_dir)
    job = PublishDelayJob(spark, new_temp_path(spark, "publish-delay"))
    time_range, _ = get_time_range(dataset.responses, "fetched_at")
    with (
        replay_in_time_order(
            dataset.responses, "fetched_at", time_range
        ) as response_replay,
        replay_in_time_order(
            dataset.records.where(col("topic") == topic), "appended_at", time_range
        ) as record_replay,
    ):
        for batch_no in range(NUM_BATCHES):
            if response_replay.land(batch_no) + record_replay.land(batch_no):
                job.start(
                    response_replay.stream(),
                    record_replay.stream(),
                    AVAILABLE_NOW_TRIGGER,
                ).awaitTermination()
    return job.result()
