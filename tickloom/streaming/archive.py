"""Streaming jobs that write deduplicated ticks to date-partitioned tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom import schemas
from tickloom.functions.clock import to_utc_date
from tickloom.operators.archive import TickArchive, append_new_rows
from tickloom.operators.cleaning import valid_ticks
from tickloom.operators.ingest import (
    validate_records,
    filter_rejected_records,
    filter_valid_records,
)
from tickloom.schemas import RECORD_POSITION, TICK_COLUMNS
from tickloom.sources.table import Table
from tickloom.sources.topic import Intake, Topic
from tickloom.streaming.consumer import Consumer
from tickloom.streaming.runtime import (
    CONTINUOUS_TRIGGER,
    Batch,
    Trigger,
    start_foreach_batch,
)
from tickloom.workspace import cached


class ArchiveJob:
    """Archives a topic's valid ticks by event date and writes rejected records, unmodified, to a quarantine table."""

    def __init__(
        self,
        spark: SparkSession,
        topic: Topic,
        folder: str,
        intake: Intake = Intake("earliest"),
    ):
        self.archive = TickArchive(spark, f"{folder}/ticks")
        self.quarantine = Table(
            spark,
            f"{folder}/quarantine",
            f"{schemas.RECORD_SCHEMA}, reason string, append_date date",
            "append_date",
        )
        self.consumer = Consumer(spark, topic, intake, folder)
        self._folder = folder

    def start(self, trigger: Trigger = CONTINUOUS_TRIGGER) -> StreamingQuery:
        return self.consumer.start(self._land, f"{self._folder}/checkpoint", trigger)

    def _land(self, batch: Batch) -> None:
        with cached(validate_records(batch.rows)) as validated_df:
            self.archive.merge(filter_valid_records(validated_df))
            rejected_df = (
                filter_rejected_records(validated_df)
                .distinct()
                .withColumn("append_date", to_utc_date("appended_at"))
            )
            append_new_rows(
                self.quarantine, rejected_df, RECORD_POSITION, "append_date"
            )


class DedupJob:
    """Deduplicates the valid ticks in a stream of arrivals, recording the `first_batch` in which each appeared.

    Duplicates can arrive arbitrarily late, so deduplication state can never expire. The output table serves as
    that state; a state store would have to hold a second copy of it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = Table(
            spark,
            f"{folder}/ticks",
            f"{schemas.TICK_SCHEMA}, first_batch int, event_date date",
            "event_date",
        )
        self._folder = folder

    def start(
        self, arrivals_df: DataFrame, trigger: Trigger = CONTINUOUS_TRIGGER
    ) -> StreamingQuery:
        return start_foreach_batch(
            valid_ticks(arrivals_df),
            self._pass_on,
            f"{self._folder}/checkpoint",
            trigger,
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("event_date")

    def _pass_on(self, batch: Batch) -> None:
        deduplicated_df = batch.rows.groupBy(*TICK_COLUMNS).agg(
            F.min("batch_no").alias("first_batch")
        )
        append_new_rows(
            self.table,
            deduplicated_df.withColumn("event_date", to_utc_date("event_time")),
            TICK_COLUMNS,
            "event_date",
        )
