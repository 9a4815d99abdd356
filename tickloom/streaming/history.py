"""Rolling history of a stream's most recent ticks across all symbols."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom import schemas
from tickloom.operators.history import (
    HISTORY_LIMIT,
    ONE_TASK_LIMIT,
    merge_history,
    get_newest_ticks,
)
from tickloom.operators.ingest import extract_ticks
from tickloom.sources.files import empty_dataframe
from tickloom.sources.table import Table
from tickloom.sources.topic import Intake, Topic
from tickloom.streaming.consumer import Consumer
from tickloom.streaming.runtime import CONTINUOUS_TRIGGER, Trigger
from tickloom.workspace import cached


class RollingHistory:
    """A table of the `limit` most recent distinct ticks. Merges are idempotent and independent of batch order."""

    def __init__(self, spark: SparkSession, path: str, limit: int = HISTORY_LIMIT):
        self.table = Table(spark, path, schemas.TICK_SCHEMA)
        self._limit = limit

    def read(self) -> DataFrame:
        """Return the history. A small history is coalesced to one partition so that its views avoid a shuffle."""
        history = self.table.read()
        return (
            history.coalesce(1)
            if self.table.note("cut_to", self._limit) <= ONE_TASK_LIMIT
            else history
        )

    def merge(self, ticks: DataFrame) -> None:
        """Merge valid `ticks` and trim the history to its size limit. Empty input is a no-op."""
        with cached(get_newest_ticks(ticks, self._limit)) as incoming:
            if not incoming.isEmpty():
                self.table.replace(
                    merge_history(self.read(), incoming, self._limit),
                    cut_to=self._limit,
                )

    def resize(self, limit: int) -> None:
        """Set the size limit, effective from the next non-empty merge. Lowering and restoring it before then loses no ticks."""
        self._limit = limit

    def claim(self, topic: Topic) -> str:
        """Reset the history unless it was built from `topic`, and return the name of its checkpoint.

        The history and checkpoint name change atomically, so old ticks and offsets never carry over to another source or topic.
        """
        origin = {"source": topic.source, "topic": topic.name}
        if self.table.note("origin") != origin:
            checkpoint = f"checkpoint-{uuid.uuid4().hex[:12]}"
            self.table.replace(
                empty_dataframe(self.table.spark, schemas.TICK_SCHEMA),
                origin=origin,
                checkpoint=checkpoint,
            )
        return self.table.note("checkpoint")


class HistoryJob:
    """Consumes a topic and merges the successfully decoded ticks of each batch into a rolling history.

    If the source or topic changes, the job starts with an empty history.
    """

    def __init__(
        self,
        spark: SparkSession,
        topic: Topic,
        folder: str,
        limit: int = HISTORY_LIMIT,
        intake: Intake = Intake(),
    ):
        self.history = RollingHistory(spark, f"{folder}/history", limit)
        self.consumer = Consumer(spark, topic, intake, folder)
        self._folder = folder

    def start(self, trigger: Trigger = CONTINUOUS_TRIGGER) -> StreamingQuery:
        checkpoint = f"{self._folder}/{self.history.claim(self.consumer.topic)}"
        return self.consumer.start(
            lambda batch: self.history.merge(extract_ticks(batch.rows)),
            checkpoint,
            trigger,
        )
