"""Consumer offset tracking for folder topics, equivalent to what Spark's Kafka connector does for Kafka topics.

Spark's file source only tracks whole files. It cannot split a file across batches or detect records that were deleted
before being read. Both require the last consumed offset of each log partition, which the cursor stores in the
checkpoint.
"""

import logging
import sys
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, current_timestamp, when

from tickloom.errors import CheckpointMismatchError, DataLossError
from tickloom.functions.positions import (
    Offsets,
    is_after_offsets,
    lookup_offset,
    is_within_end_offsets,
)
from tickloom.sources.backlog import BacklogIndex
from tickloom.sources.files import filter_existing_files
from tickloom.sources.journal import Journal
from tickloom.sources.starts import BoundaryStart
from tickloom.sources.table import Table
from tickloom.sources.topic import FolderTopic, Intake, get_offset_bounds
from tickloom.workspace import temporary_steps

log = logging.getLogger(__name__)

LOST_RANGE_SCHEMA = "topic string, log_partition int, first_offset bigint, last_offset bigint, noticed_at timestamp"

_JOURNAL_DIR = "positions"


class LostRange(NamedTuple):
    """An inclusive range of offsets that were deleted from a partition before being consumed."""

    log_partition: int
    first_offset: int
    last_offset: int

    def __str__(self) -> str:
        return f"offsets {self.first_offset} to {self.last_offset} of partition {self.log_partition}"


def find_lost_ranges(committed: Offsets, earliest: Offsets) -> list[LostRange]:
    """Return the offset ranges strictly between `committed` and `earliest`, ignoring partitions missing from either."""
    gaps = (
        LostRange(partition, committed[partition] + 1, earliest[partition] - 1)
        for partition in committed.keys() & earliest
    )
    return sorted(gap for gap in gaps if gap.first_offset <= gap.last_offset)


def read_committed_offsets(spark: SparkSession, checkpoint: str) -> Offsets:
    """Return a folder topic consumer's last consumed offsets. Safe to call while the consumer is running."""
    state = Journal(spark, f"{checkpoint}/{_JOURNAL_DIR}").last()
    if state is None:
        raise CheckpointMismatchError(
            f"{checkpoint} holds no positions in a folder topic."
        )
    return dict(state["saved"])


def report_consumer_positions(records: DataFrame, committed: Offsets) -> DataFrame:
    """Report consumer position and lag for each partition of a topic's `records`, given the `committed` offsets.

    Duplicate rows count once in `waiting_records`. `lost_offsets` counts the offsets that `find_lost_ranges` reports.
    """
    is_pending = is_after_offsets(committed)
    offset = col("log_offset")
    committed_offset = lookup_offset(committed, col("log_partition"))
    return records.groupBy("log_partition").agg(
        committed_offset.alias("saved_offset"),
        F.min(offset).alias("earliest_offset"),
        F.max(offset).alias("latest_offset"),
        count_distinct(when(is_pending, offset)).alias("waiting_records"),
        F.min(when(is_pending, col("appended_at"))).alias("waiting_since"),
        when(F.min(offset) > committed_offset, F.min(offset) - committed_offset - 1)
        .otherwise(0)
        .alias("lost_offsets"),
    )


class ConsumerCursor:
    """Tracks a consumer's committed offsets in `topic` and the number of `batches` it has processed.

    Depending on `intake`, data loss either fails the consumer or is recorded in `losses_table`. Loss is only detected
    once the partition has later records; offset gaps after a retained record do not count as loss.
    """

    def __init__(
        self,
        spark: SparkSession,
        topic: FolderTopic,
        intake: Intake,
        checkpoint: str,
        losses_table: Table,
    ):
        self._spark = spark
        self._topic = topic
        self._intake = intake
        self._losses = losses_table
        self._journal = Journal(spark, f"{checkpoint}/{_JOURNAL_DIR}")
        state = self._journal.last() or {}
        self._is_new = not state
        self.id: str = state.get("id", str(uuid.uuid4()))
        self.batches: int = state.get("batches", 0)
        self.cuts_batches: bool = state.get("cuts_batches", False)
        self.saved: dict[int, int] = dict(state.get("saved", []))
        self._planned: Offsets = dict(state.get("planned", []))

    @property
    def must_cut(self) -> bool:
        """Whether offset-based batching is required: batch size is or was limited, or the start may be mid-file."""
        may_start_mid_file = self._is_new and not isinstance(
            self._intake.start, BoundaryStart
        )
        return (
            self.cuts_batches or bool(self._intake.max_per_batch) or may_start_mid_file
        )

    def open(self) -> None:
        """Switch permanently to offset-based batching. Fail fast on an unreadable topic or disallowed data loss."""
        with self._topic.reading(self._spark):
            records = self._topic.read(self._spark)
            earliest, latest = get_offset_bounds(records)
            if self._is_new:
                self.saved = dict(
                    self._intake.start.passed(records, self._topic.name, latest)
                )
        self._account_for(find_lost_ranges(self.saved, earliest))
        if not self.cuts_batches:
            self.cuts_batches = True
            self._save()

    def check(self, next_offsets: Offsets | None = None) -> None:
        """Check for data loss, skipping the topic scan if `next_offsets` (the first unread offsets) rule it out."""
        if self.saved and (
            next_offsets is None or find_lost_ranges(self.saved, next_offsets)
        ):
            self._account_for(
                find_lost_ranges(
                    self.saved, get_offset_bounds(self._topic.read(self._spark))[0]
                )
            )

    def advance(self, end_offsets: Offsets) -> None:
        """Commit offsets up to and including `end_offsets`."""
        self.saved |= {
            partition: max(end, self.saved.get(partition, end))
            for partition, end in end_offsets.items()
        }
        self._save()

    def drain(
        self,
        process_batch: Callable[[DataFrame, int], None],
        should_continue: Callable[[], bool],
    ) -> None:
        """Call `process_batch` with each batch and its ID until the backlog is drained or `should_continue` is false.

        Offset ranges are persisted before a batch runs, so an incomplete batch is retried with the same ranges even if
        the size limit has changed. Duplicate rows stay in the batch but count as one record.
        """
        if self._planned and should_continue():
            self._run(self._planned, self._topic.read(self._spark), process_batch)
        while not self._planned and not self._work_off(process_batch, should_continue):
            log.warning(
                "Files of topic %s have gone while they were waiting; planning anew",
                self._topic.name,
            )

    def _work_off(
        self,
        process_batch: Callable[[DataFrame, int], None],
        should_continue: Callable[[], bool],
    ) -> bool:
        """Process the current backlog. Return False if files were deleted and the batches must be replanned."""
        with temporary_steps(self._spark):
            with self._topic.reading(self._spark):
                records = self._topic.read(self._spark).where(
                    is_after_offsets(self.saved)
                )
                backlog = BacklogIndex(
                    records.withColumn("file", col("_metadata.file_path")),
                    self._intake.oldest_first,
                )
            self.check(backlog.firsts)
            for batch in backlog.polls(self._intake.max_per_batch or sys.maxsize):
                if not should_continue():
                    break
                if len(
                    existing_files := filter_existing_files(self._spark, batch.files)
                ) < len(batch.files):
                    return False
                self._run(
                    batch.ends,
                    self._topic.read(self._spark, existing_files),
                    process_batch,
                )
        return True

    def _run(
        self,
        end_offsets: Offsets,
        records: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
    ) -> None:
        self._planned = end_offsets
        self._save()
        process_batch(
            records.where(
                is_after_offsets(self.saved) & is_within_end_offsets(end_offsets)
            ),
            self.batches,
        )
        self._planned, self.batches = {}, self.batches + 1
        self.advance(end_offsets)

    def _account_for(self, lost_ranges: list[LostRange]) -> None:
        if not lost_ranges:
            return
        message = f"Topic {self._topic.name} dropped unread records: {'; '.join(map(str, lost_ranges))}."
        if self._intake.fail_on_data_loss:
            raise DataLossError(
                f"{message} Restore them, or start the job without failing on data loss."
            )
        log.warning("%s They are listed in %s", message, self._losses.path)
        losses_df = self._spark.createDataFrame(
            [(self._topic.name, *lost_range, None) for lost_range in lost_ranges],
            LOST_RANGE_SCHEMA,
        ).coalesce(1)
        timestamped_df = losses_df.withColumn("noticed_at", current_timestamp())
        self._losses.upsert(timestamped_df, ["topic", "log_partition", "first_offset"])

    def _save(self) -> None:
        offsets = {
            "saved": sorted(self.saved.items()),
            "planned": sorted(self._planned.items()),
        }
        self._journal.supersede(
            {
                "id": self.id,
                "batches": self.batches,
                "cuts_batches": self.cuts_batches,
                **offsets,
            }
        )
