"""Consume a topic according to a `Intake`, with the same semantics for Kafka and folder topics."""

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tickloom import schemas
from tickloom.errors import CheckpointMismatchError
from tickloom.functions.positions import Offsets
from tickloom.sources.cursor import LOST_RANGE_SCHEMA, ConsumerCursor
from tickloom.sources.files import filter_existing_files, stream_parquet
from tickloom.sources.table import Table
from tickloom.sources.topic import (
    RECORDS_PER_POLL,
    FolderTopic,
    Intake,
    Topic,
    get_offset_bounds,
)
from tickloom.streaming.checkpoints import Checkpoint
from tickloom.streaming.paced import RateLimitedAggregate, RateLimitedQuery
from tickloom.streaming.runtime import (
    AVAILABLE_NOW_TRIGGER,
    Batch,
    Trigger,
    get_trigger_interval,
    start_foreach_batch,
)
from tickloom.workspace import new_temp_path

BatchHandler = Callable[[Batch], None]


class Consumer:
    """Consumes a topic in batches for the job in `folder`. `losses` records a folder topic's lost offset ranges."""

    def __init__(self, spark: SparkSession, topic: Topic, intake: Intake, folder: str):
        self.topic = topic
        self.losses = Table(spark, f"{folder}/data_loss", LOST_RANGE_SCHEMA)
        self._spark = spark
        self._intake = intake

    def start(
        self,
        handler: BatchHandler,
        checkpoint_path: str,
        trigger: Trigger,
        max_batches: int | None = None,
    ) -> StreamingQuery:
        """Start a query that calls `handler` on every batch, or only on the next `max_batches`.

        Once a folder topic is read with a record limit, or from a timestamp or offsets, its checkpoint is offset-based.
        """
        cursor = self._cursor(checkpoint_path, self._intake)
        if cursor and cursor.must_cut:
            cursor.open()
            return self._start_polling(cursor, handler, trigger, max_batches)
        if max_batches is not None:
            raise ValueError(
                "Only a folder that is read with a limit on records can stop after a number of batches."
            )
        return self._start_stream(
            cursor, lambda df: df, handler, checkpoint_path, trigger, "append"
        )

    def start_aggregate(
        self,
        aggregate: Callable[[DataFrame], DataFrame],
        handler: BatchHandler,
        checkpoint_path: str,
        trigger: Trigger,
    ) -> StreamingQuery | RateLimitedQuery:
        """Start a query that applies `aggregate` to the records and calls `handler` on the rows each batch updates.

        For a folder topic, any record limit must be set on the first start. It can be changed or omitted later.
        Rate-limited batches read the oldest records first, so that no partition falls behind the watermark.
        """
        cursor = self._cursor(checkpoint_path, replace(self._intake, oldest_first=True))
        checkpoint = Checkpoint(self._spark, checkpoint_path)
        if not (cursor and cursor.must_cut):
            return self._start_stream(
                cursor, aggregate, handler, checkpoint_path, trigger, "update"
            )
        if checkpoint.has_progress() and not cursor.cuts_batches:
            raise CheckpointMismatchError(
                f"The checkpoint {checkpoint_path} goes by whole files. Limit those, or start afresh."
            )
        cursor.open()
        rate_limited_aggregate = RateLimitedAggregate(checkpoint, aggregate, handler)
        try:
            return RateLimitedQuery(
                self._start_polling(cursor, rate_limited_aggregate.feed, trigger, None),
                rate_limited_aggregate.query,
            )
        except BaseException:
            rate_limited_aggregate.query.stop()
            raise

    def _cursor(self, checkpoint_path: str, intake: Intake) -> ConsumerCursor | None:
        if not isinstance(self.topic, FolderTopic):
            return None
        return ConsumerCursor(
            self._spark, self.topic, intake, checkpoint_path, self.losses
        )

    def _start_stream(
        self,
        cursor: ConsumerCursor | None,
        transform: Callable[[DataFrame], DataFrame],
        handler: BatchHandler,
        checkpoint_path: str,
        trigger: Trigger,
        output_mode: str,
    ) -> StreamingQuery:
        """Start a query where Spark sets batch boundaries. A folder topic's cursor only tracks them to detect data loss."""

        def process_batch(batch: Batch) -> None:
            files = filter_existing_files(
                self._spark,
                Checkpoint(self._spark, checkpoint_path).files(batch.batch_id),
            )
            if files:
                self._handle_and_advance(
                    cursor, self.topic.read(self._spark, files), lambda: handler(batch)
                )
            else:
                handler(batch)

        if cursor and self._intake.fail_on_data_loss:
            cursor.check()
        stream_df = transform(
            self.topic.follow(self._spark, self._intake, checkpoint_path)
        )
        return start_foreach_batch(
            stream_df,
            process_batch if cursor else handler,
            checkpoint_path,
            trigger,
            output_mode,
        )

    def _handle_and_advance(
        self, cursor: ConsumerCursor, records_df: DataFrame, handler: Callable[[], None]
    ) -> None:
        """Run `handler` while checking the batch's offsets in a background thread, then advance the cursor.

        With `fail_on_data_loss`, the check completes before `handler` runs.
        """

        @inheritable_thread_target(self._spark)
        def check_and_get_end_offsets() -> Offsets:
            min_offsets, max_offsets = get_offset_bounds(records_df)
            cursor.check(min_offsets)
            return max_offsets

        with ThreadPoolExecutor(1) as pool:
            end_offsets_future = pool.submit(check_and_get_end_offsets)
            if self._intake.fail_on_data_loss:
                end_offsets_future.result()
            handler()
        cursor.advance(end_offsets_future.result())

    def _start_polling(
        self,
        cursor: ConsumerCursor,
        handler: BatchHandler,
        trigger: Trigger,
        max_batches: int | None,
    ) -> StreamingQuery:
        """Start a query where the open `cursor` sets batch boundaries.

        The stream only triggers polling: once at startup, and whenever new files arrive.
        """
        stop_at_batch, next_poll_time = (
            None if max_batches is None else cursor.batches + max_batches
        ), time.monotonic()

        def poll(trigger_batch: Batch) -> None:
            query = self._spark.streams.get(trigger_batch.stream_id)

            def wait_for_next_poll() -> bool:
                nonlocal next_poll_time
                while (
                    cursor.batches != stop_at_batch
                    and query.isActive
                    and time.monotonic() < next_poll_time
                ):
                    time.sleep(0.05)
                next_poll_time = (
                    time.monotonic() + get_trigger_interval(trigger).total_seconds()
                )
                return cursor.batches != stop_at_batch and query.isActive

            cursor.drain(
                lambda records_df, batch_id: handler(
                    Batch(records_df, cursor.id, batch_id)
                ),
                wait_for_next_poll,
            )

        file_stream_df = stream_parquet(
            self._spark, self.topic.source, schemas.RECORD_SCHEMA
        )
        return start_foreach_batch(
            file_stream_df, poll, new_temp_path(self._spark, "landings"), trigger
        )


class RawIngestJob:
    """Copies a topic's raw records to a table exactly once, tagging each with the number of the batch that read it."""

    def __init__(
        self,
        spark: SparkSession,
        topic: Topic,
        folder: str,
        intake: Intake = Intake("earliest", RECORDS_PER_POLL),
    ):
        if not intake.max_per_batch:
            raise ValueError("Draining needs a limit on the records per batch.")
        self.table = Table(
            spark, f"{folder}/records", f"{schemas.RECORD_SCHEMA}, batch_no int"
        )
        self.consumer = Consumer(spark, topic, intake, folder)
        self.checkpoint = f"{folder}/checkpoint"

    @property
    def last_batch_no(self) -> int:
        """The last committed batch number, or 0 if there is none. Numbering starts at 1 and continues across restarts."""
        return self.table.note("batch_no", 0)

    def start(
        self, trigger: Trigger = AVAILABLE_NOW_TRIGGER, max_batches: int | None = None
    ) -> StreamingQuery:
        return self.consumer.start(self._append, self.checkpoint, trigger, max_batches)

    def result(self) -> DataFrame:
        return self.table.read()

    def _append(self, batch: Batch) -> None:
        if not batch.is_in(self.table):
            batch_no = self.last_batch_no + 1
            records_df = batch.rows.dropDuplicates(
                ["log_partition", "log_offset"]
            ).withColumn("batch_no", lit(batch_no))
            self.table.append(records_df, progress=batch.progress, batch_no=batch_no)
