"""Shared streaming utilities: triggers, state store settings and helpers for starting sinks."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import cache
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import format_duration
from tickloom.session import (
    PARQUET_DEFAULTS,
    SHUFFLE_PARTITIONS_KEY,
    get_shuffle_partitions,
    with_defaults,
)
from tickloom.sources.console import print_rows
from tickloom.sources.files import Location
from tickloom.sources.table import Table

Trigger = Mapping[str, Any]

# Process all available data, then stop.
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}
# Start the next micro-batch as soon as data is available, until stopped.
CONTINUOUS_TRIGGER: Trigger = {"processingTime": format_duration(timedelta(0))}

STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# Store state off-heap in RocksDB, with changelog checkpointing so that each batch persists only its changes.
# State row counts are disabled in progress reports because they require a lookup before every write.
# Stream-stream joins keep both sides in one state store per partition instead of four, which requires RocksDB.
ROCKSDB_DEFAULTS = {
    STATE_PROVIDER_KEY: ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

_QUERY_START_LOCK = Lock()


def processing_time_trigger(interval: timedelta) -> Trigger:
    """Return a trigger that starts a micro-batch once per `interval`, until stopped."""
    return {"processingTime": format_duration(interval)}


def get_trigger_interval(trigger: Trigger) -> timedelta:
    """Return the minimum interval between batch starts for a trigger defined by this module."""
    count, unit = trigger.get("processingTime", "0 seconds").split()
    return timedelta(**{unit: int(count)})


@dataclass(frozen=True)
class Batch:
    """A micro-batch, or its subset for a single `batch_no`. `stream_id` is the query ID stored in the checkpoint."""

    rows: DataFrame
    stream_id: str
    batch_id: int
    batch_no: int = 0

    @property
    def progress(self) -> dict[str, list[int]]:
        """The progress marker stored in a table's metadata to record that this batch was committed."""
        return {self.stream_id: [self.batch_id, self.batch_no]}

    def is_in(self, table: Table) -> bool:
        """Return whether this batch is a replay already committed to `table`. Batch IDs restart with a new checkpoint."""
        return (
            table.note("progress", {}).get(self.stream_id, [])
            >= self.progress[self.stream_id]
        )

    def compute_only(self) -> None:
        """Force evaluation with a no-op write. Spark commits a batch's state only when its rows are computed."""
        self.rows.write.format("noop").mode("append").save()

    def print(self, limit: int | None = None) -> None:
        """Print the batch ID and all rows, or only the first `limit` rows."""
        print(f"Batch: {self.batch_id}")
        print_rows(self.rows, limit)


def start_foreach_batch(
    stream: DataFrame,
    handler: Callable[[Batch], None],
    checkpoint: str,
    trigger: Trigger,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `handler` for each micro-batch of `stream`."""
    read_metadata = cache(
        Location(stream.sparkSession, f"{checkpoint}/metadata").read_json
    )
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: handler(Batch(df, read_metadata()["id"], batch_id))
    )
    with _temporary_stream_conf(stream):
        return (
            writer.outputMode(output_mode)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start()
        )


def start_foreach_batch_no(
    stream: DataFrame,
    handler: Callable[[Batch], None],
    checkpoint: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Start a query that splits each micro-batch by `batch_no` and calls `handler` for each group in ascending order."""

    def split_by_batch_no(batch: Batch) -> None:
        for batch_no in sorted(
            row.batch_no for row in batch.rows.select("batch_no").distinct().collect()
        ):
            handler(
                replace(
                    batch,
                    rows=batch.rows.where(col("batch_no") == batch_no),
                    batch_no=batch_no,
                )
            )

    return start_foreach_batch(stream, split_by_batch_no, checkpoint, trigger)


def start_file_sink(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    trigger: Trigger,
    options: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start appending `stream` to a Parquet folder using Spark's exactly-once file sink."""
    writer = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    with _temporary_stream_conf(stream, options):
        return writer.start(path)


@contextmanager
def _temporary_stream_conf(
    stream: DataFrame, options: Mapping[str, str] | None = None
) -> Iterator[None]:
    """Apply session defaults while a query starts. It copies the session config at startup, so only that query keeps them."""
    spark = stream.sparkSession
    with _QUERY_START_LOCK:
        state_conf = (
            ROCKSDB_DEFAULTS
            if spark.conf.get(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER) == ROCKSDB_PROVIDER
            else {}
        )
        shuffle_conf = {SHUFFLE_PARTITIONS_KEY: str(get_shuffle_partitions(spark))}
        with with_defaults(
            spark, {**PARQUET_DEFAULTS, **state_conf, **shuffle_conf, **(options or {})}
        ):
            yield
