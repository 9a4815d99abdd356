"""Helpers that the built-in queries use to replay stored tables into streaming jobs."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tickloom.sources.replay import Replay, delivery_number_by_time, get_time_range
from tickloom.sources.topic import FolderTopic, Intake
from tickloom.streaming.runtime import AVAILABLE_NOW_TRIGGER, Trigger

NUM_BATCHES = 3


def replay_in_time_order(
    df: DataFrame, time_column: str, span: tuple[int, int] | None = None
) -> Replay:
    """Create a replay that splits `df` into deliveries covering consecutive ranges of `time_column`."""
    span, row_count = (span, None) if span else get_time_range(df, time_column)
    return Replay(
        df, delivery_number_by_time(time_column, span, NUM_BATCHES), row_count
    )


def run_per_delivery(
    replay: Replay, start_query: Callable[[DataFrame, Trigger], StreamingQuery]
) -> None:
    """Run a job once per delivery, so each delivery is one micro-batch and each run resumes the previous one."""
    with replay:
        for _ in replay:
            start_query(replay.stream(), AVAILABLE_NOW_TRIGGER).awaitTermination()


def run_per_batch_no(
    arrivals: DataFrame, start_query: Callable[[DataFrame, Trigger], StreamingQuery]
) -> None:
    """Replay `arrivals` in their original batches, running the job once per `batch_no`."""
    run_per_delivery(Replay(arrivals, col("batch_no")), start_query)


def await_landed_files(query: StreamingQuery) -> None:
    """Block until `query` has processed all landed files. Wait twice, as the first wait may use a stale listing."""
    query.processAllAvailable()
    query.processAllAvailable()


@contextmanager
def as_backlog(records: DataFrame, topic: str) -> Iterator[tuple[FolderTopic, Intake]]:
    """Yield a topic preloaded with its `records` and a consumer config that reads them in several batches."""
    with replay_in_time_order(
        records.where(col("topic") == topic), "appended_at"
    ) as replay:
        num_files = replay.land(*replay.deliveries)
        yield FolderTopic(replay.path, topic), rate_limited_intake(
            num_files, NUM_BATCHES
        )


def batch_size_for(records: DataFrame, num_batches: int) -> int:
    """Return the smallest batch size that fits a single topic's `records` into at most `num_batches` batches."""
    return max(
        1,
        math.ceil(
            records.select("log_partition", "log_offset").distinct().count()
            / num_batches
        ),
    )


def rate_limited_intake(num_files: int, num_batches: int) -> Intake:
    """Return a config that starts at the earliest offset and spreads `num_files` over at most `num_batches` batches."""
    return Intake("earliest", max_files=max(1, math.ceil(num_files / num_batches)))
