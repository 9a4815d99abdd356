"""Consumer lag for a consumer that polls at a fixed interval with a limit on records per poll.

Each poll has a fixed number of slots, numbered consecutively across polls. A record takes the first slot of the next
poll at or after its arrival, or the slot after the previous record's if that is later. In closed form this is its
rank plus a running maximum, so two running aggregates model the whole queue without scanning it in a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    unix_micros,
)

from tickloom.functions.clock import HOUR, SECOND, floor_timestamp, to_micros
from tickloom.functions.structs import make_struct
from tickloom.operators.ordered import with_running_aggregates, highest, total
from tickloom.schemas import RECORD_POSITION


@dataclass(frozen=True)
class PollRate:
    """A polling schedule that fetches up to `max_records` every `refresh_seconds`, aligned to the epoch."""

    max_records: int
    refresh_seconds: int

    def __post_init__(self) -> None:
        if self.max_records < 1 or self.refresh_seconds < 1:
            raise ValueError(
                "A consumer takes at least one record, at most once a second."
            )

    def micros_to_poll(self) -> Column:
        """Return the microseconds from `appended_at` to the first poll at or after it."""
        return pmod(
            -unix_micros("appended_at"), lit(to_micros(self.refresh_seconds * SECOND))
        )

    def unused_places(self) -> Column:
        """Return the number of unused slots before a record's first poll, if all `earlier` records were consumed."""
        poll_time = unix_micros("appended_at") + self.micros_to_poll()
        interval_micros = to_micros(self.refresh_seconds * SECOND)
        return call_function(
            "div", poll_time, lit(interval_micros)
        ) * self.max_records - col("earlier")


def compute_consumer_lag(
    records: DataFrame, poll_rates: Sequence[PollRate]
) -> DataFrame:
    """Compute the record count, deferred count and wait times in seconds per poll rate and append hour.

    A record is deferred if it misses its first poll. Records are deduplicated, and all partitions form one queue
    ordered by append time. Backlog carries over between hours, but unused capacity does not.
    """
    poll_rates = list(dict.fromkeys(poll_rates))
    arrival_counts = (
        records.select(*RECORD_POSITION, "appended_at")
        .distinct()
        .groupBy("appended_at")
        .count()
    )
    ranked = with_running_aggregates(
        arrival_counts, [], ["appended_at"], before={"earlier": total(col("count"))}
    )
    folds = {
        f"unused_{i}": highest(rate.unused_places())
        for i, rate in enumerate(poll_rates)
    }
    queue_states = (
        make_struct(
            max_records=lit(rate.max_records),
            refresh_seconds=lit(rate.refresh_seconds),
            to_poll=rate.micros_to_poll() / 1e6,
            ahead=greatest(col(unused_column) - rate.unused_places(), lit(0)),
        )
        for unused_column, rate in zip(folds, poll_rates)
    )
    return _aggregate_hourly_lag(
        with_running_aggregates(ranked, [], ["appended_at"], before=folds).select(
            "*", inline(array(*queue_states))
        )
    )


def _aggregate_hourly_lag(arrivals: DataFrame) -> DataFrame:
    """Aggregate lag by poll rate and hour. Each row is `count` records behind `ahead` others at their first poll."""
    poll_size = col("max_records")
    count = col("count")
    backlog = col("ahead")
    interval = col("refresh_seconds")
    full_polls = call_function("div", backlog % poll_size + count, poll_size).cast(
        "double"
    )
    remainder = (backlog + count) % poll_size
    polls_missed = count * expr("double(ahead div max_records)") + full_polls * (
        poll_size * (full_polls - 1) / 2 + remainder
    )
    max_wait = col("to_poll") + interval * call_function(
        "div", backlog + count - 1, poll_size
    )
    return arrivals.groupBy(
        "max_records",
        "refresh_seconds",
        floor_timestamp("appended_at", HOUR).alias("hour_start"),
    ).agg(
        F.sum(count).alias("record_count"),
        F.sum(least(count, greatest(backlog + count - poll_size, lit(0)))).alias(
            "deferred_count"
        ),
        (F.sum(count * col("to_poll") + interval * polls_missed) / F.sum(count)).alias(
            "mean_wait"
        ),
        F.max(max_wait).alias("max_wait"),
    )
