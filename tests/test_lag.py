"""Tests that compare the lag of a rate-limited consumer with a poll-by-poll simulation."""

import random
from collections import defaultdict, deque
from datetime import UTC, datetime, timedelta
from statistics import mean

import pytest

from tests.rows import make_df, collect_rows
from tickloom import schemas
from tickloom.operators.lag import PollRate, compute_consumer_lag

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def simulate_polling_waits(times_us, rate):
    """Return record wait times in seconds, grouped by append hour, given append times in epoch microseconds."""
    interval_us = rate.refresh_seconds * 10**6
    queue = deque(sorted(times_us))
    waits = defaultdict(list)
    now = queue[0] // interval_us * interval_us
    while queue:
        for _ in range(rate.max_records):
            if queue and queue[0] <= now:
                waits[EPOCH + timedelta(hours=queue[0] // 3_600_000_000)].append(
                    (now - queue.popleft()) / 1e6
                )
        now += interval_us
    return waits


def test_backlog_carries_across_hours_but_unused_capacity_does_not(spark):
    rng = random.Random(3)
    times_us = [
        rng.randrange(-1800, 2700) * 4_000_000 + rng.choice([0, 1, -1])
        for _ in range(600)
    ]
    times_us += [-10_000_000] * 500 + [7_199_999_999] * 7
    rows = [
        ("t", n % 3, n, EPOCH + timedelta(microseconds=time_us), None)
        for n, time_us in enumerate(times_us)
    ]
    rates = [PollRate(3, 4), PollRate(2, 20), PollRate(1, 1)]
    expected = [
        (
            rate.max_records,
            rate.refresh_seconds,
            hour,
            len(waits),
            sum(wait >= rate.refresh_seconds for wait in waits),
        )
        + (pytest.approx(mean(waits), rel=1e-12), pytest.approx(max(waits), rel=1e-12))
        for rate in rates
        for hour, waits in simulate_polling_waits(times_us, rate).items()
    ]
    assert sorted(
        collect_rows(
            compute_consumer_lag(
                make_df(spark, schemas.RECORD_SCHEMA, rows + rows[::5]), rates
            )
        )
    ) == sorted(expected)
