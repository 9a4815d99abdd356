"""Tests for size-limited batches that consume a topic's oldest records first."""

import heapq
import random

import pytest

from tests.rows import at, land, message, collect_rows
from tickloom import schemas
from tickloom.cli import main
from tickloom.sources import backlog
from tickloom.sources.topic import FolderTopic, Intake
from tickloom.streaming.consumer import RawIngestJob
from tickloom.streaming.runtime import AVAILABLE_NOW_TRIGGER
from tickloom.streaming.window_stats import WindowStatsJob


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(f"{tmp_path}/log")


def records(partition, seconds, offsets=None):
    """Build tick records whose append time equals their event time. A null time also gives a null payload."""
    return [
        (
            "raw_events",
            partition,
            offset,
            *(
                (None, None)
                if second is None
                else (at(second), message("A", 1, second))
            ),
        )
        for offset, second in zip(offsets or range(len(seconds)), seconds, strict=True)
    ]


def get_batch_numbers(job):
    return {
        (row[0], row[1]): row[2]
        for row in collect_rows(job.result(), "log_partition", "log_offset", "batch_no")
    }


def test_batches_follow_timestamp_merge_of_partitions_across_restart(
    spark, tmp_path, topic, monkeypatch
):
    monkeypatch.setattr(backlog, "PAGE_BATCHES", 2)
    rng, partition_logs = random.Random(5), []
    for partition, size in ((-1, 3), (0, 150), (4, 40)):
        seconds = [
            None if n % 19 == 0 else 60 * n // size + rng.choice([0, 0, 0, -9, 4])
            for n in range(size)
        ]
        partition_logs.append(
            records(partition, seconds, sorted(rng.sample(range(-40, 400), size)))
        )
    rows = [row for log in partition_logs for row in log]
    land(tmp_path / "log", schemas.RECORD_SCHEMA, rows[::2] + rows[5:6] * 100)
    land(tmp_path / "log", schemas.RECORD_SCHEMA, rows[1::2])
    for max_batches in (1, None):
        job = RawIngestJob(
            spark, topic, f"{tmp_path}/job", Intake("earliest", 45, oldest_first=True)
        )
        job.start(AVAILABLE_NOW_TRIGGER, max_batches).awaitTermination()
    merged = heapq.merge(*partition_logs, key=lambda row: row[3] or at(-1000))
    assert get_batch_numbers(job) == {
        row[1:3]: index // 45 + 1 for index, row in enumerate(merged)
    }
    assert job.result().count() == len(rows)


def test_window_job_drops_no_ticks_from_hot_partition(spark, tmp_path, topic):
    """With round-robin, the sparse partition would push the watermark past the hot partition's windows in batch 1."""
    land(
        tmp_path / "log",
        schemas.RECORD_SCHEMA,
        records(0, range(0, 7200, 400)) + records(1, [0, 7200]),
    )
    job = WindowStatsJob(
        spark, topic, f"{tmp_path}/job", intake=Intake("earliest", 5), log_progress=True
    )
    job.start(AVAILABLE_NOW_TRIGGER).awaitTermination()
    assert (
        collect_rows(job.progress.table.read(), "input_rows", "late_rows")
        == [(5, 0)] * 4
    )
    assert job.result().count() == 2 * 19


def test_drain_command_honors_oldest_first_flag(spark, tmp_path, topic):
    land(tmp_path / "log", schemas.RECORD_SCHEMA, records(0, [9]) + records(1, [1, 2]))
    main(
        f"drain --source {topic.source} --output {tmp_path}/job --max-per-batch 2 --oldest-first".split()
    )
    assert get_batch_numbers(RawIngestJob(spark, topic, f"{tmp_path}/job")) == {
        (1, 0): 1,
        (1, 1): 1,
        (0, 0): 2,
    }
