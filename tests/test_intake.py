"""Tests for offset-based reads of a folder topic: batch limits, restarts, replays, corrupt files and data loss."""

import time
from collections import Counter
from datetime import timedelta
from itertools import pairwise, zip_longest

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException

from tests.rows import (
    START,
    at,
    get_file_mtimes,
    make_df,
    land,
    write_payloads,
    message,
    list_parquet_files,
    collect_rows,
)
from tickloom import schemas
from tickloom.cli import main
from tickloom.errors import DataLossError, UnreadableSourceError
from tickloom.sources.backlog import allocate_round_robin
from tickloom.sources.cursor import ConsumerCursor
from tickloom.sources.files import Location
from tickloom.sources.topic import FolderTopic, Intake
from tickloom.streaming.consumer import Consumer, RawIngestJob
from tickloom.streaming.history import HistoryJob
from tickloom.streaming.runtime import AVAILABLE_NOW_TRIGGER, processing_time_trigger
from tickloom.streaming.window_stats import WindowStatsJob

LOST = "log_partition", "first_offset", "last_offset"


@pytest.fixture
def log(tmp_path):
    return tmp_path / "the log"


@pytest.fixture
def drain(spark, tmp_path, log):
    def run(limit, max_batches=None, starting="earliest", fail_on_loss=False):
        job = RawIngestJob(
            spark,
            FolderTopic(str(log)),
            f"{tmp_path}/job",
            Intake(starting, limit, fail_on_loss),
        )
        job.start(AVAILABLE_NOW_TRIGGER, max_batches).awaitTermination()
        return job

    return run


def records(partition, offsets, topic="raw_events"):
    return [
        (topic, partition, offset, START, None if offset % 3 else b"\xff%d" % offset)
        for offset in offsets
    ]


def batches(job):
    """Return the (partition, offset) pairs of the ingested records, grouped by batch."""
    rows = sorted(collect_rows(job.result(), "batch_no", "log_partition", "log_offset"))
    return [
        [row[1:] for row in rows if row[0] == batch_no]
        for batch_no in range(1, job.last_batch_no + 1)
    ]


@given(
    st.dictionaries(st.integers(-2, 9), st.integers(1, 9), min_size=1),
    st.integers(0, 60),
)
def test_allocates_records_round_robin_across_partitions(pending_counts, limit):
    rounds = zip_longest(
        *([partition] * count for partition, count in sorted(pending_counts.items()))
    )
    order = [
        partition
        for partitions in rounds
        for partition in partitions
        if partition is not None
    ]
    assert +Counter(allocate_round_robin(pending_counts, limit)) == Counter(
        order[:limit]
    )


def test_file_with_gaps_and_duplicates_drains_in_full_batches_across_restart(
    drain, log
):
    distinct = records(0, range(-70, 230)) + records(
        7, [5, 64, 10**6, 2**40, 2**40 + 63]
    )
    distinct += records(-1, range(0, 900, 9))
    land(
        log,
        schemas.RECORD_SCHEMA,
        [*distinct[::-1], *distinct[:50] * 40, *records(0, range(500), "other")],
    )
    assert drain(110, max_batches=2).last_batch_no == 2
    job = drain(110)
    assert [len(batch) for batch in batches(job)] == [110, 110, 110, 75]
    consumed = sorted(collect_rows(job.result()))
    assert [row[:5] for row in consumed] == sorted(distinct)
    assert all(
        row[5] <= next_row[5]
        for row, next_row in pairwise(consumed)
        if row[1] == next_row[1]
    )


def test_uncommitted_batch_is_replayed_with_same_records(drain, log, monkeypatch):
    land(log, schemas.RECORD_SCHEMA, records(0, range(5)))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(ConsumerCursor, "advance")
        drain(2)
    land(log, schemas.RECORD_SCHEMA, records(1, [0]) + records(0, [1]))
    assert batches(drain(9)) == [[(0, 0), (0, 1)], [(0, 2), (0, 3), (0, 4), (1, 0)]]


def test_unreadable_source_is_named_in_error_and_progress_is_preserved(
    drain, log, tmp_path
):
    with pytest.raises(UnreadableSourceError, match="no such file or folder"):
        drain(2)
    land(log, schemas.RECORD_SCHEMA, records(0, range(3)))
    drain(2, max_batches=1)
    mtimes_before = get_file_mtimes(tmp_path / "job")
    corrupt_file = log / "damaged.parquet"
    corrupt_file.write_bytes(b"made up for the test")
    with pytest.raises(
        UnreadableSourceError,
        match=r"topic raw_events.*damaged\.parquet.*not a Parquet file",
    ):
        drain(2)
    assert get_file_mtimes(tmp_path / "job") == mtimes_before
    corrupt_file.unlink()
    assert batches(drain(2)) == [[(0, 0), (0, 1)], [(0, 2)]]


def test_batch_reads_only_its_files_and_detects_expiry_mid_backlog(
    spark, tmp_path, log
):
    files = [
        land(log, schemas.RECORD_SCHEMA, records(0, [n, n + 1])).rename(
            log / f"[{n}]%.parquet"
        )
        for n in (0, 2, 4)
    ]
    consumer = Consumer(
        spark, FolderTopic(str(log)), Intake("earliest", 2), str(tmp_path)
    )
    consumed = []

    def consume_and_expire(batch):
        consumed.append(
            (
                len(batch.rows.inputFiles()),
                sorted(collect_rows(batch.rows, "log_offset")),
            )
        )
        for file in files[:2]:
            file.unlink(missing_ok=True)

    consumer.start(
        consume_and_expire, f"{tmp_path}/checkpoint", AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    assert consumed == [(1, [(0,), (1,)]), (1, [(4,), (5,)])]
    assert collect_rows(consumer.losses.read(), *LOST) == [(0, 2, 3)]


def test_running_job_starts_at_latest_respects_rate_limit_and_can_stop_mid_backlog(
    spark, tmp_path, log
):
    def make_job(config):
        return HistoryJob(
            spark, FolderTopic(str(log)), f"{tmp_path}/job", intake=config
        )

    write_payloads(log, [message("OLD", 1, 0)])
    limited_job = make_job(Intake("latest", 2))
    query = limited_job.start(processing_time_trigger(timedelta(hours=1)))
    query.stop()
    write_payloads(
        log, [message("A", 1, second) for second in range(1, 6)], first_offset=1
    )
    query = limited_job.start(processing_time_trigger(timedelta(hours=1)))
    deadline = time.monotonic() + 120
    while limited_job.history.read().isEmpty() and time.monotonic() < deadline:
        time.sleep(0.2)
    time.sleep(2)
    query.stop()
    assert sorted(collect_rows(limited_job.history.read(), "log_offset")) == [
        (1,),
        (2,),
    ]
    make_job(Intake()).start(AVAILABLE_NOW_TRIGGER).awaitTermination()
    assert sorted(collect_rows(limited_job.history.read(), "event_time")) == [
        (at(second),) for second in range(1, 6)
    ]


def test_data_loss_fails_strict_job_and_is_reported_once_by_tolerant_job(
    drain, log, tmp_path
):
    consumed_file = land(
        log, schemas.RECORD_SCHEMA, records(0, [0, 1]) + records(1, [0])
    )
    land(log, schemas.RECORD_SCHEMA, records(2, [0]))
    drain(9)
    # Not data loss: partition 1 expires only consumed records, partition 2 has an offset gap, and partition 3 is new.
    consumed_file.unlink()
    land(
        log,
        schemas.RECORD_SCHEMA,
        records(0, [7]) + records(1, [1]) + records(2, [50]) + records(3, [90]),
    )
    mtimes_before = get_file_mtimes(tmp_path / "job")
    with pytest.raises(
        DataLossError, match=r"records: offsets 2 to 6 of partition 0\."
    ):
        drain(9, fail_on_loss=True)
    assert get_file_mtimes(tmp_path / "job") == mtimes_before
    drain(9, max_batches=0)
    job = drain(9)
    assert collect_rows(job.consumer.losses.read(), *LOST) == [(0, 2, 6)]
    assert batches(drain(9, fail_on_loss=True))[1:] == [
        [(0, 7), (1, 1), (2, 50), (3, 90)]
    ]


def test_window_job_detects_data_loss_on_folder_topic(spark, tmp_path, log):
    def make_job(fail_on_loss):
        return WindowStatsJob(
            spark,
            FolderTopic(str(log)),
            f"{tmp_path}/job",
            "reuse",
            Intake("earliest", None, fail_on_loss),
        )

    consumed_file = write_payloads(log, [message("A", 1.0, 10)])
    make_job(fail_on_loss=True).start(AVAILABLE_NOW_TRIGGER).awaitTermination()
    consumed_file.unlink()
    write_payloads(log, [message("A", 3.0, 20)], first_offset=4)
    mtimes_before = get_file_mtimes(tmp_path / "job")
    command = f"window-stats --checkpoint {tmp_path}/job --checkpoint-mode reuse --fail-on-data-loss --once --source"
    with pytest.raises(SystemExit, match="offsets 1 to 3 of partition 0"):
        main([*command.split(), str(log)])
    assert get_file_mtimes(tmp_path / "job") == mtimes_before
    tolerant_job = make_job(fail_on_loss=False)
    tolerant_job.start(AVAILABLE_NOW_TRIGGER).awaitTermination()
    assert collect_rows(tolerant_job.consumer.losses.read(), *LOST) == [(0, 1, 3)]
    assert collect_rows(tolerant_job.result(), "avg_price") == [(2.0,), (2.0,)]


def test_data_loss_fails_running_strict_job_before_batch_is_processed(
    spark, tmp_path, log
):
    consumed_file = write_payloads(log, [message("A", 1.0, 10)])
    job = HistoryJob(
        spark,
        FolderTopic(str(log)),
        f"{tmp_path}/job",
        intake=Intake("earliest", None, True),
    )
    query = job.start()
    query.processAllAvailable()
    consumed_file.unlink()
    write_payloads(log, [message("A", 3.0, 20)], first_offset=4)
    with pytest.raises(StreamingQueryException, match="offsets 1 to 3 of partition 0"):
        query.awaitTermination(120)
    assert collect_rows(job.history.read(), "log_offset") == [(0,)]


def test_published_offsets_stay_contiguous_after_crash_and_full_expiry(
    spark, log, monkeypatch
):
    topic = FolderTopic(str(log))
    messages_df = make_df(spark, "payload binary", [(b"a",), (b"b",)]).coalesce(1)
    land(log, schemas.RECORD_SCHEMA, records(0, [40]))
    topic.publish(messages_df, "first")
    for file in list_parquet_files(log):
        file.unlink()
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Location, "land")
        topic.publish(messages_df, "second")
    topic.publish(messages_df, "second")
    assert sorted(collect_rows(topic.read(spark), "log_partition", "log_offset")) == [
        (0, 43),
        (0, 44),
    ]


def test_drain_command_defaults_to_150_records_per_batch(spark, tmp_path, log):
    land(log, schemas.RECORD_SCHEMA, records(0, range(151), "mine"))
    main(
        [
            "drain",
            "--source",
            str(log),
            "--topic",
            "mine",
            "--output",
            f"{tmp_path}/job",
        ]
    )
    assert list(
        map(len, batches(RawIngestJob(spark, FolderTopic(str(log)), f"{tmp_path}/job")))
    ) == [150, 1]


def test_rejects_zero_max_per_batch():
    with pytest.raises(ValueError, match="at least one"):
        Intake(max_per_batch=0)
