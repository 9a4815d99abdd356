"""Tests for the producer, the window job and the topic that connects them."""

import json
import logging
import os
import re
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.dataset as ds
import pytest

from tests.rows import (
    START,
    at,
    delete_last_commit,
    make_df,
    land,
    write_payloads,
    message,
    list_parquet_files,
    collect_rows,
)
from tickloom import schemas
from tickloom.operators.ingest import extract_ticks
from tickloom.operators.windows import Windows, window_price_stats
from tickloom.sources.files import stream_parquet
from tickloom.sources.table import Table
from tickloom.sources.topic import (
    FolderTopic,
    Intake,
    KafkaTopic,
    from_kafka_rows,
    open_topic,
)
from tickloom.streaming.producer import start_producer
from tickloom.streaming.runtime import AVAILABLE_NOW_TRIGGER
from tickloom.streaming.window_stats import WindowStatsJob, run_feed, resolve_run_folder


@pytest.fixture
def log(tmp_path):
    return tmp_path / "log"


@pytest.fixture
def run(spark, tmp_path, log):
    """Return a helper that writes ticks whose price equals their event time in seconds, then runs the window job."""

    def write_and_run(*seconds, mode="reuse", intake=Intake("earliest"), console=False):
        if seconds:
            write_payloads(
                log, [message("A", float(second), second) for second in seconds]
            )
        job = WindowStatsJob(
            spark,
            FolderTopic(str(log)),
            str(tmp_path / "job"),
            mode,
            intake,
            console=console,
        )
        job.start(AVAILABLE_NOW_TRIGGER).awaitTermination()
        return job

    return write_and_run


def windows(job: WindowStatsJob) -> dict[int, tuple]:
    rows = collect_rows(
        job.result(), "window_start", "avg_price", "max_price", "min_price"
    )
    return {
        int((start - START).total_seconds()): tuple(stats) for start, *stats in rows
    }


def test_resumed_job_updates_open_windows_and_evicts_closed_ones(spark, run):
    run(10, 40, 200)
    job = run(15, 45, 70)
    assert windows(job) == {
        -30: (10, 10, 10),
        0: (25, 40, 10),
        30: (155 / 3, 70, 40),
        60: (70, 70, 70),
        150: (200, 200, 200),
        180: (200, 200, 200),
    }
    state_df = spark.read.format("statestore").load(f"{job.folder}/checkpoint")
    assert sorted(collect_rows(state_df, "key.window.start")) == [
        (at(start) + Windows().lead,) for start in (30, 60, 150, 180)
    ]


def test_late_tick_filtering_lags_watermark_by_one_batch_with_backlog(run, log):
    for index, seconds in enumerate([(10, 40), (200,), (15,), (20, 45), (70,)]):
        file = write_payloads(
            log, [message("A", float(second), second) for second in seconds]
        )
        os.utime(file, (time.time(), time.time() - 60 + index))
    stats_by_window = windows(run(intake=Intake("earliest", max_files=1)))
    assert [stats_by_window[start] for start in (-30, 0, 30)] == [
        (12.5, 15, 10),
        (65 / 3, 40, 10),
        (155 / 3, 70, 40),
    ]


def test_batch_replay_is_idempotent(run):
    run(100)
    job = run(90)
    version_before = job.table.version()
    delete_last_commit(Path(job.folder, "checkpoint"))
    assert run().table.version() == version_before
    assert windows(run(110)) == {60: (100, 110, 90), 90: (100, 110, 90)}


def test_batches_from_new_checkpoint_are_not_treated_as_replays(run, tmp_path):
    job = run(100)
    Path(job.folder, "checkpoint").rename(tmp_path / "set-aside")
    assert windows(run(110))[90] == (105, 110, 100)


def test_fresh_mode_skips_backlog_and_preserves_previous_output(spark, run, log):
    previous_job = run(1000)
    mtimes_before = {
        file: file.stat().st_mtime_ns
        for file in Path(previous_job.folder, "window_stats").rglob("*")
    }
    fresh_job = run(mode="fresh", intake=Intake())
    assert (
        Path(fresh_job.folder).parent == Path(previous_job.folder)
        and windows(fresh_job) == {}
    )

    write_payloads(log, [message("A", 10.0, 10)])
    fresh_job.start(AVAILABLE_NOW_TRIGGER).awaitTermination()
    assert windows(fresh_job) == {-30: (10, 10, 10), 0: (10, 10, 10)}
    assert {
        file: file.stat().st_mtime_ns
        for file in Path(previous_job.folder, "window_stats").rglob("*")
    } == mtimes_before


def test_job_resumes_when_checkpointed_source_file_is_missing(run, log):
    job = run(100)
    expired_file = write_payloads(log, [message("A", 90.0, 90)])
    run()
    delete_last_commit(Path(job.folder, "checkpoint"))
    expired_file.unlink()
    assert windows(run(130))[120] == (130, 130, 130)


def test_console_prints_updated_rows_without_truncation(run, log, capsys):
    write_payloads(log, [message("LONG" * 20, 1.5, 0), b"not a message"])
    run(console=True)
    assert capsys.readouterr().out.count("LONG" * 20) == 2


def test_console_prints_all_rows_of_large_batch(run, log, capsys):
    write_payloads(log, [message(f"SYMBOL{n}", 1.5, 0) for n in range(25)])
    run(console=True)
    assert capsys.readouterr().out.count("SYMBOL") == 50


def test_rows_written_per_batch_stay_bounded_as_table_grows(
    spark, run, log, monkeypatch
):
    monkeypatch.setattr("tickloom.sources.table.MAX_SMALL_FOLDERS", 100)
    for batch_id in range(50):
        file = write_payloads(
            log,
            [
                message("A", float(batch_id), 60 * batch_id + time_shift)
                for time_shift in (0, -100)
            ],
            2 * batch_id,
        )
        os.utime(file, (time.time(), time.time() - 100 + batch_id))
    job = run(intake=Intake("earliest", max_files=1))
    versions = [
        json.loads(file.read_text())
        for file in sorted(Path(job.table.path, "versions").glob("*.json"))
    ]
    rows_written = [
        sum(
            ds.dataset(f"{job.table.path}/data/{name}").count_rows()
            for name in new["folders"].keys() - old["folders"]
        )
        for old, new in zip(versions, versions[1:])
    ]
    assert len(rows_written) >= 49 and max(rows_written) == rows_written[10] <= 12
    expected_df = window_price_stats(extract_ticks(FolderTopic(str(log)).read(spark)))
    assert sorted(collect_rows(job.result())) == sorted(collect_rows(expected_df))


def test_windows_support_pre_epoch_timestamps(spark, run, log):
    times = [
        "0001-01-01T00:01:00",
        "1969-12-31T23:00:00",
        "1970-01-01T00:00:00",
        "9999-12-31T23:00:00",
    ]
    write_payloads(
        log,
        [
            json.dumps({"symbol": "A", "price": 1, "event_time": event_time}).encode()
            for event_time in times
        ],
    )
    expected_df = window_price_stats(extract_ticks(FolderTopic(str(log)).read(spark)))
    assert (
        sorted(collect_rows(run().result())) == sorted(collect_rows(expected_df))
        and expected_df.count() == 8
    )


def test_missing_kafka_connector_raises_helpful_error(spark):
    with pytest.raises(
        RuntimeError, match="--packages org.apache.spark:spark-sql-kafka"
    ):
        KafkaTopic().read(spark)


def test_only_reuse_mode_resolves_to_root_folder_ignoring_case():
    assert resolve_run_folder("/jobs", "ReUse") == "/jobs"
    assert all(
        re.fullmatch(r"/jobs/run_\d{8}_\d{6}_\d+", resolve_run_folder("/jobs", mode))
        for mode in ("FRESH", "other")
    )


def test_producer_publishes_exactly_once_across_restarts(spark, tmp_path, log, caplog):
    topic = FolderTopic(str(log))
    source_dir = tmp_path / "responses"

    def run_producer(*polls):
        if polls:
            land(
                source_dir,
                schemas.RESPONSE_SCHEMA,
                [
                    (0, 1, "a", status, body, at(second))
                    for status, body, second in polls
                ],
            )
        responses_df = stream_parquet(spark, str(source_dir), schemas.RESPONSE_SCHEMA)
        start_producer(
            responses_df, topic, f"{tmp_path}/job", AVAILABLE_NOW_TRIGGER
        ).awaitTermination()

    quote = '{"symbol":"A","price":"1.5"}'
    with caplog.at_level(logging.INFO, "tickloom"):
        run_producer((200, quote, 1), (200, quote, 1), (503, quote, 2), (200, "{}", 3))
        run_producer((None, None, 4))
    run_producer((200, quote, 5))
    files_before = list_parquet_files(log)
    delete_last_commit(tmp_path / "job" / "checkpoint")
    run_producer()

    assert list_parquet_files(log) == files_before
    assert sorted(
        collect_rows(extract_ticks(topic.read(spark)).distinct(), "event_time")
    ) == [(at(1),), (at(1),), (at(5),)]
    assert (
        "published 2, skipped 2" in caplog.text
        and "published 0, skipped 1" in caplog.text
    )


def test_producer_and_window_job_run_concurrently_until_either_stops(
    spark, tmp_path, log
):
    source_dir = tmp_path / "responses"
    session = spark.newSession()
    land(
        source_dir,
        schemas.RESPONSE_SCHEMA,
        [(0, 1, "a", 200, '{"symbol":"A","price":"1.5"}', at(0))],
    )
    responses_df = stream_parquet(session, str(source_dir), schemas.RESPONSE_SCHEMA)
    table = Table(spark, f"{tmp_path}/window_job/window_stats")
    with ThreadPoolExecutor(1) as pool:
        feed_future = pool.submit(
            run_feed, responses_df, FolderTopic(str(log)), str(tmp_path)
        )
        deadline = time.monotonic() + 120
        while (
            not (table.partitions() or feed_future.done())
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        session.streams.active[0].stop()
    assert windows(feed_future.result()) == {-30: (1.5, 1.5, 1.5), 0: (1.5, 1.5, 1.5)}
    assert session.streams.active == []


def test_kafka_topic_builds_read_and_write_options():
    topic = open_topic("kafka://one:9092, two:9092,")
    assert topic == KafkaTopic("one:9092,two:9092", "raw_events", 3)
    assert topic.read_options(Intake(), tasks=64) == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "raw_events",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "minPartitions": "64",
    }
    assert topic.read_options(Intake("earliest", 150, True), tasks=64).items() >= {
        ("startingOffsets", "earliest"),
        ("maxOffsetsPerTrigger", "150"),
        ("failOnDataLoss", "true"),
    }
    assert topic.write_options() == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "topic": "raw_events",
        "kafka.retries": "3",
    }


def test_kafka_rows_are_mapped_to_record_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records_df = from_kafka_rows(
        make_df(spark, schema, [(None, b"{}", "raw_events", 2, 7, START)])
    )
    assert [
        f"{name} {dtype}" for name, dtype in records_df.dtypes
    ] == schemas.RECORD_SCHEMA.split(", ")
    assert collect_rows(records_df) == [("raw_events", 2, 7, START, b"{}")]
