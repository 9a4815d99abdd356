"""Tests for consumer start positions and the consumer position report."""

import pytest

from tests.rows import at, make_df, land, message, collect_rows
from tickloom import schemas
from tickloom.cli import main
from tickloom.errors import DataLossError, InvalidStartPositionError
from tickloom.sources.cursor import report_consumer_positions
from tickloom.sources.starts import (
    BoundaryStart,
    OffsetsStart,
    TimestampStart,
    parse_start,
)
from tickloom.sources.topic import FolderTopic, Intake, KafkaTopic
from tickloom.streaming.consumer import RawIngestJob
from tickloom.streaming.runtime import AVAILABLE_NOW_TRIGGER
from tickloom.streaming.window_stats import WindowStatsJob


def records(partition, seconds_by_offset):
    """Build tick records whose price, event time and append time all come from the given seconds."""
    return [
        ("raw_events", partition, n, at(t), message("A", t, t))
        for n, t in seconds_by_offset.items()
    ]


@pytest.fixture
def send(tmp_path):
    return lambda *logs: land(
        tmp_path / "log",
        schemas.RECORD_SCHEMA,
        sum((records(*log) for log in enumerate(logs)), []),
    )


@pytest.fixture
def drain(spark, tmp_path):
    def run(starting, fail_on_loss=False):
        job = RawIngestJob(
            spark,
            FolderTopic(f"{tmp_path}/log"),
            f"{tmp_path}/job",
            Intake(starting, 99, fail_on_loss),
        )
        job.start(AVAILABLE_NOW_TRIGGER).awaitTermination()
        return job

    return run


def taken(job):
    return sorted(collect_rows(job.result(), "log_partition", "log_offset"))


@pytest.mark.parametrize(
    ("text", "start"),
    [
        (" Earliest ", BoundaryStart("earliest")),
        (
            '{"t": {"0": 23, "1": -1}, "u": {}}',
            OffsetsStart({"t": {0: 23, 1: -1}, "u": {}}),
        ),
        ("2024-01-01", TimestampStart(at(0))),
        ("2024-01-01T02:00:05+02:00", TimestampStart(at(5))),
    ],
)
def test_parses_valid_start_positions(text, start):
    assert parse_start(text) == start


@pytest.mark.parametrize(
    "text",
    [
        "",
        "first",
        "{",
        '{"t": 3}',
        '{"t": {"a": 1}}',
        '{"t": {"0": -3}}',
        '{"t": {"0": 1.5}}',
    ],
)
def test_rejects_invalid_start_positions(text):
    with pytest.raises(InvalidStartPositionError, match="earliest, latest, a time"):
        parse_start(text)


def test_kafka_options_set_either_starting_offsets_or_timestamp():
    def get_start_options(starting):
        return {
            key: value
            for key, value in KafkaTopic().read_options(Intake(starting), 1).items()
            if "start" in key
        }

    assert get_start_options('{"t": {"0": 23}}') == {
        "startingOffsets": '{"t": {"0": 23}}'
    }
    assert get_start_options("1970-01-01T00:00:02.0001") == {
        "startingTimestamp": "2001",
        "startingOffsetsByTimestampStrategy": "latest",
    }


def test_starting_offsets_apply_only_on_first_run(send, drain):
    send({1: 1, 2: 2, 5: 3}, {0: 1}, {7: 1}, {3: 1}, {0: 1})
    first_run = [(0, 2), (0, 5), (2, 7), (3, 3)]
    assert (
        taken(
            drain(
                '{"raw_events": {"0": 2, "1": -1, "2": -2, "4": 2, "5": -1}}',
                fail_on_loss=True,
            )
        )
        == first_run
    )
    send({}, {1: 9}, {}, {}, {1: 9, 2: 9}, {0: 9})
    assert taken(drain('{"raw_events": {"0": 0}}', fail_on_loss=True)) == sorted(
        [*first_run, (1, 1), (4, 2), (5, 0)]
    )


def test_expired_starting_offsets_are_data_loss_and_wrong_topic_is_rejected(
    tmp_path, send, drain
):
    send({5: 1})
    with pytest.raises(
        InvalidStartPositionError, match="do not name the topic raw_events"
    ):
        drain('{"other": {"0": 2}}')
    with pytest.raises(DataLossError, match="offsets 2 to 4 of partition 0"):
        drain('{"raw_events": {"0": 2}}', fail_on_loss=True)
    assert not (tmp_path / "job").exists()
    job = drain('{"raw_events": {"0": 2}}')
    assert taken(job) == [(0, 5)]
    assert collect_rows(job.consumer.losses.read(), "first_offset", "last_offset") == [
        (2, 4)
    ]


def test_starting_timestamp_resolves_to_offset_without_filtering_later_records(
    send, drain
):
    send({0: 9, 4: 10, 5: 3}, {0: 1, 1: 2})
    assert taken(drain(at(10).isoformat(), fail_on_loss=True)) == [(0, 4), (0, 5)]
    send({}, {2: 4})
    assert taken(drain(at(10).isoformat(), fail_on_loss=True)) == [
        (0, 4),
        (0, 5),
        (1, 2),
    ]


def test_window_job_starts_mid_file_without_batch_limit(spark, tmp_path, send):
    send({0: 2, 1: 10, 2: 20})
    job = WindowStatsJob(
        spark,
        FolderTopic(f"{tmp_path}/log"),
        f"{tmp_path}/job",
        intake=Intake(at(5).isoformat()),
    )
    job.start(AVAILABLE_NOW_TRIGGER).awaitTermination()
    assert collect_rows(job.result(), "avg_price") == [(15.0,), (15.0,)]


def test_report_counts_pending_and_lost_records_but_not_duplicates_or_gaps(spark):
    rows = (
        records(0, {1: 1, 4: 7, 9: 5}) * 2
        + records(1, {8: 2})
        + records(2, {3: 3})
        + records(3, {6: 4})
    )
    report_df = report_consumer_positions(
        make_df(spark, schemas.RECORD_SCHEMA, rows), {0: 1, 1: 4, 2: 3, 9: 0}
    )
    assert sorted(collect_rows(report_df)) == [
        (0, 1, 1, 9, 2, at(5), 0),
        (1, 4, 8, 8, 1, at(2), 3),
        (2, 3, 3, 3, 0, None, 0),
        (3, None, 6, 6, 1, at(4), 0),
    ]


def test_positions_command_prints_offsets_of_stopped_job(spark, tmp_path, send, capsys):
    send({0: 1, 1: 2, 2: 3})
    argv = f"positions {tmp_path}/job/checkpoint --source {tmp_path}/log".split()
    with pytest.raises(SystemExit, match="holds no positions"):
        main(argv)
    main(
        f"drain --source {tmp_path}/log --output {tmp_path}/job --max-per-batch 1 --max-batches 1".split()
    )
    main(argv)
    assert capsys.readouterr().out.splitlines()[1].startswith("0 | 0 | 0 | 2 | 2 | ")
