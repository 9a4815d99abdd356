"""Tests for future-dated ticks caused by clock skew, which would advance the watermark past every open window."""

import pytest

from tests.rows import START, at, make_df, land, message, collect_rows
from tickloom import schemas
from tickloom.cli import main
from tickloom.functions.clock import MINUTE
from tickloom.operators.ingest import find_future_dated_records, decode_records
from tickloom.sources.topic import FolderTopic
from tickloom.streaming.window_stats import WindowStatsJob

SECONDS_PER_YEAR = 365 * 86_400


def make_record(offset, append_seconds, payload):
    return (
        "raw_events",
        0,
        offset,
        None if append_seconds is None else at(append_seconds),
        payload,
    )


def test_every_record_is_decoded_or_reported_as_future_dated(spark):
    payloads = [
        message("A", 1, 60),
        message("A", 1, 60.000001),
        message(None, "1", SECONDS_PER_YEAR),
        message("A", 1, -SECONDS_PER_YEAR),
        None,
    ]
    rows = [make_record(offset, 0, payload) for offset, payload in enumerate(payloads)]
    records = make_df(
        spark,
        schemas.RECORD_SCHEMA,
        [*rows, *rows[:2], make_record(5, None, message("A", 1, SECONDS_PER_YEAR))],
    )
    assert sorted(collect_rows(decode_records(records, MINUTE), "log_offset")) == [
        (0,),
        (0,),
        (3,),
        (4,),
        (5,),
    ]
    assert sorted(
        collect_rows(
            find_future_dated_records(records, MINUTE), "log_offset", "ahead_micros"
        )
    ) == [
        (1, 60_000_001),
        (2, SECONDS_PER_YEAR * 10**6),
    ]
    assert decode_records(records, MINUTE).schema == decode_records(records).schema


@pytest.mark.parametrize(
    ("option", "means"),
    [
        ("", {-30: 1, 0: 1, SECONDS_PER_YEAR - 30: 9, SECONDS_PER_YEAR: 9}),
        ("--max-ahead-seconds 60", {-30: 2, 0: 2}),
    ],
)
def test_future_dated_tick_advances_watermark_unless_max_ahead_is_set(
    spark, tmp_path, option, means
):
    command_line = f"window-stats --source {tmp_path}/log --checkpoint {tmp_path}/job --checkpoint-mode reuse {option}"
    first_batch = [
        make_record(0, 10, message("A", 1, 10)),
        make_record(1, 11, message("A", 9, SECONDS_PER_YEAR)),
    ]
    for rows in (first_batch, [make_record(2, 20, message("A", 3, 21))]):
        land(tmp_path / "log", schemas.RECORD_SCHEMA, rows)
        main([*command_line.split(), "--starting", "earliest", "--once"])
    result = WindowStatsJob(
        spark, FolderTopic(f"{tmp_path}/log"), f"{tmp_path}/job", "reuse"
    ).result()
    assert {
        (row[0] - START).total_seconds(): row[1]
        for row in collect_rows(result, "window_start", "avg_price")
    } == means
