"""Tests for archive compaction, and for partition pruning and data skipping in merges and summaries."""

import math
from collections import Counter
from datetime import timedelta
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit, timestamp_seconds

from tests.compare import assert_tables_equal, connect
from tests.rows import (
    START,
    at,
    get_file_mtimes,
    make_df,
    collect_rows,
    count_scanned_rows,
    make_ticks_df,
)
from tickloom import schemas
from tickloom.cli import main
from tickloom.functions.clock import to_utc_date
from tickloom.operators import compaction
from tickloom.operators.archive import TickArchive
from tickloom.operators.compaction import compact
from tickloom.operators.redeliveries import get_max_offsets, find_overlap
from tickloom.plans.catalog import prepend_shared_ctes
from tickloom.plans.history.queries import compact_tick_archive
from tickloom.sources.table import Table

SECONDS_PER_DAY = 86_400


def list_partition_files(archive, day):
    return [
        Path(unquote(urlparse(uri).path))
        for uri in sorted(archive.table.read([day]).inputFiles())
    ]


def make_ticks_per_second(spark, *range_args):
    """Build one tick per offset in `range(*range_args)`, timestamped that many seconds after `START`."""
    event_time = timestamp_seconds(col("id") + int(START.timestamp()))
    columns = expr("concat('S', id % 50)"), lit(1.0), event_time, lit(0), "id"
    return (
        spark.range(*range_args, numPartitions=1)
        .select(*columns)
        .toDF(*schemas.TICK_COLUMNS)
    )


@pytest.fixture
def fragmented(spark, tmp_path):
    """An archive with five partitions: duplicate-heavy, small files, unsorted, already compact, and null event time."""
    archive = TickArchive(spark, str(tmp_path))
    symbols = ["b", None, "\U0001f680", "", "Ｏ", "B"]
    for batch in range(3):
        rows = [(symbols[n % 6], float(n), 977 * n % 500) for n in range(40)] + [
            ("b", None, 7)
        ] * 30
        archive.store(
            make_ticks_df(spark, [*rows, ("A", 1.0, SECONDS_PER_DAY - batch + 9)])
        )
    last_batch = [
        ("B", 1.0, 2 * SECONDS_PER_DAY),
        (None, 1.0, 2 * SECONDS_PER_DAY),
        (None, 1.0, 3 * SECONDS_PER_DAY + 5),
        ("A", 1.0, 3 * SECONDS_PER_DAY),
    ]
    archive.store(make_ticks_df(spark, last_batch).coalesce(1))
    archive.store(
        make_df(
            spark,
            schemas.TICK_SCHEMA,
            [(symbol, 1.0, None, 0, 0) for symbol in symbols],
        )
    )
    return archive


def test_compaction_preserves_rows_writes_sorted_files_and_skips_compact_partitions(
    fragmented, tmp_path, monkeypatch
):
    expected_rows = Counter(collect_rows(fragmented.read()))
    already_compact_files = list_partition_files(fragmented, "2024-01-04")
    snapshot_df = fragmented.read()
    report = {
        day and day.day: tuple(files)
        for day, *files in collect_rows(compact(fragmented, 20))
    }
    assert (
        Counter(collect_rows(fragmented.read()))
        == expected_rows
        == Counter(collect_rows(snapshot_df))
    )
    assert [report[day] for day in (2, 3, 4)] == [(3, 1), (1, 1), (1, 1)] and report[
        None
    ][1] == 1
    assert list_partition_files(fragmented, "2024-01-04") == already_compact_files
    for day in fragmented.table.partitions():
        files = [
            pq.ParquetFile(file).read(["symbol", "event_time"])
            for file in list_partition_files(fragmented, day)
        ]
        assert len(files) < 2 * math.ceil(sum(map(len, files)) / 20) and all(
            0 < len(file) <= 20 for file in files
        )
        sort_keys = [("symbol", "ascending"), ("event_time", "ascending")]
        assert all(
            file.sort_by(sort_keys, null_placement="at_start") == file for file in files
        )

    mtimes_before = get_file_mtimes(tmp_path)
    original_unsorted = compaction._unsorted
    checked_days = []
    monkeypatch.setattr(
        compaction,
        "_unsorted",
        lambda table, days: checked_days.extend(days) or original_unsorted(table, days),
    )
    main(["compact", str(tmp_path), "--rows-per-file", "20"])
    assert get_file_mtimes(tmp_path) == mtimes_before and not checked_days


def test_interrupted_compaction_resumes_with_remaining_partitions(
    fragmented, monkeypatch
):
    monkeypatch.setattr(compaction, "DAYS_PER_STEP", 2)
    expected_rows = Counter(collect_rows(fragmented.read()))
    publish_once = iter([Table._publish])
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(Table, "_publish", lambda *args: next(publish_once)(*args))
        compact(fragmented)
    compacted_files = list_partition_files(fragmented, "2024-01-01")
    assert (
        len(compacted_files) == 1
        and Counter(collect_rows(fragmented.read())) == expected_rows
    )
    assert {files_after for _, _, files_after in collect_rows(compact(fragmented))} == {
        1
    }
    assert (
        list_partition_files(fragmented, "2024-01-01") == compacted_files
        and Counter(collect_rows(fragmented.read())) == expected_rows
    )


def test_merge_skips_data_between_redelivered_offsets(spark, tmp_path):
    archive = TickArchive(spark, str(tmp_path))
    archive.store(make_ticks_per_second(spark, 0, 5 * SECONDS_PER_DAY))
    late_ticks = make_df(
        spark,
        schemas.TICK_SCHEMA,
        [
            ("LATE", 1.0, at(day * SECONDS_PER_DAY), 0, 6 * SECONDS_PER_DAY + day)
            for day in range(5)
        ],
    )
    new_ticks = make_ticks_per_second(
        spark, 5 * SECONDS_PER_DAY, 5 * SECONDS_PER_DAY + 3000
    ).union(late_ticks)
    with_duplicates = new_ticks.union(make_ticks_per_second(spark, 100, 101)).union(
        make_ticks_per_second(spark, 5 * SECONDS_PER_DAY - 10, 5 * SECONDS_PER_DAY)
    )
    max_offsets = get_max_offsets(archive.read())

    def count_scanned(ticks):
        ticks_with_date = ticks.withColumn("event_date", to_utc_date("event_time"))
        return count_scanned_rows(
            find_overlap(
                archive.table, ticks_with_date, "event_date", max_offsets
            ).stored_nearby
        )

    # A Parquet page has 20,000 rows.
    assert count_scanned(new_ticks) == 0 < count_scanned(with_duplicates) <= 40_000
    compact(archive, 10_000)
    assert 0 < count_scanned(make_ticks_per_second(spark, 40_000, 40_001)) <= 10_000
    for _ in range(2):
        archive.merge(with_duplicates)
        assert archive.read().count() == 5 * SECONDS_PER_DAY + 3005


def test_merge_deduplicates_against_directly_stored_rows(spark, tmp_path):
    archive = TickArchive(spark, str(tmp_path))
    archive.merge(make_ticks_per_second(spark, 0, 2))
    archive.merge(make_ticks_per_second(spark, 2, 4))
    archive.store(make_ticks_per_second(spark, 0, 600_000, 2000))
    archive.merge(make_ticks_per_second(spark, 0, 602_000, 2000))
    assert collect_rows(archive.read_after(3), "log_offset") == [(600_000,)]


def test_trailing_summary_prunes_partitions_outside_its_window(spark, tmp_path, capsys):
    ticks = [
        ("OLD", 7.0, 0),
        *(("A", 1.0, day * SECONDS_PER_DAY) for day in range(1, 6)),
        ("A", float("nan"), 9 * SECONDS_PER_DAY),
    ]
    ticks += [
        ("A", 2.0, 7 * SECONDS_PER_DAY - 120.000001),
        ("A", 3.0, 7 * SECONDS_PER_DAY - 120),
        ("B", 5.0, 7 * SECONDS_PER_DAY + 60),
    ]
    archive = TickArchive(spark, str(tmp_path))
    assert archive.trailing_summary().isEmpty()
    archive.store(make_ticks_df(spark, ticks).union(make_ticks_df(spark, ticks)))
    assert collect_rows(archive.trailing_summary()) == [
        ("A", 3.0, 3.0, 3.0, 1),
        ("B", 5.0, 5.0, 5.0, 1),
    ]
    scanned_partitions = {
        Path(file).parent.name
        for file in archive.tail(timedelta(minutes=3)).inputFiles()
    }
    assert scanned_partitions == {"event_date=2024-01-07", "event_date=2024-01-08"}
    assert archive.trailing_summary(["GONE"]).isEmpty()
    main(["summary", str(tmp_path), "--symbols", "OLD"])
    assert capsys.readouterr().out.splitlines()[1:] == ["OLD | 7.0 | 7.0 | 7.0 | 1"]


@pytest.mark.parametrize("dataset", ["sample_dir", "odd_dir"])
def test_compacted_archive_partitions_match_reference_sql(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    report = compact_tick_archive(spark, data_dir, rows_per_file=1000)
    expected = (
        connect(data_dir)
        .sql(prepend_shared_ctes("SELECT * FROM archive_days"))
        .to_arrow_table()
    )
    assert_tables_equal(report.drop("files_before", "files_after").toArrow(), expected)
    for row_count, file_count in collect_rows(report, "row_count", "files_after"):
        assert (
            math.ceil(row_count / 1000) <= file_count < 2 * math.ceil(row_count / 1000)
        )
