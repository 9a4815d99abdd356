"""Tests for versioned tables and the tick archive built on them."""

from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.rows import at, make_df, list_parquet_files, collect_rows, make_ticks_df
from tickloom import schemas
from tickloom.operators.archive import IncrementalWindowStats, TickArchive
from tickloom.sources.files import Location
from tickloom.sources.table import Table

SCHEMA = "key string, value int, part int"
SECONDS_PER_DAY = 86_400


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA, "part")
    table.append(
        make_df(spark, SCHEMA, [("a", 1, 1), (None, 2, 1), ("c", 3, 2)]), batch=0
    )
    return table


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Return a helper that interrupts a write after its data files are written but before it commits."""

    def fail_commit(*_):
        raise InterruptedError

    def run_interrupted(write_fn):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Location, "create_json", fail_commit)
            write_fn()

    return run_interrupted


def list_partition_files(table: Table, partition: str) -> set[str]:
    return set(table.read([partition]).inputFiles())


def test_upsert_replaces_by_key_without_rewriting_other_partitions(spark, table):
    untouched_files = list_partition_files(table, "2")
    table.upsert(make_df(spark, SCHEMA, [(None, 20, 1), ("d", 4, 3)]), ["key"])
    assert set(collect_rows(table.read())) == {
        ("a", 1, 1),
        (None, 20, 1),
        ("c", 3, 2),
        ("d", 4, 3),
    }
    assert list_partition_files(table, "2") == untouched_files


def test_reader_needs_only_path_and_has_snapshot_isolation(spark, table):
    snapshot_df = Table(spark, table.path).read()
    table.replace(make_df(spark, SCHEMA, [("z", 9, 9)]))
    assert snapshot_df.count() == 3
    assert collect_rows(Table(spark, table.path).read()) == [("z", 9, 9)]


def test_interrupted_write_leaves_rows_and_metadata_unchanged(
    spark, table, stop_before_publishing
):
    stop_before_publishing(
        lambda: table.replace(make_df(spark, SCHEMA, [("z", 9, 9)]), batch=1)
    )
    assert (table.read().count(), table.note("batch")) == (3, 0)
    assert [Path(folder).name for folder in table.unused_folders()] == ["part=9"]


def test_vacuum_deletes_only_files_written_by_same_instance(spark, table, tmp_path):
    original_files = list_parquet_files(tmp_path)
    reopened_table = Table(spark, table.path, SCHEMA, "part")
    for value in (5, 6):
        reopened_table.replace(make_df(spark, SCHEMA, [("z", value, value)]))
    reopened_table.vacuum(grace=timedelta(0))
    assert original_files < list_parquet_files(tmp_path)
    assert sorted(Path(folder).name for folder in reopened_table.unused_folders()) == [
        "part=1",
        "part=2",
    ]
    assert collect_rows(reopened_table.read()) == [("z", 6, 6)]


def test_compacts_only_partitions_with_too_many_small_folders(
    spark, table, monkeypatch
):
    monkeypatch.setattr("tickloom.sources.table.MAX_SMALL_FOLDERS", 3)
    rows_before = collect_rows(table.read())
    untouched_files = list_partition_files(table, "2")
    for batch_id in (1, 2):
        table.append(make_df(spark, SCHEMA, [("e", batch_id, 1)]), batch=batch_id)
    assert Counter(collect_rows(table.read())) == Counter(
        [*rows_before, ("e", 1, 1), ("e", 2, 1)]
    )
    assert (
        table.note("batch"),
        len(list_partition_files(table, "1")),
        list_partition_files(table, "2"),
    ) == (2, 1, untouched_files)


def test_reading_missing_table_raises_unless_schema_is_declared(spark, tmp_path):
    assert Table(spark, str(tmp_path), SCHEMA).read().columns == [
        "key",
        "value",
        "part",
    ]
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_merge_deduplicates_ticks_and_writes_only_affected_partitions(
    spark, tmp_path, stop_before_publishing
):
    existing_ticks = [("A", 1.0, at(0), 0, 0), ("A", 2.0, at(SECONDS_PER_DAY), 0, 1)]
    new_ticks = [
        ("A", 2.0, at(SECONDS_PER_DAY), 0, 2),
        ("A", 9.0, at(SECONDS_PER_DAY), 0, 1),
        ("A", 3.0, at(2 * SECONDS_PER_DAY), 40, 0),
    ]
    incoming_df = make_df(
        spark, schemas.TICK_SCHEMA, existing_ticks + new_ticks + new_ticks
    )
    archive = TickArchive(spark, str(tmp_path))
    archive.merge(make_df(spark, schemas.TICK_SCHEMA, existing_ticks))
    first_day_files = list_partition_files(archive.table, "2024-01-01")

    stop_before_publishing(lambda: archive.merge(incoming_df))
    archive.merge(incoming_df)
    archive.merge(incoming_df)
    expected_rows = [(*tick, 1) for tick in existing_ticks] + [
        (*tick, 2) for tick in new_ticks
    ]
    assert sorted(collect_rows(archive.read().drop("event_date"))) == sorted(
        expected_rows
    )
    assert list_partition_files(archive.table, "2024-01-01") == first_day_files


def test_trim_rewrites_only_partition_containing_cutoff(spark, tmp_path):
    times = [
        at(0),
        at(SECONDS_PER_DAY + 99.999999),
        at(SECONDS_PER_DAY + 100),
        at(2 * SECONDS_PER_DAY + 100),
        at(2 * SECONDS_PER_DAY + 100),
        None,
    ]
    archive = TickArchive(spark, str(tmp_path))
    archive.store(
        make_df(
            spark, schemas.TICK_SCHEMA, [(None, None, time, 0, 0) for time in times]
        )
    )
    last_day_files = list_partition_files(archive.table, "2024-01-03")

    counts_by_day = {
        row[0] and row[0].day: row[1:] for row in collect_rows(archive.trim())
    }
    archive.table.vacuum(grace=timedelta(0))
    assert counts_by_day == {None: (0, 1), 1: (0, 1), 2: (1, 1), 3: (2, 0)}
    assert list_partition_files(archive.table, "2024-01-03") == last_day_files
    assert len(list_parquet_files(tmp_path)) == len(archive.read().inputFiles())

    version = archive.table.version()
    assert archive.trim().select(F.sum("removed_rows")).first()[0] == 0
    assert archive.table.version() == version


def test_incremental_window_stats_apply_each_load_exactly_once(
    spark, tmp_path, stop_before_publishing
):
    archive = TickArchive(spark, f"{tmp_path}/ticks")
    stats = IncrementalWindowStats(archive, f"{tmp_path}/stats")
    archive.merge(
        make_ticks_df(spark, [("A", 1.0, 10), ("B", 7.0, SECONDS_PER_DAY + 100)])
    )
    stats.catch_up()
    untouched_files = list_partition_files(stats.table, "2024-01-02")

    incoming_df = make_ticks_df(
        spark, [("A", 1.0, 10), ("A", 4.0, 40), ("A", float("inf"), 40)]
    )
    archive.merge(incoming_df)
    stop_before_publishing(stats.catch_up)
    for _ in range(2):
        archive.merge(incoming_df)
        stats.catch_up()
    changes_df = stats.changes_since(1).where(col("symbol") == "A")
    assert sorted(
        collect_rows(
            changes_df, "window_start", "avg_price", "tick_count", "change_kind"
        )
    ) == [
        (at(-30), 1.0, 1, "kept"),
        (at(0), 2.5, 2, "updated"),
        (at(30), 4.0, 1, "inserted"),
    ]
    assert list_partition_files(stats.table, "2024-01-02") == untouched_files


def test_incremental_read_skips_files_from_earlier_loads(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tickloom.sources.table.MAX_SMALL_FOLDERS", 3)
    archive = TickArchive(spark, str(tmp_path))
    for load_id in range(1, 6):
        existing_files = set(archive.read().inputFiles())
        archive.merge(make_ticks_df(spark, [("A", float(load_id), load_id)]))
        incremental_df = archive.read_after(load_id - 1)
        assert collect_rows(incremental_df, "price") == [
            (load_id,)
        ] and not existing_files & set(incremental_df.inputFiles())
        assert spark.read.parquet(*incremental_df.inputFiles()).count() == 1
    assert sorted(collect_rows(archive.read_after(1), "load")) == [
        (2,),
        (3,),
        (4,),
        (5,),
    ]
