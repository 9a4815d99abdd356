"""Compaction of a tick archive's fragmented day partitions into a few files sorted by symbol and time."""

import math
from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    input_file_name,
    lag,
    lit,
    struct,
)

from tickloom.operators.archive import TickArchive
from tickloom.sources.journal import Journal
from tickloom.sources.table import NULL_PARTITION, Table
from tickloom.workspace import truncate_lineage

ROWS_PER_FILE = 1_000_000
FILE_SORT_COLUMNS = ("symbol", "event_time")
# Each task leaves one partially filled file, so it should write several files.
FILES_PER_TASK = 4
DAYS_PER_STEP = 16

# Files sorted by symbol span all offsets. A Bloom filter still lets a merge skip files without a redelivered offset.
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#log_offset": True,
    "parquet.bloom.filter.fpp#log_offset": 0.001,
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.candidates.number#log_offset": 10,
    "parquet.bloom.filter.max.bytes": 2**21,
}


def compact(archive: TickArchive, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Compact each day partition without changing its rows, and return its `files_before` and `files_after`.

    A partition is skipped if its files are sorted, hold at most `rows_per_file` rows each, and number fewer than
    twice the minimum required. The others are replaced atomically in small batches, so readers always see
    complete partitions and an interrupted compaction can resume with the remaining ones.
    """
    if rows_per_file < 1:
        raise ValueError("A file holds at least one row.")
    table = archive.table
    stats_before = truncate_lineage(_files_per_day(table.read()))
    day_stats = stats_before.withColumn("day", _day_partition_value()).collect()
    target_files = {row.day: math.ceil(row.rows / rows_per_file) for row in day_stats}
    well_sized_days = {
        row.day
        for row in day_stats
        if row.largest <= rows_per_file and row.files < 2 * target_files[row.day]
    }
    sorted_cache = _SortedPartitionCache(table)
    pending_days = sorted(
        target_files.keys() - well_sized_days
        | _unsorted(table, well_sized_days - sorted_cache.read())
    )
    sorted_cache.write(target_files.keys() - pending_days)
    for start in range(0, len(pending_days), DAYS_PER_STEP):
        batch = {
            day: target_files[day]
            for day in pending_days[start : start + DAYS_PER_STEP]
        }
        table.replace(
            _sort_for_compaction(table, batch),
            batch,
            {"maxRecordsPerFile": rows_per_file, **_BLOOM_FILTER_OPTIONS},
        )
        sorted_cache.write(target_files.keys() - pending_days[start + DAYS_PER_STEP :])
    stats_after = _files_per_day(table.read()).select(
        col("event_date").alias("day"), col("files").alias("files_after")
    )
    joined = stats_before.join(stats_after, col("event_date").eqNullSafe(col("day")))
    return joined.select(
        "event_date", col("files").alias("files_before"), "files_after"
    )


class _SortedPartitionCache:
    """Tracks the folders of day partitions known to be sorted, to avoid rescanning their rows."""

    def __init__(self, table: Table):
        self._table = table
        self._journal = Journal(table.spark, f"{table.path}/sorted")

    def read(self) -> set[str]:
        folders = self._folders()
        return {
            day
            for day, cached_folders in (self._journal.last() or {}).items()
            if folders.get(day) == cached_folders
        }

    def write(self, days: Collection[str]) -> None:
        entry = {
            day: folders for day, folders in self._folders().items() if day in days
        }
        if entry != (self._journal.last() or {}):
            self._journal.supersede(entry)

    def _folders(self) -> dict[str, list[str]]:
        folders_by_day: dict[str, list[str]] = {}
        for folder in sorted(self._table.version().folders):
            folders_by_day.setdefault(folder.rpartition("=")[2], []).append(folder)
        return folders_by_day


def _day_partition_value() -> Column:
    return coalesce(col("event_date").cast("string"), lit(NULL_PARTITION))


def _files_per_day(ticks: DataFrame) -> DataFrame:
    """Return the file count, row count and largest file's row count per day, without reading any data columns."""
    file_row_counts = (
        ticks.select("event_date", input_file_name().alias("file"))
        .groupBy("event_date", "file")
        .count()
    )
    aggregates = (
        count("*").alias("files"),
        F.sum("count").alias("rows"),
        F.max("count").alias("largest"),
    )
    return file_row_counts.groupBy("event_date").agg(*aggregates)


def _unsorted(table: Table, days: Collection[str]) -> set[str]:
    """Return the subset of `days` that contain an unsorted file. Assumes that their files are bounded in size."""
    if not days:
        return set()
    ticks = table.read(days).select(
        "event_date", *FILE_SORT_COLUMNS, "_metadata.file_path", "_metadata.row_index"
    )
    sort_key = struct(*FILE_SORT_COLUMNS)
    file_window = Window.partitionBy("file_path").orderBy("row_index")
    out_of_order = ticks.withColumn(
        "falls", sort_key < lag(sort_key).over(file_window)
    ).where("falls")
    return {
        day
        for (day,) in out_of_order.select(_day_partition_value()).distinct().collect()
    }


def _sort_for_compaction(table: Table, files_by_day: Mapping[str, int]) -> DataFrame:
    """Range-partition and sort each day by symbol and time.

    The time ranges spread a hot symbol across tasks, and the original row index acts as a salt for duplicate rows.
    """

    def repartition_day(day: str, num_files: int) -> DataFrame:
        ticks = table.read([day]).withColumn("place", col("_metadata.row_index"))
        return ticks.repartitionByRange(
            math.ceil(num_files / FILES_PER_TASK), *FILE_SORT_COLUMNS, "place"
        ).drop("place")

    day_dfs = (
        repartition_day(day, num_files) for day, num_files in files_by_day.items()
    )
    return reduce(DataFrame.union, day_dfs).sortWithinPartitions(
        "event_date", *FILE_SORT_COLUMNS
    )
