"""The full tick history, partitioned by day, and the window statistics maintained incrementally from it."""

from collections.abc import Callable, Iterable, Sequence
from datetime import date, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from tickloom import schemas
from tickloom.functions.clock import DAY, shift, to_utc_date
from tickloom.operators import views
from tickloom.operators.cleaning import deduplicate_ticks, finite_ticks, valid_ticks
from tickloom.operators.redeliveries import get_max_offsets, find_overlap
from tickloom.operators.windows import WINDOW_KEY, Windows, window_price_stats
from tickloom.schemas import TICK_COLUMNS
from tickloom.sources.table import NULL_PARTITION, Table
from tickloom.workspace import cached, truncate_lineage

ROWS_PER_FILE = 100_000


def append_new_rows(
    table: Table, df: DataFrame, keys: Sequence[str], date_column: str, **metadata: Any
) -> None:
    """Append the rows of the deduplicated `df` whose `keys` are not yet in `table`, partitioned by `date_column`.

    Only existing rows near possible redeliveries are read; see `redeliveries`. Caching `df` gives Spark its size, so
    a small input also avoids shuffling the existing rows. The table's `highest` metadata entry tracks its maximum
    offsets, so any other writer that adds rows must reset that entry to None.
    """
    sort_columns = (date_column, "log_partition", "log_offset")
    if not table.partitions():
        table.append(df.sortWithinPartitions(*sort_columns), highest=None, **metadata)
        return
    with cached(df):
        overlap = find_overlap(
            table,
            df,
            date_column,
            dict(table.note("highest") or get_max_offsets(table.read())),
        )
        existing_rows = overlap.stored_nearby.join(df, list(keys), "left_semi")
        new_rows = df.join(existing_rows, list(keys), "left_anti").select(*df.columns)
        new_rows = new_rows.coalesce(
            1 + overlap.size // ROWS_PER_FILE
        ).sortWithinPartitions(*sort_columns)
        table.append(
            new_rows, highest=sorted(map(list, overlap.highest.items())), **metadata
        )


class TickArchive:
    """A tick table partitioned by UTC event date. Each tick records the number of the `load` that ingested it."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark,
            path,
            f"{schemas.TICK_SCHEMA}, load bigint, event_date date",
            "event_date",
        )

    @property
    def last_load(self) -> int:
        """The latest load number, or 0 if nothing has been loaded."""
        return self.table.note("load", 0)

    def read(self) -> DataFrame:
        return self.table.read()

    def read_after(self, load: int) -> DataFrame:
        """Read the ticks ingested after `load`, skipping the files of earlier loads."""
        return self.table.read(after_load=load).where(col("load") > load)

    def read_from(self, first_day: date | None) -> DataFrame:
        """Read the ticks from `first_day` onwards, without listing the files of earlier partitions."""
        return self.table.read(
            {
                day
                for day in self._days()
                if first_day is None or day >= first_day.isoformat()
            }
        )

    def tail(
        self,
        span: timedelta,
        row_filter: Callable[[DataFrame], DataFrame] = valid_ticks,
    ) -> DataFrame:
        """Return the rows that pass `row_filter` and are within `span` of the latest such row.

        The search for the latest row runs backwards from the last partition, doubling the lookback each time. The
        cutoff is then pushed down as a literal, so earlier partitions are not listed and earlier row groups are skipped.
        """
        days, lookback, cutoff = (
            sorted(self._days()),
            1,
            shift(F.max("event_time"), -span),
        )
        while days:
            cutoff_micros, cutoff_date = (
                row_filter(self.table.read(days[-lookback:]))
                .select(unix_micros(cutoff), to_utc_date(cutoff))
                .first()
            )
            if cutoff_micros is not None:
                recent = self.table.read(
                    [day for day in days if day >= cutoff_date.isoformat()]
                )
                return row_filter(recent).where(
                    col("event_time") >= timestamp_micros(lit(cutoff_micros))
                )
            days, lookback = days[:-lookback], 2 * lookback
        return self.table.read([])

    def trailing_summary(
        self, symbols: Iterable[str] = (), span: timedelta = views.SUMMARY_SPAN
    ) -> DataFrame:
        """Return the dashboard summary for `symbols` (all by default). The cost does not grow with the archive size."""
        selected_symbols = list(symbols)
        recent = self.tail(
            span, lambda df: views.select_symbols(valid_ticks(df), selected_symbols)
        )
        return views.trailing_summary(deduplicate_ticks(recent), span)

    def store(self, df: DataFrame) -> None:
        """Append `df` as is, including duplicates and invalid rows."""
        load = self.last_load + 1
        self.table.append(self._stamped(df, load), load=load, highest=None)

    def merge(self, ticks: DataFrame) -> None:
        """Insert the valid `ticks` that are not already stored into their date partitions, leaving others untouched."""
        load = self.last_load + 1
        append_new_rows(
            self.table,
            self._stamped(deduplicate_ticks(ticks), load),
            TICK_COLUMNS,
            "event_date",
            load=load,
        )

    def trim(self, retention: timedelta = DAY) -> DataFrame:
        """Delete rows with a null event time or more than `retention` before the latest; return daily kept/removed counts.

        Fully expired partitions are dropped. Only the partition that contains the cutoff is rewritten.
        """
        latest_partition = self.table.read(sorted(self._days())[-1:])
        cutoff_micros = latest_partition.select(
            unix_micros(shift(F.max("event_time"), -retention))
        ).first()[0]
        is_retained = coalesce(
            col("event_time") >= timestamp_micros(lit(cutoff_micros).cast("long")),
            lit(False),
        )
        removed_counts = truncate_lineage(
            self.read()
            .groupBy("event_date")
            .agg(count_if(~is_retained).alias("removed_rows"))
        )
        partition_name = coalesce(col("event_date").cast("string"), lit(NULL_PARTITION))
        affected_partitions = {
            row[0]
            for row in removed_counts.where(col("removed_rows") > 0)
            .select(partition_name)
            .collect()
        }
        if affected_partitions:
            boundary_partition = sorted(affected_partitions - {NULL_PARTITION})[-1:]
            self.table.replace(
                self.table.read(boundary_partition).where(is_retained),
                affected_partitions,
            )
        kept_counts = (
            self.read().groupBy("event_date").agg(count("*").alias("kept_rows"))
        )
        report = removed_counts.join(kept_counts, "event_date", "left").fillna(
            0, ["kept_rows"]
        )
        return report.select("event_date", "kept_rows", "removed_rows")

    def daily_summary(self) -> DataFrame:
        """Return the tick count, event time range and price range per day and symbol."""
        return (
            self.read()
            .groupBy("event_date", "symbol")
            .agg(
                count("*").alias("tick_count"),
                F.min("event_time").alias("first_event"),
                F.max("event_time").alias("last_event"),
                F.min("price").alias("min_price"),
                F.max("price").alias("max_price"),
            )
        )

    def day_totals(self) -> DataFrame:
        """Return the row count, distinct symbol count and event time range per day."""
        return (
            self.read()
            .groupBy("event_date")
            .agg(
                count("*").alias("row_count"),
                count_distinct("symbol").alias("symbol_count"),
                F.min("event_time").alias("first_event"),
                F.max("event_time").alias("last_event"),
            )
        )

    def _days(self) -> set[str]:
        return self.table.partitions() - {NULL_PARTITION}

    @staticmethod
    def _stamped(df: DataFrame, load: int) -> DataFrame:
        load_columns = {
            "load": lit(load).cast("long"),
            "event_date": to_utc_date("event_time"),
        }
        return df.select(*TICK_COLUMNS).withColumns(load_columns)


class IncrementalWindowStats:
    """Window statistics over an archive's finite-price ticks, updated incrementally from new loads."""

    def __init__(self, archive: TickArchive, path: str, windows: Windows = Windows()):
        schema = (
            f"{schemas.WINDOW_STATS_SCHEMA}, tick_count bigint, price_sum double, "
            "first_load bigint, last_load bigint, window_date date"
        )
        self.table = Table(archive.table.spark, path, schema, "window_date")
        self._archive = archive
        self._windows = windows

    def catch_up(self) -> None:
        """Merge unprocessed loads into their windows, no matter how late the data is.

        The last processed load is committed atomically with the statistics, so reruns are idempotent.
        """
        processed_load = self.table.note("load", 0)
        latest_load = self._archive.last_load
        if processed_load == latest_load:
            return
        new_stats = window_price_stats(
            finite_ticks(
                self._archive.read_after(processed_load).where(
                    col("load") <= latest_load
                )
            ),
            self._windows,
            count("*").alias("tick_count"),
            F.sum("price").alias("price_sum"),
            F.min("load").alias("first_load"),
            F.max("load").alias("last_load"),
        ).withColumn("window_date", to_utc_date("window_start"))
        self.table.upsert(
            self._added_to_stored(new_stats) if processed_load else new_stats,
            WINDOW_KEY,
            load=latest_load,
        )

    def changes_since(self, load: int) -> DataFrame:
        """Return all windows with a `change_kind` of `inserted`, `updated` or `kept` relative to `load`."""
        change_kind = when(col("first_load") > load, "inserted").when(
            col("last_load") > load, "updated"
        )
        stats = self.table.read().withColumn(
            "change_kind", change_kind.otherwise("kept")
        )
        return stats.drop("price_sum", "first_load", "last_load", "window_date")

    def _added_to_stored(self, new_stats: DataFrame) -> DataFrame:
        new_stats = truncate_lineage(new_stats)
        days = {
            row[0]
            for row in new_stats.select(col("window_date").cast("string"))
            .distinct()
            .collect()
        }
        existing_stats = self.table.read(days).join(
            new_stats, list(WINDOW_KEY), "left_semi"
        )
        return (
            existing_stats.unionByName(new_stats)
            .groupBy("window_start", "window_end", "symbol", "window_date")
            .agg(
                (F.sum("price_sum") / F.sum("tick_count")).alias("avg_price"),
                F.max("max_price").alias("max_price"),
                F.min("min_price").alias("min_price"),
                F.sum("tick_count").alias("tick_count"),
                F.sum("price_sum").alias("price_sum"),
                F.min("first_load").alias("first_load"),
                F.max("last_load").alias("last_load"),
            )
            .select(*new_stats.columns)
        )
