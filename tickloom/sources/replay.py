"""Replay stored rows into a streaming job as a sequence of deliveries."""

from collections.abc import Iterator
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, greatest, least, lit, unix_micros

from tickloom.sources.files import (
    Location,
    ManagedFolder,
    stream_parquet,
    write_parquet,
)
from tickloom.workspace import get_shared_folder

MIN_ROWS_PER_FILE = 20_000


class Replay:
    """Partitions `rows` by the integer `delivery_number` and moves each delivery into the folder `path` on demand.

    A delivery can contain any number of files and is moved atomically, so a stream sees it in a single micro-batch.
    The files are deleted when the `with` block exits. Pass the row `count`, if known, to avoid a scan.
    """

    def __init__(
        self, rows: DataFrame, delivery_number: Column, count: int | None = None
    ):
        self._rows = rows
        self._delivery = delivery_number
        self._count = count
        self._folder = ManagedFolder(
            Location(rows.sparkSession, get_shared_folder(rows.sparkSession)), "replay-"
        )
        self._waiting = self._folder / "waiting"
        self._landed = self._folder / "landed"
        self.path = self._landed.path
        self.deliveries: list[int] = []

    def __enter__(self) -> Self:
        # A stream reads each small file in one task, so write a file per core even when there are few deliveries.
        num_cores = self._rows.sparkSession.sparkContext.defaultParallelism
        count = self._rows.count() if self._count is None else self._count
        rows_per_file = max(MIN_ROWS_PER_FILE, count // (4 * num_cores))
        numbered_df = self._rows.withColumn("delivery", self._delivery)
        write_parquet(
            numbered_df, self._waiting.path, "delivery", maxRecordsPerFile=rows_per_file
        )
        self.deliveries = sorted(
            int(name.partition("=")[2]) for name in self._waiting.names()
        )
        self._landed.make_folder()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.discard()

    def __iter__(self) -> Iterator[int]:
        """Move the deliveries into `path` in ascending order, yielding the delivery number after each."""
        for delivery_number in self.deliveries:
            self.land(delivery_number)
            yield delivery_number

    def land(self, *delivery_numbers: int) -> int:
        """Move the given deliveries into `path`, skipping empty ones, and return the number of files moved."""
        file_count = 0
        for delivery_number in sorted(set(delivery_numbers) & set(self.deliveries)):
            staging_folder = self._waiting / f"delivery={delivery_number}"
            file_count += len(staging_folder.names())
            staging_folder.land(self._landed / f"delivery-{delivery_number}")
        return file_count

    def expire(self, *delivery_numbers: int) -> None:
        """Delete the given deliveries from `path` to simulate log retention."""
        for delivery_number in delivery_numbers:
            self._folder.discard(f"landed/delivery-{delivery_number}")

    def stream(self) -> DataFrame:
        """Return the delivered rows as a streaming DataFrame."""
        return stream_parquet(self._rows.sparkSession, self.path, self._rows.schema)


def get_time_range(rows: DataFrame, column: str) -> tuple[tuple[int, int], int]:
    """Return `((min, max), row_count)` for a timestamp column. Bounds are epoch microseconds, or 0 if it has no values."""
    min_micros, max_micros, count = rows.select(
        unix_micros(F.min(column)), unix_micros(F.max(column)), F.count("*")
    ).first()
    return (min_micros or 0, max_micros or 0), count


def delivery_number_by_time(
    column: str, span: tuple[int, int], num_deliveries: int
) -> Column:
    """Split `span` into equal-width buckets and return each row's zero-based bucket number.

    Out-of-range timestamps are clamped to the nearest bucket, and nulls go to the first.
    """
    min_micros, max_micros = span
    bucket = floor(
        (unix_micros(column) - min_micros)
        / (max_micros - min_micros + 1)
        * num_deliveries
    )
    return least(greatest(bucket, lit(0)), lit(num_deliveries - 1))
