"""Predicates on log offsets that can be pushed down to the Parquet scan.

They are built as SQL because the parser balances long OR chains, whereas Python operators would nest them deeply.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, try_element_at

# Maps each log partition to an offset or a record count.
Offsets = Mapping[int, int]


def any_of(conditions: Iterable[str]) -> Column:
    """Combine the SQL `conditions` with OR. The result is false if there are none."""
    return expr(" OR ".join(f"({condition})" for condition in conditions) or "false")


def is_after_offsets(offsets: Offsets) -> Column:
    """Return whether a record is past its partition's offset, or its partition is missing from `offsets`."""
    is_after = any_of(
        f"log_partition = {partition} AND log_offset > {offset}L"
        for partition, offset in offsets.items()
    )
    return is_after | ~col("log_partition").isin(list(offsets))


def is_within_end_offsets(end_offsets: Offsets) -> Column:
    """Return whether a record's partition is in `end_offsets` and the record is at or before that offset."""
    return any_of(
        f"log_partition = {partition} AND log_offset <= {offset}L"
        for partition, offset in end_offsets.items()
    )


def lookup_offset(offsets: Offsets, partition: Column) -> Column:
    """Look up `partition` in `offsets`, returning null if it is missing."""
    entries = ", ".join(f"{key}, {value}L" for key, value in offsets.items())
    return try_element_at(expr(f"map({entries})").cast("map<int, long>"), partition)
