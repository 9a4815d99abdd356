"""Find the stored rows that a batch may duplicate, without a full scan of the day-partitioned table.

A redelivered row has the same day and log position as its original. Rows above the table's maximum offsets are
therefore new, however late their timestamps, and need no lookup. Of the rest, isolated offsets use point lookups,
which Parquet serves from page indexes and Bloom filters, and clustered offsets use range scans. Both read only the
matching day partitions.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    pmod,
    shiftright,
)

from tickloom.functions.positions import Offsets, any_of, lookup_offset
from tickloom.sources.table import Table

# Log partitions are grouped into this many buckets to bound the size of the offset metadata and the scan filter.
NUM_PARTITION_BUCKETS = 128
# Maximum number of point lookups; any more would read most pages anyway.
MAX_LOOKUPS = 256
# Offsets that differ only in this many low bits share a block. An offset is isolated if its block has no other
# potential duplicate.
_OFFSET_BLOCK_BITS = 10


class BatchOverlap(NamedTuple):
    """A batch's row count, the maximum offsets after it is written, and a superset of the stored rows it duplicates."""

    size: int
    highest: Offsets
    stored_nearby: DataFrame


def get_max_offsets(df: DataFrame) -> Offsets:
    """Return the maximum offset for each bucket of log partitions."""
    return dict(df.groupBy(_partition_bucket()).agg(F.max("log_offset")).collect())


def find_overlap(
    table: Table, batch_df: DataFrame, day_column: str, max_offsets: Offsets
) -> BatchOverlap:
    """Compare a batch's log positions against a table partitioned by `day_column`, given the table's `max_offsets`."""
    maybe_duplicate = coalesce(
        col("log_offset") <= lookup_offset(max_offsets, _partition_bucket()), lit(False)
    ).alias("old")
    block_keys = (
        col(day_column).cast("string").alias("day"),
        "log_partition",
        shiftright("log_offset", _OFFSET_BLOCK_BITS),
    )
    offset_bounds = F.min("log_offset").alias("first"), F.max("log_offset").alias(
        "last"
    )
    blocks = batch_df.groupBy(maybe_duplicate, *block_keys).agg(
        count("*").alias("size"), *offset_bounds
    )
    blocks = blocks.withColumn("lone", col("old") & (col("first") == col("last")))
    groups = (
        blocks.groupBy(_partition_bucket().alias("pool"), "old", "lone")
        .agg(
            F.sum("size").alias("size"),
            collect_set("day").alias("days"),
            array(
                F.min("log_partition"),
                F.max("log_partition"),
                F.min("first"),
                F.max("last"),
            ).alias("bounds"),
        )
        .collect()
    )
    use_point_lookups = (
        0 < sum(group.size for group in groups if group.lone) <= MAX_LOOKUPS
    )
    range_groups = [
        group
        for group in groups
        if group.old and not (group.lone and use_point_lookups)
    ]
    range_predicate = (
        "log_partition BETWEEN {} AND {} AND log_offset BETWEEN {}L AND {}L"
    )
    candidates = table.read({day for group in range_groups for day in group.days})
    candidates = candidates.where(
        any_of(range_predicate.format(*group.bounds) for group in range_groups)
    )
    if use_point_lookups:
        days, offsets = zip(*blocks.where("lone").select("day", "first").collect())
        candidates = candidates.union(
            table.read(days).where(
                any_of(f"log_offset = {offset}L" for offset in offsets)
            )
        )
    new_max_offsets = {
        group.pool: group.bounds[-1] for group in groups if not group.old
    }
    return BatchOverlap(
        sum(group.size for group in groups),
        {**max_offsets, **new_max_offsets},
        candidates,
    )


def _partition_bucket() -> Column:
    return pmod("log_partition", lit(NUM_PARTITION_BUCKETS))
