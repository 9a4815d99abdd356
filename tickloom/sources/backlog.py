"""Split a topic's backlog into fixed-size batches without reading record payloads.

Offsets have gaps and rows can be duplicated, so neither offset ranges nor row counts give the number of records.
Instead, a single scan builds a bitmap with one bit per record, in words of 64 offsets. The words are pre-aggregated
before the shuffle, and a running count over them gives the end offset and source files for any number of records.

Batches are allocated across partitions either round-robin or oldest first. With round-robin, a busy partition lags
the others in time, so a job with a watermark drops its ticks as late. Oldest first keeps partitions aligned in time,
at the cost of sorting the record positions.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import chain, groupby, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    collect_list,
    collect_set,
    expr,
    get,
    getbit,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftleft,
    shiftright,
    struct,
)

from tickloom.functions.positions import Offsets, any_of, lookup_offset
from tickloom.functions.structs import make_struct
from tickloom.operators.ordered import (
    with_running_aggregates,
    highest,
    row_count,
    total,
)
from tickloom.workspace import materialize_to_parquet

_WORD_BITS = 6
# Number of batches whose per-partition counts are collected to the driver at a time.
PAGE_BATCHES = 256


class PollBatch(NamedTuple):
    """A planned batch: its inclusive end offset per partition and the files that contain its records."""

    ends: Offsets
    files: list[str]


class BacklogIndex:
    """Bitmap index over the offsets of `records`, which must have a `file` column with each record's source file."""

    def __init__(self, records: DataFrame, oldest_first: bool = False):
        if oldest_first:
            records = materialize_to_parquet(
                records.select("log_partition", "log_offset", "appended_at", "file")
            )
        self._timed = records if oldest_first else None
        bit_mask = expr(f"shiftleft(1L, int(pmod(log_offset, {2**_WORD_BITS})))")
        word_index = shiftright("log_offset", _WORD_BITS).alias("word")
        file_bitmaps_df = records.groupBy("log_partition", word_index, "file").agg(
            bit_or(bit_mask).alias("bits")
        )
        files_agg = collect_list(make_struct(file=col("file"), held=col("bits"))).alias(
            "files"
        )
        self._words = materialize_to_parquet(
            file_bitmaps_df.groupBy("log_partition", "word").agg(
                bit_or("bits").alias("bits"), files_agg
            )
        )
        agg_exprs = F.sum(bit_count("bits")).alias("waiting"), F.min(
            struct("word", "bits")
        ).alias("least")
        partition_stats = (
            self._words.groupBy("log_partition")
            .agg(*agg_exprs)
            .select("log_partition", "waiting", "least.*")
        )
        partition_stats = partition_stats.withColumn(
            "first", _bit_to_offset(_nth_set_bit(lit(0)))
        ).collect()
        self.waiting: Offsets = {
            row.log_partition: row.waiting for row in partition_stats
        }
        self.firsts: Offsets = {row.log_partition: row.first for row in partition_stats}

    def polls(self, limit: int) -> Iterator[PollBatch]:
        """Yield batches of `limit` records; the last batch may be smaller."""
        num_records = sum(self.waiting.values())
        popcount = bit_count("bits")
        words_df = self._words.withColumn("before", lit(0))
        if num_records > limit:
            words_df = materialize_to_parquet(
                with_running_aggregates(
                    self._words,
                    ["log_partition"],
                    ["word"],
                    before={"before": total(popcount)},
                )
            )
        if self._timed is not None and num_records > limit and len(self.waiting) > 1:
            allocations = _allocate_oldest_first(self._timed, self.waiting, limit)
        else:
            allocations = (
                allocate_round_robin(self.waiting, start + limit)
                for start in range(0, num_records, limit)
            )
        for start_counts, end_counts in pairwise(
            chain([dict.fromkeys(self.waiting, 0)], allocations)
        ):
            range_filter = any_of(
                f"log_partition = {partition} AND before > {start_counts[partition] - 2**_WORD_BITS} AND before < {count}"
                for partition, count in end_counts.items()
                if count > start_counts[partition]
            )
            start_rank, end_rank = (
                lookup_offset(counts, col("log_partition")) - col("before")
                for counts in (start_counts, end_counts)
            )
            bit_bounds = {
                "low": _nth_set_bit(greatest(start_rank, lit(0))),
                "high": _nth_set_bit(least(end_rank, popcount) - 1),
            }
            batch_words_df = (
                words_df.where(range_filter & (popcount > start_rank))
                .withColumns(bit_bounds)
                .select("*", inline("files"))
            )
            batch_words_df = batch_words_df.where(
                "held & shiftleft(-1L, low) & shiftrightunsigned(-1L, 63 - high) != 0"
            )
            partition_rows = (
                batch_words_df.groupBy("log_partition")
                .agg(F.max(_bit_to_offset(col("high"))), collect_set("file"))
                .collect()
            )
            yield PollBatch(
                {row[0]: row[1] for row in partition_rows},
                sorted({file for row in partition_rows for file in row[2]}),
            )


def allocate_round_robin(pending_counts: Offsets, num_records: int) -> Offsets:
    """Allocate up to `num_records` across partitions round-robin, capped at each partition's pending count."""

    def counts_after(rounds: int) -> dict[int, int]:
        return {
            partition: min(count, rounds) for partition, count in pending_counts.items()
        }

    allocated = counts_after(
        bisect_right(
            range(max(pending_counts.values()) + 1),
            num_records,
            key=lambda n: sum(counts_after(n).values()),
        )
        - 1
    )
    remaining_partitions = sorted(
        partition
        for partition, count in allocated.items()
        if count < pending_counts[partition]
    )
    return allocated | {
        partition: allocated[partition] + 1
        for partition in remaining_partitions[: num_records - sum(allocated.values())]
    }


def _allocate_oldest_first(
    records: DataFrame, pending_counts: Offsets, limit: int
) -> Iterator[Offsets]:
    """Yield cumulative per-partition counts after each batch, reading from the partition with the oldest next record.

    Offset order must be preserved within a partition, so partitions are merged by sorting on the running maximum of
    `appended_at`. Ties go to the lower partition, and a record with a null timestamp directly follows its predecessor.
    """
    key_columns = ["log_partition", "log_offset"]
    times_df = records.groupBy(*key_columns).agg(F.max("appended_at").alias("own"))
    times_df = with_running_aggregates(
        times_df,
        ["log_partition"],
        ["log_offset"],
        before={"ahead": highest(col("own"))},
    )
    times_df = times_df.select(*key_columns, greatest("own", "ahead").alias("due"))
    ranked_df = with_running_aggregates(
        times_df, [], ["due", *key_columns], before={"place": row_count()}
    )
    counts_df = ranked_df.groupBy(
        expr(f"place div {limit}").alias("batch"), "log_partition"
    ).count()
    counts_df = materialize_to_parquet(counts_df.orderBy("batch"))
    allocated = Counter(dict.fromkeys(pending_counts, 0))
    for page_start in range(
        0, (sum(pending_counts.values()) - 1) // limit + 1, PAGE_BATCHES
    ):
        page = counts_df.where(
            col("batch").between(page_start, page_start + PAGE_BATCHES - 1)
        ).collect()
        for _, batch_rows in groupby(sorted(page), lambda row: row.batch):
            allocated.update({partition: count for _, partition, count in batch_rows})
            yield dict(allocated)


def _nth_set_bit(n: Column) -> Column:
    """Return the position of the `n`-th set bit (zero-based) in the `bits` column."""
    set_bits = F.filter(
        sequence(lit(0), lit(2**_WORD_BITS - 1)), lambda bit: getbit("bits", bit) == 1
    )
    return get(set_bits, n.cast("int"))


def _bit_to_offset(bit: Column) -> Column:
    return shiftleft("word", _WORD_BITS) + bit
