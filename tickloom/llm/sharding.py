"""Assigning documents to shards of limited size by extendible hashing, with DataFrame functions only.

A bucket holds the rows whose hash starts with its bits. Only a bucket that is too large splits, on the next bit,
so a growing corpus leaves all other shards as they are. A bucket's number is its bits after a leading 1, which
makes `n // 2` the bucket that `n` was split from.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    substring,
    to_json,
    xxhash64,
)

from tickloom.llm.tasks import materialize_stage
from tickloom.operators.ordered import with_running_aggregates, row_count
from tickloom.workspace import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    estimate_size_bytes,
)

SHARD_COLUMNS = ("n_bytes", "shard_id", "shard_prefix", "shard_depth", "shard_bytes")

_HASH_BITS = 62
_BITS_PER_PASS = 8
# Rows are hashed as JSON, since maps cannot be hashed. Times keep their microseconds, whatever the session's zone.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": _TIMESTAMP_FORMAT,
    "timestampNTZFormat": _TIMESTAMP_FORMAT,
}


def assign_shards(
    docs: DataFrame,
    max_bytes: int = 16 * 2**20,
    key: str = "doc_id",
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Every row with its `n_bytes` of text and its shard: id, hash prefix, depth and the bytes in it.

    Rows of one `key`, null included, stay together unless they alone are too large; then they spread over further
    bits by their content, so that no shard depends on the order or partitioning of `docs`. A text larger than
    `max_bytes` gets a shard to itself, the only kind that exceeds the limit. A null text has no bytes. Empty buckets
    are no shards, so no rows give no rows. All other columns stay, but for those named like the added ones, which are
    replaced.

    A directory of `broadcast_bytes` or less is sent to the texts. With a larger one they are shuffled once.
    """
    rows = docs.drop(*SHARD_COLUMNS).select(
        struct("*").alias("row"),
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        shiftrightunsigned(xxhash64(key), 64 - _HASH_BITS)
        .bitwiseOR(2**_HASH_BITS)
        .alias("address"),
    )
    placed, directory = _assign_buckets(rows, max_bytes, broadcast_bytes)
    overflows = (col("shard_bytes") > max_bytes) & (col("shard_rows") > 1)
    if not directory.where(overflows).isEmpty():
        spread = _salt_oversized_shards(placed.where(overflows))
        placed = placed.where(~overflows).unionByName(
            _assign_buckets(spread, max_bytes, broadcast_bytes)[0]
        )
    return placed.withColumn(
        "shard_prefix", substring(F.bin("shard_id"), 2, _HASH_BITS)
    ).select("row.*", *SHARD_COLUMNS)


def write_shards(assigned: DataFrame, path: str, key: str = "doc_id") -> DataFrame:
    """Write the result of `assign_shards` to a new folder, and return it as read from there.

    Every shard is one Parquet file, sorted by `key`. A filter on `shard_id` opens only the files that it names.
    """
    return materialize_stage(
        assigned.repartition("shard_id").sortWithinPartitions("shard_id", key),
        path,
        "shard_id",
    )


def _salt_oversized_shards(overflowing: DataFrame) -> DataFrame:
    """New addresses below each row's shard, from its content and its number among the copies of that content."""
    marks = {
        "content": xxhash64(to_json("row", _JSON_OPTIONS)),
        "row_no": monotonically_increasing_id(),
    }
    # The rows' numbers are stored, as a second computation might give others.
    stored = materialize_stage(overflowing.withColumns(marks))
    copies = with_running_aggregates(
        stored.select(*marks), ["content"], ["row_no"], before={"copy": row_count()}
    )
    free_bits = _HASH_BITS - col("shard_depth")
    further = pmod(
        xxhash64("content", "copy"),
        _bit_shift("shiftleft", lit(1).cast("long"), free_bits),
    )
    address = (_bit_shift("shiftleft", col("shard_id"), free_bits) + further).alias(
        "address"
    )
    return materialize_stage(
        stored.join(copies, list(marks)).select("row", "n_bytes", address)
    )


def _bit_shift(function: str, value: Column, bits: Column) -> Column:
    return call_function(function, value, bits)


def _hash_prefix(depth: Column) -> Column:
    return _bit_shift("shiftright", col("address"), _HASH_BITS - depth)


def _assign_buckets(
    rows: DataFrame, max_bytes: int, broadcast_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """The rows with their entries in the directory, and the directory."""
    sizes = materialize_stage(rows.select("address", "n_bytes"))
    directory = materialize_stage(_build_directory(sizes, max_bytes))
    if estimate_size_bytes(directory) <= broadcast_bytes:
        return _look_up(rows, broadcast(directory)), directory
    # Probing by shuffle sends a row once for each depth, so only the addresses do it.
    entries = materialize_stage(_look_up(sizes.select("address").distinct(), directory))
    return rows.join(entries, "address"), directory


def _look_up(rows: DataFrame, directory: DataFrame) -> DataFrame:
    """Try every address at all the depths that occur. Exactly one of its prefixes is in the directory."""
    depths = [
        row.shard_depth for row in directory.select("shard_depth").distinct().collect()
    ] or [0]
    probes = rows.withColumn(
        "shard_id", explode(array(*(_hash_prefix(lit(depth)) for depth in depths)))
    )
    return probes.join(directory, "shard_id")


def _build_directory(sizes: DataFrame, max_bytes: int) -> DataFrame:
    """The buckets that do not split although their parents do. A pass over the rows decides several bits."""
    splits = (col("shard_bytes") > max_bytes) & (col("low") < col("high"))
    totals = [F.sum(name).alias(name) for name in ("shard_bytes", "shard_rows")]
    totals += [F.min("low").alias("low"), F.max("high").alias("high")]
    sizes = sizes.selectExpr(
        "*",
        "n_bytes AS shard_bytes",
        "1L AS shard_rows",
        "address AS low",
        "address AS high",
    )
    passes = []
    for top in range(0, _HASH_BITS + 1, _BITS_PER_PASS):
        bottom = min(top + _BITS_PER_PASS - 1, _HASH_BITS)
        finest = (
            sizes.groupBy(_hash_prefix(lit(bottom)))
            .agg(*totals)
            .withColumn("address", col("low"))
        )
        nested = finest.withColumn(
            "shard_depth", explode(sequence(lit(top), lit(bottom)))
        )
        nested = nested.withColumn("shard_id", _hash_prefix(col("shard_depth")))
        passes.append(
            materialize_stage(nested.groupBy("shard_id", "shard_depth").agg(*totals))
        )
        oversized = (
            passes[-1].where(splits & (col("shard_depth") == bottom)).select("shard_id")
        )
        if oversized.isEmpty():
            break
        sizes = sizes.join(
            broadcast_if_small(oversized),
            _hash_prefix(lit(bottom)) == col("shard_id"),
            "semi",
        )
    buckets = reduce(DataFrame.union, passes)
    halves = buckets.where(splits).select(
        explode(expr("array(2 * shard_id, 2 * shard_id + 1)")).alias("shard_id")
    )
    reached = buckets.join(halves, "shard_id", "semi").unionByName(
        buckets.where(col("shard_depth") == 0)
    )
    return reached.where(~splits).select(
        "shard_id", "shard_depth", "shard_bytes", "shard_rows"
    )
