"""Bounded tick histories and samples. These operators expect valid ticks and handle deduplication themselves."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    desc,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from tickloom.functions.clock import MINUTE, SECOND, floor_timestamp
from tickloom.operators.cleaning import deduplicate_ticks
from tickloom.operators.ordered import with_running_aggregates, row_count, total
from tickloom.schemas import FEED_ORDER, SERIES_ORDER, TICK_COLUMNS
from tickloom.workspace import broadcast_if_small

# Default tick limits for the dashboard history, the per-symbol history and samples.
HISTORY_LIMIT = 1500
SYMBOL_HISTORY_LIMIT = 200
SAMPLE_SIZE = 200
# Maximum history length to rank in a single task.
ONE_TASK_LIMIT = 20_000
# For rank limits up to this threshold, Spark drops excess rows per key on the map side, before the window shuffle.
_GROUP_LIMIT_THRESHOLD_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"


def get_newest_ticks(ticks: DataFrame, limit: int = HISTORY_LIMIT) -> DataFrame:
    """Return the `limit` newest distinct ticks across all symbols, with `age_rank` 1 for the newest."""
    ticks = deduplicate_ticks(ticks)
    if limit > ONE_TASK_LIMIT:
        ranked = with_running_aggregates(
            ticks, [], FEED_ORDER, after={"newer": row_count()}
        ).where(col("newer") < limit)
        return ranked.select(
            *TICK_COLUMNS, (col("newer") + 1).cast("int").alias("age_rank")
        )
    newest_first = [desc(column) for column in FEED_ORDER]
    newest_ticks = ticks.orderBy(*newest_first).limit(max(limit, 0))
    return newest_ticks.withColumn(
        "age_rank", row_number().over(Window.orderBy(*newest_first))
    )


def prefilter_newest_ticks(ticks: DataFrame, limit: int) -> DataFrame:
    """Filter `ticks` to a recent time range that is guaranteed to contain the `limit` newest distinct ticks.

    This costs a second scan, but avoids shuffling a large stored table just to deduplicate it.
    """
    return ticks.where(
        col("event_time") >= _compute_time_cutoffs(ticks, [], limit, SECOND).scalar()
    )


def bounded_history(ticks: DataFrame, limit: int = HISTORY_LIMIT) -> DataFrame:
    """Apply `get_newest_ticks` to a large stored table, prefiltering by time to reduce the shuffle."""
    return get_newest_ticks(prefilter_newest_ticks(ticks, limit), limit)


def merge_history(
    history: DataFrame, new_ticks: DataFrame, limit: int = HISTORY_LIMIT
) -> DataFrame:
    """Merge `new_ticks` into `history`. A late tick is kept if it ranks among the `limit` newest."""
    combined = history.select(*TICK_COLUMNS).unionByName(
        new_ticks.select(*TICK_COLUMNS)
    )
    return get_newest_ticks(combined, limit).drop("age_rank")


def history_per_symbol(
    ticks: DataFrame, limit: int = SYMBOL_HISTORY_LIMIT
) -> DataFrame:
    """Return the `limit` newest distinct ticks per symbol, with `age_rank` 1 for the newest."""
    with_cutoffs = ticks.join(
        broadcast_if_small(_compute_time_cutoffs(ticks, ["symbol"], limit, MINUTE)),
        "symbol",
    )
    candidates = deduplicate_ticks(
        with_cutoffs.where(col("event_time") >= col("oldest_needed"))
    )
    return _last_n_per_symbol(candidates, SERIES_ORDER, limit, "age_rank")


def sample_per_symbol(
    ticks: DataFrame, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Uniformly sample `size` distinct ticks per symbol, adding `draw_no` and the symbol's tick count `symbol_ticks`.

    The ticks with the highest hashes are selected, so the sample is deterministic for a given input and seed.
    """
    ticks = deduplicate_ticks(ticks)
    hashed = ticks.withColumn("lot", xxhash64(lit(seed), *TICK_COLUMNS))
    sampled = _last_n_per_symbol(hashed, ["lot", *SERIES_ORDER], size, "draw_no").drop(
        "lot"
    )
    return sampled.join(
        ticks.groupBy("symbol").agg(count("*").alias("symbol_ticks")), "symbol"
    )


def _last_n_per_symbol(
    ticks: DataFrame, order: Sequence[str], limit: int, rank_col: str
) -> DataFrame:
    """Return the last `limit` rows per symbol, with `rank_col` 1 for the last.

    Avoids sorting all rows of a hot symbol in a single task.
    """
    if limit <= int(ticks.sparkSession.conf.get(_GROUP_LIMIT_THRESHOLD_KEY)):
        rank_window = Window.partitionBy("symbol").orderBy(
            *(desc(column) for column in order)
        )
        ranked = ticks.withColumn(rank_col, row_number().over(rank_window))
    else:
        ranked = with_running_aggregates(
            ticks, ["symbol"], order, after={rank_col: row_count()}
        )
        ranked = ranked.withColumn(rank_col, (col(rank_col) + 1).cast("int"))
    return ranked.where(col(rank_col) <= limit)


def _compute_time_cutoffs(
    ticks: DataFrame, keys: Sequence[str], limit: int, step: timedelta
) -> DataFrame:
    """Compute a cutoff time per key, before which no tick can be among the `limit` newest distinct ticks.

    Each tick sets one bit in its period's 64-bit bitmap, chosen by hashing its event time. Duplicates set the same
    bit, so the bit count is a lower bound on the distinct count and can be computed without shuffling the ticks.
    """
    hash_bit = call_function(
        "shiftleft", lit(1).cast("long"), pmod(F.hash("event_time"), lit(64))
    )
    periods = ticks.groupBy(
        *keys, floor_timestamp("event_time", step).alias("period")
    ).agg(bit_count(bit_or(hash_bit)).alias("at_least"))
    if not keys and limit > ONE_TASK_LIMIT:
        periods = with_running_aggregates(
            periods, [], ["period"], after={"newer": total(col("at_least"))}
        )
    else:
        periods = (
            periods if keys else periods.orderBy(desc("period")).limit(max(limit, 0))
        )
        newest_first = Window.partitionBy(*keys).orderBy(desc("period"))
        periods = periods.withColumn(
            "newer", F.sum("at_least").over(newest_first) - col("at_least")
        )
    return (
        periods.where(col("newer") < limit)
        .groupBy(*keys)
        .agg(F.min("period").alias("oldest_needed"))
    )
