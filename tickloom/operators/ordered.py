"""Skew-resistant window computations over ordered series.

A window partitioned by symbol sends all ticks of a hot symbol to one task. These operators instead range-partition
on the key and order columns together, which gives evenly sized partitions (slices) regardless of key or time skew.
Each slice is processed independently, and only a few rows per slice are needed to merge results across boundaries.

Keys must not be null. `runs` and `filter_with_previous` require an `order` without ties;
`with_running_aggregates` breaks ties arbitrarily.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tickloom.session import get_shuffle_partitions
from tickloom.workspace import truncate_lineage

SLICE_COLUMN = "slice_no"


@dataclass(frozen=True)
class Fold:
    """A mergeable aggregate of `value`, where `combine` merges the partial results of two row ranges."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> Fold:
    """Return a fold that sums `value`, yielding 0 for no rows."""
    return Fold(
        value,
        F.sum,
        lambda left, right: coalesce(left, lit(0)) + coalesce(right, lit(0)),
    )


def row_count() -> Fold:
    """Return a fold that counts rows."""
    return total(lit(1))


def highest(value: Column) -> Fold:
    """Return a fold for the maximum `value`, or null for no rows. A struct of the order columns gives the last row."""
    return Fold(value, F.max, greatest)


def lowest(value: Column) -> Fold:
    """Return a fold for the minimum `value`, or null for no rows."""
    return Fold(value, F.min, least)


def assign_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a slice number to each row. Range boundaries are sampled, so a query plan must use the result only once."""
    return _repartition_by_slice(_range_partition(df, keys, order))


def slice_window(keys: Sequence[str], order: Sequence[str | Column]) -> WindowSpec:
    """Return an ordered window partitioned by key and slice."""
    return Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    before: Mapping[str, Fold] | None = None,
    after: Mapping[str, Fold] | None = None,
) -> DataFrame:
    """Add a column per named fold, aggregating the rows with the same key strictly `before` or `after` each row."""
    fold_specs = [(name, fold, asc) for name, fold in (before or {}).items()]
    fold_specs += [(name, fold, desc) for name, fold in (after or {}).items()]
    sliced = truncate_lineage(_range_partition(df, keys, order))

    slice_aggs = [
        fold.aggregate(fold.value).alias(name) for name, fold, _ in fold_specs
    ]
    slice_summaries = sliced.groupBy(SLICE_COLUMN, *keys).agg(*slice_aggs)
    key_window = Window.partitionBy(*keys)
    carryover = slice_summaries.select(
        SLICE_COLUMN,
        *keys,
        count("*").over(key_window).alias("key_slices"),
        *(
            fold.aggregate(col(name))
            .over(_preceding_frame(key_window.orderBy(direction(SLICE_COLUMN))))
            .alias(f"carried_{name}")
            for name, fold, direction in fold_specs
        ),
    ).where(col("key_slices") > 1)

    # Only a slice's first and last keys can span other slices, so the broadcast has at most two rows per slice.
    joined = _repartition_by_slice(sliced).join(
        broadcast(carryover), [SLICE_COLUMN, *keys], "left"
    )
    result_columns = []
    for name, fold, direction in fold_specs:
        local_agg = fold.aggregate(fold.value).over(
            _preceding_frame(
                slice_window(keys, [direction(column) for column in order])
            )
        )
        result_columns.append(
            fold.combine(col(f"carried_{name}"), local_agg).alias(name)
        )
    return joined.select(*df.columns, *result_columns)


def filter_with_previous(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], condition: Column
) -> DataFrame:
    """Filter rows by `condition`, which may reference `previous`, a struct of the preceding row's order columns."""
    sort_key = struct(*order)
    local_window = slice_window(keys, order)
    is_boundary = col("previous").isNull() | col("next").isNull()
    candidates = (
        assign_slices(df, keys, order)
        .withColumns(
            {
                "previous": lag(sort_key).over(local_window),
                "next": lead(sort_key).over(local_window),
            }
        )
        .where(is_boundary | condition)
        .withColumn("inner_slice", when(~is_boundary, col(SLICE_COLUMN)))
    )
    boundary_window = Window.partitionBy(*keys, "inner_slice").orderBy(*order)
    return (
        candidates.withColumn(
            "previous", coalesce("previous", lag(sort_key).over(boundary_window))
        )
        .where(condition)
        .select(*df.columns, "previous")
    )


def runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    min_length: int = 1,
) -> DataFrame:
    """Return one row per maximal run of at least `min_length` consecutive rows with the same non-null `value`.

    Each row has the keys, the value, the run's `length`, and the order columns of its `first` and `last` rows
    and of the `following` row, if any.
    """
    partial_runs = _runs_per_slice(df, keys, order, value)
    is_boundary = col("opens_slice") | col("following").isNull()
    partial_runs = partial_runs.where(is_boundary | (col("length") >= min_length))
    partial_runs = partial_runs.withColumn(
        "inner_slice", when(~is_boundary, col(SLICE_COLUMN))
    )

    boundary_window = Window.partitionBy(*keys, "inner_slice").orderBy("first")
    continues_run = col("opens_slice") & lag(value).over(boundary_window).eqNullSafe(
        col(value)
    )
    return (
        partial_runs.withColumns(
            {
                "continues": continues_run,
                "following": coalesce("following", lead("first").over(boundary_window)),
            }
        )
        .withColumn("run_no", count_if(~col("continues")).over(boundary_window))
        .groupBy("inner_slice", *keys, "run_no")
        .agg(
            F.min(value).alias(value),
            F.sum("length").alias("length"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            max_by("following", "last").alias("following"),
        )
        .where(col("length") >= min_length)
        .drop("inner_slice", "run_no")
    )


def _runs_per_slice(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str
) -> DataFrame:
    """Find the runs within each slice, without merging across slice boundaries."""
    sliced = assign_slices(df, keys, order).select(
        SLICE_COLUMN, *keys, value, struct(*order).alias("last")
    )
    local_window = slice_window(keys, ["last"])
    window_columns = {
        "following": lead("last").over(local_window),
        "row_no": row_number().over(local_window),
        "starts": ~lag(value).over(local_window).eqNullSafe(col(value)),
        "ends": ~lead(value).over(local_window).eqNullSafe(col(value)),
    }
    run_start = last(when(col("starts"), struct("row_no", "last")), ignorenulls=True)
    return (
        sliced.withColumns(window_columns)
        .withColumn(
            "start",
            run_start.over(
                local_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        )
        .where("ends")
        .select(
            SLICE_COLUMN,
            *keys,
            value,
            (col("row_no") - col("start.row_no") + 1).alias("length"),
            (col("start.row_no") == 1).alias("opens_slice"),
            col("start.last").alias("first"),
            "last",
            "following",
        )
    )


def _range_partition(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    return df.repartitionByRange(*keys, *order).withColumn(
        SLICE_COLUMN, spark_partition_id()
    )


def _repartition_by_slice(sliced: DataFrame) -> DataFrame:
    """Use the slice number as the partition ID; hash partitioning would spread slices unevenly across tasks."""
    return sliced.repartitionById(
        get_shuffle_partitions(sliced.sparkSession), col(SLICE_COLUMN)
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
