"""Correlation and factor analysis across symbols.

`returns` holds minute returns with the columns `symbol`, `minute_start` and `log_return`.
"""

import math

import numpy as np
import pandas as pd
from pyspark.mllib.linalg import VectorUDT
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    from_json,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    sqrt,
    to_json,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tickloom.functions.clock import DAY, MINUTE, periods_since_epoch
from tickloom.functions.kernels import paired_moments
from tickloom.functions.structs import make_struct
from tickloom.operators.components import connected_components
from tickloom.operators.ordered import with_running_aggregates, row_count
from tickloom.workspace import truncate_lineage

SYMBOLS_PER_BLOCK = 128

_PAIR_KEY = ["symbol_x", "symbol_y"]
_MOMENTS_SCHEMA = (
    "symbol_x string, symbol_y string, count bigint, mean_x double, mean_y double, xx double, yy double, xy double, "
    "min_x double, max_x double, min_y double, max_y double"
)


def compute_correlations(
    returns: DataFrame,
    min_shared_minutes: int = 10,
    block_size: int = SYMBOLS_PER_BLOCK,
) -> DataFrame:
    """Compute each symbol pair's Pearson correlation over their shared minutes; null if either is constant over them.

    To avoid a per-minute self-join, symbols are hashed into blocks. A task processes two blocks for one day as
    dense matrices and returns one row of moments per pair. Spark then pools each pair's daily moments.
    """
    pair_window = Window.partitionBy(*_PAIR_KEY)
    count = col("count")

    def deviation_from_pooled_mean(axis: str) -> Column:
        mean = col(f"mean_{axis}")
        return mean - F.sum(mean * count).over(pair_window) / F.sum(count).over(
            pair_window
        )

    def pooled_comoment(axis_a: str, axis_b: str) -> Column:
        return F.sum(
            col(axis_a + axis_b) + count * col(f"off_{axis_a}") * col(f"off_{axis_b}")
        )

    both_vary = (F.min("min_x") < F.max("max_x")) & (F.min("min_y") < F.max("max_y"))
    pearson = try_divide(
        pooled_comoment("x", "y"),
        sqrt(pooled_comoment("x", "x")) * sqrt(pooled_comoment("y", "y")),
    )
    return (
        _daily_moments(returns, min_shared_minutes, block_size)
        .withColumns(
            {
                "off_x": deviation_from_pooled_mean("x"),
                "off_y": deviation_from_pooled_mean("y"),
            }
        )
        .groupBy(*_PAIR_KEY)
        .agg(
            F.sum(count).alias("shared_minutes"),
            when(both_vary, pearson).alias("correlation"),
        )
        .where(col("shared_minutes") >= min_shared_minutes)
        .withColumns({"symbol_a": least(*_PAIR_KEY), "symbol_b": greatest(*_PAIR_KEY)})
        .select("symbol_a", "symbol_b", "shared_minutes", "correlation")
    )


def _daily_moments(returns: DataFrame, min_returns: int, block_size: int) -> DataFrame:
    def compute_tile_moments(key: tuple, tile: pd.DataFrame) -> pd.DataFrame:
        _, low_block, high_block = key
        left = tile[tile["block"] == low_block].sort_values("symbol")
        right = left if low_block == high_block else tile[tile["block"] == high_block]
        return (
            pd.DataFrame() if left.empty or right.empty else paired_moments(left, right)
        )

    minute_of_day = pmod(
        periods_since_epoch("minute_start", MINUTE), lit(DAY // MINUTE)
    ).cast("int")
    daily_series = truncate_lineage(
        returns.groupBy("symbol", periods_since_epoch("minute_start", DAY).alias("day"))
        .agg(
            collect_list(
                make_struct(minutes=minute_of_day, returns=col("log_return"))
            ).alias("series")
        )
        .select("symbol", "day", "series.minutes", "series.returns")
        .withColumn(
            "symbol_returns",
            F.sum(F.size("returns")).over(Window.partitionBy("symbol")),
        )
        .where(col("symbol_returns") >= min_returns)
    )
    max_symbols_per_day = (
        daily_series.groupBy("day").count().select(F.max("count")).first()[0] or 1
    )
    num_blocks = math.ceil(max_symbols_per_day / block_size)
    return (
        daily_series.withColumn("block", pmod(xxhash64("symbol"), lit(num_blocks)))
        .withColumn("partner", explode(sequence(lit(0), lit(num_blocks - 1))))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .groupBy("day", "low", "high")
        .applyInPandas(compute_tile_moments, _MOMENTS_SCHEMA)
    )


def find_correlated_groups(
    returns: DataFrame, min_shared_minutes: int = 30, min_correlation: float = 0.7
) -> DataFrame:
    """Group symbols into connected components of strongly correlated pairs, each labeled by its smallest symbol."""
    returns = truncate_lineage(returns)
    correlated_pairs = compute_correlations(returns, min_shared_minutes).where(
        col("correlation") >= min_correlation
    )
    groups = connected_components(
        returns.select(col("symbol").alias("node")).distinct(),
        correlated_pairs.select(
            col("symbol_a").alias("low"), col("symbol_b").alias("high")
        ),
    ).select(col("node").alias("symbol"), col("component").alias("group_symbol"))
    group_sizes = groups.groupBy("group_symbol").agg(F.count("*").alias("group_size"))
    return groups.join(group_sizes, "group_symbol").select(
        "symbol", "group_symbol", "group_size"
    )


def compute_factor_loadings(returns: DataFrame) -> DataFrame:
    """Compute each symbol's `loading` on the dominant common factor of the returns.

    The loadings are the leading right singular vector of the minute-by-symbol matrix, with missing returns as 0.
    MLlib computes it by distributed matrix multiplication; only the vector itself is collected to the driver.
    """
    returns = truncate_lineage(returns)
    symbols = returns.groupBy("symbol").agg(F.count("*").alias("return_count"))
    symbols = truncate_lineage(
        with_running_aggregates(symbols, [], ["symbol"], before={"column": row_count()})
    )
    loadings = _leading_singular_vector(
        returns.join(symbols, "symbol").where(col("log_return") != 0), symbols.count()
    )
    loadings_pdf = pd.DataFrame(
        {"column": np.arange(len(loadings)), "loading": loadings}
    )
    loadings_df = returns.sparkSession.createDataFrame(
        loadings_pdf, "column bigint, loading double"
    )
    return symbols.join(loadings_df, "column").select(
        "symbol", "return_count", "loading"
    )


def _leading_singular_vector(entries: DataFrame, num_cols: int) -> np.ndarray:
    if num_cols <= 1 or entries.isEmpty():
        return np.ones(num_cols) / math.sqrt(max(num_cols, 1))
    cell = make_struct(indices=col("column").cast("int"), values=col("log_return"))
    matrix_rows = entries.groupBy("minute_start").agg(
        sort_array(collect_list(cell)).alias("cells")
    )
    matrix = RowMatrix(
        truncate_lineage(matrix_rows.select(_to_sparse_vector(col("cells"), num_cols))),
        numCols=num_cols,
    )
    singular_vector = matrix.computeSVD(1).V.toArray()[:, 0]
    return singular_vector if singular_vector.sum() >= 0 else -singular_vector


def _to_sparse_vector(cells: Column, size: int) -> Column:
    """Build an MLlib sparse vector via a JSON round trip. No SQL function builds one, and this avoids a Python UDF."""
    fields = make_struct(
        type=lit(0), size=lit(size), indices=cells["indices"], values=cells["values"]
    )
    return from_json(
        to_json(make_struct(vector=fields)), StructType().add("vector", VectorUDT())
    )["vector"]
