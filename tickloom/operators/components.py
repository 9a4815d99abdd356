"""Connected components for graphs of arbitrary diameter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from tickloom.workspace import materialize_to_parquet


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, the smallest node reachable through `edges` (`low` < `high`).

    Each iteration links every node to its smallest neighbour, applies path compression to the resulting trees,
    and keeps only the edges between different trees. The iteration count is logarithmic in the number of nodes.
    """
    labels = nodes.select("node", col("node").alias("component"))
    edges = materialize_to_parquet(edges.select("low", "high"))
    while not edges.isEmpty():
        roots = _compress_paths(
            edges.groupBy(col("high").alias("child")).agg(F.min("low").alias("parent"))
        )
        labels = materialize_to_parquet(
            _replace_with_parents(labels, "component", roots)
        )
        contracted_edges = _replace_with_parents(
            _replace_with_parents(edges, "low", roots), "high", roots
        ).where(col("low") != col("high"))
        endpoints = [
            least("low", "high").alias("low"),
            greatest("low", "high").alias("high"),
        ]
        edges = materialize_to_parquet(contracted_edges.select(*endpoints).distinct())
    return labels


def _compress_paths(forest: DataFrame) -> DataFrame:
    """Point every child at the root of its tree by pointer jumping, which halves the depth in each pass."""
    while True:
        updated = materialize_to_parquet(
            _replace_with_parents(
                forest.withColumn("was", col("parent")), "parent", forest
            )
        )
        forest = updated.drop("was")
        if updated.where(col("parent") != col("was")).isEmpty():
            return forest


def _replace_with_parents(df: DataFrame, column: str, forest: DataFrame) -> DataFrame:
    """Replace each node in `column` with its parent, if it has one."""
    parents = forest.select(col("child").alias(column), col("parent").alias("lifted"))
    return (
        df.join(parents, column, "left")
        .withColumn(column, coalesce("lifted", column))
        .select(*df.columns)
    )
