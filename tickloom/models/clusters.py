"""Cluster symbols by the size and frequency of their price moves."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, sqrt, stddev_pop

from tickloom.workspace import truncate_lineage

CLUSTER_FEATURES = ("volatility", "flat_share")
POINTS_PER_TASK = 200_000


def compute_symbol_features(returns: DataFrame, min_returns: int = 10) -> DataFrame:
    """Compute the root mean square of each symbol's minute returns and the fraction of them that are zero."""
    log_return = col("log_return")
    return (
        returns.groupBy("symbol")
        .agg(
            sqrt(avg(log_return * log_return)).alias("volatility"),
            avg((log_return == 0).cast("double")).alias("flat_share"),
            count("*").alias("returns"),
        )
        .where(col("returns") >= min_returns)
        .drop("returns")
    )


def cluster_symbols(
    features: DataFrame, num_clusters: int = 4, restarts: int = 8
) -> DataFrame:
    """Add `cluster_no` by running k-means on the standardised features, keeping the lowest-cost of several seeded runs.

    Seeds, partitioning and row order are fixed, so the result is deterministic. Cluster 0 has the lowest volatility.
    """
    features = truncate_lineage(features)
    agg_funcs = (avg, stddev_pop, F.min, F.max)
    stats = features.agg(
        count("*"),
        *(array(*(func(name) for func in agg_funcs)) for name in CLUSTER_FEATURES),
    ).first()
    if stats[0] == 0:
        return features.withColumn("cluster_no", lit(0))
    standardised = array(
        *(
            _standardise(name, *column_stats)
            for name, column_stats in zip(CLUSTER_FEATURES, stats[1:])
        )
    )
    points = features.withColumn("features", array_to_vector(standardised))
    sorted_points = truncate_lineage(
        points.repartition(
            1 + stats[0] // POINTS_PER_TASK, "symbol"
        ).sortWithinPartitions("symbol")
    )

    @inheritable_thread_target(features.sparkSession)
    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, seed=seed, maxIter=30, predictionCol="cluster_no"
        ).fit(sorted_points)

    with ThreadPoolExecutor(restarts) as pool:
        best_model = min(
            pool.map(fit, range(restarts)), key=lambda model: model.summary.trainingCost
        )
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    volatility_ranks = lit(
        [sorted(centroids).index(centroid) for centroid in centroids]
    )
    return (
        best_model.transform(sorted_points)
        .withColumn("cluster_no", volatility_ranks[col("cluster_no")])
        .drop("features")
    )


def _standardise(
    name: str, mean: float, stddev: float, min_value: float, max_value: float
) -> Column:
    """Return the column's z-score, rounded so that floating-point summation order cannot affect tie-breaking."""
    return (
        F.round((col(name) - mean) / stddev, 9)
        if min_value < max_value and stddev
        else lit(0.0)
    )
