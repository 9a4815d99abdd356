"""Queries that train models on historical ticks and apply them to later data."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.models import anomalies, clusters, forecasts
from tickloom.operators.bars import minute_returns
from tickloom.operators.cleaning import valid_ticks
from tickloom.plans.dataset import Dataset
from tickloom.workspace import truncate_lineage, new_temp_path

SCORE_FROM = datetime(2025, 3, 5, tzinfo=UTC)


def next_minute_direction(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = SCORE_FROM,
) -> DataFrame:
    """Train and save a model of next-minute rise probability on data up to `cutoff`, then score later minutes."""
    model_path = output or new_temp_path(spark, "direction-model")
    train_df, test_df = _load_train_test(Dataset(spark, data_dir), cutoff)
    forecasts.train_direction(train_df, model_path)
    return forecasts.score_direction(test_df, model_path)


def volatility_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = SCORE_FROM,
) -> DataFrame:
    """Train and save a model of next-minute move size on data up to `cutoff`, then score later minutes."""
    model_path = output or new_temp_path(spark, "move-model")
    train_df, test_df = _load_train_test(Dataset(spark, data_dir), cutoff)
    forecasts.train_move(train_df, model_path)
    return forecasts.score_move(test_df, model_path)


def symbol_clusters(spark: SparkSession, data_dir: str, count: int = 4) -> DataFrame:
    """Group symbols into `count` clusters by the magnitude and frequency of their price moves."""
    features_df = clusters.compute_symbol_features(
        minute_returns(Dataset(spark, data_dir).positive_ticks)
    )
    return clusters.cluster_symbols(features_df, count)


def tick_anomaly_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save per-symbol profiles of historical price changes and tick intervals, then score new arrivals."""
    dataset = Dataset(spark, data_dir)
    model_path = output or new_temp_path(spark, "tick-profiles")
    anomalies.train_profiles(dataset.positive_ticks, model_path)
    return anomalies.score_ticks(
        valid_ticks(dataset.arrivals), valid_ticks(dataset.ticks), model_path
    )


def _load_train_test(dataset: Dataset, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    return forecasts.split_train_test(
        truncate_lineage(
            forecasts.build_minute_examples(minute_returns(dataset.positive_ticks))
        ),
        cutoff,
    )
