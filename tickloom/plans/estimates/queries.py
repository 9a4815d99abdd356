"""Single-pass estimates of quantiles, distinct counts and the most frequent symbols."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.operators import sketches
from tickloom.operators.cleaning import finite_ticks, valid_ticks
from tickloom.operators.ingest import (
    validate_records,
    extract_ticks,
    filter_valid_records,
)
from tickloom.plans.dataset import Dataset
from tickloom.sources.files import save
from tickloom.sources.topic import DEFAULT_TOPIC
from tickloom.workspace import new_temp_path


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th price percentiles per symbol and day."""
    return sketches.daily_price_percentiles(
        finite_ticks(Dataset(spark, data_dir).ticks)
    )


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write hourly sketches and use them to estimate distinct ticks and symbols per hour, per day and overall."""
    hourly_sketches = sketches.build_hourly_sketches(
        valid_ticks(Dataset(spark, data_dir).ticks)
    )
    return sketches.estimate_distinct_counts(
        save(hourly_sketches, output or new_temp_path(spark, "sketches"))
    )


def approx_busiest_symbols(
    spark: SparkSession, data_dir: str, top_n: int = 20
) -> DataFrame:
    """Estimate the topic's `top_n` most frequent symbols, which evict other symbols from a shared history."""
    records = Dataset(spark, data_dir).records.where(col("topic") == DEFAULT_TOPIC)
    return sketches.estimate_top_symbols(extract_ticks(records), top_n)


def approx_append_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the latency from event time to log append time, per topic and hour."""
    return sketches.append_latency_percentiles(
        filter_valid_records(validate_records(Dataset(spark, data_dir).records))
    )
