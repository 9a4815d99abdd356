"""Queries that detect outliers, price jumps, feed gaps and stuck prices."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import quality
from tickloom.operators.cleaning import finite_ticks
from tickloom.plans.dataset import Dataset
from tickloom.plans.replays import (
    replay_in_time_order,
    run_per_batch_no,
    run_per_delivery,
)
from tickloom.streaming.alerts import PriceJumpJob
from tickloom.streaming.windowed import SessionJob
from tickloom.workspace import new_temp_path


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticks that deviate by more than 2% from their symbol's median price in the same minute."""
    return quality.price_outliers(finite_ticks(Dataset(spark, data_dir).ticks))


def clipped_mean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly mean price per symbol, sigma-clipped to exclude outliers."""
    return quality.sigma_clipped_means(Dataset(spark, data_dir).finite_ticks)


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than two minutes in each symbol's feed."""
    return quality.feed_gaps(Dataset(spark, data_dir).clean_ticks)


def frozen_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs in which a symbol's price is unchanged for at least one minute and twelve ticks."""
    return quality.find_stuck_price_runs(finite_ticks(Dataset(spark, data_dir).ticks))


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed with the listed pairs, classifying symbols as live, stale, silent or unlisted."""
    dataset = Dataset(spark, data_dir)
    return quality.compute_symbol_coverage(dataset.clean_ticks, dataset.pairs)


def stream_price_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrivals whose price differs by more than 2% from the symbol's previous tick."""
    job = PriceJumpJob(spark, new_temp_path(spark, "jumps"))
    run_per_batch_no(Dataset(spark, data_dir).arrivals, job.start)
    return job.result()


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay historical ticks in event-time order and return each symbol's closed and open feed sessions."""
    job = SessionJob(spark, new_temp_path(spark, "sessions"))
    run_per_delivery(
        replay_in_time_order(Dataset(spark, data_dir).ticks, "event_time"), job.start
    )
    return job.result().unionByName(job.open_sessions())
