"""Queries that aggregate, smooth and compute metrics on each symbol's price series."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import bars, series
from tickloom.operators.cleaning import positive_ticks
from tickloom.plans.dataset import Dataset
from tickloom.plans.replays import run_per_batch_no
from tickloom.sources.files import save
from tickloom.streaming.windowed import ClosedBarsJob
from tickloom.workspace import new_temp_path


def ohlc_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-minute OHLC bars per symbol."""
    return bars.ohlc_bars(Dataset(spark, data_dir).finite_ticks)


def stream_closed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the arrivals and return the finalized one-minute bars, each emitted once."""
    job = ClosedBarsJob(spark, new_temp_path(spark, "candles"))
    run_per_batch_no(Dataset(spark, data_dir).arrivals, job.start)
    return job.result()


def price_stats_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return per-symbol price statistics at minute, hour and day grain, for charts at any zoom level."""
    rollup_df = bars.price_rollup(Dataset(spark, data_dir).finite_ticks)
    sorted_df = rollup_df.sortWithinPartitions("grain", "symbol", "period_start")
    return save(
        sorted_df, output or new_temp_path(spark, "rollup"), partition_by="grain"
    )


def minute_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one price per symbol and minute, forward-filling gaps of up to five minutes."""
    return bars.forward_fill_minutes(Dataset(spark, data_dir).finite_ticks)


def trend_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample for trend charts, keeping the first, last, lowest and highest tick of each five-minute bucket."""
    return bars.downsample(Dataset(spark, data_dir).finite_ticks)


def ema_prices(spark: SparkSession, data_dir: str, weight: float = 0.1) -> DataFrame:
    """Compute the exponential moving average of each symbol's minute closes."""
    return bars.with_ema(
        bars.minute_closes(Dataset(spark, data_dir).positive_ticks), weight
    )


def moving_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling three-minute price statistics for each symbol and tick timestamp."""
    return series.moving_price_stats(Dataset(spark, data_dir).finite_ticks)


def time_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly time-weighted average price per symbol, which avoids bias from irregular polling."""
    return series.time_weighted_price(Dataset(spark, data_dir).finite_ticks)


def price_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the slope of a linear price trend for each symbol and hour."""
    return series.fit_hourly_trends(Dataset(spark, data_dir).finite_ticks)


def tick_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log return and elapsed time between consecutive ticks of each symbol."""
    return series.compute_tick_returns(Dataset(spark, data_dir).positive_ticks)


def top_movers(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the symbols with the largest price moves in each hour."""
    return bars.top_movers(Dataset(spark, data_dir).positive_ticks, count)


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly realized volatility per symbol from one-minute returns."""
    return bars.realized_volatility(
        bars.minute_returns(Dataset(spark, data_dir).positive_ticks)
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown (largest peak-to-trough decline)."""
    return series.max_drawdown(positive_ticks(Dataset(spark, data_dir).ticks))
