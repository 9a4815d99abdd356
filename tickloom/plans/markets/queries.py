"""Cross-symbol queries: currency conversion through shared assets, and return correlations."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import comovement, currency
from tickloom.operators.bars import minute_returns
from tickloom.operators.currency import COMMON_UNIT
from tickloom.plans.dataset import Dataset


def prices_in_common_unit(
    spark: SparkSession, data_dir: str, unit: str = COMMON_UNIT
) -> DataFrame:
    """Convert the ticks of listed symbols to the common unit, using the rate as of each tick's event time."""
    dataset = Dataset(spark, data_dir)
    return currency.convert_to_common_unit(dataset.positive_ticks, dataset.pairs, unit)


def cross_rate_checks(
    spark: SparkSession, data_dir: str, unit: str = COMMON_UNIT
) -> DataFrame:
    """Compare each cross pair's minute closes with the rates implied by its two legs."""
    dataset = Dataset(spark, data_dir)
    return currency.cross_rate_checks(dataset.positive_ticks, dataset.pairs, unit)


def asset_values(
    spark: SparkSession, data_dir: str, unit: str = COMMON_UNIT
) -> DataFrame:
    """Return each asset's latest value in the common unit, using the shortest path through priced pairs."""
    dataset = Dataset(spark, data_dir)
    return currency.asset_values(dataset.positive_ticks, dataset.pairs, unit)


def symbol_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of minute returns for symbols with at least ten overlapping minutes."""
    return comovement.compute_correlations(
        minute_returns(Dataset(spark, data_dir).positive_ticks)
    )


def comoving_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of directly or transitively correlated symbols, for use as symbol selections."""
    return comovement.find_correlated_groups(
        minute_returns(Dataset(spark, data_dir).positive_ticks)
    )


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's loading on the common factor that explains the most variance in returns."""
    return comovement.compute_factor_loadings(
        minute_returns(Dataset(spark, data_dir).positive_ticks)
    )
