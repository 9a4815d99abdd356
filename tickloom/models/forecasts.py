"""Forecast the direction and magnitude of a symbol's next-minute return."""

from datetime import datetime

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    greatest,
    inline,
    lag,
    lead,
    lit,
    struct,
    tanh,
    try_divide,
    when,
)

from tickloom.functions.clock import MINUTE, shift

# Train on moves in basis points, a scale that suits the optimizer's tolerances.
BASIS_POINT = 1e-4
DIRECTION_FEATURES = ["rose", "fell", "scaled_return", "scaled_previous"]
MOVE_FEATURES = ["move_3", "move_10", "move_60"]


def build_minute_examples(returns: DataFrame) -> DataFrame:
    """Build an example for each minute that has a next-minute return, with target `next_return` and no look-ahead features.

    `move_n` is the mean absolute value of the symbol's last n returns, in basis points.
    """
    by_minute = Window.partitionBy("symbol").orderBy("minute_start")
    current_return = col("log_return")
    moves = {
        f"move_{n}": avg(F.abs(current_return) / BASIS_POINT).over(
            by_minute.rowsBetween(1 - n, 0)
        )
        for n in (3, 10, 60)
    }
    has_next_minute = lead("minute_start").over(by_minute) == shift(
        "minute_start", MINUTE
    )

    def scale_return(log_return: Column) -> Column:
        return coalesce(
            tanh(try_divide(log_return / BASIS_POINT, 2 * col("move_10"))), lit(0.0)
        )

    next_return = when(has_next_minute, lead(current_return).over(by_minute))
    return (
        returns.withColumns(
            {
                **moves,
                "previous": lag(current_return).over(by_minute),
                "next_return": next_return,
            }
        )
        .where(col("next_return").isNotNull())
        .select(
            "symbol",
            "minute_start",
            "next_return",
            (current_return > 0).cast("double").alias("rose"),
            (current_return < 0).cast("double").alias("fell"),
            scale_return(current_return).alias("scaled_return"),
            scale_return(col("previous")).alias("scaled_previous"),
            *moves,
        )
    )


def split_train_test(
    examples: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split into training examples whose outcome was known by `cutoff` and test examples that start at or after it."""
    return examples.where(shift("minute_start", 2 * MINUTE) <= cutoff), examples.where(
        col("minute_start") >= cutoff
    )


def train_direction(examples: DataFrame, path: str) -> None:
    """Fit and save a logistic regression that predicts a rise in the next minute, given that the price moves.

    One synthetic rise and fall per return sign act as a prior, so little or no history gives a probability near 0.5.
    """
    train_df = _filter_nonzero_moves(examples).select(
        *DIRECTION_FEATURES, (col("next_return") > 0).cast("double").alias("label")
    )
    signs = ((1.0, 0.0), (0.0, 1.0), (0.0, 0.0))
    prior_rows = [
        (rose, fell, 0.0, 0.0, label) for rose, fell in signs for label in (0.0, 1.0)
    ]
    _fit_pipeline(
        LogisticRegression(regParam=0.01, maxIter=25),
        DIRECTION_FEATURES,
        train_df,
        prior_rows,
    ).save(path)


def score_direction(examples: DataFrame, path: str) -> DataFrame:
    """Return the saved model's `up_probability` and the actual direction for examples in which the price moved."""
    return (
        PipelineModel.load(path)
        .transform(_filter_nonzero_moves(examples))
        .select(
            "symbol",
            "minute_start",
            (col("next_return") > 0).alias("went_up"),
            vector_to_array("probability")[1].alias("up_probability"),
        )
    )


def train_move(examples: DataFrame, path: str) -> None:
    """Regress the absolute next return on recent mean absolute returns, and save the model.

    With epsilon near 1 the Huber loss approximates absolute error, so the fit targets the median and resists outliers.
    Synthetic rows act as a prior that the next move equals the recent ones.
    """
    train_df = examples.select(
        *MOVE_FEATURES, (F.abs("next_return") / BASIS_POINT).alias("label")
    )
    prior_rows = [(size, size, size, size) for size in (1.0, 2.0, 4.0, 8.0)]
    estimator = LinearRegression(
        loss="huber", epsilon=1.05, fitIntercept=False, maxIter=25
    )
    _fit_pipeline(estimator, MOVE_FEATURES, train_df, prior_rows).save(path)


def score_move(examples: DataFrame, path: str) -> DataFrame:
    """Return the saved model's `forecast_move` and the `actual_move` for each example."""
    return (
        PipelineModel.load(path)
        .transform(examples)
        .select(
            "symbol",
            "minute_start",
            F.abs("next_return").alias("actual_move"),
            greatest(col("prediction") * BASIS_POINT, lit(0.0)).alias("forecast_move"),
        )
    )


def _filter_nonzero_moves(examples: DataFrame) -> DataFrame:
    return examples.where(col("next_return") != 0)


def _fit_pipeline(
    estimator: Estimator,
    features: list[str],
    train_df: DataFrame,
    prior_rows: list[tuple[float, ...]],
) -> PipelineModel:
    structs = (
        struct(*(lit(value).alias(name) for name, value in zip(train_df.columns, row)))
        for row in prior_rows
    )
    prior_df = train_df.sparkSession.range(1, numPartitions=1).select(
        inline(array(*structs))
    )
    stages = [VectorAssembler(inputCols=features, outputCol="features"), estimator]
    return Pipeline(stages=stages).fit(train_df.unionByName(prior_df))
