"""Tick validation and deduplication. The filters work on both batch and streaming DataFrames."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnan

from tickloom.functions.numbers import is_finite
from tickloom.schemas import TICK_COLUMNS


def valid_ticks(rows: DataFrame) -> DataFrame:
    """Keep rows with a symbol, an event time and a non-NaN price.

    Empty symbols and zero, negative or infinite prices are not filtered out.
    """
    return _drop_incomplete(rows).where(~isnan("price"))


def finite_ticks(rows: DataFrame) -> DataFrame:
    """Keep valid ticks with a finite price, which is safe to average."""
    return _drop_incomplete(rows).where(is_finite(col("price")))


def positive_ticks(rows: DataFrame) -> DataFrame:
    """Keep valid ticks with a finite, positive price, which is safe for division and logarithms."""
    return _drop_incomplete(rows).where((col("price") > 0) & (col("price") < math.inf))


def deduplicate_ticks(ticks: DataFrame) -> DataFrame:
    """Remove redelivered ticks. The same message at a different log position counts as a separate tick.

    Catalyst optimizes this step away below min and max aggregates, which duplicates cannot affect.
    """
    return ticks.select(*TICK_COLUMNS).distinct()


def thin_out_copies(rows: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch, without a shuffle.

    Streaming `dropDuplicates` does no map-side aggregation, so a burst of duplicates would all go to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            deduplicated = (
                pa.table(batch)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from deduplicated.cast(batch.schema).to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema)


def _drop_incomplete(rows: DataFrame) -> DataFrame:
    return rows.where(
        col("symbol").isNotNull()
        & col("price").isNotNull()
        & col("event_time").isNotNull()
    )
