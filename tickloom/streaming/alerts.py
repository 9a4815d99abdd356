"""Streaming jobs that detect late ticks and price jumps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tickloom import schemas
from tickloom.functions.numbers import exceeds_tolerance
from tickloom.operators.cleaning import deduplicate_ticks, positive_ticks
from tickloom.operators.ordered import filter_with_previous
from tickloom.operators.quality import PRICE_TOLERANCE
from tickloom.operators.windows import Windows, late_ticks
from tickloom.schemas import SERIES_ORDER, TICK_COLUMNS
from tickloom.sources.table import Table
from tickloom.streaming.live_views import LatestTicks
from tickloom.streaming.runtime import (
    CONTINUOUS_TRIGGER,
    Batch,
    Trigger,
    start_foreach_batch_no,
)


class LateTicksJob:
    """Stores the late rows that a windowed job would silently drop from closed windows, so they can be backfilled.

    The maximum event time seen so far is committed atomically with the rows.
    """

    def __init__(self, spark: SparkSession, folder: str, windows: Windows = Windows()):
        self.table = Table(
            spark,
            f"{folder}/late_ticks",
            f"{schemas.ARRIVAL_SCHEMA}, windows_missed int",
        )
        self._folder = folder
        self._windows = windows

    def start(
        self, arrivals_df: DataFrame, trigger: Trigger = CONTINUOUS_TRIGGER
    ) -> StreamingQuery:
        return start_foreach_batch_no(
            arrivals_df, self._catch, f"{self._folder}/checkpoint", trigger
        )

    def result(self) -> DataFrame:
        return self.table.read()

    def _catch(self, batch: Batch) -> None:
        if batch.is_in(self.table):
            return
        previous_max_micros = self.table.note("newest_micros")
        max_micros = batch.rows.select(
            greatest(unix_micros(F.max("event_time")), lit(previous_max_micros))
        ).first()[0]
        late_df = late_ticks(batch.rows, previous_max_micros, self._windows)
        self.table.append(late_df, progress=batch.progress, newest_micros=max_micros)


class PriceJumpJob:
    """Emits an alert when a tick's price differs from its symbol's previous accepted price by more than `tolerance`.

    A tick is accepted if it sorts after the last accepted one, so duplicate and out-of-order ticks emit no alerts.
    The latest ticks are stored in a table rather than keyed state, so that a hot symbol can be spread across tasks.
    """

    def __init__(
        self, spark: SparkSession, folder: str, tolerance: float = PRICE_TOLERANCE
    ):
        self.table = Table(
            spark,
            f"{folder}/alerts",
            f"{schemas.ARRIVAL_SCHEMA}, previous_price double",
        )
        self._accepted = LatestTicks(spark, f"{folder}/last_accepted")
        self._folder = folder
        self._tolerance = tolerance

    def start(
        self, arrivals_df: DataFrame, trigger: Trigger = CONTINUOUS_TRIGGER
    ) -> StreamingQuery:
        return start_foreach_batch_no(
            arrivals_df, self._watch, f"{self._folder}/checkpoint", trigger
        )

    def result(self) -> DataFrame:
        return self.table.read()

    def _watch(self, batch: Batch) -> None:
        """Write alerts before updating the last accepted ticks, so that a crash in between loses no alerts."""
        ticks_df = positive_ticks(batch.rows)
        if not batch.is_in(self.table):
            self.table.append(
                self._jumps(ticks_df, batch.batch_no), progress=batch.progress
            )
        if not batch.is_in(self._accepted.table):
            self._accepted.merge(ticks_df, progress=batch.progress)

    def _jumps(self, ticks_df: DataFrame, batch_no: int) -> DataFrame:
        last_accepted_df = self._accepted.read()
        sort_key = struct(*SERIES_ORDER)
        accepted_df = ticks_df.join(
            last_accepted_df.select("symbol", sort_key.alias("last")), "symbol", "left"
        ).where(col("last").isNull() | (sort_key > col("last")))
        is_price_jump = exceeds_tolerance(
            col("price"), col("previous.price"), self._tolerance
        )
        return filter_with_previous(
            deduplicate_ticks(accepted_df).unionByName(last_accepted_df),
            ["symbol"],
            SERIES_ORDER,
            is_price_jump,
        ).select(
            *TICK_COLUMNS,
            lit(batch_no).alias("batch_no"),
            col("previous.price").alias("previous_price"),
        )
