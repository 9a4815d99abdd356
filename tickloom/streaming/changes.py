"""A change feed of the latest prices, for consumers that keep their own copy of the snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tickloom import schemas
from tickloom.operators.cleaning import valid_ticks
from tickloom.operators.views import get_latest_ticks
from tickloom.schemas import SERIES_ORDER, TICK_COLUMNS
from tickloom.sources.files import empty_dataframe
from tickloom.sources.table import Table
from tickloom.streaming.live_views import LatestTicks
from tickloom.streaming.runtime import (
    CONTINUOUS_TRIGGER,
    Batch,
    Trigger,
    start_foreach_batch_no,
)

CHANGE_SCHEMA = f"batch_no int, {schemas.TICK_SCHEMA}, previous_price double, previous_time timestamp"


class ChangeFeedJob:
    """Appends the new and previous tick for each symbol whose latest tick changed in a batch.

    The snapshot is bootstrapped from `history` on the first start only. The feed also serves as the job's state:
    the snapshot is a base table merged with subsequent changes. As a result, a batch writes only its changes,
    output and state stay consistent after a crash, and a hot symbol is partially aggregated within each task.
    Changes are compacted into the base table every `fold_every` batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: DataFrame | None = None,
        fold_every: int = 25,
    ):
        self.table = Table(spark, f"{folder}/changes", CHANGE_SCHEMA)
        self._base = LatestTicks(spark, f"{folder}/base")
        self._history = (
            empty_dataframe(spark, schemas.TICK_SCHEMA) if history is None else history
        )
        self._folder = folder
        self._fold_every = fold_every

    def start(
        self, arrivals_df: DataFrame, trigger: Trigger = CONTINUOUS_TRIGGER
    ) -> StreamingQuery:
        if not self._base.table.version().number:
            self._base.merge(valid_ticks(self._history), folded=0)
        return start_foreach_batch_no(
            arrivals_df, self._publish, f"{self._folder}/checkpoint", trigger
        )

    def result(self) -> DataFrame:
        return self.table.read()

    def snapshot(self) -> DataFrame:
        """Return the latest tick for each symbol."""
        return get_latest_ticks(self._base.read().unionByName(self._unfolded()))

    def _unfolded(self) -> DataFrame:
        return self.table.read(after_load=self._base.table.note("folded", 0)).select(
            *TICK_COLUMNS
        )

    def _publish(self, batch: Batch) -> None:
        if batch.is_in(self.table):
            return
        sort_key = struct(*SERIES_ORDER)
        load_number = self.table.note("load", 0) + 1
        changes_df = (
            get_latest_ticks(valid_ticks(batch.rows))
            .join(
                self.snapshot().select("symbol", sort_key.alias("previous")),
                "symbol",
                "left",
            )
            .where(col("previous").isNull() | (sort_key > col("previous")))
            .select(
                lit(batch.batch_no).alias("batch_no"),
                *TICK_COLUMNS,
                col("previous.price").alias("previous_price"),
                col("previous.event_time").alias("previous_time"),
            )
        )
        self.table.append(changes_df, progress=batch.progress, load=load_number)
        if load_number - self._base.table.note("folded") >= self._fold_every:
            self._base.merge(self._unfolded(), folded=load_number)
