"""Streaming jobs that each maintain a single dashboard view from a stream of ticks."""

from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tickloom import schemas
from tickloom.functions.clock import shift, to_utc_date
from tickloom.operators.archive import TickArchive
from tickloom.operators.cleaning import valid_ticks
from tickloom.operators.history import HISTORY_LIMIT
from tickloom.operators.views import RATE_SPAN, get_latest_ticks, trailing_summary
from tickloom.schemas import TICK_COLUMNS
from tickloom.sources.table import Table
from tickloom.streaming.history import RollingHistory
from tickloom.streaming.runtime import (
    CONTINUOUS_TRIGGER,
    Batch,
    Trigger,
    start_foreach_batch,
    start_foreach_batch_no,
)

SUMMARY_SCHEMA = "symbol string, avg_price double, max_price double, min_price double, points bigint, batch_no int"
KPI_SCHEMA = "batch_no int, total_events bigint, tracked_symbols bigint, last_event timestamp, events_per_min bigint"


class LatestTicks:
    """A table of the latest tick per symbol. A late or duplicate tick never overwrites a newer one."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, schemas.TICK_SCHEMA)

    def read(self) -> DataFrame:
        return self.table.read()

    def merge(self, ticks: DataFrame, **metadata: Any) -> None:
        """Upsert valid `ticks` by symbol."""
        self.table.replace(
            get_latest_ticks(self.read().unionByName(ticks.select(*TICK_COLUMNS))),
            **metadata,
        )


class SnapshotJob:
    """Maintains the latest tick per symbol. To bootstrap from stored history, merge it into `snapshot` first."""

    def __init__(self, spark: SparkSession, folder: str):
        self.snapshot = LatestTicks(spark, f"{folder}/snapshot")
        self._folder = folder

    def start(
        self, ticks: DataFrame, trigger: Trigger = CONTINUOUS_TRIGGER
    ) -> StreamingQuery:
        return start_foreach_batch(
            valid_ticks(ticks), self._upsert, f"{self._folder}/checkpoint", trigger
        )

    def result(self) -> DataFrame:
        return self.snapshot.read()

    def _upsert(self, batch: Batch) -> None:
        self.snapshot.merge(batch.rows)


class SummaryJob:
    """Stores the trailing summary of the rolling history for each `batch_no`."""

    def __init__(self, spark: SparkSession, folder: str, limit: int = HISTORY_LIMIT):
        self.history = RollingHistory(spark, f"{folder}/history", limit)
        self.table = Table(spark, f"{folder}/summaries", SUMMARY_SCHEMA, "batch_no")
        self._folder = folder

    def start(
        self, batched_ticks: DataFrame, trigger: Trigger = CONTINUOUS_TRIGGER
    ) -> StreamingQuery:
        return start_foreach_batch_no(
            batched_ticks, self._summarise, f"{self._folder}/checkpoint", trigger
        )

    def result(self) -> DataFrame:
        return self.table.read().select(
            "batch_no", "symbol", "avg_price", "max_price", "min_price", "points"
        )

    def _summarise(self, batch: Batch) -> None:
        if batch.is_in(self.table):
            return
        self.history.merge(valid_ticks(batch.rows))
        summary = trailing_summary(self.history.read()).withColumn(
            "batch_no", lit(batch.batch_no)
        )
        self.table.replace(summary, [str(batch.batch_no)], progress=batch.progress)


class KpiJob:
    """Appends one row of KPIs per `batch_no`, covering all distinct ticks so far.

    Ticks are deduplicated against an archive, and only new ones are added to the running totals per symbol.
    """

    def __init__(self, spark: SparkSession, folder: str, span: timedelta = RATE_SPAN):
        self.table = Table(spark, f"{folder}/kpis", KPI_SCHEMA)
        self._seen = TickArchive(spark, f"{folder}/ticks")
        self._totals = Table(
            spark,
            f"{folder}/totals",
            "symbol string, ticks bigint, last_event timestamp",
        )
        self._folder = folder
        self._span = span

    def start(
        self, batched_ticks: DataFrame, trigger: Trigger = CONTINUOUS_TRIGGER
    ) -> StreamingQuery:
        return start_foreach_batch_no(
            batched_ticks, self._log, f"{self._folder}/checkpoint", trigger
        )

    def result(self) -> DataFrame:
        return self.table.read()

    def _log(self, batch: Batch) -> None:
        if batch.is_in(self.table):
            return
        self._seen.merge(valid_ticks(batch.rows))
        self._count_new_ticks()
        cutoff = shift(F.max("last_event"), -self._span)
        tick_count, symbol_count, cutoff_micros, cutoff_date = (
            self._totals.read()
            .select(
                F.sum("ticks"), count("*"), unix_micros(cutoff), to_utc_date(cutoff)
            )
            .first()
        )
        recent_ticks = self._seen.read_from(cutoff_date).where(
            col("event_time") >= timestamp_micros(lit(cutoff_micros))
        )
        kpis = recent_ticks.select(
            lit(batch.batch_no).alias("batch_no"),
            lit(tick_count or 0).cast("long").alias("total_events"),
            lit(symbol_count).cast("long").alias("tracked_symbols"),
            F.max("event_time").alias("last_event"),
            count("*").alias("events_per_min"),
        )
        self.table.append(kpis, progress=batch.progress)

    def _count_new_ticks(self) -> None:
        new_ticks = self._seen.read_after(self._totals.note("load", 0))
        combined = self._totals.read().unionByName(
            new_ticks.select(
                "symbol", lit(1).alias("ticks"), col("event_time").alias("last_event")
            )
        )
        totals = combined.groupBy("symbol").agg(
            F.sum("ticks").alias("ticks"), F.max("last_event").alias("last_event")
        )
        self._totals.replace(totals, load=self._seen.last_load)
