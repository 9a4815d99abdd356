"""Dashboard jobs that maintain a rolling history and its materialized views, with settings adjustable at runtime."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators import views
from tickloom.operators.cleaning import valid_ticks
from tickloom.operators.ingest import extract_ticks
from tickloom.sources.table import Table
from tickloom.sources.topic import Intake, Topic
from tickloom.streaming.consumer import Consumer
from tickloom.streaming.controls import DashboardSettingsStore, DashboardSettings
from tickloom.streaming.history import RollingHistory
from tickloom.streaming.runtime import (
    CONTINUOUS_TRIGGER,
    Batch,
    Trigger,
    start_foreach_batch_no,
)

VIEWS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "symbols": views.available_symbols,
    "snapshot": lambda ticks: views.get_latest_ticks(ticks).orderBy("symbol"),
    "trend": views.price_trend,
    "summary": views.trailing_summary,
    "tape": views.event_tape,
    "kpis": views.feed_kpis,
}
OVERVIEW_SCHEMA = "symbol string, tick_count bigint, first_event timestamp, last_price double, points bigint, batch_no int"


class Dashboard:
    """Materializes all `VIEWS` from the same history snapshot to tables in `folder` after every batch.

    The history size limit is applied before the symbol filter. Only the symbol list ignores the filter.
    Each batch reads the settings stored in `controls`. Passing `limit` or `symbols` updates those settings.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        limit: int | None,
        symbols: Iterable[str] | None,
    ):
        self.controls = DashboardSettingsStore(spark, folder)
        self.history = RollingHistory(
            spark,
            f"{folder}/history",
            self.controls.change(limit, symbols).history_size,
        )
        self.tables = {name: Table(spark, f"{folder}/{name}") for name in VIEWS}
        self._spark = spark
        self._folder = folder
        self._writing = Lock()

    def change(
        self, symbols: Iterable[str] | None = None, limit: int | None = None
    ) -> None:
        """Update the settings. A new symbol filter applies immediately; a new limit applies when the next ticks arrive."""
        with self._writing:
            self._refresh(self.controls.change(limit, symbols))

    def view(self, name: str) -> DataFrame:
        """Return the last written version of a view. Before the first batch, compute it from the empty history."""
        table = self.tables[name]
        return (
            table.read()
            if table.version().number
            else _compute_view(name, self.history.read(), self.controls.read())
        )

    def _take(self, batch: Batch, ticks: DataFrame) -> DashboardSettings:
        with self._writing:
            settings = self.controls.for_batch(batch)
            self.history.resize(settings.history_size)
            self.history.merge(ticks)
            self._refresh(settings)
        return settings

    def _refresh(self, settings: DashboardSettings) -> None:
        """Rewrite, in parallel, the views that are stale relative to the current history or `settings`."""
        source_versions = {
            "history": self.history.table.version().number,
            "controls": settings.version,
        }
        history = self.history.read()

        @inheritable_thread_target(self._spark)
        def write_view(name: str) -> None:
            self.tables[name].replace(
                _compute_view(name, history, settings), shows=source_versions
            )

        with ThreadPoolExecutor(len(VIEWS)) as pool:
            list(
                pool.map(
                    write_view,
                    [
                        name
                        for name, table in self.tables.items()
                        if table.note("shows") != source_versions
                    ],
                )
            )


class DashboardJob(Dashboard):
    """Maintains a dashboard from a topic."""

    def __init__(
        self,
        spark: SparkSession,
        topic: Topic,
        folder: str,
        limit: int | None = None,
        symbols: Iterable[str] | None = None,
        intake: Intake = Intake(),
    ):
        super().__init__(spark, folder, limit, symbols)
        self.consumer = Consumer(spark, topic, intake, folder)

    def start(self, trigger: Trigger = CONTINUOUS_TRIGGER) -> StreamingQuery:
        """Start consuming the topic. Views written for another topic or symbol filter are refreshed immediately."""
        checkpoint = f"{self._folder}/{self.history.claim(self.consumer.topic)}"
        if any(table.version().number for table in self.tables.values()):
            self.change()
        return self.consumer.start(
            lambda batch: self._take(batch, extract_ticks(batch.rows)),
            checkpoint,
            trigger,
        )


class MicroBatchDashboardJob(Dashboard):
    """Maintains a dashboard from a stream of ticks tagged with `batch_no`, and stores a symbol overview per `batch_no`."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        limit: int | None = None,
        symbols: Iterable[str] | None = None,
    ):
        super().__init__(spark, folder, limit, symbols)
        self.overviews = Table(
            spark, f"{folder}/overviews", OVERVIEW_SCHEMA, "batch_no"
        )

    def start(
        self, batched_ticks: DataFrame, trigger: Trigger = CONTINUOUS_TRIGGER
    ) -> StreamingQuery:
        return start_foreach_batch_no(
            batched_ticks, self._show, f"{self._folder}/checkpoint", trigger
        )

    def result(self) -> DataFrame:
        return self.overviews.read().select(
            "batch_no", "symbol", "tick_count", "first_event", "last_price", "points"
        )

    def _show(self, batch: Batch) -> None:
        if batch.is_in(self.overviews):
            return
        settings = self._take(batch, valid_ticks(batch.rows))
        overview = views.symbol_overview(
            views.select_symbols(self.history.read(), settings.symbols)
        )
        batch_overview = overview.withColumn("batch_no", lit(batch.batch_no))
        self.overviews.replace(
            batch_overview, [str(batch.batch_no)], progress=batch.progress
        )


def _compute_view(
    name: str, history: DataFrame, settings: DashboardSettings
) -> DataFrame:
    return VIEWS[name](
        history
        if name == "symbols"
        else views.select_symbols(history, settings.symbols)
    )
