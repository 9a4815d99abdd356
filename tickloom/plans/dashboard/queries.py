"""Dashboard queries: full-history views, per-viewer views and views refreshed from a stream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.operators import series, viewers, views
from tickloom.operators.archive import TickArchive
from tickloom.operators.cleaning import valid_ticks
from tickloom.operators.history import (
    HISTORY_LIMIT,
    get_newest_ticks,
    prefilter_newest_ticks,
)
from tickloom.operators.ingest import extract_ticks
from tickloom.plans.dataset import Dataset
from tickloom.plans.replays import as_backlog, await_landed_files, run_per_batch_no
from tickloom.sources.files import save
from tickloom.sources.replay import Replay
from tickloom.sources.topic import DEFAULT_TOPIC
from tickloom.streaming.changes import ChangeFeedJob
from tickloom.streaming.dashboard import DashboardJob, MicroBatchDashboardJob
from tickloom.streaming.live_views import KpiJob, SnapshotJob, SummaryJob
from tickloom.streaming.runtime import AVAILABLE_NOW_TRIGGER
from tickloom.workspace import truncate_lineage, new_temp_path

# Default symbol selections.
WATCHLIST = ("ORVKDOLQ", "JOXADOLQ", "talzdolq", "GONEDOLQ", "ORVKDOLQ")
BOARD_SYMBOLS = ("MIRQDOLQ", "TALZORVK", "JOXADOLQ", "ZUMQVAXQ")
FOCUS_SYMBOLS = ("TALZDOLQ", "MIRQDOLQ", "GONEDOLQ")
# The dashboard's minimum and maximum history limits.
SHORT_HISTORY, LONG_HISTORY = 200, 5000


def available_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the selectable symbols, numbered in sort order."""
    return views.number_symbols(Dataset(spark, data_dir).clean_ticks)


def filter_symbols(
    spark: SparkSession, data_dir: str, symbols: Sequence[str] = WATCHLIST
) -> DataFrame:
    """Return the full history of the given symbols, or of all symbols if `symbols` is empty."""
    return views.select_symbols(Dataset(spark, data_dir).clean_ticks, symbols)


def feed_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs over the full history."""
    return views.feed_kpis(Dataset(spark, data_dir).clean_ticks)


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest tick per symbol, sorted by symbol."""
    return views.get_latest_ticks(Dataset(spark, data_dir).clean_ticks).orderBy(
        "symbol"
    )


def price_trend(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every symbol's price series in time order, one point per tick, and return it."""
    points = series.number_series_points(Dataset(spark, data_dir).clean_ticks)
    return save(
        points.sortWithinPartitions("symbol", "point_no"),
        output or new_temp_path(spark, "trend"),
    )


def trailing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics per symbol over the last three minutes of the feed."""
    return views.trailing_summary(Dataset(spark, data_dir).clean_ticks)


def archive_trailing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the history and arrivals by day, then compute the three-minute summary from the latest partitions."""
    dataset = Dataset(spark, data_dir)
    archive = TickArchive(spark, new_temp_path(spark, "archive"))
    archive.store(dataset.ticks.unionByName(dataset.arrivals.drop("batch_no")))
    return archive.trailing_summary()


def event_tape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 40 most recent ticks, newest first."""
    return views.event_tape(
        prefilter_newest_ticks(
            valid_ticks(Dataset(spark, data_dir).ticks), views.TAPE_LENGTH
        )
    )


def summary_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three-minute summary as of the end of each minute in the history."""
    return series.summary_replay(Dataset(spark, data_dir).finite_ticks)


def history_size_needed(
    spark: SparkSession, data_dir: str, limit: int = HISTORY_LIMIT
) -> DataFrame:
    """Compute the history size required in each hour for the summary to cover its full three minutes."""
    return series.compute_required_history_size(summary_replay(spark, data_dir), limit)


def dashboard_price_board(
    spark: SparkSession, data_dir: str, symbols: Sequence[str] = BOARD_SYMBOLS
) -> DataFrame:
    """Return the latest price and three-minute summary of the given symbols from the raw topic's bounded history."""
    records = Dataset(spark, data_dir).records.where(col("topic") == DEFAULT_TOPIC)
    history = truncate_lineage(get_newest_ticks(extract_ticks(records)))
    return views.price_board(views.select_symbols(history, symbols))


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limit: int = HISTORY_LIMIT,
    symbols: Sequence[str] = (),
) -> DataFrame:
    """Run the dashboard job over the topic, refreshing all views after each batch, and return the final KPIs."""
    with as_backlog(Dataset(spark, data_dir).records, DEFAULT_TOPIC) as (
        topic,
        consumer_config,
    ):
        job = DashboardJob(
            spark,
            topic,
            output or new_temp_path(spark, "dashboard"),
            limit,
            symbols,
            consumer_config,
        )
        job.start(AVAILABLE_NOW_TRIGGER).awaitTermination()
    return job.view("kpis")


def viewer_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs for each viewer."""
    dataset = Dataset(spark, data_dir)
    return viewers.viewer_kpis(valid_ticks(dataset.ticks), dataset.viewers)


def viewer_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three-minute summary for each viewer."""
    dataset = Dataset(spark, data_dir)
    return viewers.viewer_summaries(valid_ticks(dataset.ticks), dataset.viewers)


def viewer_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest prices for each viewer."""
    dataset = Dataset(spark, data_dir)
    return viewers.viewer_snapshots(valid_ticks(dataset.ticks), dataset.viewers)


def viewer_tapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event tape for each viewer."""
    dataset = Dataset(spark, data_dir)
    return viewers.viewer_tapes(valid_ticks(dataset.ticks), dataset.viewers)


def stream_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the latest-tick snapshot from the stored history, upsert the streamed arrivals, and return it."""
    dataset = Dataset(spark, data_dir)
    job = SnapshotJob(spark, new_temp_path(spark, "snapshot"))
    job.snapshot.merge(valid_ticks(dataset.ticks))
    run_per_batch_no(dataset.arrivals, job.start)
    return job.result()


def stream_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot's change feed, with old and new ticks per batch, starting from the stored history."""
    dataset = Dataset(spark, data_dir)
    job = ChangeFeedJob(spark, new_temp_path(spark, "changes"), dataset.ticks)
    run_per_batch_no(dataset.arrivals, job.start)
    return job.result()


def stream_dashboard_controls(
    spark: SparkSession, data_dir: str, symbols: Sequence[str] = FOCUS_SYMBOLS
) -> DataFrame:
    """Return a running dashboard's output after each batch as its history limit and symbol selection change.

    The history limit is lowered for batch 2 and raised afterwards. `symbols` are selected for batches 2 and 3.
    """
    job = MicroBatchDashboardJob(spark, new_temp_path(spark, "dashboard"))
    with Replay(Dataset(spark, data_dir).arrivals, col("batch_no")) as replay:
        query = job.start(replay.stream())
        try:
            for batch_no in replay.deliveries:
                history_limit = (
                    HISTORY_LIMIT
                    if batch_no < 2
                    else SHORT_HISTORY if batch_no == 2 else LONG_HISTORY
                )
                job.controls.change(
                    history_limit, symbols if batch_no in (2, 3) else ()
                )
                replay.land(batch_no)
                await_landed_files(query)
        finally:
            query.stop()
    return job.result()


def stream_feed_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative KPIs over the arrivals after each batch."""
    job = KpiJob(spark, new_temp_path(spark, "kpis"))
    run_per_batch_no(Dataset(spark, data_dir).arrivals, job.start)
    return job.result()


def stream_trailing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three-minute summary over the arrivals' rolling history after each batch."""
    job = SummaryJob(spark, new_temp_path(spark, "summaries"))
    run_per_batch_no(Dataset(spark, data_dir).arrivals, job.start)
    return job.result()
