"""Dashboard views computed for all viewers at once, each with their own history limit and symbol selection.

The history limit is applied before the symbol filter, so a high-volume symbol can evict a selected one.
Every viewer's history is a prefix of one ranked history. Aggregates are computed once per symbol and setting and
then joined back, so the cost per viewer scales with the number of visible symbols, not the number of ticks.

These operators expect valid ticks and deduplicate them internally.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    row_number,
    size,
    struct,
    transform,
    when,
)

from tickloom.functions.clock import shift
from tickloom.operators.history import bounded_history
from tickloom.operators.views import (
    RATE_SPAN,
    SUMMARY_DIGITS,
    SUMMARY_SPAN,
    TAPE_LENGTH,
    summary_aggregates,
    tape_columns,
)
from tickloom.schemas import SERIES_ORDER, TICK_COLUMNS
from tickloom.workspace import truncate_lineage, broadcast_if_small

_SETTING_KEY = ["symbol", "history_limit", "last_event"]
_WILDCARD = "*"


def viewer_kpis(
    ticks: DataFrame, viewers: DataFrame, span: timedelta = RATE_SPAN
) -> DataFrame:
    """Compute KPIs per viewer. Counts are zero for viewers with no visible ticks."""
    history = _ranked_history(ticks, viewers)
    viewers = _with_view_key(viewers)
    visible_symbols = _visible_symbols(history, viewers)
    counts = (
        _ticks_per_setting(history, visible_symbols)
        .groupBy(*_SETTING_KEY)
        .agg(count("*").alias("ticks"), count_if(_is_recent(span)).alias("recent"))
    )
    view_kpis = (
        visible_symbols.join(counts, _SETTING_KEY)
        .groupBy("view")
        .agg(
            F.sum("ticks").alias("total_events"),
            count("*").alias("tracked_symbols"),
            F.max("last_event").alias("last_event"),
            F.sum("recent").alias("events_per_min"),
        )
    )
    kpis = (
        viewers.select("viewer_id", "view").join(view_kpis, "view", "left").drop("view")
    )
    return kpis.fillna(0, ["total_events", "tracked_symbols", "events_per_min"])


def viewer_summaries(
    ticks: DataFrame,
    viewers: DataFrame,
    span: timedelta = SUMMARY_SPAN,
    digits: int = SUMMARY_DIGITS,
) -> DataFrame:
    """Compute each viewer's trailing summary, ending at the latest tick among their selected symbols."""
    history = _ranked_history(ticks, viewers)
    viewers = _with_view_key(viewers)
    visible_symbols = _visible_symbols(history, viewers)
    recent_ticks = _ticks_per_setting(history, visible_symbols).where(_is_recent(span))
    summaries = recent_ticks.groupBy(*_SETTING_KEY).agg(
        *summary_aggregates(col("price"), digits)
    )
    view_summaries = visible_symbols.join(summaries, _SETTING_KEY).select(
        "view", "symbol", "avg_price", "max_price", "min_price", "points"
    )
    return viewers.select("viewer_id", "view").join(view_summaries, "view").drop("view")


def viewer_snapshots(ticks: DataFrame, viewers: DataFrame) -> DataFrame:
    """Return the latest tick per viewer and visible symbol."""
    latest_ticks = (
        _ranked_history(ticks, viewers)
        .groupBy("symbol")
        .agg(F.min(struct("age_rank", *SERIES_ORDER)).alias("last"))
        .select("symbol", "last.*")
    )
    return _join_on_selection(
        viewers, "viewer_id", _explode_selection_keys(latest_ticks)
    ).select("viewer_id", *TICK_COLUMNS)


def viewer_tapes(
    ticks: DataFrame, viewers: DataFrame, length: int = TAPE_LENGTH
) -> DataFrame:
    """Return the `length` most recent ticks in each viewer's selection."""
    keyed_ticks = _explode_selection_keys(_ranked_history(ticks, viewers))
    selection_window = Window.partitionBy("choice").orderBy("age_rank")
    candidates = keyed_ticks.withColumn(
        "place", row_number().over(selection_window)
    ).where(col("place") <= length)
    viewers = _with_view_key(viewers)
    view_window = Window.partitionBy("view").orderBy("age_rank")
    return (
        _join_on_selection(viewers.dropDuplicates(["view"]), "view", candidates)
        .withColumn("line", row_number().over(view_window))
        .where(col("line") <= length)
        .join(viewers.select("viewer_id", "view"), "view")
        .select("viewer_id", *tape_columns("line"))
    )


def _ranked_history(ticks: DataFrame, viewers: DataFrame) -> DataFrame:
    max_history_limit = viewers.select(F.max("history_limit")).first()[0] or 0
    return truncate_lineage(bounded_history(ticks, max_history_limit))


def _has_selection() -> Column:
    return size("symbols") > 0


def _with_view_key(viewers: DataFrame) -> DataFrame:
    """Add the `view` key. Viewers with no selection see all symbols, so they share one key per history limit."""
    return viewers.withColumn(
        "view", struct("history_limit", when(_has_selection(), col("viewer_id")))
    )


def _selection_key(symbol: Column) -> Column:
    """Build the join key for a selected symbol, prefixed so that it cannot collide with the wildcard."""
    return concat(lit("="), symbol)


def _explode_selection_keys(df: DataFrame) -> DataFrame:
    """Emit each row twice: once with its symbol's join key and once with the wildcard."""
    return df.withColumn(
        "choice", explode(array(_selection_key(col("symbol")), lit(_WILDCARD)))
    )


def _join_on_selection(
    viewers: DataFrame, key_col: str, candidates: DataFrame
) -> DataFrame:
    """Join each `key_col` to the candidates within its selection and history limit. Many may share a join key."""
    symbol_keys = transform(array_distinct(array_compact("symbols")), _selection_key)
    selection_keys = when(_has_selection(), symbol_keys).otherwise(
        array(lit(_WILDCARD))
    )
    selections = viewers.select(
        key_col, "history_limit", explode(selection_keys).alias("choice")
    )
    return selections.join(broadcast_if_small(candidates), "choice").where(
        _is_in_history()
    )


def _visible_symbols(history: DataFrame, viewers: DataFrame) -> DataFrame:
    """Return one row per view and visible symbol, with the view's `last_event`."""
    latest_per_symbol = history.groupBy("symbol").agg(
        F.min("age_rank").alias("age_rank"), F.max("event_time").alias("event_time")
    )
    visible_symbols = _join_on_selection(
        viewers.dropDuplicates(["view"]),
        "view",
        _explode_selection_keys(latest_per_symbol),
    )
    last_event = F.max("event_time").over(Window.partitionBy("view"))
    return visible_symbols.select(
        "view", "symbol", "history_limit", last_event.alias("last_event")
    )


def _ticks_per_setting(history: DataFrame, visible_symbols: DataFrame) -> DataFrame:
    return (
        visible_symbols.select(*_SETTING_KEY)
        .distinct()
        .join(history, "symbol")
        .where(_is_in_history())
    )


def _is_in_history() -> Column:
    return col("age_rank") <= col("history_limit")


def _is_recent(span: timedelta) -> Column:
    return col("event_time") >= shift("last_event", -span)
