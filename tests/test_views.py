"""Tests for the dashboard views, using a tick history small enough to verify by hand."""

import pytest

from tests.rows import at, make_df, collect_rows, make_ticks_df
from tickloom import schemas
from tickloom.functions.clock import MINUTE, SECOND
from tickloom.operators import history, views
from tickloom.operators.cleaning import deduplicate_ticks
from tickloom.operators.windows import Windows, late_ticks, window_price_stats


@pytest.fixture(scope="module")
def delivered(spark):
    rows = [
        ("SOL", 5.0, at(30), 1, 0),
        ("BTC", 100.0, at(59.999999), 0, 0),
        ("BTC", 101.0, at(60), 0, 1),
        ("BTC", 101.0, at(60), 0, 1),
        ("BTC", 101.0, at(60), 0, 2),
        ("BTC", 102.0, at(179.999999), 0, 3),
        ("ETH", 10.123456, at(180), 1, 1),
        ("ETH", 12.0, at(240), 1, 3),
        ("ETH", 11.0, at(240), 1, 2),
    ]
    return make_df(spark, schemas.TICK_SCHEMA, rows)


@pytest.fixture(scope="module")
def ticks(delivered):
    return deduplicate_ticks(delivered)


def test_kpis_count_duplicates_once_and_include_window_boundary(ticks):
    assert collect_rows(views.feed_kpis(ticks)) == [
        (8, 3, at(240), "2024-01-01 00:04:00 UTC", 3)
    ]


def test_latest_ticks_break_ties_by_offset(ticks):
    assert dict(collect_rows(views.get_latest_ticks(ticks), "symbol", "price")) == {
        "BTC": 102.0,
        "ETH": 12.0,
        "SOL": 5.0,
    }


def test_summary_is_rounded_sorted_and_excludes_inactive_symbols(ticks):
    assert collect_rows(views.trailing_summary(ticks)) == [
        ("BTC", 101.33333, 102.0, 101.0, 3),
        ("ETH", 11.04115, 12.0, 10.12346, 3),
    ]


def test_summary_window_ends_at_latest_selected_tick(ticks):
    assert collect_rows(
        views.trailing_summary(views.select_symbols(ticks, ["SOL"]))
    ) == [("SOL", 5.0, 5.0, 5.0, 1)]


def test_empty_symbol_filter_keeps_all_rows(ticks):
    assert views.select_symbols(ticks, []).count() == 8


def test_history_limit_is_applied_before_symbol_filter(delivered):
    filtered_df = views.select_symbols(history.bounded_history(delivered, 3), ["BTC"])
    assert collect_rows(views.feed_kpis(filtered_df)) == [
        (0, 0, None, "No data yet", 0)
    ]


def test_tape_sorts_descending_and_trend_ascending(delivered, ticks):
    expected_positions = [
        (1, 3),
        (1, 2),
        (1, 1),
        (0, 3),
        (0, 2),
        (0, 1),
        (0, 0),
        (1, 0),
    ]
    assert (
        collect_rows(views.event_tape(delivered), "log_partition", "log_offset")
        == expected_positions
    )
    assert [row.price for row in views.price_trend(ticks).collect()] == [
        5,
        100,
        101,
        101,
        102,
        10.123456,
        11,
        12,
    ]


def test_symbols_are_sorted_by_code_point(spark):
    symbols = ["", " A", "B", "a", "Ｏ", "\U0001f680"]
    ticks_df = make_ticks_df(spark, [(symbol, 1.0, 0) for symbol in reversed(symbols)])
    assert collect_rows(views.number_symbols(ticks_df)) == list(
        zip(symbols, range(1, 7))
    )


def test_duplicates_do_not_count_toward_history_limit(spark):
    rows = [("A", 1.0, at(second), 0, second) for second in range(10)] + [
        ("A", 1.0, at(9), 0, 9)
    ] * 500
    ticks_df = make_df(spark, schemas.TICK_SCHEMA, rows)
    for history_df in (
        history.bounded_history(ticks_df, 4),
        history.history_per_symbol(ticks_df, 4),
    ):
        assert sorted(collect_rows(history_df, "age_rank", "log_offset")) == [
            (1, 9),
            (2, 8),
            (3, 7),
            (4, 6),
        ]


def test_distributed_ranking_matches_single_task_ranking(delivered, monkeypatch):
    single_task_rows = sorted(collect_rows(history.bounded_history(delivered, 5)))
    monkeypatch.setattr(history, "ONE_TASK_LIMIT", 2)
    assert (
        sorted(collect_rows(history.bounded_history(delivered, 5))) == single_task_rows
    )


def test_tumbling_windows_do_not_overlap(spark):
    ticks_df = make_ticks_df(spark, [("A", 1.0, 0), ("A", 3.0, 119), ("A", 5.0, 120)])
    stats_df = window_price_stats(ticks_df, Windows(2 * MINUTE, 2 * MINUTE))
    assert sorted(collect_rows(stats_df)) == [
        (at(0), at(120), "A", 2.0, 3.0, 1.0),
        (at(120), at(240), "A", 5.0, 5.0, 5.0),
    ]


def test_rejects_slide_longer_than_window():
    with pytest.raises(ValueError):
        Windows(MINUTE, 2 * MINUTE)


def test_counts_missed_windows_for_arbitrary_length_and_slide(spark):
    windows = Windows(50 * SECOND, 20 * SECOND, 10 * SECOND)
    max_event_seconds = 100
    ticks_df = make_ticks_df(spark, [("A", 1.0, second) for second in range(0, 110, 5)])
    missed_counts = {
        at(second): sum(
            start <= second < start + 50 <= max_event_seconds - 10
            for start in range(-100, 200, 20)
        )
        for second in range(0, 110, 5)
    }
    late_df = late_ticks(
        ticks_df, int(at(max_event_seconds).timestamp()) * 1_000_000, windows
    )
    assert dict(collect_rows(late_df, "event_time", "windows_missed")) == {
        time: n for time, n in missed_counts.items() if n
    }


def test_skewed_symbol_is_ranked_across_multiple_tasks(spark):
    ticks_df = make_ticks_df(
        spark, [("A", 1.0, second) for second in range(6000)] + [("B", 1.0, 0)]
    )
    history_df = history.history_per_symbol(ticks_df, 5000).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    rows = collect_rows(history_df, "symbol", "age_rank", "log_offset", "task")
    assert sorted(row[:3] for row in rows) == [
        *(("A", rank, 6000 - rank) for rank in range(1, 5001)),
        ("B", 1, 6000),
    ]
    assert len({task for symbol, *_, task in rows if symbol == "A"}) > 1
    small_sample, large_sample = (
        sorted(
            collect_rows(
                history.sample_per_symbol(ticks_df, size).where("draw_no <= 9")
            )
        )
        for size in (9, 5000)
    )
    assert small_sample == large_sample
