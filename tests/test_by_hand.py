"""Check the built-in queries against hand-computed results on small inputs, and verify their output files."""

import pyarrow.parquet as pq
import pytest

from tests import odd_feed
from tests.rows import START, at, message, collect_rows
from tickloom.plans.catalog import discover_queries

PAIRS = [
    ("XD", "X", "DOLQ"),
    ("YD", "Y", "DOLQ"),
    ("XY", "X", "Y"),
    ("ZY", "Z", "Y"),
    ("VW", "V", "W"),
]
MARKET_TICKS = [
    ("XD", 8.0, 0),
    ("YD", 2.0, 10),
    ("XY", 5.0, 20),
    ("ZY", 3.0, 5),
    ("ZY", 4.0, 131),
]
# Newest to oldest: B at 400, A at 390, A at 100, C at 0.
VIEWER_TICKS = [("C", 7.0, 0), ("A", 1.0, 100), ("A", 3.0, 390), ("B", 5.0, 400)]
VIEWERS = [
    (1, 4, None),
    (2, 4, []),
    (3, 1, ["A"]),
    (4, 3, ["A", "C", None]),
    (5, 4, ["C"]),
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on `(symbol, price, seconds)` ticks and any other input tables."""

    def run_query(name, ticks=(), *args, **tables):
        tick_rows = [
            (symbol, price, at(second), 0, offset)
            for offset, (symbol, price, second) in enumerate(ticks)
        ]
        return discover_queries()[name](
            spark, odd_feed.write(tmp_path, {"ticks": tick_rows * 2, **tables}), *args
        )

    return run_query


def series(*points):
    return [("A", float(price), second) for price, second in points]


def test_max_drawdown(run):
    result = run(
        "max_drawdown",
        series((10, 0), (6, 70), (20, 140), (30, 150), (15, 210), (40, 300), (21, 301)),
    )
    assert collect_rows(
        result, "drawdown", "peak_price", "trough_price", "trough_time"
    ) == [(0.5, 30, 15, at(210))]


def test_price_outliers(run):
    result = run(
        "price_outliers",
        series((100, 0), (101, 1), (97, 2), (103, 3), (100, 60), (900, 61)),
    )
    assert sorted(collect_rows(result, "price", "median_price")) == [
        (97, 100),
        (103, 100),
    ]


def test_moving_price_stats(run):
    result = run("moving_price_stats", series((1, 0), (3, 180), (5, 180), (10, 181)))
    actual = sorted(
        collect_rows(
            result, "event_time", "avg_price", "max_price", "min_price", "points"
        )
    )
    assert actual == [
        (at(0), 1, 1, 1, 1),
        (at(180), 3, 5, 1, 3),
        (at(181), 6, 10, 3, 3),
    ]


def test_time_weighted_price(run):
    result = run("time_weighted_price", series((10, 3480), (40, 3570)))
    actual = sorted(
        collect_rows(result, "hour_start", "weighted_price", "covered_seconds")
    )
    assert actual == [(at(0), 17.5, 120), (at(3600), 40, 90)]


def test_summary_replay(run):
    result = run("summary_replay", [*series((1, 10), (3, 20), (7, 200)), ("B", 9.0, 5)])
    actual = sorted(
        collect_rows(result, "anchor_time", "symbol", "avg_price", "points")
    )
    assert actual == [(at(20), "A", 2, 2), (at(20), "B", 9, 1), (at(200), "A", 5, 2)]


def test_asset_values(run):
    actual = collect_rows(
        run("asset_values", MARKET_TICKS, symbol_pairs=PAIRS),
        "asset",
        "hops",
        "via_symbol",
        "unit_value",
    )
    reachable = {
        ("DOLQ", 0, None, 1),
        ("X", 1, "XD", 8),
        ("Y", 1, "YD", 2),
        ("Z", 2, "ZY", 8),
    }
    assert set(actual) == reachable | {("V", None, None, None), ("W", None, None, None)}


def test_prices_in_common_unit(run):
    result = run("prices_in_common_unit", MARKET_TICKS, symbol_pairs=PAIRS).orderBy(
        "log_offset"
    )
    assert collect_rows(result, "rate", "unit_price") == [
        (1, 8),
        (1, 2),
        (2, 10),
        (None, None),
        (None, None),
    ]


def test_cross_rate_checks(run):
    result = run("cross_rate_checks", MARKET_TICKS, symbol_pairs=PAIRS)
    assert collect_rows(
        result, "symbol", "minute_start", "implied_price", "price_ratio"
    ) == [("XY", at(0), 4, 1.25)]


def test_viewer_kpis(run):
    result = run("viewer_kpis", VIEWER_TICKS, viewer_settings=VIEWERS).orderBy(
        "viewer_id"
    )
    actual = collect_rows(
        result, "total_events", "tracked_symbols", "last_event", "events_per_min"
    )
    assert actual == [
        (4, 3, at(400), 2),
        (4, 3, at(400), 2),
        (0, 0, None, 0),
        (2, 1, at(390), 1),
        (1, 1, at(0), 1),
    ]


def test_viewer_summaries(run):
    result = run("viewer_summaries", VIEWER_TICKS, viewer_settings=VIEWERS)
    actual = sorted(collect_rows(result, "viewer_id", "symbol", "avg_price"))
    assert actual == [
        (1, "A", 3),
        (1, "B", 5),
        (2, "A", 3),
        (2, "B", 5),
        (4, "A", 3),
        (5, "C", 7),
    ]


def test_viewer_snapshots(run):
    latest_prices = sorted(
        collect_rows(
            run("viewer_snapshots", VIEWER_TICKS, viewer_settings=VIEWERS),
            "viewer_id",
            "price",
        )
    )
    assert latest_prices == [
        (1, 3),
        (1, 5),
        (1, 7),
        (2, 3),
        (2, 5),
        (2, 7),
        (4, 3),
        (5, 7),
    ]


def test_viewer_tapes(run):
    result = run("viewer_tapes", VIEWER_TICKS, viewer_settings=VIEWERS).orderBy(
        "viewer_id", "tape_rank"
    )
    unfiltered_rows = [
        (viewer_id, price) for viewer_id in (1, 2) for price in (5, 3, 1, 7)
    ]
    assert collect_rows(result, "viewer_id", "price") == [
        *unfiltered_rows,
        (4, 3),
        (4, 1),
        (5, 7),
    ]


def test_rejected_records_are_quarantined_unchanged(spark, run, tmp_path):
    payloads = [message("A", 1.0, 0), b"\xff junk", message("A", "n/a", 0)]
    records = [
        ("raw_events", 0, offset, START, payload)
        for offset, payload in enumerate(payloads)
    ]
    assert run("clean_ticks", (), f"{tmp_path}/out", topic_records=records).count() == 1
    quarantine = spark.read.parquet(f"{tmp_path}/out/part=quarantine").orderBy(
        "log_offset"
    )
    assert collect_rows(quarantine, "payload", "reason") == [
        (payloads[1], "not_object"),
        (payloads[2], "bad_price"),
    ]


def test_failed_responses_are_quarantined_unchanged(spark, run, tmp_path):
    responses = [
        (1, 1, "A", 200, '{"symbol":"A","price":"1"}', START),
        (2, 1, "A", 503, "busy", START),
    ]
    assert (
        run(
            "validate_quote_responses", (), f"{tmp_path}/out", quote_responses=responses
        ).count()
        == 2
    )
    quarantine = spark.read.parquet(f"{tmp_path}/out/part=quarantine")
    assert collect_rows(quarantine) == [(*responses[1], "http_error", None, None, None)]
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/out/part=ticks"), "symbol", "price"
    ) == [("A", 1.0)]


def test_price_trend_files_are_sorted_by_symbol_and_time(run, tmp_path):
    run(
        "price_trend",
        [("AB"[n % 2], 1.0, n * 37 % 100) for n in range(100)],
        f"{tmp_path}/out",
    )
    rows_by_file = [
        pq.read_table(file).to_pylist()
        for file in sorted((tmp_path / "out").glob("*.parquet"))
    ]
    keys_by_file = [
        [(row["symbol"], row["event_time"]) for row in rows] for rows in rows_by_file
    ]
    assert (
        all(keys == sorted(keys) for keys in keys_by_file)
        and sum(map(len, keys_by_file)) == 100
    )


def test_rollup_is_partitioned_by_grain(spark, run, tmp_path):
    run(
        "price_stats_rollup",
        series((1, 0), (3, 30), (8, 60), (4, 3600)),
        f"{tmp_path}/out",
    )
    for grain, means in {"minute": [2, 8, 4], "hour": [4, 4], "day": [4]}.items():
        partition_df = spark.read.parquet(f"{tmp_path}/out/grain={grain}").orderBy(
            "period_start"
        )
        assert collect_rows(partition_df, "avg_price") == [(mean,) for mean in means]
