"""Tests for the physical plan properties that performance at scale depends on."""

import re
import subprocess
import sys

import pytest
from pyspark import cloudpickle

from tickloom.functions import kernels
from tickloom.operators.cleaning import thin_out_copies
from tickloom.plans.catalog import discover_queries
from tickloom.workspace import broadcast_if_small, get_shared_folder

QUERIES = discover_queries()


@pytest.fixture
def plan(spark, sample_dir, capsys):
    def explain(name: str) -> str:
        QUERIES[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def get_shuffle_keys(plan: str) -> list[str]:
    """Return the partitioning keys of each hash shuffle in the plan."""
    return [
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"Arguments: hashpartitioning\((.*), \d+\),", plan)
    ]


def test_window_stats_prunes_columns_and_shuffles_only_partial_aggregates(plan):
    plan_text = plan("window_price_stats")
    assert (
        "ReadSchema: struct<symbol:string,price:double,event_time:timestamp>"
        in plan_text
    )
    assert len(get_shuffle_keys(plan_text)) == 1 and "partial_avg" in plan_text


@pytest.mark.parametrize(
    "name",
    [
        "latest_snapshot",
        "trend_downsample",
        "top_movers",
        "feed_gaps",
        "ema_prices",
        "realized_volatility",
    ],
)
def test_duplicate_insensitive_queries_skip_deduplication(plan, name):
    assert not any("log_offset" in keys for keys in get_shuffle_keys(plan(name)))


def test_symbol_filter_is_pushed_down_to_scan(plan):
    assert re.search(r"PushedFilters: .*In\(symbol", plan("filter_symbols"))


@pytest.mark.parametrize("name", ["bounded_history", "event_tape"])
def test_latest_ticks_use_top_k_instead_of_global_sort(plan, name):
    plan_text = plan(name)
    assert "TakeOrderedAndProject" in plan_text and "rangepartitioning" not in plan_text


@pytest.mark.parametrize("name", ["history_per_symbol", "sample_ticks_per_symbol"])
def test_per_symbol_top_n_uses_partial_window_group_limit(plan, name):
    assert re.search(r"row_number\(\), 200, Partial", plan(name))


@pytest.mark.parametrize(
    "name", ["decode_ticks", "payload_faults", "poll_health", "approx_append_delays"]
)
def test_payload_is_parsed_once_without_python_udfs(plan, name):
    plan_text = plan(name)
    assert plan_text.count("from_json") == 1 and "Python" not in plan_text


@pytest.mark.parametrize(
    "name",
    [
        "viewer_kpis",
        "viewer_summaries",
        "viewer_tapes",
        "summary_replay",
        "symbol_correlations",
    ],
)
def test_no_cartesian_or_nested_loop_joins(plan, name):
    assert not re.search("CartesianProduct|NestedLoopJoin", plan(name))


def test_lookup_table_is_broadcast_only_if_small(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    lookup_df = session.range(100).selectExpr("id", "repeat('x', 1000) AS text")
    for max_bytes, expected_join in (
        (200_000, "BroadcastHashJoin"),
        (50_000, "SortMergeJoin"),
    ):
        session.range(1000).join(
            broadcast_if_small(lookup_df, max_bytes), "id"
        ).explain()
        assert expected_join in capsys.readouterr().out


def test_heavily_duplicated_rows_are_reduced_before_shuffle(spark):
    df = spark.range(0, 30_000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, -1, id) AS value"
    )
    reduced_df = thin_out_copies(df)
    assert reduced_df.where("value = -1").count() < 10
    assert reduced_df.distinct().count() == 20_001


def test_kernels_unpickle_without_package_installed(tmp_path):
    pickled = cloudpickle.dumps((kernels.clip_to_the_end, kernels.paired_moments))
    script = "import pickle, sys; sys.modules['tickloom'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=pickled,
        cwd=tmp_path,
        check=True,
        timeout=120,
    )


def test_cluster_without_checkpoint_dir_is_rejected(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(spark)
