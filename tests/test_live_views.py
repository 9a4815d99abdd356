"""Tests for dashboard settings and the latest-price change feed, using hand-computed expected rows."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.rows import at, land, list_parquet_files, collect_rows, make_ticks_df
from tickloom import schemas
from tickloom.cli import main
from tickloom.sources.files import stream_parquet
from tickloom.sources.journal import Journal
from tickloom.streaming.changes import ChangeFeedJob
from tickloom.streaming.controls import DashboardSettingsStore, DashboardSettings
from tickloom.streaming.dashboard import MicroBatchDashboardJob
from tickloom.streaming.runtime import AVAILABLE_NOW_TRIGGER


@pytest.fixture
def deliver(spark, tmp_path):
    """Write `(symbol, seconds)` ticks, run `job` and return the batch's rows. Price and offset equal `seconds`."""

    def write_and_process(job, batch_no, *ticks):
        if ticks:
            rows = [
                (symbol, float(seconds), at(seconds), 0, seconds, batch_no)
                for symbol, seconds in ticks
            ]
            land(tmp_path / "source", schemas.ARRIVAL_SCHEMA, rows)
        job.start(
            stream_parquet(spark, f"{tmp_path}/source", schemas.ARRIVAL_SCHEMA),
            AVAILABLE_NOW_TRIGGER,
        ).awaitTermination()
        return sorted(
            row[1:] for row in collect_rows(job.result()) if row[0] == batch_no
        )

    return write_and_process


def test_smaller_history_size_evicts_ticks_but_symbol_filter_only_hides_them(
    spark, tmp_path, deliver
):
    job = MicroBatchDashboardJob(spark, f"{tmp_path}/job", limit=4)
    expected = [("A", 2, at(0), 200.0, 0), ("B", 2, at(10), 400.0, 1)]
    assert deliver(job, 1, ("A", 0), ("B", 10), ("A", 200), ("B", 400)) == expected

    main(f"controls {tmp_path}/job --history-size 2 --symbols A".split())
    assert deliver(job, 2, (None, 500)) == [("A", 2, at(0), 200.0, 1)]
    assert deliver(job, 3, ("A", 5)) == [("A", 1, at(200), 200.0, 1)]
    assert (
        collect_rows(job.view("symbols")),
        collect_rows(job.view("tape"), "log_offset"),
    ) == ([("A",), ("B",)], [(200,)])

    main(f"controls {tmp_path}/job --history-size 9 --symbols".split())
    restarted_job = MicroBatchDashboardJob(spark, f"{tmp_path}/job")
    assert deliver(restarted_job, 4, ("B", 10)) == [
        ("A", 1, at(200), 200.0, 0),
        ("B", 2, at(10), 400.0, 1),
    ]
    assert {
        table.note("shows")["controls"] for table in restarted_job.tables.values()
    } == {3}


def test_replayed_batch_uses_its_original_settings(
    spark, tmp_path, deliver, monkeypatch
):
    job = MicroBatchDashboardJob(spark, f"{tmp_path}/job", limit=2, symbols=["A"])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job.overviews, "replace", None)
        deliver(job, 1, ("A", 1), ("A", 2), ("B", 3))
    job.controls.change(1, ["B"])
    assert deliver(job, 1) == [("A", 1, at(2), 2.0, 1)]


def test_settings_are_versioned_and_concurrent_updates_both_apply(
    spark, tmp_path, monkeypatch, capsys
):
    store = DashboardSettingsStore(spark, str(tmp_path))
    original_write = Journal.write
    assert store.change(1500, []) == DashboardSettings()

    def write_after_concurrent_update(*args):
        monkeypatch.undo()
        DashboardSettingsStore(spark, str(tmp_path)).change(history_size=7)
        original_write(*args)

    monkeypatch.setattr(Journal, "write", write_after_concurrent_update)
    assert store.change(symbols=["b", "", "b"]) == DashboardSettings(7, ["", "b"], 2)
    assert store.read(1) == DashboardSettings(7, [], 1)
    main(["controls", str(tmp_path)])
    assert json.loads(capsys.readouterr().out) == {
        "history_size": 7,
        "symbols": ["", "b"],
        "version": 2,
    }
    with pytest.raises(ValueError):
        store.change(history_size=0)


def test_change_feed_writes_only_changed_symbols_and_reads_history_once(
    spark, tmp_path, deliver
):
    history_df = make_ticks_df(
        spark, [(f"S{n}", 1.0, 50) for n in range(100)] + [("S0", float("nan"), 999)]
    )
    job = ChangeFeedJob(spark, f"{tmp_path}/job", history_df, fold_every=3)
    first_changes = deliver(job, 1, ("S0", 60), ("S0", 70), ("S1", 40), ("NEW", 5))
    assert first_changes == [
        ("NEW", 5.0, at(5), 0, 5, None, None),
        ("S0", 70.0, at(70), 0, 70, 1.0, at(50)),
    ]

    job = ChangeFeedJob(
        spark,
        f"{tmp_path}/job",
        history_df.where("raise_error('read again') IS NULL"),
        fold_every=3,
    )
    files_before = list_parquet_files(tmp_path / "job")
    assert deliver(job, 2, ("S0", 70), ("NEW", 6)) == [
        ("NEW", 6.0, at(6), 0, 6, 5.0, at(5))
    ]
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in list_parquet_files(tmp_path / "job") - files_before
        )
        == 1
    )

    assert deliver(job, 3, ("S0", 65)) == []
    assert not any(
        "changes" in file.rpartition("/job/")[2] for file in job.snapshot().inputFiles()
    )
    land(tmp_path / "source", schemas.ARRIVAL_SCHEMA, [("S0", 70.0, at(70), 1, 0, 4)])
    main(f"changes --source {tmp_path}/source --output {tmp_path}/job --once".split())
    assert max(collect_rows(job.result())) == (
        4,
        "S0",
        70.0,
        at(70),
        1,
        0,
        70.0,
        at(70),
    )
    assert job.snapshot().count() == 101
