"""Tests for the window job's checkpoint validation and late-data progress log."""

import os
import time
from pathlib import Path

import pytest

from tests.rows import (
    at,
    get_file_mtimes,
    delete_last_commit,
    write_payloads,
    message,
    collect_rows,
)
from tickloom.cli import main
from tickloom.errors import CheckpointMismatchError
from tickloom.functions.clock import MINUTE, SECOND
from tickloom.operators.windows import Windows
from tickloom.sources.topic import FolderTopic, Intake
from tickloom.streaming.runtime import AVAILABLE_NOW_TRIGGER
from tickloom.streaming.window_stats import WindowStatsJob

SECONDS_PER_YEAR = 365 * 86_400


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that writes one tick file per list of seconds and runs the window job, one file per batch.

    Each tick's price equals its event time in seconds.
    """

    def write_and_run(*batches, topic="raw_events", **options):
        for index, seconds in enumerate(batches):
            payloads = [
                b"{}" if second is None else message("A", float(second), second)
                for second in seconds
            ]
            os.utime(
                write_payloads(tmp_path / "log", payloads),
                (time.time(), time.time() - 60 + index),
            )
        source = FolderTopic(f"{tmp_path}/log", topic)
        consumer_config = Intake("earliest", max_files=1)
        job = WindowStatsJob(
            spark, source, f"{tmp_path}/job", "reuse", consumer_config, **options
        )
        job.start(AVAILABLE_NOW_TRIGGER).awaitTermination()
        return job

    return write_and_run


def test_rejects_mismatched_settings_without_modifying_checkpoint(run, tmp_path):
    assert not run([10]).resumed
    mtimes_before = get_file_mtimes(tmp_path / "job")
    for options, error_pattern in [
        ({"windows": Windows(slide=20 * SECOND)}, "slide_seconds is 30 there, not 20"),
        (
            {"windows": Windows(2 * MINUTE, delay=SECOND / 2)},
            "window_seconds is 60 there, not 120; delay.* not 0.5",
        ),
        ({"topic": "other"}, "topic is raw_events there, not other"),
    ]:
        with pytest.raises(CheckpointMismatchError, match=error_pattern):
            run(**options)
    command = f"window-stats --source {tmp_path}/log --checkpoint {tmp_path}/job --checkpoint-mode reuse --once"
    with pytest.raises(SystemExit, match="slide_seconds"):
        main([*command.split(), "--slide-seconds", "60"])
    assert get_file_mtimes(tmp_path / "job") == mtimes_before
    job = run([20])
    assert job.resumed and collect_rows(job.result(), "avg_price") == [(15.0,), (15.0,)]

    Path(job.folder, "checkpoint", "settings.json").unlink()
    with pytest.raises(CheckpointMismatchError, match="progress but no settings"):
        run()


def test_run_without_input_persists_settings(run):
    run(windows=Windows(slide=MINUTE))
    with pytest.raises(CheckpointMismatchError):
        run()


def test_progress_log_handles_enabling_on_restart_replay_and_future_ticks(run):
    run([10, 200.0009])
    job = run([15, 45, 45, 70, None], log_progress=True)
    delete_last_commit(Path(job.folder, "checkpoint"))
    run([SECONDS_PER_YEAR], log_progress=True)
    job = run([300], log_progress=True)
    assert [row[1:] for row in sorted(collect_rows(job.progress.table.read()))] == [
        (5, at(80), 3, 1, 4),
        (1, at(SECONDS_PER_YEAR - 120), 0, 0, 2),
        (1, at(SECONDS_PER_YEAR - 120), 1, 1, 2),
    ]
    assert (
        dict(collect_rows(job.result(), "window_start", "avg_price"))[at(30)] == 160 / 3
    )


def test_progress_log_matches_rows_dropped_by_spark_in_consecutive_batches(run):
    job = run([10, 200], [15], [20], log_progress=True)
    assert sorted(
        collect_rows(job.progress.table.read(), "batch_no", "dropped_rows")
    ) == [(0, 0), (1, 0), (2, 1)]
    assert dict(collect_rows(job.result(), "window_start", "max_price"))[at(0)] == 15
