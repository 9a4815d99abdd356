"""Tests for the window job on a folder topic with a per-batch record limit."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.rows import START, write_payloads, message, collect_rows
from tickloom.errors import CheckpointMismatchError, DataLossError
from tickloom.sources.cursor import ConsumerCursor
from tickloom.sources.topic import FolderTopic, Intake
from tickloom.streaming.runtime import AVAILABLE_NOW_TRIGGER
from tickloom.streaming.window_stats import WindowStatsJob


@pytest.fixture
def send(tmp_path):
    """Write one file of ticks whose price equals their event time in seconds."""

    def write_ticks(first_offset, *seconds):
        return write_payloads(
            tmp_path / "log",
            [message("A", float(second), second) for second in seconds],
            first_offset,
        )

    return write_ticks


@pytest.fixture
def job(spark, tmp_path):
    def make_job(limit, fail_on_loss=False, **options):
        topic = FolderTopic(f"{tmp_path}/log")
        config = Intake("earliest", limit, fail_on_loss)
        return WindowStatsJob(
            spark, topic, f"{tmp_path}/job", "reuse", config, **options
        )

    yield make_job
    assert not spark.streams.active


def drain_and_collect_means(job):
    """Process the backlog and return the mean price per window, keyed by window start in seconds."""
    job.start(AVAILABLE_NOW_TRIGGER).awaitTermination()
    return means(job)


def means(job):
    rows = collect_rows(job.result(), "window_start", "avg_price")
    return {int((start - START).total_seconds()): mean for start, mean in rows}


def test_single_file_is_split_into_batches_and_watermark_advances_between_them(
    tmp_path, send, job
):
    send(0, 10, 310, 20, 320, 315)
    limited_job = job(2, log_progress=True)
    assert drain_and_collect_means(limited_job) == {-30: 10, 0: 10, 270: 315, 300: 315}
    progress_df = limited_job.progress.table.read().orderBy("batch_no")
    assert collect_rows(progress_df, "input_rows", "dropped_rows") == [
        (2, 0),
        (2, 1),
        (1, 0),
    ]
    assert len(list(tmp_path.glob("job/checkpoint/polls/*"))) == 1


@pytest.mark.parametrize(
    ("owner", "step"), [(WindowStatsJob, "_store"), (ConsumerCursor, "advance")]
)
def test_batch_is_counted_exactly_once_after_crash(monkeypatch, send, job, owner, step):
    def crash(*_):
        raise OSError("made-up crash")

    send(0, 1, 2, 27)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(owner, step, crash)
        drain_and_collect_means(job(2))
    assert drain_and_collect_means(job(None)) == {-30: 10, 0: 10}


def test_running_job_consumes_new_files_and_restart_detects_data_loss(send, job):
    expired_files = [send(0, 10)]
    limited_job = job(5)
    query = limited_job.start()
    try:
        query.processAllAvailable()
        expired_files.append(send(1, 20))
        query.processAllAvailable()
        assert (
            query.isActive
            and query.exception() is None
            and not query.awaitTermination(1)
        )
    finally:
        query.stop()
    assert means(limited_job) == {-30: 15, 0: 15}
    for file in expired_files:
        file.unlink()
    send(7, 25)
    with pytest.raises(DataLossError, match="offsets 2 to 6"):
        drain_and_collect_means(job(5, fail_on_loss=True))


def test_file_based_checkpoint_rejects_batch_limit(send, job):
    send(0, 10)
    drain_and_collect_means(job(None))
    with pytest.raises(CheckpointMismatchError, match="whole files"):
        drain_and_collect_means(job(5))
