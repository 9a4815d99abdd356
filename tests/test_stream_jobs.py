"""Tests for streaming job restarts, idempotent replays, limits and state eviction."""

from datetime import UTC, datetime
from pathlib import Path

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException

from tests.rows import (
    at,
    delete_last_commit,
    make_df,
    land,
    write_payloads,
    message,
    collect_rows,
)
from tickloom import schemas
from tickloom.sources.files import Location, stream_parquet
from tickloom.sources.topic import FolderTopic, Intake
from tickloom.streaming.alerts import LateTicksJob, PriceJumpJob
from tickloom.streaming.archive import ArchiveJob, DedupJob
from tickloom.streaming.changes import ChangeFeedJob
from tickloom.streaming.dashboard import VIEWS, DashboardJob, MicroBatchDashboardJob
from tickloom.streaming.history import HistoryJob, RollingHistory
from tickloom.streaming.live_views import KpiJob, SnapshotJob, SummaryJob
from tickloom.streaming.runtime import AVAILABLE_NOW_TRIGGER
from tickloom.streaming.windowed import (
    ClosedBarsJob,
    PublishDelayJob,
    RevisionLogJob,
    SessionJob,
)

EARLIEST_INTAKE = Intake("earliest")
# The second batch has a duplicate, a late tick and a price jump, and does not advance the max event time.
INPUT_BATCHES = [
    [
        ("A", 1.0, at(0), 0, 0, 1),
        ("A", 1.01, at(390), 0, 1, 1),
        ("B", 5.0, at(400), 0, 2, 1),
    ],
    [
        ("A", 1.01, at(390), 0, 1, 2),
        ("A", 9.0, at(5), 0, 3, 2),
        ("A", 2.0, at(395), 0, 4, 2),
    ],
]


def drain(spark, job, source_dir: Path) -> None:
    job.start(
        stream_parquet(spark, str(source_dir), schemas.ARRIVAL_SCHEMA),
        AVAILABLE_NOW_TRIGGER,
    ).awaitTermination()


@pytest.mark.parametrize(
    ("job_class", "rows"),
    [
        (DedupJob, 5),
        (SnapshotJob, 2),
        (SummaryJob, 4),
        (KpiJob, 2),
        (LateTicksJob, 1),
        (PriceJumpJob, 1),
        (RevisionLogJob, 8),
        (ClosedBarsJob, 1),
        (ChangeFeedJob, 3),
        (MicroBatchDashboardJob, 4),
    ],
)
def test_batch_replay_is_idempotent(spark, tmp_path, job_class, rows):
    source_dir = tmp_path / "source"
    job_dir = tmp_path / "job"
    for batch in INPUT_BATCHES:
        land(source_dir, schemas.ARRIVAL_SCHEMA, batch)
        drain(spark, job_class(spark, str(job_dir)), source_dir)
    job = job_class(spark, str(job_dir))
    rows_before = sorted(collect_rows(job.result()))
    delete_last_commit(job_dir / "checkpoint")
    drain(spark, job, source_dir)
    assert (
        sorted(collect_rows(job.result())) == rows_before and len(rows_before) == rows
    )


@pytest.mark.parametrize(
    ("job_class", "tables_written", "expected"),
    [
        (KpiJob, 1, [(1, 3, 2, at(400), 2), (2, 5, 2, at(400), 3)]),
        (KpiJob, 2, [(1, 3, 2, at(400), 2), (2, 5, 2, at(400), 3)]),
        (PriceJumpJob, 1, [("A", 2.0, at(395), 0, 4, 2, 1.01)]),
        (
            SummaryJob,
            1,
            [
                (1, "A", 1.01, 1.01, 1.01, 1),
                (1, "B", 5.0, 5.0, 5.0, 1),
                (2, "A", 1.505, 2.0, 1.01, 2),
                (2, "B", 5.0, 5.0, 5.0, 1),
            ],
        ),
    ],
)
def test_crash_between_table_commits_loses_no_data(
    spark, tmp_path, monkeypatch, job_class, tables_written, expected
):
    source_dir = tmp_path / "source"
    job_dir = str(tmp_path / "job")
    land(source_dir, schemas.ARRIVAL_SCHEMA, INPUT_BATCHES[0])
    drain(spark, job_class(spark, job_dir), source_dir)

    land(source_dir, schemas.ARRIVAL_SCHEMA, INPUT_BATCHES[1])
    allowed_commits = iter([Location.create_json] * tables_written)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            Location, "create_json", lambda *args: next(allowed_commits)(*args)
        )
        drain(spark, job_class(spark, job_dir), source_dir)

    job = job_class(spark, job_dir)
    drain(spark, job, source_dir)
    assert sorted(collect_rows(job.result())) == expected


small_tick_strategy = st.tuples(
    st.sampled_from("AB"),
    st.sampled_from([1.0, 2.0]),
    st.integers(0, 3).map(at),
    st.integers(0, 1),
    st.integers(0, 2),
)


@settings(max_examples=4, deadline=None, database=None, phases=[Phase.generate])
@given(st.lists(st.lists(small_tick_strategy, min_size=3), min_size=2, max_size=3))
def test_history_is_independent_of_batch_boundaries(spark, tmp_path_factory, batches):
    history = RollingHistory(spark, str(tmp_path_factory.mktemp("history")), limit=5)
    for batch in [*batches, batches[0]]:
        history.merge(make_df(spark, schemas.TICK_SCHEMA, batch))
    sorted_ticks = sorted(
        {tick for batch in batches for tick in batch},
        key=lambda tick: tick[2:] + tick[:2],
    )
    assert sorted(collect_rows(history.read())) == sorted(sorted_ticks[-5:])


def test_backlog_is_processed_in_delivery_order(spark, tmp_path):
    for batch in reversed(INPUT_BATCHES):
        land(tmp_path / "source", schemas.ARRIVAL_SCHEMA, batch)
    job = KpiJob(spark, f"{tmp_path}/job")
    drain(spark, job, tmp_path / "source")
    assert sorted(collect_rows(job.result())) == [
        (1, 3, 2, at(400), 2),
        (2, 5, 2, at(400), 3),
    ]


def test_session_survives_restart_and_is_evicted_from_state_when_closed(
    spark, tmp_path
):
    job = SessionJob(spark, f"{tmp_path}/job")
    for seconds in ([0, 100], [100, 220, 340.000001], [1000]):
        land(
            tmp_path / "source",
            schemas.ARRIVAL_SCHEMA,
            [("A", 1.0, at(second), 0, int(second), 1) for second in seconds],
        )
        drain(spark, job, tmp_path / "source")
    assert sorted(collect_rows(job.result(), "first_event", "tick_count")) == [
        (at(0), 3),
        (at(340.000001), 1),
    ]
    assert collect_rows(job.open_sessions(), "first_event", "tick_count") == [
        (at(1000), 1)
    ]


def test_publish_delay_join_matches_across_restarts_and_evicts_old_state(
    spark, tmp_path
):
    job = PublishDelayJob(spark, f"{tmp_path}/job")
    for poll_times, publish_times in (
        ([0, 50], [0]),
        ([9000], [50, 9000]),
        ([9001], [9001]),
    ):
        response_rows = [
            (t, 1, "A", 200, '{"symbol":"A","price":"1"}', at(t)) for t in poll_times
        ]
        land(tmp_path / "responses", schemas.RESPONSE_SCHEMA, response_rows)
        records = [
            ("raw_events", 0, t, at(t + 2), message("A", 1, t)) for t in publish_times
        ]
        land(tmp_path / "log", schemas.RECORD_SCHEMA, records * 2)
        responses_df = stream_parquet(
            spark, f"{tmp_path}/responses", schemas.RESPONSE_SCHEMA
        )
        query = job.start(
            responses_df,
            stream_parquet(spark, f"{tmp_path}/log", schemas.RECORD_SCHEMA),
            AVAILABLE_NOW_TRIGGER,
        )
        query.awaitTermination()
    assert sorted(collect_rows(job.result(), "response_id", "delay_micros")) == [
        (t, 2_000_000) for t in (0, 50, 9000, 9001)
    ]
    assert [
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    ] == [4, 2]


def test_history_limits_batch_size_and_skips_batches_without_ticks(spark, tmp_path):
    job = HistoryJob(
        spark,
        FolderTopic(f"{tmp_path}/log"),
        f"{tmp_path}/job",
        3,
        Intake("earliest", max_files=1),
    )
    for first_offset, seconds in ((0, [10, 40, 50]), (2, [50, 5, 45])):
        write_payloads(
            tmp_path / "log",
            [message("A", 1, second) for second in seconds],
            first_offset,
        )
    query = job.start(AVAILABLE_NOW_TRIGGER)
    query.awaitTermination()
    assert len(query.recentProgress) == 2
    assert sorted(collect_rows(job.history.read(), "event_time")) == [
        (at(40),),
        (at(45),),
        (at(50),),
    ]

    version = job.history.table.version()
    write_payloads(tmp_path / "log", [b"{}", None], 10)
    job.start(AVAILABLE_NOW_TRIGGER).awaitTermination()
    assert job.history.table.version() == version


def test_history_is_retained_for_same_topic_and_reset_on_topic_change(spark, tmp_path):
    def consume_topic(
        topic: str, consumer_config: Intake = EARLIEST_INTAKE
    ) -> tuple[list, int]:
        job = HistoryJob(
            spark,
            FolderTopic(f"{tmp_path}/log", topic),
            f"{tmp_path}/job",
            intake=consumer_config,
        )
        query = job.start(AVAILABLE_NOW_TRIGGER)
        query.awaitTermination()
        return collect_rows(job.history.read(), "symbol"), sum(
            progress.numInputRows for progress in query.recentProgress
        )

    write_payloads(tmp_path / "log", [message("NEWER", 1, 100)], topic="first")
    write_payloads(tmp_path / "log", [message("OLDER", 1, 0)], topic="second")
    assert consume_topic("first")[0] == [("NEWER",)]
    assert consume_topic("first") == ([("NEWER",)], 0)
    assert consume_topic("second")[0] == [("OLDER",)]
    assert consume_topic("first", Intake("latest"))[0] == []


def test_dashboard_views_share_history_and_apply_symbol_filter(spark, tmp_path):
    def run_dashboard(*symbols: str) -> DashboardJob:
        job = DashboardJob(
            spark,
            FolderTopic(f"{tmp_path}/log"),
            f"{tmp_path}/job",
            4,
            symbols,
            EARLIEST_INTAKE,
        )
        job.start(AVAILABLE_NOW_TRIGGER).awaitTermination()
        return job

    ticks = [
        ("OUT", 1, 0),
        ("B", "2.123456", 300),
        ("A", 3, 10),
        ("C", 9, 900),
        ("A", 4, 290),
    ]
    write_payloads(tmp_path / "log", [message(*tick) for tick in ticks])
    job = run_dashboard("B", "A", "OUT")
    assert {name: collect_rows(job.view(name)) for name in VIEWS} == {
        "symbols": [("A",), ("B",), ("C",)],
        "snapshot": [("A", 4.0, at(290), 0, 4), ("B", 2.123456, at(300), 0, 1)],
        "trend": [(at(10), "A", 3.0), (at(290), "A", 4.0), (at(300), "B", 2.123456)],
        "summary": [("A", 4.0, 4.0, 4.0, 1), ("B", 2.12346, 2.12346, 2.12346, 1)],
        "tape": [
            (1, "2024-01-01 00:05:00", "B", 2.123456, 0, 1),
            (2, "2024-01-01 00:04:50", "A", 4.0, 0, 4),
            (3, "2024-01-01 00:00:10", "A", 3.0, 0, 2),
        ],
        "kpis": [(3, 2, at(300), "2024-01-01 00:05:00 UTC", 2)],
    }
    assert collect_rows(run_dashboard().view("kpis"), "total_events", "last_event") == [
        (4, at(900))
    ]


def test_archive_and_quarantine_store_each_record_exactly_once(spark, tmp_path):
    job = ArchiveJob(spark, FolderTopic(f"{tmp_path}/log"), f"{tmp_path}/job")
    # The corrupt payload is synthetic test data.
    payloads = [message("A", 1, 0), b"\xff{", message("A", 2, 86_400), None]
    for batch in (payloads[:2], payloads):
        write_payloads(tmp_path / "log", batch)
        job.start(AVAILABLE_NOW_TRIGGER).awaitTermination()
    delete_last_commit(tmp_path / "job" / "checkpoint")
    job.start(AVAILABLE_NOW_TRIGGER).awaitTermination()
    assert sorted(collect_rows(job.archive.read(), "log_offset")) == [(0,), (2,)]
    assert job.archive.table.partitions() == {"2024-01-01", "2024-01-02"}
    assert sorted(collect_rows(job.quarantine.read(), "log_offset", "payload")) == [
        (1, b"\xff{"),
        (3, None),
    ]


def test_bars_and_sessions_support_pre_epoch_timestamps(spark, tmp_path):
    times = [
        datetime(1, 1, 1, 0, 1, tzinfo=UTC),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
        at(0),
    ]
    land(
        tmp_path / "ticks",
        schemas.ARRIVAL_SCHEMA,
        [("A", 1.0, time, 0, offset, 1) for offset, time in enumerate(times)],
    )
    bars_job = ClosedBarsJob(spark, f"{tmp_path}/candles")
    session_job = SessionJob(spark, f"{tmp_path}/sessions")
    for job in (bars_job, session_job):
        drain(spark, job, tmp_path / "ticks")
    assert sorted(collect_rows(bars_job.result(), "bar_start")) == [
        (time,) for time in times[:2]
    ]
    assert sorted(collect_rows(session_job.result(), "first_event", "last_event")) == [
        (time, time) for time in times[:2]
    ]
    assert collect_rows(session_job.open_sessions(), "last_event") == [(at(0),)]


def test_dashboard_symbol_filter_and_history_limit_can_change_at_runtime(
    spark, tmp_path
):
    write_payloads(
        tmp_path / "log",
        [message(symbol, 1.0, second) for second, symbol in enumerate("ABAB")],
    )
    job = DashboardJob(
        spark, FolderTopic(f"{tmp_path}/log"), f"{tmp_path}/job", intake=EARLIEST_INTAKE
    )
    query = job.start()
    try:
        query.processAllAvailable()
        job.change(symbols=["A"], limit=3)
        assert (
            job.history.read().count(),
            collect_rows(job.view("tape"), "log_offset"),
        ) == (4, [(2,), (0,)])
        job.change(limit=4)
        write_payloads(tmp_path / "log", [message("A", 1.0, 9)], first_offset=4)
        query.processAllAvailable()
    finally:
        query.stop()
    assert (
        job.history.read().count(),
        sorted(collect_rows(job.view("tape"), "log_offset")),
    ) == (4, [(2,), (4,)])
