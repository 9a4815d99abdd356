"""End-to-end CLI tests using local directories as sources and sinks."""

import re
import subprocess
import sys
from pathlib import Path

import pytest

from tests.rows import at, land, write_payloads, message, collect_rows
from tickloom import schemas
from tickloom.cli import build_parser, main
from tickloom.sources.table import Table
from tickloom.sources.topic import FolderTopic

REPO_ROOT = Path(__file__).parents[1]

pytestmark = pytest.mark.usefixtures("spark")


def run(command_line: str) -> None:
    main(command_line.split())


def test_published_responses_reach_every_consumer(spark, tmp_path, capsys):
    responses = [
        (n, 1, "A", 200, f'{{"symbol":"A","price":"{n}"}}', at(n)) for n in (1, 3)
    ]
    land(tmp_path / "responses", schemas.RESPONSE_SCHEMA, responses)
    run(
        f"publish --source {tmp_path}/responses --destination {tmp_path}/log --output {tmp_path}/producer --once"
    )
    source_args = f"--source {tmp_path}/log --starting earliest --once"
    run(
        f"window-stats {source_args} --checkpoint {tmp_path}/windows --checkpoint-mode REUSE --slide-seconds 60"
    )
    run(f"dashboard {source_args} --output {tmp_path}/dashboard --history-size 1")
    run(f"archive {source_args} --output {tmp_path}/archive")

    windows = Table(spark, f"{tmp_path}/windows/window_stats").read()
    assert collect_rows(windows, "window_start", "avg_price") == [(at(0), 2.0)]
    assert Table(spark, f"{tmp_path}/archive/ticks").read().count() == 2
    run(f"show {tmp_path}/dashboard/tape")
    assert "2024-01-01 00:00:03" in capsys.readouterr().out


def test_merge_trim_and_backfill_commands(spark, tmp_path, capsys):
    land(
        tmp_path / "ticks",
        schemas.TICK_SCHEMA,
        [("A", 1.0, at(0), 0, 0), ("A", 2.0, at(86_400), 0, 1)],
    )
    run(f"merge {tmp_path}/ticks {tmp_path}/archive --window-stats {tmp_path}/stats")
    run(f"trim {tmp_path}/archive --keep-hours 1")
    run(f"backfill {tmp_path}/ticks --destination {tmp_path}/log --topic again")
    run(
        f"history --source {tmp_path}/log --topic again --starting earliest --once --output {tmp_path}/job"
    )

    assert Table(spark, f"{tmp_path}/stats").read().count() == 4
    assert collect_rows(Table(spark, f"{tmp_path}/archive").read(), "price") == [(2.0,)]
    assert capsys.readouterr().out.rstrip().endswith("event_date=2024-01-01")
    assert Table(spark, f"{tmp_path}/job/history").read().count() == 2


def test_backfill_publishes_unless_name_already_exists(spark, tmp_path):
    for price in (1.0, 2.0):
        land(
            tmp_path / f"ticks{price}", schemas.TICK_SCHEMA, [("A", price, at(0), 0, 0)]
        )
        run(f"backfill {tmp_path}/ticks{price} --destination {tmp_path}/log")
    run(
        named_backfill := f"backfill {tmp_path}/ticks1.0 --destination {tmp_path}/log --name once"
    )
    with pytest.raises(FileExistsError, match="nothing was published"):
        run(named_backfill)
    assert FolderTopic(f"{tmp_path}/log").read(spark).count() == 3


def test_watch_does_not_truncate_values(tmp_path):
    write_payloads(tmp_path / "log", [message("LONG" * 20, 1.5, 0)])
    command_line = f"watch --source {tmp_path}/log --starting earliest --once"
    command = [sys.executable, "-m", "tickloom", *command_line.split()]
    process = subprocess.run(
        command, cwd=REPO_ROOT, capture_output=True, text=True, timeout=300
    )
    assert process.returncode == 0 and "LONG" * 20 in process.stdout


def test_query_runs_by_name(spark, odd_dir, tmp_path):
    run(f"query event_tape {odd_dir} --output {tmp_path}/tape")
    assert spark.read.parquet(f"{tmp_path}/tape").count() == 40


def test_readme_example_runs(spark, odd_dir, monkeypatch, capsys):
    monkeypatch.setattr("tickloom.session.build_session", lambda: spark)
    example = re.search(
        r"```python\n(.*?)```", (REPO_ROOT / "README.md").read_text(), re.DOTALL
    ).group(1)
    exec(example.replace("/feed", odd_dir), {})
    assert "ORVKDOLQ" in capsys.readouterr().out


def test_defaults_come_from_environment_variables(monkeypatch):
    for name in (
        "KAFKA_TOPIC",
        "KAFKA_STARTING_OFFSETS",
        "KAFKA_FAIL_ON_DATA_LOSS",
        "CHECKPOINT_MODE",
    ):
        monkeypatch.delenv(name, raising=False)
    monkeypatch.setenv("KAFKA_BOOTSTRAP_SERVERS", "broker:9092")
    monkeypatch.setenv("CHECKPOINT_LOCATION", "/jobs")
    args = build_parser().parse_args(["window-stats"])
    assert (args.source, args.topic, args.checkpoint) == (
        "kafka://broker:9092",
        "raw_events",
        "/jobs",
    )
    assert (args.starting, args.fail_on_data_loss, args.checkpoint_mode) == (
        "latest",
        False,
        "fresh",
    )
