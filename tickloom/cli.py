"""The command line: `python -m tickloom COMMAND --help` describes each job."""

import argparse
import json
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import timedelta

from pyspark.sql import SparkSession

from tickloom import schemas
from tickloom.errors import JobStopped
from tickloom.functions.clock import DAY, HOUR, SECOND
from tickloom.operators import compaction
from tickloom.operators.archive import IncrementalWindowStats, TickArchive
from tickloom.operators.cleaning import deduplicate_ticks, finite_ticks, valid_ticks
from tickloom.operators.history import HISTORY_LIMIT
from tickloom.operators.ingest import decode_records, encode_ticks
from tickloom.operators.views import SUMMARY_SPAN
from tickloom.operators.windows import Windows
from tickloom.plans.catalog import discover_queries
from tickloom.session import build_session
from tickloom.sources.console import print_rows
from tickloom.sources.cursor import report_consumer_positions, read_committed_offsets
from tickloom.sources.files import read_parquet, stream_parquet, write_parquet
from tickloom.sources.table import Table
from tickloom.sources.topic import (
    DEFAULT_RETRIES,
    DEFAULT_SERVERS,
    DEFAULT_TOPIC,
    KAFKA_SCHEME,
    RECORDS_PER_POLL,
    FolderTopic,
    Intake,
    open_topic,
    publish_backfill,
)
from tickloom.streaming.archive import ArchiveJob
from tickloom.streaming.changes import ChangeFeedJob
from tickloom.streaming.consumer import Consumer, RawIngestJob
from tickloom.streaming.controls import DashboardSettingsStore
from tickloom.streaming.dashboard import DashboardJob
from tickloom.streaming.history import HistoryJob
from tickloom.streaming.producer import start_producer
from tickloom.streaming.runtime import (
    AVAILABLE_NOW_TRIGGER,
    Batch,
    Trigger,
    processing_time_trigger,
)
from tickloom.streaming.window_stats import WindowStatsJob, run_feed
from tickloom.workspace import new_temp_path

log = logging.getLogger(__name__)

CommandHandler = Callable[[SparkSession, argparse.Namespace], None]
ArgumentAdder = Callable[[argparse.ArgumentParser], None]


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish landed quote responses as tick messages."""
    responses = stream_parquet(spark, args.source, schemas.RESPONSE_SCHEMA)
    topic = open_topic(args.destination, args.topic, args.retries)
    start_producer(
        responses, topic, args.output, _build_trigger(args)
    ).awaitTermination()


def window_stats(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep mean, highest and lowest price per symbol in sliding windows."""
    windows = Windows(args.window_seconds, args.slide_seconds, args.delay_seconds)
    topic = open_topic(args.source, args.topic)
    options = (args.console, args.log_progress, args.max_ahead_seconds)
    job = WindowStatsJob(
        spark,
        topic,
        args.checkpoint,
        args.checkpoint_mode,
        _intake(args),
        windows,
        *options,
    )
    log.info("Statistics are kept in %s", job.table.path)
    job.start(_build_trigger(args)).awaitTermination()


def feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the producer and the window job together."""
    responses = stream_parquet(spark, args.source, schemas.RESPONSE_SCHEMA)
    run_feed(
        responses,
        open_topic(args.destination, args.topic, args.retries),
        args.output,
        _build_trigger(args),
    )


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print a topic's records as the window job decodes them."""
    folder = new_temp_path(spark, "watch")
    consumer = Consumer(
        spark, open_topic(args.source, args.topic), _intake(args), folder
    )

    def show_decoded(batch: Batch) -> None:
        replace(batch, rows=decode_records(batch.rows)).print(args.rows)

    consumer.start(
        show_decoded, f"{folder}/checkpoint", _build_trigger(args)
    ).awaitTermination()


def drain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy a topic's backlog to a table in batches of a limited number of records, each record once."""
    job = RawIngestJob(
        spark, open_topic(args.source, args.topic), args.output, _intake(args)
    )
    job.start(AVAILABLE_NOW_TRIGGER, args.max_batches).awaitTermination()
    log.info("%d batches are in %s", job.last_batch_no, job.table.path)


def positions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print how far a job has read each partition of a folder topic, what waits, and what it can no longer get."""
    topic = FolderTopic(args.source, args.topic)
    saved = read_committed_offsets(spark, args.checkpoint)
    with topic.reading(spark):
        print_rows(
            report_consumer_positions(topic.read(spark), saved).orderBy("log_partition")
        )


def history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a topic's newest ticks in a rolling history."""
    job = HistoryJob(
        spark,
        open_topic(args.source, args.topic),
        args.output,
        args.history_size,
        _intake(args),
    )
    job.start(_build_trigger(args)).awaitTermination()


def dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a rolling history and a table for each of the dashboard's views."""
    topic = open_topic(args.source, args.topic)
    job = DashboardJob(
        spark, topic, args.output, args.history_size, args.symbols, _intake(args)
    )
    job.start(_build_trigger(args)).awaitTermination()


def controls(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print or change a dashboard's history size and selection. A running job obeys from its next batch on."""
    print(
        json.dumps(
            asdict(
                DashboardSettingsStore(spark, args.dashboard).change(
                    args.history_size, args.symbols
                )
            )
        )
    )


def changes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish, for every delivery of ticks, the symbols whose latest tick it changed."""
    stored = (
        read_parquet(spark, args.history, schemas.TICK_SCHEMA) if args.history else None
    )
    arrivals = stream_parquet(spark, args.source, schemas.ARRIVAL_SCHEMA)
    ChangeFeedJob(spark, args.output, stored).start(
        arrivals, _build_trigger(args)
    ).awaitTermination()


def archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land a topic in a tick archive split by day, and its other records in a quarantine."""
    job = ArchiveJob(
        spark, open_topic(args.source, args.topic), args.output, _intake(args)
    )
    job.start(_build_trigger(args)).awaitTermination()


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge Parquet ticks into an archive, and bring its window statistics up to date."""
    stored = TickArchive(spark, args.archive)
    stored.merge(valid_ticks(read_parquet(spark, args.ticks, schemas.TICK_SCHEMA)))
    if args.window_stats:
        IncrementalWindowStats(stored, args.window_stats).catch_up()


def trim(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply retention to an archive, and list the folders that it no longer needs."""
    stored = TickArchive(spark, args.archive)
    print_rows(stored.trim(args.keep_hours * HOUR).orderBy("event_date"))
    _print_unused_folders(stored)


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite an archive's fragmented days as few sorted files, and list the folders that it no longer needs."""
    stored = TickArchive(spark, args.archive)
    print_rows(compaction.compact(stored, args.rows_per_file).orderBy("event_date"))
    _print_unused_folders(stored)


def summary(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print price statistics over the last minutes of an archive, reading only its end."""
    print_rows(
        TickArchive(spark, args.archive).trailing_summary(
            args.symbols, args.span_seconds
        )
    )


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish Parquet ticks as messages again."""
    ticks = deduplicate_ticks(
        finite_ticks(read_parquet(spark, args.ticks, schemas.TICK_SCHEMA))
    )
    publish_backfill(
        open_topic(args.destination, args.topic, args.retries),
        encode_ticks(ticks),
        args.name,
    )


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a dataset folder."""
    result = discover_queries()[args.name](spark, args.data_dir)
    if args.output:
        write_parquet(result, args.output)
    else:
        print_rows(result, args.rows)


def show(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the first rows of a table that a job keeps."""
    print_rows(Table(spark, args.table).read(), args.rows)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickloom", description="Price-tick analytics on Apache Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: CommandHandler, *shared: ArgumentAdder) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        for add_options in shared:
            add_options(sub)
        return sub

    for run in (publish, feed):
        sub = command(run, _sending, _running, _output)
        sub.add_argument(
            "--source",
            required=True,
            help="folder in which Parquet files of responses land",
        )

    sub = command(window_stats, _reading, _running)
    checkpoint = os.getenv("CHECKPOINT_LOCATION")
    sub.add_argument(
        "--checkpoint",
        default=checkpoint,
        required=not checkpoint,
        help="root of the job's folders",
    )
    sub.add_argument(
        "--checkpoint-mode",
        default=os.getenv("CHECKPOINT_MODE", "fresh"),
        help="reuse, or else fresh (the default)",
    )
    sub.add_argument(
        "--console", action="store_true", help="print the rows that each batch changed"
    )
    sub.add_argument(
        "--log-progress",
        action="store_true",
        help="keep a table of late rows and open windows per batch",
    )
    sub.add_argument(
        "--window-seconds",
        type=_seconds,
        default=Windows.length,
        help="length of a window",
    )
    sub.add_argument(
        "--slide-seconds",
        type=_seconds,
        default=Windows.slide,
        help="time between window starts",
    )
    sub.add_argument(
        "--delay-seconds",
        type=_seconds,
        default=Windows.delay,
        help="how long a past window stays open",
    )
    sub.add_argument(
        "--max-ahead-seconds",
        type=_seconds,
        help="leave out ticks dated further after their appending",
    )

    command(watch, _reading, _running).add_argument(
        "--rows", type=int, help="rows to print per batch; all by default"
    )
    sub = command(drain, _reading, _output)
    sub.add_argument(
        "--max-batches",
        type=int,
        help="stop after so many batches; the next run carries on",
    )
    sub.set_defaults(starting="earliest", max_per_batch=RECORDS_PER_POLL)
    sub = command(positions)
    sub.add_argument(
        "checkpoint", help="the folder named checkpoint within the job's folder"
    )
    sub.add_argument("--source", required=True, help="the folder of records")
    _add_topic_args(sub)
    sub = command(history, _reading, _running, _output)
    sub.add_argument(
        "--history-size",
        type=int,
        default=HISTORY_LIMIT,
        help="ticks to keep (default: %(default)s)",
    )
    command(dashboard, _reading, _running, _output, _controls)
    command(controls, _controls).add_argument(
        "dashboard", help="the dashboard's folder"
    )

    sub = command(changes, _running, _output)
    sub.add_argument(
        "--source", required=True, help="folder in which Parquet files of arrivals land"
    )
    sub.add_argument(
        "--history", help="Parquet ticks that give the snapshot of the first start"
    )
    command(archive, _reading, _running, _output).set_defaults(starting="earliest")

    sub = command(merge)
    sub.add_argument("ticks", help="Parquet file or folder of ticks")
    sub.add_argument("archive", help="the archive's folder; it is created if need be")
    sub.add_argument("--window-stats", help="folder of the window statistics")

    sub = command(trim, _archive)
    sub.add_argument(
        "--keep-hours",
        type=float,
        default=DAY / HOUR,
        help="hours to keep before the newest tick",
    )

    sub = command(compact, _archive)
    sub.add_argument(
        "--rows-per-file",
        type=int,
        default=compaction.ROWS_PER_FILE,
        help="default: %(default)s",
    )

    sub = command(summary, _archive)
    sub.add_argument(
        "--symbols",
        nargs="*",
        default=[],
        help="symbols to show; all if none are named",
    )
    sub.add_argument(
        "--span-seconds",
        type=_seconds,
        default=SUMMARY_SPAN,
        help="how far back from the newest tick",
    )

    sub = command(backfill, _sending)
    sub.add_argument("ticks", help="Parquet file or folder of ticks")
    sub.add_argument(
        "--name", help="makes a folder refuse a second backfill of this name"
    )

    sub = command(query, _rows)
    sub.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    sub.add_argument("data_dir", help="folder with the feed's tables")
    sub.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of printing it",
    )

    command(show, _rows).add_argument("table", help="the table's folder")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except JobStopped as reason:
        raise SystemExit(str(reason)) from reason


def _topic(parser: argparse.ArgumentParser, place: str) -> None:
    brokers = KAFKA_SCHEME + os.getenv("KAFKA_BOOTSTRAP_SERVERS", DEFAULT_SERVERS)
    parser.add_argument(
        place,
        default=brokers,
        help="kafka://host:port or a folder of records (default: %(default)s)",
    )
    _add_topic_args(parser)


def _add_topic_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--topic",
        default=os.getenv("KAFKA_TOPIC", DEFAULT_TOPIC),
        help="default: %(default)s",
    )


def _sending(parser: argparse.ArgumentParser) -> None:
    _topic(parser, "--destination")
    parser.add_argument(
        "--retries",
        type=int,
        default=DEFAULT_RETRIES,
        help="retries of a failed send to Kafka",
    )


def _reading(parser: argparse.ArgumentParser) -> None:
    _topic(parser, "--source")
    parser.add_argument(
        "--starting",
        default=os.getenv("KAFKA_STARTING_OFFSETS", Intake.starting),
        help="where a new checkpoint starts: earliest, latest, an ISO time or JSON offsets (default: %(default)s)",
    )
    parser.add_argument(
        "--max-per-batch",
        type=int,
        help="most records per batch (default: %(default)s)",
    )
    parser.add_argument(
        "--oldest-first",
        action="store_true",
        help="fill such batches by age, not by turns",
    )
    parser.add_argument(
        "--max-files", type=int, help="most whole files of a folder per batch, instead"
    )
    parser.add_argument(
        "--fail-on-data-loss",
        action=argparse.BooleanOptionalAction,
        default=os.getenv("KAFKA_FAIL_ON_DATA_LOSS", "false").lower() == "true",
        help="stop when records have expired before they were read",
    )


def _running(parser: argparse.ArgumentParser) -> None:
    pace = parser.add_mutually_exclusive_group()
    pace.add_argument(
        "--once", action="store_true", help="process what is there and stop"
    )
    pace.add_argument(
        "--every-seconds",
        type=_seconds,
        default=timedelta(0),
        help="time between batch starts",
    )


def _output(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", required=True, help="folder for the job's checkpoint and tables"
    )


def _controls(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--history-size",
        type=int,
        help=f"ticks to keep; as before, or at first {HISTORY_LIMIT}",
    )
    parser.add_argument(
        "--symbols",
        nargs="*",
        help="symbols to show, or all if none follow; by default as before",
    )


def _archive(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("archive", help="the archive's folder")


def _rows(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--rows", type=int, default=40, help="rows to print")


def _seconds(text: str) -> timedelta:
    return float(text) * SECOND


def _build_trigger(args: argparse.Namespace) -> Trigger:
    return (
        AVAILABLE_NOW_TRIGGER
        if args.once
        else processing_time_trigger(args.every_seconds)
    )


def _intake(args: argparse.Namespace) -> Intake:
    return Intake(
        args.starting,
        args.max_per_batch,
        args.fail_on_data_loss,
        args.max_files,
        args.oldest_first,
    )


def _print_unused_folders(stored: TickArchive) -> None:
    for folder in stored.table.unused_folders():
        print(f"unused: {folder}")
