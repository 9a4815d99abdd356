"""Helpers for building small test inputs and collecting results."""

import json
import uuid
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas

START = datetime(2024, 1, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "array<string>": pa.list_(pa.string()),
}


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[type_name])
        for name, type_name in (column.split() for column in schema.split(", "))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_ticks_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build ticks from `(symbol, price, seconds)` tuples, with sequential offsets in log partition 0."""
    return make_df(
        spark,
        schemas.TICK_SCHEMA,
        [(*row[:2], at(row[2]), 0, offset) for offset, row in enumerate(rows)],
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving their order, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def message(symbol: str | None, price: object, seconds: float) -> bytes:
    event_time = at(seconds).replace(tzinfo=None).isoformat()
    return json.dumps(
        {"symbol": symbol, "price": price, "event_time": event_time}
    ).encode()


def land(folder: Path, schema: str, rows: Iterable[tuple]) -> Path:
    """Atomically add one Parquet file to a streaming source directory."""
    folder.mkdir(parents=True, exist_ok=True)
    temp_path = folder / "_draft"
    pq.write_table(make_arrow_table(schema, rows), temp_path)
    return temp_path.rename(folder / f"{uuid.uuid4().hex}.parquet")


def write_payloads(
    folder: Path,
    payloads: Iterable[bytes | None],
    first_offset: int = 0,
    topic: str = "raw_events",
) -> Path:
    records = [
        (topic, 0, offset, START, payload)
        for offset, payload in enumerate(payloads, first_offset)
    ]
    return land(folder, schemas.RECORD_SCHEMA, records)


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Simulate a crash between a batch's writes and its checkpoint commit, so that Spark replays the batch."""
    commit_files = list((checkpoint_dir / "commits").iterdir())
    last_batch_id = str(
        max(int(file.name) for file in commit_files if file.name.isdigit())
    )
    for file in commit_files:
        if file.name.lstrip(".").partition(".")[0] == last_batch_id:
            file.unlink()


def list_parquet_files(folder: Path) -> set[Path]:
    return set(folder.rglob("*.parquet"))


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the mtime of every file under `folder`, for detecting modified, added or deleted files."""
    return {
        file: file.stat().st_mtime_ns for file in folder.rglob("*") if file.is_file()
    }


def count_scanned_rows(df: DataFrame) -> int:
    """Execute `df` and return the number of rows output by its file scans. The plan must not contain a shuffle."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        leaves.apply(i).metrics().apply("numOutputRows").value()
        for i in range(leaves.size())
    )
