"""Shared storage for intermediate results that survives executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit, octet_length, to_json

from tickloom.sources.files import Location, ManagedFolder, save

MAX_BROADCAST_BYTES = 64 * 2**20

_STEPS_FOLDER: ContextVar[str | None] = ContextVar("steps_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    A single-machine session that names none gets a temporary folder for the life of the process.
    A cluster has to name one, as its executors cannot see each other's disks.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="tickloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder so the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    checkpoint_dir = get_shared_folder(rows.sparkSession)
    if urlparse(checkpoint_dir).path not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read them back, truncating lineage and giving Spark accurate size statistics.

    Use this instead of `truncate_lineage` for iterative self-joins. A checkpoint inherits its plan's size
    estimate, and each self-join squares that estimate until query planning takes far longer than execution.
    """
    return save(
        rows,
        f"{_STEPS_FOLDER.get() or get_shared_folder(rows.sparkSession)}/step-{uuid.uuid4().hex[:12]}",
    )


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the files written by `materialize_to_parquet` within this context.

    Results needed afterwards must be stored elsewhere.
    """
    steps_folder = ManagedFolder(Location(spark, get_shared_folder(spark)), "steps-")
    token = _STEPS_FOLDER.set(steps_folder.path)
    try:
        yield
    finally:
        _STEPS_FOLDER.reset(token)
        steps_folder.discard()


def broadcast_if_small(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Checkpoint `rows` and add a broadcast hint if the estimated size is at most `max_bytes`.

    Spark cannot tell at planning time that an aggregate will be small, and starts shuffling the other side of the join.
    Larger results use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    rows = truncate_lineage(rows)
    return broadcast(rows) if estimate_size_bytes(rows) <= max_bytes else rows


def estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate the in-memory broadcast size of `rows` in bytes. Scans the data once."""
    string_binary_sizes = [
        octet_length(name)
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary")
    ]
    # A nested value takes at most eight bytes in memory and at least two characters in JSON, hence the factor of 4.
    nested_sizes = [
        4 * octet_length(to_json(name)) for name, dtype in rows.dtypes if "<" in dtype
    ]
    fixed_size = lit(8 * (len(rows.columns) + 2)).cast("long")
    return (
        rows.select(
            F.sum(
                sum(
                    (
                        coalesce(size, lit(0))
                        for size in string_binary_sizes + nested_sizes
                    ),
                    fixed_size,
                )
            )
        ).first()[0]
        or 0
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across multiple actions, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
