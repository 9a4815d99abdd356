"""SparkSession creation and temporary configuration defaults."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# Spark's default, INT96, has no min/max statistics, so time filters could not skip row groups.
PARQUET_DEFAULTS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Clean up a DataFrame's checkpoint files once it is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column slows down jobs that build a plan for each batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **PARQUET_DEFAULTS,
}


def build_session(
    name: str = "tickloom",
    master: str | None = None,
    options: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session that defaults to UTC. If `master` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName(name).config(
        map={**SESSION_DEFAULTS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def with_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `defaults` for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, for use where Spark cannot coalesce small partitions later.

    If unset in local mode, use one partition per core, as Spark's default of 200 would mostly add overhead.
    """
    sc = spark.sparkContext
    if spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None and sc.master.startswith(
        "local"
    ):
        return sc.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))
