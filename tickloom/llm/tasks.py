"""Helpers for running this package's NumPy and Arrow code in Spark tasks."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tickloom
from tickloom.llm.arrays import release_memory
from tickloom.llm.texts import iter_chunks
from tickloom.session import with_defaults
from tickloom.sources.files import Location, ManagedFolder, save
from tickloom.workspace import (
    broadcast_if_small,
    new_temp_path,
    materialize_to_parquet,
    get_shared_folder,
)

Columns = Mapping[str, Any]
Batches = Iterator[pa.RecordBatch]

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_TASKS = 2**16
# Number of low bits in which `monotonically_increasing_id` stores the row number within a partition.
_ROW_BITS = 33
_SHIPPED_CONTEXTS: weakref.WeakSet = weakref.WeakSet()


def select_id_and_text(
    docs: DataFrame, *extra_columns: Column | str, carry: Sequence[str] = ()
) -> DataFrame:
    """Select only the columns that an operator reads, replacing null texts with empty strings.

    The pass-through columns in `carry` are nested in a struct named `carried` to avoid name collisions with the
    operator's columns.
    """
    text = coalesce(col("text").cast("string"), lit("")).alias("text")
    passthrough = [struct(*carry).alias("carried")] if carry else []
    return docs.select(col("doc_id").cast("long"), text, *extra_columns, *passthrough)


def materialize_stage(
    rows: DataFrame, path: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write `rows` to `path` or the shared folder, clean up the upstream shuffle files, and read the result back."""
    with with_defaults(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return save(rows, path, partition_by) if path else materialize_to_parquet(rows)


@contextmanager
def scratch_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` as a temporary table in the shared folder, and delete the table on exit."""
    folder = ManagedFolder(
        Location(rows.sparkSession, get_shared_folder(rows.sparkSession)), "scratch-"
    )
    try:
        yield materialize_stage(rows, folder.path)
    finally:
        folder.discard()


def with_row_index(rows: DataFrame, name: str, *order: Column | str) -> DataFrame:
    """Add a zero-based row index column `name` that follows `order`, at the cost of one shuffle."""
    sorted_df = materialize_stage(
        rows.orderBy(*order).withColumn(name, monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn("task", shiftright(name, _ROW_BITS))
    offset = (
        F.sum("count").over(Window.orderBy("task"))
        - col("count")
        - shiftleft("task", _ROW_BITS)
    )
    offsets_df = broadcast_if_small(
        sorted_df.groupBy("task").count().select("task", offset.alias("shift"))
    )
    return sorted_df.join(offsets_df, "task").select(
        *rows.columns, (col(name) + col("shift")).alias(name)
    )


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve `uri` to a PyArrow filesystem and path for use inside a task."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def iter_single_rows(batches: Batches) -> Batches:
    """Split `batches` into single-row batches, for processing large rows one at a time."""
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def map_rows(
    docs: DataFrame, work: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `work` to chunks of rows to compute the columns of `schema`, passing `doc_id` and `carried` through."""
    passthrough_types = {
        name: dtype for name, dtype in docs.dtypes if name in ("doc_id", "carried")
    }

    def process_chunks(batches: Batches) -> Iterator[Columns]:
        return (
            {**{name: chunk[name] for name in passthrough_types}, **work(chunk)}
            for chunk in iter_chunks(batches)
        )

    return map_batches(
        docs,
        process_chunks,
        ", ".join(
            [*(f"{name} {dtype}" for name, dtype in passthrough_types.items()), schema]
        ),
    )


def map_batches(
    rows: DataFrame, work: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `work` to the Arrow batches of each partition. It must yield the columns of `schema`, keyed by name."""
    arrow_schema = _prepare_arrow_task(rows.sparkSession, schema)

    def process_partition(batches: Batches) -> Batches:
        release_memory()
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in work(batches)
        )

    return rows.mapInArrow(process_partition, schema)


def map_groups(
    rows: DataFrame, key: str, work: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group `rows` by `key` and apply `work` to each group. The caller must ensure that group sizes are bounded."""
    arrow_schema = _prepare_arrow_task(rows.sparkSession, schema)
    return rows.groupBy(key).applyInArrow(
        lambda group: pa.table(_to_record_batch(work(group), arrow_schema)), schema
    )


def map_shards(
    rows: DataFrame, shards: int, work: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply `work` to the rows of each `shard`, an id less than `shards`.

    Partitions directly by id, since hash partitioning would give some tasks several shards and others none.
    """
    partitioned_df = rows.withColumn("task", col("shard").cast("int")).repartitionById(
        min(max(shards, 1), _MAX_TASKS), "task"
    )
    return map_groups(partitioned_df, "task", work, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    work: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup `left` and `right` by `key` and apply `work` to each pair of groups, as in `map_groups`."""
    arrow_schema = _prepare_arrow_task(left.sparkSession, schema)
    cogrouped = left.groupBy(key).cogroup(right.groupBy(key))
    return cogrouped.applyInArrow(
        lambda left_group, right_group: pa.table(
            _to_record_batch(work(left_group, right_group), arrow_schema)
        ),
        schema,
    )


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    values = (columns[name] for name in schema.names)
    return pa.record_batch(
        [v.combine_chunks() if isinstance(v, pa.ChunkedArray) else v for v in values],
        schema=schema,
    )


def _prepare_arrow_task(spark: SparkSession, schema: str) -> pa.Schema:
    _ship_package(spark)
    # Limit the batch size, as each batch is held twice off-heap. Evaluation is lazy, so the setting has to remain in
    # effect after the operator returns.
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "5m")
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes").lower() == "true"
    )
    return to_arrow_schema(
        StructType.fromDDL(schema), prefers_large_types=use_large_types
    )


def _ship_package(spark: SparkSession) -> None:
    """Ship the package to the executors once per application, so it does not have to be installed on them."""
    sc = spark.sparkContext
    package_root = Path(tickloom.__file__).parent
    if sc in _SHIPPED_CONTEXTS or not package_root.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for file in package_root.rglob("*.py"):
            archive.writestr(
                str(file.relative_to(package_root.parent)), file.read_bytes()
            )
    zip_location = Location(spark, f"{new_temp_path(spark, 'tickloom')}.zip")
    zip_location.create(buffer.getvalue())
    sc.addPyFile(zip_location.uri())
    _SHIPPED_CONTEXTS.add(sc)
