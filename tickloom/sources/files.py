"""Path utilities and Parquet I/O for any Hadoop-compatible file system configured in Spark."""

import json
import re
import time
import uuid
from collections.abc import Callable, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tickloom.session import PARQUET_DEFAULTS, with_defaults


class Location:
    """A file or directory accessed via Hadoop's FileSystem API, so `hdfs://` and `s3a://` paths work like local ones."""

    def __init__(self, spark: SparkSession, path: str, fs: Any = None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = fs or self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}", self._system)

    def uri(self) -> str:
        """Return the fully qualified URI, for use outside Hadoop."""
        return self._system.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those Spark treats as hidden. Empty if the directory is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching the glob `pattern`. Fast even for large directories."""
        matches = self._system.globStatus((self / pattern)._path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._system.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def read(self) -> bytes:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_json(self) -> Any:
        return json.loads(self.read())

    def create(self, content: bytes) -> None:
        """Write `content` to this file, which must not already exist."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def create_json(self, value: Any) -> Callable[[], None]:
        """Write `value` as JSON atomically, so readers never see a partial file, and return a callback that deletes it.

        The file must not already exist.
        """
        temp_file = Location(
            self.spark,
            f"{self.path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}",
            self._system,
        )
        temp_file.create(json.dumps(value).encode())
        temp_file.rename(self)
        return lambda: self._system.delete(self._path, False)

    def rename(self, target: "Location") -> None:
        """Move this file or directory to `target`, which must not exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(
                f"Cannot move {self.path} to {target.path}; is another writer at work?"
            )

    def land(self, target: "Location") -> None:
        """Atomically publish this completed directory at `target` for streaming readers, with file mtimes set to now."""
        now_ms = time.time_ns() // 1_000_000
        for name in self.names():
            self._system.setTimes((self / name)._path, now_ms, -1)
        self.rename(target)


class ManagedFolder(Location):
    """A new, uniquely named directory. These are the only directories the library deletes."""

    def __init__(self, parent: Location, prefix: str):
        self.name = f"{prefix}{uuid.uuid4().hex}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}", parent._system)

    def discard(self, subpath: str | None = None) -> None:
        """Delete the directory, or only `subpath` within it. The directory is removed once no visible entries remain."""
        if subpath:
            self._system.delete((self / subpath)._path, True)
        if not subpath or not self.names():
            self._system.delete(self._path, True)


def write_parquet(
    rows: DataFrame, path: str, partition_by: str | None = None, **options: Any
) -> None:
    """Write `rows` as Parquet to a new directory. If `path` exists, fail without modifying it."""
    writer = rows.write.partitionBy(partition_by) if partition_by else rows.write
    with with_defaults(rows.sparkSession, PARQUET_DEFAULTS):
        writer.options(**options).parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: Any) -> DataFrame:
    """Read a Parquet file or directory with an explicit schema."""
    return spark.read.schema(schema).parquet(path)


def filter_existing_files(spark: SparkSession, uris: Sequence[str]) -> list[str]:
    """Decode the `uris` reported by Spark and return the paths that still exist. All must be on one file system."""
    paths = [unquote(uri) for uri in uris]
    fs = Location(spark, paths[0])._system if paths else None
    return [path for path in paths if Location(spark, path, fs).exists()]


def read_files(spark: SparkSession, paths: Sequence[str], schema: Any) -> DataFrame:
    """Read exactly the given Parquet files, escaping any glob characters in their paths."""
    return spark.read.schema(schema).parquet(
        *(re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths)
    )


def save(rows: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write `rows` to a new directory and read them back in the original column order."""
    write_parquet(rows, path, partition_by)
    saved_df = read_parquet(rows.sparkSession, path, rows.schema)
    return saved_df.select(*(f"`{name.replace('`', '``')}`" for name in rows.columns))


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    max_files: int | None = None,
    skip_missing: bool = False,
) -> DataFrame:
    """Stream the Parquet files under `path`, oldest first, with at most `max_files` per micro-batch."""
    options = {"recursiveFileLookup": True, "ignoreMissingFiles": skip_missing}
    if max_files is not None:
        options["maxFilesPerTrigger"] = max_files
    return spark.readStream.schema(schema).options(**options).parquet(path)


def empty_dataframe(spark: SparkSession, schema: Any) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)
