"""Versioned Parquet tables that support reads concurrent with updates."""

import time
from collections import Counter, deque
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from datetime import timedelta
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom.sources.files import (
    Location,
    ManagedFolder,
    empty_dataframe,
    write_parquet,
)

READER_GRACE_PERIOD = timedelta(minutes=10)
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Once a partition has this many folders smaller than SMALL_FOLDER_BYTES, they are compacted into one.
MAX_SMALL_FOLDERS = 30
SMALL_FOLDER_BYTES = 128 * 2**20

# Maps each Parquet folder's path, relative to `data`, to its size in bytes.
FolderSizes = dict[str, int]


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its Parquet folders and the writer's commit metadata (`notes`).

    If the writer numbers its commits with the `load` metadata key, `loads` maps each folder to its latest load number.
    """

    number: int = 0
    folders: FolderSizes = field(default_factory=dict)
    schema: dict | None = None
    notes: dict[str, Any] = field(default_factory=dict)
    loads: dict[str, int] = field(default_factory=dict)

    @property
    def file_name(self) -> str:
        return f"{self.number:012d}.json"


class Table:
    """A table of Parquet folders under `path/data`. The latest manifest in `path/versions` lists the active ones.

    A commit writes new folders and then creates the next manifest, so it is atomic and an interrupted write
    cannot corrupt the table. Only one writer at a time is supported. Keyword `metadata` is committed
    atomically with the data; streaming jobs use it to detect a replayed batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self._schema = schema
        self._partition_by = partition_by
        self._data = Location(spark, f"{path}/data")
        self._versions = Location(spark, f"{path}/versions")
        self._written: dict[str, Callable[[], None]] = {}
        self._superseded: deque[tuple[float, Callable[[], None]]] = deque()

    def version(self) -> TableVersion:
        """Return the current version. Its number is 0 before the first write."""
        latest_manifest = self._versions.last_name("[0-9]*.json")
        return (
            TableVersion(**(self._versions / latest_manifest).read_json())
            if latest_manifest
            else TableVersion()
        )

    def note(self, key: str, default: Any = None) -> Any:
        return self.version().notes.get(key, default)

    def partitions(self) -> set[str]:
        """Return the values of the non-empty partitions as strings."""
        return {_get_partition_value(folder) for folder in self.version().folders}

    def read(
        self, partitions: Collection[str] | None = None, after_load: int = -1
    ) -> DataFrame:
        """Read the current snapshot, optionally limited to `partitions`. Later commits do not affect the result.

        Folders with no data newer than `after_load` are pruned from the scan.
        """
        version = self.version()
        if version.schema is None and self._schema is None:
            raise FileNotFoundError(f"There is no table at {self.path}.")
        schema = self._schema or StructType.fromJson(version.schema)
        pruned_folders = {
            folder for folder, load in version.loads.items() if load <= after_load
        }
        return self._scan(
            _exclude_folders(
                _filter_by_partitions(version.folders, partitions), pruned_folders
            ),
            schema,
        )

    def append(self, rows: DataFrame, **metadata: Any) -> None:
        """Append `rows` to the table."""
        self.replace(rows, [], **metadata)

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        options: dict | None = None,
        **metadata: Any,
    ) -> None:
        """Overwrite the table, or only the given `partitions`, with `rows`.

        Rows that belong to other partitions are appended. `options` are passed to the Parquet writer.
        """
        version = self.version()
        retained_folders = _exclude_folders(
            version.folders, _filter_by_partitions(version.folders, partitions)
        )
        self._publish(
            version,
            retained_folders | self._write(rows, **(options or {})),
            rows,
            metadata,
        )
        self._gather_small_folders()

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        reassign_partitions: Callable[[DataFrame], DataFrame] = lambda df: df,
        **metadata: Any,
    ) -> None:
        """Upsert `rows` on `keys`, rewriting only the partitions that the new rows belong to.

        `reassign_partitions` can move existing rows from those partitions to others, where they are appended.
        """
        version = self.version()
        new_folders = self._write(rows)
        if affected_folders := _filter_by_partitions(
            version.folders, {_get_partition_value(folder) for folder in new_folders}
        ):
            existing_df = reassign_partitions(self._scan(affected_folders, rows.schema))
            updates_df = self._scan(new_folders, rows.schema)
            new_folders |= self._write(
                existing_df.join(
                    updates_df,
                    [existing_df[key].eqNullSafe(updates_df[key]) for key in keys],
                    "left_anti",
                )
            )
        self._publish(
            version,
            _exclude_folders(version.folders, affected_folders) | new_folders,
            rows,
            metadata,
        )
        self._gather_small_folders()

    def vacuum(self, grace: timedelta = READER_GRACE_PERIOD) -> None:
        """Delete files written by this instance that were superseded at least `grace` ago."""
        while (
            self._superseded
            and self._superseded[0][0] <= time.monotonic() - grace.total_seconds()
        ):
            self._superseded.popleft()[1]()

    def unused_folders(self) -> list[str]:
        """Return data folders unreferenced by the current version. The owner must delete those from earlier runs."""
        active_folders = self.version().folders
        all_folders = (
            folder for name in self._data.names() for folder in self._leaves(name)
        )
        return [
            f"{self._data.path}/{folder}"
            for folder in all_folders
            if folder not in active_folders
        ]

    def _gather_small_folders(self) -> None:
        """Compact the small files left by repeated commits. The latest load is kept separate for incremental reads."""
        version = self.version()
        latest_load_folders = {
            folder
            for folder, load in version.loads.items()
            if load == version.notes["load"]
        }
        small_folders = {
            folder: size
            for folder, size in _exclude_folders(
                version.folders, latest_load_folders
            ).items()
            if size < SMALL_FOLDER_BYTES
        }
        partitions_to_compact = [
            name
            for name, count in Counter(map(_get_partition_value, small_folders)).items()
            if count >= MAX_SMALL_FOLDERS
        ]
        if folders_to_compact := _filter_by_partitions(
            small_folders, partitions_to_compact
        ):
            rows = self._scan(folders_to_compact, StructType.fromJson(version.schema))
            rows = rows.coalesce(
                1 + sum(folders_to_compact.values()) // SMALL_FOLDER_BYTES
            )
            new_folders = self._write(rows)
            if version.loads:
                version.loads.update(
                    dict.fromkeys(
                        new_folders,
                        max(version.loads[folder] for folder in folders_to_compact),
                    )
                )
            self._publish(
                version,
                _exclude_folders(version.folders, folders_to_compact) | new_folders,
                rows,
                {},
            )

    def _scan(self, folders: FolderSizes, schema: Any) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self._data.path)
        return reader.parquet(
            *(f"{self._data.path}/{folder}" for folder in folders)
        ).drop("write_id")

    def _write(self, rows: DataFrame, **options: Any) -> FolderSizes:
        target = ManagedFolder(self._data, "write_id=w")
        write_parquet(rows, target.path, self._partition_by, **options)
        folders = self._leaves(target.name)
        for folder in folders:
            self._written[folder] = partial(target.discard, folder.partition("/")[2])
        if not folders:
            target.discard()
        return {folder: (self._data / folder).size() for folder in folders}

    def _leaves(self, name: str) -> list[str]:
        entries = (self._data / name).names()
        partitions = [f"{name}/{entry}" for entry in entries if "=" in entry]
        return partitions or ([name] if entries else [])

    def _publish(
        self,
        previous: TableVersion,
        folders: FolderSizes,
        rows: DataFrame,
        metadata: dict[str, Any],
    ) -> None:
        metadata = previous.notes | metadata
        if (
            previous.number
            and folders == previous.folders
            and metadata == previous.notes
        ):
            return
        loads = (
            {folder: previous.loads.get(folder, metadata["load"]) for folder in folders}
            if "load" in metadata
            else {}
        )
        version = TableVersion(
            previous.number + 1, folders, rows.schema.jsonValue(), metadata, loads
        )
        self._written[version.file_name] = (
            self._versions / version.file_name
        ).create_json(asdict(version))
        for name in (
            {previous.file_name, *previous.folders} - set(folders)
        ) & self._written.keys():
            self._superseded.append((time.monotonic(), self._written.pop(name)))
        self.vacuum()


def _get_partition_value(folder: str) -> str:
    return folder.partition("/")[2].partition("=")[2]


def _filter_by_partitions(
    folders: FolderSizes, partitions: Collection[str] | None
) -> FolderSizes:
    return {
        name: size
        for name, size in folders.items()
        if partitions is None or _get_partition_value(name) in partitions
    }


def _exclude_folders(folders: FolderSizes, excluded: Collection[str]) -> FolderSizes:
    return {name: size for name, size in folders.items() if name not in excluded}
