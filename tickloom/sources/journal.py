"""Durable storage for small pieces of job state, such as offsets and control settings."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from tickloom.sources.files import Location


class Journal:
    """A directory of JSON entries numbered from 1. Writes are atomic, so other processes can read concurrently."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Location(spark, path)
        self._delete_own_last: Callable[[], None] = lambda: None

    def last_number(self) -> int:
        """Return the latest entry number, or 0 if the journal is empty."""
        return int((self._folder.last_name("[0-9]*.json") or "0").removesuffix(".json"))

    def entry(self, number: int) -> Any:
        """Return the entry with the given `number`, or None if `number` is 0."""
        return self._file(number).read_json() if number else None

    def last(self) -> Any:
        return self.entry(self.last_number())

    def write(self, number: int, value: Any) -> None:
        """Write a permanent entry. Raise FileExistsError if another writer has already used `number`."""
        self._file(number).create_json(value)

    def supersede(self, value: Any) -> None:
        """Append an entry, then delete the one written by this instance's previous `supersede` call."""
        delete_previous = self._delete_own_last
        self._delete_own_last = self._file(self.last_number() + 1).create_json(value)
        delete_previous()

    def _file(self, number: int) -> Location:
        return self._folder / f"{number:012d}.json"
