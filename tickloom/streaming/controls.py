"""Dashboard settings, persisted in the dashboard folder so that any process can update them and they survive restarts."""

from collections.abc import Iterable
from dataclasses import dataclass, field, replace

from pyspark.sql import SparkSession

from tickloom.operators.history import HISTORY_LIMIT
from tickloom.sources.journal import Journal
from tickloom.streaming.runtime import Batch


@dataclass(frozen=True)
class DashboardSettings:
    """The history size in ticks and the symbol filter for the views. An empty filter selects all symbols."""

    history_size: int = HISTORY_LIMIT
    symbols: list[str] = field(default_factory=list)
    version: int = 0


class DashboardSettingsStore:
    """Versioned settings store for the dashboard in `folder`. Version 0 holds the defaults."""

    def __init__(self, spark: SparkSession, folder: str):
        self._versions = Journal(spark, f"{folder}/controls")
        self._last_batch = Journal(spark, f"{folder}/controls/applied")

    def read(self, version: int | None = None) -> DashboardSettings:
        """Return the settings at `version`, defaulting to the latest."""
        version = self._versions.last_number() if version is None else version
        return DashboardSettings(
            **(self._versions.entry(version) or {}), version=version
        )

    def change(
        self, history_size: int | None = None, symbols: Iterable[str] | None = None
    ) -> DashboardSettings:
        """Update the given fields and return the full settings. Retries on a write conflict, so both updates apply."""
        if history_size is not None and history_size < 1:
            raise ValueError("A history keeps at least one tick.")
        updates = {
            "history_size": history_size,
            "symbols": None if symbols is None else sorted(set(symbols)),
        }
        current = self.read()
        updated = replace(
            current,
            **{name: value for name, value in updates.items() if value is not None},
        )
        if updated == current:
            return current
        try:
            self._versions.write(
                current.version + 1, {name: getattr(updated, name) for name in updates}
            )
        except FileExistsError:
            return self.change(**updates)
        return replace(updated, version=current.version + 1)

    def for_batch(self, batch: Batch) -> DashboardSettings:
        """Return the settings as of the first attempt of `batch`. The version is recorded to make replays deterministic."""
        last_applied = self._last_batch.last()
        if last_applied and last_applied["batch"] == batch.progress:
            return self.read(last_applied["version"])
        settings = self.read()
        self._last_batch.supersede(
            {"batch": batch.progress, "version": settings.version}
        )
        return settings
