"""Read batch metadata from a streaming checkpoint and validate its settings."""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql.functions import col

from tickloom.errors import CheckpointMismatchError
from tickloom.sources.files import Location


class Checkpoint(Location):
    """A checkpoint folder. Spark logs each batch before running it, as a version header followed by JSON lines."""

    def claim(self, settings: Mapping[str, Any]) -> bool:
        """Save `settings` to a new checkpoint and return False, or validate them against the saved ones and return True.

        Spark accepts any state with matching column types, so it would add ticks to windows of a different duration.
        """
        manifest = self / "settings.json"
        hint = "Start with the settings that it was made with, or start afresh."
        if not manifest.exists():
            if self.has_progress():
                raise CheckpointMismatchError(
                    f"The checkpoint {self.path} holds progress but no settings. Start afresh."
                )
            manifest.create_json(settings)
            return False
        saved_settings = manifest.read_json()
        mismatched_keys = [
            key for key, value in settings.items() if saved_settings.get(key) != value
        ]
        if mismatched_keys:
            details = "; ".join(
                f"{key} is {saved_settings.get(key)} there, not {settings[key]}"
                for key in mismatched_keys
            )
            raise CheckpointMismatchError(
                f"The checkpoint {self.path} does not fit: {details}. {hint}"
            )
        return True

    def has_progress(self) -> bool:
        """Return whether any batch has been started."""
        return bool((self / "offsets").last_name("[0-9]*"))

    def watermark_micros(self, batch_id: int) -> int | None:
        """Return the watermark at the start of a batch, or None if it was not yet set."""
        millis = (
            self._entries(f"offsets/{batch_id}")[0]["batchWatermarkMs"]
            if batch_id >= 0
            else 0
        )
        return 1000 * millis or None

    def files(self, batch_id: int) -> list[str]:
        """Return the URIs of a batch's input files. Assumes the stream has a single file source."""
        previous_offset, current_offset = (
            self._source_batch(query_batch_id)
            for query_batch_id in (batch_id - 1, batch_id)
        )
        return [
            uri
            for source_batch_id in range(previous_offset + 1, current_offset + 1)
            for uri in self._source_files(source_batch_id)
        ]

    def _source_batch(self, batch_id: int) -> int:
        entries = self._entries(f"offsets/{batch_id}") if batch_id >= 0 else []
        return entries[1]["logOffset"] if len(entries) > 1 else -1

    def _source_files(self, source_batch_id: int) -> list[str]:
        """Return the file URIs logged for a source batch.

        Spark periodically compacts the whole log into one file, which is too large to load on the driver.
        """
        if (self / f"sources/0/{source_batch_id}").exists():
            return [
                entry["path"] for entry in self._entries(f"sources/0/{source_batch_id}")
            ]
        entries_df = self.spark.read.schema("path string, batchId long").json(
            f"{self.path}/sources/0/{source_batch_id}.compact"
        )
        return [
            entry.path
            for entry in entries_df.where(col("batchId") == source_batch_id).collect()
        ]

    def _entries(self, name: str) -> list[dict]:
        return [
            json.loads(line)
            for line in (self / name).read().splitlines()
            if line.startswith(b"{")
        ]
