"""Start positions for a new consumer: earliest, latest, explicit offsets or a timestamp."""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickloom.errors import InvalidStartPositionError
from tickloom.functions.positions import Offsets

EARLIEST, LATEST = "earliest", "latest"
# Kafka's sentinel values for a partition's earliest and latest offsets.
EARLIEST_OFFSET, LATEST_OFFSET = -2, -1

_EPOCH = datetime.fromtimestamp(0, UTC)
_START_FORMATS_HELP = """earliest, latest, a time such as 2025-03-09T12:00, or offsets such as {"topic": {"0": 23, "1": -1}}"""


@dataclass(frozen=True)
class BoundaryStart:
    """Starts before (`earliest`) or after (`latest`) all existing records in the topic."""

    end: str

    def kafka_options(self) -> dict[str, str]:
        return {"startingOffsets": self.end}

    def passed(
        self, records_df: DataFrame, topic: str, latest_offsets: Offsets
    ) -> Offsets:
        """Return the last offset to treat as already consumed in each partition of `topic`.

        `latest_offsets` holds the maximum offset per partition in `records_df`.
        """
        return latest_offsets if self.end == LATEST else {}


@dataclass(frozen=True)
class OffsetsStart:
    """Starts at the given inclusive offsets per topic and partition. Folder topics read unlisted partitions in full."""

    firsts: Mapping[str, Offsets]

    def kafka_options(self) -> dict[str, str]:
        return {"startingOffsets": json.dumps(self.firsts)}

    def passed(
        self, records_df: DataFrame, topic: str, latest_offsets: Offsets
    ) -> Offsets:
        if topic not in self.firsts:
            raise InvalidStartPositionError(
                f"The starting offsets do not name the topic {topic}."
            )
        start_offsets = self.firsts[topic]
        end_offsets = {
            partition: offset
            for partition, offset in latest_offsets.items()
            if start_offsets.get(partition) == LATEST_OFFSET
        }
        return end_offsets | {
            partition: offset - 1
            for partition, offset in start_offsets.items()
            if offset >= 0
        }


@dataclass(frozen=True)
class TimestampStart:
    """Starts each partition at the first record appended at or after `time`, or at its end if there is none."""

    time: datetime

    def kafka_options(self) -> dict[str, str]:
        millis_rounded_up = -((_EPOCH - self.time) // timedelta(milliseconds=1))
        return {
            "startingTimestamp": str(millis_rounded_up),
            "startingOffsetsByTimestampStrategy": LATEST,
        }

    def passed(
        self, records_df: DataFrame, topic: str, latest_offsets: Offsets
    ) -> Offsets:
        start_offsets_df = (
            records_df.where(col("appended_at") >= self.time)
            .groupBy("log_partition")
            .min("log_offset")
        )
        return {
            **latest_offsets,
            **{
                partition: offset - 1
                for partition, offset in start_offsets_df.collect()
            },
        }


Start = BoundaryStart | OffsetsStart | TimestampStart


def parse_start(text: str) -> Start:
    """Parse `earliest` or `latest` (case-insensitive), Kafka JSON offsets, or an ISO timestamp (UTC by default)."""
    text = text.strip()
    if text.lower() in (EARLIEST, LATEST):
        return BoundaryStart(text.lower())
    try:
        if text.startswith("{"):
            return OffsetsStart(
                {
                    topic: _parse_partition_offsets(offsets)
                    for topic, offsets in json.loads(text).items()
                }
            )
        timestamp = datetime.fromisoformat(text)
    except ValueError as error:
        raise InvalidStartPositionError(
            f"Cannot start at {text!r}. Give {_START_FORMATS_HELP}."
        ) from error
    return TimestampStart(
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def _parse_partition_offsets(offsets: object) -> Offsets:
    if not isinstance(offsets, dict) or any(
        type(offset) is not int or offset < EARLIEST_OFFSET
        for offset in offsets.values()
    ):
        raise ValueError("Offsets are whole numbers, by partition.")
    return {int(partition): offset for partition, offset in offsets.items()}
