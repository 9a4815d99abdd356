"""Read a dataset: a directory with one Parquet file or subdirectory per feed table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.operators.cleaning import (
    deduplicate_ticks,
    finite_ticks,
    positive_ticks,
    valid_ticks,
)
from tickloom.sources.files import read_parquet, stream_parquet

SCHEMAS = {
    "ticks": schemas.TICK_SCHEMA,
    "tick_arrivals": schemas.ARRIVAL_SCHEMA,
    "topic_records": schemas.RECORD_SCHEMA,
    "quote_responses": schemas.RESPONSE_SCHEMA,
    "viewer_settings": schemas.VIEWER_SCHEMA,
    "symbol_pairs": schemas.PAIR_SCHEMA,
}


@dataclass(frozen=True)
class Dataset:
    """Reads the tables in `folder` using their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return read_parquet(self.spark, self.path(table), SCHEMAS[table])

    def stream(self, table: str) -> DataFrame:
        return stream_parquet(self.spark, self.path(table), SCHEMAS[table])

    @property
    def ticks(self) -> DataFrame:
        """The stored tick history: typed, but not validated or deduplicated."""
        return self.read("ticks")

    @property
    def clean_ticks(self) -> DataFrame:
        """Valid, deduplicated ticks from the stored history."""
        return deduplicate_ticks(valid_ticks(self.ticks))

    @property
    def finite_ticks(self) -> DataFrame:
        """The subset of `clean_ticks` with a finite price."""
        return deduplicate_ticks(finite_ticks(self.ticks))

    @property
    def positive_ticks(self) -> DataFrame:
        """The subset of `clean_ticks` with a finite, positive price."""
        return deduplicate_ticks(positive_ticks(self.ticks))

    @property
    def arrivals(self) -> DataFrame:
        """Incoming ticks not yet merged into the history, with the number of the batch they arrived in."""
        return self.read("tick_arrivals")

    @property
    def records(self) -> DataFrame:
        """Raw log records from all topics."""
        return self.read("topic_records")

    @property
    def responses(self) -> DataFrame:
        """The price service's response to each poll."""
        return self.read("quote_responses")

    @property
    def viewers(self) -> DataFrame:
        """The history limit and symbol selection of each open dashboard."""
        return self.read("viewer_settings")

    @property
    def pairs(self) -> DataFrame:
        """Reference data mapping each symbol to its base and quote assets."""
        return self.read("symbol_pairs")
