"""Topics for tick messages, backed by Kafka or by a folder of records that emulates it."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    timestamp_millis,
    unix_millis,
)

from tickloom import schemas
from tickloom.errors import UnreadableSourceError
from tickloom.functions.positions import Offsets, lookup_offset
from tickloom.session import get_shuffle_partitions
from tickloom.sources.files import (
    Location,
    ManagedFolder,
    read_files,
    save,
    stream_parquet,
)
from tickloom.sources.journal import Journal
from tickloom.sources.starts import LATEST, BoundaryStart, Start, parse_start

# Default destination for feed messages, and the default retry count for a failed send.
DEFAULT_SERVERS = "localhost:9092"
DEFAULT_TOPIC = "raw_events"
DEFAULT_RETRIES = 3
# Typical dashboard polling rate: the maximum records per poll and the poll interval.
RECORDS_PER_POLL = 150
POLL_SECONDS = 4

KAFKA_SCHEME = "kafka://"


@dataclass(frozen=True)
class Intake:
    """Settings for consuming a topic.

    `starting` is `latest`, `earliest`, an ISO timestamp or Kafka JSON offsets, and applies only to a new checkpoint.
    `max_per_batch` limits the records per batch. If unset, `max_files` limits the files per batch of a folder topic.
    `fail_on_data_loss` fails the job when unread offsets have expired.
    `oldest_first` fills a folder topic's rate-limited batches in append order instead of round-robin by partition.
    """

    starting: str = "latest"
    max_per_batch: int | None = None
    fail_on_data_loss: bool = False
    max_files: int | None = None
    oldest_first: bool = False

    def __post_init__(self) -> None:
        if any(
            limit is not None and limit < 1
            for limit in (self.max_per_batch, self.max_files)
        ):
            raise ValueError("A batch takes at least one record or file.")

    @property
    def start(self) -> Start:
        return parse_start(self.starting)

    @property
    def from_latest(self) -> bool:
        """Whether a new file-based consumer of a folder topic skips the existing files."""
        if not isinstance(self.start, BoundaryStart):
            raise ValueError(
                f"Whole files are read from 'earliest' or 'latest', not from {self.starting!r}."
            )
        return self.start.end == LATEST


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's `spark-sql-kafka-0-10` package."""

    servers: str = DEFAULT_SERVERS
    name: str = DEFAULT_TOPIC
    retries: int = DEFAULT_RETRIES

    @property
    def source(self) -> str:
        return KAFKA_SCHEME + self.servers

    def read_options(self, config: Intake, tasks: int) -> dict[str, str]:
        """Return the Kafka source options.

        Each batch is split into `tasks` offset ranges so that a skewed partition is read in parallel.
        """
        rate_limit_options = (
            {}
            if config.max_per_batch is None
            else {"maxOffsetsPerTrigger": str(config.max_per_batch)}
        )
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            **config.start.kafka_options(),
            "failOnDataLoss": str(config.fail_on_data_loss).lower(),
            "minPartitions": str(tasks),
            **rate_limit_options,
        }

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.retries": str(self.retries),
        }

    def follow(
        self, spark: SparkSession, config: Intake, checkpoint_path: str
    ) -> DataFrame:
        """Return the topic's records as a streaming DataFrame."""
        options = self.read_options(config, get_shuffle_partitions(spark))
        with _require_kafka_connector(spark):
            return from_kafka_rows(
                spark.readStream.format("kafka").options(**options).load()
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the topic."""
        options = self.read_options(Intake("earliest"), get_shuffle_partitions(spark))
        with _require_kafka_connector(spark):
            return from_kafka_rows(spark.read.format("kafka").options(**options).load())

    def publish(self, messages_df: DataFrame, segment: str) -> bool:
        """Send each `payload` as a message with no key. Not idempotent: resending a segment creates duplicates."""
        with _require_kafka_connector(messages_df.sparkSession):
            messages_df.select(col("payload").alias("value")).write.save(
                format="kafka", **self.write_options()
            )
        return True


@dataclass(frozen=True)
class FolderTopic:
    """The topic `name`, stored in the Parquet files under `source`. Records expire when their files are deleted."""

    source: str
    name: str = DEFAULT_TOPIC

    def follow(
        self, spark: SparkSession, config: Intake, checkpoint_path: str
    ) -> DataFrame:
        """Return the topic's records as a file stream. The initial start position is saved in the checkpoint."""
        self._create_if_new(spark)
        start_file = Location(spark, f"{checkpoint_path}/start.json")
        if not start_file.exists():
            start_file.create_json(
                {
                    "after_millis": (
                        self._newest_file_time(spark) if config.from_latest else None
                    )
                }
            )
        records_df = stream_parquet(
            spark,
            self.source,
            schemas.RECORD_SCHEMA,
            config.max_files,
            not config.fail_on_data_loss,
        )
        if (cutoff_millis := start_file.read_json()["after_millis"]) is not None:
            records_df = records_df.where(
                col("_metadata.file_modification_time")
                > timestamp_millis(lit(cutoff_millis))
            )
        return records_df.where(col("topic") == self.name)

    def read(self, spark: SparkSession, files: Sequence[str] = ()) -> DataFrame:
        """Read all records currently in the topic, or only those in the given `files`."""
        if files:
            return read_files(spark, files, schemas.RECORD_SCHEMA).where(
                col("topic") == self.name
            )
        self._create_if_new(spark)
        records_df = (
            spark.read.schema(schemas.RECORD_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(self.source)
        )
        return records_df.where(col("topic") == self.name)

    @contextmanager
    def reading(self, spark: SparkSession) -> Iterator[None]:
        """Raise `UnreadableSourceError` if the source is missing or a Spark read fails inside the block.

        The error message includes the topic name and the cause.
        """
        error_prefix = f"Cannot read topic {self.name} at {self.source}"
        if not Location(spark, self.source).exists():
            raise UnreadableSourceError(
                f"{error_prefix}: there is no such file or folder."
            )
        try:
            yield
        except (PySparkException, Py4JJavaError) as error:
            lines = str(getattr(error, "java_exception", error)).splitlines()[:1]
            lines += [
                line for line in str(error).splitlines() if line.startswith("Caused by")
            ][-1:]
            raise UnreadableSourceError(f"{error_prefix}: {' '.join(lines)}") from error

    def publish(self, messages_df: DataFrame, segment: str) -> bool:
        """Atomically append one record per `payload`. Return False without writing if the segment already exists.

        Each task appends contiguous offsets to one log partition, so that consumers can detect data loss.
        The next offsets are stored separately and survive record expiry. Only one publisher at a time is supported.
        """
        spark = messages_df.sparkSession
        folder = Location(spark, self.source)
        journal = Journal(spark, f"{self.source}/_segments/{self.name}")
        target = folder / f"{self.name}-{segment}"
        if target.exists():
            return False
        if last_entry := journal.last():
            start_offsets = dict(
                last_entry["starts" if last_entry["segment"] == segment else "ends"]
            )
        else:
            start_offsets = (
                _get_next_offsets(self.read(spark)) if folder.names() else {}
            )
        partition_id = spark_partition_id()
        row_index = monotonically_increasing_id().bitwiseAND(2**33 - 1)
        records_df = messages_df.select(
            lit(self.name).alias("topic"),
            partition_id.alias("log_partition"),
            (
                coalesce(lookup_offset(start_offsets, partition_id), lit(0)) + row_index
            ).alias("log_offset"),
            current_timestamp().alias("appended_at"),
            "payload",
        )
        staging_folder = ManagedFolder(folder, "_draft-")
        end_offsets = start_offsets | _get_next_offsets(
            save(records_df, f"{staging_folder.path}/records")
        )
        journal.supersede(
            {
                "segment": segment,
                "starts": sorted(start_offsets.items()),
                "ends": sorted(end_offsets.items()),
            }
        )
        (staging_folder / "records").land(target)
        staging_folder.discard()
        return True

    def _create_if_new(self, spark: SparkSession) -> None:
        folder = Location(spark, self.source)
        if not folder.exists():
            folder.make_folder()

    def _newest_file_time(self, spark: SparkSession) -> int | None:
        files_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.source)
        )
        return files_df.select(unix_millis(F.max("modificationTime"))).first()[0]


Topic = KafkaTopic | FolderTopic


def open_topic(
    source: str, name: str = DEFAULT_TOPIC, retries: int = DEFAULT_RETRIES
) -> Topic:
    """Return the topic `name` at `source`, which is `kafka://host:port,host:port` or a folder path."""
    if not source.startswith(KAFKA_SCHEME):
        return FolderTopic(source.rstrip("/"), name)
    servers = source.removeprefix(KAFKA_SCHEME).replace(",", " ").split()
    return KafkaTopic(",".join(servers), name, retries)


def publish_backfill(
    topic: Topic, messages_df: DataFrame, name: str | None = None
) -> None:
    """Publish `messages_df` as a new segment. A folder topic rejects a second backfill with the same `name`."""
    if not topic.publish(messages_df, name or f"backfill-{uuid.uuid4().hex[:12]}"):
        raise FileExistsError(
            f"The topic has a backfill named {name!r} already; nothing was published."
        )


def get_offset_bounds(records_df: DataFrame) -> tuple[Offsets, Offsets]:
    """Return the minimum and maximum offset of each log partition."""
    bounds = (
        records_df.groupBy("log_partition")
        .agg(F.min("log_offset"), F.max("log_offset"))
        .collect()
    )
    return {row[0]: row[1] for row in bounds}, {row[0]: row[2] for row in bounds}


def _get_next_offsets(records_df: DataFrame) -> dict[int, int]:
    return {
        partition: max_offset + 1
        for partition, max_offset in get_offset_bounds(records_df)[1].items()
    }


@contextmanager
def _require_kafka_connector(spark: SparkSession) -> Iterator[None]:
    """Raise an error with setup instructions if the Kafka connector is missing."""
    try:
        yield
    except AnalysisException as error:
        if "Failed to find data source: kafka" not in str(error):
            raise
        package = f"org.apache.spark:spark-sql-kafka-0-10_2.13:{spark.version}"
        raise RuntimeError(
            f"Kafka needs `spark-submit --packages {package}`; or name a folder instead."
        ) from None


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the record schema."""
    return kafka_df.select(
        "topic",
        col("partition").alias("log_partition"),
        col("offset").alias("log_offset"),
        col("timestamp").alias("appended_at"),
        col("value").alias("payload"),
    )
