"""Queries that publish quote responses to the topic and decode topic records into ticks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tickloom.operators import ingest
from tickloom.plans.dataset import Dataset
from tickloom.schemas import TICK_COLUMNS
from tickloom.sources.files import save
from tickloom.sources.topic import FolderTopic, publish_backfill
from tickloom.streaming.producer import start_producer
from tickloom.streaming.runtime import AVAILABLE_NOW_TRIGGER
from tickloom.workspace import new_temp_path


def validate_quote_responses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid responses to the ticks table, quarantine the rest, and return each response's outcome."""
    validated_df = ingest.validate_responses(Dataset(spark, data_dir).responses)
    is_valid = col("outcome") == "ok"
    validated_df = validated_df.withColumn(
        "response_body", when(~is_valid, col("response_body"))
    )
    saved_df = _write_ticks_and_quarantine(
        validated_df, is_valid, output or new_temp_path(spark, "responses")
    )
    return saved_df.select("response_id", "outcome", "symbol", "price", "event_time")


def publish_quote_ticks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the producer over all available responses and return the messages it published to the topic."""
    output = output or new_temp_path(spark, "producer")
    topic = FolderTopic(f"{output}/log")
    responses = Dataset(spark, data_dir).stream("quote_responses")
    start_producer(
        responses, topic, f"{output}/producer", AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return ingest.extract_message_fields(topic.read(spark))


def replay_ticks_to_topic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Republish the stored history to backfill consumers, and return the messages."""
    topic = FolderTopic(output or new_temp_path(spark, "backfill"))
    publish_backfill(topic, ingest.encode_ticks(Dataset(spark, data_dir).finite_ticks))
    return ingest.extract_message_fields(topic.read(spark))


def decode_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every raw record as the window job does, with nulls for fields that do not match the schema."""
    return ingest.decode_records(Dataset(spark, data_dir).records)


def clean_ticks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write records the dashboard can use to the ticks table, quarantine the rest, and return the ticks."""
    validated_df = ingest.validate_records(
        Dataset(spark, data_dir).records
    ).withColumnRenamed("verdict", "reason")
    saved_df = _write_ticks_and_quarantine(
        validated_df,
        col("reason").isin(*ingest.USABLE_VERDICTS),
        output or new_temp_path(spark, "clean"),
    )
    return saved_df.where(col("part") == "ticks").select("topic", *TICK_COLUMNS)


def _write_ticks_and_quarantine(
    df: DataFrame, is_valid: Column, path: str
) -> DataFrame:
    """Write the `part=ticks` and `part=quarantine` partitions in one pass to avoid reparsing or caching."""
    return save(
        df.withColumn("part", when(is_valid, "ticks").otherwise("quarantine")),
        path,
        partition_by="part",
    )
