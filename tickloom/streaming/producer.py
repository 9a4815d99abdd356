"""Producer that publishes landed quote responses to a topic as tick messages."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.ingest import (
    RESPONSE_OUTCOMES,
    validate_responses,
    encode_ticks,
    filter_valid_responses,
)
from tickloom.sources.topic import Topic
from tickloom.streaming.runtime import (
    CONTINUOUS_TRIGGER,
    Batch,
    Trigger,
    start_foreach_batch,
)

log = logging.getLogger(__name__)


def start_producer(
    responses: DataFrame,
    topic: Topic,
    folder: str,
    trigger: Trigger = CONTINUOUS_TRIGGER,
) -> StreamingQuery:
    """Publish one message per valid response in the `responses` stream, and log skipped counts by reason.

    No responses are lost on restart. Delivery is exactly-once for a folder-backed topic and at-least-once for Kafka,
    which may receive a replayed batch again.
    """

    def publish_batch(batch: Batch) -> None:
        observation = Observation()
        counts = (
            count_if(col("outcome") == outcome).alias(outcome)
            for outcome in RESPONSE_OUTCOMES
        )
        validated = validate_responses(batch.rows).observe(observation, *counts)
        if topic.publish(
            encode_ticks(filter_valid_responses(validated)),
            f"{batch.stream_id}-{batch.batch_id}",
        ):
            _log_batch_outcomes(batch.batch_id, observation.get)

    return start_foreach_batch(
        responses, publish_batch, f"{folder}/checkpoint", trigger
    )


def _log_batch_outcomes(batch_id: int, outcome_counts: dict[str, int]) -> None:
    errors = {
        outcome: count
        for outcome, count in outcome_counts.items()
        if outcome != "ok" and count
    }
    level = logging.WARNING if errors else logging.INFO
    log.log(
        level,
        "Batch %d: published %d, skipped %d %s",
        batch_id,
        outcome_counts["ok"],
        sum(errors.values()),
        errors,
    )
