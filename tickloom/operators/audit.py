"""Data quality audits of the pollers, producer and log: missing, duplicate, malformed and late records."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    get,
    inline,
    lit,
    shiftright,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from tickloom.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    floor_timestamp,
    to_micros,
    micros_between,
    to_utc_date,
)
from tickloom.functions.structs import make_struct
from tickloom.operators.ingest import (
    FIRST_ERROR_STATUS,
    validate_records,
    validate_responses,
    filter_valid_responses,
    decode_strict_and_tolerant,
    filter_valid_records,
)
from tickloom.operators.ordered import (
    with_running_aggregates,
    highest,
    runs,
    filter_with_previous,
)
from tickloom.schemas import RECORD_POSITION

LATENESS_DELAYS = (timedelta(0), 30 * SECOND, 2 * MINUTE, 10 * MINUTE, HOUR)

_PARTITION_KEY = ["topic", "log_partition"]
_MESSAGE_KEY = ["symbol", "price", "event_time"]


def payload_faults(records: DataFrame) -> DataFrame:
    """Count distinct records per topic, append date and verdict. Payloads are dropped before the shuffle."""
    verdicts = validate_records(records).select(
        *RECORD_POSITION, to_utc_date("appended_at").alias("append_date"), "verdict"
    )
    return (
        verdicts.distinct()
        .groupBy("topic", "append_date", "verdict")
        .agg(count("*").alias("record_count"))
    )


def find_consumer_mismatches(records: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Find the minutes where the window job and the dashboard disagree on a symbol's mean price, with likely causes.

    Both consume `records` independently. The window job counts duplicates, accepts NaN and Infinity and drops
    quoted prices; the dashboard does none of these. Means within the relative `tolerance` are considered equal.
    """
    decoded = decode_strict_and_tolerant(records).where(
        col("symbol").isNotNull() & col("event_time").isNotNull()
    )
    strict_price = col("strict_price")
    tolerant_price = col("tolerant_price")
    copies = col("copies")
    deduplicated = decoded.groupBy(*decoded.columns).agg(count("*").alias("copies"))
    minute_stats = deduplicated.groupBy(
        "topic", "symbol", floor_timestamp("event_time", MINUTE).alias("minute_start")
    ).agg(
        try_divide(
            F.sum(strict_price * copies), F.sum(when(strict_price.isNotNull(), copies))
        ).alias("window_job_mean"),
        avg(tolerant_price).alias("dashboard_mean"),
        F.sum(copies - 1).alias("repeats"),
        count_if(strict_price.isNull() & tolerant_price.isNotNull()).alias(
            "quoted_prices"
        ),
        count_if(strict_price.isNotNull() & tolerant_price.isNull()).alias(
            "non_finite_prices"
        ),
    )
    job_mean = col("window_job_mean")
    dashboard_mean = col("dashboard_mean")
    means_match = coalesce(
        F.abs(job_mean - dashboard_mean) <= tolerance * F.abs(dashboard_mean),
        job_mean.eqNullSafe(dashboard_mean),
    )
    return minute_stats.where(~means_match)


def audit_partitions(records: DataFrame) -> DataFrame:
    """Count delivered records, redelivered records and missing offsets per log partition.

    Offsets are dense, so they are counted exactly with 64-bit bitmaps, which shrinks the shuffle up to 64-fold.
    """
    offset_bit = call_function(
        "shiftleft", lit(1).cast("long"), col("log_offset").bitwiseAND(63).cast("int")
    )
    bucket_stats = records.groupBy(*_PARTITION_KEY, shiftright("log_offset", 6)).agg(
        count("*").alias("rows"),
        bit_count(bit_or(offset_bit)).alias("offsets"),
        F.min("log_offset").alias("first"),
        F.max("log_offset").alias("last"),
        F.max("appended_at").alias("appended"),
    )
    return bucket_stats.groupBy(*_PARTITION_KEY).agg(
        F.sum("rows").alias("delivered_rows"),
        F.sum("offsets").alias("distinct_offsets"),
        (F.sum("rows") - F.sum("offsets")).alias("redelivered_rows"),
        F.min("first").alias("first_offset"),
        F.max("last").alias("last_offset"),
        (F.max("last") - F.min("first") - F.sum("offsets") + 1).alias(
            "missing_offsets"
        ),
        F.max("appended").alias("last_appended"),
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Find the missing offset ranges between records of each partition, and the time at which the log resumed.

    Records are grouped into blocks of 256 offsets, and only the boundaries of contiguous runs are passed downstream.
    """
    block = col("block")

    def flag_run_boundaries(record: Column, index: Column) -> Column:
        offset = record["log_offset"]
        return make_struct(
            log_offset=offset,
            resumed_at=record["appended_at"],
            starts=~get(block, index - 1)["log_offset"].eqNullSafe(offset - 1),
            ends=~get(block, index + 1)["log_offset"].eqNullSafe(offset + 1),
        )

    boundaries = (
        records.groupBy(*_PARTITION_KEY, shiftright("log_offset", 8))
        .agg(
            sort_array(collect_set(struct("log_offset", "appended_at"))).alias("block")
        )
        .select(*_PARTITION_KEY, inline(transform(block, flag_run_boundaries)))
        .where(col("starts") | col("ends"))
    )
    offset_delta = col("log_offset") - col("previous.log_offset")
    return filter_with_previous(
        boundaries, _PARTITION_KEY, ["log_offset"], col("starts") & (offset_delta > 1)
    ).select(
        *_PARTITION_KEY,
        (col("previous.log_offset") + 1).alias("first_missing"),
        (col("log_offset") - 1).alias("last_missing"),
        (offset_delta - 1).alias("missing_count"),
        "resumed_at",
    )


def find_resent_ticks(ticks: DataFrame) -> DataFrame:
    """Find messages duplicated across log positions, as happens on producer retries, with their first position."""
    return (
        ticks.groupBy(*_MESSAGE_KEY)
        .agg(
            count("*").alias("copies"),
            F.min(struct("log_partition", "log_offset")).alias("first"),
        )
        .where(col("copies") > 1)
        .select(
            *_MESSAGE_KEY,
            "copies",
            col("first.log_partition").alias("first_partition"),
            col("first.log_offset").alias("first_offset"),
        )
    )


def compute_lateness_profile(
    ticks: DataFrame, delays: Sequence[timedelta] = LATENESS_DELAYS
) -> DataFrame:
    """Count late ticks per partition and delay.

    A tick is late if it lags the maximum event time at lower offsets by more than the delay. Ticks that share
    an offset are ordered by event time, so none of them makes another late.
    """
    event_times = ticks.select("log_partition", "log_offset", "event_time")
    with_max_time = with_running_aggregates(
        event_times,
        ["log_partition"],
        ["log_offset", "event_time"],
        before={"newest": highest(col("event_time"))},
    )
    lateness = micros_between("event_time", "newest")
    late_counts = [
        make_struct(
            delay_seconds=lit(delay // SECOND),
            late_count=count_if(lateness > to_micros(delay)),
        )
        for delay in delays
    ]
    return (
        with_max_time.groupBy("log_partition")
        .agg(count("*").alias("tick_count"), array(*late_counts).alias("tallies"))
        .select("*", inline("tallies"))
        .select("log_partition", "delay_seconds", "tick_count", "late_count")
    )


def poll_health(responses: DataFrame) -> DataFrame:
    """Count poll outcomes per requested symbol and hour."""
    outcome = col("outcome")
    return (
        validate_responses(responses)
        .groupBy(
            "requested_symbol", floor_timestamp("fetched_at", HOUR).alias("hour_start")
        )
        .agg(
            count("*").alias("poll_count"),
            count_if(outcome == "no_response").alias("no_response"),
            count_if(outcome == "http_error").alias("http_errors"),
            count_if(outcome.isin("bad_body", "bad_price")).alias("unusable"),
            count_if(outcome == "ok").alias("good_count"),
        )
        .withColumn("good_share", col("good_count") / col("poll_count"))
    )


def find_poller_outages(responses: DataFrame, min_polls: int = 3) -> DataFrame:
    """Find runs of at least `min_polls` consecutive polls that got no response or an error status."""
    is_failed = coalesce(col("http_status") >= FIRST_ERROR_STATUS, lit(True))
    polls = responses.select(
        "poller_id", "fetched_at", "response_id", is_failed.alias("failed")
    )
    return (
        runs(polls, ["poller_id"], ["fetched_at", "response_id"], "failed", min_polls)
        .where("failed")
        .select(
            "poller_id",
            col("first.response_id").alias("first_response_id"),
            col("first.fetched_at").alias("started_at"),
            col("last.fetched_at").alias("ended_at"),
            col("length").alias("failed_polls"),
            col("following.fetched_at").alias("recovered_at"),
        )
    )


def reconcile_published_messages(responses: DataFrame, records: DataFrame) -> DataFrame:
    """Return valid responses whose message is missing from or duplicated in `records`, with the count in `copies`."""
    published = (
        filter_valid_records(validate_records(records))
        .select(*RECORD_POSITION, *_MESSAGE_KEY)
        .distinct()
    )
    message_counts = published.groupBy(*_MESSAGE_KEY).agg(count("*").alias("copies"))
    return (
        filter_valid_responses(validate_responses(responses))
        .join(message_counts, _MESSAGE_KEY, "left")
        .select(
            "response_id",
            "poller_id",
            "symbol",
            "fetched_at",
            coalesce("copies", lit(0)).alias("copies"),
        )
        .where(col("copies") != 1)
    )
