"""Convert quote responses to messages, and messages to ticks. Malformed input never makes these operators fail.

All operators except `find_future_dated_records` are stateless and work on both batch and streaming DataFrames.
"""

from datetime import timedelta
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, from_json, inline, lit, when

from tickloom.functions import wire
from tickloom.functions.clock import to_micros, micros_between
from tickloom.functions.numbers import is_finite
from tickloom.schemas import RECORD_POSITION, TICK_COLUMNS

# An HTTP status at or above this value marks a failed poll.
FIRST_ERROR_STATUS = 400
RESPONSE_OUTCOMES = ("ok", "no_response", "http_error", "bad_body", "bad_price")
USABLE_VERDICTS = ("ok", "quoted_price")


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add an `outcome` to each response, plus `symbol`, `price` and `event_time`, which are null unless it is `ok`.

    The symbol comes from the response body rather than the request, and the event time is when the poll completed.
    """
    status = col("http_status")
    outcome = (
        when(status.isNull(), "no_response")
        .when(status >= FIRST_ERROR_STATUS, "http_error")
        .when(col("symbol").isNull(), "bad_body")
        .when(col("price").isNull(), "bad_price")
        .otherwise("ok")
    )
    is_valid = col("outcome") == "ok"
    return (
        _with_message_fields(responses, "response_body")
        .withColumns(
            {"price": _finite_price_or_null(), "event_time": col("fetched_at")}
        )
        .withColumn("outcome", outcome)
        .select(
            *responses.columns,
            "outcome",
            *(when(is_valid, col(name)).alias(name) for name in TICK_COLUMNS[:3])
        )
    )


def filter_valid_responses(validated_df: DataFrame) -> DataFrame:
    """Return the validated responses that produced a tick."""
    return validated_df.where(col("outcome") == "ok")


def encode_ticks(ticks: DataFrame) -> DataFrame:
    """Serialize each tick to a UTF-8 JSON message in the `payload` column."""
    return ticks.select(
        wire.encode_message(col("symbol"), col("price"), col("event_time")).alias(
            "payload"
        )
    )


def extract_message_fields(records: DataFrame) -> DataFrame:
    """Extract the three fields from messages encoded by this library, leaving `event_time` as a string."""
    message = from_json(
        col("payload").cast("string"), "symbol string, price double, event_time string"
    )
    return records.select(message.alias("message")).select("message.*")


def decode_records(records: DataFrame, max_ahead: timedelta | None = None) -> DataFrame:
    """Decode records strictly, setting missing or wrongly typed fields to null.

    A quoted price is not treated as a number, but an unquoted NaN or Infinity is.
    All records are kept unless `max_ahead` is set, which drops those reported by `find_future_dated_records`.
    """
    messages = _with_message_fields(records, "payload")
    return _select_strict_fields(
        messages if max_ahead is None else messages.where(~_is_future_dated(max_ahead))
    )


def find_future_dated_records(records: DataFrame, max_ahead: timedelta) -> DataFrame:
    """Return distinct, strictly decoded records whose event time is more than `max_ahead` after their append time."""
    ahead_micros = micros_between("appended_at", "event_time").alias("ahead_micros")
    return _select_strict_fields(
        _with_message_fields(records, "payload").where(_is_future_dated(max_ahead)),
        ahead_micros,
    ).distinct()


def validate_records(records: DataFrame) -> DataFrame:
    """Decode records tolerantly, adding `symbol`, `price`, `event_time` and a `verdict` for the first failed check.

    Prices must be finite. A quoted price is accepted with the verdict `quoted_price`.
    Only rejected records keep their payload, which makes the result cheap to cache.
    """
    verdict = (
        when(col("is_object").isNull(), "not_object")
        .when(col("symbol").isNull(), "no_symbol")
        .when(col("price").isNull(), "bad_price")
        .when(col("event_time").isNull(), "bad_time")
        .when(col("bare_price").isNull(), "quoted_price")
        .otherwise("ok")
    )
    return (
        _with_message_fields(records, "payload")
        .withColumn("price", _finite_price_or_null())
        .select(
            *records.columns, "symbol", "price", "event_time", verdict.alias("verdict")
        )
        .withColumn(
            "payload", when(~col("verdict").isin(*USABLE_VERDICTS), col("payload"))
        )
    )


def decode_strict_and_tolerant(records: DataFrame) -> DataFrame:
    """Return every record with its price from both decoders, as `strict_price` and `tolerant_price`."""
    price_columns = [
        col("bare_price").alias("strict_price"),
        _finite_price_or_null().alias("tolerant_price"),
    ]
    return _with_message_fields(records, "payload").select(
        *RECORD_POSITION, "symbol", "event_time", *price_columns
    )


def filter_valid_records(validated_df: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return validated_df.where(col("verdict").isin(*USABLE_VERDICTS))


def filter_rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return the records that failed validation, with their original payload and the rejection `reason`."""
    return validated_df.where(~col("verdict").isin(*USABLE_VERDICTS)).select(
        *RECORD_POSITION, "appended_at", "payload", col("verdict").alias("reason")
    )


def extract_ticks(records: DataFrame) -> DataFrame:
    """Extract valid ticks from raw records, without deduplicating."""
    return filter_valid_records(validate_records(records)).select(*TICK_COLUMNS)


def _select_strict_fields(messages: DataFrame, *extra_columns: Column) -> DataFrame:
    return messages.select(
        *RECORD_POSITION,
        "symbol",
        col("bare_price").alias("price"),
        "event_time",
        *extra_columns
    )


def _is_future_dated(max_ahead: timedelta) -> Column:
    """Check whether the event time is more than `max_ahead` after the append time; false if either is null."""
    return coalesce(
        micros_between("appended_at", "event_time") > to_micros(max_ahead), lit(False)
    )


def _finite_price_or_null() -> Column:
    price = coalesce("bare_price", "quoted_price")
    return when(is_finite(price), price)


def _with_message_fields(df: DataFrame, body: str) -> DataFrame:
    """Parse the message in the `body` column and add its fields as columns.

    Uses a single-row generator because Catalyst would inline the parsing into every filter on a plain column.
    """
    return df.withColumn("message", _parse_message(body)).select(
        *df.columns, inline(array("message"))
    )


@cache
def _parse_message(body: str) -> Column:
    """Build the parsing expression. Cached because it is large and streaming jobs reuse it for every micro-batch."""
    return wire.parse_message(col(body))
