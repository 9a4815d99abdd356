"""The JSON wire format for quotes and ticks: an object with `symbol`, `price` and `event_time`."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    is_valid_utf8,
    lit,
    regexp_replace,
    replace,
    schema_of_variant,
    sha2,
    size,
    substring_index,
    to_json,
    transform,
    try_variant_get,
    when,
)

from tickloom.functions.clock import format_iso_timestamp, parse_iso_timestamp
from tickloom.functions.numbers import parse_decimal
from tickloom.functions.structs import make_struct

# Read the price as a variant so that a single parse distinguishes `1.5`, `"1.5"` and `true`.
_WRAPPER_SCHEMA = "messages array<struct<symbol: string, price: variant, event_time: string>>, broken string"
# Matches a `price` key, with or without Unicode escapes, whose value is an object or an array.
_NESTED_PRICE_PATTERN = (
    '"'
    + "".join(rf"(?:{letter}|\\u{ord(letter):04x})" for letter in "price")
    + r'(?="\s*:\s*[\[{])'
)
_JSON_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "broken"}
_NUMBER_TYPES = ("BIGINT", "DECIMAL", "DOUBLE")

# Fast-path patterns that cover almost all messages: a tick with an unquoted price and no time zone, or a quoted price.
_MESSAGE_PREFIX_PATTERN = r'^\{"symbol": ?"\w*+", ?"price": ?'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_SIMPLE_TICK_PATTERN = (
    _MESSAGE_PREFIX_PATTERN
    + _NUMBER_PATTERN
    + r', ?"event_time": ?"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d++)?"\}\z'
)
_SIMPLE_QUOTE_PATTERN = _MESSAGE_PREFIX_PATTERN + '"' + _NUMBER_PATTERN + r'"\}\z'


def encode_message(symbol: Column, price: Column, event_time: Column) -> Column:
    """Serialize a tick as UTF-8 JSON bytes."""
    return to_json(
        make_struct(
            symbol=symbol, price=price, event_time=format_iso_timestamp(event_time)
        )
    ).cast("binary")


def parse_message(body: Column) -> Column:
    """Parse a message body into a struct. Return null unless the body is exactly one JSON object in UTF-8.

    `symbol` is kept verbatim, with non-string JSON values stringified. `bare_price` holds an unquoted number, NaN or
    Infinity, and `quoted_price` a decimal parsed from a string. Missing or invalid fields are null.
    Common layouts take a fast path that splits on quotes and commas, since JSON parsing would dominate job runtime.
    """
    text = body.cast("string")
    symbol = substring_index(substring_index(text, '"', 4), '"', -1)
    second_value = substring_index(substring_index(text, ",", 2), ":", -1)
    last_string = substring_index(substring_index(text, '"', -2), '"', 1)
    tick = _fields(
        symbol,
        bare_price=second_value.try_cast("double"),
        event_time=concat(last_string, lit("Z")).try_cast("timestamp"),
    )
    quote = _fields(symbol, quoted_price=last_string.try_cast("double"))
    return (
        when(text.rlike(_SIMPLE_TICK_PATTERN), tick)
        .when(text.rlike(_SIMPLE_QUOTE_PATTERN), quote)
        .otherwise(_parse_fields(text))
    )


def _fields(
    symbol: Column,
    bare_price: Column | None = None,
    quoted_price: Column | None = None,
    event_time: Column | None = None,
) -> Column:
    return make_struct(
        is_object=lit(True),
        symbol=symbol,
        bare_price=lit(bare_price).cast("double"),
        quoted_price=lit(quoted_price).cast("double"),
        event_time=lit(event_time).cast("timestamp"),
    )


def _parse_fields(text: Column) -> Column:
    """Parse `text` strictly. Spark ignores input after the first value, so wrap it in an array between two sentinels.

    Each sentinel holds the hash of the text, which the text itself cannot contain. Both are parsed only if the text
    is a single value that does not close the array. A nested price could exceed the variant limits and invalidate
    the other fields; since it is invalid anyway, its key is suffixed with the hash so that the parser skips it.
    """

    def extract_fields(parsed: Column) -> Column:
        messages = parsed["wrapper"]["messages"]
        opening, message, closing = (get(messages, i) for i in range(3))
        price = message["price"]
        price_type = substring_index(schema_of_variant(price), "(", 1)
        typed_fields = _fields(
            replace(message["symbol"], parsed["hash"]),
            bare_price=when(
                price_type.isin(*_NUMBER_TYPES), try_variant_get(price, "$", "double")
            ),
            quoted_price=when(
                price_type == "STRING",
                parse_decimal(try_variant_get(price, "$", "string")),
            ),
            event_time=parse_iso_timestamp(message["event_time"]),
        )
        has_sentinels = (
            (size(messages) == 3)
            & (opening["symbol"] == parsed["hash"])
            & (closing["symbol"] == parsed["hash"])
        )
        return when(
            parsed["wrapper"]["broken"].isNull() & has_sentinels & message.isNotNull(),
            typed_fields,
        )

    text = when(is_valid_utf8(text), text)
    digest = concat(lit("#"), sha2(text, 256))
    sentinel = concat(lit('{"symbol":"'), digest, lit('"}'))
    text = regexp_replace(text, lit(_NESTED_PRICE_PATTERN), concat(lit("$0"), digest))
    wrapped = concat(
        lit('{"messages":['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")
    )
    parsed = make_struct(
        wrapper=from_json(wrapped, _WRAPPER_SCHEMA, _JSON_OPTIONS), hash=digest
    )
    # Transform a single-element array so the JSON is parsed once, however often `extract_fields` references it.
    return get(transform(array(parsed), extract_fields), 0)
