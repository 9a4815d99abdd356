"""Tests for decoding and encoding. The malformed payloads and responses here are synthetic."""

import json
import math
import random
from datetime import UTC, datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.rows import START, at, make_df, collect_rows
from tickloom import schemas
from tickloom.functions import clock
from tickloom.functions.numbers import round_half_even
from tickloom.operators import ingest

NOON = datetime(2024, 1, 1, 12, tzinfo=UTC)
NOON_JSON = '"2024-01-01T12:00:00"'
large_example_settings = settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def make_payload(
    symbol: str = '"BTC"', price: str = "1.5", time: str = NOON_JSON
) -> bytes:
    return f'{{"symbol": {symbol}, "price": {price}, "event_time": {time}}}'.encode()


# Each case is (payload, expected fields from `decode_records`, expected verdict from `validate_records`).
PAYLOAD_CASES = [
    (make_payload(), ("BTC", 1.5, NOON), "ok"),
    (b" \n" + make_payload() + b"\t", ("BTC", 1.5, NOON), "ok"),
    (make_payload(price="7.66e-05"), ("BTC", 7.66e-05, NOON), "ok"),
    (make_payload(price="-1"), ("BTC", -1.0, NOON), "ok"),
    (make_payload(price='"1.5"'), ("BTC", None, NOON), "quoted_price"),
    (make_payload(price='" 1.5 "'), ("BTC", None, NOON), "quoted_price"),
    (make_payload(price='"NaN"'), ("BTC", None, NOON), "bad_price"),
    (make_payload(price='"1d"'), ("BTC", None, NOON), "bad_price"),
    (make_payload(price="true"), ("BTC", None, NOON), "bad_price"),
    (make_payload(price="[1]"), ("BTC", None, NOON), "bad_price"),
    (make_payload(price='{"a":1,"a":2}'), ("BTC", None, NOON), "bad_price"),
    (make_payload(price="-Infinity"), ("BTC", -math.inf, NOON), "bad_price"),
    (make_payload(price="1e999"), ("BTC", math.inf, NOON), "bad_price"),
    (make_payload(symbol='""'), ("", 1.5, NOON), "ok"),
    (make_payload(symbol="7"), ("7", 1.5, NOON), "ok"),
    (make_payload(symbol='{"a": [1]}'), ('{"a":[1]}', 1.5, NOON), "ok"),
    (make_payload(symbol='{"price": [1]}'), ('{"price":[1]}', 1.5, NOON), "ok"),
    (
        make_payload(price='[{"a":1,"a":2}]').replace(b"price", rb"pr\u0069ce"),
        ("BTC", None, NOON),
        "bad_price",
    ),
    (make_payload(symbol=r'"a\"b,é:"'), ('a"b,é:', 1.5, NOON), "ok"),
    (make_payload(symbol='"event_time"'), ("event_time", 1.5, NOON), "ok"),
    (make_payload(symbol="null"), (None, 1.5, NOON), "no_symbol"),
    (make_payload().replace(b"symbol", b"Symbol"), (None, 1.5, NOON), "no_symbol"),
    (b"{}", (None, None, None), "no_symbol"),
    (make_payload(time='"2024-01-01 12:00:00Z"'), ("BTC", 1.5, NOON), "ok"),
    (make_payload(time='"2024-01-01T14:00:00.000+02:00"'), ("BTC", 1.5, NOON), "ok"),
    (make_payload(time='"2024-01-01T08:30-0330"'), ("BTC", 1.5, NOON), "ok"),
    (make_payload(time='"2024-01-01T12:00:00,0"'), ("BTC", 1.5, NOON), "ok"),
    (make_payload(time='"2024-01-01T12:00"'), ("BTC", 1.5, NOON), "ok"),
    (make_payload(time='"2024-01-01"'), ("BTC", 1.5, START), "ok"),
    (make_payload(time='"2024-02-30T12:00:00"'), ("BTC", 1.5, None), "bad_time"),
    (
        make_payload(time='"2024-01-01T12:00:00 Europe/Paris"'),
        ("BTC", 1.5, None),
        "bad_time",
    ),
    (make_payload(time='"12:30:00"'), ("BTC", 1.5, None), "bad_time"),
    (make_payload(time="2024"), ("BTC", 1.5, None), "bad_time"),
    (b'{"symbol":"BTC","price":1.5}', ("BTC", 1.5, None), "bad_time"),
    *(
        (payload, (None, None, None), "not_object")
        for payload in (
            None,
            b"",
            b"42",
            b"null",
            b"[" + make_payload() + b"]",
            make_payload()[:-1],
            make_payload()[:30],
            make_payload() + b" junk",
            make_payload() + b"]}junk",
            make_payload() + b'],"x":[1',
            make_payload() + b'],"messages":[' + make_payload(),
            make_payload() + b'],"messages":[{},' + make_payload(),
            make_payload() + b"," + make_payload(),
            make_payload(price="01"),
            make_payload().replace(b'"', b"'"),
            make_payload().replace(b"BTC", b"\xff"),
            make_payload().replace(b'BTC"', b"BTC\n"),
        )
    ),
]


def records(spark, payloads):
    rows = [
        ("raw_events", 0, offset, START, payload)
        for offset, payload in enumerate(payloads)
    ]
    return make_df(spark, schemas.RECORD_SCHEMA, rows)


def collect_by_offset(df, *columns):
    return collect_rows(df.orderBy("log_offset"), *columns)


def test_strict_decoding_keeps_every_record_and_nulls_only_invalid_fields(spark):
    result = ingest.decode_records(
        records(spark, [payload for payload, _, _ in PAYLOAD_CASES])
    )
    assert collect_by_offset(result, "symbol", "price", "event_time") == [
        fields for _, fields, _ in PAYLOAD_CASES
    ]


def test_validation_reports_first_failed_check(spark):
    validated = ingest.validate_records(
        records(spark, [payload for payload, _, _ in PAYLOAD_CASES])
    )
    assert collect_by_offset(validated, "verdict") == [
        (verdict,) for _, _, verdict in PAYLOAD_CASES
    ]


def test_records_are_either_valid_or_rejected_unchanged(spark):
    validated = ingest.validate_records(
        records(spark, [payload for payload, _, _ in PAYLOAD_CASES])
    )
    rejected = [
        (payload, verdict)
        for payload, _, verdict in PAYLOAD_CASES
        if verdict not in ingest.USABLE_VERDICTS
    ]
    assert (
        collect_by_offset(
            ingest.filter_rejected_records(validated), "payload", "reason"
        )
        == rejected
    )
    assert ingest.filter_valid_records(validated).count() == len(PAYLOAD_CASES) - len(
        rejected
    )


@large_example_settings
@given(st.integers())
def test_json_object_detection_matches_stdlib_on_fuzzed_payloads(spark, seed):
    rng, payloads = random.Random(seed), []
    insertions = [
        b"",
        *(bytes([byte]) for byte in b']}[{,":\\ 1'),
        b"]}",
        b'],"x":[',
        b'"k":{},',
        b"{},",
    ]
    for _ in range(1500):
        payload = rng.choice(
            [
                make_payload(),
                make_payload(price='{"a":[1,{"b":"c"}]}'),
                make_payload(symbol='["x",{"y":null}]'),
            ]
        )
        for _ in range(rng.randint(1, 3)):
            position = rng.choice([0, len(payload), rng.randrange(len(payload))])
            payload = (
                payload[:position]
                + rng.choice(insertions)
                + payload[position + rng.randrange(2) :]
            )
        payloads.append(payload)

    def is_json_object(payload):
        try:
            return isinstance(json.loads(payload), dict)
        except ValueError:
            return False

    verdicts = collect_by_offset(
        ingest.validate_records(records(spark, payloads)), "verdict"
    )
    accepted = {
        payload
        for payload, (verdict,) in zip(payloads, verdicts)
        if verdict != "not_object"
    }
    assert accepted == set(filter(is_json_object, payloads))


def test_malformed_response_with_valid_prefix_is_rejected(spark):
    bodies = [
        '{"symbol":"A","price":' + suffix
        for suffix in ('"1"}]}junk', '"1"}],"x":[1', '{"a":1,"a":2}}')
    ]
    responses = make_df(
        spark,
        schemas.RESPONSE_SCHEMA,
        [(n, 1, "A", 200, body, START) for n, body in enumerate(bodies)],
    )
    outcomes = collect_rows(
        ingest.validate_responses(responses).orderBy("response_id"), "outcome"
    )
    assert outcomes == [("bad_body",), ("bad_body",), ("bad_price",)]


def test_unquoted_nan_price_is_accepted_only_by_strict_decoder(spark):
    source = records(spark, [make_payload(price="NaN")])
    assert math.isnan(ingest.decode_records(source).first().price)
    assert ingest.extract_ticks(source).isEmpty()


def test_response_validation_assigns_first_matching_outcome(spark):
    valid_body = '{"symbol":"BTC","price":"100.50000000"}'
    cases = [
        (200, valid_body, ("ok", "BTC", 100.5, NOON)),
        (304, '{"price": 0, "symbol": ""}', ("ok", "", 0.0, NOON)),
        (None, valid_body, ("no_response", None, None, None)),
        (400, valid_body, ("http_error", None, None, None)),
        *(
            (200, body, ("bad_body", None, None, None))
            for body in (None, "<html>", "{}", f"[{valid_body}]", '{"price":"1"}')
        ),
        *(
            (200, f'{{"symbol":"BTC"{price}}}', ("bad_price", None, None, None))
            for price in ("", ',"price":"NaN"')
        ),
    ]
    rows = [
        (n, 1, "btc", status, body, NOON) for n, (status, body, _) in enumerate(cases)
    ]
    responses = make_df(spark, schemas.RESPONSE_SCHEMA, rows)
    validated = ingest.validate_responses(responses).orderBy("response_id")
    assert collect_rows(validated, "outcome", "symbol", "price", "event_time") == [
        expected for _, _, expected in cases
    ]


ticks = st.lists(
    st.tuples(
        st.one_of(st.text(), st.from_regex(r"[A-Z]{0,8}", fullmatch=True)),
        st.floats(allow_nan=False, allow_infinity=False),
        st.datetimes(
            datetime(1900, 1, 1), datetime(2200, 1, 1), timezones=st.just(UTC)
        ),
    ),
    min_size=40,
)


@large_example_settings
@given(ticks)
def test_encoded_ticks_are_valid_json_and_round_trip(spark, tick_rows):
    source = make_df(
        spark, "symbol string, price double, event_time timestamp", tick_rows
    )
    payloads = [payload for (payload,) in collect_rows(ingest.encode_ticks(source))]
    assert [json.loads(payload) for payload in payloads] == [
        {"symbol": symbol, "price": price, "event_time": f"{time:%Y-%m-%dT%H:%M:%S.%f}"}
        for symbol, price, time in tick_rows
    ]
    assert (
        collect_by_offset(
            ingest.decode_records(records(spark, payloads)),
            "symbol",
            "price",
            "event_time",
        )
        == tick_rows
    )


@large_example_settings
@given(ticks, st.sampled_from([(", ", ": "), (",", ":")]))
def test_fast_path_matches_full_json_parser(spark, tick_rows, separators):
    bodies, expected = [], []
    for symbol, price, time in tick_rows:
        tick = {
            "symbol": symbol,
            "price": price,
            "event_time": time.replace(tzinfo=None).isoformat(),
        }
        quote = {"symbol": symbol, "price": repr(price)}
        bodies += [
            json.dumps(fields, separators=separators).encode()
            for fields in (tick, quote)
        ]
        expected += [(symbol, price, time), (symbol, price, None)]
    slow_path_bodies = [b" " + payload for payload in bodies]
    validated = ingest.validate_records(records(spark, bodies + slow_path_bodies))
    assert collect_by_offset(validated, "symbol", "price", "event_time") == expected * 2


@pytest.mark.parametrize(
    "time",
    [
        datetime(2025, 3, 9, 2, 30, 0, 999999, tzinfo=UTC),
        datetime(2025, 11, 2, 4, 0, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500000, tzinfo=UTC),
    ],
    ids=["local clocks skip it", "local clocks repeat it", "before the epoch"],
)
def test_time_functions_ignore_session_time_zone(spark, time):
    result = make_df(spark, "t timestamp", [(time,)]).select(
        clock.format_utc_timestamp("t"),
        clock.to_utc_date("t"),
        clock.floor_timestamp("t", clock.HOUR),
        clock.shift("t", clock.DAY),
    )
    hour_start = time.replace(minute=0, second=0, microsecond=0)
    assert collect_rows(result) == [
        (f"{time:%Y-%m-%d %H:%M:%S}", time.date(), hour_start, time + clock.DAY)
    ]


def test_round_half_even_breaks_ties_on_scaled_double(spark):
    prices = make_df(
        spark,
        "price double, t timestamp",
        [(price, at(0)) for price in (0.125, 0.375, 2.675, math.inf)],
    )
    assert collect_rows(prices.select(round_half_even(col("price"), 2))) == [
        (0.12,),
        (0.38,),
        (2.68,),
        (math.inf,),
    ]
