"""A small edge-case dataset for tests. All data, including the corrupt payloads, is synthetic.

Timestamps fall on a coarse grid, or one microsecond off it, so ties and exact boundary values are common. The data
is skewed: one symbol has a third of the ticks and one tick has hundreds of duplicates. Nullable columns include nulls.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta, timezone
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq

from tests.rows import make_arrow_table
from tickloom.plans.dataset import SCHEMAS

PAIRS = [
    ("ORVKDOLQ", "ORVK", "DOLQ"),
    ("TALZDOLQ", "TALZ", "DOLQ"),
    ("JOXADOLQ", "JOXA", "DOLQ"),
    ("MIRQDOLQ", "MIRQ", "DOLQ"),
    ("TALZORVK", "TALZ", "ORVK"),
    ("ZUMQTALZ", "ZUMQ", "TALZ"),
    ("ZUMQORVK", "ZUMQ", "ORVK"),
    ("ZUMQVAXQ", "ZUMQ", "VAXQ"),
    ("DOLQFENQ", "DOLQ", "FENQ"),
    ("LOSTISLE", "LOST", "ISLE"),
    ("MUTEDOLQ", "MUTE", "DOLQ"),
]
UNLISTED_SYMBOLS = [
    "talzdolq",
    "",
    " ",
    "null",
    'A"B\\C',
    "CAFÉ",
    "Ｏ",
    "\U0001f680",
    "X" * 300,
]
SYMBOLS = [symbol for symbol, _, _ in PAIRS[:-1]] + UNLISTED_SYMBOLS
EDGE_CASE_PRICES = [None, math.nan, math.inf, -math.inf, 0.0, -1.0]
INVALID_TIMESTAMPS = [None, 1741392124, "12:30:00", "2025-02-30T00:00:00"]
INVALID_PAYLOADS = [
    None,
    b"",
    b"ping",
    b"42",
    b"null",
    b"{}",
    b"[{}]",
    b'{"symbol": "A", "price": 1',
    b"\xff\xfe{}",
]
INVALID_RESPONSE_BODIES = [
    None,
    "",
    "{}",
    "<html>",
    '{"symbol":"A"}',
    '{"symbol":"A","price":"NaN"}',
    '[{"symbol":"A","price":1}]',
]

HISTORY_START = datetime(2025, 3, 4, 23, 20, tzinfo=UTC)
ARRIVALS_START = datetime(2025, 3, 5, 0, 35, tzinfo=UTC)
TOPIC_START = datetime(2025, 3, 8, 23, 45, tzinfo=UTC)


def tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    ticks = _generate_ticks(
        rng, HISTORY_START, minutes=80, count=5000
    ) + _generate_ticks(rng, HISTORY_START - timedelta(days=1), 70, 400)
    ticks += [(*ticks[0][:2], HISTORY_START, 0, 1)] * 300
    responses = _generate_responses(rng)
    return {
        "ticks": ticks,
        "tick_arrivals": _generate_arrivals(rng, ticks),
        "quote_responses": responses,
        "topic_records": _generate_records(rng, responses),
        "viewer_settings": _generate_viewers(rng),
        "symbol_pairs": PAIRS,
    }


def write(folder: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    for table, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(table, [])),
            folder / f"{table}.parquet",
        )
    return str(folder)


def _random_timestamp(rng: random.Random, start: datetime, minutes: int) -> datetime:
    return start + timedelta(
        seconds=10 * rng.randrange(6 * minutes + 1),
        microseconds=rng.choice([0, 0, 0, 0, 1, -1]),
    )


def _random_symbol(rng: random.Random) -> str:
    return rng.choices(SYMBOLS, [30] + [6] * 9 + [0.7] * len(UNLISTED_SYMBOLS))[0]


def _random_price(rng: random.Random, symbol: str, event_time: datetime) -> float:
    minute = event_time.minute
    if symbol == "MIRQDOLQ" or (symbol == "ORVKDOLQ" and 10 <= minute < 20):
        return 125.0
    correlated_move = (
        math.sin(minute * minute)
        if symbol.startswith(("TALZ", "JOXA"))
        else math.cos(minute * len(symbol))
    )
    price = (SYMBOLS.index(symbol) + 1) ** 3 * (
        1 + correlated_move / 150 + rng.gauss(0, 0.001)
    )
    return round(price * rng.choices([1, 1.1, 10], [97, 2, 1])[0], 4)


def _generate_ticks(
    rng: random.Random, start: datetime, minutes: int, count: int
) -> list[tuple]:
    rows = []
    for _ in range(count):
        symbol = _random_symbol(rng)
        event_time = _random_timestamp(rng, start, minutes)
        price = (
            rng.choice(EDGE_CASE_PRICES)
            if rng.random() < 0.02
            else _random_price(rng, symbol, event_time)
        )
        offset = (
            2**32
            + int(event_time.timestamp()) // 4
            + rng.choices([0, 9, 40, 1000], [80, 10, 7, 3])[0]
        )
        row = (
            None if rng.random() < 0.01 else symbol,
            price,
            None if rng.random() < 0.01 else event_time,
        )
        rows += [(*row, rng.randrange(3), offset)] * rng.choice([1, 1, 1, 2])
        if rng.random() < 0.03:
            rows.append((*row, rng.randrange(3), offset + 1))
    return rows


def _generate_arrivals(rng: random.Random, stored_ticks: list[tuple]) -> list[tuple]:
    """Generate batches with overlapping event times and redelivered rows. The first and fourth have no valid ticks."""
    rows = [
        (None, None, None, 0, 0, -1),
        ("ORVKDOLQ", math.nan, ARRIVALS_START, 0, 0, 5),
    ]
    for i, batch_no in enumerate((0, 2, 9)):
        new_ticks = _generate_ticks(
            rng, ARRIVALS_START + timedelta(minutes=5 * i), minutes=9, count=700
        )
        historical_ticks = [
            row
            for row in rng.sample(stored_ticks, 60)
            if row[2] is None or row[2] < ARRIVALS_START
        ]
        redelivered_ticks = [row[:5] for row in rng.sample(rows, min(len(rows), 80))]
        rows += [
            (*row, batch_no) for row in new_ticks + historical_ticks + redelivered_ticks
        ]
    return rows


def _generate_responses(rng: random.Random) -> list[tuple]:
    rows = []
    for response_id in range(1500):
        symbol = _random_symbol(rng)
        event_time = _random_timestamp(rng, TOPIC_START, 30)
        price = _random_price(rng, symbol, event_time)
        body = json.dumps(
            {"symbol": symbol, "price": rng.choice([price, f"{price:.8f}"])},
            separators=(",", ":"),
        )
        poller = rng.choice([1, 1, 2, 3])
        status = rng.choices(
            [200, 304, 400, 503, None],
            [10, 1, 1, 1, 1] if poller != 3 else [1, 0, 1, 1, 1],
        )[0]
        body = rng.choice(INVALID_RESPONSE_BODIES) if rng.random() < 0.1 else body
        rows.append((response_id, poller, symbol.lower(), status, body, event_time))
    return rows + [(response_id + 10_000, *rest) for response_id, *rest in rows[:50]]


def _generate_payload(
    rng: random.Random, symbol: str, price: float, event_time: datetime
) -> bytes | None:
    naive_time = event_time.replace(tzinfo=None).isoformat()
    zoned_time = event_time.astimezone(
        timezone(timedelta(hours=-3, minutes=-30))
    ).isoformat()
    variants = {
        "symbol": [None, 7, True],
        "price": [str(price), str(price), "n/a", "NaN", True, *EDGE_CASE_PRICES],
        "event_time": [
            naive_time + "Z",
            zoned_time,
            naive_time.replace("T", " "),
            *INVALID_TIMESTAMPS,
        ],
    }
    fields = {"symbol": symbol, "price": price, "event_time": naive_time}
    if rng.random() < 0.2:
        field_name = rng.choice(list(variants))
        fields[field_name] = rng.choice(variants[field_name])
    if rng.random() < 0.05:
        fields = {"extra": {"price": 1}, **dict(reversed(fields.items()))}
    if rng.random() < 0.03:
        return rng.choice(INVALID_PAYLOADS)
    return json.dumps(fields, ensure_ascii=rng.random() < 0.5).encode()


def _generate_records(rng: random.Random, responses: list[tuple]) -> list[tuple]:
    parsed_responses = [
        (json.loads(body), event_time)
        for *_, body, event_time in responses
        if body not in INVALID_RESPONSE_BODIES
    ]
    ticks = []
    for body, event_time in parsed_responses:
        ticks += [(body["symbol"], float(body["price"]), event_time)] * rng.choice(
            [0, 1, 1, 2]
        )
    for _ in range(1200):
        symbol, event_time = _random_symbol(rng), _random_timestamp(
            rng, TOPIC_START, 30
        )
        ticks.append((symbol, _random_price(rng, symbol, event_time), event_time))
    rows, offsets = [], {}
    for symbol, price, event_time in ticks:
        topic_partition = (
            rng.choices(["raw_events", "backup_events"], [9, 1])[0],
            rng.randrange(2),
        )
        offsets[topic_partition] = (
            offsets.get(topic_partition, 60) + rng.choices([1, 2, 200], [95, 4, 1])[0]
        )
        append_time = event_time + timedelta(
            seconds=rng.choice([0, 0, 1, -120, 120, 121, 200])
        )
        rows += [
            (
                *topic_partition,
                offsets[topic_partition],
                append_time,
                _generate_payload(rng, symbol, price, event_time),
            )
        ] * rng.choice([1, 1, 1, 3])
    return rows


def _generate_viewers(rng: random.Random) -> list[tuple]:
    selections = [
        None,
        [],
        [None],
        ["GONE"],
        ["MIRQDOLQ", None, "MIRQDOLQ"],
        [""],
        ["null", "CAFÉ"],
    ]
    selections += [rng.sample(SYMBOLS, size) for size in (1, 2, 5, 12)]
    limits = [-5, 0, 1, 30, 200, 1500, 2**31 - 1]
    return [
        (viewer_id, *setting)
        for viewer_id, setting in enumerate(product(limits, selections))
    ]
