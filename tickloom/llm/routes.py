"""Multi-stage shuffle of packed rows from many blocks to many shards, avoiding one row per (block, shard) pair.

A sender partitions its sorted entries into a bounded number of rows, each covering a range of shards. If the range
spans several shards, the row goes to a *relay*: an intermediate combiner with bounded fan-in that merges identical
entries and repartitions them into narrower ranges. The row count of each stage is therefore linear in the number of
senders, and a hot key present in every block cannot overload a task. Rows have the columns `block` (the sender) and
`shard` (the first shard of their range).
"""

from collections.abc import Callable
from functools import partial
from itertools import count, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from tickloom.llm.tasks import Columns, map_cogroups, map_groups

# With blocks of a few megabytes, one stage handles about ten gigabytes and two stages handle tens of terabytes.
FAN_OUT = 4_096

# Takes a relay's input rows and the `span` of the next stage, and returns the rows that the `relay` forwards.
CombineFn = Callable[..., Columns]


class ShuffleStage(NamedTuple):
    """A stage whose rows each cover `span` shards. Each shard range is partitioned by sender across `lanes` relays."""

    span: int
    lanes: int
    first: bool

    def relayed(self, rows: DataFrame) -> DataFrame:
        """Add the `relay` id to `rows`. Relay ids are contiguous, unlike block ids."""
        lane = pmod(xxhash64("block") if self.first else col("block"), lit(self.lanes))
        return rows.withColumn(
            "relay", expr(f"shard div {self.span}") * self.lanes + lane
        )


def plan_route(
    senders: int, shards: int, fan_out: int = FAN_OUT, copies: int = 1
) -> list[ShuffleStage]:
    """Plan the fewest stages in which no sender or receiver handles much more than `fan_out` rows.

    `copies` multiplies the number of relays, so the route supports that many times as many `senders`.
    """
    num_stages = next(
        n for n in count(1) if max(fan_out, 2) ** n >= max(senders, shards)
    )
    split_factor, merge_factor = (
        next(root for root in count(1) if root**num_stages >= total)
        for total in (shards, senders)
    )
    return [
        ShuffleStage(
            split_factor**remaining,
            copies * merge_factor**remaining,
            remaining == num_stages - 1,
        )
        for remaining in reversed(range(num_stages))
    ]


def route_to_shards(
    rows: DataFrame, route: list[ShuffleStage], combine: CombineFn
) -> DataFrame:
    """Shuffle `rows`, already partitioned for the first stage, through the relays until each targets one shard."""
    for stage, next_stage in pairwise(route):
        rows = map_groups(
            stage.relayed(rows),
            "relay",
            partial(combine, span=next_stage.span),
            rows.schema.toDDL(),
        )
    return rows


def query_shards(
    rows: DataFrame,
    route: list[ShuffleStage],
    combine: CombineFn,
    answer: Callable[[DataFrame], DataFrame],
    scatter_responses: Callable[[pa.Table, pa.Table], Columns],
) -> DataFrame:
    """Route `rows` to the shards, apply `answer` there, and return the responses to the original senders.

    On the return path, each relay calls `scatter_responses` with its input rows and the responses it received.
    """
    if len(route) == 1:
        return answer(rows)
    responses_df = query_shards(
        route_to_shards(rows, route[:2], combine),
        route[1:],
        combine,
        answer,
        scatter_responses,
    )
    relay_responses_df = responses_df.withColumnRenamed("block", "relay")
    return map_cogroups(
        route[0].relayed(rows),
        relay_responses_df,
        "relay",
        scatter_responses,
        responses_df.schema.toDDL(),
    )
