"""Request/response protocol between the blocks of a corpus and its content shards.

A block sends one packed request row to each shard it needs to query, and receives one response row from each. When
there are many blocks or shards, the rows are routed through relays (see `routes`). A relay merges the requests of its
senders, forwards them as if it were a block itself, and distributes the responses back to the senders.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickloom.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    bounds_to_parent_indices,
    concat_ranges,
    find_run_bounds,
    assign_shards,
    unpack_binary,
)
from tickloom.llm.routes import ShuffleStage, query_shards
from tickloom.llm.tasks import Columns, map_shards
from tickloom.llm.texts import Texts

ANCHOR_SCHEMA = "shard long, block long, anchors binary"
SEGMENT_SCHEMA = "shard long, block long, headers binary, data binary"
SINGLE, REPEATED, HOT = range(3)
BY_ANCHOR, BY_WINDOW, MARKS = range(3)

_RESPONSE_SCHEMA = (
    "block long, step int, shard long, answer binary, repeated long, hot long"
)
_HEADER_DTYPE = np.dtype(
    [("size", "<i4"), ("windows", "<i4"), ("rank", "<i8"), ("home", "<i4")]
)
_COUNT_BITS = np.uint64(16)
_MAX_COUNT = 2**16 - 1


@dataclass(frozen=True)
class ShardRequest(ABC):
    """One request/response step across `shards` shards, with handlers for the shards and the relays on `route`."""

    shards: int
    route: list[ShuffleStage]

    def ask(self, requests: DataFrame) -> DataFrame:
        """Send the blocks' `requests` to the shards and return one response per request."""
        handle_requests = partial(
            map_shards, shards=self.shards, work=self.answer, schema=_RESPONSE_SCHEMA
        )
        return query_shards(
            requests, self.route, self.combine, handle_requests, self.hand_back
        )

    @abstractmethod
    def answer(self, requests: pa.Table) -> Columns:
        """Compute a shard's response to each of its `requests`."""

    @abstractmethod
    def combine(self, requests: pa.Table, span: int) -> Columns:
        """Merge a relay's incoming `requests` into outgoing requests that each cover `span` shards."""

    @abstractmethod
    def hand_back(self, requests: pa.Table, responses: pa.Table) -> Columns:
        """Build a response to each of a relay's incoming `requests` from the `responses` to its merged requests."""


@dataclass(frozen=True)
class AnchorCountRequest(ShardRequest):
    """Request that classifies each anchor as single, repeated or hot (more than `hot_above` occurrences)."""

    step: int
    hot_above: float = float("inf")

    def rows(self, block_id: int, hashes: np.ndarray) -> Columns:
        """Build a block's request rows: the sorted distinct anchors in `hashes`, with their counts in the low bits."""
        anchors = np.sort(hashes >> _COUNT_BITS)
        run_bounds = find_run_bounds(anchors)
        return self._cut(
            block_id,
            _pack_anchor_counts(anchors[run_bounds[:-1]], np.diff(run_bounds)),
            self.route[0].span,
        )

    def answer(self, requests: pa.Table) -> Columns:
        anchors, counts, bounds = _unpack_anchor_counts(requests)
        inverse_indices = np.unique(anchors, return_inverse=True)[1]
        totals = np.bincount(inverse_indices, counts)[inverse_indices]
        statuses = np.select(
            [totals > self.hot_above, totals > 1], [HOT, REPEATED], SINGLE
        ).astype(np.uint8)
        return self._reply(requests, statuses, counts, bounds)

    def combine(self, requests: pa.Table, span: int) -> Columns:
        anchors, counts, _ = _unpack_anchor_counts(requests)
        unique_anchors, inverse_indices = np.unique(anchors, return_inverse=True)
        packed = _pack_anchor_counts(
            unique_anchors, np.bincount(inverse_indices, counts).astype(np.int64)
        )
        return self._cut(requests["relay"][0].as_py(), packed, span)

    def hand_back(self, requests: pa.Table, responses: pa.Table) -> Columns:
        anchors, counts, bounds = _unpack_anchor_counts(requests)
        return self._reply(
            requests, _decode_statuses(anchors, responses, self.step), counts, bounds
        )

    def _cut(self, sender_id: int, packed: np.ndarray, span: int) -> Columns:
        row_bounds, routing_cols = _route_to_shards(
            sender_id, assign_shards(packed, self.shards), span
        )
        return {**routing_cols, "anchors": to_binary_array(packed, row_bounds)}

    def _reply(
        self,
        requests: pa.Table,
        statuses: np.ndarray,
        counts: np.ndarray,
        bounds: np.ndarray,
    ) -> Columns:
        repeated_counts = np.add.reduceat(
            np.minimum(counts, 2) * (statuses == REPEATED), bounds[:-1]
        )
        hot_counts = np.add.reduceat(counts * (statuses == HOT), bounds[:-1])
        return _build_response_rows(
            requests,
            self.step,
            to_binary_array(statuses, bounds),
            repeated_counts,
            hot_counts,
        )


class SegmentBatch:
    """Text segments with their target shards (`homes`), document ids (`ranks`) and window counts (`windows`).

    Identical segments are deduplicated: only the first occurrence and one representative of all later occurrences are
    sent. `sent` holds their indices, and `stand_ins` maps each segment to its representative's position in `sent`.
    """

    def __init__(
        self,
        texts: pa.Array,
        ranks: np.ndarray,
        windows: np.ndarray,
        shard_ids: np.ndarray,
        earlier_only: bool,
    ):
        self.texts = texts
        self.ranks = ranks
        self.windows = windows
        self.homes = shard_ids
        order_keys = ranks if earlier_only else np.arange(len(texts))
        codes = texts.dictionary_encode().indices.to_numpy().astype(np.int64)
        min_order_keys = np.full(len(codes), 2**63 - 1)
        np.minimum.at(min_order_keys, codes, order_keys)
        dedup_keys = (
            shard_ids * (2 * len(codes))
            + 2 * codes
            + (order_keys > min_order_keys[codes])
        )
        self.sent, self.stand_ins = np.unique(
            dedup_keys, return_index=True, return_inverse=True
        )[1:]

    def rows(self, sender_id: int, span: int) -> Columns:
        """Pack the deduplicated segments into one request row per range of `span` shards."""
        data, bounds = unpack_binary(self.texts.take(self.sent))
        headers = np.empty(len(self.sent), _HEADER_DTYPE)
        headers["size"], headers["rank"] = np.diff(bounds), self.ranks[self.sent]
        headers["windows"], headers["home"] = (
            self.windows[self.sent],
            self.homes[self.sent],
        )
        row_bounds, routing_cols = _route_to_shards(
            sender_id, self.homes[self.sent], span
        )
        return {
            **routing_cols,
            "headers": to_binary_array(headers, row_bounds),
            "data": to_binary_array(data, bounds[row_bounds]),
        }

    def spread(self, repeat_mask: np.ndarray) -> np.ndarray:
        """Expand the per-window `repeat_mask` of the deduplicated segments to all segments."""
        return repeat_mask[
            concat_ranges(
                lengths_to_bounds(self.windows[self.sent])[self.stand_ins], self.windows
            )
        ]

    def marks(self, responses: pa.Table) -> np.ndarray:
        """Decode the shards' `responses` into a mask of the repeated windows in all segments."""
        return self.spread(_collect_responses(responses, MARKS).view(bool))


@dataclass(frozen=True)
class RepeatMarkRequest(ShardRequest):
    """Request that flags each segment's repeated windows. `mark` computes the mask from a shard's segments and ranks."""

    mark: Callable[[Texts, np.ndarray], np.ndarray]
    earlier_only: bool

    def answer(self, requests: pa.Table) -> Columns:
        segments, bounds = self._open(requests)
        repeat_mask = self.mark(
            Texts.of(segments.texts.take(segments.sent)), segments.ranks[segments.sent]
        )
        return self._reply(requests, segments.spread(repeat_mask), bounds)

    def combine(self, requests: pa.Table, span: int) -> Columns:
        return self._open(_sort_rows(requests))[0].rows(
            requests["relay"][0].as_py(), span
        )

    def hand_back(self, requests: pa.Table, responses: pa.Table) -> Columns:
        requests = _sort_rows(requests)
        segments, bounds = self._open(requests)
        return self._reply(requests, segments.marks(responses), bounds)

    def _open(self, requests: pa.Table) -> tuple[SegmentBatch, np.ndarray]:
        """Deserialise `requests` into a segment batch and each row's bounds within the batch's windows."""
        headers, bounds = unpack_binary(requests["headers"], _HEADER_DTYPE)
        texts = to_binary_array(
            unpack_binary(requests["data"])[0], lengths_to_bounds(headers["size"])
        )
        segments = SegmentBatch(
            texts,
            headers["rank"],
            headers["windows"],
            headers["home"].astype(np.int64),
            self.earlier_only,
        )
        return segments, lengths_to_bounds(segments.windows)[bounds]

    def _reply(
        self, requests: pa.Table, repeat_mask: np.ndarray, bounds: np.ndarray
    ) -> Columns:
        zeros = np.zeros(len(requests), np.int64)
        return _build_response_rows(
            requests, MARKS, to_binary_array(repeat_mask, bounds), zeros, zeros
        )


def get_anchor_statuses(
    hashes: np.ndarray, responses: pa.Table, step: int
) -> np.ndarray:
    """Return the status (single, repeated or hot) of each hash that a block passed to `AnchorCountRequest.rows`."""
    return _decode_statuses(hashes >> _COUNT_BITS, responses, step)


def _decode_statuses(anchors: np.ndarray, responses: pa.Table, step: int) -> np.ndarray:
    order = np.argsort(anchors)
    statuses = np.empty(len(order), np.uint8)
    statuses[order] = _collect_responses(responses, step)[
        bounds_to_parent_indices(find_run_bounds(anchors[order]))
    ]
    return statuses


def _pack_anchor_counts(anchors: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return anchors << _COUNT_BITS | np.minimum(counts, _MAX_COUNT).view(np.uint64)


def _unpack_anchor_counts(
    requests: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchors in `requests`, their counts, and each row's bounds within those arrays."""
    packed, bounds = unpack_binary(requests["anchors"], "<u8")
    return (
        packed >> _COUNT_BITS,
        (packed & np.uint64(_MAX_COUNT)).view(np.int64),
        bounds,
    )


def _sort_rows(requests: pa.Table) -> pa.Table:
    """Sort `requests` deterministically: a relay reads them twice, and shuffle order may differ between reads."""
    return requests.sort_by([("shard", "ascending"), ("block", "ascending")])


def _route_to_shards(
    sender_id: int, shard_ids: np.ndarray, span: int
) -> tuple[np.ndarray, Columns]:
    """Split sorted `shard_ids` into one row per `span` shards. Return the row bounds and the shard and block columns."""
    row_bounds = find_run_bounds(shard_ids // span)
    return row_bounds, {
        "shard": shard_ids[row_bounds[:-1]] // span * span,
        "block": np.full(len(row_bounds) - 1, sender_id),
    }


def _build_response_rows(
    requests: pa.Table,
    step: int,
    payload: pa.Array,
    repeated_counts: np.ndarray,
    hot_counts: np.ndarray,
) -> Columns:
    routing_cols = {
        "block": requests["block"],
        "step": [step] * len(requests),
        "shard": requests["shard"],
    }
    return {
        **routing_cols,
        "answer": payload,
        "repeated": repeated_counts,
        "hot": hot_counts,
    }


def _collect_responses(responses: pa.Table, step: int) -> np.ndarray:
    """Concatenate the response payloads that a sender received for `step`, in request order."""
    return unpack_binary(
        responses.filter(pc.equal(responses["step"], step)).sort_by("shard")["answer"]
    )[0]
