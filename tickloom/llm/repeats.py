"""Deduplicate text windows by sharding a corpus on content, so that identical windows are compared in the same task.

1. Documents are stored in compressed blocks.
2. A window's *anchor* is its minimum k-gram hash (its minimizer), so identical windows have the same anchor.
   Consecutive windows with the same anchor form a *segment*.
3. Anchors are counted, at eight bytes each. A segment with a unique anchor has no duplicates and is not shuffled.
   To mitigate skew, the windows of a hot anchor are recounted individually, each with its own hash as the anchor.
4. The remaining segments are shuffled to their anchor's shard. A block sends at most two copies of a segment.
5. Each shard's index flags duplicate windows by comparing content, not hashes, and the flags are sent to the blocks.

Each step depends only on materialized tables, so Spark can retry any task. With many blocks and shards, intermediate
relays combine identical anchors and segments (see `routes`), which bounds the fan-in and fan-out of every task.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    GOLDEN_RATIO_64,
    spans_to_mask,
    mix64,
    concat_ranges,
    find_run_bounds,
    assign_shards,
    sliding_argmin,
    to_span_array,
    unpack_binary,
)
from tickloom.llm.questions import (
    ANCHOR_SCHEMA,
    BY_ANCHOR,
    BY_WINDOW,
    HOT,
    REPEATED,
    SEGMENT_SCHEMA,
    SegmentBatch,
    AnchorCountRequest,
    RepeatMarkRequest,
    get_anchor_statuses,
)
from tickloom.llm.routes import plan_route
from tickloom.llm.tasks import (
    Batches,
    Columns,
    select_id_and_text,
    map_batches,
    map_cogroups,
    materialize_stage,
    iter_single_rows,
)
from tickloom.llm.texts import Texts, iter_chunks

_BLOCK_SCHEMA = "block long, doc_ids array<long>, bounds binary, data binary"
_ANCHORS_PER_SHARD = 2**19
_WINDOW_BATCH_SIZE = 2**15


class Segments(NamedTuple):
    """Runs of consecutive windows, each with its start offset in units, its window count and its anchor hash."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray

    def take(self, selector: np.ndarray) -> "Segments":
        return Segments(*(column[selector] for column in self))

    @staticmethod
    def join(parts: list["Segments"]) -> "Segments":
        empty = Segments(
            np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
        )
        return Segments(*map(np.concatenate, zip(empty, *parts)))


class Block(ABC):
    """A block's texts as a sequence of units, such as bytes or words, with the rule for detecting duplicate windows.

    `bounds` holds the start offsets of the texts, and `anchor` is the anchor length, both in units.
    """

    bounds: np.ndarray
    anchor: int
    # If true, a window is a duplicate only if it occurs in a document with a smaller id. Otherwise any match counts.
    earlier_only: bool

    def __init__(self, texts: Texts, window: int):
        self.texts, self.window = texts, window

    @abstractmethod
    def anchor_hashes(self, positions: np.ndarray | slice) -> np.ndarray:
        """Hash the k-gram of `anchor` units that starts at each of `positions`."""

    @abstractmethod
    def byte_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert unit spans to byte spans."""

    @staticmethod
    @abstractmethod
    def mark(segments: Texts, doc_ids: np.ndarray, window: int) -> np.ndarray:
        """Return a duplicate flag for each window in a shard's segments. `doc_ids` has one id per segment."""

    @abstractmethod
    def remove(self, removal_mask: np.ndarray) -> Columns:
        """Drop the units flagged in `removal_mask` and return the output columns for each text."""

    def segments(self) -> Segments:
        """Group all windows that do not cross a text boundary into segments."""
        num_windows = self.bounds[-1] - self.window + 1
        kgrams_per_window = self.window - self.anchor + 1
        crosses_boundary = np.zeros(self.bounds[-1], bool)
        tail_lengths = np.minimum(np.diff(self.bounds), self.window - 1)
        crosses_boundary[
            concat_ranges(self.bounds[1:] - tail_lengths, tail_lengths)
        ] = True
        parts = []
        for start in range(0, num_windows, _WINDOW_BATCH_SIZE):
            end = min(start + _WINDOW_BATCH_SIZE, num_windows)
            hashes = self.anchor_hashes(slice(start, end + kgrams_per_window - 1))
            min_positions = sliding_argmin(hashes, kgrams_per_window)
            min_positions[crosses_boundary[start:end]] = -1
            run_bounds = find_run_bounds(min_positions)
            positions = min_positions[run_bounds[:-1]]
            parts.append(
                Segments(
                    start + run_bounds[:-1],
                    np.diff(run_bounds),
                    mix64(hashes[positions]),
                ).take(positions >= 0)
            )
        return Segments.join(parts)

    def single_windows(self, segments: Segments) -> Segments:
        """Split `segments` into single-window segments, each anchored on a hash of the whole window."""
        starts = concat_ranges(segments.starts, segments.windows)
        anchors = np.full(len(starts), GOLDEN_RATIO_64)
        for offset in (
            *range(0, self.window - self.anchor, self.anchor),
            self.window - self.anchor,
        ):
            anchors = mix64(anchors + self.anchor_hashes(starts + offset))
        return Segments(starts, np.ones_like(starts), anchors)


@dataclass(frozen=True)
class WindowDeduplicator:
    """Removes duplicate windows using the block type `kind`. Each shard indexes about `shard_segments` segments."""

    kind: type[Block]
    window: int
    block_bytes: int
    shard_segments: int
    fan_out: int

    def run(self, docs: DataFrame, schema: str) -> DataFrame:
        """Return one row per document with `doc_id`, the `schema` columns from `kind.remove` and the removed `spans`."""
        blocks_df = materialize_stage(
            map_batches(select_id_and_text(docs), self._pack, _BLOCK_SCHEMA)
        )
        num_blocks = blocks_df.count()
        make_route = partial(plan_route, num_blocks, fan_out=self.fan_out)
        shards = num_blocks // 2 + 1
        count_request = AnchorCountRequest(
            shards, make_route(shards), BY_ANCHOR, hot_above=2 * self.shard_segments
        )
        responses_df = materialize_stage(
            count_request.ask(
                map_batches(
                    blocks_df, partial(self._send_anchors, count_request), ANCHOR_SCHEMA
                )
            )
        )
        num_repeated, num_hot = (
            total or 0
            for total in responses_df.agg(F.sum("repeated"), F.sum("hot")).first()
        )
        # The remaining steps form a single query plan, so all their cogroups reuse one shuffle of the blocks.
        num_hot_windows = num_hot * self.window // 2
        if num_hot:
            shards = num_hot_windows // _ANCHORS_PER_SHARD + 1
            count_request = AnchorCountRequest(shards, make_route(shards), BY_WINDOW)
            anchors_df = map_cogroups(
                blocks_df,
                responses_df,
                "block",
                partial(self._send_hot_windows, count_request),
                ANCHOR_SCHEMA,
            )
            responses_df = responses_df.union(count_request.ask(anchors_df))
        shards = (num_repeated + num_hot_windows // 2) // self.shard_segments + 1
        mark_request = RepeatMarkRequest(
            shards,
            make_route(shards),
            partial(self.kind.mark, window=self.window),
            self.kind.earlier_only,
        )
        segments_df = map_cogroups(
            blocks_df,
            responses_df,
            "block",
            partial(self._send_segments, mark_request),
            SEGMENT_SCHEMA,
        )
        responses_df = responses_df.union(mark_request.ask(segments_df))
        schema = f"doc_id long, {schema}, spans array<struct<start: long, end: long>>"
        return map_cogroups(
            blocks_df,
            responses_df,
            "block",
            partial(self._finish, shards=shards),
            schema,
        )

    def _pack(self, batches: Batches) -> Iterator[Columns]:
        for chunk_index, chunk in enumerate(iter_chunks(batches, self.block_bytes)):
            data, bounds = unpack_binary(chunk["text"])
            yield {
                "block": [TaskContext.get().partitionId() << 32 | chunk_index],
                "doc_ids": [chunk["doc_id"].to_pylist()],
                "bounds": [bounds.tobytes()],
                "data": [zstandard.compress(data, 1)],
            }

    def _open(self, block_row: pa.Table | pa.RecordBatch) -> Block:
        data = zstandard.decompress(block_row["data"][0].as_py())
        return self.kind(
            Texts(data, unpack_binary(block_row["bounds"], "<i8")[0]), self.window
        )

    def _send_anchors(
        self, request: AnchorCountRequest, batches: Batches
    ) -> Iterator[Columns]:
        for block_row in iter_single_rows(batches):
            yield request.rows(
                block_row["block"][0].as_py(), self._open(block_row).segments().anchors
            )

    def _send_hot_windows(
        self, request: AnchorCountRequest, block_row: pa.Table, responses: pa.Table
    ) -> Columns:
        block = self._open(block_row)
        segments = block.segments()
        hot_segments = segments.take(
            get_anchor_statuses(segments.anchors, responses, BY_ANCHOR) == HOT
        )
        return request.rows(
            block_row["block"][0].as_py(), block.single_windows(hot_segments).anchors
        )

    def _candidates(
        self, block_row: pa.Table, responses: pa.Table, block: Block, shards: int
    ) -> tuple[Segments, SegmentBatch]:
        """Return a block's candidate duplicate segments and the batch that describes them to the shards."""
        segments = block.segments()
        statuses = get_anchor_statuses(segments.anchors, responses, BY_ANCHOR)
        hot_windows = block.single_windows(segments.take(statuses == HOT))
        hot_windows = hot_windows.take(
            get_anchor_statuses(hot_windows.anchors, responses, BY_WINDOW) == REPEATED
        )
        segments = Segments.join([segments.take(statuses == REPEATED), hot_windows])
        starts, ends = block.byte_spans(
            segments.starts, segments.starts + segments.windows + self.window - 1
        )
        texts = [
            block.texts.data[start:end]
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        texts = pa.array(texts, pa.large_binary())
        doc_ids = block_row["doc_ids"][0].values.fill_null(2**63 - 1).to_numpy()
        segment_doc_ids = doc_ids[
            np.searchsorted(block.bounds, segments.starts, "right") - 1
        ]
        shard_ids = assign_shards(segments.anchors, shards)
        return segments, SegmentBatch(
            texts, segment_doc_ids, segments.windows, shard_ids, self.kind.earlier_only
        )

    def _send_segments(
        self, request: RepeatMarkRequest, block_row: pa.Table, responses: pa.Table
    ) -> Columns:
        segment_batch = self._candidates(
            block_row, responses, self._open(block_row), request.shards
        )[1]
        return segment_batch.rows(block_row["block"][0].as_py(), request.route[0].span)

    def _finish(self, block_row: pa.Table, responses: pa.Table, shards: int) -> Columns:
        block = self._open(block_row)
        segments, segment_batch = self._candidates(block_row, responses, block, shards)
        duplicate_starts = concat_ranges(segments.starts, segments.windows)[
            segment_batch.marks(responses)
        ]
        removal_mask = spans_to_mask(
            block.bounds[-1], duplicate_starts, duplicate_starts + self.window
        )
        spans = to_span_array(removal_mask, block.bounds)
        return {
            "doc_id": block_row["doc_ids"][0].values,
            **block.remove(removal_mask),
            "spans": spans,
        }
