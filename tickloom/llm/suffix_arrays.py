"""Remove byte substrings that occur in earlier documents, using leveled suffix arrays in each shard.

A shard processes its text in batches by ascending document id. Each batch gets its own suffix array, which is
merge-scanned against the existing levels for long matches and then added as a new level. Levels with the same batch
count are merged (Bentley and Saxe, 1980), so the number of levels is logarithmic and no suffix is sorted twice.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tickloom.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    lengths_to_bounds,
    bounds_to_parent_indices,
    concat_ranges,
    find_run_bounds,
)
from tickloom.llm.repeats import Block, WindowDeduplicator
from tickloom.llm.routes import FAN_OUT
from tickloom.llm.tasks import Columns
from tickloom.llm.texts import Texts

_SUFFIX_BATCH_SIZE = 2**16


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 50,
    block_bytes: int = 4 * 2**20,
    shard_segments: int = 32_000,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every substring of `length` bytes (at least 8) that also occurs in a document with a smaller id.

    Substrings are matched against the original input and never cross documents. Each output row has `n_bytes`,
    `n_removed`, the `kept` bytes, which may split a multi-byte character, and the removed `spans` (end exclusive).

    Texts are searched in full regardless of length, and a null text is treated as empty. Rows with the same id are
    not deduplicated against each other, and null ids sort last. Other columns are ignored, and empty input gives
    empty output.
    """
    if length < 8:
        raise ValueError("Repeats must be at least 8 bytes long.")
    deduplicator = WindowDeduplicator(
        ByteBlock, length, block_bytes, shard_segments, fan_out
    )
    return deduplicator.run(docs, "n_bytes long, n_removed long, kept binary")


class SuffixLevel(NamedTuple):
    """Distinct suffixes in sorted order, each with the id of the first document that contains it."""

    batches: int
    suffixes: np.ndarray
    owners: np.ndarray


class LeveledSuffixArray:
    """Suffix arrays over `data`. Suffixes are sorted by their first `length` bytes, as longer matches do not matter."""

    def __init__(self, data: bytes, length: int):
        self.strings = np.ndarray(
            len(data) - length + 1, f"S{length}", data, strides=(1,)
        )
        self.levels: list[SuffixLevel] = []

    def add(self, suffixes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Index a batch of suffixes and return the id of the first document that contains each.

        `doc_ids` must be in ascending order within and across batches.
        """
        strings = self.strings[suffixes]
        order = np.argsort(strings, kind="stable")
        run_bounds = find_run_bounds(strings[order])
        first_indices = order[run_bounds[:-1]]
        first_doc_ids = doc_ids[first_indices]
        unmatched = np.arange(len(first_indices))
        for level in self.levels:
            found, match_indices = self._scan(level, strings[first_indices[unmatched]])
            first_doc_ids[unmatched[found]] = level.owners[match_indices]
            unmatched = unmatched[~found]
        self._push(
            SuffixLevel(
                1, suffixes[first_indices[unmatched]], doc_ids[first_indices[unmatched]]
            )
        )
        result = np.empty_like(doc_ids)
        result[order] = first_doc_ids[bounds_to_parent_indices(run_bounds)]
        return result

    def _scan(
        self, level: SuffixLevel, strings: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the sorted `strings` found in `level`, and the indices of the matching entries."""
        combined = np.concatenate([self.strings[level.suffixes], strings])
        predecessors = np.flatnonzero(
            _merge_sorted_runs(combined) >= len(level.suffixes)
        ) - np.arange(1, len(strings) + 1)
        found = (predecessors >= 0) & (combined[predecessors] == strings)
        return found, predecessors[found]

    def _push(self, level: SuffixLevel) -> None:
        while self.levels and self.levels[-1].batches == level.batches:
            older = self.levels.pop()
            suffixes = np.concatenate([older.suffixes, level.suffixes])
            order = _merge_sorted_runs(self.strings[suffixes])
            level = SuffixLevel(
                2 * level.batches,
                suffixes[order],
                np.concatenate([older.owners, level.owners])[order],
            )
        self.levels.append(level)


class ByteBlock(Block):
    """A block of byte windows, where a window is a duplicate if it occurs in a document with a smaller id."""

    earlier_only = True

    def __init__(self, texts: Texts, window: int):
        super().__init__(texts, window)
        self.bounds = texts.bounds
        self.anchor = max(window // 16, 1) * 8

    def anchor_hashes(self, positions: np.ndarray | slice) -> np.ndarray:
        hashes = self.texts.eights[positions] * GOLDEN_RATIO_64
        for offset in range(8, self.anchor, 8):
            hashes += self.texts.eights[offset:][positions]
            hashes *= GOLDEN_RATIO_64
        return hashes ^ (hashes >> np.uint64(32))

    def byte_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return starts, ends

    @staticmethod
    def mark(segments: Texts, doc_ids: np.ndarray, window: int) -> np.ndarray:
        window_counts = np.diff(segments.bounds) - window + 1
        suffixes = concat_ranges(segments.bounds[:-1], window_counts)
        suffix_doc_ids = np.repeat(doc_ids, window_counts)
        segment_order = np.argsort(doc_ids, kind="stable")
        insertion_order = concat_ranges(
            lengths_to_bounds(window_counts)[segment_order],
            window_counts[segment_order],
        )
        suffix_array = LeveledSuffixArray(segments.data, window)
        is_duplicate = np.empty(len(suffixes), bool)
        for start in range(0, len(insertion_order), _SUFFIX_BATCH_SIZE):
            batch = insertion_order[start : start + _SUFFIX_BATCH_SIZE]
            is_duplicate[batch] = (
                suffix_array.add(suffixes[batch], suffix_doc_ids[batch])
                < suffix_doc_ids[batch]
            )
        return is_duplicate

    def remove(self, removal_mask: np.ndarray) -> Columns:
        cumulative_removed = np.searchsorted(np.flatnonzero(removal_mask), self.bounds)
        return {
            "n_bytes": np.diff(self.bounds),
            "n_removed": np.diff(cumulative_removed),
            "kept": to_binary_array(
                np.frombuffer(self.texts.data, np.uint8)[~removal_mask],
                self.bounds - cumulative_removed,
            ),
        }


def _merge_sorted_runs(runs: np.ndarray) -> np.ndarray:
    """Return the indices that merge two sorted runs. NumPy's stable sort detects the runs and merges in one pass."""
    return np.argsort(runs, kind="stable")
