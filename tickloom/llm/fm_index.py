"""Remove duplicate word sequences using one FM-index per shard.

The index stores the Burrows-Wheeler transform of a shard's words in a wavelet tree, at about two bits per word per
level, and retains neither the text nor its suffix array. Backward search computes the matching statistics of the query
texts (Ohlebusch, Gog and Kuegel, 2010): the length of the longest repeated sequence starting at each word.
"""

import numpy as np
from pyspark.sql import DataFrame

from tickloom.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    spans_to_mask,
    hash_ngrams,
    bounds_to_parent_indices,
    concat_ranges,
    find_run_bounds,
)
from tickloom.llm.repeats import Block, WindowDeduplicator
from tickloom.llm.routes import FAN_OUT
from tickloom.llm.tasks import Columns
from tickloom.llm.texts import NON_SPACE, Texts, Words


def remove_repeated_words(
    docs: DataFrame,
    window: int = 35,
    block_bytes: int = 4 * 2**20,
    shard_segments: int = 12_000,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs at another position, in the same text or another.

    Words are split on ASCII whitespace and compared without normalisation. Duplicates are detected on the original
    input, and all occurrences are removed. For each row, returns `n_words`, `n_removed`, the remaining words joined by
    single spaces as `text`, and the removed ranges as `spans` (word indices, end exclusive).

    Texts of any length are searched in full, and null text has no words. Ids are not used for matching, so identical
    rows count as duplicates of each other. Other columns are ignored, and empty input produces empty output.
    """
    deduplicator = WindowDeduplicator(
        WordBlock, window, block_bytes, shard_segments, fan_out
    )
    return deduplicator.run(docs, "n_words long, n_removed long, text string")


class WaveletTree:
    """A wavelet tree stored level by level, with a cumulative popcount for each 32-bit block."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self.levels = []
        for bit in reversed(range((alphabet_size - 1).bit_length())):
            is_set = (symbols >> bit & 1).astype(bool)
            bits = np.packbits(
                np.append(is_set, np.zeros(32 - len(is_set) % 32, bool)),
                bitorder="little",
            ).view("<u4")
            counts = lengths_to_bounds(np.bitwise_count(bits))
            self.levels.append(
                (bit, counts[:-1] << 32 | bits, len(is_set) - counts[-1])
            )
            symbols = np.concatenate(
                [np.compress(~is_set, symbols), np.compress(is_set, symbols)]
            )
        self.leaves = self._descend(
            np.arange(alphabet_size), np.zeros(alphabet_size, np.int64)
        )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each of `symbols` before the corresponding position."""
        return self._descend(symbols, positions) - self.leaves[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for bit, blocks, n_zeros in self.levels:
            block = blocks.take(positions >> 5)
            n_ones = (block >> 32) + np.bitwise_count(
                block & ((1 << (positions & 31)) - 1)
            )
            positions = np.where(
                symbols >> bit & 1, n_zeros + n_ones, positions - n_ones
            )
        return positions


class FMIndex:
    """An FM-index over texts with `symbols` from 1 to `alphabet_size - 1`. Matches never cross the text `bounds`."""

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray, alphabet_size: int):
        text = np.insert(symbols.astype(np.int32), bounds[1:], 0)
        suffix_array = _build_suffix_array(text)
        self.size = len(text)
        self.transform = WaveletTree(text[suffix_array - 1], alphabet_size)
        self.smaller = lengths_to_bounds(np.bincount(text, minlength=alphabet_size))
        self.common = _build_lcp_array(text, suffix_array)
        next_smaller = self.size - _find_previous_smaller(self.common[::-1])[::-1]
        self.enclosing = np.array([_find_previous_smaller(self.common), next_smaller])

    def matching_statistics(
        self, symbols: np.ndarray, bounds: np.ndarray, min_count: int = 1
    ) -> np.ndarray:
        """Return the length of the longest match from each position that is indexed at least `min_count` times.

        All texts are searched backwards at once. A match that cannot be extended falls back to its longest prefix
        with more occurrences, which corresponds to the enclosing LCP interval.
        """
        statistics = np.zeros(len(symbols), np.int32)
        starts, positions = bounds[:-1], bounds[1:] - 1
        intervals = np.repeat([[0], [self.size]], len(positions), axis=1)
        match_lengths = np.zeros(len(positions), np.int32)
        while (active := positions >= starts).any():
            starts = starts[active]
            positions = positions[active]
            intervals = np.compress(active, intervals, axis=1)
            match_lengths = match_lengths[active]
            next_intervals = self.smaller[symbols[positions]] + self.transform.rank(
                symbols[positions], intervals
            )
            can_extend = next_intervals[1] - next_intervals[0] >= min_count
            can_advance = can_extend | (match_lengths == 0)
            intervals = np.where(can_extend, next_intervals, intervals)
            match_lengths = match_lengths + can_extend
            statistics[positions[can_advance]] = match_lengths[can_advance]
            positions = positions - can_advance
            low, high = intervals[:, ~can_advance]
            boundary = np.where(self.common[low] > self.common[high], low, high)
            intervals[:, ~can_advance], match_lengths[~can_advance] = (
                self.enclosing[:, boundary],
                self.common[boundary],
            )
        return statistics


class WordBlock(Block):
    """A block of texts deduplicated by word window. A window is a duplicate if it occurs at two or more positions."""

    earlier_only = False

    def __init__(self, texts: Texts, window: int):
        super().__init__(texts, window)
        self.words = texts.words(NON_SPACE)
        self.anchor = max(window // 4, 1)
        self.bounds, self.grams = self.words.bounds, hash_ngrams(
            self.words.hashes, self.anchor
        )

    def anchor_hashes(self, positions: np.ndarray | slice) -> np.ndarray:
        return self.grams[positions]

    def byte_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self.words.starts[starts], self.words.ends[ends - 1]

    @staticmethod
    def mark(segments: Texts, ranks: np.ndarray, window: int) -> np.ndarray:
        words = segments.words(NON_SPACE)
        data, bounds = _join_words(words, np.ones(len(words.starts), bool))
        encoded = to_binary_array(data, bounds).dictionary_encode()
        symbols = encoded.indices.to_numpy().astype(np.int64) + 1
        index = FMIndex(symbols, words.bounds, len(encoded.dictionary) + 1)
        # Every segment matches itself in the index, so a duplicate needs at least two occurrences.
        statistics = index.matching_statistics(symbols, words.bounds, min_count=2)
        return (
            statistics[
                concat_ranges(words.bounds[:-1], np.diff(words.bounds) - window + 1)
            ]
            >= window
        )

    def remove(self, removal_mask: np.ndarray) -> Columns:
        data, bounds = _join_words(self.words, ~removal_mask)
        retained_bounds = lengths_to_bounds(~removal_mask)[self.bounds]
        joined_texts = Texts(data.tobytes(), bounds[retained_bounds])
        return {
            "n_words": np.diff(self.bounds),
            "n_removed": np.diff(self.bounds - retained_bounds),
            "text": [
                joined_texts[i][:-1].decode(errors="replace")
                for i in range(len(joined_texts))
            ],
        }


def _join_words(words: Words, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the words selected by `mask`, each followed by a space, and return the bytes and word bounds."""
    starts = words.starts[mask]
    ends = words.ends[mask]
    data = np.frombuffer(words.texts.data, np.uint8)
    bounds = lengths_to_bounds(ends - starts + 1)
    joined = np.full(bounds[-1], ord(" "), np.uint8)
    is_word_byte = np.ones(bounds[-1], bool)
    is_word_byte[bounds[1:] - 1] = False
    joined[is_word_byte] = data[spans_to_mask(len(data), starts, ends)]
    return joined, bounds


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, packing as many ranks per sort key as fit. Each zero is distinct."""
    is_separator = text == 0
    ranks = np.where(
        is_separator, np.cumsum(is_separator) - 1, text + is_separator.sum()
    )
    prefix_length = 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        keys = ranks.copy()
        for digit in range(1, 63 // rank_bits):
            keys <<= rank_bits
            keys[: max(len(keys) - digit * prefix_length, 0)] |= ranks[
                digit * prefix_length :
            ]
        order = np.argsort(keys)
        run_bounds = find_run_bounds(keys[order])
        if len(run_bounds) > len(text):
            return order
        ranks[order], prefix_length = bounds_to_parent_indices(
            run_bounds
        ), prefix_length * (63 // rank_bits)


def _build_lcp_array(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and its predecessor, plus a trailing 0."""
    lcp = np.zeros(len(text) + 1, np.int32)
    rows = np.arange(1, len(text))
    left = suffix_array[:-1]
    right = suffix_array[1:]
    prefix_length = 0
    while len(rows):
        symbols = text[prefix_length:].take(left)
        is_match = (symbols == text[prefix_length:].take(right)) & (symbols != 0)
        lcp[rows[~is_match]] = prefix_length
        rows = rows[is_match]
        left = left[is_match]
        right = right[is_match]
        prefix_length = prefix_length + 1
    return lcp


def _find_previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's nearest preceding smaller value, or 0 for zeros. The first value must be 0."""
    pointers = np.where(values > 0, np.arange(-1, len(values) - 1, dtype=np.int32), 0)
    pending = np.flatnonzero(values)
    while len(pending := pending[values[pointers[pending]] >= values[pending]]):
        pointers[pending] = pointers[pointers[pending]]
    return pointers
