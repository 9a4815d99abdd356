"""Store one shard of an n-gram model as a trie of Elias-Fano sequences (Pibiri and Venturini, 2017).

Each level lists the n-grams of one length in sorted order. Its *pointers* give the offset of each n-gram's children in
the next level. Its *keys* hold the last word ids, each offset by the key preceding its context's first child, so that
the sequence is monotonic. Both are searched in compressed form, directly from a memory-mapped file.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

from tickloom.llm.arrays import lengths_to_bounds, find_run_bounds

# Quantisation code for probability zero, used for n-grams missing from the trie. Code 0 represents probability one.
ABSENT_CODE = 255

# Lookup table of the bit positions of each byte value, with the set bits listed first.
_SET_BIT_POSITIONS = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), kind="stable"
).astype(np.uint8)


class EliasFano:
    """A compressed non-decreasing sequence. Each value's `width` low bits are stored verbatim, the rest in unary."""

    def __init__(self, data: bytes | pa.Buffer):
        words = np.frombuffer(data, "<u8")
        self.width, self.buckets, n_high_words = map(int, words[:3])
        self._high = words[3 : 3 + n_high_words]
        low = words[3 + n_high_words :]
        self._low_eights = np.ndarray(8 * len(low) - 7, "<i8", low, strides=(1,))
        self._ones = lengths_to_bounds(np.bitwise_count(self._high))
        self._zeros = 64 * np.arange(len(self._ones)) - self._ones

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        """Encode `values` in about 2 + log2(mean gap) bits each. The mean gap must be below 2 ** 56."""
        indices = np.arange(len(values))
        max_value = int(values.max(initial=0))
        width = max((max_value // max(len(values), 1)).bit_length() - 1, 0)
        n_buckets = (max_value >> width) + 1
        # Each high-bit bucket starts with a zero. Two trailing sentinel zeros support searches past the last bucket.
        high = _pack_bit_fields(
            (values >> width) + indices + 1,
            np.ones_like(values),
            len(values) + n_buckets + 2,
        )
        low = _pack_bit_fields(
            indices * width, values & (2**width - 1), len(values) * width
        )
        return (
            np.concatenate(
                [np.array([width, n_buckets, len(high)], np.uint64), high, low]
            )
            .astype("<u8")
            .tobytes()
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (
            self._select(indices, ones=True) - indices - 1
        ) << self.width | self._low(indices)

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first element >= each of `values`, and whether it is an exact match."""
        buckets = np.minimum(values >> self.width, self.buckets)
        target_bits = values & (2**self.width - 1)
        indices, ends = (
            self._select(bucket, ones=False) - bucket
            for bucket in (buckets, buckets + 1)
        )
        active = np.flatnonzero(indices < ends)
        low, high = indices[active], ends[active]
        while len(active):
            middle = (low + high) >> 1
            is_smaller = self._low(middle) < target_bits[active]
            low = np.where(is_smaller, middle + 1, low)
            high = np.where(is_smaller, high, middle)
            indices[active] = low
            unfinished = np.flatnonzero(low < high)
            active = active[unfinished]
            low = low[unfinished]
            high = high[unfinished]
        return indices, (indices < ends) & (self._low(indices) == target_bits)

    def _low(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        return self._low_eights[bit_offsets >> 3] >> (bit_offsets & 7) & (
            2**self.width - 1
        )

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the positions in the high bits of the ones (or zeros, if `ones` is false) with the given `ranks`."""
        cumulative_counts = self._ones if ones else self._zeros
        word_idx = np.searchsorted(cumulative_counts, ranks, "right") - 1
        words = self._high[word_idx] if ones else ~self._high[word_idx]
        remaining = (ranks - cumulative_counts[word_idx]).astype(np.uint8)
        bit_offsets = np.zeros(len(ranks), np.uint8)
        for half_width in (32, 16, 8):
            lower_count = np.bitwise_count(words & np.uint64(2**half_width - 1))
            in_upper_half = lower_count <= remaining
            remaining -= lower_count * in_upper_half
            words >>= in_upper_half * np.uint8(half_width)
            bit_offsets += in_upper_half * np.uint8(half_width)
        return (
            64 * word_idx
            + bit_offsets
            + _SET_BIT_POSITIONS[words.astype(np.uint8), remaining]
        )


class TrieLevel(NamedTuple):
    """The n-grams of one length, with their discounted probabilities and back-off weights quantised to a byte each."""

    keys: EliasFano
    pointers: EliasFano
    probabilities: np.ndarray
    backoffs: np.ndarray


class NgramTrie:
    """A trie stored in one Arrow file. Local files are memory-mapped, and remote files are read in full."""

    def __init__(self, filesystem: fs.FileSystem, path: str):
        with (
            pa.memory_map(path)
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file(path)
        ) as file:
            batch = pa.ipc.open_file(file).get_batch(0)
        self.levels = []
        for row in zip(*batch.columns):
            keys, pointers, *codes = (value.as_buffer() for value in row)
            self.levels.append(
                TrieLevel(
                    EliasFano(keys),
                    EliasFano(pointers),
                    *(np.frombuffer(c, "u1") for c in codes)
                )
            )

    @staticmethod
    def write(
        filesystem: fs.FileSystem, path: str, levels: Sequence[tuple[np.ndarray, ...]]
    ) -> None:
        """Write `levels` of (last word ids, pointers, probabilities, back-offs). The last has no pointers or back-offs."""
        rows = []
        context_bounds = np.array([0, len(levels[0][0])])
        for word_ids, pointers, *codes in levels:
            key_offsets = np.repeat(
                lengths_to_bounds(word_ids[context_bounds[1:] - 1] + 1)[:-1],
                np.diff(context_bounds),
            )
            keys = EliasFano.encode(np.append(0, key_offsets + word_ids + 1))
            rows.append(
                dict(
                    zip(
                        TrieLevel._fields,
                        [
                            keys,
                            EliasFano.encode(pointers),
                            *(c.tobytes() for c in codes),
                        ],
                    )
                )
            )
            context_bounds = pointers
        batch = pa.RecordBatch.from_pylist(rows)
        with filesystem.open_output_stream(
            path, compression=None
        ) as file, pa.ipc.new_file(file, batch.schema) as writer:
            writer.write(batch)

    def look_up(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the codes of all prefixes of `ngrams` (one n-gram per column), laid out as in `make_absent_codes`.

        Adjacent n-grams with a common prefix share one search for it, so sorted input is faster.
        """
        codes = make_absent_codes(*ngrams.shape)
        context_bounds = np.array([0, ngrams.shape[1]])
        # Per context: the key preceding its first child, and the end of its child range (0 if the context is absent).
        key_offsets = np.zeros(1, np.int64)
        child_ends = np.array([len(self.levels[0].probabilities)])
        for depth, level in enumerate(self.levels):
            prefix_bounds = find_run_bounds(*ngrams[: depth + 1])
            sizes = np.diff(prefix_bounds)
            parents = np.searchsorted(context_bounds, prefix_bounds[:-1], "right") - 1
            candidates = np.flatnonzero(child_ends[parents])
            indices, is_match = level.keys.successor(
                key_offsets[parents[candidates]]
                + ngrams[depth, prefix_bounds[candidates]]
                + 1
            )
            is_present = is_match & (indices <= child_ends[parents[candidates]])
            found = candidates[is_present]
            nodes = indices[is_present] - 1
            codes[2 * depth] = np.repeat(
                _scatter(len(sizes), found, level.probabilities[nodes], ABSENT_CODE),
                sizes,
            )
            if depth + 1 < len(self.levels):
                codes[2 * depth + 1] = np.repeat(
                    _scatter(len(sizes), found, level.backoffs[nodes]), sizes
                )
                key_offsets = _scatter(
                    len(sizes),
                    found,
                    self.levels[depth + 1].keys[level.pointers[nodes]],
                )
                child_ends = _scatter(len(sizes), found, level.pointers[nodes + 1])
                context_bounds = prefix_bounds
        return codes


def make_absent_codes(order: int, count: int) -> np.ndarray:
    """Return codes for `count` unknown n-grams. Rows alternate probability and back-off, by increasing prefix length."""
    codes = np.zeros((2 * order - 1, count), np.uint8)
    codes[::2] = ABSENT_CODE
    return codes


def _scatter(
    size: int, indices: np.ndarray, values: np.ndarray, fill_value: int = 0
) -> np.ndarray:
    result = np.full(size, fill_value, values.dtype)
    result[indices] = values
    return result


def _pack_bit_fields(
    bit_offsets: np.ndarray, values: np.ndarray, n_bits: int
) -> np.ndarray:
    """Pack `values` at `bit_offsets` into enough 64-bit words to hold `n_bits`, plus one word of padding."""
    words = np.zeros(n_bits // 64 + 2, np.uint64)
    values = values.astype(np.uint64)
    shifts = (bit_offsets & 63).astype(np.uint8)
    np.add.at(words, bit_offsets >> 6, values << shifts)
    np.add.at(words, (bit_offsets >> 6) + 1, values >> np.uint8(1) >> (63 - shifts))
    return words
