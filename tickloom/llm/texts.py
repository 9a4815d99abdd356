"""Texts stored in a contiguous UTF-8 buffer, with vectorized word tokenization and hashing."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tickloom.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    lengths_to_bounds,
    distinct,
    mask_to_spans,
    mix64,
    bounds_to_parent_indices,
    find_run_bounds,
    unpack_binary,
)

# Lookup tables of word bytes: everything but ASCII whitespace, or ASCII letters, digits and all non-ASCII bytes.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_LONG_WORD_BYTES = 64
# Minimum size counted per row, which keeps the text indices of a 1 MiB chunk within 16 bits.
_ROW_OVERHEAD_BYTES = 256
_TEXT_BITS = np.uint64(16)


@dataclass(frozen=True)
class Texts:
    """Texts packed into one buffer, where text `i` is `data[bounds[i]:bounds[i + 1]]`."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        data, bounds = unpack_binary(column)
        return cls(data.tobytes(), bounds)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, text: int) -> bytes:
        return self.data[self.bounds[text] : self.bounds[text + 1]]

    def lower(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return Texts(self.data.lower(), self.bounds)

    @cached_property
    def eights(self) -> np.ndarray:
        """The eight bytes starting at each offset as a little-endian uint64, zero-padded at the end of the buffer."""
        return np.ndarray(len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,))

    def words(self, alphabet: bytes) -> "Words":
        """Tokenize the texts into maximal runs of the bytes flagged in the lookup table `alphabet`."""
        return Words(
            self,
            *mask_to_spans(
                np.frombuffer(self.data.translate(alphabet), bool), self.bounds
            )
        )


@dataclass(frozen=True)
class Words:
    """The byte spans of words. Words `bounds[i]` to `bounds[i + 1]` (exclusive) belong to text `i`."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return bounds_to_parent_indices(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        uint64_view = self.texts.eights
        lengths = self.ends - self.starts
        hashes = mix64(
            (uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_lengths = lengths[pending] - offset
            next_bytes = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_lengths, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ next_bytes)
            pending = pending[remaining_lengths > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.texts.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    @cached_property
    def terms(self) -> np.ndarray:
        """A 48-bit hash of each word, stored as a signed integer for Spark."""
        return (self.hashes >> _TEXT_BITS).view(np.int64)

    def stems(self, size: int) -> "Words":
        """Truncate each word to its first `size` bytes."""
        return Words(
            self.texts,
            self.starts,
            np.minimum(self.ends, self.starts + size),
            self.bounds,
        )

    def spelled(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = np.append(
            np.column_stack([self.starts, self.ends]), len(self.texts.data)
        )
        words_and_separators = to_binary_array(
            np.frombuffer(self.texts.data, np.uint8), offsets
        )
        return words_and_separators.take(np.arange(0, len(words_and_separators), 2))

    def of_text(self, text: int) -> list[bytes]:
        """Return the words of the text at index `text`."""
        word_slice = slice(self.bounds[text], self.bounds[text + 1])
        return [
            self.texts.data[start:end]
            for start, end in zip(
                self.starts[word_slice].tolist(), self.ends[word_slice].tolist()
            )
        ]


def distinct_terms_per_text(words: Words) -> np.ndarray:
    """Return the terms of a chunk, deduplicated within each text."""
    term_text_pairs = distinct(
        words.terms.view(np.uint64) << _TEXT_BITS | words.owners.view(np.uint64)
    )
    return (term_text_pairs >> _TEXT_BITS).view(np.int64)


def to_char_offsets(text: bytes, offsets: list[int]) -> list[int]:
    """Convert byte `offsets` in a UTF-8 text to code point offsets."""
    continuation_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 == 0x80)
    return (offsets - np.searchsorted(continuation_offsets, offsets)).tolist()


def iter_chunks(
    batches: Iterable[pa.RecordBatch], size: int = 2**20, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into chunks with about `size` bytes in `column`, to bound a task's memory use."""
    buffered, total_bytes = [], 0
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        offsets = total_bytes + lengths_to_bounds(
            np.maximum(lengths, _ROW_OVERHEAD_BYTES)
        )
        chunk_bounds = find_run_bounds(offsets[:-1] // size)
        for start, end in zip(chunk_bounds[:-1], chunk_bounds[1:]):
            buffered.append(batch.slice(start, end - start))
            if offsets[end] // size > offsets[start] // size:
                yield pa.concat_batches(buffered)
                buffered = []
        total_bytes = offsets[-1]
    if buffered:
        yield pa.concat_batches(buffered)
