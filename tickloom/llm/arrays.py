"""NumPy and Arrow helpers shared by the operators' executor-side code."""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from numpy.typing import DTypeLike

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def release_memory() -> None:
    """Return freed memory to the OS. The allocators would otherwise keep a worker at peak usage for later tasks."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every n-gram of `n` consecutive `hashes`."""
    count = max(len(hashes) - n + 1, 0)
    ngram_hashes = hashes[:count].copy()
    for offset in range(1, n):
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes += hashes[offset : offset + count]
    return mix64(ngram_hashes)


def assign_shards(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Range-partition `hashes` into shards, so that sorting by hash also sorts by shard."""
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).view(
        np.int64
    )


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of `width` hashes. Equal windows pick the same offset."""
    if len(hashes) < width:
        return np.empty(0, np.int64)
    index_mask = np.uint64(2**32 - 1)
    keys = (hashes << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered += step
    return (keys & index_mask).view(np.int64)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments of the given `lengths`, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def bounds_to_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return, for each element, the index of the segment in `bounds` that contains it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs in which all `columns` are constant."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than `np.unique` for 64-bit hashes."""
    values = np.sort(values)
    return values[find_run_bounds(values)[:-1]]


def batched_value_counts(
    parts: Iterable[np.ndarray], limit: int = 2**22
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield distinct values and their counts for each batch of roughly `limit` values from `parts`."""
    buffer: list[np.ndarray] = []
    for part in chain(parts, [None]):
        if buffer and (part is None or sum(map(len, buffer)) >= limit):
            values = np.sort(np.concatenate(buffer))
            buffer = []
            run_bounds = find_run_bounds(values)
            yield values[run_bounds[:-1]], np.diff(run_bounds)
        buffer.append(part)


def spans_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length `size` that is true at positions covered by at least one span."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def mask_to_spans(
    mask: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return starts and ends of the maximal true runs in `mask`, split at `bounds`, and each segment's span offsets."""
    continues_run = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[:-1], mask[1:], out=continues_run[1:-1])
    continues_run[bounds] = False
    starts = np.flatnonzero(mask > continues_run[:-1])
    return (
        starts,
        np.flatnonzero(mask > continues_run[1:]) + 1,
        np.searchsorted(starts, bounds),
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes of `values`, split at the element offsets in `bounds`."""
    offsets = (bounds * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array from `values`, split at `bounds`."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_span_array(mask: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """List the segment-relative `start` and `end` of the maximal true runs in `mask` for each segment in `bounds`."""
    starts, ends, span_bounds = mask_to_spans(mask, bounds)
    segment_starts = bounds[bounds_to_parent_indices(span_bounds)]
    return to_list_array(
        pa.StructArray.from_arrays(
            [starts - segment_starts, ends - segment_starts], ["start", "end"]
        ),
        span_bounds,
    )


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a binary or string column and the row bounds. Nulls are treated as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def compress_ints(values: np.ndarray) -> bytes:
    """Compress non-negative integers with zstd, encoding each byte plane of each matrix row separately."""
    byte_width = max(-(-int(values.max(initial=0)).bit_length() // 8), 1)
    compressor = zstandard.ZstdCompressor(1)
    stream = compressor.compressobj(byte_width * values.size)
    parts = [bytes([byte_width])]
    for byte_index in range(byte_width):
        for row in np.atleast_2d(values):
            parts.append(stream.compress((row >> 8 * byte_index).astype(np.uint8)))
            parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, stream.flush()])


def decompress_ints(
    compressed: pa.BinaryScalar, dtype: DTypeLike = "<i8"
) -> np.ndarray:
    """Decompress the output of `compress_ints` into a flat array in row-major order."""
    data = memoryview(compressed.as_buffer())
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(
        data[0], -1
    )
    values = planes[-1].astype(dtype)
    for plane in planes[-2::-1]:
        values <<= 8
        values |= plane
    return values
