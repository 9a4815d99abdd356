"""Compute document fingerprints from prefix arrays of polynomial hashes.

Given the prefix sums of `byte * base ** position` for a text, hashing any span takes one subtraction and one
multiplication, and the longest common extension of two offsets takes a binary search. Three moduli give 93 bits.
This resists accidental collisions, including the Thue-Morse strings that defeat a modulus of 2 ** 64, but is not
cryptographically secure.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tickloom.llm.arrays import unpack_binary
from tickloom.llm.tasks import Batches, Columns, select_id_and_text, map_batches
from tickloom.llm.texts import iter_chunks

# The three largest primes below 2 ** 31, each with an arbitrary base.
PRIMES = (2_147_483_647, 2_147_483_629, 2_147_483_587)
BASES = (1_103_515_249, 1_664_525_017, 742_938_285)

_MODULI = np.array(PRIMES, np.uint64)[:, None]
# Prefix sums are stored once per block of this many bytes. A block's terms sum exactly in double precision.
_BLOCK_SIZE = 64
_BLOCKS_PER_BATCH = 2**11


class PrefixHashes:
    """Prefix hashes of a text column, using under two bytes per input byte. Methods take one byte offset per text."""

    def __init__(self, texts: pa.Array):
        data, bounds = unpack_binary(texts)
        self.starts = bounds[:-1]
        self.lengths = np.diff(bounds)
        self._blocks = np.pad(data, (0, _BLOCK_SIZE - len(data) % _BLOCK_SIZE)).reshape(
            -1, _BLOCK_SIZE
        )
        table_size = 2 ** len(self._blocks).bit_length()
        self._powers = _build_power_table(_BLOCK_SIZE, table_size)
        self._inverses = _build_power_table(-_BLOCK_SIZE, table_size)
        self._sums = np.zeros((len(PRIMES), len(self._blocks) + 1), np.uint64)
        for start in range(0, len(self._blocks), _BLOCKS_PER_BATCH):
            batch_slice = slice(
                start, min(start + _BLOCKS_PER_BATCH, len(self._blocks))
            )
            self._sums[:, 1:][:, batch_slice] = self._terms(
                self._blocks[batch_slice], batch_slice
            )
        np.cumsum(self._sums, axis=1, out=self._sums)

    def span_hashes(self, starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
        """Return one span hash per modulus and text. Equal spans have equal hashes regardless of position."""
        offsets = self.starts + starts
        inverses = (
            self._inverses[:, offsets // _BLOCK_SIZE].astype(np.uint64)
            * _build_power_table(-1, _BLOCK_SIZE)[:, offsets % _BLOCK_SIZE]
        )
        shifted = (
            self._prefix(offsets + lengths) + _MODULI - self._prefix(offsets)
        ) % _MODULI
        return shifted * (inverses % _MODULI) % _MODULI

    def fingerprints(self) -> list[str]:
        """Return the length and hashes of each full text, encoded as 32 hexadecimal digits."""
        parts = np.vstack(
            [self.lengths.astype(np.uint64), self.span_hashes(0, self.lengths)]
        )
        return [row.tobytes().hex() for row in parts.T.astype(">u4")]

    def common_extension(
        self,
        other: "PrefixHashes",
        offsets: np.ndarray,
        other_offsets: np.ndarray,
        back: bool,
    ) -> np.ndarray:
        """Count the matching bytes from `offsets` in these texts and `other_offsets` in `other`, backwards if `back`."""
        high = (
            np.minimum(offsets, other_offsets)
            if back
            else np.minimum(self.lengths - offsets, other.lengths - other_offsets)
        )
        low = np.zeros_like(high)
        while (low < high).any():
            middle = (low + high + 1) // 2
            shift = middle if back else 0
            is_match = (
                self.span_hashes(offsets - shift, middle)
                == other.span_hashes(other_offsets - shift, middle)
            ).all(axis=0)
            low = np.where(is_match, middle, low)
            high = np.where(is_match, high, middle - 1)
        return low

    def _prefix(self, ends: np.ndarray) -> np.ndarray:
        block_indices, remainders = np.divmod(ends, _BLOCK_SIZE)
        partial_blocks = self._blocks[block_indices] * (
            np.arange(_BLOCK_SIZE) < remainders[:, None]
        )
        return (
            self._sums[:, block_indices] + self._terms(partial_blocks, block_indices)
        ) % _MODULI

    def _terms(
        self, block_data: np.ndarray, block_indices: np.ndarray | slice
    ) -> np.ndarray:
        """Return the contribution to the prefix sums of `block_data` located at `block_indices`."""
        block_hashes = (
            block_data @ _build_power_table(1, _BLOCK_SIZE).T.astype(float)
        ).T.astype(np.uint64)
        return block_hashes % _MODULI * self._powers[:, block_indices] % _MODULI


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and the `fingerprint` of its full text. Other columns are ignored.

    Equal texts have equal fingerprints, and null text is treated as empty. Duplicate rows and null ids are preserved,
    and empty input produces empty output.
    """
    return compare_texts(select_id_and_text(docs), "text", [], keep=["doc_id"])


def compare_texts(
    df: DataFrame, column: str, others: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return the `keep` columns, the `fingerprint` of the text in `column`, and a comparison with each of `others`.

    Each column in `others` becomes a struct of its `fingerprint`, the byte lengths of the common `prefix` and the
    non-overlapping common `suffix`, and `likeness`: their combined fraction of the longer text, which is 1 only for
    equal texts. Null text is treated as empty. Rows are processed independently, so ties and duplicates are preserved.
    Texts of any length are compared in full, using about three times their size in memory. Result columns replace
    any `keep` columns of the same name.
    """
    keep = [name for name in keep if name not in ("fingerprint", *others)]
    text_cols = [
        col(name).cast("string").alias(f"text_{i}")
        for i, name in enumerate([column, *others])
    ]
    passthrough_cols = [col(name).alias(f"kept_{i}") for i, name in enumerate(keep)]
    fields = [
        f"{name} {dtype}" for name, dtype in df.select(*passthrough_cols).dtypes
    ] + ["fingerprint string"]
    match_type = (
        "struct<fingerprint: string, prefix: long, suffix: long, likeness: double>"
    )
    fields += [f"match_{i} {match_type}" for i in range(1, len(text_cols))]
    compared_df = map_batches(
        df.select(*passthrough_cols, *text_cols),
        partial(_compare_batches, others=len(others)),
        ", ".join(fields),
    )
    return compared_df.toDF(*keep, "fingerprint", *others)


def compute_common_extensions(df: DataFrame) -> DataFrame:
    """Return `doc_id` and `extension`, the match length in bytes of `text` from `start` and `other` from `other_start`.

    Two spans are equal if their extension is at least their length. Null text is treated as empty, null offsets
    default to 0, and out-of-range offsets are clamped to the bounds of the text.
    """
    offset_cols = (
        coalesce(col(name).cast("long"), lit(0)).alias(name)
        for name in ("start", "other_start")
    )
    return map_batches(
        select_id_and_text(df, "other", *offset_cols),
        _compute_extension_lengths,
        "doc_id long, extension long",
    )


def _powers(exponent: int) -> np.ndarray:
    """Return a column vector of each base raised to `exponent`, modulo its prime."""
    return np.array(
        [[pow(base, exponent, prime)] for base, prime in zip(BASES, PRIMES)], np.uint64
    )


@lru_cache(8)
def _build_power_table(step: int, size: int) -> np.ndarray:
    """Return the first `size` modular powers of each base whose exponents are multiples of `step`."""
    table = np.ones((len(PRIMES), 1), np.uint32)
    while (n_computed := table.shape[1]) < size:
        table = np.hstack(
            [table, (table * _powers(step * n_computed) % _MODULI).astype(np.uint32)]
        )
    return table


def _compare_batches(batches: Batches, others: int) -> Iterator[Columns]:
    for chunk in iter_chunks(batches, column="text_0"):
        hashes = PrefixHashes(chunk["text_0"])
        columns = dict(
            zip(chunk.column_names, chunk.columns), fingerprint=hashes.fingerprints()
        )
        for i in range(1, others + 1):
            other_hashes = PrefixHashes(chunk[f"text_{i}"])
            zeros = np.zeros(len(chunk), np.int64)
            prefix = hashes.common_extension(other_hashes, zeros, zeros, back=False)
            suffix = hashes.common_extension(
                other_hashes, hashes.lengths, other_hashes.lengths, back=True
            )
            suffix = np.minimum(
                suffix, np.minimum(hashes.lengths, other_hashes.lengths) - prefix
            )
            max_lengths = np.maximum(hashes.lengths, other_hashes.lengths)
            similarity = np.where(
                max_lengths > 0, (prefix + suffix) / np.maximum(max_lengths, 1), 1.0
            )
            values = [other_hashes.fingerprints(), prefix, suffix, similarity]
            columns[f"match_{i}"] = pa.StructArray.from_arrays(
                values, ["fingerprint", "prefix", "suffix", "likeness"]
            )
        yield columns


def _compute_extension_lengths(batches: Batches) -> Iterator[Columns]:
    for chunk in iter_chunks(batches):
        hashes = PrefixHashes(chunk["text"])
        other_hashes = PrefixHashes(chunk["other"])
        offsets = np.clip(chunk["start"].to_numpy(), 0, hashes.lengths)
        other_offsets = np.clip(
            chunk["other_start"].to_numpy(), 0, other_hashes.lengths
        )
        yield {
            "doc_id": chunk["doc_id"],
            "extension": hashes.common_extension(
                other_hashes, offsets, other_offsets, back=False
            ),
        }
