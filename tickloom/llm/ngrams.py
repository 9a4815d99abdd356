"""Task-local n-gram matrices of word ids (one n-gram per column), and range partitioning of n-grams into shards."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tickloom.llm.arrays import lengths_to_bounds, decompress_ints, compress_ints
from tickloom.llm.tasks import Columns
from tickloom.llm.word_ids import UNKNOWN_ID

NGRAM_SCHEMA = "shard long, block long, grams binary, counts binary"
CODES_SCHEMA = "block long, shard long, codes binary"


def extract_ngrams(ids: np.ndarray, bounds: np.ndarray, order: int) -> np.ndarray:
    """Return the n-gram starting at each token, padded with `UNKNOWN_ID` after a text's end or an unknown word."""
    ngrams = np.empty((order, len(ids)), np.int64)
    last_indices = bounds[1:] - 1
    ngrams[0] = ids
    for depth in range(1, order):
        ngrams[depth, :-1] = ngrams[depth - 1, 1:]
        ngrams[depth, last_indices] = ids[0] if depth == 1 else UNKNOWN_ID
        ngrams[depth, ids == UNKNOWN_ID] = UNKNOWN_ID
    return ngrams


def deduplicate_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and the inverse indices that map each input n-gram to them."""
    keys = ngrams[0]
    radix = int(ngrams.max(initial=0)) + 1
    for word_ids in ngrams[1:]:
        if (int(keys.max(initial=0)) + 1) * radix > 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * radix + word_ids
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    unique_indices = np.empty(len(unique_keys), np.int64)
    unique_indices[inverse] = np.arange(len(inverse))
    return ngrams.take(unique_indices, axis=1), inverse


def decompress_matrices(
    column: pa.Array | pa.ChunkedArray, num_rows: int, dtype: str = "<i8"
) -> tuple[np.ndarray, np.ndarray]:
    """Decompress the `num_rows`-row matrices in `column`, and return them stacked horizontally with their bounds."""
    matrices = [decompress_ints(value, dtype).reshape(num_rows, -1) for value in column]
    return np.hstack(matrices), lengths_to_bounds(
        [matrix.shape[1] for matrix in matrices]
    )


def build_response_rows(
    requests: pa.Table | pa.RecordBatch, codes: np.ndarray, bounds: np.ndarray
) -> Columns:
    """Split `codes` at `bounds` into one compressed response per row of `requests`."""
    compressed_codes = [
        compress_ints(codes[:, start:end]) for start, end in pairwise(bounds)
    ]
    return {
        "block": requests["block"],
        "shard": requests["shard"],
        "codes": compressed_codes,
    }


@dataclass(frozen=True)
class Directory:
    """Range partitioner that maps sorted n-grams to shards. Each row of `firsts` is one shard's lower bound."""

    firsts: np.ndarray

    @classmethod
    def between(cls, first_ngrams: np.ndarray, last_ngrams: np.ndarray) -> "Directory":
        """Build the partitioner from each shard's first and last n-gram.

        Each lower bound is truncated after the first word that differs from the previous shard's last n-gram, so the
        shard for any n-gram contains all of its known prefixes.
        """
        has_diverged = np.logical_or.accumulate(
            first_ngrams != np.roll(last_ngrams, 1, axis=0), axis=1
        )
        return cls(
            np.where(
                np.pad(has_diverged[:, :-1], ((0, 0), (1, 0))), UNKNOWN_ID, first_ngrams
            )
        )

    @property
    def order(self) -> int:
        return self.firsts.shape[1]

    def rows(
        self, block_id: int, ngrams: np.ndarray, counts: np.ndarray | None, span: int
    ) -> Columns:
        """Partition sorted `ngrams` and their optional `counts` into one row per non-empty range of `span` shards."""
        records = _to_sortable_records(ngrams.T)
        range_starts = _to_sortable_records(self.firsts)[span::span]
        first_range, last_range = np.searchsorted(
            range_starts, records[[0, -1]], "right"
        )
        bounds = [
            0,
            *np.searchsorted(records, range_starts[first_range:last_range]),
            len(records),
        ]
        shard_slices = {
            span * index: slice(start, end)
            for index, (start, end) in enumerate(pairwise(bounds), first_range)
            if start < end
        }
        return {
            "shard": list(shard_slices),
            "block": [block_id] * len(shard_slices),
            "grams": [
                compress_ints(ngrams[:, shard_slice])
                for shard_slice in shard_slices.values()
            ],
            "counts": [
                None if counts is None else compress_ints(counts[shard_slice])
                for shard_slice in shard_slices.values()
            ],
        }

    def merge(self, rows: pa.Table) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the sorted distinct n-grams in `rows` and their summed counts, or None if counts are missing."""
        ngrams, inverse = deduplicate_ngrams(
            decompress_matrices(rows["grams"], self.order)[0]
        )
        if rows["counts"].null_count:
            return ngrams, None
        return ngrams, np.bincount(
            inverse, decompress_matrices(rows["counts"], 1)[0][0]
        ).astype(np.int64)

    def combine(self, rows: pa.Table, span: int) -> Columns:
        """Merge the `rows` received by a relay and repartition them for forwarding."""
        return self.rows(rows["relay"][0].as_py(), *self.merge(rows), span)

    def codes(self, ngrams: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Look up the codes for `ngrams` in the `responses` to their deduplicated requests."""
        codes = decompress_matrices(
            responses.sort_by("shard")["codes"], 2 * self.order - 1, "u1"
        )[0]
        return codes.take(deduplicate_ngrams(ngrams)[1], axis=1)

    def hand_back(self, requests: pa.Table, responses: pa.Table) -> Columns:
        """Build a response to each of a relay's incoming `requests` from the `responses` to the rows it forwarded."""
        ngrams, bounds = decompress_matrices(requests["grams"], self.order)
        return build_response_rows(requests, self.codes(ngrams, responses), bounds)


def _to_sortable_records(matrix: np.ndarray) -> np.ndarray:
    """View the rows of `matrix` as structured records that compare lexicographically."""
    return np.ascontiguousarray(matrix).view([("", np.int64)] * matrix.shape[1]).ravel()
