"""Detect benchmark contamination in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

From each run of k-gram hashes spanning `t` words, only the minimum is kept as a fingerprint, so two texts that share
`t` consecutive words also share a fingerprint. Fingerprints are joined, and each match seeds the surrounding windows,
which are joined to the benchmark windows on their exact words. Item ids are attached only at that stage, so a phrase
common to many items and documents costs a few rows for each rather than a pairwise join explosion.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    sort_array,
    struct,
    xxhash64,
)

from tickloom.llm.arrays import (
    lengths_to_bounds,
    spans_to_mask,
    hash_ngrams,
    to_list_array,
    bounds_to_parent_indices,
    concat_ranges,
    find_run_bounds,
    sliding_argmin,
)
from tickloom.llm.tasks import (
    Batches,
    Columns,
    select_id_and_text,
    map_batches,
    map_rows,
    materialize_stage,
)
from tickloom.llm.texts import ALPHANUMERIC, Texts, Words, iter_chunks
from tickloom.workspace import broadcast_if_small

_FINGERPRINT_SCHEMA = "key long, guarantee int, fingerprint long, position long"
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_WINDOW_SCHEMA = "start long, size int, words binary"
_WINDOW_BATCH_SIZE = 2**15


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return each document's word count (`n_words`) and its overlap with the `benchmark` items (`item_id`, `text`).

    Words are runs of ASCII letters, digits and characters of other scripts, with A-Z lowercased. A window is `window`
    consecutive words of an item, or the whole item if it is shorter. `n_hit` counts the words in matching windows,
    `spans` lists their ranges (word indices, end exclusive), and `items` the distinct item ids as sorted strings.
    A row is `contaminated` if it has matched words and they make up at least `min_percent` percent of its words.

    Null texts have no words, on either side. An item with a null id matches but is not listed. Each row is evaluated
    on its own full text regardless of its id, and duplicate items count once. Other columns are ignored unless listed
    in `carry`. Empty `docs` produce an empty result, and an empty `benchmark` produces no matches.
    """
    items = benchmark.select(
        col("item_id").cast("string"), col("text").cast("string")
    ).distinct()
    items = materialize_stage(items.withColumn("key", xxhash64("item_id", "text")))
    windows = broadcast_if_small(
        map_batches(
            items,
            partial(_extract_item_windows, window=window),
            f"item_id string, {_WINDOW_SCHEMA}",
        )
    )
    # Safe to collect: there are at most `window` distinct sizes.
    sizes = {
        row.size: _get_guarantee_threshold(row.size, window)
        for row in windows.select("size").distinct().collect()
    }
    item_fingerprints = (
        map_batches(
            items, partial(_fingerprint_items, window=window), _FINGERPRINT_SCHEMA
        )
        .select("fingerprint")
        .distinct()
    )

    docs = select_id_and_text(docs, carry=carry).withColumn(
        "key", xxhash64("doc_id", "text")
    )
    doc_fingerprints = map_batches(
        docs.select("key", "text"),
        partial(_fingerprint_documents, guarantees={*sizes.values()}),
        _FINGERPRINT_SCHEMA,
    )
    seeds = doc_fingerprints.join(
        broadcast_if_small(item_fingerprints), "fingerprint", "semi"
    ).groupBy("key", "guarantee")
    candidate_docs = docs.select("key", "text").join(
        broadcast_if_small(seeds.agg(collect_set("position").alias("seeds"))), "key"
    )
    candidate_windows = map_batches(
        candidate_docs,
        partial(_extend_seeds, sizes=sizes),
        f"key long, {_WINDOW_SCHEMA}",
    )
    match_aggs = collect_set(struct("start", "size")).alias("windows"), collect_set(
        "item_id"
    ).alias("items")
    matches = (
        candidate_windows.join(windows.select("words", "item_id"), "words")
        .groupBy("key")
        .agg(*match_aggs)
    )
    merged_matches = broadcast_if_small(
        map_batches(
            matches,
            _merge_matches,
            f"key long, n_hit long, items array<string>, spans {_SPANS_TYPE}",
        )
    )

    result = (
        map_rows(docs, _count_words, "key long, n_words long")
        .join(merged_matches, "key", "left")
        .drop("key")
    )
    array_columns = {
        "items": sort_array(coalesce("items", array())),
        "spans": coalesce("spans", array()),
    }
    result = result.fillna(0, ["n_hit"]).withColumns(array_columns)
    meets_threshold = 100 * col("n_hit") >= min_percent * col("n_words")
    return result.withColumn("contaminated", (col("n_hit") > 0) & meets_threshold)


def winnow(words: Words, guarantee: int) -> tuple[np.ndarray, np.ndarray]:
    """Return fingerprint positions and hashes. Each span of `guarantee` words selects a k-gram by its content alone."""
    k = guarantee - guarantee * 2 // 5
    kgram_hashes = hash_ngrams(words.hashes, k)
    positions = sliding_argmin(kgram_hashes, guarantee - k + 1)
    positions = positions[
        words.owners[: len(positions)] == words.owners[guarantee - 1 :]
    ]
    positions = positions[find_run_bounds(positions)[:-1]]
    return positions, kgram_hashes[positions].view(np.int64) ^ guarantee


def _words(column: pa.Array) -> Words:
    return Texts.of(column).lower().words(ALPHANUMERIC)


def _compute_fingerprints(
    chunk: pa.RecordBatch, words: Words, guarantee: int, row_mask: np.ndarray
) -> Columns:
    positions, hashes = winnow(words, guarantee)
    row_indices = words.owners[positions]
    is_selected = row_mask[row_indices]
    return {
        "key": chunk["key"].to_numpy()[row_indices[is_selected]],
        "guarantee": np.full(is_selected.sum(), guarantee, np.int32),
        "fingerprint": hashes[is_selected],
        "position": (positions - words.bounds[row_indices])[is_selected],
    }


def _get_guarantee_threshold(length: int, window: int) -> int:
    """Return `window`, or for a shorter item its length rounded down to a power of two, to keep the thresholds few."""
    return window if length >= window else 2 ** length.bit_length() // 2


def _fingerprint_items(batches: Batches, window: int) -> Iterator[Columns]:
    for chunk in iter_chunks(batches):
        words = _words(chunk["text"])
        guarantees = np.array(
            [
                _get_guarantee_threshold(length, window)
                for length in np.diff(words.bounds).tolist()
            ]
        )
        for guarantee in set(guarantees.tolist()) - {0}:
            yield _compute_fingerprints(
                chunk, words, guarantee, guarantees == guarantee
            )


def _fingerprint_documents(batches: Batches, guarantees: set[int]) -> Iterator[Columns]:
    for chunk in iter_chunks(batches):
        words = _words(chunk["text"])
        yield from (
            _compute_fingerprints(chunk, words, guarantee, np.ones(len(chunk), bool))
            for guarantee in guarantees
        )


def _windows(
    chunk: pa.RecordBatch,
    id_col: str,
    words: Words,
    window_starts: np.ndarray,
    size: int,
) -> Iterator[Columns]:
    """Yield the windows of `size` words at `window_starts` that fit within their text, with the row's `id_col`."""
    window_starts = window_starts[
        window_starts + size <= words.bounds[words.owners[window_starts] + 1]
    ]
    tokens = words.spelled()
    for offset in range(0, len(window_starts), _WINDOW_BATCH_SIZE):
        starts = window_starts[offset : offset + _WINDOW_BATCH_SIZE]
        row_indices = words.owners[starts]
        sizes = np.full(len(starts), size, np.int32)
        token_lists = to_list_array(
            tokens.take(concat_ranges(starts, sizes)).cast(pa.binary()),
            lengths_to_bounds(sizes),
        )
        window_texts = pc.binary_join(token_lists, b" ")
        yield {
            id_col: chunk[id_col].take(row_indices),
            "start": starts - words.bounds[row_indices],
            "size": sizes,
            "words": window_texts,
        }


def _extract_item_windows(batches: Batches, window: int) -> Iterator[Columns]:
    for chunk in iter_chunks(batches):
        words = _words(chunk["text"])
        sizes = np.minimum(np.diff(words.bounds), window)[words.owners]
        for size in np.unique(sizes):
            yield from _windows(
                chunk, "item_id", words, np.flatnonzero(sizes == size), size
            )


def _extend_seeds(batches: Batches, sizes: dict[int, int]) -> Iterator[Columns]:
    """Yield the windows that contain a seed, for each size that `sizes` maps to the seed's guarantee threshold."""
    for chunk in iter_chunks(batches):
        words = _words(chunk["text"])
        row_indices = bounds_to_parent_indices(chunk["seeds"].offsets.to_numpy())
        seeds = words.bounds[row_indices] + chunk["seeds"].flatten().to_numpy()
        for size, guarantee in sizes.items():
            seed_mask = chunk["guarantee"].to_numpy()[row_indices] == guarantee
            start_mask = spans_to_mask(
                len(words.starts),
                np.maximum(seeds - size + 1, words.bounds[row_indices])[seed_mask],
                seeds[seed_mask] + 1,
            )
            yield from _windows(chunk, "key", words, np.flatnonzero(start_mask), size)


def _merge_matches(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        spans = [_merge_windows(windows) for windows in batch["windows"].to_pylist()]
        n_hit = [sum(end - start for start, end in doc_spans) for doc_spans in spans]
        yield {
            "key": batch["key"],
            "n_hit": n_hit,
            "items": batch["items"],
            "spans": spans,
        }


def _merge_windows(windows: list[dict]) -> list[tuple[int, int]]:
    spans: list[tuple[int, int]] = []
    for start, end in sorted(
        (window["start"], window["start"] + window["size"]) for window in windows
    ):
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(end, spans[-1][1])
        else:
            spans.append((start, end))
    return spans


def _count_words(chunk: pa.RecordBatch) -> Columns:
    return {
        "key": chunk["key"],
        "n_words": np.diff(Texts.of(chunk["text"]).words(ALPHANUMERIC).bounds),
    }
