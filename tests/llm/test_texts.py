import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tickloom.llm.arrays import sliding_argmin, batched_value_counts
from tickloom.llm.texts import ALPHANUMERIC, NON_SPACE, Texts, iter_chunks

texts = st.lists(st.none() | st.text("ab, \t\x00\x1cé"), max_size=8)


@settings(deadline=None)
@given(texts)
def test_word_splitting_matches_regex_and_respects_text_boundaries(input_texts):
    column = pa.array(["cut off", *input_texts], pa.string())[1:]
    for alphabet, pattern in (
        (NON_SPACE, rb"[^ \t-\r]+"),
        (ALPHANUMERIC, rb"[0-9A-Za-z\x80-\xff]+"),
    ):
        words = Texts.of(column).words(alphabet)
        expected = [re.findall(pattern, (text or "").encode()) for text in input_texts]
        assert [words.of_text(i) for i in range(len(input_texts))] == expected


def test_word_hash_depends_on_every_byte():
    words = [
        f"{'a' * i}b{'a' * (size - i - 1)}"
        for size in range(1, 80)
        for i in range(size)
    ] + ["a", "a\x00"]
    hashes = (
        Texts.of(pa.array([" ".join(words), "\n".join(words)]))
        .words(NON_SPACE)
        .hashes.reshape(2, -1)
    )
    assert len(set(hashes[0])) == len(words) and (hashes[0] == hashes[1]).all()


def test_chunks_preserve_all_rows_and_stay_near_target_size():
    batch = pa.record_batch(
        {"text": ["x" * size for size in (300, 0, 5000, 700, 700, 1, 1)] + [None]}
    )
    batches = [batch[:1], batch[:0], batch[1:4], batch[4:]]
    chunks = [chunk["text"].to_pylist() for chunk in iter_chunks(batches, 1000)]
    assert sum(chunks, []) == batch["text"].to_pylist()
    assert list(map(len, chunks)) == [3, 1, 2, 2]
    assert all(sum(len(text) for text in chunk[:-1]) < 1000 for chunk in chunks)


@settings(deadline=None)
@given(st.lists(st.integers(0, 3), max_size=30), st.integers(1, 9))
def test_sliding_argmin_returns_leftmost_minimum_per_window(values, width):
    expected = [
        min(range(i, i + width), key=values.__getitem__)
        for i in range(len(values) - width + 1)
    ]
    assert sliding_argmin(np.array(values, np.uint64), width).tolist() == expected


def test_batched_value_counts_sum_to_total_counts():
    arrays = [np.arange(size) % 4 for size in (3, 0, 9, 2, 7)]
    total_counts = Counter()
    for values, counts in (
        partial_counts := list(batched_value_counts(arrays, limit=5))
    ):
        total_counts.update(dict(zip(values.tolist(), counts.tolist())))
    assert len(partial_counts) > 1 and total_counts == Counter(
        np.concatenate(arrays).tolist()
    )
