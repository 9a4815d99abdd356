import math
import zlib
from bisect import bisect_left
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, pmod

from tests.llm.corpus import (
    documents,
    mutate_text,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from tickloom.llm.elias_fano import EliasFano
from tickloom.llm.language_model import TaskLayout, NgramModel, score_texts, train_model
from tickloom.llm.ngrams import deduplicate_ngrams
from tickloom.llm.queries import language_model_scores

END_TOKEN = b""
# Forces many blocks, frequent contexts that span shards, and relays between blocks and shards.
SMALL_TASK_LAYOUT = TaskLayout(block_bytes=4_000, shard_tokens=700, fan_out=4)


def tokenize_text(text):
    return [*(text or "").encode().lower().split(), END_TOKEN]


class ReferenceNgramModel:
    """Reference implementation of the n-gram model, backed by in-memory counters."""

    def __init__(self, texts, order=3):
        self.order = order
        self.counts = Counter()
        self.contexts = Counter()
        self.followers = Counter()
        for text in texts:
            self.counts.update(
                ngram[start:]
                for ngram in self.grams(text)
                for start in range(len(ngram))
            )
        for ngram, count in self.counts.items():
            self.contexts[ngram[:-1]] += count
            self.followers[ngram[:-1]] += 1
        count_of_counts = Counter(
            (len(ngram), count) for ngram, count in self.counts.items()
        )
        self.discounts = {
            n: (count_of_counts[n, 1] + 1)
            / (count_of_counts[n, 1] + 2 * count_of_counts[n, 2] + 2)
            for n in range(2, order + 1)
        }
        self.step = (1 - math.log10(self.frequency(None))) / 254

    def grams(self, text):
        padded = (END_TOKEN, *tokenize_text(text))
        return [
            padded[max(end - self.order, 0) : end] for end in range(2, len(padded) + 1)
        ]

    def frequency(self, token):
        return (self.counts[token,] + 0.5) / (
            self.contexts[()] + 0.5 * (self.followers[()] + 1)
        )

    def stored(self, value):
        return (
            10 ** (-self.step * min(round(-math.log10(value) / self.step), 254))
            if value > 0
            else 0
        )

    def probability(self, ngram):
        if len(ngram) == 1:
            return (
                self.stored(self.frequency(*ngram))
                if self.counts[ngram]
                else self.frequency(None)
            )
        lower_order_prob = self.probability(ngram[1:])
        context_count = self.contexts[ngram[:-1]]
        discount = self.discounts[len(ngram)]
        if not context_count:
            return lower_order_prob
        backoff = self.stored(discount * self.followers[ngram[:-1]] / context_count)
        return (
            self.stored((self.counts[ngram] - discount) / context_count)
            + backoff * lower_order_prob
        )

    def scores(self, text):
        tokens = tokenize_text(text)
        base_score = sum(math.log10(self.frequency(token)) for token in tokens)
        score = sum(
            math.log10(min(self.probability(ngram), 1)) for ngram in self.grams(text)
        )
        return (
            len(tokens),
            sum(self.counts[token,] > 0 for token in tokens),
            base_score,
            score,
        )


def assert_scores_match(scores, rows, reference_model):
    actual = sort_rows(scores)
    expected = sort_rows(
        [(doc_id, *reference_model.scores(text)) for doc_id, text in rows]
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    np.testing.assert_allclose(
        [row[3:] for row in actual], [row[3:] for row in expected], rtol=1e-9, atol=1e-9
    )


def corpus():
    """Return a skewed corpus: one context covers a third of it, one n-gram repeats hundreds of times, and some words resemble special tokens."""
    rows = [
        (i, " ".join(f"OF the {word}" for word in generate_text(i, 40, 900).split()))
        for i in range(120)
    ]
    rows += [(200 + i, mutate_text(generate_text(7, 80, 30), i, 3)) for i in range(30)]
    return [
        *rows,
        (300, "</s> <s> <unk> </s>"),
        *(row for row in make_edge_case_rows() if row[0] != 9100),
    ]


def is_training_doc(doc_id):
    return doc_id is not None and doc_id % 4 != 3


@pytest.mark.parametrize(
    "order, layout",
    [
        (3, TaskLayout()),
        (3, SMALL_TASK_LAYOUT),
        (2, SMALL_TASK_LAYOUT),
        (5, SMALL_TASK_LAYOUT),
    ],
)
def test_scores_match_reference_regardless_of_task_layout(
    spark, tmp_path, order, layout
):
    rows = corpus()
    model, scores_df = train_model(
        documents(spark, rows),
        str(tmp_path),
        pmod("doc_id", lit(4)) != 3,
        order,
        layout,
    )
    reference_model = ReferenceNgramModel(
        [text for doc_id, text in rows if is_training_doc(doc_id)], order
    )
    assert model.discounts == list(reference_model.discounts.values())
    assert_scores_match(scores_df, rows, reference_model)
    assert (
        max(row.n_grams[-1] for row in model.shards(spark).collect())
        <= 2 * layout.shard_tokens
    )


def test_saved_model_scores_unseen_texts_and_probabilities_sum_to_one(spark, tmp_path):
    rows = [(i, generate_text(i, 60, 10)) for i in range(40)]
    train_model(documents(spark, rows), str(tmp_path))
    model = NgramModel.load(spark, str(tmp_path))
    reference_model = ReferenceNgramModel(text for _, text in rows)
    Path(tmp_path, "tries", "shard-0000000-lost.arrow").write_bytes(
        b"left by a lost attempt"
    )
    unseen_rows = [
        (i, generate_text(100 + i, 30, 12)) for i in range(10)
    ] + make_edge_case_rows()
    assert_scores_match(
        score_texts(documents(spark, unseen_rows), model, SMALL_TASK_LAYOUT),
        unseen_rows,
        reference_model,
    )
    vocabulary = [
        None,
        *(ngram[0] for ngram in reference_model.counts if len(ngram) == 1),
    ]
    for context in [(END_TOKEN,), (b"w1", b"w2"), (None, b"w3")]:
        assert sum(
            reference_model.probability((*context, word)) for word in vocabulary
        ) == pytest.approx(1, abs=0.03)


@pytest.mark.parametrize("rows", [[], [(1, "a b"), (2, None)]])
def test_empty_training_set(spark, tmp_path, rows):
    _, scores_df = train_model(documents(spark, rows), str(tmp_path), lit(False))
    assert sort_rows(scores_df) == [
        (doc_id, len(tokenize_text(text)), 0, 0, 0) for doc_id, text in rows
    ]


def test_scores_match_reference_on_sample_data(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    rows = list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    held_out_ids = {doc_id for doc_id, _ in rows if zlib.crc32(b"%d" % doc_id) % 5 == 1}
    reference_model = ReferenceNgramModel(
        text for doc_id, text in rows if doc_id not in held_out_ids
    )
    result = language_model_scores(spark, sample_dir).collect()
    assert {row.doc_id for row in result if row.held_out} == held_out_ids
    assert {row.train_tokens for row in result} == {reference_model.contexts[()]}
    assert_scores_match(
        [
            (row.doc_id, row.n_tokens, row.n_known, row.base_score, row.score)
            for row in result
        ],
        rows,
        reference_model,
    )
    assert sum(
        row.score > row.base_score for row in result if row.held_out
    ) > 0.75 * len(held_out_ids)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 2**40), max_size=300),
    st.lists(st.integers(0, 2**50), max_size=9),
)
def test_elias_fano_access_and_successor_match_sorted_list(gaps, extra_targets):
    values = list(accumulate(gaps))
    sequence = EliasFano(EliasFano.encode(np.array(values, np.int64)))
    assert sequence[np.arange(len(values))].tolist() == values
    targets = [0, *extra_targets, *values, *(value + 1 for value in values)]
    indices, is_match = sequence.successor(np.array(targets))
    assert indices.tolist() == [bisect_left(values, value) for value in targets]
    assert is_match.tolist() == [value in values for value in targets]


def test_elias_fano_size_is_close_to_gap_bit_width():
    values = np.cumsum(np.random.default_rng(0).integers(0, 2**11, 10_000))
    assert 8 * len(EliasFano.encode(values)) < 12.1 * len(values)


def test_deduplicate_ngrams_sorts_large_token_ids():
    ngrams = np.random.default_rng(0).choice([0, 1, 2**35, 2**35 + 1], (4, 500))
    unique_ngrams, inverse = deduplicate_ngrams(ngrams)
    assert (unique_ngrams == np.unique(ngrams, axis=1)).all() and (
        unique_ngrams[:, inverse] == ngrams
    ).all()
