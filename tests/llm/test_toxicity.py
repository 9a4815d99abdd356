"""Tests for toxicity scoring. The toxic terms are nonsense words invented for these tests."""

import math
import random
from collections import Counter
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, mutate_text, make_edge_case_rows, generate_text
from tickloom.llm.toxicity import fit_toxicity, find_maximal_segments, score_toxicity

TOXIC_WORDS = ["grobnak", "grobnet", "grobnul", "Snarfle", "plonkör"]
LABEL_SCHEMA = "doc_id long, toxic int"


def generate_document_text(doc_id):
    rng = random.Random(doc_id)
    words = generate_text(doc_id, 40 + doc_id % 90, 500).split()
    for _ in range(3 if doc_id % 5 == 0 else 0):
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on data with noisy labels and a large group of near-duplicates of one toxic text."""
    duplicated_text = f"{generate_text(7000, 200)} grobnak Snarfle"
    rows = [(i, generate_document_text(i)) for i in range(400)] + [
        (1000 + i, mutate_text(duplicated_text, i, 1)) for i in range(60)
    ]
    labels = [
        (doc_id, int(doc_id % 5 == 0 or doc_id % 41 == 0 or doc_id >= 1000))
        for doc_id, _ in rows
    ]
    labels += [(None, 1), (3, None), (5, 0), (9000, 1), (9101, 0), (77777, 1)]
    return fit_toxicity(
        documents(spark, rows + make_edge_case_rows()),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )


def test_classifies_held_out_documents(spark, model):
    scored_rows = score_toxicity(
        documents(spark, [(i, generate_document_text(i)) for i in range(2000, 2300)]),
        model,
    ).collect()
    assert all((row.score >= 0.7) == (row.doc_id % 5 == 0) for row in scored_rows)


def test_finds_all_toxic_passages_and_matches_unseen_words_by_stem(spark, model):
    text = f"é {generate_text(1, 900, 500)} GROBNIX w1 plonkör {generate_text(2, 3000, 500)} snarfle grobnak {generate_text(3, 50, 500)}"
    (row,) = score_toxicity(documents(spark, [(1, text)]), model).collect()
    assert [text[start:end] for start, end, _ in row.passages] == [
        "GROBNIX w1 plonkör",
        "snarfle grobnak",
    ]


def test_edge_cases_and_benign_words_from_toxic_duplicates_score_low(spark, model):
    rows = [*make_edge_case_rows(), (1, generate_text(7000, 200))]
    scores = [
        row.score for row in score_toxicity(documents(spark, rows), model).collect()
    ]
    assert len(scores) == len(rows) and all(0 < score < 0.2 for score in scores)


@pytest.mark.parametrize(
    "rows, labels",
    [([], []), ([(1, "a b"), (2, None)], []), ([(1, "a b"), (2, "c")], [(1, 0)])],
)
def test_handles_training_data_without_toxic_labels(spark, rows, labels):
    docs = documents(spark, rows)
    model = fit_toxicity(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    scores = [row.score for row in score_toxicity(docs, model).collect()]
    assert len(scores) == len(rows) and all(0 < score <= 0.5 for score in scores)


def reference_maximal_segments(scores, low, high):
    """Find maximal segments by selecting the shortest highest-scoring segment and recursing on both sides."""
    spans = [
        (sum(scores[i:j]), i - j, i, j)
        for i in range(low, high)
        for j in range(i + 1, high + 1)
    ]
    score, _, start, end = max(spans, default=(0, 0, 0, 0))
    if score <= 0:
        return []
    return [
        *reference_maximal_segments(scores, low, start),
        (start, end - 1, score),
        *reference_maximal_segments(scores, end, high),
    ]


@settings(deadline=None, max_examples=400)
@given(st.lists(st.integers(-6, 6), max_size=16))
def test_linear_scan_finds_all_maximal_segments(scores):
    prefix_sums = [0, *accumulate(scores)]
    positive_indices = [i for i, score in enumerate(scores) if score > 0]
    actual = find_maximal_segments(
        positive_indices,
        [prefix_sums[i] for i in positive_indices],
        [prefix_sums[i + 1] for i in positive_indices],
    )
    assert actual == reference_maximal_segments(scores, 0, len(scores))


def get_word_and_stems(word):
    return [word, *(word[:size] for size in (4, 6) if len(word) > size)]


def reference_lexicon(examples):
    """Return the log-odds of significant words and stems in `(words, toxic)` examples, plus the background log-odds."""
    counts = {True: Counter(), False: Counter()}
    for words, toxic in examples:
        counts[toxic].update(
            term for word in set(words) for term in get_word_and_stems(word)
        )
    total_counts = counts[True] + counts[False]
    lexicon = {}
    class_shares = {
        toxic: class_counts.total() / total_counts.total()
        for toxic, class_counts in counts.items()
    }
    for term, total in total_counts.items():
        log_likelihood_ratio = sum(
            n * math.log(n / total / class_shares[toxic])
            for toxic in counts
            if (n := counts[toxic][term])
        )
        toxic_rate, clean_rate = (
            counts[toxic][term] / class_shares[toxic] + 2 for toxic in (True, False)
        )
        if (
            log_likelihood_ratio > math.log(len(total_counts))
            and toxic_rate / clean_rate >= math.e
        ):
            lexicon[term] = math.log(toxic_rate / clean_rate)
    toxic_background, clean_background = (
        1 - sum(class_counts[term] for term in lexicon) / (class_counts.total() + 1)
        for class_counts in counts.values()
    )
    return lexicon, math.log(toxic_background / clean_background)


def test_lexicon_calibration_and_scores_match_reference(spark):
    # All texts share a passage, but not enough to be near-duplicates. The last rows duplicate the first.
    boundary_words = [
        (
            generate_text(200 + i, 3, 500).split()
            if i % 5
            else random.Random(i).choices(TOXIC_WORDS, k=3)
        )
        for i in range(150)
    ]
    rows = [
        (i, " ".join([first, generate_text(999, 12), generate_text(i, 25, 500), *rest]))
        for i, (first, *rest) in enumerate(boundary_words)
    ]
    labels = [(i, int(i % 5 == 0 and i != 5)) for i in range(150)]
    docs = documents(spark, rows + [(1000 + i, rows[0][1]) for i in range(9)])
    model = fit_toxicity(
        docs,
        spark.createDataFrame(labels + [(1000 + i, 1) for i in range(9)], LABEL_SCHEMA),
    )

    examples = [
        (text.encode().lower().split(), bool(toxic))
        for (_, text), (_, toxic) in zip(rows, labels)
    ]
    lexicon, background = reference_lexicon(examples)
    assert (
        sorted(model.lexicon.log_odds) == pytest.approx(sorted(lexicon.values()))
        and len(lexicon) > 5
    )
    log_odds = [
        [
            max(lexicon.get(term, background) for term in get_word_and_stems(word))
            for word in words
        ]
        for words, _ in examples
    ]
    segment_scores = [
        [score for *_, score in reference_maximal_segments(doc_log_odds, 0, 40)]
        for doc_log_odds in log_odds
    ]
    clean_statistics = [
        40 * math.exp(-max(doc_scores, default=0))
        for doc_scores, (_, toxic) in zip(segment_scores, examples)
        if not toxic
    ]
    baseline_score = math.log(40 * len(clean_statistics) / sum(clean_statistics))
    evidence = [
        sum(
            score - baseline_score
            for score in doc_scores
            if score - baseline_score >= math.log(20)
        )
        for doc_scores in segment_scores
    ]
    expected = [
        1 / (1 + math.exp(-model.intercept - model.slope * math.log1p(doc_evidence)))
        for doc_evidence in evidence
    ]
    assert [
        row.score for row in sorted(score_toxicity(docs, model).collect())[:150]
    ] == pytest.approx(expected)
