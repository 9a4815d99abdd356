"""Detect toxic passages as maximum-scoring segments of token log-odds.

Labelled documents are used to build a lexicon of words and stems that are significantly more frequent in toxic
text. Each word gets the highest log-odds of its matching entries, or a slightly negative background score if none
match. A single linear scan (Ruzzo and Tompa, 1999) finds all maximal segments. In clean text the top segment score
follows an extreme value distribution (Karlin and Altschul, 1990), which determines which passages are significant
for a given text length and how their scores are combined.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    avg,
    broadcast,
    coalesce,
    col,
    exp,
    greatest,
    lit,
    log,
    log1p,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from tickloom.llm.arrays import GOLDEN_RATIO_64, mix64, batched_value_counts
from tickloom.llm.near_duplicates import build_shingle_sets
from tickloom.llm.tasks import (
    Batches,
    Columns,
    select_id_and_text,
    map_batches,
    map_rows,
    materialize_stage,
)
from tickloom.llm.texts import ALPHANUMERIC, Texts, Words, to_char_offsets, iter_chunks
from tickloom.workspace import broadcast_if_small

_STEM_BYTES = (4, 6)
_MIN_LOG_ODDS = 1.0
_NUM_MINHASHES = 3
_SHINGLE_WORDS = 5
_FILTER_SIZE = 2**22
_SCAN_SCHEMA = (
    "n_words long, passages array<struct<start: long, end: long, score: double>>"
)


@dataclass(frozen=True)
class Lexicon:
    """Sorted term hashes, their positive log-odds, and the negative background log-odds for all other words."""

    terms: np.ndarray
    log_odds: np.ndarray
    background: float

    @cached_property
    def _filter(self) -> np.ndarray:
        bitmap = np.zeros(_FILTER_SIZE, bool)
        bitmap[self.terms & (_FILTER_SIZE - 1)] = True
        return bitmap

    def score(self, words: Words) -> np.ndarray:
        """Return the log-odds of each word."""
        scores = np.full(len(words.starts), self.background)
        for form in _words_and_stems(words):
            candidates = np.flatnonzero(self._filter[form.terms & (_FILTER_SIZE - 1)])
            term_indices = np.searchsorted(self.terms, form.terms[candidates]) % max(
                len(self.terms), 1
            )
            is_match = self.terms[term_indices] == form.terms[candidates]
            np.maximum.at(
                scores, candidates[is_match], self.log_odds[term_indices[is_match]]
            )
        return scores


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. A clean text of `n` words has an expected `rate * n * exp(-s)` segments scoring >= `s`.

    `slope` and `intercept` are the logistic coefficients that map a text's evidence to the probability of a toxic label.
    """

    lexicon: Lexicon
    rate: float
    significance: float
    slope: float
    intercept: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    prior_strength: float = 2.0,
    significance: float = 0.05,
) -> ToxicityModel:
    """Fit a model on the texts of up to `max_examples` ids from `labels` (`doc_id`, `toxic`), sampled by id hash.

    Null labels and ids are ignored, and an id with conflicting labels is treated as toxic. Near-duplicates count as
    one example. The Dirichlet prior has a weight of `prior_strength` documents per term, and every significant term
    is kept. If either class has no examples, the lexicon is empty and all texts get the same score.
    """
    labels = labels.select(
        col("doc_id").cast("long"), (col("toxic").cast("int") != 0).alias("toxic")
    ).dropna()
    sample = (
        labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
    )
    labelled = select_id_and_text(docs).join(
        broadcast(sample.limit(max_examples)), "doc_id"
    )
    examples = _drop_near_duplicates(
        materialize_stage(labelled.withColumn("row", monotonically_increasing_id()))
    )

    lexicon = _fit_lexicon(examples, prior_strength)
    scanned = map_rows(
        select_id_and_text(examples, carry=["toxic"]),
        partial(_scan, lexicon=lexicon),
        _SCAN_SCHEMA,
    )
    scanned = materialize_stage(scanned.withColumn("toxic", col("carried.toxic")))
    max_score = coalesce(array_max("passages.score"), lit(0.0))
    # Maximum-likelihood rate of a Gumbel distribution, with the scale fixed at 1 because the scores are log-odds.
    rate = 1 / (
        scanned.where("NOT toxic")
        .select(avg(col("n_words") * exp(-max_score)))
        .first()[0]
        or 1
    )
    log_evidence = F.round(log1p(col("evidence")), 2).alias("strength")
    histogram = (
        _with_evidence(scanned, rate, significance)
        .groupBy(log_evidence, "toxic")
        .count()
        .collect()
    )
    return ToxicityModel(
        lexicon,
        rate,
        significance,
        *_fit_logistic(np.array(histogram, float).reshape(-1, 3)),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, carry: Sequence[str] = ()
) -> DataFrame:
    """Return `n_words`, significant `passages` (code point offsets, end exclusive), `evidence` and `score` per row.

    Scores depend only on the text, so duplicate rows get the same score. A null or empty text has no passages and
    scores the same as any other text without passages: roughly the fraction of such texts labelled toxic. Texts are
    never truncated. Other columns are ignored unless listed in `carry`. Empty input returns an empty DataFrame.
    """
    scanned = map_rows(
        select_id_and_text(docs, carry=carry),
        partial(_scan, lexicon=model.lexicon),
        _SCAN_SCHEMA,
    )
    logit = model.intercept + model.slope * log1p("evidence")
    return _with_evidence(scanned, model.rate, model.significance).withColumn(
        "score", 1 / (1 + exp(-logit))
    )


def find_maximal_segments(
    positions: Sequence[int],
    cumsum_before: Sequence[float],
    cumsum_after: Sequence[float],
) -> list[tuple]:
    """Return (first position, last position, score) for every maximal segment of a sequence, in linear time.

    Only the `positions` of the positive scores are needed, along with the cumulative sum before and after each one.
    """
    segments: list[tuple[int, int, float, float, int]] = []
    for last, low, high in zip(positions, cumsum_before, cumsum_after):
        first, predecessor = last, len(segments) - 1
        while True:
            while predecessor >= 0 and segments[predecessor][2] >= low:
                predecessor = segments[predecessor][4]
            if predecessor < 0 or segments[predecessor][3] >= high:
                break
            first, _, low, _, next_predecessor = segments[predecessor]
            del segments[predecessor:]
            predecessor = next_predecessor
        segments.append((first, last, low, high, predecessor))
    return [(first, last, high - low) for first, last, low, high, _ in segments]


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Drop examples that share a MinHash and label with an earlier one and have a Jaccard similarity to it >= 0.5."""
    minhashes = materialize_stage(
        map_batches(
            examples,
            _compute_minhashes,
            "doc_id long, row long, toxic boolean, sketch long",
        )
    )
    first_rows = minhashes.groupBy("toxic", "sketch").agg(
        F.min(struct("doc_id", "row"))["row"].alias("first")
    )
    pairs = (
        minhashes.join(first_rows, ["toxic", "sketch"])
        .where("row != first")
        .select("row", "first")
        .distinct()
    )
    pairs = broadcast_if_small(pairs)
    originals = examples.selectExpr("row AS first", "text AS original").join(
        pairs, "first", "semi"
    )
    duplicates = map_batches(
        examples.join(pairs, "row").join(originals, "first"),
        _verify_near_duplicates,
        "row long",
    )
    return examples.join(broadcast_if_small(duplicates), "row", "anti")


def _words_and_stems(words: Words) -> list[Words]:
    return [words, *(words.stems(size) for size in _STEM_BYTES)]


def _compute_minhashes(batches: Batches) -> Iterator[Columns]:
    """Yield MinHash values of each text's shingles. Near-duplicates are likely to share them."""
    for chunk in iter_chunks(batches):
        shingles, bounds = build_shingle_sets(Texts.of(chunk["text"]), _SHINGLE_WORDS)
        for _ in range(_NUM_MINHASHES):
            shingles = mix64(shingles + GOLDEN_RATIO_64)
            minhashes = np.minimum.reduceat(
                np.append(shingles.view(np.int64), 2**63 - 1), bounds[:-1]
            )
            yield dict(
                zip(chunk.column_names, chunk.columns),
                sketch=np.where(np.diff(bounds) > 0, minhashes, 0),
            )


def _verify_near_duplicates(batches: Batches) -> Iterator[Columns]:
    def to_shingle_sets(texts: pa.Array) -> list[np.ndarray]:
        shingles, bounds = build_shingle_sets(Texts.of(texts), _SHINGLE_WORDS)
        return np.split(shingles, bounds[1:-1])

    for chunk in iter_chunks(batches):
        pairs = zip(to_shingle_sets(chunk["text"]), to_shingle_sets(chunk["original"]))
        is_duplicate = [
            3 * len(np.intersect1d(*pair, assume_unique=True)) >= sum(map(len, pair))
            for pair in pairs
        ]
        yield {"row": chunk["row"].filter(is_duplicate)}


def _count_terms(batches: Batches) -> Iterator[Columns]:
    """Count each word once per text, and each stem once per distinct word in the text that starts with it."""

    def encode_labelled_terms(chunk: pa.RecordBatch) -> np.ndarray:
        words = Texts.of(chunk["text"]).lower().words(ALPHANUMERIC)
        first_indices = np.unique(
            words.hashes + words.owners.view(np.uint64), return_index=True
        )[1]
        labels = chunk["toxic"].to_numpy(zero_copy_only=False)[words.owners]
        lengths = words.ends - words.starts
        form_indices = [
            first_indices,
            *(first_indices[lengths[first_indices] > size] for size in _STEM_BYTES),
        ]
        return np.concatenate(
            [
                form.terms[idx] * 2 + labels[idx]
                for form, idx in zip(_words_and_stems(words), form_indices)
            ]
        )

    for keys, counts in batched_value_counts(
        map(encode_labelled_terms, iter_chunks(batches))
    ):
        yield {"term": keys >> 1, "toxic": counts * (keys & 1), "total": counts}


def _fit_lexicon(examples: DataFrame, prior_strength: float) -> Lexicon:
    counts = map_batches(examples, _count_terms, "term long, toxic long, total long")
    counts = materialize_stage(
        counts.groupBy("term").agg(
            F.sum("toxic").alias("toxic"), F.sum("total").alias("total")
        )
    )
    num_terms, toxic_count, total_count = counts.agg(
        F.count("*"), F.sum("toxic"), F.sum("total")
    ).first()
    if not toxic_count or toxic_count == total_count:
        return Lexicon(np.empty(0, np.int64), np.empty(0), -1.0)
    base_rate = toxic_count / total_count
    toxic = col("toxic")
    clean = col("total") - col("toxic")
    odds_ratio = (
        (toxic + prior_strength * base_rate)
        / (clean + prior_strength * (1 - base_rate))
        / (base_rate / (1 - base_rate))
    )

    def llr_term(count: Column, expected_rate: float) -> Column:
        return when(
            count > 0, count * log(count / (col("total") * expected_rate))
        ).otherwise(0.0)

    # Multiple-testing correction: fewer than one term is expected to exceed a log-likelihood ratio of log(num_terms) by chance.
    scored = counts.withColumns(
        {
            "log_odds": log(odds_ratio),
            "ratio": llr_term(toxic, base_rate) + llr_term(clean, 1 - base_rate),
        }
    )
    scored = scored.where(
        (col("ratio") > math.log(num_terms)) & (col("log_odds") >= _MIN_LOG_ODDS)
    )
    entries = sorted(scored.collect())
    toxic_coverage = sum(entry.toxic for entry in entries) / (toxic_count + 1)
    clean_coverage = sum(entry.total - entry.toxic for entry in entries) / (
        total_count - toxic_count + 1
    )
    return Lexicon(
        np.array([entry.term for entry in entries], np.int64),
        np.array([entry.log_odds for entry in entries], float),
        math.log((1 - toxic_coverage) / (1 - clean_coverage)),
    )


def _scan(chunk: pa.RecordBatch, lexicon: Lexicon) -> Columns:
    words = Texts.of(chunk["text"]).lower().words(ALPHANUMERIC)
    scores = lexicon.score(words)
    passages: list[list[tuple]] = [[] for _ in range(len(chunk))]
    for text_idx in np.unique(words.owners[scores > 0]):
        word_slice = slice(words.bounds[text_idx], words.bounds[text_idx + 1])
        positions = np.flatnonzero(scores[word_slice] > 0)
        cumsum = np.concatenate([[0], np.cumsum(scores[word_slice])])
        segments = find_maximal_segments(
            positions.tolist(),
            cumsum[positions].tolist(),
            cumsum[positions + 1].tolist(),
        )
        first_words, last_words, segment_scores = zip(*segments)
        starts, ends = (
            words.starts[word_slice][list(first_words)],
            words.ends[word_slice][list(last_words)],
        )
        spans = (
            to_char_offsets(
                words.texts[text_idx], offsets - words.texts.bounds[text_idx]
            )
            for offsets in (starts, ends)
        )
        passages[text_idx] = list(zip(*spans, segment_scores))
    return {"n_words": np.diff(words.bounds), "passages": passages}


def _with_evidence(scanned: DataFrame, rate: float, significance: float) -> DataFrame:
    """Keep statistically significant passages and add `evidence`, the sum of their scores above the chance baseline."""
    baseline = log(rate * greatest("n_words", lit(1)))
    significant = F.filter(
        "passages", lambda passage: passage.score - baseline >= -math.log(significance)
    )
    evidence = aggregate(
        "passages", lit(0.0), lambda acc, passage: acc + passage.score - baseline
    )
    return scanned.withColumn("passages", significant).withColumn("evidence", evidence)


def _fit_logistic(histogram: np.ndarray) -> tuple[float, float]:
    """Fit a logistic slope and intercept to (value, label, count) rows, with weak L2 regularization towards (1, 0)."""
    values, labels, counts = histogram.T
    features = np.column_stack([values, np.ones_like(values)])
    prior = np.array([1.0, 0.0])
    reg_strength = 0.1
    weights = np.zeros(2)
    for _ in range(100):
        probs = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (counts * (probs - labels)) + reg_strength * (
            weights - prior
        )
        hessian = features.T * (
            counts * probs * (1 - probs)
        ) @ features + reg_strength * np.eye(2)
        weights -= np.clip(np.linalg.solve(hessian, gradient), -1, 1)
    return float(weights[0]), float(weights[1])
