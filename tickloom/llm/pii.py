"""Redact personally identifiable information (PII) and the terms that could disclose it.

Regular expressions detect the protected entities: email addresses, IP addresses, card numbers and phone numbers. The
disclosure score of a term `t` for an entity `c` is `PMI(c; t) / IC(c)` (Sanchez and Batet, 2016): the fraction of the
information in `c` that `t` reveals. It is 1 if the term occurs only in texts with that entity, and 0 if the two are
independent. All counts are document frequencies.
"""

import re
import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_list,
    count,
    explode,
    log,
    struct,
    try_divide,
    xxhash64,
)

from tickloom.llm.arrays import spans_to_mask, distinct, batched_value_counts
from tickloom.llm.tasks import (
    Batches,
    Columns,
    select_id_and_text,
    map_batches,
    map_rows,
    materialize_stage,
)
from tickloom.llm.texts import (
    ALPHANUMERIC,
    Texts,
    Words,
    to_char_offsets,
    iter_chunks,
    distinct_terms_per_text,
)
from tickloom.workspace import broadcast_if_small

ENTITY_KINDS = ("email", "ip", "card", "phone")
# Spans with the same start offset are sorted in this order. The last two kinds apply to disclosing terms.
SPAN_KINDS = (*ENTITY_KINDS, "generalised", "removed")
SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"

Span = tuple[int, int, int]

# These patterns run in linear time: emails are matched from the "@", and dotted numbers only from their first digit.
_EMAIL_DOMAIN_PATTERN = re.compile(rb"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_LOCAL_PART_BYTES = (string.ascii_letters + string.digits + "._%+-").encode()
_IP_PATTERN = re.compile(rb"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(rb"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")
# Every entity contains a match for this pattern, so texts without one can skip entity detection in Python.
_PII_PREFILTER_PATTERN = "@|[0-9][ ().0-9-]{6}"


def sanitise(
    docs: DataFrame,
    min_support: int = 2,
    generalise_at: float = 0.9,
    remove_at: float = 0.99,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return each row's PII `spans` (kind and code point offsets, end exclusive) and its redacted `text`.

    Entities are replaced with tags such as `[EMAIL]`. A term that co-occurs with an entity in at least `min_support`
    distinct texts is redacted throughout each of those texts according to its disclosure score: from `generalise_at`
    it is replaced with its class (`[NUMBER]`, `[NAME]` or `[WORD]`), and from `remove_at` it is removed.

    Texts without entities are unchanged, and a null text becomes an empty string. Texts are never truncated. Every
    row contributes to the statistics regardless of its id, and duplicate rows get the same result. Other columns are
    dropped unless listed in `carry`. Empty input produces empty output.
    """
    docs = select_id_and_text(docs, carry=carry)
    may_contain_pii = col("text").rlike(_PII_PREFILTER_PATTERN)
    keyed_docs = docs.withColumn("key", xxhash64("text"))
    candidate_docs = keyed_docs.where(may_contain_pii)
    scores = _compute_disclosure_scores(
        keyed_docs.select("key", "text"),
        _find_recurring_entities(candidate_docs, min_support),
        min_support,
        generalise_at,
    )
    term_action = struct("term", (col("disclosure") >= remove_at).alias("removed"))
    term_actions = materialize_stage(
        scores.groupBy("key").agg(collect_list(term_action).alias("verdicts"))
    )
    redacted_docs = map_rows(
        candidate_docs.join(term_actions, "key", "left"),
        _redact_chunk,
        f"spans {SPANS_TYPE}, text string",
    )
    return redacted_docs.unionByName(
        docs.where(~may_contain_pii).withColumn("spans", array().cast(SPANS_TYPE))
    )


def find_entities(text: bytes) -> list[Span]:
    """Return the sorted (start, `SPAN_KINDS` index, end) entity spans. Spans of the same kind do not overlap."""
    spans, min_start = [], 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        min_start = max(min_start, text.rfind(b"@", 0, domain.start()) + 1)
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_BYTES)
        )
        if start < domain.start():
            spans.append((start, SPAN_KINDS.index("email"), domain.end()))
            min_start = domain.end()
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    ):
        spans += [
            (match.start(), SPAN_KINDS.index(kind), match.end())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return sorted(spans)


def _extract_digits(value: bytes) -> bytes:
    return value.translate(None, b"+ ().-")


def _is_ip(value: bytes) -> bool:
    return all(
        len(octet := raw_octet.lstrip(b"0")) <= 3 and int(octet or 0) <= 255
        for raw_octet in value.split(b".")
    )


def _is_card(value: bytes) -> bool:
    digits = _extract_digits(value)
    if not 14 <= len(digits) <= 19:
        return False
    return (
        sum(
            sum(divmod((digit - ord("0")) << i % 2, 10))
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def _is_phone(value: bytes) -> bool:
    return 10 <= len(_extract_digits(value)) <= 15


def _get_non_entity_words(
    words: Words, text_idx: int, entities: list[Span]
) -> np.ndarray:
    """Return the indices of the words in a text that do not overlap any entity."""
    word_indices = np.arange(words.bounds[text_idx], words.bounds[text_idx + 1])
    starts, _, ends = (
        np.array(entities).reshape(-1, 3) + words.texts.bounds[text_idx]
    ).T
    overlap_spans = np.searchsorted(
        words.ends[word_indices], starts, "right"
    ), np.searchsorted(words.starts[word_indices], ends)
    return word_indices[~spans_to_mask(len(word_indices), *overlap_spans)]


def _extract_mentions(batches: Batches) -> Iterator[Columns]:
    for chunk in iter_chunks(batches):
        texts = Texts.of(chunk["text"]).lower()
        mentions = []
        for text_idx in range(len(texts)):
            content, entity_hashes = texts[text_idx], set()
            for start, kind, end in find_entities(content):
                value = (
                    _extract_digits(content[start:end])
                    if SPAN_KINDS[kind] in ("card", "phone")
                    else content[start:end]
                )
                entity_hashes.add(xxhash.xxh3_64_intdigest(value, kind) >> 1)
            mentions.append(list(entity_hashes))
        yield {"key": chunk["key"], "entities": mentions}


def _find_recurring_entities(candidate_docs: DataFrame, min_support: int) -> DataFrame:
    """Return one row per recurring `entity` and text containing it.

    `count` is the number of rows with that text, and `with_entity` is the total number of rows containing the entity.
    Entities that occur in exactly the same texts, such as those in a copied list, have identical disclosure scores,
    so only one representative is kept.
    """
    entities_per_doc = map_batches(
        candidate_docs.select("key", "text"),
        _extract_mentions,
        "key long, entities array<long>",
    )
    mentions = materialize_stage(
        entities_per_doc.select("key", explode("entities").alias("entity"))
        .groupBy("key", "entity")
        .count()
    )
    agg_exprs = (
        F.sum("count").alias("with_entity"),
        count("*").alias("texts"),
        bit_xor("key").alias("which_texts"),
    )
    entities = (
        mentions.groupBy("entity").agg(*agg_exprs).where(col("texts") >= min_support)
    )
    entities = (
        entities.groupBy("which_texts", "with_entity")
        .agg(F.min("entity").alias("entity"))
        .drop("which_texts")
    )
    return materialize_stage(mentions.join(materialize_stage(entities), "entity"))


def _extract_terms(batches: Batches) -> Iterator[Columns]:
    for chunk in iter_chunks(batches):
        words = Texts.of(chunk["text"]).lower().words(ALPHANUMERIC)
        yield {
            "key": chunk["key"],
            "terms": [
                distinct(text_terms)
                for text_terms in np.split(words.terms, words.bounds[1:-1])
            ],
        }


def _count_terms(batches: Batches) -> Iterator[Columns]:
    term_batches = (
        distinct_terms_per_text(Texts.of(chunk["text"]).lower().words(ALPHANUMERIC))
        for chunk in iter_chunks(batches)
    )
    return (
        {"term": terms, "count": counts}
        for terms, counts in batched_value_counts(term_batches)
    )


def _compute_disclosure_scores(
    docs: DataFrame, mentions: DataFrame, min_support: int, min_disclosure: float
) -> DataFrame:
    """Return each term's maximum `disclosure` per text over the text's entities, if it reaches `min_disclosure`."""
    docs_with_entities = docs.join(
        broadcast_if_small(mentions.select("key").distinct()), "key", "semi"
    ).distinct()
    terms_per_doc = map_batches(
        docs_with_entities, _extract_terms, "key long, terms array<long>"
    )
    term_counts = map_batches(
        docs.select("text"), _count_terms, "term long, count long"
    )
    term_counts = (
        term_counts.groupBy("term")
        .agg(F.sum("count").alias("with_term"))
        .where(col("with_term") >= min_support)
    )
    terms = terms_per_doc.select("key", explode("terms").alias("term")).join(
        materialize_stage(term_counts), "term"
    )
    information_content = log(float(docs.count()) / col("with_entity"))

    def disclosure_score(cooccurrence_col: str) -> Column:
        return try_divide(
            information_content + log(col(cooccurrence_col) / col("with_term")),
            information_content,
        )

    # Prune by upper bound: most terms are too common to disclose an entity even if they occurred in all its texts.
    candidate_pairs = materialize_stage(
        mentions.join(terms, "key").where(
            disclosure_score("with_entity") >= min_disclosure
        )
    )
    agg_exprs = F.sum("count").alias("together"), count("*").alias("texts")
    pair_scores = candidate_pairs.groupBy(
        "entity", "term", "with_entity", "with_term"
    ).agg(*agg_exprs)
    pair_scores = pair_scores.where(col("texts") >= min_support).withColumn(
        "disclosure", disclosure_score("together")
    )
    pair_scores = materialize_stage(
        pair_scores.where(col("disclosure") >= min_disclosure).select(
            "entity", "term", "disclosure"
        )
    )
    return (
        candidate_pairs.join(pair_scores, ["entity", "term"])
        .groupBy("key", "term")
        .agg(F.max("disclosure").alias("disclosure"))
    )


def _redact_chunk(chunk: pa.RecordBatch) -> Columns:
    texts = Texts.of(chunk["text"])
    words = texts.lower().words(ALPHANUMERIC)
    all_spans, redacted_texts = [], []
    for text_idx, term_actions in enumerate(chunk["verdicts"].to_pylist()):
        content = texts[text_idx]
        spans = find_entities(content)
        if term_actions:
            kind_by_term = {
                action["term"]: SPAN_KINDS.index(
                    "removed" if action["removed"] else "generalised"
                )
                for action in term_actions
            }
            non_entity_indices = _get_non_entity_words(words, text_idx, spans)
            redact_indices = non_entity_indices[
                np.isin(words.terms[non_entity_indices], list(kind_by_term))
            ]
            starts, ends = (
                (offsets[redact_indices] - texts.bounds[text_idx]).tolist()
                for offsets in (words.starts, words.ends)
            )
            spans = sorted(
                [
                    *spans,
                    *zip(
                        starts,
                        map(kind_by_term.get, words.terms[redact_indices].tolist()),
                        ends,
                    ),
                ]
            )
        starts, ends = (
            to_char_offsets(content, [span[field_idx] for span in spans])
            for field_idx in (0, 2)
        )
        all_spans.append(
            list(zip((SPAN_KINDS[kind] for _, kind, _ in spans), starts, ends))
        )
        redacted_texts.append(_replace_spans(content, spans).decode(errors="replace"))
    return {"spans": all_spans, "text": redacted_texts}


def _replace_spans(text: bytes, spans: list[Span]) -> bytes:
    """Replace each span with its tag. Overlapping spans are merged and use the tag of the first."""
    parts, cursor = [], 0
    for start, kind, end in spans:
        if start >= cursor:
            parts += [
                text[cursor:start],
                _format_tag(
                    SPAN_KINDS[kind], text[start:end].decode(errors="replace")
                ).encode(),
            ]
        cursor = max(cursor, end)
    return b"".join([*parts, text[cursor:]])


def _format_tag(kind: str, value: str) -> str:
    if kind == "generalised":
        return (
            "[NUMBER]"
            if value.isdigit()
            else "[NAME]" if value[0].isupper() else "[WORD]"
        )
    return "" if kind == "removed" else f"[{kind.upper()}]"
