"""Tests for PII detection and redaction. All addresses, card numbers and phone numbers are synthetic."""

import math
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, sort_rows, make_edge_case_rows, generate_text
from tickloom.llm.pii import ENTITY_KINDS, find_entities, sanitise

PII_FRAGMENTS = [
    *"019 .-+()@_a",
    "é",
    "255",
    "256",
    "0001",
    "1.2.3.4",
    "a@b.c",
    "4111111111111111",
    "+1 (555) 010-9999",
]


def is_luhn_valid(digits):
    doubled = (
        str(int(digit) * 2) if i % 2 else digit
        for i, digit in enumerate(reversed(digits))
    )
    return sum(map(int, "".join(doubled))) % 10 == 0


def reference_entities(text):
    rules = [
        (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 14 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 10 <= len(digits) <= 15),
    ]
    return sorted(
        (match.start(), kind, match.end())
        for kind, (pattern, is_valid) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    )


@settings(deadline=None, max_examples=1500)
@given(st.lists(st.sampled_from(PII_FRAGMENTS), max_size=25))
def test_entities_match_reference_regexes(fragments):
    text = "".join(fragments).encode()
    assert find_entities(text) == reference_entities(text.decode("latin-1"))


def test_long_character_runs_avoid_quadratic_time():
    assert (
        find_entities(b"1" * 500_000 + b".2.3.4 " + b"a" * 500_000 + b"@ " * 100_000)
        == []
    )


def test_spans_use_code_point_offsets_and_text_without_pii_is_unchanged(spark):
    rows = make_edge_case_rows() + [
        (1, "😀é x.y@mail.example, 10.0.0.1"),
        (2, "é +4111 1111 1111 119"),
    ]
    rows += [
        (3, "1.2.3.999 @ home"),
        (4, "0.0.0.0"),
        (4, "0.0.0.0"),
        (None, "4111-1111-1111-1111 ok"),
    ]
    result = sanitise(documents(spark, rows)).collect()
    actual_spans = [
        (
            row.doc_id,
            [(start, ENTITY_KINDS.index(kind), end) for kind, start, end in row.spans],
        )
        for row in result
    ]
    assert sort_rows(actual_spans) == sort_rows(
        [(doc_id, reference_entities(text or "")) for doc_id, text in rows]
    )
    redacted_texts = {1: "😀é [EMAIL], [IP]", 2: "é [PHONE]", 4: "[IP]"}
    expected = [
        (doc_id, redacted_texts.get(doc_id, text or "")) for doc_id, text in rows[:-1]
    ] + [(None, "[CARD] ok")]
    assert sort_rows([(row.doc_id, row.text) for row in result]) == sort_rows(expected)


def test_terms_are_removed_or_generalised_by_disclosure_risk(spark):
    rows = [
        (
            i,
            f"the Zorbeck of Quillton at kim@mail.example {generate_text(i, 20)} zorbeck",
        )
        for i in range(4)
    ]
    rows += [
        (10, "the view from Quillton"),
        *((i, f"the {generate_text(i, 30)} of at") for i in range(20, 200)),
    ]
    rows += [(i, "Vexley 10.1.1.1") for i in range(300, 305)]
    result = {row.doc_id: row for row in sanitise(documents(spark, rows)).collect()}
    assert result[0].text == f"the  of [NAME] at [EMAIL] {generate_text(0, 20)} "
    assert [span.kind for span in result[0].spans] == [
        "removed",
        "generalised",
        "email",
        "removed",
    ]
    assert (result[10].text, result[300].text) == (
        "the view from Quillton",
        "Vexley [IP]",
    )


def reference_disclosures(texts):
    """Yield each text's high-risk words as (start, end, kind), based on document co-occurrence with its entities."""
    word_matches = [list(re.finditer("[a-z0-9]+", text.lower())) for text in texts]
    term_sets = [{word[0] for word in words} for words in word_matches]
    entity_sets = [
        {text[start:end] for start, _, end in reference_entities(text)}
        for text in texts
    ]

    def compute_disclosure_risk(entity, term):
        matching_texts = [
            text
            for text, terms, entities in zip(texts, term_sets, entity_sets)
            if term in terms and entity in entities
        ]
        information_content = math.log(
            len(texts) / sum(entity in entities for entities in entity_sets)
        )
        pmi = information_content + math.log(
            len(matching_texts) / sum(term in terms for terms in term_sets)
        )
        return pmi / information_content if len(set(matching_texts)) >= 2 else 0

    for text, words, entities in zip(texts, word_matches, entity_sets):
        entity_offsets = {
            offset
            for start, _, end in reference_entities(text)
            for offset in range(start, end)
        }
        max_risk_by_span = {
            word.span(): max(
                (compute_disclosure_risk(entity, word[0]) for entity in entities),
                default=0,
            )
            for word in words
        }
        risky_spans = [
            (span, risk)
            for span, risk in max_risk_by_span.items()
            if risk >= 0.9 and span[0] not in entity_offsets
        ]
        yield [
            (*span, "removed" if risk >= 0.99 else "generalised")
            for span, risk in risky_spans
        ]


def test_disclosures_match_reference_regardless_of_distance_from_entity(spark):
    rng, texts = random.Random(0), []
    for _ in range(300):
        person_id = rng.randrange(60)
        filler = " ".join(f"w{rng.randrange(900)}" for _ in range(30))
        contacts = [
            f"p{person_id}@mail.example",
            f"10.0.0.{person_id}",
            f"10.9.9.{person_id // 2}",
        ]
        texts.append(
            f"Name{person_id} {filler} {' '.join(contacts[: rng.choice([0, 2, 2, 2, 3])])}"
        )
    texts += texts[:20]
    result = sorted(sanitise(documents(spark, list(enumerate(texts)))).collect())
    disclosure_spans = [
        [
            (start, end, kind)
            for kind, start, end in row.spans
            if kind not in ENTITY_KINDS
        ]
        for row in result
    ]
    assert disclosure_spans == list(reference_disclosures(texts))
    assert {
        kind for spans in disclosure_spans for start, _, kind in spans if start == 0
    } == {"generalised", "removed"}


def test_empty_input(spark):
    assert sanitise(documents(spark, [])).count() == 0
