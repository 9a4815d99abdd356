import random
import re

import pytest

from tests.llm.corpus import documents, sort_rows, make_edge_case_rows, generate_text
from tickloom.llm import decontamination
from tickloom.llm.decontamination import find_contamination


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(rows, items, window):
    ngram_index = {}
    for item_id, text in items:
        words = split_words(text)
        size = min(window, len(words))
        for start in range(len(words) - size + 1 if words else 0):
            ngram_index.setdefault(tuple(words[start : start + size]), set()).add(
                item_id
            )
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    hit_positions |= set(range(start, start + size))
                    matched_ids |= {
                        str(match_id) for match_id in item_ids if match_id is not None
                    }
        yield doc_id, len(words), len(hit_positions), sorted(matched_ids), bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def run_find_contamination(spark, rows, items, window=13):
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    return find_contamination(documents(spark, rows), benchmark_df, window)


def test_contamination_matches_brute_force(spark):
    items = [
        (size, generate_text(size, size))
        for size in (1, 2, 3, 5, 8, 12, 13, 14, 40, 100)
    ]
    items += [
        (7, None),
        (9, "..."),
        (None, generate_text(50, 20)),
        (11, generate_text(40, 40)),
        (11, generate_text(40, 40)),
        (15, "ha " * 20),
    ]
    rng = random.Random(0)
    rows = make_edge_case_rows()
    for doc_id in range(200):
        words = (rng.choice(items)[1] or "").upper().replace("É", "é").split()
        start = rng.randrange(3) * rng.randrange(len(words) + 1) // 2
        passage = ", ".join(words[start : start + rng.choice([12, 13, 14, 200])])
        rows.append(
            (
                doc_id,
                f"{generate_text(1000 + doc_id, rng.choice([0, 5, 247, 248]))} {passage}",
            )
        )
    assert sort_rows(
        run_find_contamination(spark, rows, items).drop("spans")
    ) == sort_rows(reference_contamination(rows, items, 13))


def test_periodic_texts(spark):
    rng = random.Random(1)
    rows, items = (
        [(i, " ".join(rng.choices("ab", k=size))) for i in range(25)]
        for size in (60, 11)
    )
    assert sort_rows(
        run_find_contamination(spark, rows, items, 9).drop("spans")
    ) == sort_rows(reference_contamination(rows, items, 9))


def test_shared_phrase_does_not_cause_join_explosion(spark, monkeypatch):
    shared_phrase = generate_text(0, 12)
    output_sizes = []
    map_batches = decontamination.map_batches

    def map_batches_spy(*args):
        result_df = map_batches(*args)
        output_sizes.append(result_df.toArrow().nbytes)
        return result_df

    monkeypatch.setattr(decontamination, "map_batches", map_batches_spy)
    items = [(i, f"item{i} {shared_phrase} answer{i}") for i in range(600)]
    rows = [(i, f"text{i} {shared_phrase} reply{i}") for i in range(600)] + [
        (600, f"{shared_phrase} answer7")
    ]
    assert sort_rows(
        run_find_contamination(spark, rows, items).drop("spans")
    ) == sort_rows(reference_contamination(rows, items, 13))
    assert max(output_sizes) < 300 * len(rows)


def test_spans_are_word_index_ranges(spark):
    (row,) = run_find_contamination(
        spark, [(1, "a b c x c b a b c")], [(1, "A-B-C")]
    ).collect()
    assert list(map(tuple, row.spans)) == [(0, 3), (6, 9)]


@pytest.mark.parametrize("rows, items", [([], [(1, "a")]), ([(1, "a"), (2, None)], [])])
def test_empty_corpus_or_benchmark(spark, rows, items):
    assert [
        row.n_hit for row in run_find_contamination(spark, rows, items).collect()
    ] == [0] * len(rows)
