import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, sort_rows, make_edge_case_rows, generate_text
from tickloom.llm.periodic_runs import SuffixAutomaton, find_periodic_runs, compute_runs
from tickloom.llm.queries import build_periodic_run_report


def reference_periodic_runs(words, min_words=6, min_repeats=4):
    """Find runs by brute force, smallest period first. Every run covers a multiple of its period, so only those indices are probed."""
    runs = {}
    for period in range(1, len(words) // min_repeats + 1):
        end = 0
        for start in range(0, len(words) - period, period):
            if start < end or words[start] != words[start + period]:
                continue
            end = start
            while start and words[start - 1] == words[start - 1 + period]:
                start -= 1
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(min_words, min_repeats * period):
                runs.setdefault((start, end + period - start), period)
    return sorted(
        ((*span, period) for span, period in runs.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapse_runs(words, runs):
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return b" ".join(word for i, word in enumerate(words) if i not in dropped_indices)


def reference_report(doc_id, words):
    runs = reference_periodic_runs(words)
    longest_run = max(runs, key=lambda run: run[1], default=None)
    run_stats = (
        (*longest_run, 1000 * longest_run[1] // longest_run[2])
        if longest_run
        else [None] * 4
    )
    serialised_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    ).encode()
    return (
        doc_id,
        len(runs),
        *run_stats,
        *(
            hashlib.sha256(data).hexdigest()
            for data in (serialised_runs, collapse_runs(words, runs))
        ),
    )


def fibonacci_word(size):
    previous, word = [0], [0, 1]
    while len(word) < size:
        previous, word = word, word + previous
    return word[:size]


def make_periodic_rows():
    rng = random.Random(0)
    rows = [(i, " ".join(rng.choices("aab", k=rng.randrange(80)))) for i in range(60)]
    rows += [
        (
            100 + i,
            f"{generate_text(i, 30)} {(generate_text(50 + i, i + 1) + ' ') * 4}{generate_text(i, i)}",
        )
        for i in range(25)
    ]
    rows += [
        (200, "x x x x x"),
        (201, "x\tx\nx  x x\x0bx"),
        (202, "x X x X x X x"),
        (203, "a b a b a b a b b b b b b"),
    ]
    return [
        *rows,
        (204, ("no " * 7 + "stop ") * 5),
        (205, "x x x"),
        (206, "x x x"),
        *make_edge_case_rows(),
    ]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 2), max_size=5), st.integers(1, 5)),
        max_size=6,
    ),
    st.integers(2, 4),
)
def test_compute_runs_matches_brute_force(segments, min_repeats):
    words = [word for pattern, repeats in segments for word in pattern * repeats]
    assert compute_runs(words, 3, min_repeats) == reference_periodic_runs(
        words, 3, min_repeats
    )


def test_append_updates_amortised_log_n_segments_on_fibonacci_word():
    words = fibonacci_word(3000)
    assert compute_runs(words) == reference_periodic_runs(words, 2, 2)
    automaton = SuffixAutomaton(words)
    assert (
        sum(len(automaton.append()) for _ in words)
        < len(words) * len(words).bit_length()
    )


@pytest.mark.parametrize("min_words, min_repeats", [(6, 4), (2, 2), (9, 3)])
def test_runs_and_collapsed_texts_match_brute_force(spark, min_words, min_repeats):
    expected = []
    for doc_id, text in make_periodic_rows():
        words = (text or "").encode().split()
        runs = reference_periodic_runs(words, min_words, min_repeats)
        expected.append((doc_id, len(words), runs, collapse_runs(words, runs).decode()))
    actual = find_periodic_runs(
        documents(spark, make_periodic_rows()), min_words, min_repeats
    ).collect()
    assert sort_rows(
        [(*row[:2], list(map(tuple, row.runs)), row.text) for row in actual]
    ) == sort_rows(expected)


def test_report_picks_first_longest_run_on_ties(spark):
    rows = [*make_periodic_rows(), (300, "a " * 8 + "b c " * 4 + "d " * 8)]
    expected = [
        reference_report(doc_id, (text or "").encode().split()) for doc_id, text in rows
    ]
    assert sort_rows(build_periodic_run_report(documents(spark, rows))) == sort_rows(
        expected
    )


def test_finds_long_run_with_long_period(spark):
    pattern = generate_text(1, 20_000)
    (row,) = find_periodic_runs(
        documents(spark, [(1, " ".join(["start", *[pattern] * 5]))]), carry=["score"]
    ).collect()
    assert list(map(tuple, row.runs)) == [(1, 100_000, 20_000)]
    assert (row.text, row.carried.score) == (f"start {pattern}", "extra")


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "one")]])
def test_empty_or_trivial_input_has_no_runs(spark, rows):
    assert [
        row.n_runs
        for row in build_periodic_run_report(documents(spark, rows)).collect()
    ] == [0] * len(rows)
