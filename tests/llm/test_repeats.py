import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from tests.llm.corpus import (
    documents,
    mutate_text,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from tickloom.llm import routes, tasks
from tickloom.llm.arrays import lengths_to_bounds, mix64
from tickloom.llm.fm_index import FMIndex, remove_repeated_words
from tickloom.llm.questions import BY_ANCHOR, AnchorCountRequest
from tickloom.llm.suffix_arrays import LeveledSuffixArray, remove_repeated_bytes

# The second configuration creates many blocks and shards, and turns the shared passage's anchors into hot keys.
SETTINGS = [{}, {"block_bytes": 20_000, "shard_segments": 20}]


def make_repetitive_rows():
    passage = generate_text(10, 45)
    original = generate_text(11, 200)
    rows = [
        (
            500 - i,
            f"{generate_text(100 + i, i % 40)} {passage}\n{generate_text(300 + i, 7)}",
        )
        for i in range(90)
    ]
    rows += [(i, mutate_text(original, i, i % 4)) for i in range(20, 32)]
    rows += [
        (40, original.replace(" ", " \t")),
        (41, f"{generate_text(12, 50)} gap {generate_text(12, 50)}"),
    ]
    rows += [
        (42, generate_text(13, 34)),
        (43, generate_text(13, 34)),
        (44, generate_text(14, 35)),
        (45, generate_text(14, 35)),
    ]
    rows += [(46, "0123456789" * 4 + "abcdefghi"), (47, "0123456789" * 4 + "abcdefghi")]
    rows += [(48, "\x00" * 60), (49, "\x00" * 50)]
    return rows + make_edge_case_rows()


def positions_to_spans(positions):
    runs = (
        list(run)
        for _, run in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        )
    )
    return [Row(start=run[0][1], end=run[-1][1] + 1) for run in runs]


def reference_remove_repeated_words(rows, window):
    words_by_doc = [(text or "").encode().split() for _, text in rows]
    ngrams_by_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, words_by_doc, ngrams_by_doc):
        removed_positions = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        deduped_text = b" ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        ).decode()
        yield doc_id, len(words), len(
            removed_positions
        ), deduped_text, positions_to_spans(removed_positions)


def reference_remove_repeated_bytes(rows, length):
    ranked_texts = [
        (2**63 if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_ngram = {}
    for rank, data in sorted(ranked_texts):
        for i in range(len(data) - length + 1):
            min_rank_by_ngram.setdefault(data[i : i + length], rank)
    for (doc_id, _), (rank, data) in zip(rows, ranked_texts):
        removed_mask = [False] * len(data)
        for i in range(len(data) - length + 1):
            if min_rank_by_ngram[data[i : i + length]] < rank:
                removed_mask[i : i + length] = [True] * length
        deduped_bytes = bytes(
            byte for byte, removed in zip(data, removed_mask) if not removed
        )
        yield doc_id, len(data), sum(removed_mask), deduped_bytes, positions_to_spans(
            i for i, removed in enumerate(removed_mask) if removed
        )


@pytest.mark.parametrize("options", SETTINGS)
def test_remove_repeated_words_matches_brute_force(spark, options):
    rows = make_repetitive_rows()
    deduped_df = remove_repeated_words(documents(spark, rows), **options)
    assert sort_rows(deduped_df) == sort_rows(reference_remove_repeated_words(rows, 35))


@pytest.mark.parametrize("options", SETTINGS)
def test_remove_repeated_bytes_matches_brute_force(spark, options):
    rows = make_repetitive_rows()
    deduped_df = remove_repeated_bytes(documents(spark, rows), **options)
    assert sort_rows(deduped_df) == sort_rows(reference_remove_repeated_bytes(rows, 50))


def test_short_windows_over_small_alphabet(spark):
    rng = random.Random(0)
    rows = [
        (i // 2, " ".join(rng.choices("abc", k=rng.randrange(40)))) for i in range(60)
    ]
    docs = documents(spark, rows)
    assert sort_rows(remove_repeated_words(docs, 6, 1000, 15)) == sort_rows(
        reference_remove_repeated_words(rows, 6)
    )
    assert sort_rows(remove_repeated_bytes(docs, 11, 1000, 15)) == sort_rows(
        reference_remove_repeated_bytes(rows, 11)
    )


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_removes_nothing_from_empty_or_null_input(spark, remove, rows):
    assert [row.n_removed for row in remove(documents(spark, rows)).collect()] == [
        0
    ] * len(rows)


@settings(deadline=None, max_examples=150)
@given(
    *[st.lists(st.text("abc", max_size=14), min_size=1, max_size=5)] * 2,
    st.integers(1, 2),
)
def test_matching_statistics(indexed_texts, query_texts, min_count):
    def encode(texts):
        return np.array(
            [ord(letter) - 96 for letter in "".join(texts)], np.int64
        ), lengths_to_bounds(list(map(len, texts)))

    def count_occurrences(substring):
        return sum(
            text.startswith(substring, i)
            for text in indexed_texts
            for i in range(len(text))
        )

    expected = [
        max(
            size
            for size in range(len(text) - i + 1)
            if not size or count_occurrences(text[i : i + size]) >= min_count
        )
        for text in query_texts
        for i in range(len(text))
    ]
    assert (
        FMIndex(*encode(indexed_texts), 4)
        .matching_statistics(*encode(query_texts), min_count)
        .tolist()
        == expected
    )


def test_leveled_suffix_array_merges_equal_levels_and_returns_first_owners():
    data = bytes(random.Random(1).choices(b"\x00ab", k=1103))
    suffix_array = LeveledSuffixArray(data, 4)
    first_owner_by_ngram = {}
    for batch in range(11):
        suffixes = np.arange(100 * batch, 100 * batch + 100)
        expected = [
            first_owner_by_ngram.setdefault(data[i : i + 4], i // 30) for i in suffixes
        ]
        assert suffix_array.add(suffixes, suffixes // 30).tolist() == expected
    assert [level.batches for level in suffix_array.levels] == [8, 2, 1]
    assert sum(len(level.suffixes) for level in suffix_array.levels) == len(
        first_owner_by_ngram
    )


def test_blocks_are_shuffled_once(spark):
    result = remove_repeated_words(
        documents(spark, make_repetitive_rows()), **SETTINGS[1]
    )
    result.collect()
    final_plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert (
        sum(
            "FileScan" in line and "doc_ids" in line for line in final_plan.splitlines()
        )
        == 1
    )


def test_task_fan_in_is_bounded_when_all_blocks_share_a_passage(spark, monkeypatch):
    original_map_groups = tasks.map_groups

    def map_groups_with_fan_in_check(df, key, func, schema):
        def check_and_apply(group):
            assert len(set(group["block"].to_pylist())) <= 25
            return func(group)

        return original_map_groups(df, key, check_and_apply, schema)

    for module in (routes, tasks):
        monkeypatch.setattr(module, "map_groups", map_groups_with_fan_in_check)
    # Each row is its own block. Two rows share the minimum ID, and some text appears twice.
    passage = generate_text(20, 9)
    rows = [
        (
            max(60 - i, 2),
            f"{generate_text(i % 50, 8)} {passage} {generate_text(100 + i, i % 3)}",
        )
        for i in range(60)
    ]
    docs = documents(spark, rows)
    options = {"block_bytes": 1, "shard_segments": 12, "fan_out": 16}
    assert sort_rows(remove_repeated_words(docs, 6, **options)) == sort_rows(
        reference_remove_repeated_words(rows, 6)
    )
    assert sort_rows(remove_repeated_bytes(docs, 30, **options)) == sort_rows(
        reference_remove_repeated_bytes(rows, 30)
    )


@pytest.mark.parametrize("blocks, hops", [(8, 1), (64, 2), (128, 3)])
def test_rows_per_hop_scale_linearly_with_block_count(spark, blocks, hops):
    request = AnchorCountRequest(
        blocks, routes.plan_route(blocks, blocks, fan_out=8), BY_ANCHOR
    )
    anchors = mix64(np.arange(1, 500 * blocks + 1, dtype=np.uint64)).reshape(blocks, -1)
    requests_df = spark.createDataFrame(
        pa.concat_tables(
            pa.table(request.rows(*block_and_anchors))
            for block_and_anchors in enumerate(anchors)
        )
    )
    assert len(request.route) == hops
    for hop in range(1, hops + 1):
        routed_rows = routes.route_to_shards(
            requests_df, request.route[:hop], request.combine
        ).collect()
        assert (
            len(routed_rows) <= 12 * blocks
            and sum(len(row.anchors) for row in routed_rows) == anchors.nbytes
        )
    assert {row.shard for row in routed_rows} == set(range(blocks))
