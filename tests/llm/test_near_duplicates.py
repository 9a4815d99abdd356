from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    mutate_text,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from tickloom.llm.arrays import lengths_to_bounds, mix64
from tickloom.llm.near_duplicates import (
    SIGNATURE_SIZE,
    _TiledVerifier,
    choose_band_size,
    find_near_duplicate_groups,
    super_minhash,
)


def reference_duplicate_groups(rows, shingle_size, percent):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        } - {()}

    shingle_sets = [get_shingles(text) for _, text in rows]
    nodes = [
        i
        for i, (doc_id, _) in enumerate(rows)
        if doc_id is not None and shingle_sets[i]
    ]
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(nodes, 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if 100 * overlap
        >= percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    edges += [(b, a) for a, b in edges]
    labels = [doc_id for doc_id, _ in rows]
    while active_edges := [(a, b) for a, b in edges if labels[b] < labels[a]]:
        for a, b in active_edges:
            labels[a] = min(labels[a], labels[b])
    return [
        (doc_id, len(shingles), label, doc_id == label)
        for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels)
    ]


def make_near_duplicate_rows():
    base_text = generate_text(1, 120)
    edit_chain = [generate_text(2, 150)]
    rows = [(100 + i, mutate_text(base_text, i, i % 7)) for i in range(60)]
    rows += [(200 + i, mutate_text(rows[i][1], 1000 + i, 1)) for i in range(30)]
    for step in range(12):
        edit_chain.append(mutate_text(edit_chain[-1], step, 2))
    rows += [(400 + i * 5 % 13, text) for i, text in enumerate(edit_chain)]
    rows += [
        (
            500 + i,
            (
                generate_text(3, 80).upper().replace("É", "é")
                if i % 2
                else generate_text(3, 80)
            ),
        )
        for i in range(20)
    ]
    return (
        rows
        + [(600, "ONE"), (601, "two  words"), (602, ""), (603, None)]
        + make_edge_case_rows()
    )


@pytest.mark.parametrize("size, percent, tile", [(3, 85, 512), (3, 85, 8), (5, 80, 16)])
def test_groups_match_all_pairs_comparison(spark, size, percent, tile):
    rows = make_near_duplicate_rows()
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), size, percent, tile_documents=tile
    )
    assert sort_rows(groups_df) == sort_rows(
        reference_duplicate_groups(rows, size, percent)
    )


def test_skips_comparing_texts_that_only_share_a_passage(spark, monkeypatch):
    rows = [
        (i, f"{generate_text(5, 100)} {generate_text(100 + i, 25)}") for i in range(150)
    ]
    rows += [(200 + doc_id, mutate_text(text, doc_id, 1)) for doc_id, text in rows[:40]]
    remaining_dfs = []
    original_remaining = _TiledVerifier._remaining
    monkeypatch.setattr(
        _TiledVerifier,
        "_remaining",
        lambda verifier, df: remaining_dfs.append(df)
        or original_remaining(verifier, df),
    )
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), 3, 85, tile_documents=16
    )
    assert sort_rows(groups_df) == sort_rows(reference_duplicate_groups(rows, 3, 85))
    assert remaining_dfs[0].select("node").distinct().count() < 10


def test_duplicate_doc_id_does_not_merge_groups_or_skew_tiles(spark, monkeypatch):
    rows = [(1, generate_text(1, 99)), (2, generate_text(2, 99))]
    rows += [(5, mutate_text(generate_text(1 + i % 2, 99), i, 1)) for i in range(80)]
    tile_sizes = []
    original_links = _TiledVerifier._links

    def links_spy(verifier, members_df):
        tile_sizes.extend(
            row["count"]
            for row in members_df.join(verifier.texts, "node")
            .groupBy("tile")
            .count()
            .collect()
        )
        return original_links(verifier, members_df)

    monkeypatch.setattr(_TiledVerifier, "_links", links_spy)
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), 3, 85, tile_documents=8
    )
    assert (
        sort_rows(groups_df) == sort_rows(reference_duplicate_groups(rows, 3, 85))
        and max(tile_sizes) <= 32
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(22)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:19])), (3, " ".join(words[4:]))]
    groups_df = find_near_duplicate_groups(documents(spark, rows), 3, 85)
    assert sort_rows(groups_df) == [
        (1, 20, 1, True),
        (2, 17, 1, False),
        (3, 16, 3, True),
    ]


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0


def test_signatures_estimate_similarity_with_less_variance_than_minhash():
    elements = mix64(np.arange(1, 20_001, dtype=np.uint64)).reshape(400, 50)
    left, right = (
        super_minhash(subset.ravel(), lengths_to_bounds([40] * 400))
        for subset in (elements[:, :40], elements[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.6, abs=0.005)
    assert estimates.var() < 0.75 * 0.6 * 0.4 / SIGNATURE_SIZE


def test_band_size_increases_with_threshold():
    assert [choose_band_size(similarity, 1e-5) for similarity in (0.8, 0.85)] == [6, 7]
