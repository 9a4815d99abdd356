import hashlib
import shutil
from collections import Counter
from dataclasses import replace
from itertools import groupby

import pytest
from pyspark.sql.functions import expr

from tests.llm.corpus import documents, sort_rows, make_edge_case_rows, generate_text
from tickloom.llm import merkle
from tickloom.llm.merkle import FIELDS, Manifest, build_manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(nodes, arity):
    """Return the Merkle root of `nodes` and each node's proof: the left and right siblings at every level."""
    positions, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + arity] for start in range(0, len(nodes), arity)
        ]
        for proof, (group_index, offset) in zip(
            proofs, (divmod(position, arity) for position in positions)
        ):
            proof.append(
                (
                    "".join(sibling_groups[group_index][:offset]),
                    "".join(sibling_groups[group_index][offset + 1 :]),
                )
            )
        nodes, positions = [digest(*siblings) for siblings in sibling_groups], [
            position // arity for position in positions
        ]
    return nodes[0], proofs


def reference_manifest(rows, arity=2):
    """Yield each row with its leaf hash, subtree root, root and proof. Rows must have the columns in `FIELDS`."""

    def sort_key(row):
        return (
            row[2] is not None,
            (row[2] or "").encode(),
            row[0] is not None,
            row[0] or 0,
            plain_leaf(row),
        )

    groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[2])
    ]
    subtrees = [
        reference_merkle_tree(list(map(plain_leaf, group)), arity) for group in groups
    ]
    root, upper_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    for group, (subroot, proofs), upper_proof in zip(groups, subtrees, upper_proofs):
        yield from (
            (row, plain_leaf(row), subroot, root, proof + upper_proof)
            for row, proof in zip(group, proofs)
        )


def reference_root_from_proof(node, proof):
    for left_siblings, right_siblings in proof:
        node = digest(left_siblings, node, right_siblings)
    return node


def entries(df):
    return sort_rows([(*row[:4], list(map(tuple, row.proof))) for row in df.collect()])


def expected_entries(docs, arity=2):
    return sort_rows(
        [
            (row[0], *rest)
            for row, *rest in reference_manifest(docs.select(*FIELDS).collect(), arity)
        ]
    )


@pytest.fixture(scope="module")
def docs(spark):
    """Return documents with skewed `lang` groups (including null, empty-string and single-row ones) and three copies of one row."""
    df = documents(
        spark,
        [(i * 7 % 37, generate_text(i, i)) for i in range(37)] + make_edge_case_rows(),
    )
    lang = expr(
        "CASE doc_id WHEN 1 THEN '' WHEN 2 THEN '😀' WHEN 3 THEN '～' WHEN 4 THEN '-' ELSE lang END"
    )
    duplicate_df = df.where("doc_id = 5")
    return df.union(duplicate_df).union(duplicate_df).withColumn("lang", lang)


@pytest.fixture(scope="module")
def manifest(docs, tmp_path_factory):
    return build_manifest(docs, str(tmp_path_factory.mktemp("manifest")))


def test_roots_and_proofs_match_reference(spark, docs, manifest):
    assert entries(Manifest.load(spark, manifest.path).proofs()) == expected_entries(
        docs
    )


def test_higher_arity_tree_with_shuffled_levels_matches_reference(
    docs, tmp_path, monkeypatch
):
    monkeypatch.setattr(merkle, "ONE_TASK_NODES", 0)
    assert entries(
        build_manifest(docs.repartition(5), str(tmp_path), arity=3).proofs()
    ) == expected_entries(docs, 3)


def test_verifies_every_unmodified_row_with_its_own_proof(docs, manifest):
    result_df = manifest.verify(docs)
    assert entries(
        result_df.where("verified AND folded_root = root")
    ) == expected_entries(docs)
    assert manifest.missing(docs).isEmpty()


def test_detects_modified_added_and_missing_rows(docs, manifest):
    tampered_df = docs.where("doc_id IS DISTINCT FROM 20").withColumns(
        {
            "text": expr(
                "CASE WHEN doc_id = 9000 OR text = 'other text' THEN '' ELSE text END"
            ),
            "lang": expr("if(doc_id = 7, 'moved', lang)"),
            "doc_id": expr("if(doc_id = 8, 888, doc_id)"),
        }
    )
    failed = {
        row.doc_id: row
        for row in manifest.verify(tampered_df).where("NOT verified").collect()
    }
    assert (
        sorted(failed) == [7, 888, 9000, 9102]
        and failed[888].leaf is failed[888].folded_root is None
    )
    modified_leaf = plain_leaf(tampered_df.where("doc_id = 7").select(*FIELDS).first())
    assert (
        failed[7].folded_root
        == reference_root_from_proof(modified_leaf, failed[7].proof)
        != manifest.root
    )
    assert sorted(row.doc_id for row in manifest.missing(tampered_df).collect()) == [
        7,
        8,
        20,
        9000,
        9102,
    ]


def test_changes_since_reports_modified_added_and_removed_rows_including_duplicates(
    docs, manifest, tmp_path
):
    modified_df = docs.distinct().withColumn(
        "text", expr("if(doc_id = 7, 'altered', text)")
    )
    new_release_df = modified_df.where("doc_id IS DISTINCT FROM 2").union(
        docs.where("doc_id IS NULL")
    )
    count_deltas = Counter(
        (row.doc_id, plain_leaf(row))
        for row in new_release_df.select(*FIELDS).collect()
    )
    count_deltas.subtract(
        (row.doc_id, plain_leaf(row)) for row in docs.select(*FIELDS).collect()
    )
    expected = [(*entry, delta) for entry, delta in count_deltas.items() if delta]
    assert {row[0] for row in expected} >= {None, 2, 5, 7}
    assert sort_rows(
        build_manifest(new_release_df, str(tmp_path)).changes_since(manifest)
    ) == sort_rows(expected)
    assert manifest.changes_since(manifest).isEmpty()
    with pytest.raises(ValueError, match="same fields"):
        manifest.changes_since(replace(manifest, fields=["doc_id", "lang"]))


def test_integrity_check_detects_leaf_deleted_with_its_row(
    spark, docs, manifest, tmp_path
):
    shutil.copytree(
        manifest.path, tmp_path / "forged", ignore=shutil.ignore_patterns("leaves")
    )
    keep_condition = expr("doc_id IS DISTINCT FROM 20")
    spark.read.parquet(f"{manifest.path}/leaves").where(keep_condition).write.parquet(
        f"{tmp_path}/forged/leaves"
    )
    forged_manifest = Manifest.load(spark, f"{tmp_path}/forged")
    assert forged_manifest.missing(docs.where(keep_condition)).isEmpty()
    assert manifest.is_intact() and not forged_manifest.is_intact()


def test_single_row_leaf_is_the_root(spark, tmp_path):
    single_row_df = documents(spark, [(1, "alone")])
    (row,) = (
        build_manifest(single_row_df, str(tmp_path)).verify(single_row_df).collect()
    )
    assert (row.leaf, row.subroot, row.proof, row.verified) == (
        row.root,
        row.root,
        [],
        True,
    )


def test_empty_input_has_no_root(spark, tmp_path):
    empty_manifest = build_manifest(documents(spark, []), str(tmp_path))
    assert (
        empty_manifest.root is None
        and empty_manifest.proofs().isEmpty()
        and empty_manifest.is_intact()
    )
    assert [
        row.verified
        for row in empty_manifest.verify(documents(spark, [(1, "new")])).collect()
    ] == [False]
