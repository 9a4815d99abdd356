"""Tests for each pipeline stage and for the predefined queries on the sample dataset. Injected texts are synthetic."""

import hashlib
import re
import zlib
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    mutate_text,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.test_decontamination import reference_contamination
from tests.llm.test_near_duplicates import reference_duplicate_groups
from tests.llm.test_pii import reference_entities
from tests.llm.test_repeats import (
    reference_remove_repeated_bytes,
    reference_remove_repeated_words,
)
from tests.llm.test_tokens import reference_token_ids
from tickloom.llm import queries
from tickloom.llm.pii import ENTITY_KINDS
from tickloom.llm.pipeline import DOCUMENT_COLUMNS, drop_near_duplicates, run_stages
from tickloom.llm.tasks import materialize_stage
from tickloom.workspace import get_shared_folder

BENCHMARK_ITEM = generate_text(5000, 30)
CLEAN_ROWS = [(i, generate_text(100 + i, 60, 300)) for i in range(150)]
TOXIC_ROWS = [
    (200 + i, f"grobnak {generate_text(400 + i, 50, 300)} snarfle") for i in range(40)
]
INJECTED_ROWS = [
    (300, CLEAN_ROWS[0][1]),
    (301, mutate_text(generate_text(1, 30_000), 1, 5)),
    (302, f"{generate_text(9, 20)} {BENCHMARK_ITEM}"),
    (303, "mail a@b.example"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents(
        spark, CLEAN_ROWS + TOXIC_ROWS + INJECTED_ROWS + make_edge_case_rows()
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    labels = {
        "doc_id": [doc_id for doc_id, _ in CLEAN_ROWS + TOXIC_ROWS],
        "toxic": [0] * len(CLEAN_ROWS) + [1] * len(TOXIC_ROWS),
    }
    pq.write_table(pa.table(labels), f"{corpus_dir}/labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        f"{corpus_dir}/benchmark.parquet",
    )
    return str(corpus_dir)


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def test_each_stage_removes_only_targeted_documents(spark, folder):
    docs = queries.read_documents(spark, folder)
    expected = sort_rows(docs.select(*DOCUMENT_COLUMNS))
    dropped_ids_by_stage = [
        {doc_id for doc_id, _ in TOXIC_ROWS},
        {300, 9100, 2**62 + 1},
        {302},
        set(),
    ]
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        output_df = stage(spark, docs, folder)
        assert output_df.dtypes == docs.select(*DOCUMENT_COLUMNS).dtypes
        expected = [row for row in expected if row[0] not in dropped_ids]
        if name == "near_duplicates":
            expected.remove(max((row for row in expected if row[0] == 9101), key=repr))
        if name == "pii":
            expected = [
                (303, "mail [EMAIL]", *row[2:4], 12) if row[0] == 303 else row
                for row in expected
            ]
        actual = sort_rows(output_df)
        assert sort_rows([row[:2] for row in actual]) == sort_rows(
            [row[:2] for row in expected]
        ), name
        assert all(row in expected or row[0] == 9101 for row in actual), name
        expected, docs = actual, spark.createDataFrame(actual, output_df.schema)
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert sum(piece.length for piece in pieces) == sum(
        map(len, reference_token_ids(row[1] for row in expected))
    )


def test_duplicate_rows_are_kept_once_unless_group_has_smaller_id(spark, folder):
    expected = [
        (1, generate_text(1, 40)),
        (3, generate_text(3, 40)),
        (3, "other text"),
        (4, None),
        (None, "no id"),
        (None, "none either"),
    ]
    rows = [
        *expected,
        *expected[1:],
        (2, generate_text(1, 40)),
        (2, generate_text(1, 40)),
    ]
    result = drop_near_duplicates(spark, documents(spark, rows), folder)
    assert sort_rows(result.select("doc_id", "text")) == sort_rows(expected)


def test_keeps_both_originals_when_their_near_duplicates_share_an_id(spark, folder):
    originals = [(1, generate_text(1, 99)), (2, generate_text(2, 99))]
    docs = documents(
        spark, originals + [(5, mutate_text(text, 0, 1)) for _, text in originals]
    )
    assert (
        sort_rows(drop_near_duplicates(spark, docs, folder).select("doc_id", "text"))
        == originals
    )


def test_run_stages_retains_only_input_and_latest_output(spark, folder):
    def list_new_tables():
        return {
            marker.parent for marker in Path(get_shared_folder(spark)).rglob("_SUCCESS")
        } - existing_tables

    def halve_documents(spark, docs, sf_dir):
        table_counts.append(len(list_new_tables()))
        return materialize_stage(docs).where(
            f"doc_id < {64 >> len(table_counts)} AND doc_id >= 0"
        )

    existing_tables, table_counts, docs = (
        set(),
        [],
        queries.read_documents(spark, folder),
    )
    existing_tables = list_new_tables()
    result = run_stages(
        spark,
        [(name, halve_documents) for name in ("first", "second", "third")],
        docs,
        folder,
    )
    assert (
        table_counts,
        [table.name.partition("-")[0] for table in list_new_tables()],
    ) == ([0, 1, 1], ["third"])
    assert (result.count(), docs.count()) == (
        8,
        len(CLEAN_ROWS + TOXIC_ROWS + INJECTED_ROWS + make_edge_case_rows()),
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, folder, name, stage):
    assert stage(spark, documents(spark, []), folder).count() == 0


@pytest.fixture(scope="module")
def sample(sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return sorted(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def test_repeated_words_and_bytes_match_reference_on_sample(spark, sample_dir, sample):
    expected_words = [
        (*row[:3], sha256(row[3].encode()))
        for row in reference_remove_repeated_words(sample, 35)
    ]
    assert sort_rows(queries.repeated_words(spark, sample_dir)) == sort_rows(
        expected_words
    )
    expected_bytes = [
        (*row[:3], len(row[4]), sha256(row[3]))
        for row in reference_remove_repeated_bytes(sample, 50)
    ]
    assert sort_rows(queries.repeated_bytes(spark, sample_dir)) == sort_rows(
        expected_bytes
    )


def test_benchmark_overlap_matches_reference_on_sample(spark, sample_dir, sample):
    items = [
        (item["item_id"], item["text"])
        for item in pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    ]
    overlaps = reference_contamination(sample, items, 13)
    expected = [
        (*row[:3], len(row[3]), sha256(",".join(row[3]).encode()), row[4])
        for row in overlaps
    ]
    assert sort_rows(queries.benchmark_overlap(spark, sample_dir)) == sort_rows(
        expected
    )


def test_token_records_match_reference_on_sample(spark, sample_dir, sample):
    expected, start = [], 0
    for (doc_id, _), ids in zip(
        sample, reference_token_ids(text for _, text in sample)
    ):
        expected.append(
            (
                doc_id,
                start,
                len(ids),
                zlib.crc32(
                    b"".join(token_id.to_bytes(4, "little") for token_id in ids)
                ),
            )
        )
        start += len(ids)
    assert sort_rows(queries.token_records(spark, sample_dir)) == sort_rows(expected)


def test_packed_pieces_match_reference_on_sample(spark, sample_dir, sample):
    remaining = dict(
        zip(
            (doc_id for doc_id, _ in sample),
            reference_token_ids(text for _, text in sample),
        )
    )
    pieces = (
        queries.packed_pieces(spark, sample_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    for piece, global_offset in zip(
        pieces, accumulate((piece.length for piece in pieces), initial=0)
    ):
        ids, remaining[piece.doc_id] = (
            remaining[piece.doc_id][: piece.length],
            remaining[piece.doc_id][piece.length :],
        )
        assert piece.ids_crc32 == zlib.crc32(
            b"".join(token_id.to_bytes(4, "little") for token_id in ids)
        )
        assert (piece.sequence_id, piece.offset) == divmod(
            global_offset, 4096
        ) and piece.offset + piece.length <= 4096
    assert not any(remaining.values())


def test_pii_detection_matches_reference_on_sample(spark, sample_dir, sample):
    expected = []
    for doc_id, text in sample:
        spans = reference_entities(text or "")
        serialized_spans = ",".join(
            f"{ENTITY_KINDS[kind]}:{start}:{end}" for start, kind, end in spans
        )
        counts = (
            sum(kind == target_kind for _, kind, _ in spans)
            for target_kind in range(len(ENTITY_KINDS))
        )
        expected.append((doc_id, *counts, sha256(serialized_spans.encode())))
    assert sort_rows(
        queries.personal_data(spark, sample_dir).drop("spans")
    ) == sort_rows(expected)


def test_near_duplicate_groups_and_shards_on_sample(spark, sample_dir, sample):
    assert sort_rows(queries.near_duplicates(spark, sample_dir)) == sort_rows(
        reference_duplicate_groups(sample, 3, 85)
    )
    sharded_df = queries.document_shards(spark, sample_dir).where(
        f"shard_bytes <= {16 * 2**20}"
    )
    assert sort_rows(sharded_df.select("doc_id", "text")) == sort_rows(sample)


def test_toxicity_precision_recall_and_accuracy_on_held_out_sample(spark, sample_dir):
    labels = queries.read_table(spark, sample_dir, "labels")
    predictions = (
        queries.toxicity_scores(spark, sample_dir)
        .where("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    flagged_labels = [row.toxic for row in predictions if row.predicted]
    assert sum(flagged_labels) >= 0.9 * len(flagged_labels) > 0
    assert sum(flagged_labels) >= 0.8 * sum(row.toxic for row in predictions)
    assert sum(row.predicted == row.toxic for row in predictions) >= 0.9 * len(
        predictions
    )


def test_readme_example_runs(spark, sample_dir, monkeypatch, capsys):
    monkeypatch.setattr("tickloom.session.build_session", lambda: spark)
    readme = Path(queries.__file__).with_name("README.md").read_text()
    exec(
        re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1].replace(
            "/corpus", sample_dir
        ),
        {},
    )
    assert "4096" in capsys.readouterr().out
