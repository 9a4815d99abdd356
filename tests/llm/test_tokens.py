import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from tickloom.llm import packing, tokens
from tickloom.llm.packing import assemble_sequences, pack_documents
from tickloom.llm.records import (
    encode_record,
    read_records,
    decode_record,
    write_records,
)
from tickloom.llm.tokens import Vocabulary


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


def reference_token_ids(texts, tokenizer_file="word_bpe_49k.json"):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)
    )
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def unpack_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_despite_word_cache_eviction(monkeypatch, name):
    monkeypatch.setattr(tokens, "_KNOWN_WORDS", 30)
    for seed in range(3):
        texts = [*EDGE_CASE_TEXTS[1:], generate_text(seed, 200, 50)]
        ids, bounds = Vocabulary.load(name).encode(pa.array(texts))
        assert [
            text_ids.tolist() for text_ids in np.split(ids, bounds[1:-1])
        ] == reference_token_ids(texts, name)


def test_records_round_trip_in_order_and_shuffled(spark, tmp_path, vocabulary):
    rows = [
        (i * 7 % 50, generate_text(i, i)) for i in range(50)
    ] + make_edge_case_rows()
    write_records(documents(spark, rows), str(tmp_path), vocabulary, shards=3)
    rows.sort(
        key=lambda row: (
            row[0] is not None,
            row[0] or 0,
            zlib.crc32((row[1] or "").encode()),
        )
    )
    ids = reference_token_ids(text for _, text in rows)
    expected = [
        (row[0], sum(map(len, ids[:i])), len(ids[i]), ids[i])
        for i, row in enumerate(rows)
    ]

    def collect_records(seed):
        return [
            (*row[:3], unpack_token_ids(row.ids))
            for row in read_records(spark, str(tmp_path), seed).collect()
        ]

    shuffled = collect_records(1)
    assert collect_records(None) == expected != shuffled == collect_records(1)
    assert sort_rows(shuffled) == sort_rows(expected)
    with pytest.raises(FileExistsError):
        write_records(documents(spark, rows), str(tmp_path), vocabulary)


def test_duplicate_rows_are_spread_across_shards(spark, tmp_path, vocabulary):
    write_records(
        documents(spark, [(7, "a b")] * 300), str(tmp_path), vocabulary, shards=3
    )
    assert len(list(Path(tmp_path, "records").glob("*.records"))) > 1
    assert [row.start for row in read_records(spark, str(tmp_path)).collect()] == list(
        range(0, 900, 3)
    )


def test_record_layout_and_single_byte_corruption_detection():
    record = encode_record(b"abc")
    masked_crc = (
        (zlib.crc32(b"abc") >> 15 | zlib.crc32(b"abc") << 17) + 0xA282EAD8
    ) % 2**32
    assert (record[:8], record[12:]) == (
        (3).to_bytes(8, "little"),
        b"abc" + masked_crc.to_bytes(4, "little"),
    )
    for i in range(len(record)):
        with pytest.raises(ValueError):
            decode_record(record[:i] + bytes([record[i] ^ 1]) + record[i + 1 :])


def test_ignores_files_from_failed_attempts_and_rejects_corrupt_files(
    spark, tmp_path, vocabulary
):
    write_records(documents(spark, [(1, "a b c")]), str(tmp_path), vocabulary)
    (file,) = Path(tmp_path, "records").glob("*.records")
    file.with_name("shard-000000-lost.records").write_bytes(file.read_bytes()[:9])
    assert len(read_records(spark, str(tmp_path)).collect()) == 1
    file.write_bytes(file.read_bytes()[:-6] + bytes(6))
    with pytest.raises(PySparkException, match="damaged"):
        read_records(spark, str(tmp_path)).collect()


def test_empty_input_produces_no_records_or_pieces(spark, tmp_path, vocabulary):
    write_records(documents(spark, []), str(tmp_path), vocabulary)
    assert (
        read_records(spark, str(tmp_path)).count()
        == pack_documents(documents(spark, []), vocabulary).count()
        == 0
    )


@pytest.mark.parametrize(
    "options", [{}, {"shares": {"books": 0.001}}, {"shares": {"absent": 0.5}}]
)
def test_packing_emits_each_token_once_and_fills_sequences(spark, vocabulary, options):
    rows = [(i, generate_text(i, 3 * i)) for i in range(40)] + [
        row for row in make_edge_case_rows() if row[0] not in (9101, 9102)
    ]
    pieces = pack_documents(
        documents(spark, rows), vocabulary, 128, **options
    ).collect()
    tokens_by_doc = defaultdict(list)
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, 4 * piece.length) == (
            len(tokens_by_doc[piece.doc_id]),
            len(piece.ids),
        ) and piece.length
        tokens_by_doc[piece.doc_id] += unpack_token_ids(piece.ids)
    assert tokens_by_doc == dict(
        zip(
            (doc_id for doc_id, _ in rows),
            reference_token_ids(text for _, text in rows),
        )
    )
    assert all(piece.doc_tokens == len(tokens_by_doc[piece.doc_id]) for piece in pieces)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert [
        sequence_lengths[sequence_id]
        for sequence_id in range(len(sequence_lengths) - 1)
    ] == [128] * (len(sequence_lengths) - 1)


def test_sequences_match_target_mixture_until_a_source_is_exhausted(spark, vocabulary):
    rows = [(i // 2, generate_text(i // 2, 60)) for i in range(90)]
    docs = documents(spark, rows, ["a", "b", None] * 30)
    pieces_df = pack_documents(docs, vocabulary, 100, {"a": 0.555, "b": 0.3})
    token_counts = Counter()
    for piece in pieces_df.collect():
        token_counts[piece.sequence_id, piece.source] += piece.length
    for source, share in (("a", 55.5), ("b", 30), (None, 14.5)):
        assert all(
            abs(token_counts[sequence_id, source] - share) <= 2
            for sequence_id in range(100)
        )
        assert (
            abs(
                sum(token_counts[sequence_id, source] for sequence_id in range(100))
                - 100 * share
            )
            <= 2
        )
    sequences = (
        assemble_sequences(pieces_df, 100, pad_id=7).orderBy("sequence_id").collect()
    )
    ids = [token_id for row in sequences for token_id in unpack_token_ids(row.ids)]
    total_tokens = sum(token_counts.values())
    assert Counter(ids[:total_tokens]) == Counter(
        token_id
        for text_ids in reference_token_ids(text for _, text in rows)
        for token_id in text_ids
    )
    assert ids[total_tokens:] == [7] * (100 * len(sequences) - total_tokens)


def test_source_shares_are_preserved_with_many_sources(spark, vocabulary):
    rows = [(i, generate_text(i, 200 + 3 * i)) for i in range(100)]
    doc_lengths = [len(ids) for ids in reference_token_ids(text for _, text in rows)]
    token_counts = Counter()
    for piece in pack_documents(
        documents(spark, rows, [f"s{i}" for i in range(100)]), vocabulary
    ).collect():
        token_counts[piece.sequence_id, piece.doc_id] += piece.length
    for sequence_id in range(sum(doc_lengths) // 4096):
        assert all(
            abs(token_counts[sequence_id, doc_id] - 4096 * length / sum(doc_lengths))
            <= 2
            for doc_id, length in enumerate(doc_lengths)
        )


def reference_round_robin(queue_sizes, length):
    """Yield each token's queue index by simulating deficit round-robin with fixed-point fractional token credits."""
    scale, remaining = 2**20, list(queue_sizes)
    quanta = [round(size / sum(queue_sizes) * length * scale) for size in queue_sizes]
    credit = [
        0 if quantum >= scale else queue * 648_056 % scale
        for queue, quantum in enumerate(quanta)
    ]
    while any(remaining):
        carry = 0
        for queue, quantum in enumerate(quanta):
            credit[queue] += quantum
            num_tokens = (credit[queue] + (carry if quantum >= scale else 0)) // scale
            credit[queue] -= num_tokens * scale
            carry += credit[queue] if quantum >= scale else 0
            yield from [queue] * min(num_tokens, remaining[queue])
            remaining[queue] -= min(num_tokens, remaining[queue])


@pytest.mark.parametrize("scheduled_queues", [packing.SCHEDULED_QUEUES, 0])
def test_packing_matches_reference_round_robin(
    spark, vocabulary, monkeypatch, scheduled_queues
):
    monkeypatch.setattr(packing, "SCHEDULED_QUEUES", scheduled_queues)
    rows = [
        (i, generate_text(i, num_words))
        for i, num_words in enumerate([300, 0, 41, 3, 55, 90, 17, 48])
    ]
    pieces = pack_documents(
        documents(spark, rows, [None, "", *"abcdef"]), vocabulary, 16
    ).collect()
    pieces.sort(key=lambda piece: (piece.sequence_id, piece.offset))
    queue_sizes = [len(ids) for ids in reference_token_ids(text for _, text in rows)]
    assert [piece.doc_id for piece in pieces for _ in range(piece.length)] == list(
        reference_round_robin(queue_sizes, 16)
    )


def test_packing_is_independent_of_row_order_and_partitioning(spark, vocabulary):
    rows = (
        [(i % 20, generate_text(i, i)) for i in range(60)]
        + [(7, "a b")] * 30
        + make_edge_case_rows()
    )
    docs = documents(spark, rows)
    baseline, repartitioned = (
        pack_documents(df, vocabulary, 128).collect()
        for df in (docs, docs.repartition(5, "n_chars").sortWithinPartitions("text"))
    )
    assert sort_rows(baseline) == sort_rows(repartitioned)
    baseline.sort(key=lambda piece: (piece.sequence_id, piece.offset))
    for source in ("web", "books", None):
        sort_keys = [
            (piece.doc_id is not None, piece.doc_id)
            for piece in baseline
            if piece.source == source
        ]
        assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(
    "shares", [{"web": 0}, {"web": 0.7, "books": 0.7}, {"web": 1.0}]
)
def test_rejects_shares_that_would_drop_tokens(spark, vocabulary, shares):
    with pytest.raises(ValueError):
        pack_documents(
            documents(spark, [(i, "a") for i in range(4)]), vocabulary, shares=shares
        )
