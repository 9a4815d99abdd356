import tracemalloc
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, sort_rows, make_edge_case_rows
from tickloom.llm.fingerprints import (
    BASES,
    PRIMES,
    PrefixHashes,
    compute_common_extensions,
    compare_texts,
    fingerprint_documents,
)


def reference_fingerprint(text):
    data, hashes = (text or "").encode(), []
    for base, prime in zip(BASES, PRIMES):
        value = 0
        for byte in reversed(data):
            value = (value * base + byte) % prime
        hashes.append(value)
    return "".join(f"{part:08x}" for part in (len(data), *hashes))


def test_fingerprints_match_reference_polynomial_hash(spark):
    rows = [*make_edge_case_rows(), (1, "é" * 300_000)]
    expected = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    assert sort_rows(fingerprint_documents(documents(spark, rows))) == sort_rows(
        expected
    )
    assert fingerprint_documents(documents(spark, [])).count() == 0


def test_thue_morse_texts_do_not_collide():
    text, complement = (
        "".join(letters[i.bit_count() % 2] for i in range(4096))
        for letters in ("ab", "ba")
    )
    assert (
        len(set(PrefixHashes(pa.array([text, complement, "", "\x00"])).fingerprints()))
        == 4
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.text("ab"), st.text("ab"), st.integers(0, 9), st.integers(0, 9)),
        min_size=1,
    )
)
def test_common_extensions_match_bytewise_comparison(cases):
    cases = [
        (left, right, min(i, len(left)), min(j, len(right)))
        for left, right, i, j in cases
    ]
    left_texts, right_texts, left_offsets, right_offsets = zip(*cases)
    extension_args = (
        PrefixHashes(pa.array(right_texts)),
        np.array(left_offsets),
        np.array(right_offsets),
    )
    hashes = PrefixHashes(pa.array(left_texts))
    expected_forward = [len(commonprefix([a[i:], b[j:]])) for a, b, i, j in cases]
    assert hashes.common_extension(*extension_args, False).tolist() == expected_forward
    expected_backward = [
        len(commonprefix([a[:i][::-1], b[:j][::-1]])) for a, b, i, j in cases
    ]
    assert hashes.common_extension(*extension_args, True).tolist() == expected_backward


def test_similarity_does_not_double_count_prefix_and_suffix(spark):
    pairs = [
        (1, "abcdefgh", "abcXefgh"),
        (2, "aaaa", "aa"),
        (3, None, ""),
        (4, "abc", None),
        (5, "é", "é"),
    ]
    result_df = compare_texts(
        spark.createDataFrame(pairs, "id int, one string, other string"),
        "one",
        ["other"],
        ["id"],
    )
    assert sort_rows(
        result_df.select("id", "other.prefix", "other.suffix", "other.likeness")
    ) == [
        (1, 3, 4, 0.875),
        (2, 2, 0, 0.5),
        (3, 0, 0, 1.0),
        (4, 0, 0, 0.0),
        (5, 2, 0, 1.0),
    ]


def test_common_extensions_from_offset_columns(spark):
    rows = [
        (1, "xxabcd", "abce", 2, None),
        (2, None, "a", 0, 0),
        (3, "ab", "ab", -5, 0),
        (4, "ab", "ab", 9, 9),
    ]
    df = spark.createDataFrame(
        rows, "doc_id long, text string, other string, start int, other_start int"
    )
    assert sort_rows(compute_common_extensions(df)) == [(1, 3), (2, 0), (3, 2), (4, 0)]


def test_common_extension_at_large_offsets():
    random_bytes = np.random.default_rng(0).bytes(900_000)
    hashes = PrefixHashes(
        pa.array(
            [random_bytes + random_bytes[:800_000] + bytes([random_bytes[800_000] ^ 1])]
        )
    )
    assert hashes.common_extension(
        hashes, np.array([7]), np.array([900_007]), back=False
    ).tolist() == [799_993]


def test_peak_memory_is_bounded_for_long_text():
    texts = pa.array([bytes(range(250)) * 100_000])
    tracemalloc.start()
    hashes = PrefixHashes(texts)
    assert hashes.common_extension(
        hashes, np.array([0]), np.array([250]), back=False
    ).tolist() == [24_999_750]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 2.5 * texts.nbytes


def test_output_column_replaces_passthrough_column_with_same_name(spark):
    df = spark.createDataFrame(
        [(1, "text", "old")], "id int, text string, fingerprint string"
    )
    assert sort_rows(compare_texts(df, "text", [], ["id", "fingerprint"])) == [
        (1, reference_fingerprint("text"))
    ]
