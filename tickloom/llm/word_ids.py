"""Assign frequency-ranked ids to the words of a corpus, with no limit on vocabulary size.

The vocabulary is a table that is never collected to the driver. Texts are stored in dictionary-encoded blocks, each
holding its distinct words and a compressed array of indices into them. Only those distinct words are aggregated and
joined, so a frequent word costs one row per block. Every text is prefixed with the empty word, which serves as both
the start-of-text and end-of-text marker.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, inline, lit, posexplode

from tickloom.llm.arrays import (
    to_binary_array,
    decompress_ints,
    to_list_array,
    compress_ints,
    unpack_binary,
)
from tickloom.llm.tasks import (
    Batches,
    Columns,
    select_id_and_text,
    map_batches,
    map_cogroups,
    with_row_index,
    materialize_stage,
    scratch_table,
)
from tickloom.llm.texts import NON_SPACE, Texts, iter_chunks

VOCABULARY_SCHEMA = "word binary, count long, id long"
# The id assigned to out-of-vocabulary words.
UNKNOWN_ID = 0

_BLOCK_SCHEMA = (
    "block long, doc_ids array<long>, learned array<boolean>, bounds binary, ids binary"
)
_TOKENIZED_SCHEMA = f"{_BLOCK_SCHEMA}, words array<struct<word: binary, count: long>>"
_ENCODED_SCHEMA = f"{_BLOCK_SCHEMA}, n_known array<long>, base_scores array<double>"


@dataclass(frozen=True)
class UnigramModel:
    """Unigram model over `tokens` occurrences of `types` distinct words, with add-0.5 smoothing including unknowns."""

    tokens: int
    types: int

    def probability(self, counts: np.ndarray | int) -> np.ndarray | float:
        return (counts + 0.5) / (self.tokens + 0.5 * (self.types + 1))


def fit_vocabulary(
    docs: DataFrame, train_filter: Column, path: str, block_bytes: int
) -> tuple[DataFrame, UnigramModel]:
    """Write the vocabulary of rows matching `train_filter` to `path`. Return all rows as id blocks, and the unigram model."""
    with scratch_table(_tokenize_docs(docs, train_filter, block_bytes)) as blocks:
        word_counts = (
            blocks.select(inline("words"))
            .where("count > 0")
            .groupBy("word")
            .agg(F.sum("count").alias("count"))
        )
        ranked = with_row_index(word_counts, "id", desc("count"), "word")
        vocabulary = materialize_stage(ranked.withColumn("id", col("id") + 1), path)
        num_tokens, num_types = vocabulary.agg(F.sum("count"), count("*")).first()
        unigrams = UnigramModel(num_tokens or 0, num_types)
        return _encode_blocks(blocks, vocabulary, unigrams), unigrams


def encode_words(
    docs: DataFrame, vocabulary: DataFrame, unigrams: UnigramModel, block_bytes: int
) -> DataFrame:
    """Encode all rows as blocks of word ids using an existing `vocabulary`."""
    with scratch_table(_tokenize_docs(docs, lit(False), block_bytes)) as blocks:
        return _encode_blocks(blocks, vocabulary, unigrams)


def _tokenize_docs(
    docs: DataFrame, train_filter: Column, block_bytes: int
) -> DataFrame:
    docs = select_id_and_text(docs, coalesce(train_filter, lit(False)).alias("learned"))
    return map_batches(
        docs, partial(_tokenize_batches, block_bytes=block_bytes), _TOKENIZED_SCHEMA
    )


def _tokenize_batches(batches: Batches, block_bytes: int) -> Iterator[Columns]:
    for chunk_idx, chunk in enumerate(iter_chunks(batches, block_bytes)):
        words = Texts.of(chunk["text"]).lower().words(NON_SPACE)
        data, offsets = unpack_binary(words.spelled())
        tokens = to_binary_array(
            data, np.insert(offsets, words.bounds[:-1], offsets[words.bounds[:-1]])
        ).dictionary_encode()
        local_ids = tokens.indices.to_numpy()
        bounds = words.bounds + np.arange(len(words.bounds))
        is_train = chunk["learned"].to_numpy(zero_copy_only=False)
        counts = np.bincount(
            local_ids[np.repeat(is_train, np.diff(bounds))],
            minlength=len(tokens.dictionary),
        )
        entries = pa.StructArray.from_arrays(
            [tokens.dictionary, counts], ["word", "count"]
        )
        yield {
            "block": [TaskContext.get().partitionId() << 32 | chunk_idx],
            "doc_ids": [chunk["doc_id"].to_pylist()],
            "learned": [is_train],
            "bounds": [compress_ints(bounds)],
            "ids": [compress_ints(local_ids)],
            "words": to_list_array(entries, np.array([0, len(entries)])),
        }


def _encode_blocks(
    blocks: DataFrame, vocabulary: DataFrame, unigrams: UnigramModel
) -> DataFrame:
    words = blocks.select("block", posexplode("words.word").alias("slot", "word"))
    known = words.join(vocabulary, "word").drop("word")
    map_ids = partial(_map_to_global_ids, unigrams=unigrams)
    return materialize_stage(
        map_cogroups(
            blocks.drop("words"),
            known.toDF(*known.columns),
            "block",
            map_ids,
            _ENCODED_SCHEMA,
        )
    )


def _map_to_global_ids(
    block: pa.Table, known: pa.Table, unigrams: UnigramModel
) -> Columns:
    local_ids = decompress_ints(block["ids"][0])
    doc_starts = decompress_ints(block["bounds"][0])[:-1]
    global_ids = np.full(local_ids.max() + 1, UNKNOWN_ID)
    counts = np.zeros(local_ids.max() + 1, np.int64)
    global_ids[known["slot"].to_numpy()] = known["id"].to_numpy()
    counts[known["slot"].to_numpy()] = known["count"].to_numpy()
    return dict(zip(block.column_names, block.columns)) | {
        "ids": [compress_ints(global_ids[local_ids])],
        "n_known": [
            np.add.reduceat((counts > 0)[local_ids], doc_starts, dtype=np.int64)
        ],
        "base_scores": [
            np.add.reduceat(
                np.log10(unigrams.probability(counts))[local_ids], doc_starts
            )
        ],
    }
