"""Queries that run the corpus operators on a dataset folder with production settings and report digests.

The folder contains the Parquet tables `documents`, `benchmark` and `labels`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    format_string,
    get,
    lit,
    sha2,
    size,
    transform,
)

from tickloom.llm.decontamination import find_contamination
from tickloom.llm.fm_index import remove_repeated_words
from tickloom.llm.language_model import train_model
from tickloom.llm.merkle import build_manifest
from tickloom.llm.near_duplicates import find_near_duplicate_groups
from tickloom.llm.packing import pack_documents
from tickloom.llm.periodic_runs import find_periodic_runs
from tickloom.llm.pii import ENTITY_KINDS, sanitise
from tickloom.llm.records import read_records, write_records
from tickloom.llm.sharding import assign_shards, write_shards
from tickloom.llm.suffix_arrays import remove_repeated_bytes
from tickloom.llm.tokens import Vocabulary
from tickloom.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tickloom.workspace import new_temp_path

TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def is_held_out(num_folds: int = 3) -> Column:
    """Return a predicate that holds out one in `num_folds` ids for evaluation. Null ids are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == 1, lit(False))


def train_toxicity_model(docs: DataFrame, folder: str) -> ToxicityModel:
    """Train a toxicity model on the labelled `docs`, excluding the held-out set."""
    return fit_toxicity(
        docs, read_table(docs.sparkSession, folder, "labels").where(~is_held_out())
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences that each match the corpus source mix, and return the pieces."""
    pieces = pack_documents(read_documents(spark, sf_dir), Vocabulary.load())
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def token_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to the shared folder as binary records, then read them back and report their checksums."""
    path = new_temp_path(spark, "token-records")
    write_records(read_documents(spark, sf_dir), path, Vocabulary.load())
    return read_records(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's 13-gram word overlap with the benchmark and a digest of the matching items."""
    contamination = find_contamination(
        read_documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )
    n_items = size("items").cast("long").alias("n_items")
    digest = sha2(array_join("items", ","), 256).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated"
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's PII entity counts by kind and all of its redacted spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return sanitise(read_documents(spark, sf_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in ENTITY_KINDS
        ),
        sha2(format_spans(filter_spans(*ENTITY_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's toxicity probability and its number of significant toxic passages."""
    docs = read_documents(spark, sf_dir)
    return score_toxicity(docs, train_toxicity_model(docs, sf_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("passages").cast("long").alias("n_passages"),
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to the shared folder in shards of at most 16 MiB of text, and read them back."""
    return write_shards(
        assign_shards(read_documents(spark, sf_dir)), new_temp_path(spark, "shards")
    )


def repeated_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 35-word sequences that occur more than once, and report counts and a digest for each document."""
    deduplicated_docs = remove_repeated_words(read_documents(spark, sf_dir))
    return deduplicated_docs.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking those that share at least 85% of their three-word shingles."""
    return find_near_duplicate_groups(
        read_documents(spark, sf_dir), shingle_words=3, percent=85
    )


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document, and report counts and a digest for each document."""
    deduplicated_docs = remove_repeated_bytes(read_documents(spark, sf_dir))
    n_spans = size("spans").cast("long").alias("n_spans")
    return deduplicated_docs.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's log10 probability under unigram and trigram models, using an 80% training split."""
    held_out = is_held_out(5)
    model, scores = train_model(
        read_documents(spark, sf_dir), new_temp_path(spark, "language-model"), ~held_out
    )
    train_tokens = lit(model.unigrams.tokens).cast("long").alias("train_tokens")
    count_cols = "n_tokens", "n_known", train_tokens
    return scores.select(
        "doc_id", held_out.alias("held_out"), *count_cols, "base_score", "score"
    )


def build_periodic_run_report(docs: DataFrame) -> DataFrame:
    """Report each document's periodic run count, its longest run, and digests of all runs and the collapsed text."""
    longest_run_idx = (
        array_position("runs.length", array_max("runs.length")).cast("int") - 1
    )
    run_lines = transform(
        "runs",
        lambda run: format_string("%s,%s,%s\n", run.start, run["length"], run.period),
    )
    return (
        find_periodic_runs(docs)
        .withColumn("longest", get("runs", longest_run_idx))
        .select(
            "doc_id",
            size("runs").cast("long").alias("n_runs"),
            "longest.*",
            expr("1000 * longest.length div longest.period").alias("exponent_milli"),
            sha2(array_join(run_lines, ""), 256).alias("runs_sha256"),
            sha2("text", 256).alias("collapsed_sha256"),
        )
    )


def build_manifest_report(docs: DataFrame, received_docs: DataFrame) -> DataFrame:
    """Write the manifest of `docs` to the shared folder, and verify every row of `received_docs` against it."""
    verification = build_manifest(
        docs, new_temp_path(docs.sparkSession, "manifest")
    ).verify(received_docs)
    sibling_hashes = array_join(
        transform("proof", lambda step: concat(step.before, step.after)), ""
    )
    digest = sha2(sibling_hashes, 256).alias("proof_sha256")
    return verification.select(
        "doc_id", "leaf", "subroot", "root", digest, "folded_root", "verified"
    )
