"""Pipeline stages that turn raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the dataset folder containing `labels` and
`benchmark`. All stages but the last return `DOCUMENT_COLUMNS` and drop other columns. Nulls are preserved in every
column, texts are never truncated, and empty input produces empty output.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import char_length, col, count, crc32, size, struct, when

from tickloom.llm.decontamination import find_contamination
from tickloom.llm.near_duplicates import find_near_duplicate_groups
from tickloom.llm.packing import pack_documents
from tickloom.llm.pii import sanitise
from tickloom.llm.queries import TOXICITY_THRESHOLD, read_table, train_toxicity_model
from tickloom.llm.tasks import materialize_stage
from tickloom.llm.tokens import Vocabulary
from tickloom.llm.toxicity import score_toxicity
from tickloom.sources.files import Location, ManagedFolder
from tickloom.workspace import broadcast_if_small, get_shared_folder, temporary_steps

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    docs: DataFrame,
    sf_dir: str,
) -> DataFrame:
    """Run the named `stages` in order, each on the previous stage's materialised output, and return the final output.

    Once a stage's output is written, its intermediate data and the previous output are deleted. The shared folder
    therefore holds at most two stage outputs at a time, regardless of the number of stages.
    """
    shared_location = Location(spark, get_shared_folder(spark))
    current_output = None
    for name, stage in stages:
        previous_output = current_output
        current_output = ManagedFolder(shared_location, f"{name}-")
        with temporary_steps(spark):
            docs = materialize_stage(stage(spark, docs, sf_dir), current_output.path)
        if previous_output:
            previous_output.discard()
    return docs


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that are likely toxic. Each row is scored on its own text, and empty texts are kept."""
    scored_docs = score_toxicity(
        docs, train_toxicity_model(docs, sf_dir), carry=DOCUMENT_COLUMNS
    )
    return scored_docs.where(
        (col("score") < TOXICITY_THRESHOLD) | (col("n_words") == 0)
    ).select("carried.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each group of documents that share at least 80% of their five-word shingles.

    If any text of an id is its group's representative, all texts of that id are kept. Rows with no words or a null id
    belong to no group. Rows with the same id and text are deduplicated, keeping the one whose other columns sort first.
    """
    agg_exprs = F.max("kept").alias("kept"), count("*").alias("rows")
    id_stats = (
        find_near_duplicate_groups(docs)
        .groupBy(col("doc_id").alias("id"))
        .agg(*agg_exprs)
    )
    # Only rows with duplicate ids need to be grouped by text. The rest are just filtered.
    affected_ids = materialize_stage(id_stats.where(~col("kept") | (col("rows") > 1)))
    docs = docs.select(*DOCUMENT_COLUMNS)
    join_condition = col("doc_id").eqNullSafe(col("id"))
    unique_id_docs = docs.join(
        broadcast_if_small(affected_ids.select("id")), join_condition, "anti"
    )
    duplicate_id_docs = docs.join(
        broadcast_if_small(affected_ids.where("kept").select("id")),
        join_condition,
        "semi",
    )
    min_metadata = F.min(struct("lang", "source", "n_chars")).alias("rest")
    return unique_id_docs.unionByName(
        duplicate_id_docs.groupBy("doc_id", "text")
        .agg(min_metadata)
        .select("doc_id", "text", "rest.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that consist of at least 5% benchmark text. Each row is checked on its own text."""
    contamination = find_contamination(
        docs, read_table(spark, sf_dir, "benchmark"), carry=DOCUMENT_COLUMNS
    )
    return contamination.where(~col("contaminated")).select("carried.*")


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and recompute `n_chars` for the affected rows. No rows are dropped."""
    docs = docs.select(*DOCUMENT_COLUMNS, col("text").isNull().alias("no_text"))
    redacted_docs = sanitise(docs, carry=["lang", "source", "n_chars", "no_text"])
    n_chars = when(size("spans") > 0, char_length("text")).otherwise(
        col("carried.n_chars")
    )
    text = when(~col("carried.no_text"), col("text"))
    return redacted_docs.select(
        "doc_id",
        text.alias("text"),
        "carried.lang",
        "carried.source",
        n_chars.alias("n_chars"),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 4,096-token sequences and return the pieces with their token ids and a checksum of the ids.

    A null or empty text yields only the end-of-text token, and a long text spans multiple sequences. A null source is
    treated as its own source. Duplicate rows and rows with duplicate or null ids are packed like any others.
    """
    return pack_documents(docs, Vocabulary.load()).withColumn("ids_crc32", crc32("ids"))
