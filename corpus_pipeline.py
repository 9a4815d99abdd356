"""Turn raw documents into packed training sequences. Each stage's output is materialised before the next stage runs.

spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm import pipeline
from tickloom.llm.packing import assemble_sequences
from tickloom.llm.queries import read_documents
from tickloom.session import build_session
from tickloom.sources.files import write_parquet

STAGES = [
    ("toxicity", pipeline.drop_toxic),
    ("near_duplicates", pipeline.drop_near_duplicates),
    ("decontamination", pipeline.drop_contaminated),
    ("pii", pipeline.redact_personal_data),
    ("packing", pipeline.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the segments of the packed sequences."""
    return pipeline.run_stages(spark, STAGES, read_documents(spark, sf_dir), sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a corpus into padded sequences."
    )
    parser.add_argument(
        "data_dir",
        help="folder with the Parquet tables documents, labels and benchmark",
    )
    parser.add_argument("output", help="new Parquet folder for the sequences")
    args = parser.parse_args()
    write_parquet(
        assemble_sequences(run(build_session("corpus-pipeline"), args.data_dir)),
        args.output,
    )


if __name__ == "__main__":
    main()
