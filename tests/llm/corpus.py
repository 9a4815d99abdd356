"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Row = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "block",
    "node",
    "carried",
    "score",
    "spans",
    "ids",
    "start",
    "address",
    "row",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "Two words",
    "İstanbul ΣΊΣΥΦΟΣ straße é ́x 日本語 😀😀 a b c\x1cd",
    "nul\x00byte <|endoftext|> x<|startoftext|>y it's 12.5%",
    "x" * 3000,
    "ha " * 300,
]


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(
        f"w{rng.randrange(vocabulary)}{'é' * rng.randrange(2)}"
        for _ in range(num_words)
    )


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for i in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{i}"
    return " ".join(words)


def make_edge_case_rows() -> list[Row]:
    """Return edge-case texts, a very long text, a duplicate row, an ID with two texts, a null ID and extreme IDs."""
    rows: list[Row] = list(enumerate(EDGE_CASE_TEXTS, 9000))
    rows += [
        (9100, generate_text(1, 30_000)),
        (9101, generate_text(2, 60)),
        (9101, generate_text(2, 60)),
    ]
    rows += [(9102, "same id"), (9102, "other text")]
    return [
        *rows,
        (None, generate_text(3, 50)),
        (-(2**62), generate_text(4, 40)),
        (2**62 + 1, generate_text(4, 40)),
    ]


def documents(
    spark: SparkSession,
    rows: Sequence[Row],
    sources: Sequence[str | None] | None = None,
) -> DataFrame:
    """Build a three-partition DataFrame from `rows`, with some null metadata and extra columns with conflicting names."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "lang": pa.array([("en", None)[i % 2] for i in range(len(rows))], pa.string()),
        "source": pa.array(
            sources or [("web", "web", "books", None)[i % 4] for i in range(len(rows))],
            pa.string(),
        ),
        "n_chars": pa.array(
            [None if text is None else len(text) for _, text in rows], pa.int64()
        ),
    }
    extra_columns = {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMN_NAMES
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(3)


def sort_rows(rows: DataFrame | Sequence[tuple]) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
