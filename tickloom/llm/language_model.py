"""Train an n-gram language model on a full corpus and score texts with it.

The model is not pruned, so it grows with the corpus and is never loaded on a single machine. Its sorted n-grams are
range-partitioned into balanced shards, each stored as an Elias-Fano trie. A frequent context can span several shards;
only the contexts at a shard's two boundaries need their totals aggregated across shards. For scoring, each block of
text sends its distinct n-grams to the shards and receives the quantised values of all their prefixes.

Probabilities are interpolated with absolute discounting (Ney, Essen and Kneser, 1994). For a context `h` that was
seen `c(h)` times with `t(h)` distinct following words, where `h'` is `h` without its first word:

    P(w | h) = max(c(h, w) - D, 0) / c(h) + D * t(h) / c(h) * P(w | h')

Each n-gram length has its own discount `D`, estimated from the number of n-grams that occur once and twice.
"""

import math
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    element_at,
    inline,
    lit,
    size,
    struct,
)

from tickloom.llm.arrays import (
    decompress_ints,
    concat_ranges,
    find_run_bounds,
    compress_ints,
)
from tickloom.llm.elias_fano import ABSENT_CODE, NgramTrie, make_absent_codes
from tickloom.llm.ngrams import (
    CODES_SCHEMA,
    NGRAM_SCHEMA,
    Directory,
    build_response_rows,
    deduplicate_ngrams,
    extract_ngrams,
    decompress_matrices,
)
from tickloom.llm.routes import FAN_OUT, route_to_shards, plan_route, query_shards
from tickloom.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_cogroups,
    map_shards,
    with_row_index,
    resolve_filesystem,
    materialize_stage,
    scratch_table,
    iter_single_rows,
)
from tickloom.llm.texts import iter_chunks
from tickloom.llm.word_ids import (
    UNKNOWN_ID,
    VOCABULARY_SCHEMA,
    UnigramModel,
    fit_vocabulary,
    encode_words,
)
from tickloom.sources.files import Location, read_parquet
from tickloom.workspace import broadcast_if_small

SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
# Every task receives the first n-gram of each shard: 48 MB for trigrams at this limit. Past it, shards grow instead.
MAX_SHARDS = 2**21

_SAMPLES_PER_SHARD = 64
_SHARD_SCHEMA = (
    "shard long, file string, first array<long>, last array<long>, n_grams array<long>"
)
_SHARD_COUNTS_SCHEMA = (
    "shard long, grams binary, counts binary, edges array<struct<context: array<long>, tokens: long, types: long>>, "
    "rare array<struct<length: int, tokens: long, n_grams: long>>"
)


@dataclass(frozen=True)
class TaskLayout:
    """Task sizing: text bytes per block, training tokens per shard, and shuffle fan-out. Does not affect scores."""

    block_bytes: int = 8 * 2**20
    shard_tokens: int = 1_500_000
    fan_out: int = FAN_OUT


@dataclass(frozen=True)
class NgramModel:
    """An n-gram model stored under `path` as the `vocabulary` and `shards` tables and a `tries` folder."""

    path: str
    order: int
    unigrams: UnigramModel
    discounts: list[float]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NgramModel":
        metadata = Location(spark, f"{path}/model.json").read_json()
        return cls(
            path,
            metadata["order"],
            UnigramModel(**metadata["unigrams"]),
            metadata["discounts"],
        )

    @property
    def step(self) -> float:
        """The quantisation step in log10 units. The error of a stored value is at most half a step."""
        return (1 - math.log10(self.unigrams.probability(0))) / (ABSENT_CODE - 1)

    def quantised(self, values: np.ndarray) -> np.ndarray:
        """Quantise `values` between zero and one to one-byte codes."""
        return np.minimum(
            np.rint(-np.log10(values) / self.step), ABSENT_CODE - 1
        ).astype(np.uint8)

    def shards(self, spark: SparkSession) -> DataFrame:
        """Read each shard's metadata: its `file`, `first` and `last` n-gram, and `n_grams` count per length."""
        return read_parquet(spark, f"{self.path}/shards", _SHARD_SCHEMA)


def train_model(
    docs: DataFrame,
    path: str,
    train_filter: Column | None = None,
    order: int = 3,
    layout: TaskLayout = TaskLayout(),
) -> tuple[NgramModel, DataFrame]:
    """Train on the rows matching `train_filter` (all by default) and write the model to the new folder `path`.

    Returns the model and the `score_texts` output for all `docs`, which avoids a second scan of the input.
    Rows are not deduplicated by id or content. If there are no training rows, all texts score 0.
    """
    if order < 2:
        raise ValueError("A model needs an order of 2 or more.")
    train_filter = lit(True) if train_filter is None else train_filter
    blocks, unigrams = fit_vocabulary(
        docs, train_filter, f"{path}/vocabulary", layout.block_bytes
    )
    directory = _build_balanced_directory(
        blocks, order, max(layout.shard_tokens, unigrams.tokens // MAX_SHARDS)
    )
    route = plan_route(blocks.count(), len(directory.firsts), layout.fan_out)
    block_counts = map_batches(
        blocks,
        partial(_emit_ngram_counts, directory=directory, span=route[0].span),
        NGRAM_SCHEMA,
    )
    count_shard = partial(_count, directory=directory)
    shard_counts = map_shards(
        route_to_shards(block_counts, route, directory.combine),
        len(directory.firsts),
        count_shard,
        _SHARD_COUNTS_SCHEMA,
    )
    with scratch_table(shard_counts) as shard_counts:
        boundary_contexts = shard_counts.select("shard", inline("edges"))
        boundary_totals = materialize_stage(
            _aggregate_boundary_contexts(boundary_contexts)
        )
        model = NgramModel(
            path,
            order,
            unigrams,
            _estimate_discounts(shard_counts, boundary_totals, order),
        )
        totals_by_shard = (
            boundary_contexts.select("shard", "context")
            .join(boundary_totals, "context")
            .groupBy("shard")
        )
        totals_by_shard = totals_by_shard.agg(
            collect_list(struct("context", "tokens", "types")).alias("totals")
        )
        tries_dir = Location(docs.sparkSession, f"{path}/tries")
        tries_dir.make_folder()
        write_tries = partial(_write_tries, model=model, folder=tries_dir.uri())
        materialize_stage(
            map_batches(
                shard_counts.join(broadcast_if_small(totals_by_shard), "shard"),
                write_tries,
                _SHARD_SCHEMA,
            ),
            f"{path}/shards",
        )
    Location(docs.sparkSession, f"{path}/model.json").create_json(asdict(model))
    return model, _score_blocks(blocks, model, layout)


def score_texts(
    docs: DataFrame, model: NgramModel, layout: TaskLayout = TaskLayout()
) -> DataFrame:
    """Return each row's `n_tokens`, in-vocabulary count `n_known`, and two log10 probabilities of its full text.

    Texts are split on ASCII whitespace, with A to Z lowercased and an end-of-text token appended. `base_score` uses
    exact unigram frequencies only, and `score` uses the n-gram model.

    A null or empty text consists of just the end-of-text token. Long texts are scored in full, in a single task that
    needs about 100 bytes per word. Ids are passed through, so ties, duplicates and nulls are preserved. Other columns
    are ignored, and empty input produces empty output.
    """
    vocabulary = read_parquet(
        docs.sparkSession, f"{model.path}/vocabulary", VOCABULARY_SCHEMA
    )
    return _score_blocks(
        encode_words(docs, vocabulary, model.unigrams, layout.block_bytes),
        model,
        layout,
    )


def _extract_block_ngrams(block: pa.Table | pa.RecordBatch, order: int) -> np.ndarray:
    return extract_ngrams(
        decompress_ints(block["ids"][0]), decompress_ints(block["bounds"][0]), order
    )


def _extract_training_ngrams(block: pa.RecordBatch, order: int) -> np.ndarray:
    train_mask = np.repeat(
        block["learned"][0].values.to_numpy(zero_copy_only=False),
        np.diff(decompress_ints(block["bounds"][0])),
    )
    return _extract_block_ngrams(block, order).compress(train_mask, axis=1)


def _build_balanced_directory(
    blocks: DataFrame, order: int, shard_tokens: int
) -> Directory:
    """Pick shard boundaries at even intervals in a sorted sample. Identical n-grams always land in the same shard."""
    sample_stride = math.ceil(shard_tokens / _SAMPLES_PER_SHARD)

    def sample_ngrams(batches: Batches) -> Iterator[Columns]:
        return (
            {
                "gram": _extract_training_ngrams(block, order)[
                    :, ::sample_stride
                ].T.tolist()
            }
            for block in iter_single_rows(batches)
        )

    sample = materialize_stage(map_batches(blocks, sample_ngrams, "gram array<long>"))
    split_stride = max(_SAMPLES_PER_SHARD, math.ceil(sample.count() / MAX_SHARDS))
    split_points = (
        with_row_index(sample, "place", "gram")
        .where(col("place") % split_stride == 0)
        .select("gram")
        .toArrow()
    )
    return Directory(np.unique(_ngrams_to_matrix(split_points["gram"], order), axis=0))


def _ngrams_to_matrix(ngrams: pa.ChunkedArray, order: int) -> np.ndarray:
    return ngrams.combine_chunks().flatten().to_numpy().reshape(-1, order)


def _emit_ngram_counts(
    batches: Batches, directory: Directory, span: int
) -> Iterator[Columns]:
    for block in iter_single_rows(batches):
        ngrams, inverse_indices = deduplicate_ngrams(
            _extract_training_ngrams(block, directory.order)
        )
        if len(inverse_indices):
            yield directory.rows(
                block["block"][0].as_py(), ngrams, np.bincount(inverse_indices), span
            )


def _levels(
    ngrams: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each prefix length, yield the prefixes' first n-gram indices, total counts and child offsets."""
    level_bounds = [
        find_run_bounds(*ngrams[: depth + 1]) for depth in range(len(ngrams))
    ]
    for bounds, child_bounds in zip(level_bounds, [*level_bounds[1:], None]):
        pointers = (
            np.zeros(1, np.int64)
            if child_bounds is None
            else np.searchsorted(child_bounds, bounds)
        )
        yield bounds[:-1], np.add.reduceat(counts, bounds[:-1]), pointers


def _count(rows: pa.Table, directory: Directory) -> Columns:
    """Return a shard's n-gram counts, partial boundary context totals, and how many other prefixes occur once or twice."""
    ngrams, counts = directory.merge(rows)
    boundary_contexts, rare_counts = [], []
    for length, (starts, token_counts, pointers) in enumerate(
        _levels(ngrams, counts), 1
    ):
        is_known_interior = ngrams[length - 1, starts] != UNKNOWN_ID
        for i in {0, len(starts) - 1} if length < directory.order else ():
            boundary_contexts.append(
                (
                    ngrams[:length, starts[i]],
                    token_counts[i],
                    pointers[i + 1] - pointers[i],
                )
            )
            is_known_interior[i] = False
        rare_counts += [
            (
                length,
                frequency,
                np.count_nonzero(is_known_interior & (token_counts == frequency)),
            )
            for frequency in (1, 2)
        ]
    compressed = {"grams": [compress_ints(ngrams)], "counts": [compress_ints(counts)]}
    return {
        "shard": rows["shard"][:1],
        **compressed,
        "edges": [boundary_contexts],
        "rare": [rare_counts],
    }


def _aggregate_boundary_contexts(boundary_contexts: DataFrame) -> DataFrame:
    """Sum boundary context counts across shards, correcting for children that were counted by several shards."""
    sum_exprs = [F.sum(name).alias(name) for name in ("tokens", "types")]
    raw_totals = boundary_contexts.groupBy("context").agg(
        *sum_exprs, count("*").alias("shards")
    )
    corrections = raw_totals.where("size(context) > 1").selectExpr(
        "slice(context, 1, size(context) - 1)", "0", "1 - shards"
    )
    return (
        raw_totals.drop("shards").union(corrections).groupBy("context").agg(*sum_exprs)
    )


def _estimate_discounts(
    shard_counts: DataFrame, boundary_totals: DataFrame, order: int
) -> list[float]:
    """Estimate one discount per n-gram length from 2 to `order`, each strictly between zero and one."""
    boundary_counts = boundary_totals.where(
        element_at("context", -1) != UNKNOWN_ID
    ).select(size("context"), "tokens", lit(1))
    rare_counts = (
        shard_counts.select(inline("rare"))
        .union(boundary_counts.where("tokens <= 2"))
        .groupBy("length", "tokens")
    )
    count_of_counts = {
        (length, frequency): n_grams
        for length, frequency, n_grams in rare_counts.sum("n_grams").collect()
    }
    count_pairs = (
        (count_of_counts.get((length, 1), 0), count_of_counts.get((length, 2), 0))
        for length in range(2, order + 1)
    )
    return [(n1 + 1) / (n1 + 2 * n2 + 2) for n1, n2 in count_pairs]


def _build_smoothed_levels(
    ngrams: np.ndarray,
    counts: np.ndarray,
    boundary_totals: list[dict],
    model: NgramModel,
) -> list[tuple]:
    """Build a shard's levels for `NgramTrie.write`. `boundary_totals` holds its boundary contexts' global counts."""
    totals_by_context = {
        tuple(total["context"]): (total["tokens"], total["types"])
        for total in boundary_totals
    }
    levels, context_counts = [], None
    for depth, (starts, token_counts, pointers) in enumerate(_levels(ngrams, counts)):
        type_counts = np.diff(pointers)
        backoffs = np.empty(0)
        if depth + 1 < model.order:
            for i in (0, -1):
                token_counts[i], type_counts[i] = totals_by_context[
                    tuple(ngrams[: depth + 1, starts[i]].tolist())
                ]
            backoffs = model.discounts[depth] * type_counts / token_counts
        probs = (
            (token_counts - model.discounts[depth - 1]) / context_counts
            if depth
            else model.unigrams.probability(token_counts)
        )
        levels.append(
            (
                ngrams[depth, starts],
                pointers,
                model.quantised(probs),
                model.quantised(backoffs),
            )
        )
        context_counts = np.repeat(token_counts[: len(type_counts)], np.diff(pointers))
    return levels


def _write_tries(batches: Batches, model: NgramModel, folder: str) -> Iterator[Columns]:
    """Write one trie per shard. File names are unique per task attempt, so output of failed attempts is never read."""
    filesystem, root = resolve_filesystem(folder)
    for row in iter_single_rows(batches):
        shard = row["shard"][0].as_py()
        ngrams = decompress_ints(row["grams"][0]).reshape(model.order, -1)
        levels = _build_smoothed_levels(
            ngrams, decompress_ints(row["counts"][0]), row["totals"][0].as_py(), model
        )
        filename = f"shard-{shard:07d}-{uuid.uuid4().hex[:12]}.arrow"
        NgramTrie.write(filesystem, f"{root}/{filename}", levels)
        level_sizes = [len(word_ids) for word_ids, *_ in levels]
        yield {
            "shard": [shard],
            "file": [filename],
            "first": [ngrams[:, 0]],
            "last": [ngrams[:, -1]],
            "n_grams": [level_sizes],
        }


def _score_blocks(
    blocks: DataFrame, model: NgramModel, layout: TaskLayout
) -> DataFrame:
    shards = model.shards(blocks.sparkSession)
    key_ranges = shards.select("shard", "first", "last").toArrow().sort_by("shard")
    directory = Directory.between(
        _ngrams_to_matrix(key_ranges["first"], model.order),
        _ngrams_to_matrix(key_ranges["last"], model.order),
    )
    shard_files = broadcast_if_small(shards.select("shard", "file"))
    n_shards = max(len(directory.firsts), 1)
    look_up = partial(
        _look_up,
        folder=Location(blocks.sparkSession, f"{model.path}/tries").uri(),
        order=model.order,
    )

    def serve_requests(rows: DataFrame) -> DataFrame:
        """Look up the requested n-grams. Any number of tasks can open a trie, so Spark can split skewed shards."""
        rebalanced = rows.join(shard_files, "shard").hint("rebalance", "shard")
        return map_batches(
            rebalanced.sortWithinPartitions("shard"), look_up, CODES_SCHEMA
        )

    route = plan_route(
        n_shards, n_shards, layout.fan_out, copies=blocks.count() // n_shards + 1
    )
    requests = map_batches(
        blocks,
        partial(_emit_lookup_requests, directory=directory, span=route[0].span),
        NGRAM_SCHEMA,
    )
    responses = query_shards(
        requests, route, directory.combine, serve_requests, directory.hand_back
    )
    return map_cogroups(
        blocks,
        responses,
        "block",
        partial(_score_block, directory=directory, model=model),
        SCORE_SCHEMA,
    )


def _emit_lookup_requests(
    batches: Batches, directory: Directory, span: int
) -> Iterator[Columns]:
    for block in iter_single_rows(batches):
        ngrams = deduplicate_ngrams(_extract_block_ngrams(block, directory.order))[0]
        yield directory.rows(block["block"][0].as_py(), ngrams, None, span)


def _look_up(batches: Batches, folder: str, order: int) -> Iterator[Columns]:
    filesystem, root = resolve_filesystem(folder)
    load_trie = lru_cache(1)(
        lambda filename: NgramTrie(filesystem, f"{root}/{filename}")
    )
    for chunk in iter_chunks(batches, 2**17, "grams"):
        for start, end in pairwise(find_run_bounds(chunk["shard"].to_numpy())):
            ngrams, bounds = decompress_matrices(chunk["grams"][start:end], order)
            yield build_response_rows(
                chunk[start:end],
                load_trie(chunk["file"][start].as_py()).look_up(ngrams),
                bounds,
            )


def _score_block(
    block: pa.Table, answers: pa.Table, directory: Directory, model: NgramModel
) -> Columns:
    """Score a block's texts. Position `i` predicts the next token from the n-grams starting at `i`, `i - 1`, etc."""
    ngrams = _extract_block_ngrams(block, model.order)
    bounds = decompress_ints(block["bounds"][0])
    codes = (
        directory.codes(ngrams, answers)
        if len(answers)
        else make_absent_codes(*ngrams.shape)
    )
    codebook = np.append(10 ** (-model.step * np.arange(ABSENT_CODE)), 0)
    starts = bounds[:-1]
    token_counts = np.diff(bounds)
    probs = np.append(codebook[:ABSENT_CODE], model.unigrams.probability(0))[
        np.roll(codes[0], -1)
    ]
    for lag in range(model.order - 1):
        context_starts = concat_ranges(starts, np.maximum(token_counts - lag, 0))
        backoffs = codebook[codes[2 * lag + 1][context_starts]]
        discounted_probs = codebook[codes[2 * lag + 2][context_starts]]
        probs[context_starts + lag] = (
            discounted_probs + backoffs * probs[context_starts + lag]
        )
    return {
        "doc_id": block["doc_ids"][0].values,
        "n_tokens": token_counts,
        "n_known": block["n_known"][0].values,
        "base_score": block["base_scores"][0].values,
        "score": np.add.reduceat(np.log10(np.minimum(probs, 1)), starts),
    }
