"""Near-duplicate detection using SuperMinHash (Ertl, 2017), LSH banding, exact Jaccard verification and union-find.

Candidate pairs are never materialized. The lowest node in each LSH bucket is its *pivot*, and documents that share a
bucket with it are its neighbours. Neighbours are verified in bounded-size tiles, each of which emits only a spanning
forest of its edges. After this pass, a large cluster of duplicates is connected through its pivot. When neighbours
span several tiles, most of the remaining ones only share boilerplate; they are pruned by counting the shingles
exclusive to their component, which proves they have no further edges. Any that remain outside the largest component
are compared with all the others, so no edge within a bucket is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tickloom.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    lengths_to_bounds,
    hash_ngrams,
    to_list_array,
    mix64,
    bounds_to_parent_indices,
    concat_ranges,
    find_run_bounds,
    assign_shards,
    unpack_binary,
)
from tickloom.llm.tasks import (
    Batches,
    Columns,
    select_id_and_text,
    map_batches,
    map_groups,
    map_rows,
    materialize_stage,
)
from tickloom.llm.texts import NON_SPACE, Texts, iter_chunks
from tickloom.operators.components import connected_components
from tickloom.workspace import broadcast_if_small

SIGNATURE_SIZE = 256

_EMPTY_SLOT = np.uint64(2**64 - 1)
_SLOT_PERMUTATION = np.argsort(mix64(np.arange(1, SIGNATURE_SIZE + 1, dtype=np.uint64)))
_SHINGLES_PER_DOCUMENT = 1_000
_MATRIX_COLUMNS = 4_096
_SHINGLES_PER_SHARD = 250_000
_MAX_DOCS_PER_RARE_SHINGLE = 8
_SHINGLE_ENTRY_DTYPE = np.dtype(
    [("shingle", "<u8"), ("component", "<i8"), ("holder", "<i8")]
)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    max_miss_rate: float = 1e-5,
    tile_documents: int = 512,
) -> DataFrame:
    """Cluster near-duplicate documents, returning `doc_id`, `n_shingles`, `component_id` and `kept` for every row.

    `component_id` is the smallest id in the row's connected component, and `kept` is true for rows with that id.

    Text is split on ASCII whitespace, with A-Z lowercased. A shingle is `shingle_words` consecutive words; a shorter
    text forms a single shingle. Two texts are linked if the Jaccard similarity of their shingle sets is at least
    `percent` percent. LSH banding misses a pair exactly at that threshold with probability `max_miss_rate`.

    Text is never truncated. Rows with no words or a null id are never linked and always kept. Duplicate rows get the
    same result, and rows that share an id are each evaluated on their own text. Other columns are ignored. Empty
    input produces empty output.
    """
    docs = select_id_and_text(docs).withColumn("key", xxhash64("text"))
    signature_fn = partial(
        _compute_signatures,
        shingle_words=shingle_words,
        band_size=choose_band_size(percent / 100, max_miss_rate),
    )
    signatures = materialize_stage(
        map_rows(
            docs,
            signature_fn,
            "key long, n_shingles long, digest binary, buckets array<long>",
        )
    )
    is_linkable = (col("n_shingles") > 0) & col("doc_id").isNotNull()
    # Each distinct shingle set is one graph node, represented by the text of the row with the smallest id.
    first_value_aggs = [first(name).alias(name) for name in ("n_shingles", "buckets")]
    nodes = (
        signatures.where(is_linkable)
        .groupBy("digest")
        .agg(F.min(struct("doc_id", "key")).alias("row"), *first_value_aggs)
    )
    nodes = materialize_stage(
        nodes.select("*", "row.*", monotonically_increasing_id().alias("node")).drop(
            "row"
        )
    )

    node_buckets = nodes.select(
        "node", "n_shingles", explode("buckets").alias("bucket")
    )
    pivots = (
        node_buckets.groupBy("bucket")
        .agg(F.min("node").alias("pivot"), count("*").alias("size"))
        .where("size > 1")
    )
    # Materialize the pivots first: Spark only splits a skewed join key if neither side is aggregated in the same stage.
    neighbours = materialize_stage(
        node_buckets.join(materialize_stage(pivots), "bucket")
        .select("pivot", "node", "n_shingles")
        .distinct()
    )
    candidates = materialize_stage(
        nodes.select("node", "doc_id", "key").join(neighbours, "node", "semi")
    )
    texts = docs.join(
        broadcast_if_small(candidates.select("doc_id").distinct()), "doc_id", "semi"
    )
    texts = (
        texts.dropDuplicates(["doc_id", "key"])
        .join(candidates, ["doc_id", "key"])
        .select("node", "text")
    )
    labels = _TiledVerifier(
        materialize_stage(texts), shingle_words, percent, tile_documents
    ).components(neighbours)

    min_doc_ids = materialize_stage(
        candidates.join(labels, "node")
        .groupBy("component")
        .agg(F.min("doc_id").alias("least"))
    )
    digest_components = nodes.join(
        labels.join(min_doc_ids, "component"), "node", "left"
    )
    digest_components = digest_components.select(
        "digest", coalesce("least", "doc_id").alias("component")
    )
    component = when(is_linkable, col("component")).otherwise(col("doc_id"))
    labelled_docs = signatures.join(digest_components, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id")
    )
    return labelled_docs.withColumn(
        "kept", col("doc_id").eqNullSafe(col("component_id"))
    )


def choose_band_size(similarity: float, max_miss_rate: float) -> int:
    """Return the largest LSH band size whose false negative rate at `similarity` is at most `max_miss_rate`."""
    sizes = range(1, 17)
    return max(
        (
            size
            for size in sizes
            if (1 - similarity**size) ** (SIGNATURE_SIZE // size) <= max_miss_rate
        ),
        default=1,
    )


def build_shingle_sets(
    texts: Texts, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes in one flat array, along with the per-text bounds."""
    words = texts.lower().words(NON_SPACE)
    ngram_hashes = hash_ngrams(words.hashes, shingle_words)
    shingles_per_text = []
    for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if end - start >= shingle_words:
            shingles_per_text.append(
                np.sort(ngram_hashes[start : end - shingle_words + 1])
            )
        else:
            shingles_per_text.append(
                hash_ngrams(words.hashes[start:end], max(end - start, 1))
            )
    shingles = np.concatenate(shingles_per_text)
    bounds = lengths_to_bounds(np.fromiter(map(len, shingles_per_text), np.int64))
    unique_indices = find_run_bounds(shingles, bounds_to_parent_indices(bounds))[:-1]
    return shingles[unique_indices], np.searchsorted(unique_indices, bounds)


def super_minhash(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute one SuperMinHash signature per shingle set.

    Each element ranks the slots using its own permutation and gives each slot a candidate value: its rank plus a
    random fraction. A slot keeps the minimum. Candidates are generated in rank order, so a set is finished as soon as
    all its slots are filled. The permutation is an affine map, since a random shuffle would need a table per element.
    """
    signatures = np.full((len(bounds) - 1, SIGNATURE_SIZE), _EMPTY_SLOT)
    flat_signatures = signatures.reshape(-1)
    sizes = np.diff(bounds)
    seeds = mix64(shingles + GOLDEN_RATIO_64)
    starts = seeds.astype(np.uint8)
    strides = (seeds >> np.uint64(8)).astype(np.uint8) | 1
    active_sets = np.flatnonzero(sizes)
    elements = np.arange(len(seeds))
    row_offsets = bounds_to_parent_indices(bounds) * SIGNATURE_SIZE
    for rank in range(SIGNATURE_SIZE):
        slots = (
            row_offsets[elements]
            + _SLOT_PERMUTATION[starts[elements] + strides[elements] * np.uint8(rank)]
        )
        empty_indices = np.flatnonzero(flat_signatures[slots] == _EMPTY_SLOT)
        fractions = mix64(
            seeds[elements[empty_indices]] + np.uint64(rank)
        ) >> np.uint64(9)
        np.minimum.at(
            flat_signatures, slots[empty_indices], fractions | np.uint64(rank << 55)
        )
        has_empty_slots = (signatures[active_sets] == _EMPTY_SLOT).any(axis=1)
        if not has_empty_slots.any():
            break
        if not has_empty_slots.all():
            active_sets = active_sets[has_empty_slots]
            elements = concat_ranges(bounds[active_sets], sizes[active_sets])
    return signatures


def union_find(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each of `size` elements with the smallest element in its component. Each step's unions are vectorized."""
    parents = np.arange(size)
    while (is_unmerged := parents[left] != parents[right]).any():
        left = parents[left[is_unmerged]]
        right = parents[right[is_unmerged]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while (parents != (compressed := parents[parents])).any():
            parents = compressed
    return parents


def _compute_signatures(
    chunk: pa.RecordBatch, shingle_words: int, band_size: int
) -> Columns:
    shingles, bounds = build_shingle_sets(Texts.of(chunk["text"]), shingle_words)
    num_bands = SIGNATURE_SIZE // band_size
    band_values = super_minhash(shingles, bounds)[:, : num_bands * band_size].reshape(
        len(chunk), band_size, num_bands
    )
    buckets = np.arange(num_bands, dtype=np.uint64)
    for row in range(band_size):
        buckets = mix64(buckets + band_values[:, row])
    return {
        "key": chunk["key"],
        "n_shingles": np.diff(bounds),
        "digest": [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in zip(bounds[:-1], bounds[1:])
        ],
        "buckets": to_list_array(
            buckets.view(np.int64).ravel(), np.arange(len(chunk) + 1) * num_bands
        ),
    }


@dataclass(frozen=True)
class _TiledVerifier:
    """Verifies candidate edges between `texts`. A tile holds one or two partitions of about `documents` texts each."""

    texts: DataFrame
    shingle_words: int
    percent: int
    documents: int

    def components(self, neighbours: DataFrame) -> DataFrame:
        """Return the `component` of every `node` that has at least one edge."""
        large_pivots = (
            neighbours.groupBy("pivot")
            .agg(self._parts(lit(True)).alias("parts"))
            .where("parts > 1")
        )
        large_pivots = broadcast_if_small(large_pivots)
        with_part_counts = neighbours.join(large_pivots, "pivot", "left").fillna(
            1, ["parts"]
        )
        hashed_part = array(pmod(xxhash64("node"), "parts"))
        part_ids = when(
            col("node") == col("pivot"), expr("sequence(0L, parts - 1)")
        ).otherwise(hashed_part)
        tiles = with_part_counts.withColumn("part", explode(part_ids)).select(
            "node", xxhash64("pivot", "part").alias("tile")
        )
        edges = self._links(tiles)
        labels = _find_components(edges)
        if large_pivots.isEmpty():
            return labels
        split_neighbours = with_part_counts.where("parts > 1").join(
            labels, "node", "left"
        )
        tiles = self._remaining(
            self._unsettled(
                split_neighbours.withColumn("component", coalesce("component", "node"))
            )
        )
        if tiles.isEmpty():
            return labels
        known_edges = labels.where("component < node").select(
            col("component").alias("low"), col("node").alias("high")
        )
        return _find_components(known_edges.union(self._links(tiles)))

    def _parts(self, condition: Column) -> Column:
        """Return the number of partitions needed for rows matching `condition`. Long documents count as several."""
        weight = greatest(col("n_shingles") / _SHINGLES_PER_DOCUMENT, lit(1.0))
        return ceil(F.sum(when(condition, weight).otherwise(0.0)) / self.documents)

    def _unsettled(self, neighbours: DataFrame) -> DataFrame:
        """Filter to neighbours that share enough shingles with other components to possibly have an edge to one."""
        nodes = materialize_stage(
            neighbours.groupBy("node", "component").agg(
                F.max("n_shingles").alias("size")
            )
        )
        num_shards = nodes.agg(F.sum("size")).first()[0] // _SHINGLES_PER_SHARD + 1
        node_texts = nodes.join(self.texts, "node").withColumnRenamed("node", "holder")
        emit_fn = partial(
            _emit_shingles, shingle_words=self.shingle_words, shards=num_shards
        )
        entries = map_batches(node_texts, emit_fn, "shard long, entries binary")
        exclusive_counts = map_groups(
            entries, "shard", _count_exclusive_shingles, "holder long, private long"
        )
        exclusive_counts = exclusive_counts.groupBy(col("holder").alias("node")).agg(
            F.sum("private").alias("private")
        )
        node_counts = nodes.join(exclusive_counts, "node", "left")
        shared_count = col("size") - coalesce("private", lit(0))
        return materialize_stage(
            neighbours.join(
                node_counts.where(100 * shared_count >= self.percent * col("size")),
                "node",
                "semi",
            )
        )

    def _remaining(self, neighbours: DataFrame) -> DataFrame:
        """Build tiles that compare neighbours outside the `main` component with each other and with its members."""
        component_sizes = neighbours.groupBy("pivot", "component").count()
        main_components = component_sizes.groupBy("pivot").agg(
            max_by("component", struct("count", "component")).alias("main")
        )
        is_outside = (col("component") != col("main")).alias("outside")
        members = neighbours.join(broadcast_if_small(main_components), "pivot").select(
            "main", "node", "n_shingles", is_outside
        )
        members = materialize_stage(members.distinct())
        part_counts = [
            self._parts(col("outside")).alias("outer"),
            self._parts(~col("outside")).alias("inner"),
        ]
        members = members.join(
            broadcast_if_small(
                members.groupBy("main").agg(*part_counts).where(col("outer") > 0)
            ),
            "main",
        )
        node_hash = xxhash64("node")
        outer_parts = col("outer")
        inner_parts = col("inner")
        part_id = when(col("outside"), pmod(node_hash, outer_parts)).otherwise(
            outer_parts + pmod(node_hash, inner_parts)
        )
        paired_part_ids = sequence(
            lit(0),
            when(col("outside"), outer_parts + inner_parts).otherwise(outer_parts) - 1,
        )
        tile_id = xxhash64(
            "main", least(part_id, "partner"), greatest(part_id, "partner")
        )
        return members.withColumn("partner", explode(paired_part_ids)).select(
            "node", tile_id.alias("tile")
        )

    def _links(self, tiles: DataFrame) -> DataFrame:
        verify_fn = partial(
            _verify_tile, shingle_words=self.shingle_words, percent=self.percent
        )
        return materialize_stage(
            map_groups(
                tiles.join(self.texts, "node"), "tile", verify_fn, "low long, high long"
            )
        )


def _find_components(edges: DataFrame) -> DataFrame:
    return connected_components(
        edges.select(explode(array("low", "high")).alias("node")).distinct(), edges
    )


def _emit_shingles(
    batches: Batches, shingle_words: int, shards: int
) -> Iterator[Columns]:
    """Emit shingles by shard. A shingle that is frequent in a chunk is emitted only for its min and max component."""
    for chunk in iter_chunks(batches):
        shingles, bounds = build_shingle_sets(Texts.of(chunk["text"]), shingle_words)
        components, nodes = (
            np.repeat(chunk[name].to_numpy(), np.diff(bounds))
            for name in ("component", "holder")
        )
        entries = np.rec.fromarrays(
            [shingles, components, nodes], dtype=_SHINGLE_ENTRY_DTYPE
        )[np.lexsort((components, shingles))]
        run_bounds = find_run_bounds(entries.shingle)
        emit_mask = np.repeat(
            np.diff(run_bounds) <= _MAX_DOCS_PER_RARE_SHINGLE, np.diff(run_bounds)
        )
        emit_mask[run_bounds[:-1]] = emit_mask[run_bounds[1:] - 1] = True
        shard_ids = assign_shards(entries.shingle[emit_mask], shards)
        shard_bounds = find_run_bounds(shard_ids)
        yield {
            "shard": shard_ids[shard_bounds[:-1]],
            "entries": to_binary_array(entries[emit_mask], shard_bounds),
        }


def _count_exclusive_shingles(rows: pa.Table) -> Columns:
    """Return a lower bound on how many of each text's shingles in this shard occur only in its own component."""
    entries = unpack_binary(rows["entries"], _SHINGLE_ENTRY_DTYPE)[0]
    entries = entries[np.lexsort((entries["component"], entries["shingle"]))]
    run_bounds = find_run_bounds(entries["shingle"])
    is_exclusive = (
        entries["component"][run_bounds[:-1]]
        == entries["component"][run_bounds[1:] - 1]
    )
    nodes, counts = np.unique(
        entries["holder"][np.repeat(is_exclusive, np.diff(run_bounds))],
        return_counts=True,
    )
    return {"holder": nodes, "private": counts}


def _verify_tile(tile: pa.Table, shingle_words: int, percent: int) -> Columns:
    """Check exact Jaccard similarity within a tile, and link each node to the smallest node in its local component."""
    tile = tile.sort_by("node")
    nodes, (shingles, bounds) = tile["node"].to_numpy(), build_shingle_sets(
        Texts.of(tile["text"]), shingle_words
    )
    sizes = np.diff(bounds)
    intersections = _compute_intersection_sizes(shingles, bounds)
    adjacency = (
        100 * intersections >= percent * (sizes[:, None] + sizes - intersections)
    ) & (intersections > 0)
    roots = nodes[union_find(len(nodes), *np.nonzero(np.triu(adjacency, 1)))]
    return {"low": roots[roots < nodes], "high": nodes[roots < nodes]}


def _compute_intersection_sizes(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute intersection sizes between different sets by multiplying their incidence matrix by its transpose."""
    sort_order = np.argsort(shingles)
    run_bounds = find_run_bounds(shingles[sort_order])
    counts = np.diff(run_bounds)
    row_indices = bounds_to_parent_indices(bounds)[
        sort_order[concat_ranges(run_bounds[:-1][counts > 1], counts[counts > 1])]
    ]
    column_bounds = lengths_to_bounds(counts[counts > 1])
    intersections = np.zeros((len(bounds) - 1, len(bounds) - 1), np.int64)
    for block_start in range(0, len(column_bounds) - 1, _MATRIX_COLUMNS):
        block_bounds = column_bounds[block_start : block_start + _MATRIX_COLUMNS + 1]
        incidence = np.zeros((len(intersections), len(block_bounds) - 1), np.float32)
        incidence[
            row_indices[block_bounds[0] : block_bounds[-1]],
            bounds_to_parent_indices(block_bounds),
        ] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
