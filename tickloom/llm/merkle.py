"""Merkle manifest for a dataset: a root hash that commits to every row, plus a short inclusion proof per row.

Each group of rows forms a Merkle tree, and the roots of those trees (subroots) form the top-level tree. Each level
is built with a self-join that shifts nodes to their first sibling's position; the node in slot zero of each sibling
group then emits the parent. Only ordering the leaves requires a sort, and no step collects more than one sibling
group at a time.

A digest is the SHA-256 of its concatenated inputs, with nested digests encoded as lowercase hex strings.
Digests are stored and shuffled as 32-byte binary values.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    expr,
    least,
    lit,
    lower,
    octet_length,
    sha2,
    substr,
    transform,
    unhex,
)

from tickloom.functions.structs import make_struct
from tickloom.llm.tasks import materialize_stage
from tickloom.operators.ordered import with_running_aggregates, row_count
from tickloom.sources.files import Location, ManagedFolder, read_parquet
from tickloom.workspace import broadcast_if_small, get_shared_folder, temporary_steps

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Levels with at most this many nodes are joined in a single task to avoid a shuffle.
ONE_TASK_NODES = 20_000

_DIGEST_BYTES = 32
# Spark re-plans a query after every shuffle, so long join chains are materialized at this interval of levels.
_LEVELS_PER_PLAN = 5
_LEAF_SCHEMA = "doc_id long, tree string, digest binary, position long"
_SUBROOT_SCHEMA = "subtree string, tree string, digest binary, position long"
_SIBLING_GROUP_SCHEMA = "tree string, position long, children binary"
_PROOF_TYPE = "array<struct<before: binary, after: binary>>"


@dataclass(frozen=True)
class Manifest:
    """The Merkle trees stored under `path`. `root` is None for an empty dataset."""

    spark: SparkSession
    path: str
    root: str | None
    fields: list[str]
    arity: int
    row_levels: int
    group_levels: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Manifest":
        return cls(spark, path, **Location(spark, f"{path}/manifest.json").read_json())

    def proofs(self) -> DataFrame:
        """Return `doc_id`, `leaf`, `subroot`, `root` and `proof` for every row in the dataset.

        For each level up to the root, a proof holds the sibling digests `before` and `after` the row's node.
        """
        return self._prove(self._read("leaves", _LEAF_SCHEMA))

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify each row of `docs` against the manifest.

        Returns the columns of `proofs`, plus `folded_root` (the root recomputed from the row's content) and `verified`.

        Rows are matched to entries by content digest, falling back to the first entry with the same id. Duplicate
        rows are matched to duplicate entries in order, and any extras reuse the last entry. Rows with an unknown id
        get nulls and fail verification.
        """
        doc_digests = materialize_stage(
            docs.select(
                col("doc_id").cast("long"),
                unhex(row_digest(self.fields)).alias("found"),
            )
        )
        doc_digests = with_running_aggregates(
            doc_digests, ["found"], ["doc_id"], before={"copy": row_count()}
        )
        grouped_leaves = self._read("leaves", _LEAF_SCHEMA).groupBy(
            "doc_id", "tree", "digest"
        )
        entry = make_struct(
            tree=col("tree"),
            first=F.min("position"),
            last=F.max("position"),
            digest=col("digest"),
        )
        entries = materialize_stage(
            grouped_leaves.agg(entry.alias("entry")).drop("tree")
        )
        first_entry_by_id = materialize_stage(
            entries.groupBy(col("doc_id").alias("id")).agg(
                F.min("entry").alias("of_id")
            )
        )
        matched = (
            doc_digests.join(
                entries.drop("doc_id"), col("found") == col("digest"), "left"
            )
            .join(first_entry_by_id, col("doc_id").eqNullSafe(col("id")), "left")
            .withColumn("entry", coalesce("entry", "of_id"))
            .withColumn(
                "position", least(col("entry.first") + col("copy"), "entry.last")
            )
        )
        with_proofs = self._prove(
            matched.select("doc_id", "entry.tree", "entry.digest", "position", "found"),
            "found",
        )
        recomputed = with_proofs.withColumn(
            "folded_root", compute_root_from_proof(_to_hex("found"), col("proof"))
        ).drop("found")
        return recomputed.withColumn(
            "verified", coalesce(col("folded_root") == col("root"), lit(False))
        )

    def missing(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and `leaf` for manifest entries whose content matches no row in `docs`."""
        doc_digests = docs.select(
            unhex(row_digest(self.fields)).alias("digest")
        ).distinct()
        missing_leaves = self._read("leaves", _LEAF_SCHEMA).join(
            doc_digests, "digest", "anti"
        )
        return missing_leaves.select("doc_id", _to_hex("digest").alias("leaf"))

    def is_intact(self) -> bool:
        """Return whether the stored leaves and subroots still reproduce `root`.

        A proof only shows that a row belongs to the dataset. Detecting an entry that was deleted along with its row
        requires this check.
        """
        temp_folder = ManagedFolder(
            Location(self.spark, get_shared_folder(self.spark)), "manifest-"
        )
        try:
            with temporary_steps(self.spark):
                leaves = self._read("leaves", _LEAF_SCHEMA).drop("position")
                rebuilt = _write_trees(
                    leaves, temp_folder.path, self.fields, self.arity
                )
                return (
                    rebuilt.root == self.root and self._changed_trees(rebuilt).isEmpty()
                )
        finally:
            temp_folder.discard()

    def changes_since(self, baseline: "Manifest") -> DataFrame:
        """Diff against `baseline`, returning `doc_id`, `leaf` and the net change in `copies` for each changed leaf.

        An updated row appears twice: with -1 for its old leaf and 1 for its new one. Neither source dataset is read,
        and leaves in groups with unchanged subroots are not shuffled.
        """
        if self.fields != baseline.fields:
            raise ValueError(
                "Manifests can be compared only if their leaves are made of the same fields."
            )
        leaves = self._signed(baseline, "leaves", _LEAF_SCHEMA).join(
            broadcast_if_small(self._changed_trees(baseline)), "tree", "semi"
        )
        net_counts = (
            leaves.groupBy("doc_id", "digest")
            .agg(F.sum("sign").alias("copies"))
            .where("copies != 0")
        )
        return net_counts.select("doc_id", _to_hex("digest").alias("leaf"), "copies")

    def _changed_trees(self, baseline: "Manifest") -> DataFrame:
        net_counts = (
            self._signed(baseline, "subroots", _SUBROOT_SCHEMA)
            .groupBy("subtree", "digest")
            .agg(F.sum("sign").alias("n"))
        )
        return (
            net_counts.where("n != 0").select(col("subtree").alias("tree")).distinct()
        )

    def _signed(self, baseline: "Manifest", name: str, schema: str) -> DataFrame:
        """Union table `name` from both manifests, with `sign` set to 1 for this manifest and -1 for `baseline`."""
        current_df = self._read(name, schema)
        baseline_df = baseline._read(name, schema)
        return current_df.withColumn("sign", lit(1)).union(
            baseline_df.withColumn("sign", lit(-1))
        )

    def _prove(self, leaves: DataFrame, *kept: str) -> DataFrame:
        group_proofs = _with_proofs(
            self._read("subroots", _SUBROOT_SCHEMA),
            self._levels("groups", self.group_levels),
            self.arity,
        )
        group_proofs = group_proofs.selectExpr(
            "subtree AS tree", "digest AS subroot", "proof AS upper_proof"
        )
        leaves = leaves.join(broadcast_if_small(group_proofs), "tree", "left")
        full_proof = concat("proof", "upper_proof")
        return _with_proofs(
            leaves, self._levels("rows", self.row_levels), self.arity
        ).select(
            "doc_id",
            _to_hex("digest").alias("leaf"),
            _to_hex("subroot").alias("subroot"),
            lit(self.root).cast("string").alias("root"),
            transform(
                full_proof,
                lambda step: make_struct(
                    before=_to_hex(step.before), after=_to_hex(step.after)
                ),
            ).alias("proof"),
            *kept,
        )

    def _levels(self, name: str, count: int) -> list[DataFrame]:
        return [
            self._read(f"{name}/level-{level}", _SIBLING_GROUP_SCHEMA).where(
                ~_is_root_group()
            )
            for level in range(count)
        ]

    def _read(self, name: str, schema: str) -> DataFrame:
        return read_parquet(self.spark, f"{self.path}/{name}", schema)


def build_manifest(
    docs: DataFrame,
    path: str,
    group_col: str = "lang",
    fields: Sequence[str] = FIELDS,
    arity: int = 2,
) -> Manifest:
    """Write a manifest of `docs` to the new folder `path`. Each row becomes a leaf: the digest of its `fields`.

    Rows are grouped by `group_col`, and each group's leaves are sorted by `doc_id`. Every `arity` consecutive nodes
    (possibly fewer at the end of a level) are hashed into a parent until one node remains; a single leaf is its own
    subroot. Subroots are sorted bytewise by group value, nulls first, and combined into the root in the same way.

    Null and the empty string hash differently in every field, and text is never truncated. Null ids sort first, ties
    on id are broken by leaf digest, and duplicate rows each get their own leaf. Other columns are ignored. Empty
    input produces a manifest with no root.
    """
    if arity < 2 or not {"doc_id", group_col} <= set(fields):
        raise ValueError(
            "A manifest needs an arity of 2 or more, and the id and the group among its fields."
        )
    tree_key = coalesce(concat(lit("="), col(group_col).cast("string")), lit("")).alias(
        "tree"
    )
    hashed_rows = materialize_stage(
        docs.select(
            col("doc_id").cast("long"),
            tree_key,
            unhex(row_digest(fields)).alias("digest"),
        )
    )
    return _write_trees(hashed_rows, path, fields, arity)


def _write_trees(
    hashed_rows: DataFrame, path: str, fields: Sequence[str], arity: int
) -> Manifest:
    leaves = materialize_stage(
        _assign_positions(hashed_rows, "doc_id", "digest"), f"{path}/leaves"
    )
    subroots, row_levels = _build_levels(leaves, arity, f"{path}/rows")
    subroots = materialize_stage(
        subroots.selectExpr("tree AS subtree", "'' AS tree", "digest").hint("rebalance")
    )
    roots, group_levels = _build_levels(
        materialize_stage(_assign_positions(subroots, "subtree"), f"{path}/subroots"),
        arity,
        f"{path}/groups",
    )
    root = roots.select(F.max(_to_hex("digest"))).first()[0]
    metadata = {
        "fields": list(fields),
        "arity": arity,
        "row_levels": row_levels,
        "group_levels": group_levels,
    }
    Location(hashed_rows.sparkSession, f"{path}/manifest.json").create_json(
        {"root": root, **metadata}
    )
    return Manifest.load(hashed_rows.sparkSession, path)


def row_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return the SHA-256 of a row's `fields`, each encoded as `<byte length>:<text>`, or `-` if null."""
    values = (col(name).cast("string") for name in fields)
    length_prefixed = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return sha2(
        concat(*(coalesce(encoded, lit("-")) for encoded in length_prefixed)), 256
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a `leaf` and the sibling digests in its `proof`."""
    return aggregate(
        proof, leaf, lambda node, step: sha2(concat(step.before, node, step.after), 256)
    )


def _to_hex(digests: Column | str) -> Column:
    return lower(F.hex(digests))


def _is_root_group() -> Column:
    """Match sibling groups that hold a root. Positions are contiguous, so a first node with no siblings is the root."""
    return (col("position") == 0) & (octet_length("children") == _DIGEST_BYTES)


def _assign_positions(nodes: DataFrame, *order: str) -> DataFrame:
    return with_running_aggregates(
        nodes, ["tree"], order, before={"position": row_count()}
    )


def _build_levels(nodes: DataFrame, arity: int, path: str) -> tuple[DataFrame, int]:
    """Write the tree levels above `nodes`, and return each tree's root and the number of levels."""
    node_count, max_position = nodes.agg(F.count("*"), F.max("position")).first()
    roots = []
    while max_position:
        sibling_groups = _group_siblings(
            nodes.coalesce(1) if node_count <= ONE_TASK_NODES else nodes, arity
        )
        sibling_groups = materialize_stage(sibling_groups, f"{path}/level-{len(roots)}")
        roots.append(
            sibling_groups.where(_is_root_group()).select(
                "tree", col("children").alias("digest")
            )
        )
        nodes = sibling_groups.where(~_is_root_group()).withColumn(
            "digest", unhex(sha2(_to_hex("children"), 256))
        )
        node_count = (
            node_count if node_count <= ONE_TASK_NODES else sibling_groups.count()
        )
        max_position = max_position // arity
    return reduce(DataFrame.union, roots, nodes.select("tree", "digest")), len(roots)


def _group_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Return one row per sibling group, with the parent's `position` and the concatenated `children` digests."""
    position = col("position")
    sibling_groups = nodes.where(position % arity == 0).select(
        "tree", "position", col("digest").alias("children")
    )
    for slot in range(1, arity):
        group_start = (position.bitwiseXOR(1) if arity == 2 else position - slot).alias(
            "position"
        )
        siblings = nodes.where(position % arity == slot).select(
            "tree", group_start, "digest"
        )
        children = coalesce(concat("children", "digest"), "children").alias("children")
        sibling_groups = sibling_groups.join(
            siblings.hint("merge"), ["tree", "position"], "left"
        ).select("tree", "position", children)
    return sibling_groups.withColumn("position", expr(f"position div {arity}"))


def _with_proofs(
    nodes: DataFrame, levels: list[DataFrame], arity: int, level: int = 0
) -> DataFrame:
    """Add each node's `proof` up to its tree's root. Built top-down, since siblings share all but one step."""
    empty_proof = array().cast(_PROOF_TYPE)
    if level == len(levels):
        return nodes.withColumn("proof", empty_proof)
    parent_proofs = _with_proofs(levels[level], levels, arity, level + 1).toDF(
        "tree", "run", "peers", "proof"
    )
    if (level + 1) % _LEVELS_PER_PLAN == 0:
        parent_proofs = materialize_stage(parent_proofs)
    byte_offset = (col("position") % arity * _DIGEST_BYTES).cast("int")
    step = make_struct(
        before=substr("peers", lit(1), byte_offset),
        after=substr("peers", byte_offset + _DIGEST_BYTES + 1),
    )
    joined = nodes.withColumn("run", expr(f"position div {arity}")).join(
        parent_proofs, ["tree", "run"], "left"
    )
    return joined.select(
        *nodes.columns,
        coalesce(concat(array(step), "proof"), empty_proof).alias("proof"),
    )
