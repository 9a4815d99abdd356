"""Sequence packing with a fixed source mixture per sequence, using deficit round-robin scheduling.

Each source is a queue of tokens. In every round, a queue is credited its quantum (its share of a sequence), emits
as many whole tokens as its credit covers, and carries the remainder into the next round. After `r` rounds it has
therefore emitted `floor(r * quantum)` tokens. This closed form lets each task compute the starting deficits for its
slice of a queue, so a single schedule applies across all partitions.

With many queues, round lengths would vary whenever several fractional credits reach a whole token at once. To avoid
this, a queue emits a token early if the fractional credits of the preceding queues cover the shortfall, so every
round fills exactly one sequence.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    greatest,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tickloom.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    bounds_to_parent_indices,
    concat_ranges,
    find_run_bounds,
    unpack_binary,
)
from tickloom.llm.tasks import (
    Batches,
    Columns,
    select_id_and_text,
    map_batches,
    materialize_stage,
)
from tickloom.llm.texts import iter_chunks
from tickloom.llm.tokens import CHUNK_BYTES, Vocabulary
from tickloom.operators.ordered import with_running_aggregates, row_count, total
from tickloom.workspace import broadcast_if_small

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, source string, ids binary"
# Up to this many queues, each task computes the full schedule. Above it, sorting the turns gives the same result.
SCHEDULED_QUEUES = 1_024

_ENCODED_SCHEMA = "doc_id long, source string, doc_tokens long, ids binary"
# Credit uses fixed-point arithmetic with this many units per token, so all tasks round identically.
_FIXED_POINT_SCALE = 2**20
_GOLDEN_SECTION = round(_FIXED_POINT_SCALE * (5**0.5 - 1) / 2)
_TURN_BATCH_SIZE = 2**20


@dataclass(frozen=True)
class Schedule:
    """Deficit round-robin schedule for queues of `totals` tokens, credited `quanta` fixed-point units per round.

    `leads` holds the fractional credit per round of the preceding queues. Queues with a quantum below one token are
    excluded from it and instead start with the credit in `phases`, which staggers them across rounds.
    """

    totals: np.ndarray
    quanta: np.ndarray
    leads: np.ndarray
    phases: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch) -> "Schedule":
        return cls(
            *(rows[name].to_numpy() for name in ("total", "quantum", "lead", "phase"))
        )

    def sent(self, rounds: np.ndarray, queues: np.ndarray) -> np.ndarray:
        """Return how many tokens each of `queues` has emitted after the given number of `rounds`."""
        quotient, remainder = np.divmod(rounds, _FIXED_POINT_SCALE)
        quanta = self.quanta[queues]
        extra_credit = (
            remainder * self.leads[queues] % _FIXED_POINT_SCALE + self.phases[queues]
        )
        return np.minimum(
            quotient * quanta
            + (remainder * quanta + extra_credit) // _FIXED_POINT_SCALE,
            self.totals[queues],
        )

    def round_of(self, token_indices: np.ndarray, queues: np.ndarray) -> np.ndarray:
        """Return the round in which each of `queues` emits the token at `token_indices`."""
        quotient, remainder = np.divmod(token_indices + 1, self.quanta[queues])
        base_round = (
            quotient * _FIXED_POINT_SCALE
            + (remainder * _FIXED_POINT_SCALE - self.phases[queues] - 1)
            // self.quanta[queues]
        )
        return base_round - (self.sent(base_round, queues) > token_indices)

    def turn_start(self, rounds: np.ndarray, queues: np.ndarray) -> np.ndarray:
        """Return the global token offset at which each of `queues` starts its turn in `rounds`."""
        (unique_rounds, inverse), starts = np.unique(
            rounds, return_inverse=True
        ), np.empty_like(rounds)
        all_queues = np.arange(len(self.totals))
        batch_size = _TURN_BATCH_SIZE // len(self.totals) + 1
        for batch_start in range(0, len(unique_rounds), batch_size):
            sent_before, sent_after = (
                self.sent(
                    unique_rounds[batch_start : batch_start + batch_size, None] + delta,
                    all_queues,
                )
                for delta in (0, 1)
            )
            ends = sent_before.sum(axis=1, keepdims=True) + np.cumsum(
                sent_after - sent_before, axis=1
            )
            batch_indices = np.flatnonzero(
                (inverse >= batch_start) & (inverse < batch_start + batch_size)
            )
            starts[batch_indices] = (ends - sent_after + sent_before)[
                inverse[batch_indices] - batch_start, queues[batch_indices]
            ]
        return starts


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    length: int = 4096,
    shares: Mapping[str, float] | None = None,
) -> DataFrame:
    """Tokenize documents and split them into pieces that fill sequences of `length`. Only the last may be partial.

    Each piece holds `length` 32-bit token `ids`, located at `start` in its document and at `offset` in its sequence.
    `shares` maps `source` values to their fraction of each sequence. Unlisted sources split the remainder in
    proportion to their size, so by default every sequence matches the corpus distribution. No tokens are dropped or
    duplicated: when a queue is exhausted, the others fill its share. Every source, including null, gets its own
    queue. With thousands of sources the pieces become very short, so consider grouping them first.

    Null or empty text yields only the end-of-document token, and long text spans multiple sequences. Every row is a
    separate document regardless of its id. Queues are ordered by `doc_id`, nulls first, with ties broken by a hash of
    the token ids, so the output does not depend on the order or partitioning of `docs`. Other columns are ignored.
    Empty input produces no pieces.
    """
    shares = dict(shares or {})
    if any(share <= 0 for share in shares.values()) or sum(shares.values()) > 1 + 1e-9:
        raise ValueError("Shares must be positive and add up to 1 at most.")
    docs = select_id_and_text(docs, col("source").cast("string"))
    encoded = map_batches(
        docs, partial(_tokenize_batches, vocabulary=vocabulary), _ENCODED_SCHEMA
    )
    encoded = materialize_stage(
        encoded.withColumns(
            {"content": xxhash64("ids"), "row_no": monotonically_increasing_id()}
        )
    )

    # Sort only the document metadata, so the token ids are shuffled once and never sorted.
    source_key = coalesce(concat(lit("="), "source"), lit(""))
    order_cols = ["doc_id", "content", "row_no"]
    doc_sizes = encoded.select(source_key.alias("name"), *order_cols, "doc_tokens")
    queues = _build_source_queues(
        doc_sizes.groupBy("name").agg(F.sum("doc_tokens").alias("total")),
        shares,
        length,
    )
    doc_offsets = with_running_aggregates(
        doc_sizes, ["name"], order_cols, before={"before": total(col("doc_tokens"))}
    )
    doc_offsets = materialize_stage(
        doc_offsets.select("name", "row_no", "before")
        .join(broadcast_if_small(queues), "name")
        .drop("name")
    )
    queued_docs = encoded.join(doc_offsets.hint("shuffle_hash"), "row_no").drop(
        "content", "row_no"
    )
    schedule = (
        Schedule.of(queues.toArrow().sort_by("queue"))
        if queues.count() <= SCHEDULED_QUEUES
        else None
    )
    split_fn = partial(_cut, schedule=schedule, length=length, dtype=vocabulary.dtype)
    return map_batches(
        queued_docs if schedule else _with_turn_offsets(queued_docs),
        split_fn,
        PIECE_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, length: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with `n_tokens`, `ids` padded to `length`, and the start `offsets` of its pieces."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    concatenated_ids = aggregate(
        "pieces", lit(b""), lambda acc, piece: concat(acc, piece.ids)
    )
    padded_ids = rpad(concatenated_ids, 4 * length, lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        padded_ids.alias("ids"),
        col("pieces.offset").alias("offsets"),
    )


def _build_source_queues(
    sources: DataFrame, shares: Mapping[str, float], length: int
) -> DataFrame:
    """Add the `queue` index and schedule parameters (`quantum`, `lead`, `phase`) to each source's token `total`."""
    map_entries = chain.from_iterable(
        (f"={source}", float(share)) for source, share in shares.items()
    )
    configured_share = try_element_at(
        create_map(*map(lit, map_entries)).cast("map<string, double>"), col("name")
    )
    configured_sum, unlisted_tokens = sources.select(
        F.sum(configured_share), F.sum(when(configured_share.isNull(), col("total")))
    ).first()
    remaining_share = 1 - sum(shares.values()) if unlisted_tokens else 0
    if unlisted_tokens and remaining_share < 1e-9:
        raise ValueError(
            "The shares leave no room for the sources that they do not name."
        )
    share = coalesce(
        configured_share, col("total") * (remaining_share / (unlisted_tokens or 1))
    ) / ((configured_sum or 0) + remaining_share or 1)
    quantum = greatest(
        F.round(share * length * _FIXED_POINT_SCALE).cast("long"), lit(1)
    )
    has_whole_token = col("quantum") >= _FIXED_POINT_SCALE
    running_aggs = {
        "queue": row_count(),
        "lead": total(when(has_whole_token, col("quantum"))),
    }
    queues = with_running_aggregates(
        sources.withColumn("quantum", quantum), [], ["name"], before=running_aggs
    )
    lead = when(has_whole_token, col("lead") % _FIXED_POINT_SCALE).otherwise(0)
    phase = when(has_whole_token, 0).otherwise(
        col("queue") * _GOLDEN_SECTION % _FIXED_POINT_SCALE
    )
    return materialize_stage(queues.withColumns({"lead": lead, "phase": phase}))


def _with_turn_offsets(queued_docs: DataFrame) -> DataFrame:
    """Add `places`, the global token offsets of each document's turns, using a running sum over all ordered turns."""

    def emit_turns(batches: Batches) -> Iterator[Columns]:
        for chunk in iter_chunks(batches, column="ids"):
            doc_indices, starts, rounds, _ = _compute_turns(chunk)
            bounds = lengths_to_bounds(chunk["doc_tokens"].to_numpy())
            doc_keys = {
                name: chunk[name].take(doc_indices) for name in ("queue", "before")
            }
            yield {
                "round": rounds,
                **doc_keys,
                "size": np.diff(starts + bounds[doc_indices], append=bounds[-1]),
            }

    turns = materialize_stage(
        map_batches(
            queued_docs, emit_turns, "round long, queue long, before long, size long"
        )
    )
    turn_offsets = with_running_aggregates(
        turns, [], ["round", "queue", "before"], before={"place": total(col("size"))}
    )
    offsets_by_doc = turn_offsets.groupBy("queue", "before").agg(
        sort_array(collect_list("place")).alias("places")
    )
    return queued_docs.join(offsets_by_doc, ["queue", "before"])


def _tokenize_batches(batches: Batches, vocabulary: Vocabulary) -> Iterator[Columns]:
    for chunk in iter_chunks(batches, CHUNK_BYTES):
        ids, bounds = vocabulary.encode(chunk["text"])
        yield {
            "doc_id": chunk["doc_id"],
            "source": chunk["source"],
            "doc_tokens": np.diff(bounds),
            "ids": to_binary_array(ids, bounds),
        }


def _cut(
    batches: Batches, schedule: Schedule | None, length: int, dtype: str
) -> Iterator[Columns]:
    for chunk in iter_chunks(batches, column="ids"):
        ids, bounds = unpack_binary(chunk["ids"], dtype)
        doc_indices, starts, rounds, offsets_in_turn = _compute_turns(chunk)
        if schedule:
            global_offsets = (
                schedule.turn_start(rounds, chunk["queue"].to_numpy()[doc_indices])
                + offsets_in_turn
            )
        else:
            global_offsets = chunk["places"].flatten().to_numpy()
        starts = starts + bounds[doc_indices]
        sizes = np.diff(starts, append=len(ids))

        # Split turns at sequence boundaries, and merge a document's turns where they are contiguous in a sequence.
        sequence_counts = (
            (global_offsets + sizes - 1) // length - global_offsets // length + 1
        )
        turn_indices = bounds_to_parent_indices(lengths_to_bounds(sequence_counts))
        sequence_ids = concat_ranges(global_offsets // length, sequence_counts)
        offsets = np.maximum(global_offsets[turn_indices] - sequence_ids * length, 0)
        shifts = (starts - global_offsets)[turn_indices]
        run_starts = find_run_bounds(doc_indices[turn_indices], sequence_ids, shifts)[
            :-1
        ]
        doc_indices = doc_indices[turn_indices][run_starts]
        sequence_ids = sequence_ids[run_starts]
        offsets = offsets[run_starts]
        piece_bounds = np.append(
            sequence_ids * length + offsets + shifts[run_starts], len(ids)
        )
        yield {
            "doc_id": chunk["doc_id"].take(doc_indices),
            "start": piece_bounds[:-1] - bounds[doc_indices],
            "length": np.diff(piece_bounds),
            "doc_tokens": np.diff(bounds)[doc_indices],
            "sequence_id": sequence_ids,
            "offset": offsets,
            "source": chunk["source"].take(doc_indices),
            "ids": to_binary_array(ids.astype("<u4"), piece_bounds),
        }


def _compute_turns(chunk: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Return (document index, offset in document, round, offset in turn) for each turn that reads from a document."""
    schedule = Schedule.of(chunk)
    doc_offsets = chunk["before"].to_numpy()
    sizes = chunk["doc_tokens"].to_numpy()
    first_round, last_round = (
        schedule.round_of(token_indices, np.arange(len(chunk)))
        for token_indices in (doc_offsets, doc_offsets + sizes - 1)
    )
    # A queue with a quantum below one token skips some rounds and emits a single token in each of the others.
    skips_rounds = schedule.quanta < _FIXED_POINT_SCALE
    turn_counts = np.where(skips_rounds, sizes, last_round - first_round + 1)
    doc_indices = bounds_to_parent_indices(lengths_to_bounds(turn_counts))
    turn_numbers = concat_ranges(np.zeros_like(turn_counts), turn_counts)
    rounds = np.where(
        skips_rounds[doc_indices],
        schedule.round_of(doc_offsets[doc_indices] + turn_numbers, doc_indices),
        first_round[doc_indices] + turn_numbers,
    )
    sent_before = schedule.sent(rounds, doc_indices)
    queue_offsets = np.maximum(sent_before, doc_offsets[doc_indices])
    has_tokens = schedule.sent(rounds + 1, doc_indices) > sent_before
    return (
        doc_indices[has_tokens],
        (queue_offsets - doc_offsets[doc_indices])[has_tokens],
        rounds[has_tokens],
        (queue_offsets - sent_before)[has_tokens],
    )
