"""Detect consecutively repeated word sequences (periodic runs) with a suffix automaton and a link-cut tree.

Each automaton state is coloured with the end position of its most recent occurrence. Appending a word recolours the
states of all suffixes, which form the suffix-link path from the new state to the root. A link-cut tree groups states
of the same colour, so that path splits into an amortised logarithmic number of segments. If the distance to a
segment's previous end position is at most the length of its longest string, the two occurrences are adjacent or
overlap. They form a square (tandem repeat) with that distance as its smallest period, and the squares ending at
subsequent words extend it to a run.
"""

from array import array
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickloom.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_bounds,
    hash_ngrams,
    to_list_array,
    mask_to_spans,
    assign_shards,
)
from tickloom.llm.tasks import Columns, select_id_and_text, map_rows
from tickloom.llm.texts import NON_SPACE, Texts, Words

RUNS_TYPE = "array<struct<start: long, length: long, period: long>>"

_NONE, _ROOT = 0, 1


def find_periodic_runs(
    docs: DataFrame, min_words: int = 6, min_repeats: int = 4, carry: Sequence[str] = ()
) -> DataFrame:
    """Return each row's `n_words`, its `runs` sorted by start and period, and its `text` with the runs collapsed.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal periodic span of `length` words that
    begins at word index `start` and has smallest period `period`. It is reported if it has at least `min_words` words
    and `min_repeats` periods (`min_repeats` must be at least 2). Collapsing removes every word that falls after the
    first period of any run and joins the remaining words with single spaces.

    Texts are never truncated. Memory use is about 100 bytes per word, plus another 400 in long spans with very few
    distinct words. A null or empty text has no runs and collapses to an empty string. Rows are processed independently
    without a shuffle, so duplicate rows and duplicate or null ids are preserved. Other columns are dropped unless
    listed in `carry`. Empty input produces empty output.
    """
    if min_repeats < 2:
        raise ValueError("A run repeats its period at least twice.")
    process_chunk = partial(
        _find_and_collapse_runs, min_words=min_words, min_repeats=min_repeats
    )
    return map_rows(
        select_id_and_text(docs, carry=carry),
        process_chunk,
        f"n_words long, runs {RUNS_TYPE}, text string",
    )


def compute_runs(
    words: Sequence[int], min_words: int = 2, min_repeats: int = 2
) -> list[tuple[int, int, int]]:
    """Return (start, length, smallest period) for each run in `words`, sorted by start and period."""
    automaton = SuffixAutomaton(words)
    run_lengths = {}
    for end in range(1, len(words) + 1):
        for previous_end, match_length in automaton.append():
            period = end - previous_end
            if match_length + period >= max(min_words, min_repeats * period):
                run_lengths[previous_end - match_length, period] = match_length + period
    return [
        (start, length, period)
        for (start, period), length in sorted(run_lengths.items())
    ]


class LinkCutTree:
    """A link-cut tree in which each preferred path has one colour, stored at the root of the path's splay tree.

    Node 0 is the null sentinel. `up` holds a node's parent in its splay tree or, for the root of a splay tree, the
    path-parent pointer.
    """

    def __init__(self, num_nodes: int):
        self.up, self.left, self.right, self.colours = (
            array("i", [_NONE]) * num_nodes for _ in range(4)
        )

    def insert_above(self, node: int) -> None:
        """Insert a new node of the same colour between `node` and its parent."""
        self._splay(node)
        new_node = len(self.up)
        left_child = self.left[node]
        for column, value in (
            (self.up, node),
            (self.left, left_child),
            (self.right, _NONE),
            (self.colours, _NONE),
        ):
            column.append(value)
        self.left[node] = self.up[left_child] = new_node

    def link_and_recolour(
        self, leaf: int, parent: int, colour: int
    ) -> list[tuple[int, int]]:
        """Link `leaf` to `parent` and recolour its path to the root. Return each old colour with its deepest node."""
        up = self.up
        right = self.right
        colours = self.colours
        up[leaf] = parent
        child, node, segments = leaf, parent, []
        while node:
            self._splay(node)
            segments.append((colours[node], node))
            colours[right[node]] = colours[node]
            right[node] = child
            child, node = node, up[node]
        colours[child] = colour
        self._splay(leaf)
        return segments

    def _splay(self, node: int) -> None:
        up, left, right = self.up, self.left, self.right
        root = node
        while left[parent := up[node]] == node or right[parent] == node:
            root = parent
            if (
                left[grandparent := up[parent]] == parent
                or right[grandparent] == parent
            ):
                root = grandparent
                self._rotate(
                    parent
                    if (left[grandparent] == parent) == (left[parent] == node)
                    else node
                )
            self._rotate(node)
        self.colours[node] = self.colours[root]

    def _rotate(self, node: int) -> None:
        up, left, right = self.up, self.left, self.right
        parent = up[node]
        grandparent = up[parent]
        if left[grandparent] == parent:
            left[grandparent] = node
        elif right[grandparent] == parent:
            right[grandparent] = node
        same_side, opposite_side = (
            (left, right) if left[parent] == node else (right, left)
        )
        inner_child = same_side[parent] = opposite_side[node]
        opposite_side[node] = up[inner_child] = parent
        up[parent], up[node] = node, grandparent


class SuffixAutomaton:
    """A suffix automaton built incrementally over `words`, a sequence of non-negative integers.

    The prefix of `n` words is state `n + 1`, so transitions along the text itself need no lookup table. Cloned states
    are numbered after the prefix states.
    """

    def __init__(self, words: Sequence[int]):
        self.onward = array("i", [-1, *words, -1])
        self.lengths = array("i", range(-1, len(words) + 1))
        self.links = array("i", [_NONE]) * len(self.lengths)
        self.moves: dict[int, dict[int, int]] = {}
        self.last_ends = LinkCutTree(len(self.lengths))
        self.last = _ROOT

    def append(self) -> list[tuple[int, int]]:
        """Append the next word. Return (previous end, longest length) for its suffixes, grouped by previous end."""
        next_words = self.onward
        lengths = self.lengths
        links = self.links
        word, state, new_state, parent = (
            next_words[self.last],
            links[self.last],
            self.last + 1,
            _ROOT,
        )
        while state:
            target = (
                state + 1
                if next_words[state] == word
                else self.moves.setdefault(state, {}).setdefault(word, new_state)
            )
            if target != new_state:
                parent = (
                    target
                    if lengths[target] == lengths[state] + 1
                    else self._clone(state, word, target)
                )
                break
            state = links[state]
        self.last, links[new_state] = new_state, parent
        return [
            (end, lengths[node])
            for end, node in self.last_ends.link_and_recolour(
                new_state, parent, lengths[new_state]
            )
        ]

    def _clone(self, state: int, word: int, target: int) -> int:
        """Clone `target` and redirect the `word` transitions into it from `state` and its suffixes to the clone."""
        clone = len(self.lengths)
        self.moves[clone] = {
            **self.moves.get(target, {}),
            self.onward[target]: target + 1,
        }
        self.onward.append(-1)
        self.lengths.append(self.lengths[state] + 1)
        self.links.append(self.links[target])
        self.links[target] = clone
        self.last_ends.insert_above(target)
        while self.moves.get(state, {}).get(word) == target:
            self.moves[state][word] = clone
            state = self.links[state]
        return clone


def _find_candidate_spans(
    words: Words, word_ids: np.ndarray, min_words: int, min_repeats: int
) -> Iterator[tuple[int, int]]:
    """Return the word spans that may contain a run, by splitting the texts at infrequent bigrams.

    Every bigram in a run occurs at least `min_repeats - 1` times. Bigrams are counted by hash bucket, so a collision
    can skip a split but never lose a run.
    """
    buckets = assign_shards(
        hash_ngrams(
            word_ids.astype(np.uint64) + words.owners.view(np.uint64) * GOLDEN_RATIO_64,
            2,
        ),
        2 * len(word_ids),
    )
    is_candidate = np.zeros(len(word_ids), bool)
    is_candidate[:-1] = (np.bincount(buckets)[buckets] >= min_repeats - 1) & (
        words.owners[:-1] == words.owners[1:]
    )
    starts, last_indices, _ = mask_to_spans(is_candidate, words.bounds)
    long_enough = last_indices + 1 - starts >= min_words
    return zip(starts[long_enough].tolist(), (last_indices[long_enough] + 1).tolist())


def _find_and_collapse_runs(
    chunk: pa.RecordBatch, min_words: int, min_repeats: int
) -> Columns:
    words = Texts.of(chunk["text"]).words(NON_SPACE)
    word_strings = words.spelled()
    word_ids = word_strings.dictionary_encode().indices.to_numpy()
    runs = [[] for _ in range(len(chunk))]
    keep_mask = np.ones(len(word_ids), bool)
    for span_start, span_end in _find_candidate_spans(
        words, word_ids, min_words, min_repeats
    ):
        text_idx = words.owners[span_start]
        for start, length, period in compute_runs(
            word_ids[span_start:span_end].tolist(), min_words, min_repeats
        ):
            runs[text_idx].append(
                (span_start + start - words.bounds[text_idx], length, period)
            )
            keep_mask[span_start + start + period : span_start + start + length] = False
    remaining_words = to_list_array(
        word_strings.filter(keep_mask).cast(pa.binary()),
        lengths_to_bounds(keep_mask)[words.bounds],
    )
    return {
        "n_words": np.diff(words.bounds),
        "runs": runs,
        "text": pc.binary_join(remaining_words, b" ").view(pa.string()),
    }
