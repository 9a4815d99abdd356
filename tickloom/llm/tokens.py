"""Encode text as token ids using a `tokenizers` vocabulary file."""

import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tickloom.llm.arrays import lengths_to_bounds, release_memory

CHUNK_BYTES = 6 * 2**20
_KNOWN_WORDS = 1_500_000
_WORDS_PER_CALL = 5_000


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer definition, shipped to executors with each task, and the end-of-document token id."""

    definition: str
    end_id: int = 2

    @classmethod
    def load(
        cls, name: str = "word_bpe_49k.json", folder: str | None = None, end_id: int = 2
    ) -> "Vocabulary":
        """Load the tokenizer file `name` from `folder`, which defaults to the TOKENIZER_DIR environment variable."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            ),
            end_id,
        )

    @property
    def dtype(self) -> str:
        """The smallest little-endian dtype (uint16 or uint32) that fits every token id."""
        return (
            "<u2"
            if max(_get_encoder(self.definition).largest_id, self.end_id) < 2**16
            else "<u4"
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts`, with `end_id` after each text, and the per-text offsets."""
        ids, bounds = _get_encoder(self.definition).encode(texts)
        ids = np.insert(ids.astype(self.dtype), bounds[1:], self.end_id)
        release_memory()
        return ids, bounds + np.arange(len(bounds))


class _Encoder:
    """Tokenizer wrapper that caches token ids per word if the tokenizer treats whitespace only as a separator."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.largest_id = max(self.tokenizer.get_vocab().values())
        text_ids = self._encode_each([" a  b,\n\tc "])
        word_ids = self._encode_each(["a", "b,", "c"])
        has_whitespace_tokens = any(
            len(token.content.split()) != 1
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        self.by_word = (
            text_ids.values.equals(word_ids.values) and not has_whitespace_tokens
        )
        self.words, self.ids = pa.array([], pa.string()), self._encode_each([])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self.by_word:
            ids = self._encode_each(texts.to_pylist())
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[
                lengths_to_bounds(word_lists.value_lengths().to_numpy())
            ],
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of the distinct `words`, encoding and caching any cache misses."""
        if len(self.words) > _KNOWN_WORDS:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            self.words, self.ids = (
                cache[: _KNOWN_WORDS * 2 // 3] for cache in (self.words, self.ids)
            )
        word_indices = pc.index_in(self.words, value_set=words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self.words) + np.arange(len(misses))
        new_words = words.take(misses)
        batches = (
            new_words[start : start + _WORDS_PER_CALL].to_pylist()
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        self.words, self.ids = (
            pa.concat_arrays([self.words, new_words]),
            pa.concat_arrays([self.ids, *map(self._encode_each, batches)]),
        )
        return self.ids.take(cache_indices)

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        ids = [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return pa.array(ids, pa.list_(pa.uint32()))


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    return _Encoder(definition)
