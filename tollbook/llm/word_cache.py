"""Tokenize each distinct word once per task."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tollbook.llm.arrays import from_list_array
from tollbook.llm.texts import Texts

# Larger batches contain more repeated words and need fewer cache lookups.
TOKENIZER_BATCH_BYTES = 1 << 21
_MAX_CACHE_BYTES = 1 << 25


class WordCache:
    """Cache of the token ids that `encode` returns per word. Evicts the newer half when full.

    Frequent words tend to be seen first, so they stay cached.
    """

    def __init__(self, encode: Callable[[pa.Array], pa.ListArray]):
        self._encode = encode
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def ids(
        self, words: Texts, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-text offsets for texts already split into `words`."""
        while self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        num_cached = len(self._words)
        dict_encoded = pc.dictionary_encode(
            pa.concat_arrays([self._words, words.to_arrow()])
        )
        self._words = dict_encoded.dictionary
        if len(self._words) > num_cached:
            new_ids = self._encode(self._words[num_cached:].cast(pa.large_string()))
            self._ids = pa.concat_arrays([self._ids, new_ids])
        ids, offsets = from_list_array(
            self._ids.take(dict_encoded.indices[num_cached:])
        )
        return ids, offsets[word_offsets]
