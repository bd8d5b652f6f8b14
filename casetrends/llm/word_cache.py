"""Cache token ids to avoid tokenizing the same word repeatedly."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from casetrends.llm.texts import TokenizedTexts

CACHE_BYTES = 32 * 2**20
# Each call scans the whole cache, so pass about this much text per call to amortize the cost.
CALL_BYTES = 4 * 2**20


class WordCache:
    """A cache of token ids by word, limited to ``max_bytes``."""

    def __init__(self, max_bytes: int = CACHE_BYTES) -> None:
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self, words: TokenizedTexts, tokenize: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return each text's token ids in word order, calling ``tokenize`` on cache misses."""
        vocab_indices = pc.index_in(self._words, value_set=words.vocabulary)
        slots = np.full(len(words.vocabulary), -1, np.int32)
        slots[vocab_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            vocab_indices.is_valid()
        ).to_numpy()

        misses = np.flatnonzero(slots < 0)
        if len(misses):
            slots[misses] = len(self._words) + np.arange(len(misses))
            new_words = words.vocabulary.take(misses)
            self._ids = pa.concat_arrays([self._ids, tokenize(new_words)])
            self._words = pa.concat_arrays([self._words, new_words])

        token_ids = self._ids.take(slots[words.codes])
        # Evict the newer half, since frequent words tend to be cached early.
        while (
            len(self._words) and self._words.nbytes + self._ids.nbytes > self._max_bytes
        ):
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(words.bounds), token_ids.values
        )
