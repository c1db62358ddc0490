"""Dictionary-encode and cache words so that expensive operations run once per distinct word."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, split on ASCII whitespace.

    Word ``i`` is ``vocabulary[entries[i]]`` and belongs to the text at index ``owners[i]``.
    """

    vocabulary: pa.Array
    entries: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        is_non_empty = pc.greater(pc.binary_length(words), 0)
        encoded = words.filter(is_non_empty).dictionary_encode()
        text_indices = (
            pc.list_parent_indices(word_lists).filter(is_non_empty).to_numpy()
        )
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            text_indices,
            np.bincount(text_indices, minlength=len(texts)),
        )

    def total(self, vocab_weights: np.ndarray) -> np.ndarray:
        """Sum the word weights of each text, given one weight per vocabulary entry."""
        return np.bincount(self.owners, vocab_weights[self.entries], len(self.counts))


class WordCache:
    """Memoizes a function from words to bytes within a fixed memory budget.

    When full, it evicts the newest half, since frequent words tend to appear early. Entries are stored in an Arrow
    table: Python objects would use several times the memory, and the process would release very little of it.
    """

    # A lookup scans all entries, so each one counts this much against the budget on top of its size.
    _BYTES_PER_ENTRY = 130
    _MAX_CHUNKS = 256
    _SCHEMA = pa.schema({"word": pa.large_string(), "value": pa.large_binary()})

    def __init__(
        self,
        compute_fn: Callable[[list[str]], Sequence[bytes]],
        budget: int = 96 << 20,
        batch: int = 8192,
    ):
        self._compute = compute_fn
        self._budget = budget
        self._batch = batch
        self._known = self._SCHEMA.empty_table()

    def look_up(self, vocabulary: pa.Array) -> list[bytes]:
        while (
            len(self._known)
            and self._known.nbytes + self._BYTES_PER_ENTRY * len(self._known)
            > self._budget
        ):
            self._known = self._known[: len(self._known) // 2]
        words = vocabulary.cast(pa.large_string())
        matches = pc.index_in(self._known["word"], words)
        hit_indices = matches.drop_null().to_numpy()
        values = np.empty(len(words), object)
        values[hit_indices] = self._known["value"].filter(matches.is_valid()).to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        for indices in (
            miss_indices[start : start + self._batch]
            for start in range(0, len(miss_indices), self._batch)
        ):
            values[indices] = np.array(self._learn(words.take(indices)), object)
        return values.tolist()

    def _learn(self, words: pa.Array) -> Sequence[bytes]:
        values = self._compute(words.to_numpy(zero_copy_only=False).tolist())
        self._known = pa.concat_tables(
            [self._known, pa.table([words, values], schema=self._SCHEMA)]
        )
        if self._known["word"].num_chunks > self._MAX_CHUNKS:
            self._known = self._known.combine_chunks()
        return values
