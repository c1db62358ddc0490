"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from runlens.llm.support.arrays import offsets, concat_ranges
from runlens.llm.support.columns import pick, text_or_empty
from runlens.llm.support.words import WordCache, Words
from runlens.llm.support.workers import iter_chunk_slices, configure_text_workers

_BYTES_PER_ID = 4
_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_WHITESPACE_TEST_TEXT = " It's  12 o'clock,\tsaid\r\nÉmile . -\x0b-\x0c'll "
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
_TRAILING_PUNCTUATION = ".,;:!?"
_PLAIN_WORD_PATTERN = re.compile(f"([{_LETTERS}]+)([{_TRAILING_PUNCTUATION}]?)")


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: Path | str,
    max_length: int,
    eos_id: int,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split only the sequences longer than ``max_length``.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length`` and ``ids`` (packed little-endian uint32). The tokenizer file, in the ``tokenizers`` library's
    format, is read on the driver and broadcast to the executors.

    A null or empty text yields one piece containing only ``eos_id``. Every row is treated as a document, even if
    its id is null or duplicated. Empty input gives empty output, and other columns are ignored.
    """
    if max_length < 1:
        raise ValueError("max_length must be positive.")
    configure_text_workers(docs.sparkSession)
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(
        _Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = broadcast_encoder.value
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                yield _pieces(
                    batch["doc_id"][chunk],
                    encoder.encode(batch["text"][chunk]),
                    max_length,
                    eos_id,
                )

    texts_df = pick(docs, doc_id=id, text=text).select(
        F.col("doc_id").cast("bigint"), text_or_empty("text").alias("text")
    )
    return texts_df.mapInArrow(tokenize_batches, _PIECE_SCHEMA)


@dataclass(frozen=True)
class _Encoder:
    """A serialized tokenizer, from which each worker lazily builds the tokenizer and a word cache.

    As part of a broadcast value, both are reused across tasks and freed when the worker moves on to other work.
    Neither may reference the encoder, or the cycle would keep them alive until the next garbage collection.
    """

    definition: str

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text as packed bytes."""
        if not self._tokenizer.goes_by_words:
            return pa.array(map(self._tokenizer.ids, texts.to_pylist()), pa.binary())
        words = Words.of(texts)
        ids_per_word = pa.array(self._memo.look_up(words.vocabulary), pa.binary()).take(
            words.entries
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets(words.counts), ids_per_word), b""
        )

    @cached_property
    def _tokenizer(self) -> "_QuickTokenizer":
        return _QuickTokenizer(self.definition)

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._tokenizer.ids_of_words)


class _QuickTokenizer:
    """A tokenizer wrapper with two fast paths, each enabled only if it reproduces the tokenizer's ids on test input.

    If whitespace only delimits words, each distinct word is tokenized once. Words of Latin letters are also passed
    directly to the tokenizer's model, since normalization and pre-tokenization would cost twice as much.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.goes_by_words = self.ids(_WHITESPACE_TEST_TEXT) == b"".join(
            map(self.ids, _WHITESPACE_TEST_TEXT.split())
        )
        self._goes_straight = False
        if self.goes_by_words:
            self._model = self._tokenizer.model
            self._spelling = {
                ord(letter): self._as_the_model_sees(letter) for letter in _LETTERS
            }
            self._endings = {
                suffix: self.ids(suffix) for suffix in ("", *_TRAILING_PUNCTUATION)
            }
            test_words = [_LETTERS + suffix for suffix in self._endings]
            self._goes_straight = all(
                self._word_ids(word) == self.ids(word) for word in test_words
            )

    def ids(self, text: str) -> bytes:
        return _pack_token_ids(
            self._tokenizer.encode(text, add_special_tokens=False).ids
        )

    def ids_of_words(self, words: list[str]) -> list[bytes]:
        return list(map(self._word_ids if self._goes_straight else self.ids, words))

    def _word_ids(self, word: str) -> bytes:
        match = _PLAIN_WORD_PATTERN.fullmatch(word)
        if match is None:
            return self.ids(word)
        tokens = self._model.tokenize(match[1].translate(self._spelling))
        return _pack_token_ids([token.id for token in tokens]) + self._endings[match[2]]

    def _as_the_model_sees(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = letter if normalizer is None else normalizer.normalize_str(letter)
        return (
            normalized
            if pre_tokenizer is None
            else "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(normalized))
        )


def _pack_token_ids(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def _pieces(
    doc_ids: pa.Array, packed_ids: pa.Array, max_length: int, eos_id: int
) -> pa.RecordBatch:
    eos_bytes = _pack_token_ids([eos_id])
    sequences = [seq + eos_bytes for seq in packed_ids.to_pylist()]
    token_counts = np.fromiter(map(len, sequences), np.int64) // _BYTES_PER_ID
    piece_counts = -(-token_counts // max_length)
    doc_indices = np.repeat(np.arange(len(sequences)), piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    stride = max_length * _BYTES_PER_ID
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_length,
            "length": np.minimum(
                token_counts[doc_indices] - piece_indices * max_length, max_length
            ),
            "ids": pa.array(
                [
                    seq[i : i + stride]
                    for seq in sequences
                    for i in range(0, len(seq), stride)
                ],
                pa.binary(),
            ),
        }
    )
