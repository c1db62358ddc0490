"""Language identification using unigram models over a fixed public vocabulary of byte-level subword pieces.

Each language assigns a probability to every piece. A word's probability is the product of its piece
probabilities, summed over all segmentations, which the forward algorithm computes in one pass. The probabilities
are learned by expectation maximisation (EM); the vocabulary itself is never trained.
"""

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.llm.support.arrays import offsets, concat_ranges
from runlens.llm.support.columns import ColumnAliaser, pick
from runlens.llm.support.words import WordCache, Words
from runlens.llm.support.workers import apply_text_udf
from runlens.session import pin

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 500
"""Limits the size of the broadcast model, which holds one value per language and piece."""

_MAX_WORD_LENGTH = 64
_WORDS_PER_LATTICE = 8192
_SMOOTHING = 0.01
_FOREIGN_WORD_RATE = 0.02


@dataclass(frozen=True)
class Vocabulary:
    """A trie of byte pieces. ``branches[n]`` is the edge into node ``n + 1``, encoded as ``256 * parent + byte``."""

    branches: pd.Index
    piece_of_node: np.ndarray
    size: int

    @classmethod
    def of(cls, pieces: Sequence[bytes]) -> "Vocabulary":
        """Build a vocabulary from the pieces in order, appending any missing single bytes."""
        pieces = list(
            dict.fromkeys(
                [*filter(None, pieces), *(bytes([byte]) for byte in range(256))]
            )
        )
        branches: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = branches.setdefault(256 * node + byte, len(branches) + 1)
            terminal_nodes.append(node)
        piece_of_node = np.full(len(branches) + 1, -1)
        piece_of_node[terminal_nodes] = np.arange(len(pieces))
        return cls(pd.Index(list(branches)), piece_of_node, len(pieces))

    @classmethod
    def from_rank_file(cls, path: Path | str) -> "Vocabulary":
        """Load a ``tiktoken`` rank file, in which each line holds a base64-encoded piece and its rank."""
        return cls.of(
            [
                base64.b64decode(line.split()[0])
                for line in Path(path).read_bytes().splitlines()
                if line
            ]
        )


class Lattice:
    """The segmentation lattice for a batch of words, each prefixed with a space.

    Nodes are byte boundaries within a word, and each edge is a vocabulary piece that spans two boundaries.
    """

    def __init__(self, words: Sequence[str], vocabulary: Vocabulary):
        encoded_words = [f" {word}".encode() for word in words]
        lengths = np.fromiter(map(len, encoded_words), np.int64)
        data = np.frombuffer(b"\0".join([*encoded_words, b""]), np.uint8)
        self._firsts = offsets(lengths + 1)[:-1]
        self._lasts = self._firsts + lengths
        self._word_of = np.repeat(np.arange(len(words)), lengths + 1)
        self._depth = concat_ranges(0, lengths + 1).astype(np.int16)

        edges = []
        has_next_byte = self._depth < lengths[self._word_of]
        tails = heads = np.flatnonzero(has_next_byte)
        trie_nodes = np.zeros(len(tails), np.int64)
        while len(tails):
            trie_nodes = (
                vocabulary.branches.get_indexer(256 * trie_nodes + data[heads]) + 1
            )
            heads = heads + 1
            pieces = vocabulary.piece_of_node[trie_nodes]
            is_piece = pieces >= 0
            can_extend = (trie_nodes > 0) & has_next_byte[heads]
            edges.append((tails[is_piece], heads[is_piece], pieces[is_piece]))
            tails = tails[can_extend]
            heads = heads[can_extend]
            trie_nodes = trie_nodes[can_extend]
        self._tails, self._heads, self._pieces = map(np.concatenate, zip(*edges))

    def log_probabilities(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the log probability of each word (rows) under each model (columns), over all segmentations."""
        return self._sweep(log_probs, self._tails, self._heads, self._depth)[
            self._lasts
        ]

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece under one model, using the forward-backward algorithm."""
        forward = self._sweep(log_probs, self._tails, self._heads, self._depth)
        backward = self._sweep(log_probs, self._heads, self._tails, -self._depth)
        word_idx = self._word_of[self._tails]
        edge_log_probs = (
            forward[self._tails] + log_probs[self._pieces] + backward[self._heads]
        )
        posteriors = np.exp(edge_log_probs - backward[self._firsts][word_idx])
        return np.bincount(
            self._pieces, posteriors * word_counts[word_idx], len(log_probs)
        )

    def _sweep(
        self,
        log_probs: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        rank: np.ndarray,
    ) -> np.ndarray:
        """Compute the log-sum-exp over all paths to each node, in ``rank`` order and vectorized across words."""
        order = np.argsort(targets, kind="stable")
        order = order[np.argsort(rank[targets[order]], kind="stable")]
        sources = sources[order]
        targets = targets[order]
        pieces = self._pieces[order]
        node_scores = np.zeros((len(rank), *log_probs.shape[1:]), log_probs.dtype)
        for start, end in pairwise([*_find_run_starts(rank[targets]), len(targets)]):
            run_starts = _find_run_starts(targets[start:end])
            path_scores = node_scores.take(sources[start:end], axis=0) + log_probs.take(
                pieces[start:end], axis=0
            )
            node_scores[targets[start:end][run_starts]] = np.logaddexp.reduceat(
                path_scores, run_starts
            )
        return node_scores


@dataclass(frozen=True)
class LanguageModel:
    """Unigram models. ``log_pieces`` holds log probabilities, with a row per piece and a column per language."""

    vocabulary: Vocabulary
    languages: list[str]
    log_pieces: np.ndarray

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text and its posterior probability under a uniform prior."""
        labels = np.full(len(texts), UNDETERMINED_LANGUAGE, object)
        scores = np.zeros(len(texts))
        if self.languages:
            words = Words.of(_normalize_to_letters(texts))
            word_scores = np.frombuffer(
                b"".join(self._memo.look_up(words.vocabulary)), np.float32
            )
            logits = np.column_stack(
                [
                    words.total(column)
                    for column in word_scores.reshape(-1, len(self.languages)).T
                ]
            )
            has_letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
                zero_copy_only=False
            )
            logits = logits[has_letters]
            labels[has_letters] = np.array(self.languages, object)[
                logits.argmax(axis=1)
            ]
            scores[has_letters] = 1 / np.exp(
                logits - logits.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang_pred", "score"]
        )

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._score_words, batch=_WORDS_PER_LATTICE)

    def _score_words(self, words: list[str]) -> list[bytes]:
        """Score words per language, smoothing for foreign words so that no name or quotation dominates a text."""
        log_probs = Lattice(words, self.vocabulary).log_probabilities(self.log_pieces)
        ratios = np.exp(log_probs - log_probs.max(axis=1, keepdims=True))
        smoothed = (1 - _FOREIGN_WORD_RATE) * ratios + _FOREIGN_WORD_RATE * ratios.mean(
            axis=1, keepdims=True
        )
        return [row.tobytes() for row in np.log(smoothed).astype(np.float32)]


def train_language_model(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_examples_per_language: int = 2000,
    iterations: int = 3,
    lang: str = "lang",
    text: str = "text",
) -> LanguageModel:
    """Train on a hash-based sample of at most ``max_examples_per_language`` full, distinct texts per language.

    Rows with a null language or text are skipped, duplicates count once, and other columns are ignored. If there
    are no training examples, the model has no languages.
    """
    labelled_df = (
        pick(docs, lang=lang, text=text)
        .withColumn("lang", F.col("lang").cast("string"))
        .dropna()
    )
    text_counts_df = labelled_df.groupBy("lang").agg(
        F.count_distinct(F.xxhash64("text"))
    )
    text_counts = sorted(text_counts_df.limit(MAX_LANGUAGES + 1).collect())
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"{lang!r} holds more than {MAX_LANGUAGES} languages.")
    piece_counts = np.zeros((vocabulary.size, len(text_counts)))
    if text_counts:
        examples = _sample_per_language(
            labelled_df, text_counts, max_examples_per_language
        )
        letters = apply_text_udf(
            docs.sparkSession, _normalize_to_letters, "string", "text"
        ).alias("letters")
        words = examples.select("language", letters).withColumn(
            "word", F.explode(F.split("letters", " "))
        )
        word_counts = pin(
            words.where(F.col("word") != "").groupBy("language", "word").count()
        )
        for _ in range(iterations):
            piece_counts = _compute_expected_counts(
                word_counts, vocabulary, _smoothed_log_probs(piece_counts)
            )
    return LanguageModel(
        vocabulary,
        [language for language, _ in text_counts],
        _smoothed_log_probs(piece_counts),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1) to each document, based only on its full text.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model has no
    languages. Ties go to the first language in code point order. Runs of more than 64 letters are split into
    several words. Rows are scored independently. Existing ``lang_pred`` and ``score`` columns are overwritten,
    and all other columns are preserved.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    aliaser = ColumnAliaser(docs, text=text)
    prediction = apply_text_udf(
        docs.sparkSession,
        lambda texts: model_bc.value.identify(texts),
        "lang_pred string, score double",
        "text",
    )
    return aliaser.restore(
        aliaser.rows.withColumn("verdict", prediction).select("*", "verdict.*"),
        "lang_pred",
        "score",
    )


def _normalize_to_letters(texts: pa.Array) -> pa.Array:
    cleaned = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\p{L}\p{M} ]+", " ")
    return pc.replace_substring_regex(cleaned, f"[^ ]{{{_MAX_WORD_LENGTH}}}", r"\0 ")


def _sample_per_language(
    labelled_df: DataFrame, text_counts: Sequence[tuple[str, int]], limit: int
) -> DataFrame:
    """Sample up to ``limit`` texts per language, with their ``language`` index, downsampling before the shuffle.

    Duplicate texts hash to the same value, so ``text_counts`` must count distinct texts.
    """
    rates = [
        (name, index, 1.25 * limit / count)
        for index, (name, count) in enumerate(text_counts)
    ]
    rates_df = labelled_df.sparkSession.createDataFrame(
        pd.DataFrame(rates, columns=["lang", "language", "rate"])
    )
    uniform_hash = F.shiftrightunsigned(F.xxhash64("text"), 11) / 2.0**53
    sampled_df = labelled_df.join(F.broadcast(rates_df), "lang").where(
        uniform_hash < F.col("rate")
    )
    rank = F.row_number().over(Window.partitionBy("language").orderBy(uniform_hash))
    return (
        sampled_df.select("language", "text")
        .distinct()
        .withColumn("rank", rank)
        .where(F.col("rank") <= limit)
    )


def _compute_expected_counts(
    word_counts: DataFrame, vocabulary: Vocabulary, log_probs: np.ndarray
) -> np.ndarray:
    model_bc = word_counts.sparkSession.sparkContext.broadcast((vocabulary, log_probs))

    def run_e_step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie, current_log_probs = model_bc.value
        totals = np.zeros(current_log_probs.shape)
        for language, words in (
            group for batch in batches for group in batch.groupby("language")
        ):
            lattice = Lattice(words["word"].tolist(), trie)
            totals[:, language] += lattice.expected_counts(
                current_log_probs[:, language].copy(), words["count"].to_numpy()
            )
        pieces, languages = np.nonzero(totals)
        yield pd.DataFrame(
            {"piece": pieces, "language": languages, "uses": totals[pieces, languages]}
        )

    partial_counts = word_counts.mapInPandas(
        run_e_step, "piece bigint, language bigint, uses double"
    )
    total_counts = (
        partial_counts.groupBy("piece", "language")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    counts = np.zeros(log_probs.shape)
    counts[total_counts["piece"].to_numpy(), total_counts["language"].to_numpy()] = (
        total_counts["uses"].to_numpy()
    )
    return counts


def _smoothed_log_probs(counts: np.ndarray) -> np.ndarray:
    """Convert piece counts to log probabilities per language, with a floor independent of training set size."""
    probs = counts / np.maximum(counts.sum(axis=0), 1)
    return np.log((1 - _SMOOTHING) * probs + _SMOOTHING / len(counts)).astype(
        np.float32
    )


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))
