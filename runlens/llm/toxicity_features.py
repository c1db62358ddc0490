"""Dense feature extraction for toxicity scoring."""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from runlens.llm.support.words import Words

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_WORDS = (
    "you your yours yourself you're you'll you've u ur "
    "du dich dir dein deine euch euer "
    "tu toi te ton ta tes vous votre vos "
    "tú ti tus usted ustedes vosotros"
).split()

# Maps leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
_EDGE_PUNCTUATION = string.punctuation + "«»“”‘’¡¿…"
_OBFUSCATION_PATTERN = r"\p{L}[0-9@$!*#._-]+\p{L}|^[0-9]\p{L}{3}|" + "|".join(
    3 * letter for letter in string.ascii_lowercase
)

_STEM_LENGTHS = range(4, 9)
_WORD_END_MARKER = " "
_PROXIMITY_WINDOW_WORDS = 4
_PASSAGE_WORDS = 100
_BINS_PER_DOUBLING = 4


@dataclass(frozen=True)
class Lexicon:
    """Terms that indicate toxicity, in a high-confidence (``certain``) and a lower-confidence (``likely``) tier."""

    certain: Sequence[str]
    likely: Sequence[str]


@dataclass(frozen=True)
class Spellings:
    """Normalized words: lowercased, trimmed of punctuation and deobfuscated (e.g. "1d10t" or "i.d.i.o.t")."""

    plain: pa.Array
    disguised: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> "Spellings":
        trimmed = pc.utf8_trim(pc.utf8_lower(words), _EDGE_PUNCTUATION)
        is_obfuscated = pc.match_substring_regex(trimmed, _OBFUSCATION_PATTERN)
        deobfuscated = pa.array(
            map(_deobfuscate, trimmed.filter(is_obfuscated).to_pylist()), trimmed.type
        )
        return cls(
            pc.replace_with_mask(trimmed, is_obfuscated, deobfuscated),
            _to_numpy_mask(is_obfuscated),
        )

    def terms(self) -> list[pa.Array]:
        """Return each word's candidate lexicon terms: the full word, and prefix stems that also match inflections."""
        terminated = pc.binary_join_element_wise(
            self.plain, *pa.array([_WORD_END_MARKER, ""], self.plain.type)
        )
        return [
            terminated,
            *(
                pc.utf8_slice_codeunits(terminated, 0, length)
                for length in _STEM_LENGTHS
            ),
        ]


def extract_dense_features(texts: pa.Array, lexicon: Lexicon) -> dict[str, np.ndarray]:
    """Return the features of each full text, keyed by name: counts, and rates per thousand words or characters."""
    words = Words.of(texts)
    spellings = Spellings.of(words.vocabulary)
    terms = spellings.terms()
    is_certain = _matches_any_entry(terms, lexicon.certain)
    in_lexicon = is_certain | _matches_any_entry(terms, lexicon.likely)
    is_second_person = _matches_any_entry([spellings.plain], SECOND_PERSON_WORDS)
    is_all_caps = _to_numpy_mask(
        pc.and_(
            pc.utf8_is_upper(words.vocabulary),
            pc.greater(pc.utf8_length(spellings.plain), 2),
        )
    )
    hits = words.total(in_lexicon)
    certain_hits = words.total(is_certain)
    per_1k_words = 1000 / np.maximum(words.counts, 1)
    per_1k_chars = 1000 / np.maximum(pc.utf8_length(texts).to_numpy(), 1)

    # Leave a gap in word positions between texts so that no window crosses a text boundary.
    positions = np.arange(len(words.entries)) + words.owners * _PASSAGE_WORDS
    hit_positions = positions[in_lexicon[words.entries]]
    hit_text_indices = words.owners[in_lexicon[words.entries]]
    is_near_second_person = (
        _within(
            positions[is_second_person[words.entries]],
            hit_positions - _PROXIMITY_WINDOW_WORDS,
            hit_positions + _PROXIMITY_WINDOW_WORDS + 1,
        )
        > 0
    )
    max_passage_hits = np.zeros(len(texts))
    np.maximum.at(
        max_passage_hits,
        hit_text_indices,
        _within(hit_positions, hit_positions, hit_positions + _PASSAGE_WORDS),
    )

    return {
        "certain_density": certain_hits * per_1k_words,
        "lexicon_density": hits * per_1k_words,
        "certain_hits": certain_hits,
        "lexicon_hits": hits,
        "hits_in_densest_passage": max_passage_hits,
        "second_person_density": words.total(is_second_person) * per_1k_words,
        "hits_near_second_person": np.bincount(
            hit_text_indices, is_near_second_person, len(texts)
        ),
        "capital_rate": pc.count_substring_regex(texts, r"\p{Lu}").to_numpy()
        * per_1k_chars,
        "shouted_word_rate": words.total(is_all_caps) * per_1k_words,
        "exclamation_rate": pc.count_substring_regex(texts, "[!?]").to_numpy()
        * per_1k_chars,
        "punctuation_rate": pc.count_substring_regex(texts, r"[\p{P}\p{S}]").to_numpy()
        * per_1k_chars,
        "obfuscation_rate": words.total(spellings.disguised) * per_1k_words,
        "obfuscated_hits": words.total(spellings.disguised & in_lexicon),
        "words": words.counts,
    }


def build_feature_matrix(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return the features in log-scale bins, coarse enough for the trees to try a split at every bin boundary."""
    features = np.column_stack(list(extract_dense_features(texts, lexicon).values()))
    return np.ceil(np.log2(1 + features) * _BINS_PER_DOUBLING)


def _deobfuscate(word: str) -> str:
    return re.sub(
        r"(.)\1{2,}", r"\1", re.sub(r"[*#._-]", "", word.translate(_LEETSPEAK_TABLE))
    )


def _to_numpy_mask(mask: pa.Array) -> np.ndarray:
    return mask.to_numpy(zero_copy_only=False)


def _matches_any_entry(
    term_arrays: Sequence[pa.Array], entries: Sequence[str]
) -> np.ndarray:
    is_match = pc.is_in(
        pa.concat_arrays(term_arrays), pa.array(entries, term_arrays[0].type)
    )
    return _to_numpy_mask(is_match).reshape(len(term_arrays), -1).any(axis=0)


def _within(positions: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.searchsorted(positions, ends) - np.searchsorted(positions, starts)
