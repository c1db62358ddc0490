"""Quality rules that compare a document's make-up with that of its language, with built-in functions only.

A document has two histograms: its characters by class, and its words by which of a language's common words
they are, if any. Menus, shouting, symbol soup and keyword lists lie far from every language in one of them.
"""

import json
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.evaluation import with_pushdown_barrier
from runlens.llm.support.columns import WORD_PATTERN, ColumnAliaser, pick, text_or_empty

MAX_LANGUAGES = 1000
"""Bounds the references, which become part of the plan."""

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
VERDICT_COLUMNS = ("base_failed", "kept", "character_distance", "word_distance")

_SYMBOLS = "#*$%&|<>"
# The classes of characters, beside white space and a last class for all others: ordinary letters; capitals;
# digits and the punctuation of prose; marks of questions and exclamations.
_NON_UPPERCASE_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
_RARE_CHAR_CLASSES = (r"\p{Lu}\p{Lt}", "\\p{N}.,;:'\"()\\-–—‘’“”«»、。，", "!?¡¿！？")
_NUM_CHAR_CLASSES = len(_RARE_CHAR_CLASSES) + 3

_REFERENCE_SCHEMA = "lang: string, class_shares: array<double>, common_words: array<string>, word_shares: array<double>"
_OTHER_WHITESPACE = "\t\n\x0b\x0c\r"
_MAX_COMMON_WORD_LENGTH = 5
_NGRAM_SIZE = 3
_POSITION_BITS = 31
_SIGNIFICANCE_LEVEL = 1e-3


@dataclass(frozen=True)
class LanguageReference:
    """What is usual in a language. ``word_shares`` ends with the share of all words that aren't common."""

    lang: str | None
    class_shares: list[float]
    common_words: list[str]
    word_shares: list[float]


@dataclass(frozen=True)
class QualityRules:
    """The limits. A histogram of fewer than ``min_characters`` or ``min_words`` isn't compared.

    ``min_common_ratio`` is the least share of common words in a text, relative to their share in the language.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.17
    max_word_distance: float = 0.32
    min_characters: int = 200
    min_common_ratio: float = 0.25


def fit_language_references(
    docs: DataFrame,
    common_words: int = 24,
    min_documents: int = 10,
    lang: str = "lang",
    text: str = "text",
) -> list[LanguageReference]:
    """A reference for each language with at least ``min_documents`` texts, from all of them.

    A class's share is the median over the documents, to three decimals, so a minority of junk doesn't move it.
    The common words are the most frequent of up to five characters, as written; ties go by spelling.

    Null is a language like any other. Null and empty texts don't count, repeated rows count each time, no rows
    give no references, and other columns are ignored.
    """
    texts = pick(docs, lang=lang, text=text).select(
        F.col("lang").cast("string"), text_or_empty("text").alias("text")
    )
    worded = _with_words(
        with_pushdown_barrier(texts, ["text"]).where(F.col("text") != "")
    )
    shares = _with_char_class_shares(worded).select("lang", "n_words", "class_shares")
    medians = (
        F.median(F.round(F.col("class_shares")[index], 3))
        for index in range(_NUM_CHAR_CLASSES)
    )
    usual = shares.groupBy("lang").agg(
        F.array(*medians), F.count("*"), F.sum("n_words")
    )
    usual = usual.toDF("lang", "medians", "documents", "words").where(
        F.col("documents") >= min_documents
    )
    languages = usual.limit(MAX_LANGUAGES + 1).collect()
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{lang!r} holds more than {MAX_LANGUAGES} languages.")

    words = _compute_common_word_shares(
        worded, {language.lang: language.words for language in languages}, common_words
    )
    return [
        LanguageReference(
            language.lang,
            [median / sum(language.medians) for median in language.medians],
            list(words[language.lang]),
            [
                *words[language.lang].values(),
                max(1 - sum(words[language.lang].values()), 0.0),
            ],
        )
        for language in sorted(languages, key=lambda language: language.lang or "")
        if any(language.medians)
    ]


def evaluate_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
    lang: str = "lang",
    text: str = "text",
) -> DataFrame:
    """Add to every document its ``COUNTS`` and its ``VERDICT``, without a shuffle.

    Words are separated by ASCII white space. ``word_chars`` counts their code points, ``n_symbols`` those of
    ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that equal an earlier line, and ``n_repeat_words`` the
    words in windows of three that occur twice or more. ``base_failed`` marks too few words or too many repeats.

    The two Jensen-Shannon distances, from 0 to 1, are to the document's own language if that is within the limit,
    and otherwise to the nearest, so a wrong or null language does no harm. A document is ``kept`` unless it failed
    the base or a distance exceeds its limit by more than chance explains at that length. A distance is null, and
    rejects nothing, if the text is too short for it or its stated language has no reference.

    A lack of common words alone makes for only a small distance. So a text with a word distance also goes if,
    for every language, it has less than ``min_common_ratio`` of them and fewer than chance explains at its length.

    A null text is empty: its counts are 0 and it fails. Long texts are read whole, in n log n time. Every row
    is judged on its own. Other columns are kept, but for those named like the new ones.
    """
    carrier = ColumnAliaser(docs, lang=lang, text=text)
    rows = _with_char_class_shares(
        _with_words(carrier.rows.withColumn("text", text_or_empty("text")))
    )
    rows = _with_common_word_counts(_with_counts(rows), references)
    measured = [*COUNT_COLUMNS, "characters", "class_shares", "word_counts"]
    rows = with_pushdown_barrier(
        rows.select(*carrier.carried, "lang", *measured), measured
    )

    known = F.from_json(
        F.lit(json.dumps(list(map(asdict, references)))),
        f"array<struct<{_REFERENCE_SCHEMA}>>",
    )
    by_class = _own_or_nearest_distance(
        known,
        lambda usual: _jensen_shannon_distance(
            F.col("class_shares"), usual.class_shares
        ),
        rules.max_character_distance,
    )
    by_word = _own_or_nearest_distance(
        known,
        lambda usual: _jensen_shannon_distance(
            _compute_word_shares(usual.common_words), usual.word_shares
        ),
        rules.max_word_distance,
    )
    covered = _is_lang_null_or_in(each.lang for each in references)
    characters = F.col("characters")
    words = F.col("n_words")
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * words
    rows = rows.withColumns(
        {
            "base_failed": (words < rules.min_words) | too_repetitive,
            "character_distance": F.when(
                covered & (characters >= rules.min_characters), by_class
            ),
            "word_distance": F.when(covered & (words >= rules.min_words), by_word),
        }
    )

    word_bins = max((len(each.word_shares) for each in references), default=0)
    odd_characters = _exceeds_distance_limit(
        "character_distance",
        rules.max_character_distance,
        _NUM_CHAR_CLASSES,
        characters,
    )
    odd_words = _exceeds_distance_limit(
        "word_distance", rules.max_word_distance, word_bins, words
    )
    lacking = F.forall(
        known, lambda usual: _lacks_common_words(usual, rules.min_common_ratio)
    )
    keywords = F.lit(bool(references)) & covered & lacking
    rows = rows.withColumn(
        "kept", ~(F.col("base_failed") | odd_characters | odd_words | keywords)
    )
    added = [*COUNT_COLUMNS, *VERDICT_COLUMNS]
    return carrier.restore(
        with_pushdown_barrier(rows.select(*carrier.carried, *added), added), *added
    )


def _is_lang_null_or_in(languages: Iterable[str | None]) -> Column:
    return F.isnull("lang") | F.col("lang").isin(
        [language for language in languages if language is not None]
    )


def _with_words(rows: DataFrame) -> DataFrame:
    """Add ``words``, ``n_words``, and the text without white space, ``squeezed``. Plain replacing beats patterns."""
    spaced = reduce(
        lambda text, space: F.replace(text, F.lit(space), F.lit(" ")),
        _OTHER_WHITESPACE,
        F.col("text"),
    )
    split = {
        "words": F.array_remove(F.split("spaced", " "), ""),
        "squeezed": F.replace("spaced", F.lit(" ")),
    }
    return (
        rows.withColumn("spaced", spaced)
        .withColumns(split)
        .withColumn("n_words", F.size("words").cast("bigint"))
    )


def _with_counts(rows: DataFrame) -> DataFrame:
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    rows = _with_repeated_ngrams(rows).withColumn("lines", lines)
    covered = F.transform(
        "repeats",
        lambda start, i: F.least(F.get("repeats", i + 1) - start, F.lit(_NGRAM_SIZE)),
    )
    counts = {
        "word_chars": F.col("visible"),
        "n_symbols": F.length(F.regexp_replace("rest", f"[^{_SYMBOLS}]+", "")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _array_sum(covered),
    }
    return rows.withColumns(
        {name: count.cast("bigint") for name, count in counts.items()}
    )


def _with_repeated_ngrams(rows: DataFrame) -> DataFrame:
    """Add ``repeats``: in order, the positions at which a window of ``words`` starts that occurs more than once.

    Sorting numbers is much cheaper than sorting text. So each window first becomes one number, its hash above
    its position, and only the windows whose hashes meet are compared by their text.
    """

    def mark(start: Column) -> Column:
        hashed = F.xxhash64(
            *(F.get("words", start + step) for step in range(_NGRAM_SIZE))
        )
        return F.shiftleft(hashed, _POSITION_BITS).bitwiseOR(start)

    def spelled_out(marked: Column) -> Column:
        start = marked.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return F.struct(
            F.array_join(F.slice("words", start + 1, _NGRAM_SIZE), " ").alias("text"),
            start.alias("start"),
        )

    def like_a_neighbour(
        name: str, alike: Callable[[Column, Column], Column]
    ) -> Column:
        return F.filter(
            name,
            lambda each, i: alike(each, F.get(name, i - 1))
            | alike(each, F.get(name, i + 1)),
        )

    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - _NGRAM_SIZE, F.lit(0)))
    rows = rows.withColumn("marks", F.sort_array(F.transform(starts, mark)))
    suspects = like_a_neighbour(
        "marks", lambda a, b: F.shiftright(a.bitwiseXOR(b), _POSITION_BITS) == 0
    )
    rows = rows.withColumn("windows", F.sort_array(F.transform(suspects, spelled_out)))
    return rows.withColumn(
        "repeats",
        F.sort_array(
            like_a_neighbour("windows", lambda a, b: a.text == b.text)["start"]
        ),
    )


def _with_char_class_shares(rows: DataFrame) -> DataFrame:
    """Add ``characters`` and ``class_shares``, from ``text`` and the same without white space, ``squeezed``."""
    # A range is much cheaper to test than Unicode's categories, and leaves them little to do.
    rest = F.regexp_replace(
        F.regexp_replace("squeezed", "[a-z]+", ""), f"[{_NON_UPPERCASE_LETTERS}]+", ""
    )
    rows = rows.withColumns(
        {"characters": F.length("text"), "visible": F.length("squeezed"), "rest": rest}
    )
    rarer = (
        F.length(F.regexp_replace("rest", f"[^{members}]+", ""))
        for members in _RARE_CHAR_CLASSES
    )
    counts = F.array(
        F.col("characters") - F.col("visible"),
        F.col("visible") - F.length("rest"),
        *rarer,
    )
    return rows.withColumn("classes", counts).withColumn(
        "class_shares", _counts_to_shares(F.col("classes"), F.col("characters"))
    )


def _compute_common_word_shares(
    worded: DataFrame, totals: Mapping[str | None, int], size: int
) -> dict[str | None, dict[str, float]]:
    """For each language whose number of words is given, its most frequent short words and their shares."""
    words = worded.where(_is_lang_null_or_in(totals)).select(
        "lang", F.explode_outer("words").alias("word")
    )
    counts = (
        words.where(F.length("word") <= _MAX_COMMON_WORD_LENGTH)
        .groupBy("lang", "word")
        .count()
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    shares: dict[str | None, dict[str, float]] = {language: {} for language in totals}
    for language, word, count, _ in (
        counts.withColumn("rank", rank).where(F.col("rank") <= size).collect()
    ):
        if language in totals:
            shares[language][word] = count / totals[language]
    return shares


def _with_common_word_counts(
    rows: DataFrame, references: Sequence[LanguageReference]
) -> DataFrame:
    """Add ``word_counts``, a map of the ``words`` that are common in some language."""
    common = sorted(
        {word for reference in references for word in reference.common_words}
    )
    rows = rows.withColumn(
        "found", F.sort_array(F.filter("words", lambda word: word.isin(common)))
    )
    ends = F.transform(
        "found", lambda word, i: F.when(~word.eqNullSafe(F.get("found", i + 1)), i + 1)
    )
    rows = rows.withColumn("ends", F.array_compact(ends))
    runs = F.transform(
        "ends",
        lambda end, i: F.struct(
            F.get("found", end - 1), end - F.zeroifnull(F.get("ends", i - 1))
        ),
    )
    return rows.withColumn("word_counts", F.map_from_entries(runs))


def _compute_word_shares(common_words: Column) -> Column:
    counts = F.transform(
        common_words, lambda word: F.zeroifnull(F.try_element_at("word_counts", word))
    )
    return _counts_to_shares(counts, F.col("n_words"))


def _counts_to_shares(counts: Column, whole: Column) -> Column:
    """Counts, and what they leave over, as shares of a whole."""
    with_rest = _bind_once(
        counts, lambda some: F.concat(some, F.array(whole - _array_sum(some)))
    )
    return F.transform(with_rest, lambda count: F.try_divide(count, whole))


def _bind_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is mentioned."""
    return F.transform(F.array(value), use)[0]


def _own_or_nearest_distance(
    references: Column, distance_to: Callable[[Column], Column], limit: float
) -> Column:
    own = F.array_min(
        F.transform(
            F.filter(references, lambda usual: usual.lang == F.col("lang")), distance_to
        )
    )
    nearest = F.array_min(F.transform(references, distance_to))
    return _bind_once(
        own, lambda distance: F.when(distance <= limit, distance).otherwise(nearest)
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _jensen_shannon_distance(shares: Column, usual: Column) -> Column:
    """The Jensen-Shannon distance, in bits."""

    def surprise(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    divergence = _array_sum(
        F.zip_with(shares, usual, lambda p, q: (surprise(p, q) + surprise(q, p)) / 2)
    )
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))


def _exceeds_distance_limit(
    distance: str, limit: float, bins: int, draws: Column
) -> Column:
    """Whether a distance is over its limit, beyond the divergence that a fair sample of this size shows on average."""
    by_chance = F.try_divide(F.lit((bins - 1) / (8 * math.log(2))), draws)
    return F.coalesce(F.col(distance) ** 2 > limit**2 + by_chance, F.lit(False))


def _lacks_common_words(usual: Column, min_ratio: float) -> Column:
    """Whether a language's common words are too few, and by Chernoff's bound hardly ever so few in a fair sample."""
    words = F.col("n_words")
    expected = 1 - F.element_at(usual.word_shares, -1)
    found = _array_sum(
        F.transform(
            usual.common_words,
            lambda word: F.zeroifnull(F.try_element_at("word_counts", word)),
        )
    )

    def surprise(p: Column, q: Column) -> Column:
        return F.when(p == 0, 0.0).when(q > 0, p * F.ln(p / q)).otherwise(math.inf)

    def too_low(share: Column) -> Column:
        divergence = surprise(share, expected) + surprise(1 - share, 1 - expected)
        return (share < min_ratio * expected) & (
            words * divergence > -math.log(_SIGNIFICANCE_LEVEL)
        )

    return F.coalesce(_bind_once(F.try_divide(found, words), too_low), F.lit(False))
