"""Small test corpora. All texts and both languages are synthetic."""

import re
from functools import cache
from itertools import accumulate
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = {
    "aa": "ka lo mi ne ru sa ti vo the ing".split(),
    "bb": "sch ün ge bra ßt öl zu heit är qu".split(),
}
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Names that collide with the operators' internal columns, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "words",
    "bucket",
    "features",
    "label",
    "prediction",
    "position",
    "size",
    "a.b",
    "TEXT",
)


@cache
def _build_lexicon(lang: str) -> tuple[list[str], list[float]]:
    rng = Random(lang)
    candidates = (
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(3000)
    )
    lexicon = sorted(dict.fromkeys(candidates), key=len)
    return lexicon, list(accumulate(1 / rank for rank in range(2, len(lexicon) + 2)))


def generate_text(seed: int, num_words: int = 120, lang: str = "aa") -> str:
    """Generate sentences whose word frequencies follow Zipf's law. As in natural language, short words are the most common."""
    lexicon, cum_weights = _build_lexicon(lang)
    sampled_words = Random(seed).choices(lexicon, cum_weights=cum_weights, k=num_words)
    return " ".join(
        " ".join(sampled_words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text, lang, source) tuples. Omitted trailing fields are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(_DOCUMENT_SCHEMA.names, row)) for row in rows], _DOCUMENT_SCHEMA
        )
    )


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` and ``extra_columns``, each holding its own name as a literal."""
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


EDGE_CASE_DOCUMENTS = [
    (9001, None, "aa", "web"),
    (9002, "", None, "web"),
    (9003, " \t\n\x0b\x0c\r ", "aa", None),
    (None, generate_text(9004), None, None),
    (9005, generate_text(9005), "aa", "web"),
    (9005, generate_text(9005), "aa", "web"),
    (9005, generate_text(9006, lang="bb"), "bb", "Web"),
    (9007, generate_text(9007, 60_000), "aa", "books"),
    (-9008, "x" * 30_000, "aa", "books"),
    (9009, "日本語 🌙 é ́a ΟΔΟΣ İ a b c d \x00 \x1f <|endoftext|> it's 12", "cc", "é"),
]


def find_connected_components(
    num_nodes: int, edges: list[tuple[int, int]]
) -> list[int]:
    """Return, for each node, the smallest node id in its connected component."""
    component_ids = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((component_ids[a], component_ids[b]))
        if low != high:
            component_ids = [
                low if component_id == high else component_id
                for component_id in component_ids
            ]
    return component_ids
