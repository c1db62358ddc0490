"""String normalization for comparing names, ids and statuses.

Producers use inconsistent case and pad values with spaces, so strings are normalized (*folded*) before
comparison: lowercased and stripped of trailing spaces. Leading spaces and accents are significant.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(text: Column | str) -> Column:
    """Normalize a string column for comparison by lowercasing it and trimming trailing spaces."""
    return F.lower(F.rtrim(text))


def folded(name: str) -> Column:
    """Normalize a column with ``fold``, keeping its name."""
    return fold(name).alias(name)


def fold_literal(text: str) -> str:
    """Apply the same normalization as ``fold`` to a Python string."""
    return text.rstrip(" ").lower()


def is_one_of(text: Column | str, values: Iterable[str]) -> Column:
    """Check whether the text equals any of the values after normalization. Null input yields null."""
    return fold(text).isin([fold_literal(value) for value in values])
