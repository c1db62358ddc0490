"""Prevent Spark from evaluating expensive expressions more than once."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_pushdown_barrier(
    df: DataFrame, expensive_columns: Collection[str]
) -> DataFrame:
    """Return the same rows with the expensive columns moved to the end and evaluated once per row.

    Predicate pushdown inlines projected expressions into the filter, so a filter on values parsed
    from JSON would repeat the parse for every reference. Generator output is not inlined, while
    filters on the other columns are still pushed down to the scan.
    """
    return df.select(
        *(name for name in df.columns if name not in expensive_columns),
        F.inline(F.array(F.struct(*expensive_columns)))
    )
