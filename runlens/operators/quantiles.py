"""Exact quantiles and ranks of integer values, computed from histograms.

Durations and latencies are whole seconds, so even a group with billions of rows has few distinct
values. Counting them first, with partial aggregation, means only the histogram has to be sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.operators.joins import join_lookup


def build_histogram(df: DataFrame, by: Sequence[str], value_column: str) -> DataFrame:
    """Count the ``frequency`` of each value, including null, within each group."""
    return df.groupBy(*by, value_column).agg(F.count("*").alias("frequency"))


def with_cumulative_counts(
    histogram: DataFrame, by: Sequence[str], value_column: str
) -> DataFrame:
    """Add the cumulative count (``at_or_below``) and group ``total`` of non-null values to a histogram."""
    cumulative_window = Window.partitionBy(*by).orderBy(value_column)
    non_null_count = F.sum(F.when(F.col(value_column).isNotNull(), F.col("frequency")))
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            "at_or_below": non_null_count.over(cumulative_window),
            "total": non_null_count.over(group_window),
        }
    )


def percentile(value_column: str, percent: int) -> Column:
    """Aggregate cumulative counts to the smallest value with at least ``percent``% of values at or below it."""
    return F.min(
        F.when(
            F.col("at_or_below") * 100 >= F.col("total") * percent, F.col(value_column)
        )
    )


def with_median(
    histogram: DataFrame, by: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """Add each group's median to its histogram rows, averaging the two middle values for an even count."""
    group_window = Window.partitionBy(*by)
    lower_median = percentile(value_column, 50).over(group_window)
    upper_median = F.min(
        F.when(F.col("at_or_below") * 2 > F.col("total"), F.col(value_column))
    ).over(group_window)
    cumulative_df = with_cumulative_counts(histogram, by, value_column)
    return cumulative_df.withColumn(
        output_column, (lower_median.cast("double") + upper_median) / 2
    ).drop("at_or_below", "total")


def with_rank_by_count(
    df: DataFrame, by: Sequence[str], count_column: str, output_column: str
) -> DataFrame:
    """Add each row's rank within its group by descending count; ties share a rank. Scans the input twice.

    Counts that sum to N have at most about sqrt(2N) distinct values, and only those are sorted.
    """
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(F.desc(count_column))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = (F.zeroifnull(F.sum("frequency").over(preceding_window)) + 1).cast("int")
    ranks_df = build_histogram(df, by, count_column).select(
        *by, count_column, rank.alias(output_column)
    )
    return join_lookup(df, ranks_df, [*by, count_column], nulls_match=True)
