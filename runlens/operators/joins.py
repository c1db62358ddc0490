"""A many-to-one lookup join that handles skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join a DataFrame to a lookup table that has at most one row per join key.

    Spark broadcasts the lookup if its size is under ``spark.sql.autoBroadcastJoinThreshold``.
    Otherwise it shuffles both sides, and adaptive query execution splits skewed partitions.
    That only works when both sides come directly from the join's own shuffle, which a lookup
    that was just grouped by the join key would skip. Rebalancing the lookup forces that shuffle.
    """
    key_aliases = {key: f"_lookup_{key}" for key in on}
    join_conditions = [
        F.equal_null(key, alias) if nulls_match else F.col(key) == F.col(alias)
        for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases).hint("rebalance"),
        join_conditions,
        how,
    ).drop(*key_aliases.values())
