"""An archive of complete records, partitioned by category."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.text import fold
from runlens.schemas import RECORD_SCHEMA
from runlens.sources.table import Table


def _category_partition_name(category: Column) -> Column:
    """Build a path-safe partition name from the normalized category: a readable slug plus a hash for uniqueness."""
    slug = F.regexp_replace(fold(category), "[^a-z0-9]", "_").substr(1, 48)
    return F.coalesce(
        F.concat(slug, F.lit("-"), F.sha1(fold(category))), F.lit("uncategorized")
    )


class Archive:
    def __init__(self, spark: SparkSession, path: str):
        self._records = Table(
            spark,
            path,
            {**RECORD_SCHEMA, "log_table": "string"},
            partition_by=["log_table"],
        )

    def append(self, records: DataFrame, label: str | None = None) -> None:
        categorized_df = records.withColumn(
            "log_table", _category_partition_name(F.col("category"))
        )
        self._records.append(categorized_df.hint("rebalance", "log_table"), label)

    def read(self) -> DataFrame:
        return self._records.read().drop("log_table")

    def read_category(self, category: str | None) -> DataFrame:
        """Read the records of one category, scanning only its partition."""
        partition_name = _category_partition_name(F.lit(category).cast("string"))
        return (
            self._records.read()
            .where(F.col("log_table") == partition_name)
            .drop("log_table")
        )
