"""Storage for the star schema: seven insert-only dimensions, the date dimension and the fact table."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.operators.dimensions import Dimensions
from runlens.schemas import CALENDAR_SCHEMA, DIMENSIONS, FACT_SCHEMA, Dimension, Schema
from runlens.session import run_concurrently
from runlens.sources.table import Table


class StarStore:
    """Star schema tables under one root directory. They start empty, with their declared schemas.

    ``event_span`` stores the min and max date of the refreshed fact table, so a refresh doesn't have to scan it.
    """

    def __init__(
        self, spark: SparkSession, path: str, fact_extra: Schema | None = None
    ):
        self.spark = spark
        self.members = {
            dim: Table(spark, f"{path}/{dim.table_name}", dim.schema)
            for dim in DIMENSIONS
        }
        self.calendar = Table(spark, f"{path}/dim_date", CALENDAR_SCHEMA)
        self.event_span = Table(spark, f"{path}/event_span", {"date_key": "int"})
        self.fact_extra = list(fact_extra or {})
        self.fact = Table(
            spark,
            f"{path}/fact_events",
            {**FACT_SCHEMA, **(fact_extra or {})},
            partition_by=["date_key"],
        )

    def adopt(self, dimensions: Dimensions) -> None:
        """Seed the dimension tables with copies of dimensions loaded elsewhere. Repeated calls are no-ops."""
        copy_tasks = [
            partial(self.members[dim].append, df, "adopted")
            for dim, df in dimensions.items()
        ]
        run_concurrently(self.spark, copy_tasks)

    def dimensions(self, dims: Iterable[Dimension] = DIMENSIONS) -> Dimensions:
        return {dim: self.members[dim].read() for dim in dims}

    def after_load(self, dimension: Dimension, label: str) -> DataFrame:
        """Return a dimension's members, with ``is_new`` flagging those inserted by the load with this label."""
        table = self.members[dimension]
        members = table.read_folders(table.current_commits())
        return members.withColumn("is_new", F.col("commit").endswith(f"-{label}")).drop(
            "commit"
        )
