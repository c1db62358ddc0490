"""Length and not-null constraints for the raw table. Invalid values are reported, never truncated."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.schemas import RAW_REQUIRED_COLUMNS, RAW_WIDTHS, RECORD_POSITION_SCHEMA


class _Constraint(NamedTuple):
    column: str
    name: str
    max_length: int | None
    is_broken: Column


def _build_constraints(widths: Mapping[str, int]) -> list[_Constraint]:
    return [
        *(
            _Constraint(column, "too_long", width, F.length(column) > width)
            for column, width in widths.items()
        ),
        *(
            _Constraint(column, "not_null", None, F.isnull(column))
            for column in RAW_REQUIRED_COLUMNS
        ),
    ]


def rejection_reason(widths: Mapping[str, int] = RAW_WIDTHS) -> Column:
    """Return a record's constraint violations, such as ``source too_long``, or null if it is valid."""
    reasons = (
        F.when(constraint.is_broken, f"{constraint.column} {constraint.name}")
        for constraint in _build_constraints(widths)
    )
    return F.nullif(F.concat_ws(", ", *reasons), F.lit(""))


def find_constraint_violations(
    records: DataFrame, widths: Mapping[str, int] = RAW_WIDTHS
) -> DataFrame:
    """Return one row per record position and column that violates a constraint. Redeliveries are deduplicated."""
    violations = (
        F.when(
            constraint.is_broken,
            F.struct(
                F.lit(constraint.column).alias("column_name"),
                F.lit(constraint.name).alias("rule"),
                F.length(constraint.column).alias("actual_length"),
                F.lit(constraint.max_length).cast("int").alias("max_length"),
            ),
        )
        for constraint in _build_constraints(widths)
    )
    checked = records.select(
        *RECORD_POSITION_SCHEMA, F.explode(F.array(*violations)).alias("finding")
    )
    return (
        checked.where(F.col("finding").isNotNull())
        .select(*RECORD_POSITION_SCHEMA, "finding.*")
        .distinct()
    )
