"""Repartition rows so that they are written as a small number of full, sorted files."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.operators.ordering import assign_row_numbers
from runlens.session import pin


def repartition_for_write(
    df: DataFrame, partition_columns: Sequence[str], sort_key: Column, max_rows: int
) -> DataFrame:
    """Sort by ``partition_columns`` and a unique ``sort_key``, and repartition into tasks of ``max_rows`` rows.

    Only the last task has fewer rows, so a skewed table partition is split across tasks, and n consecutive rows of
    a partition span at most ceil(n / max_rows) + 1 files. Boundaries are computed from the keys alone, so full rows
    are shuffled only once.
    """
    if max_rows < 1:
        raise ValueError("A file must be allowed at least one row.")
    keyed = df.withColumns(
        {"_folder": F.struct(*partition_columns), "_order": sort_key}
    )
    key_columns = ["_folder", "_order"]
    numbered, count = assign_row_numbers(
        pin(
            keyed.select(*key_columns)
            .repartitionByRange(*key_columns)
            .sortWithinPartitions(*key_columns)
        ),
        "n",
    )
    boundaries = numbered.groupBy("_folder").agg(
        F.expr(f"(min(n) - 1) DIV {max_rows}").alias("_first_task"),
        F.collect_list(F.when(F.col("n") % max_rows == 0, F.col("_order"))).alias(
            "_cuts"
        ),
    )
    # Safe to broadcast: with at most one entry per output file, this is no larger than the output's file listing.
    with_boundaries = keyed.join(F.broadcast(boundaries), "_folder")
    task_id = F.col("_first_task") + F.size(
        F.filter("_cuts", lambda boundary: boundary < F.col("_order"))
    )
    with_task_id = with_boundaries.select(
        *df.columns, "_order", task_id.cast("int").alias("_task")
    )
    repartitioned = with_task_id.repartitionById(
        max(math.ceil(count / max_rows), 1), "_task"
    )
    return repartitioned.sortWithinPartitions(*partition_columns, "_order").select(
        *df.columns
    )
