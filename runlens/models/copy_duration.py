"""Predict the duration of a copy activity from its row count and settings."""

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.json_text import extract_first_scalar, extract_text
from runlens.functions.text import fold, folded
from runlens.operators.joins import join_lookup
from runlens.session import pin

# The slope in ln(1 + rows) can change at these knots, because fixed overhead dominates small copies.
_SPLINE_KNOTS = (6, 8, 10, 12, 14)
_CONNECTOR_HASH_BUCKETS = 128
# Shrinks per-activity offsets toward zero: with this many copies, an activity's mean residual gets half weight.
_ACTIVITY_PRIOR_WEIGHT = 10.0
_RIDGE_PENALTY = 0.1
_MAX_LOG_SECONDS = math.log(2**31)


def extract_measured_copies(attempts: DataFrame) -> DataFrame:
    """Return the attempts that have an event time, row count and duration, with settings parsed from ``input_json``."""
    settings = F.col("input_json")
    is_measured = (F.col("rows_copied") >= 0) & (F.col("copy_duration_sec") > 0)
    return attempts.where(is_measured & F.col("event_time_utc").isNotNull()).select(
        "activity_run_id",
        "event_time_utc",
        "rows_copied",
        "copy_duration_sec",
        folded("activity_name"),
        fold(extract_first_scalar(settings, "source.type")).alias("source_type"),
        fold(extract_first_scalar(settings, "sink.type")).alias("sink_type"),
        extract_text(settings, "parallelCopies")
        .try_cast("int")
        .alias("parallel_copies"),
    )


def _build_numeric_features() -> dict[str, Column]:
    log_rows = F.log1p("rows_copied")
    log_parallelism = F.log(F.greatest("parallel_copies", F.lit(1)))
    hinge_features = {
        f"load_beyond_{knot}": F.greatest(log_rows - log_parallelism - knot, F.lit(0.0))
        for knot in _SPLINE_KNOTS
    }
    return {"log_rows": log_rows, "log_parallelism": log_parallelism, **hinge_features}


@dataclass(frozen=True)
class CopyDurationModel:
    """A piecewise linear regression of log duration on log row count, parallelism and connector types.

    Per-activity residual effects are stored in ``offsets``, a DataFrame with one row per activity
    name, so the model's memory use doesn't grow with the number of activities.
    """

    pipeline: PipelineModel | None
    offsets: DataFrame | None

    @classmethod
    def fit(cls, copies: DataFrame) -> "CopyDurationModel":
        """Train on the output of ``extract_measured_copies``. It is scanned three times, once for the regression."""
        row_count = copies.count()
        if not row_count:
            return cls(None, None)
        numeric_features = _build_numeric_features()
        training_data = copies.withColumns(
            {**numeric_features, "label": F.log1p("copy_duration_sec")}
        )
        stages = [
            FeatureHasher(
                inputCols=["source_type", "sink_type"],
                outputCol="connectors",
                numFeatures=_CONNECTOR_HASH_BUCKETS,
            ),
            VectorAssembler(
                inputCols=[*numeric_features, "connectors"], outputCol="features"
            ),
            LinearRegression(solver="normal", regParam=_RIDGE_PENALTY / row_count),
        ]
        pipeline = Pipeline(stages=stages).fit(training_data)
        offset = F.sum(F.col("label") - F.col("prediction")) / (
            F.count("*") + _ACTIVITY_PRIOR_WEIGHT
        )
        return cls(
            pipeline,
            pin(
                pipeline.transform(training_data)
                .groupBy("activity_name")
                .agg(offset.alias("offset"))
            ),
        )

    def predict(self, copies: DataFrame) -> DataFrame:
        """Add a ``predicted_sec`` column, which is 0 if the training set was empty."""
        if self.pipeline is None:
            return copies.withColumn("predicted_sec", F.lit(0.0))
        predictions = self.pipeline.transform(
            copies.withColumns(_build_numeric_features())
        )
        with_offsets = join_lookup(predictions, self.offsets, ["activity_name"])
        log_seconds = F.col("prediction") + F.zeroifnull("offset")
        clipped_log_seconds = F.least(
            F.greatest(log_seconds, F.lit(0.0)), F.lit(_MAX_LOG_SECONDS)
        )
        return with_offsets.select(
            *copies.columns, F.expm1(clipped_log_seconds).alias("predicted_sec")
        )
