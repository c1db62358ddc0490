"""Jobs that produce estimates and predictions using sketches and machine learning models."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.statuses import is_failure
from runlens.functions.times import timestamp_literal
from runlens.models.copy_duration import CopyDurationModel, extract_measured_copies
from runlens.models.error_families import label_families
from runlens.models.failure_risk import (
    RUN_INPUT_COLUMNS,
    FailureRiskModel,
    select_labelled_runs,
)
from runlens.models.volume_forecast import forecast_volume, aggregate_hourly_volume
from runlens.operators.events import parse_error_events
from runlens.reports import sketches
from runlens.session import pin
from runlens.sources.dataset import Dataset

_TRAINING_END = datetime(2024, 12, 23)


def approx_distinct_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct runs and resources per day and over the trailing week."""
    events = Dataset(spark, data_dir).events(
        "event_time_utc", "pipeline_run_id", "resource_id"
    )
    return sketches.estimate_distinct_runs_and_resources(events)


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail durations per run and activity name, for setting alert thresholds."""
    events = Dataset(spark, data_dir).events(
        "entity_type", "entity_name", "duration_sec_derived"
    )
    return sketches.estimate_duration_percentiles(events)


def approx_frequent_errors(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Estimate the most frequent error messages (heavy hitters) in high-cardinality data."""
    return sketches.estimate_frequent_errors(
        parse_error_events(Dataset(spark, data_dir).raw(), ["error_message"]), min_share
    )


def run_failure_risk(
    spark: SparkSession, data_dir: str, training_end: datetime = _TRAINING_END
) -> DataFrame:
    """Train a failure risk model on runs started before ``training_end`` and score all later runs."""
    runs = pin(
        select_labelled_runs(
            Dataset(spark, data_dir).runs("status", *RUN_INPUT_COLUMNS)
        )
    )
    is_training = F.col("start_utc") < timestamp_literal(training_end)
    scored_df = FailureRiskModel.fit(runs.where(is_training)).score(
        runs.where(~is_training)
    )
    return scored_df.select("pipeline_run_id", "failed", "risk")


def copy_duration_model(
    spark: SparkSession, data_dir: str, training_end: datetime = _TRAINING_END
) -> DataFrame:
    """Train a duration model on copy activities before ``training_end`` and predict all later ones."""
    attempts = Dataset(spark, data_dir).attempts(
        "activity_name", "rows_copied", "copy_duration_sec", "input_json"
    )
    copies = pin(extract_measured_copies(attempts))
    is_training = F.col("event_time_utc") < timestamp_literal(training_end)
    predictions_df = CopyDurationModel.fit(copies.where(is_training)).predict(
        copies.where(~is_training)
    )
    return predictions_df.select(
        "activity_run_id", "rows_copied", "copy_duration_sec", "predicted_sec"
    )


def ingest_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 12, 27),
    half_life: timedelta = timedelta(days=28),
) -> DataFrame:
    """Forecast one week of hourly raw row volume per category from all rows before ``start``."""
    return forecast_volume(
        aggregate_hourly_volume(Dataset(spark, data_dir).raw()),
        start,
        half_life=half_life,
    )


def error_message_clusters(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.5
) -> DataFrame:
    """Cluster error messages and label each failed activity attempt with its error family."""
    columns = ("activity_run_id", "pipeline_run_id", "activity_name", "error_message")
    failures = Dataset(spark, data_dir).attempts(*columns, "status").where(is_failure())
    return label_families(failures.select(*columns), min_similarity)
