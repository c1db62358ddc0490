"""Predict a run's failure probability from the features available when it starts."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.statuses import is_failure, is_success
from runlens.functions.text import fold
from runlens.operators.joins import join_lookup
from runlens.session import pin

RUN_INPUT_COLUMNS = ("pipeline_name", "resource_id", "source", "start_utc")

# Features in fitting order, each with its prior weight: the run count at which a value's observed failure
# rate and the prior are weighted equally. Pipeline names vary the most, so they get the least smoothing.
_PRIOR_WEIGHTS = {"by_name": 20, "by_origin": 200, "by_shift": 200}


def select_labelled_runs(runs: DataFrame) -> DataFrame:
    """Return the model inputs and the ``failed`` label for started runs that succeeded or failed."""
    completed_runs = runs.where(
        F.col("start_utc").isNotNull() & (is_success() | is_failure())
    )
    return completed_runs.select(
        "pipeline_run_id", *RUN_INPUT_COLUMNS, is_failure().alias("failed")
    )


def _build_categorical_features() -> dict[str, Column]:
    return {
        "by_name": fold("pipeline_name"),
        "by_origin": F.array(fold("resource_id"), fold("source")),
        "by_shift": F.array(
            F.floor(F.hour("start_utc") / 6),
            (F.weekday("start_utc") >= 5).cast("bigint"),
        ),
    }


def _logit(probability: Column) -> Column:
    return F.log(probability) - F.log1p(-probability)


@dataclass(frozen=True)
class FailureRiskModel:
    """An additive model of the log-odds of failure, with effects for pipeline name, origin and time of week.

    Each feature is fitted to the residual of the previous ones. Effects shrink towards zero for values with
    few runs, and unseen values have no effect. Effects are stored as DataFrames and never collected to the
    driver, regardless of cardinality.
    """

    overall_risk: float
    effects: Mapping[str, DataFrame]

    @classmethod
    def fit(cls, runs: DataFrame) -> "FailureRiskModel":
        """Fit on labelled runs. Runs are aggregated once by feature combination; later passes read only the counts."""
        count_exprs = (
            F.count("*").alias("runs"),
            F.count_if("failed").alias("failures"),
        )
        feature_counts = pin(
            runs.withColumns(_build_categorical_features())
            .groupBy(*_PRIOR_WEIGHTS)
            .agg(*count_exprs)
        )
        run_count, failure_count = feature_counts.agg(
            F.zeroifnull(F.sum("runs")), F.zeroifnull(F.sum("failures"))
        ).first()

        model = cls((failure_count + 1) / (run_count + 2), {})
        for feature, prior_weight in _PRIOR_WEIGHTS.items():
            expected_rate = F.sum(F.col("runs") * F.col("risk")) / F.sum("runs")
            smoothed_rate = (F.sum("failures") + prior_weight * expected_rate) / (
                F.sum("runs") + prior_weight
            )
            effect = (_logit(smoothed_rate) - _logit(expected_rate)).alias(
                f"effect_{feature}"
            )
            effects = pin(model._with_risk(feature_counts).groupBy(feature).agg(effect))
            model = cls(model.overall_risk, {**model.effects, feature: effects})
        return model

    def score(self, runs: DataFrame) -> DataFrame:
        """Add each run's failure probability as ``risk``. It is 0.5 if the training set was empty."""
        return self._with_risk(runs.withColumns(_build_categorical_features())).select(
            *runs.columns, "risk"
        )

    def _with_risk(self, df: DataFrame) -> DataFrame:
        log_odds = _logit(F.lit(self.overall_risk))
        for feature, effects in self.effects.items():
            df = join_lookup(df, effects, [feature])
            log_odds += F.zeroifnull(f"effect_{feature}")
        return df.withColumn("risk", 1 / (1 + F.exp(-log_odds)))
