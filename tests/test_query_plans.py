"""Test the physical plan properties that determine job performance at scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.operators import fact
from runlens.operators.events import normalize_events
from runlens.operators.fact import with_surrogate_keys
from runlens.operators.joins import join_lookup
from runlens.plans.catalog import JOBS
from runlens.schemas import RESOURCE
from runlens.session import INPUT_TASKS_CONF
from runlens.sources.dataset import Dataset
from tests.comparison import assert_matches_statement


@pytest.fixture
def plan_of(capsys, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", "2000")
    set_conf("spark.sql.debug.maxToStringFields", "200")

    def explain(df: DataFrame, mode: str = "simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_filters_on_parsed_columns_do_not_reparse_json(spark, sample_dir, plan_of):
    events_df = (
        Dataset(spark, sample_dir)
        .events()
        .where("status = 'Failed' AND duration_sec_derived > 0 AND raw_id > 5")
    )
    plan = plan_of(events_df)
    assert plan.count("from_json(StructField(value,MapType") == 1
    assert plan.count("FileScan") == 1
    assert "GreaterThan(id,5)" in plan


@pytest.mark.parametrize(
    "job", ["raw_constraint_violations", "fact_events_keyed", "measures_with_slicers"]
)
def test_codegen_methods_stay_below_jit_size_limit(
    spark, sample_dir, set_conf, plan_of, job
):
    set_conf("spark.sql.adaptive.enabled", "false")
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan_of(JOBS[job](spark, sample_dir), "codegen")
    )
    assert max(map(int, method_sizes)) < 8000


def test_payload_column_is_pruned_when_unused(spark, sample_dir, plan_of):
    raw_df = spark.read.parquet(f"{sample_dir}/raw_diagnostics.parquet")
    plan = plan_of(normalize_events(raw_df, ["source", "entity_type"]))
    assert "ReadSchema: struct<source:string,category:string>" in plan


def test_unused_dimensions_are_not_joined(spark, sample_dir, plan_of):
    plan = plan_of(
        JOBS["fact_events_keyed"](spark, sample_dir).select("raw_id", "status_key")
    )
    assert re.findall(r"dim_\w+", plan) == ["dim_status"]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("nulls_match", [False, True])
def test_skew_join_is_used_when_lookup_is_too_large_to_broadcast(
    spark, set_conf, plan_of, nulls_match
):
    set_conf("spark.sql.shuffle.partitions", "40")
    set_conf("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10KB")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10KB")
    events_df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, '0', string(id)) AS resource_id", "sha1(string(id))"
    )
    dim_df = spark.range(1000).selectExpr(
        "id AS resource_key", "string(id) AS resource_id"
    )
    if nulls_match:
        lookup_df = dim_df.groupBy("resource_id").agg(F.min("resource_key"))
        joined_df = join_lookup(events_df, lookup_df, ["resource_id"], nulls_match=True)
    else:
        joined_df = with_surrogate_keys(events_df, {RESOURCE: dim_df})
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("budget", "shuffles"), [(0, 1), (fact.MAX_BROADCAST_BYTES, 0)]
)
def test_surrogate_key_lookup_shuffles_wide_rows_at_most_once(
    spark, odd_dir, plan_of, monkeypatch, budget, shuffles
):
    monkeypatch.setattr(fact, "MAX_BROADCAST_BYTES", budget)
    fact_df = JOBS["fact_events_keyed"](spark, odd_dir)
    assert (
        len(
            re.findall(
                r"\) Exchange\nInput .*payload_json", plan_of(fact_df, "formatted")
            )
        )
        == shuffles
    )
    assert_matches_statement(fact_df, "fact_events_keyed", odd_dir)


def test_inputs_are_repartitioned_only_when_configured(spark, sample_dir, plan_of):
    assert "Exchange" not in plan_of(Dataset(spark, sample_dir).events())
    session = spark.newSession()
    session.conf.set(INPUT_TASKS_CONF, "3")
    assert (
        Dataset(session, sample_dir)
        .raw()
        .select(F.spark_partition_id())
        .distinct()
        .count()
        == 3
    )
