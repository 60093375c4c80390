"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when
from firmrisk.operators.filling import Histories
from firmrisk.operators.survival import likelihood
from firmrisk.plans import (
    classification,
    cleaning,
    cohort,
    features,
    inspection,
    ratios,
)
from tests.support import get_physical_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    "job",
    [
        cleaning.sort_panel,
        cleaning.default_history,
        cleaning.imputation_audit,
        ratios.financial_ratios,
        features.information_value,
        cohort.kaplan_meier,
        cohort.concordance_index,
        cohort.default_probability,
        classification.roc_curve,
    ],
)
def test_plan_has_no_cross_join_row_wise_udf_or_single_partition(
    spark, awkward_dir, many_pieces, job
):
    plan = get_physical_plan(job(spark, awkward_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython|SinglePartition", plan
    )


@pytest.mark.parametrize(
    "job",
    [
        cleaning.recode_labels,
        features.train_test_split,
        features.firm_split,
        cohort.expected_survival,
    ],
)
def test_fitted_values_are_applied_in_the_jvm_without_a_shuffle(spark, data_dir, job):
    assert not re.search(
        "Exchange|Python|Arrow", get_physical_plan(job(spark, data_dir))
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = get_physical_plan(inspection.filter_by_status(spark, data_dir))
    assert "EqualTo(is_default,1)" in plan and "revenue" not in plan


def test_imputation_without_skew_uses_one_shuffle_and_one_sort(spark, data_dir):
    plan = get_physical_plan(ratios.financial_ratios(spark, data_dir))
    assert (count_shuffles(plan), plan.count("Sort ["), "sector" in plan) == (
        1,
        1,
        False,
    )


def test_window_partitions_are_bounded_for_hot_and_null_keys(spark, many_pieces):
    firm_key = when(col("id") % 3 == 0, -1).when(col("id") % 3 == 1, col("id") % 200)
    df = spark.range(6_000).withColumn("firm", firm_key)
    window_sizes = (
        Histories(df, {"value": col("id")}, "firm", ["id"])
        .rows.groupBy("firm", "_range")
        .count()
    )
    assert window_sizes.agg(F.max("count")).first()[0] < 3 * 64


def test_tied_events_are_distributed_across_partitions(spark, many_pieces, monkeypatch):
    partition_sizes = []
    original_pack = likelihood.pack

    def pack_spy(df, columns):
        partition_sizes.extend(
            size for _, size in df.groupBy(spark_partition_id()).count().collect()
        )
        return original_pack(df, columns)

    monkeypatch.setattr(likelihood, "pack", pack_spy)
    tied_df = spark.range(7_000).withColumns(
        {"age": lit(11.0), "event": lit(1), "x": lit(0.5)}
    )
    likelihood.RiskSets(tied_df, "age", "event", ["x"])
    assert len(partition_sizes) == 7 and max(partition_sizes) < 1_500
