import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import col, lit

from firmrisk.operators.survival import life_tables
from firmrisk.operators.survival.concordance import concordance
from firmrisk.operators.survival.concordance_estimate import approximate_concordance
from firmrisk.operators.survival.cox import CoxRegression
from tests import brute_force
from tests.support import collect_sorted_rows

SCHEMA = "age double, is_default int, x double"


def build_cox_model(spark, rows):
    return CoxRegression("age", "is_default", ["x"]).with_coefficients(
        spark.createDataFrame(rows, SCHEMA), {"x": 1.0}
    )


def generate_tied_records(n_rows: int) -> pd.DataFrame:
    """Generate survival records with about a third tied on age and, independently, a third tied on risk."""
    rng = np.random.default_rng(0)
    risks = np.where(rng.random(n_rows) < 1 / 3, 0.25, rng.normal(size=n_rows).round(3))
    ages = np.where(
        rng.random(n_rows) < 1 / 3, 1.0, rng.exponential(np.exp(-risks)).round(3)
    )
    events = (rng.random(n_rows) < 0.4).astype(int)
    groups = rng.choice(3, n_rows, p=[0.8, 0.19, 0.01])
    return pd.DataFrame(
        {"age": ages, "is_default": events, "risk": risks, "group": groups}
    )


def test_concordance_matches_brute_force_with_heavily_tied_ages_and_risks(
    spark, many_pieces
):
    records = generate_tied_records(3_000)
    actual = concordance(
        spark.createDataFrame(records), "age", "is_default", col("risk"), ["group"]
    ).orderBy("group")
    expected = [
        brute_force.concordance(group_df, group_df.risk.to_numpy())
        for _, group_df in records.groupby("group")
    ]
    assert_allclose([row.concordance for row in actual.collect()], expected, rtol=1e-13)


def test_negated_risks_give_complementary_concordance(spark):
    df = spark.createDataFrame(generate_tied_records(500))
    original, negated = (
        concordance(df, "age", "is_default", sign * col("risk")).first()
        for sign in (1, -1)
    )
    assert original.concordance + negated.concordance == pytest.approx(1)


def test_concordance_is_null_without_comparable_pairs(spark):
    df = spark.createDataFrame(
        [(1.0, 0, 0.5), (2.0, 1, 0.1), (2.0, 1, 0.2)], SCHEMA
    ).withColumn("group", lit(1))
    assert collect_sorted_rows(concordance(df, "age", "is_default", col("x"))) == [
        (3, 2, 0, None)
    ]
    estimate = approximate_concordance(
        df, "x", "age", "is_default", col("x"), ["group"], 0.005
    )
    assert collect_sorted_rows(estimate) == [(1, 3, 2, None)]


def test_concordance_is_approximated_for_large_group_with_heavy_ties(spark):
    records = generate_tied_records(20_000).assign(group=1, id=range(20_000))
    df = spark.createDataFrame(records)
    [actual] = approximate_concordance(
        df, "id", "age", "is_default", col("risk"), ["group"], 0.005
    ).collect()
    assert (
        1e-12
        < abs(
            actual.concordance
            - brute_force.concordance(records, records.risk.to_numpy())
        )
        < 0.005
    )


def test_survival_is_exactly_one_before_first_event_and_zero_after_last_survivor_defaults(
    spark,
):
    df = spark.createDataFrame([(1.0, 0, 0.0), (2.0, 1, 0.0), (3.0, 1, 0.0)], SCHEMA)
    curve = life_tables.kaplan_meier(df, "age", "is_default")
    assert collect_sorted_rows(curve) == [
        (1.0, 0, 3, 1.0),
        (2.0, 1, 2, 0.5),
        (3.0, 1, 1, 0.0),
    ]


def test_expected_survival_is_exact_across_full_risk_range(spark, many_pieces):
    model = build_cox_model(spark, generate_tied_records(600).drop(columns="group"))
    baseline = model.baseline.orderBy("age").toPandas()
    assert baseline.cumulative_hazard.is_monotonic_increasing
    values = np.r_[-600, np.linspace(-50, 50, 701), 600]
    actual = (
        model.expected_survival(spark.createDataFrame(pd.DataFrame({"x": values})))
        .orderBy("x")
        .toPandas()
    )
    curves = np.exp(-np.outer(np.exp(values - model.means), baseline.cumulative_hazard))
    assert_allclose(
        actual.expected_years,
        np.trapezoid(curves, baseline.age),
        rtol=1e-12,
        atol=1e-13,
    )


@pytest.mark.parametrize(
    ("rows", "area"),
    [([(3.0, 1, 0.0), (3.0, 0, 1.0)], 0.0), ([(3.0, 0, 0.0), (7.5, 0, 1.0)], 4.5)],
)
def test_expected_survival_with_one_age_or_no_events(spark, rows, area):
    scored_df = build_cox_model(spark, rows).expected_survival(
        spark.createDataFrame([(None,), (2.0,)], "x double")
    )
    assert collect_sorted_rows(scored_df) == [(None, None), (2.0, area)]


def test_event_probability_is_exactly_zero_without_events_in_horizon(
    spark, many_pieces
):
    rows = [(age / 10, int(age % 150 == 0), age % 7 / 7) for age in range(1, 1_000)]
    model = build_cox_model(spark, rows)
    for row in model.event_probability(model.training, [2]).collect():
        assert (row.probability > 0) == any(
            event and row.age < age <= row.age + 2 for age, event, _ in rows
        )
