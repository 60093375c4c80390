import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.testing import assert_allclose
from pyspark.ml import Pipeline
from pyspark.sql.functions import col, lit, nullif

from firmrisk.errors import FitError, InputError
from firmrisk.functions.tails import chi_squared_tail
from firmrisk.operators.survival import efron
from firmrisk.operators.survival.cox import CoxModel, CoxRegression
from firmrisk.operators.survival.grouped import fit_by_group
from tests import brute_force
from tests.support import assert_same_rows, collect_sorted_rows

# Weeks in remission from Cox (1972), table 1; a plus marks a censored patient.
TREATED_SURVIVAL_TIMES = (
    "6 6 6 6+ 7 9+ 10 10+ 11+ 13 16 17+ 19+ 20+ 22 23 25+ 32+ 32+ 34+ 35+"
)
CONTROL_SURVIVAL_TIMES = "1 1 2 2 3 4 4 5 5 8 8 8 8 11 11 12 12 15 17 22 23"
COX_ESTIMATOR = CoxRegression("age", "is_default", ["x", "y"])


def generate_survival_records(n_rows: int, seed: int, n_ages: int = 12) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    x = rng.normal(size=n_rows)
    y = rng.integers(0, 3, n_rows)
    ages = np.minimum(np.ceil(4 * rng.exponential(np.exp(-0.7 * x + 0.3 * y))), n_ages)
    return pd.DataFrame(
        {
            "age": ages,
            "is_default": (rng.random(n_rows) < 0.7).astype(int),
            "x": x,
            "y": y,
        }
    )


@pytest.fixture(scope="module")
def remission(spark):
    rows = [
        (float(weeks.rstrip("+")), int("+" not in weeks), group)
        for group, survival_times in enumerate(
            [TREATED_SURVIVAL_TIMES, CONTROL_SURVIVAL_TIMES]
        )
        for weeks in survival_times.split()
    ]
    patients_df = spark.createDataFrame(
        rows, ["durée en semaines", "rechute", "groupe témoin"]
    )
    return CoxRegression("durée en semaines", "rechute", ["groupe témoin"]).fit(
        patients_df
    )


def test_remission_fit_matches_published_estimates(remission):
    [summary], [statistics] = (
        remission.summary().collect(),
        remission.fit_statistics().collect(),
    )
    assert_allclose(
        [summary.coef, summary.se, summary.hazard_ratio],
        [1.572125, 0.412397, 4.816874],
        atol=1e-6,
    )
    assert_allclose(
        [statistics.null_log_likelihood, statistics.log_likelihood],
        [-93.184270, -85.008425],
        atol=1e-6,
    )


def test_remission_predictions_and_diagnostics(remission):
    groups_df = remission.training.select("groupe témoin").distinct()
    curves = remission.survival_at(groups_df, [10]).orderBy("groupe témoin").collect()
    assert_allclose([row.survival for row in curves], [0.809619, 0.361575], atol=1e-6)
    survival_times = (
        remission.expected_survival(groups_df, "weeks")
        .orderBy("groupe témoin")
        .collect()
    )
    assert_allclose(
        [row.weeks for row in survival_times], [22.439584, 7.938258], atol=1e-6
    )
    [concordance_row] = remission.concordance(remission.training).collect()
    assert (concordance_row.n_pairs, concordance_row.concordance) == (
        713,
        pytest.approx(0.690042, abs=1e-6),
    )
    assert remission.test_proportional_hazards().first().log_statistic == pytest.approx(
        0.231513, abs=1e-6
    )


def test_proportional_hazards_statistics_are_null_when_all_events_are_tied(spark):
    model = COX_ESTIMATOR.fit(
        spark.createDataFrame(generate_survival_records(100, seed=12, n_ages=1))
    )
    assert collect_sorted_rows(model.test_proportional_hazards()) == [
        (name, *[None] * 6, False) for name in "xy"
    ]


def test_save_and_load_preserve_summary_and_predictions(remission, store):
    remission.save(store)
    loaded_model = CoxModel.load(store)
    assert_same_rows(loaded_model.summary(), remission.summary())
    patients_df = remission.training
    assert_same_rows(
        loaded_model.event_probability(patients_df, [2]),
        remission.event_probability(patients_df, [2]),
    )
    with pytest.raises(InputError, match="training rows"):
        loaded_model.test_proportional_hazards()


def test_estimator_works_in_spark_ml_pipeline(spark):
    rows = generate_survival_records(200, seed=1)
    df = spark.createDataFrame(rows)
    predictions = Pipeline(stages=[COX_ESTIMATOR]).fit(df).transform(df).toPandas()
    assert_allclose(
        predictions["partial_hazard"],
        brute_force.Cox(rows, ["x", "y"]).risk(predictions),
        rtol=1e-8,
    )


def test_fit_is_invariant_to_partitioning_and_covariate_shift_and_scale(
    spark, many_pieces
):
    rows = generate_survival_records(900, seed=2, n_ages=3)
    reference = brute_force.Cox(rows, ["x", "y"])
    model = COX_ESTIMATOR.fit(
        spark.createDataFrame(rows.assign(x=rows.x * 1e6, y=rows.y + 1e5)).repartition(
            17
        )
    )
    assert_allclose(model.coefficients * [1e6, 1], reference.coef, rtol=1e-8)
    assert model.inference.log_likelihood == pytest.approx(
        reference.log_likelihood, rel=1e-11
    )


def test_fit_converges_on_rare_strong_effect_despite_initial_overshoot(spark):
    rows = generate_survival_records(2_000, seed=3, n_ages=50).assign(y=0)
    rows["age"] += np.linspace(0, 0.9, len(rows))
    rows.loc[:3, ["age", "is_default", "y"]] = [
        [0.5, 1, 1],
        [0.6, 1, 1],
        [0.7, 1, 1],
        [1.05, 1, 1],
    ]
    model = COX_ESTIMATOR.fit(spark.createDataFrame(rows))
    x = rows[["x", "y"]].to_numpy()
    _, gradient, _, _ = brute_force.efron_partial_likelihood(
        rows.age.to_numpy(), rows.is_default.to_numpy() == 1, x, model.coefficients
    )
    assert_allclose(gradient, 0, atol=1e-8)


@pytest.mark.parametrize(
    ("change", "error", "message"),
    [
        (lambda df: df.withColumn("is_default", lit(0)), FitError, "no events"),
        (lambda df: df.limit(0), FitError, "no events"),
        (lambda df: df.withColumn("y", lit(0.1)), FitError, "singular"),
        (lambda df: df.withColumn("y", 3 * col("x") + 1), FitError, "singular"),
        (lambda df: df.withColumn("y", col("is_default")), FitError, "no convergence"),
        (
            lambda df: df.withColumn("y", nullif("y", lit(2))),
            InputError,
            "values in: y",
        ),
        (
            lambda df: df.withColumn("is_default", col("y")),
            InputError,
            "values in: is_default",
        ),
    ],
)
def test_fit_raises_on_degenerate_or_invalid_input(spark, change, error, message):
    with pytest.raises(error, match=message):
        COX_ESTIMATOR.fit(
            change(spark.createDataFrame(generate_survival_records(80, seed=4)))
        )


def test_supplied_coefficients_must_match_covariates(spark):
    with pytest.raises(InputError, match="one coefficient for each of: x, y"):
        COX_ESTIMATOR.with_coefficients(
            spark.createDataFrame(generate_survival_records(5, seed=4)),
            {"x": 1.0, "z": 2.0},
        )


def test_fit_by_group_handles_varied_sizes_and_returns_nulls_for_degenerate_groups(
    spark, many_pieces
):
    groups = {
        1: generate_survival_records(400, seed=5),
        2: generate_survival_records(60, seed=6),
        3: generate_survival_records(8, seed=7),
        4: generate_survival_records(60, seed=8).assign(y=1),
        5: generate_survival_records(60, seed=9).assign(y=lambda rows: rows.is_default),
        6: generate_survival_records(300, seed=10).assign(y=1),
    }
    df = spark.createDataFrame(
        pd.concat(
            [
                group_rows.assign(group=group_id)
                for group_id, group_rows in groups.items()
            ]
        )
    )
    fits = (
        fit_by_group(df, COX_ESTIMATOR, "group", min_events=10)
        .toPandas()
        .sort_values("covariate")
        .groupby("group")
    )
    for group_id, group_rows in groups.items():
        fit = fits.get_group(group_id)
        assert list(fit.n_rows) == [len(group_rows)] * 2
        if group_id in (1, 2):
            reference = brute_force.Cox(group_rows, ["x", "y"])
            assert_allclose(
                [fit.coef, fit.se], [reference.coef, reference.se], rtol=1e-7
            )
        else:
            assert fit.coef.isna().all() and fit.se.isna().all()


def compute_sweep_and_reference(
    rows: pd.DataFrame, beta: np.ndarray, split_indices: list[int]
):
    matrix = rows.sort_values(["age", "is_default"], ascending=[False, True]).to_numpy(
        dtype=float
    )
    accumulator = efron.LikelihoodAccumulator(beta, matrix[:, 2:].mean(axis=0))
    for block in filter(len, np.split(matrix, sorted(split_indices))):
        accumulator.add(block)
    accumulator.close()
    return accumulator.total, brute_force.efron_partial_likelihood(
        matrix[:, 0], matrix[:, 1] == 1, matrix[:, 2:], beta
    )


@settings(deadline=None, max_examples=200, database=None)
@given(
    st.integers(1, 40),
    st.integers(0, 999),
    st.integers(1, 6),
    st.lists(st.integers(0, 40), max_size=8),
)
def test_likelihood_is_independent_of_block_boundaries(
    n_rows, seed, n_ages, split_indices
):
    rows = generate_survival_records(n_rows, seed, n_ages)
    total, (log_likelihood, gradient, information, _) = compute_sweep_and_reference(
        rows, np.array([0.8, -0.5]), split_indices
    )
    assert_allclose(
        total.to_vector(),
        np.r_[log_likelihood, gradient, information.ravel()],
        atol=1e-10,
    )


@settings(deadline=None, max_examples=200, database=None)
@given(
    st.integers(0, 999),
    st.dictionaries(
        st.integers(0, 29),
        st.sampled_from([-3e3, -90.0, 70.0, 1e3, 2e3]),
        min_size=1,
        max_size=4,
    ),
    st.lists(st.integers(0, 30), max_size=5),
)
def test_partitioned_likelihood_is_numerically_stable_with_extreme_risks(
    seed, outliers, split_indices
):
    matrix = (
        generate_survival_records(30, seed, n_ages=6)
        .sort_values(["age", "is_default"], ascending=[False, True])
        .to_numpy(float)
    )
    matrix[list(outliers), 2] = list(outliers.values())
    beta, centres = np.array([0.8, -0.5]), np.zeros(2)
    global_acc = efron.LikelihoodAccumulator(beta, centres)
    prefix_moments = efron.Moments.zero(2)
    for block in filter(len, np.split(matrix, sorted(split_indices))):
        partition_acc = efron.LikelihoodAccumulator(beta, centres, prefix_moments)
        partition_acc.add(block)
        partition_acc.close(keep_ends=True)
        global_acc.add_partition(partition_acc.to_vector())
        prefix_moments += efron.Moments.of(
            *efron.centre_covariates(block, beta, centres)
        )
    global_acc.close()
    log_likelihood, gradient, information = (
        brute_force.efron_partial_likelihood_log_space(
            matrix[:, 0], matrix[:, 1] == 1, matrix[:, 2:], beta
        )
    )
    assert_allclose(
        global_acc.total.to_vector(),
        np.r_[log_likelihood, gradient, information.ravel()],
        rtol=1e-8,
        atol=1e-6,
    )


@pytest.mark.parametrize("extreme", [2e3, 1e12])
def test_outlier_outside_all_risk_sets_does_not_affect_fit(spark, extreme):
    rows = generate_survival_records(400, seed=13)
    reference = brute_force.Cox(rows, ["x", "y"])
    outlier = pd.DataFrame({"age": [0.001], "is_default": 0, "x": extreme, "y": 1})
    with_outlier_df = spark.createDataFrame(pd.concat([rows, outlier]))
    model = COX_ESTIMATOR.fit(with_outlier_df)
    assert_allclose(model.coefficients, reference.coef, rtol=1e-8)
    assert_allclose(model.inference.covariance, reference.covariance, rtol=1e-8)
    grouped_fit_df = fit_by_group(
        with_outlier_df.withColumn("group", lit(1)),
        COX_ESTIMATOR,
        "group",
        min_events=1,
    )
    assert_allclose(
        [row.coef for row in grouped_fit_df.orderBy("covariate").collect()],
        reference.coef,
        rtol=1e-8,
    )
    if extreme < 1e6:
        assert model.calibration(5).toPandas().expected_events.sum(
            skipna=False
        ) == pytest.approx(rows.is_default.sum())
        assert np.isfinite(
            model.schoenfeld_residuals().toPandas().select_dtypes(float)
        ).all(axis=None)


def test_fit_converges_when_earliest_event_is_outlier(spark, many_pieces):
    rows = pd.concat(
        [
            generate_survival_records(300, seed=14),
            pd.DataFrame({"age": [0.5], "is_default": 1, "x": 2e3, "y": 1}),
        ]
    )
    model = COX_ESTIMATOR.fit(spark.createDataFrame(rows))
    durations = rows.age.to_numpy()
    events = rows.is_default.to_numpy() == 1
    x = rows[["x", "y"]].to_numpy()
    _, gradient, information = brute_force.efron_partial_likelihood_log_space(
        durations, events, x, model.coefficients
    )
    assert_allclose(gradient, 0, atol=1e-7)
    assert_allclose(model.inference.covariance, np.linalg.inv(information), rtol=1e-8)
    assert model.calibration(5).toPandas().expected_events.sum(
        skipna=False
    ) == pytest.approx(events.sum())


@pytest.mark.parametrize("event_share", [0.3, 1.0])
def test_closed_form_sum_matches_reference_for_large_tie_group(event_share):
    rows = generate_survival_records(15_000, seed=11, n_ages=1)
    rows["is_default"] = (np.arange(len(rows)) < event_share * len(rows)).astype(int)
    assert rows.is_default.sum() > efron.MAX_EXACT_TERMS
    total, (log_likelihood, gradient, information, _) = compute_sweep_and_reference(
        rows, np.array([0.8, -0.5]), [5_000, 14_000]
    )
    assert_allclose(
        total.to_vector(),
        np.r_[log_likelihood, gradient, information.ravel()],
        rtol=1e-11,
        atol=1e-7,
    )


@pytest.mark.parametrize(
    ("statistic", "degrees", "tail"),
    [
        (3.841458820694124, 1, 0.05),
        (16.918977604620448, 9, 0.05),
        (3, 2, math.exp(-1.5)),
        (0, 9, 1),
        (1_500, 9, 0),
    ],
)
def test_chi_squared_tail_probabilities(statistic, degrees, tail):
    assert chi_squared_tail(statistic, degrees) == pytest.approx(tail, rel=1e-10, abs=0)
