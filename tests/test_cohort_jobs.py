"""Test cohort jobs that cannot be expressed in SQL against NumPy references and their error bounds."""

import hashlib
import math

import numpy as np
from numpy.testing import assert_allclose

from firmrisk.operators.survival.cox import CoxModel
from firmrisk.plans import cohort, cohort_sql
from firmrisk.schema import COHORT_COVARIATES
from tests import brute_force
from tests.support import index_by_covariate, load_complete_cohort, run_sql


def test_cox_fit_saves_model_and_statistics(spark, tables, store):
    cohort_pdf = load_complete_cohort(tables)
    reference_model = brute_force.Cox(cohort_pdf, COHORT_COVARIATES)
    fit = index_by_covariate(
        cohort.cox_fit(spark, tables, store.folder), COHORT_COVARIATES
    )
    assert_allclose(
        [fit.coef, fit.mean_value],
        [reference_model.coef, reference_model.means],
        rtol=1e-8,
    )

    loaded_model = CoxModel.load(store)
    assert_allclose(
        loaded_model.inference.covariance, reference_model.covariance, rtol=1e-6
    )
    assert_allclose(
        loaded_model.baseline.orderBy("age").toPandas().cumulative_hazard,
        reference_model.cumulative,
        rtol=1e-8,
    )
    [statistics] = store.read("fit_statistics").collect()
    assert statistics.n_dropped == run_sql(tables, "FROM cohort").num_rows - len(
        cohort_pdf
    )


def test_cox_summaries_match_reference(spark, data_dir):
    cohort_pdf = load_complete_cohort(data_dir)
    reference_model = brute_force.Cox(cohort_pdf, COHORT_COVARIATES)
    summary = index_by_covariate(cohort.cox_summary(spark, data_dir), COHORT_COVARIATES)
    coef_with_ci = [
        reference_model.coef,
        reference_model.coef - 1.959964 * reference_model.se,
        reference_model.coef + 1.959964 * reference_model.se,
    ]
    p_values = [
        math.erfc(abs(z) / math.sqrt(2))
        for z in reference_model.coef / reference_model.se
    ]
    expected = [
        reference_model.coef,
        reference_model.se,
        *coef_with_ci[1:],
        *np.exp(coef_with_ci),
        reference_model.coef / reference_model.se,
        p_values,
        -np.log2(p_values),
    ]
    assert_allclose(summary.to_numpy().T, expected, rtol=1e-7)
    assert_allclose(
        index_by_covariate(cohort.hazard_ratios(spark, data_dir), COHORT_COVARIATES).T,
        np.exp(coef_with_ci),
        rtol=1e-8,
    )

    [statistics] = cohort.cox_fit_statistics(spark, data_dir).collect()
    full_loglik = reference_model.log_likelihood
    null_loglik = reference_model.null_log_likelihood
    assert statistics[:2] == (len(cohort_pdf), cohort_pdf.is_default.sum())
    assert_allclose(
        statistics[3:7],
        [
            full_loglik,
            null_loglik,
            18 - 2 * full_loglik,
            2 * (full_loglik - null_loglik),
        ],
        rtol=1e-10,
    )
    assert 0 < statistics.p_value < 1e-10


def test_proportional_hazards(spark, tables):
    reference_model = brute_force.Cox(load_complete_cohort(tables), COHORT_COVARIATES)
    log_time_results = index_by_covariate(
        cohort.ph_test(spark, tables), COHORT_COVARIATES
    )
    assert_allclose(
        log_time_results.statistic, reference_model.hazard_statistic("log"), rtol=1e-6
    )
    assert_allclose(
        log_time_results.p_value,
        [
            math.erfc(math.sqrt(statistic / 2))
            for statistic in log_time_results.statistic
        ],
    )

    ph_checks = index_by_covariate(
        cohort.check_ph_assumptions(spark, tables), COHORT_COVARIATES
    )
    assert_allclose(
        ph_checks.rank_statistic, reference_model.hazard_statistic("rank"), rtol=1e-6
    )
    assert_allclose(
        ph_checks.km_statistic, reference_model.hazard_statistic("km"), rtol=1e-6
    )
    assert list(ph_checks.violated) == list(
        (ph_checks.rank_p <= 0.05) | (ph_checks.km_p <= 0.05)
    )


def test_cox_by_sector_matches_reference(spark, tables):
    covariates = [name for name in COHORT_COVARIATES if name != "sector"]
    fits = cohort.cox_by_sector(spark, tables).toPandas()
    sector_groups = load_complete_cohort(tables).groupby("sector")
    assert len(fits) == len(covariates) * len(sector_groups)
    for sector, sector_pdf in sector_groups:
        fit = fits[fits.sector == sector].set_index("covariate").loc[covariates]
        assert set(zip(fit.n_rows, fit.n_events)) == {
            (len(sector_pdf), sector_pdf.is_default.sum())
        }
        if sector_pdf.is_default.sum() < 40:
            assert fit.coef.isna().all() and fit.se.isna().all()
        else:
            reference_model = brute_force.Cox(sector_pdf, covariates)
            assert_allclose(
                [fit.coef, fit.se],
                [reference_model.coef, reference_model.se],
                rtol=1e-7,
            )


def test_cross_validation(spark, tables):
    cohort_pdf = load_complete_cohort(tables)
    folds = np.array(
        [
            (
                -1
                if math.isnan(firm_id)
                else int(hashlib.md5(b"42:%d" % firm_id).hexdigest()[:8], 16) % 5
            )
            for firm_id in cohort_pdf.firm_id
        ]
    )
    results = cohort.cox_cross_validation(spark, tables).orderBy("fold").collect()
    assert [result.fold for result in results] == list(range(5))
    for result in results:
        splits = cohort_pdf[folds != result.fold], cohort_pdf[folds == result.fold]
        reference_model = brute_force.Cox(splits[0], COHORT_COVARIATES)
        concordances = [
            brute_force.concordance(split, reference_model.risk(split))
            for split in splits
        ]
        assert_allclose(result[1:], [*map(len, splits), *concordances])


def test_approximate_expected_survival_is_within_tolerance(spark, tables):
    exact = run_sql(
        tables, f"{cohort_sql.EXPECTED_SURVIVAL} ORDER BY record_id"
    ).to_pandas()
    exact_hazards = run_sql(
        tables, f"{cohort_sql.PARTIAL_HAZARDS} ORDER BY record_id"
    ).to_pandas()
    approximate = (
        cohort.approx_expected_survival(spark, tables).orderBy("record_id").toPandas()
    )
    assert_allclose(approximate.expected_years, exact.expected_years, rtol=0, atol=0.05)
    assert_allclose(
        approximate.partial_hazard, exact_hazards.partial_hazard, rtol=1e-10
    )


def test_approximate_concordance_is_within_tolerance(spark, tables):
    exact = run_sql(
        tables, f"{cohort_sql.CONCORDANCE_BY_SECTOR} ORDER BY sector"
    ).to_pandas()
    approximate = (
        cohort.approx_concordance_by_sector(spark, tables).orderBy("sector").toPandas()
    )
    assert_allclose(approximate, exact, rtol=0, atol=0.005)
