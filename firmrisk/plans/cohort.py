"""Survival analysis of the pooled cohort: life tables, Cox model fitting, and scoring with fixed coefficients."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from firmrisk.functions.columns import all_of
from firmrisk.functions.draws import hashed_fold, hashed_split
from firmrisk.functions.numbers import as_bigint, is_binary, is_finite
from firmrisk.operators.ordering import top_k
from firmrisk.operators.survival import grouped, life_tables
from firmrisk.operators.survival.concordance_estimate import approximate_concordance
from firmrisk.operators.survival.cox import CoxModel, CoxRegression
from firmrisk.plans.settings import DEFAULT_SETTINGS, Settings
from firmrisk.schema import COHORT_COVARIATES
from firmrisk.sources.store import Store
from firmrisk.sources.tables import read_table

logger = logging.getLogger(__name__)

Coefficients = Mapping[str, float]
# Default Cox coefficients for the scoring jobs.
DEFAULT_COEFFICIENTS = MappingProxyType(
    {
        "competition": 0.15,
        "reporting_quality": 0.25,
        "reputation": 0.3,
        "sector": -0.01,
        "net_margin": -1.2,
        "return_on_assets": -1.8,
        "equity_ratio": -1.5,
        "cash_ratio": -0.4,
        "asset_turnover": -0.2,
    }
)


def filter_observed_records(cohort: DataFrame) -> DataFrame:
    """Keep records with a binary default flag and a positive, finite age."""
    return cohort.filter(is_binary("is_default") & (col("age") > 0) & is_finite("age"))


def filter_complete_records(cohort: DataFrame) -> DataFrame:
    """Keep observed records whose covariates are all finite."""
    return filter_observed_records(cohort).filter(
        all_of(map(is_finite, COHORT_COVARIATES))
    )


def with_split(records: DataFrame, settings: Settings) -> DataFrame:
    """Add a deterministic train/test `split` column by hashing the record ID."""
    return records.withColumn(
        "split", hashed_split("record_id", settings.test_share, settings.seed)
    )


def _read_observed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_observed_records(read_table(spark, data_dir, "cohort"))


def _read_complete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_complete_records(read_table(spark, data_dir, "cohort"))


def _build_cox_estimator(
    covariates: Sequence[str] = COHORT_COVARIATES,
) -> CoxRegression:
    return CoxRegression("age", "is_default", covariates)


def _fit_cox_model(spark: SparkSession, data_dir: str) -> CoxModel:
    return _build_cox_estimator().fit(_read_complete_records(spark, data_dir))


def _build_model_from_coefficients(
    spark: SparkSession, data_dir: str, coefficients: Coefficients
) -> CoxModel:
    return _build_cox_estimator().with_coefficients(
        _read_complete_records(spark, data_dir), coefficients
    )


def risk_set_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count defaulted, censored and at-risk records at each age."""
    return life_tables.risk_set_table(
        _read_observed_records(spark, data_dir), "age", "is_default"
    )


def kaplan_meier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve for the full cohort."""
    return life_tables.kaplan_meier(
        _read_observed_records(spark, data_dir), "age", "is_default"
    )


def kaplan_meier_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a Kaplan-Meier survival curve for each sector."""
    records = _read_observed_records(spark, data_dir).filter(isnotnull("sector"))
    return life_tables.kaplan_meier(records, "age", "is_default", by=["sector"])


def _fit_statistics(model: CoxModel, cohort: DataFrame) -> DataFrame:
    n_dropped = cohort.count() - model.inference.n_rows
    logger.info(
        "Fitted %d records and left out %d incomplete ones.",
        model.inference.n_rows,
        n_dropped,
    )
    statistics = model.fit_statistics()
    count_cols = statistics.columns[:2]
    metric_cols = statistics.columns[2:]
    return statistics.select(
        *count_cols, lit(n_dropped).cast("bigint").alias("n_dropped"), *metric_cols
    )


def cox_fit(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Fit the Cox model on the full cohort and save it for `CoxModel.load`.

    Writes `cox_model`, `cox_baseline` and `fit_statistics`, which includes the dropped record count.
    """
    model = _fit_cox_model(spark, data_dir)
    store = Store(spark, output)
    model.save(store)
    store.write(
        "fit_statistics", _fit_statistics(model, read_table(spark, data_dir, "cohort"))
    )
    return model.coefficient_table()


def cox_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the Cox model and return coefficients with standard errors, confidence intervals and significance."""
    return _fit_cox_model(spark, data_dir).summary()


def hazard_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the Cox model and return each covariate's hazard ratio with its confidence interval."""
    return cox_summary(spark, data_dir).select(
        "covariate", "hazard_ratio", "hazard_low", "hazard_high"
    )


def cox_fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the Cox model and return goodness-of-fit statistics relative to the null model."""
    return _fit_statistics(
        _fit_cox_model(spark, data_dir), read_table(spark, data_dir, "cohort")
    )


def ph_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the proportional hazards assumption for each covariate against log(age)."""
    tests = _fit_cox_model(spark, data_dir).test_proportional_hazards()
    return tests.select(
        "covariate",
        col("log_statistic").alias("statistic"),
        col("log_p").alias("p_value"),
    )


def check_ph_assumptions(
    spark: SparkSession, data_dir: str, significance: float = 0.05
) -> DataFrame:
    """Flag covariates that violate proportional hazards under the rank or Kaplan-Meier time transform."""
    return (
        _fit_cox_model(spark, data_dir)
        .test_proportional_hazards(significance)
        .drop("log_statistic", "log_p")
    )


def cox_by_sector(
    spark: SparkSession, data_dir: str, min_events: int = 40
) -> DataFrame:
    """Fit a Cox model for each sector with at least `min_events` defaults, to compare effects across sectors."""
    estimator = _build_cox_estimator(
        [name for name in COHORT_COVARIATES if name != "sector"]
    )
    return grouped.fit_by_group(
        _read_complete_records(spark, data_dir), estimator, "sector", min_events
    )


def cox_cross_validation(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    n_folds: int = 5,
) -> DataFrame:
    """Cross-validate the Cox model with folds grouped by firm, so each firm is held out once."""
    records = _read_complete_records(spark, data_dir).withColumn(
        "fold", hashed_fold("firm_id", n_folds, settings.seed)
    )
    return grouped.cross_validate(records, _build_cox_estimator(), "fold", n_folds)


def cox_likelihood(
    spark: SparkSession,
    data_dir: str,
    coefficients: Coefficients = DEFAULT_COEFFICIENTS,
) -> DataFrame:
    """Evaluate the partial log-likelihood and its derivatives at the given coefficients."""
    return _build_model_from_coefficients(spark, data_dir, coefficients).likelihood()


def schoenfeld_residuals(
    spark: SparkSession,
    data_dir: str,
    coefficients: Coefficients = DEFAULT_COEFFICIENTS,
) -> DataFrame:
    """Return raw and scaled Schoenfeld residuals for each default event and covariate."""
    residuals = _build_model_from_coefficients(
        spark, data_dir, coefficients
    ).schoenfeld_residuals()
    return residuals.select(
        "record_id", "covariate", "age", "residual", "scaled_residual"
    )


def partial_hazard(
    spark: SparkSession,
    data_dir: str,
    coefficients: Coefficients = DEFAULT_COEFFICIENTS,
) -> DataFrame:
    """Return each record's partial hazard, relative to a record with mean covariates."""
    model = _build_model_from_coefficients(spark, data_dir, coefficients)
    return model.transform(model.training).select(
        "record_id", "firm_id", "partial_hazard"
    )


def baseline_hazard(
    spark: SparkSession,
    data_dir: str,
    coefficients: Coefficients = DEFAULT_COEFFICIENTS,
) -> DataFrame:
    """Return the baseline hazard, cumulative hazard and survival by age, evaluated at the covariate means."""
    return _build_model_from_coefficients(spark, data_dir, coefficients).baseline


def survival_curves(
    spark: SparkSession,
    data_dir: str,
    coefficients: Coefficients = DEFAULT_COEFFICIENTS,
    ages: Sequence[int] = (1, 5, 10, 20, 50),
) -> DataFrame:
    """Predict each record's probability of surviving from founding to the given ages."""
    model = _build_model_from_coefficients(spark, data_dir, coefficients)
    return model.survival_at(model.training, ages).select(
        "record_id", col("time").alias("at_age"), "survival"
    )


def default_probability(
    spark: SparkSession,
    data_dir: str,
    coefficients: Coefficients = DEFAULT_COEFFICIENTS,
    horizons: Sequence[int] = (1, 3, 5),
) -> DataFrame:
    """Predict each non-defaulted record's probability of default within each horizon (in years)."""
    model = _build_model_from_coefficients(spark, data_dir, coefficients)
    probabilities = model.event_probability(
        model.training.filter(col("is_default") == 0), horizons
    )
    return probabilities.select(
        "record_id", "firm_id", "horizon", "probability", "beyond_data"
    )


def expected_survival(
    spark: SparkSession,
    data_dir: str,
    coefficients: Coefficients = DEFAULT_COEFFICIENTS,
) -> DataFrame:
    """Predict each record's expected survival time: the area under its survival curve over the observed ages."""
    model = _build_model_from_coefficients(spark, data_dir, coefficients)
    return model.expected_survival(model.training).select(
        "record_id", "firm_id", "expected_years"
    )


def approx_expected_survival(
    spark: SparkSession,
    data_dir: str,
    coefficients: Coefficients = DEFAULT_COEFFICIENTS,
    tolerance: float = 0.05,
) -> DataFrame:
    """Approximate each record's expected survival time to within `tolerance` years, at much lower compute cost."""
    model = _build_model_from_coefficients(spark, data_dir, coefficients)
    predictions = model.expected_survival(
        model.transform(model.training), tolerance=tolerance
    )
    return predictions.select("record_id", "partial_hazard", "expected_years")


def riskiest_top_k(
    spark: SparkSession,
    data_dir: str,
    coefficients: Coefficients = DEFAULT_COEFFICIENTS,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the test records with the shortest expected survival, using the training set's baseline hazard."""
    records = with_split(_read_complete_records(spark, data_dir), settings)
    model = _build_cox_estimator().with_coefficients(
        records.filter(col("split") == "train"), coefficients
    )
    predictions = model.expected_survival(records.filter(col("split") == "test"))
    candidates = predictions.select(
        "record_id", "firm_id", "age", "is_default", "expected_years"
    )
    return top_k(candidates, ["expected_years", "record_id"], settings.n_riskiest)


def concordance_index(
    spark: SparkSession,
    data_dir: str,
    coefficients: Coefficients = DEFAULT_COEFFICIENTS,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute the exact concordance index for the train and test splits.

    Fails if the pair count overflows a bigint; `CoxModel.concordance` returns it as a decimal.
    """
    model = _build_model_from_coefficients(spark, data_dir, coefficients)
    concordance = model.concordance(
        with_split(model.training, settings), by=["split"]
    ).drop("n_events")
    return concordance.withColumn("n_pairs", as_bigint("n_pairs"))


def approx_concordance_by_sector(
    spark: SparkSession,
    data_dir: str,
    coefficients: Coefficients = DEFAULT_COEFFICIENTS,
    tolerance: float = 0.005,
) -> DataFrame:
    """Approximate the concordance index for each sector, with error bounded by `tolerance`."""
    model = _build_model_from_coefficients(spark, data_dir, coefficients)
    records = model.training
    log_risk = model.log_risk()
    return approximate_concordance(
        records, "record_id", "age", "is_default", log_risk, ["sector"], tolerance
    )


def risk_quintile_defaults(
    spark: SparkSession,
    data_dir: str,
    coefficients: Coefficients = DEFAULT_COEFFICIENTS,
) -> DataFrame:
    """Backtest the coefficients by comparing observed and expected defaults in each risk quintile."""
    return _build_model_from_coefficients(spark, data_dir, coefficients).calibration(
        n_bins=5
    )
