"""Cox proportional hazards regression as a `pyspark.ml` estimator and model."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, exp, lit

from firmrisk.errors import FitError, InputError
from firmrisk.functions.numbers import linear_score
from firmrisk.functions.tails import chi_squared_tail, two_sided_normal_tail
from firmrisk.operators.blocks import SINGLE_MODEL_ID
from firmrisk.operators.newton import Evaluation, NewtonSearch
from firmrisk.operators.panel import require_features
from firmrisk.operators.survival import diagnostics, expectation, prediction
from firmrisk.operators.survival.concordance import concordance
from firmrisk.operators.survival.life_tables import baseline_hazard
from firmrisk.operators.survival.likelihood import RiskSets
from firmrisk.session import materialize, create_small_dataframe
from firmrisk.sources.store import Store

# Standard normal critical value for a two-sided 95% confidence interval.
Z_95 = 1.959964
SUMMARY_SCHEMA = (
    "covariate string, coef double, se double, coef_low double, coef_high double, hazard_ratio double, "
    "hazard_low double, hazard_high double, z double, p_value double, neg_log2_p double"
)
STATISTICS_SCHEMA = (
    "n_rows bigint, n_events bigint, log_likelihood double, null_log_likelihood double, "
    "partial_aic double, lr_statistic double, p_value double"
)
MODEL_SCHEMA = (
    "duration string, event string, covariates array<string>, coefficients array<double>, means array<double>, "
    "inference struct<covariance: array<array<double>>, n_rows: bigint, n_events: bigint, "
    "log_likelihood: double, null_log_likelihood: double>"
)


@dataclass(frozen=True)
class FitStatistics:
    """Covariance matrix, sample counts and log-likelihoods of a fitted model."""

    covariance: list[list[float]]
    n_rows: int
    n_events: int
    log_likelihood: float
    null_log_likelihood: float


class CoxRegression(Estimator):
    """Unpenalized Cox regression using Efron's method for ties. Each row is a separate subject.

    `fit` raises `InputError` on missing values. It raises `FitError` if there are no events, the
    information matrix is singular, or the likelihood has no finite maximum.
    """

    def __init__(self, duration: str, event: str, covariates: Sequence[str]):
        super().__init__()
        require_features(covariates, outcomes=[duration, event])
        self.duration = duration
        self.event = event
        self.covariates = list(covariates)

    def risk_sets(self, df: DataFrame, by: str | None = None) -> RiskSets:
        """Build the risk sets used to evaluate the likelihood."""
        return RiskSets(df, self.duration, self.event, self.covariates, by)

    def _fit(self, dataset: DataFrame) -> CoxModel:
        risk_sets = self.risk_sets(dataset)
        search = (
            risk_sets.maximize().get(SINGLE_MODEL_ID) or NewtonSearch.without_rows()
        )
        search.require_success("Cox model")
        inference = FitStatistics(
            search.covariance().tolist(),
            risk_sets.n_rows[SINGLE_MODEL_ID],
            risk_sets.n_events[SINGLE_MODEL_ID],
            search.best.log_likelihood,
            search.at_zero.log_likelihood,
        )
        return CoxModel(
            self,
            search.point,
            risk_sets.means[SINGLE_MODEL_ID],
            dataset,
            inference,
            risk_sets,
        )

    def with_coefficients(
        self, df: DataFrame, coefficients: Mapping[str, float]
    ) -> CoxModel:
        """Build a model from the given coefficients, using `df` for the covariate means and baseline."""
        if set(coefficients) != set(self.covariates):
            raise InputError(
                f"Give exactly one coefficient for each of: {', '.join(self.covariates)}."
            )
        [means] = df.agg(
            *[coalesce(avg(name), lit(0.0)) for name in self.covariates]
        ).collect()
        return CoxModel(
            self, [coefficients[name] for name in self.covariates], means, df
        )


class CoxModel(Model):
    """Coefficients and means, with everything that follows from them and the training rows."""

    def __init__(
        self,
        estimator: CoxRegression,
        coefficients: Sequence[float],
        means: Sequence[float],
        training_df: DataFrame | None,
        inference: FitStatistics | None = None,
        risk_sets: RiskSets | None = None,
    ):
        super().__init__()
        self.duration = estimator.duration
        self.event = estimator.event
        self.covariates = estimator.covariates
        self.coefficients = np.array(coefficients, dtype=float)
        self.means = np.array(means, dtype=float)
        self._training = training_df
        self._inference = inference
        self._risk_sets = risk_sets
        self._baseline: DataFrame | None = None

    @property
    def training(self) -> DataFrame:
        """The model's training data."""
        if self._training is None:
            raise InputError(
                "A reloaded model can score rows, but does not have its training rows."
            )
        return self._training

    @property
    def inference(self) -> FitStatistics:
        """The covariance matrix and log-likelihoods, available only for fitted models."""
        if self._inference is None:
            raise InputError("This model's coefficients were given, not fitted.")
        return self._inference

    @property
    def baseline(self) -> DataFrame:
        """The hazard, cumulative hazard and survival at each duration, evaluated at the covariate means."""
        if self._baseline is None:
            self._baseline = materialize(self._unstored_baseline())
        return self._baseline

    def _unstored_baseline(self) -> DataFrame:
        return baseline_hazard(self.training, self.duration, self.event, self.risk())

    @property
    def risk_sets(self) -> RiskSets:
        """The training rows, laid out once for the fit and all diagnostics."""
        if self._risk_sets is None:
            self._risk_sets = RiskSets(
                self.training, self.duration, self.event, self.covariates
            )
        return self._risk_sets

    def log_risk(self) -> Column:
        """Return the linear predictor, which is 0 at the covariate means."""
        return linear_score(self.covariates, self.coefficients, self.means)

    def risk(self) -> Column:
        """Return the partial hazard: the hazard relative to that at the covariate means."""
        return exp(self.log_risk())

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("partial_hazard", self.risk())

    def _table(self, rows: list[tuple], schema: str) -> DataFrame:
        spark = (
            self.baseline if self._training is None else self._training
        ).sparkSession
        return create_small_dataframe(spark, rows, schema)

    def coefficient_table(self) -> DataFrame:
        """Return the `coef` and `mean_value` of each covariate."""
        rows = list(zip(self.covariates, self.coefficients, self.means))
        return self._table(rows, "covariate string, coef double, mean_value double")

    def summary(self) -> DataFrame:
        """Return each coefficient with its standard error, 95% confidence interval, hazard ratio and p-value."""
        rows = []
        for name, coef, se in zip(
            self.covariates,
            self.coefficients,
            np.sqrt(np.diag(self.inference.covariance)),
        ):
            ci_lower = coef - Z_95 * se
            ci_upper = coef + Z_95 * se
            p_value = two_sided_normal_tail(coef / se)
            neg_log2_p = -math.log2(p_value) if p_value else None
            rows.append(
                (
                    name,
                    coef,
                    se,
                    ci_lower,
                    ci_upper,
                    *np.exp([coef, ci_lower, ci_upper]),
                    coef / se,
                    p_value,
                    neg_log2_p,
                )
            )
        return self._table(rows, SUMMARY_SCHEMA)

    def fit_statistics(self) -> DataFrame:
        """Return a single row with the log-likelihood, partial AIC and likelihood-ratio test."""
        stats, dof = self.inference, len(self.covariates)
        lr_statistic = max(2 * (stats.log_likelihood - stats.null_log_likelihood), 0.0)
        fit_metrics = (
            stats.log_likelihood,
            stats.null_log_likelihood,
            2 * dof - 2 * stats.log_likelihood,
        )
        row = (
            stats.n_rows,
            stats.n_events,
            *fit_metrics,
            lr_statistic,
            chi_squared_tail(lr_statistic, dof),
        )
        return self._table([row], STATISTICS_SCHEMA)

    def likelihood(self) -> DataFrame:
        """The training rows' `log_likelihood`, `gradient` and `information`, per pair of covariates."""
        evaluations = self.risk_sets.evaluate({SINGLE_MODEL_ID: self.coefficients})
        result = evaluations.get(SINGLE_MODEL_ID, Evaluation.zero(len(self.covariates)))
        rows = [
            (
                name,
                other,
                result.log_likelihood,
                result.gradient[i],
                (result.information[i, j] + result.information[j, i]) / 2,
            )
            for i, name in enumerate(self.covariates)
            for j, other in enumerate(self.covariates)
        ]
        return self._table(
            rows,
            "covariate string, other_covariate string, log_likelihood double, gradient double, information double",
        )

    def schoenfeld_residuals(self) -> DataFrame:
        """Return the raw and scaled Schoenfeld residuals for each training event and covariate."""
        expected_df, evaluation = self.risk_sets.expected_covariates(self.coefficients)
        n_events = self.risk_sets.n_events.get(SINGLE_MODEL_ID, 0)
        if n_events and np.linalg.matrix_rank(evaluation.information) < len(
            self.covariates
        ):
            raise FitError(
                "Cannot scale the residuals: the information matrix is singular."
            )
        scaling_matrix = n_events * np.linalg.pinv(evaluation.information, rcond=0)
        events_df = self.training.filter(col(self.event) == 1)
        return diagnostics.schoenfeld_residuals(
            events_df, self.duration, self.covariates, expected_df, scaling_matrix
        )

    def test_proportional_hazards(self, significance: float = 0.05) -> DataFrame:
        """Return each covariate's test statistic and p-value on three time scales, plus a `violated` flag."""
        covariance = np.array(self.inference.covariance)
        expected_df, _ = self.risk_sets.expected_covariates(self.coefficients)
        return diagnostics.proportional_hazards_tests(
            self.training,
            self.duration,
            self.event,
            self.covariates,
            expected_df,
            covariance,
            significance,
        )

    def concordance(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Compute Harrell's concordance index for this model's risk scores on `df`."""
        return concordance(df, self.duration, self.event, self.log_risk(), by)

    def survival_at(self, df: DataFrame, times: Sequence[float]) -> DataFrame:
        """Predict each record's `survival` probability at each `time`."""
        return prediction.survival_at(
            df, self.risk(), self.baseline, self.duration, times
        )

    def event_probability(self, df: DataFrame, horizons: Sequence[float]) -> DataFrame:
        """Predict each record's event `probability` within each `horizon` after its observed duration."""
        return prediction.event_probability(
            df, self.risk(), self.baseline, self.duration, horizons
        )

    def expected_survival(
        self, df: DataFrame, output_col: str = "expected_years", tolerance: float = 0.0
    ) -> DataFrame:
        """Add a column with the area under each record's survival curve, accurate to `tolerance`."""
        return expectation.expected_survival(
            df, self.log_risk(), self.baseline, self.duration, output_col, tolerance
        )

    def calibration(self, n_bins: int) -> DataFrame:
        """The training rows' observed and expected events, by equal-frequency bin of their risk."""
        training_df, risk = self.training, self.risk()
        return prediction.calibration_table(
            training_df, risk, self.baseline, self.duration, self.event, n_bins
        )

    def save(self, store: Store) -> None:
        """Write the `cox_baseline` and `cox_model` tables, which hold everything needed for scoring."""
        baseline = (
            self._unstored_baseline() if self._baseline is None else self._baseline
        )
        self._baseline = store.write("cox_baseline", baseline)
        inference = asdict(self._inference) if self._inference else None
        row = (
            self.duration,
            self.event,
            self.covariates,
            self.coefficients.tolist(),
            self.means.tolist(),
            inference,
        )
        store.write("cox_model", self._table([row], MODEL_SCHEMA))

    @classmethod
    def load(cls, store: Store, training_df: DataFrame | None = None) -> CoxModel:
        """Load a model written by `save`. `training_df` is only required for diagnostics."""
        [row] = store.read("cox_model").collect()
        inference = FitStatistics(**row.inference.asDict()) if row.inference else None
        estimator = CoxRegression(row.duration, row.event, row.covariates)
        model = cls(estimator, row.coefficients, row.means, training_df, inference)
        model._baseline = store.read("cox_baseline")
        return model
