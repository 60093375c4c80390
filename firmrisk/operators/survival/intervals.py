"""Cox regression with time-varying covariates in start-stop format (Andersen and Gill 1982)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from firmrisk.operators.blocks import SINGLE_MODEL_ID
from firmrisk.operators.newton import NewtonSearch
from firmrisk.operators.panel import require_features
from firmrisk.operators.survival.likelihood import RiskSets
from firmrisk.session import create_small_dataframe

EFFECT_SCHEMA = "covariate string, coef double, se double, hazard_ratio double, n_rows bigint, n_events bigint"


def fit_intervals(
    df: DataFrame, start: str, stop: str, event: str, covariates: Sequence[str]
) -> DataFrame:
    """Fit the model and return each covariate's `coef`, `se` and `hazard_ratio`, with row and event counts.

    A row is at risk over (`start`, `stop`], and its event, if any, occurs at `stop`. Ties are handled
    by Efron's method. Raises in the same cases as `CoxRegression.fit`, and on an empty interval.
    """
    require_features(covariates, outcomes=[start, stop, event])
    risk_sets = RiskSets(df, stop, event, covariates, entry=start)
    solver = risk_sets.maximize().get(SINGLE_MODEL_ID) or NewtonSearch.without_rows()
    solver.require_success("Cox model")
    effects = zip(
        covariates,
        solver.point,
        np.sqrt(np.diag(solver.covariance())),
        np.exp(solver.point),
    )
    counts = (risk_sets.n_rows[SINGLE_MODEL_ID], risk_sets.n_events[SINGLE_MODEL_ID])
    return create_small_dataframe(
        df.sparkSession, [(*effect, *counts) for effect in effects], EFFECT_SCHEMA
    )
