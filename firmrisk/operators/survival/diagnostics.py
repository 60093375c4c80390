"""Schoenfeld residuals and proportional hazards tests (Grambsch and Therneau 1994).

`expected_df` is the table returned by `likelihood.RiskSets.expected_covariates`, and `covariance`
is the inverse of the information matrix at the same coefficients.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, least, lit, log, when

from firmrisk.functions.columns import stack
from firmrisk.functions.numbers import linear_score
from firmrisk.functions.tails import chi_squared_tail
from firmrisk.operators.joins import lookup_join
from firmrisk.operators.survival.life_tables import life_table
from firmrisk.session import create_small_dataframe

TIME_SCALES = ("log", "rank", "km")
TEST_SCHEMA = "covariate string, " + ", ".join(
    f"{scale}_statistic double, {scale}_p double" for scale in TIME_SCALES
)


def schoenfeld_residuals(
    events_df: DataFrame,
    duration_col: str,
    covariates: Sequence[str],
    expected_df: DataFrame,
    scaling_matrix: np.ndarray,
) -> DataFrame:
    """Return one row per event and `covariate` with its `residual`, both raw and scaled by `scaling_matrix`."""
    passthrough_cols = [name for name in events_df.columns if name not in covariates]
    residuals = lookup_join(events_df, expected_df, [duration_col]).select(
        *passthrough_cols,
        *[(col(name) - col(f"expected_{name}")).alias(name) for name in covariates],
    )
    unpivot_expr = stack(
        {
            "covariate": name,
            "residual": col(name),
            "scaled_residual": linear_score(covariates, weights),
        }
        for name, weights in zip(covariates, scaling_matrix)
    )
    return residuals.select(*passthrough_cols, unpivot_expr)


def proportional_hazards_tests(
    df: DataFrame,
    duration_col: str,
    event_col: str,
    covariates: Sequence[str],
    expected_df: DataFrame,
    covariance: np.ndarray,
    significance: float,
) -> DataFrame:
    """Test each covariate's scaled residuals for a trend in log time, event rank and 1 - survival.

    A covariate is flagged as `violated` if the rank or Kaplan-Meier test is significant. Tied events
    get their mean rank, so results do not depend on row order. Statistics are null if all events
    have the same duration.
    """
    observed_sums = [
        F.sum(when(col(event_col) == 1, col(name).cast("double"))).alias(name)
        for name in covariates
    ]
    ties_df = life_table(df, duration_col, event_col, extra=observed_sums).join(
        expected_df, duration_col
    )
    sums = _sums_over_events(ties_df, duration_col, covariates)

    results = {"covariate": covariates}
    for scale in TIME_SCALES:
        if sums.n_ties > 1:
            results[f"{scale}_statistic"] = _trend_statistics(
                sums[scale], sums["constant"], covariance
            )
            results[f"{scale}_p"] = [
                chi_squared_tail(statistic)
                for statistic in results[f"{scale}_statistic"]
            ]
        else:
            results[f"{scale}_statistic"] = results[f"{scale}_p"] = [None] * len(
                covariates
            )
    violated = coalesce(least("rank_p", "km_p") <= significance, lit(False))
    return create_small_dataframe(
        df.sparkSession, zip(*results.values()), TEST_SCHEMA
    ).withColumn("violated", violated)


def _sums_over_events(
    ties_df: DataFrame, duration_col: str, covariates: Sequence[str]
) -> Row:
    """Sum time, time^2 and time * residual over events, for each time scale and a constant scale."""
    n_tied = col("n_events")
    residuals = [col(name) - n_tied * col(f"expected_{name}") for name in covariates]
    time_transforms = {
        "log": log(duration_col),
        "rank": col("events_so_far") - (n_tied - 1) / 2,
        "km": 1 - col("survival"),
        "constant": lit(1.0),
    }
    sums = [
        array(
            *[F.sum(time * factor) for factor in (n_tied, n_tied * time, *residuals)]
        ).alias(scale)
        for scale, time in time_transforms.items()
    ]
    [row] = ties_df.agg(count("*").alias("n_ties"), *sums).collect()
    return row


def _trend_statistics(
    time_weighted_sums: list[float],
    unweighted_sums: list[float],
    covariance: np.ndarray,
) -> list[float]:
    """Compute the trend test statistics from the sums of time, time^2 and time * residual over events."""
    (time_sum, time_sq_sum, *products), (n_events, _, *residual_sums) = (
        time_weighted_sums,
        unweighted_sums,
    )
    mean_time = time_sum / n_events
    trend = covariance @ (np.array(products) - mean_time * np.array(residual_sums))
    return (
        n_events
        * trend**2
        / (np.diag(covariance) * (time_sq_sum - mean_time * time_sum))
    ).tolist()
