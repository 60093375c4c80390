"""Fit multiple Cox models at once, one per group or one per cross-validation fold."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    when,
)

from firmrisk.functions.columns import stack
from firmrisk.functions.numbers import linear_score
from firmrisk.operators.blocks import ColumnMoments, to_matrix
from firmrisk.operators.joins import lookup_join
from firmrisk.operators.newton import NewtonSearch
from firmrisk.operators.survival.concordance import concordance
from firmrisk.operators.survival.cox import CoxRegression
from firmrisk.operators.survival.efron import LikelihoodAccumulator
from firmrisk.session import materialize, chunk_count, create_small_dataframe, task_rows

ESTIMATE_SCHEMA = "model bigint, covariate string, coef double, se double"


def fit_by_group(
    df: DataFrame, estimator: CoxRegression, group_col: str, min_events: int
) -> DataFrame:
    """Fit one Cox model per value of the integer column `group_col`.

    Returns one row per group and `covariate` with `n_rows`, `n_events`, `coef` and its standard
    error `se`. A group with fewer than `min_events` events or no unique finite maximum gets null
    estimates without affecting other groups. Groups no larger than the average task size are each
    fitted within a single task, which scales to any number of groups. The few larger groups are
    fitted together in shared distributed passes.
    """
    spark = df.sparkSession
    keyed_df = df.filter(isnotnull(group_col))
    group_sizes = materialize(
        keyed_df.groupBy(group_col).agg(
            count("*").alias("n_rows"),
            count_if(col(estimator.event) == 1).alias("n_events"),
        )
    )
    [(n_rows,)] = group_sizes.agg(coalesce(F.sum("n_rows"), lit(0))).collect()
    eligible_groups = group_sizes.filter(col("n_events") >= min_events)
    fits_in_task = col("n_rows") <= min(
        n_rows / chunk_count(spark, n_rows), task_rows(spark)
    )
    small_groups, large_groups = (
        eligible_groups.filter(condition).select(group_col)
        for condition in (fits_in_task, ~fits_in_task)
    )

    estimates = _fit_in_tasks(
        lookup_join(keyed_df, small_groups, [group_col], "left_semi"),
        estimator,
        group_col,
    )
    if not large_groups.isEmpty():
        solvers = estimator.risk_sets(
            lookup_join(keyed_df, large_groups, [group_col], "left_semi"), by=group_col
        ).maximize()
        estimate_rows = [
            row
            for model_id, solver in solvers.items()
            for row in _build_estimate_rows(model_id, estimator.covariates, solver)
        ]
        estimates = estimates.union(
            create_small_dataframe(spark, estimate_rows, ESTIMATE_SCHEMA)
        )

    group_covariates = group_sizes.withColumns(
        {
            "model": col(group_col).cast("bigint"),
            "covariate": explode(lit(estimator.covariates)),
        }
    )
    joined = group_covariates.join(estimates, ["model", "covariate"], "left")
    return joined.select(group_col, "covariate", "n_rows", "n_events", "coef", "se")


def _build_estimate_rows(
    model_id: int, covariates: Sequence[str], solver: NewtonSearch
) -> list[tuple]:
    if solver.failure:
        return []
    standard_errors = np.sqrt(np.diag(solver.covariance()))
    return [
        (model_id, *estimate)
        for estimate in zip(covariates, solver.point, standard_errors)
    ]


def _fit_in_tasks(df: DataFrame, estimator: CoxRegression, group_col: str) -> DataFrame:
    covariates = estimator.covariates
    columns = [estimator.duration, estimator.event, *estimator.covariates]
    schema = pa.schema(
        {
            "model": pa.int64(),
            "covariate": pa.string(),
            "coef": pa.float64(),
            "se": pa.float64(),
        }
    )

    def fit_group(table: pa.Table) -> pa.Table:
        matrix = to_matrix(table, columns)
        matrix = matrix[np.lexsort((matrix[:, 1], -matrix[:, 0]))]
        with np.errstate(all="ignore"):
            moments = ColumnMoments.of(matrix[:, 2:])
            solver = NewtonSearch(moments.units, np.count_nonzero(matrix[:, 1] == 1))
            while solver.running:
                accumulator = LikelihoodAccumulator(solver.point, moments.centres)
                accumulator.add(matrix)
                accumulator.close()
                solver.update(accumulator.total)
        estimate_rows = _build_estimate_rows(
            table[group_col][0].as_py(), covariates, solver
        )
        return pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in estimate_rows], schema
        )

    return (
        df.select(group_col, *columns)
        .groupBy(group_col)
        .applyInArrow(fit_group, ESTIMATE_SCHEMA)
    )


def cross_validate(
    df: DataFrame, estimator: CoxRegression, fold_col: str, n_folds: int
) -> DataFrame:
    """Cross-validate a Cox model and return the train and test row counts and concordance per `fold`.

    `fold_col` holds zero-based fold ids; rows where it is null are always used for training. All
    folds are fitted in the same passes and scored in a single concordance computation.
    """
    folds_df = df.withColumnRenamed(fold_col, "_own_fold")
    is_held_out = col("_own_fold").eqNullSafe(col("fold"))
    train_df = folds_df.withColumn("fold", explode(lit(list(range(n_folds))))).filter(
        ~is_held_out
    )
    solvers = estimator.risk_sets(train_df, by="fold").maximize()

    fold_risks = []
    for fold_id in range(n_folds):
        solver = solvers.get(fold_id) or NewtonSearch.without_rows()
        solver.require_success(f"Cox model of fold {fold_id}")
        fold_risks.append(
            {"fold": fold_id, "_risk": linear_score(estimator.covariates, solver.point)}
        )
    scored_df = folds_df.select(
        estimator.duration, estimator.event, "_own_fold", stack(fold_risks)
    ).withColumn("is_test", is_held_out)
    split_metrics = concordance(
        scored_df,
        estimator.duration,
        estimator.event,
        col("_risk"),
        by=["fold", "is_test"],
    )

    def get_split_metric(is_test: bool, metric: str) -> Column:
        return F.max(when(col("is_test") == is_test, col(metric)))

    return split_metrics.groupBy("fold").agg(
        get_split_metric(False, "n_rows").alias("n_train"),
        coalesce(get_split_metric(True, "n_rows"), lit(0)).alias("n_test"),
        get_split_metric(False, "concordance").alias("train_concordance"),
        get_split_metric(True, "concordance").alias("test_concordance"),
    )
