"""Binary default classification: two baseline classifiers and evaluation metrics for external scorers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from firmrisk.errors import InputError
from firmrisk.functions.draws import hashed_split
from firmrisk.functions.numbers import is_binary
from firmrisk.operators import metrics
from firmrisk.operators.classifiers import Forest, Logistic
from firmrisk.operators.panel import join_latest, require_features
from firmrisk.plans.cohort import filter_complete_records, with_split
from firmrisk.plans.settings import DEFAULT_SETTINGS, Settings
from firmrisk.schema import COHORT_COVARIATES, ROW_ID_COLUMNS
from firmrisk.session import (
    concurrently,
    discarding_intermediates,
    materialize,
    row_count,
    create_small_dataframe,
)
from firmrisk.sources.store import Store
from firmrisk.sources.tables import read_table

COHORT_FEATURES = ("age", *COHORT_COVARIATES)
PREDICTION_COLUMNS = ("record_id", "split", "is_default", "probability", "prediction")
TUNING_SCHEMA = (
    "n_trees int, max_depth int, n_train bigint, n_holdout bigint, "
    "train_auc double, holdout_auc double, is_best boolean"
)


def _split_cohort(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    cohort_df = with_split(
        filter_complete_records(read_table(spark, data_dir, "cohort")), settings
    )
    return cohort_df, cohort_df.filter(col("split") == "train")


def random_forest(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    features: Sequence[str] = COHORT_FEATURES,
) -> DataFrame:
    """Train a random forest on the cohort's training split and score every record."""
    cohort_df, train_df = _split_cohort(spark, data_dir, settings)
    forest = Forest.fit(
        train_df, features, "is_default", ["record_id"], **settings.forest_options
    )
    return forest.transform(cohort_df).select(*PREDICTION_COLUMNS)


def class_probability(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the random forest's probability of default on the test split, for use in a ROC curve."""
    test_predictions = random_forest(spark, data_dir, settings).filter(
        col("split") == "test"
    )
    return test_predictions.select("record_id", "is_default", "probability")


def forest_tuning(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    features: Sequence[str] = COHORT_FEATURES,
    tree_counts: Sequence[int] = (20, 100),
    depths: Sequence[int] = (5, 10, 30),
) -> DataFrame:
    """Run a grid search over tree counts and depths, scored by ROC AUC on held-out firms.

    Ties are broken by fewest trees, then lowest depth. Writes the best model to `forest_model` and
    `forest_features`, and the grid search results to `forest_tuning`.
    """
    require_features(features, outcomes=["is_default"])
    if not (tree_counts and depths):
        raise InputError("Give at least one tree count and one depth.")
    split = hashed_split("firm_id", settings.test_share, settings.seed)
    cohort_df = materialize(
        filter_complete_records(read_table(spark, data_dir, "cohort")).withColumn(
            "split", split
        )
    )
    train_df = cohort_df.filter(col("split") == "train")
    split_sizes = (row_count(train_df), row_count(cohort_df) - row_count(train_df))

    def fit_and_evaluate(
        n_trees: int, max_depth: int
    ) -> tuple[Forest, dict[str, float]]:
        options = replace(settings, n_trees=n_trees, max_depth=max_depth).forest_options
        forest = Forest.fit(train_df, features, "is_default", ["record_id"], **options)
        with discarding_intermediates(spark):
            auc_df = metrics.roc_auc(
                forest.transform(cohort_df), "is_default", "probability", by=["split"]
            )
            return forest, {
                row.split: row.auc for row in auc_df.collect() if row.auc is not None
            }

    param_grid = sorted(set(product(tree_counts, depths)))
    trials = concurrently(
        spark, *[partial(fit_and_evaluate, *params) for params in param_grid]
    )
    forests, aucs = (dict(zip(param_grid, values)) for values in zip(*trials))
    best_params = max(param_grid, key=lambda params: aucs[params].get("test", -1))

    store = Store(spark, output)
    forests[best_params].save(store)
    rows = [
        (
            *params,
            *split_sizes,
            auc.get("train"),
            auc.get("test"),
            params == best_params,
        )
        for params, auc in aucs.items()
    ]
    return store.write(
        "forest_tuning", create_small_dataframe(spark, rows, TUNING_SCHEMA)
    )


def logistic_regression(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    features: Sequence[str] = COHORT_FEATURES,
) -> DataFrame:
    """Fit an L2-regularized logistic regression on the cohort's training split and score every record."""
    cohort_df, train_df = _split_cohort(spark, data_dir, settings)
    return (
        Logistic.fit(train_df, features, "is_default")
        .transform(cohort_df)
        .select(*PREDICTION_COLUMNS)
    )


def _read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    # Add 0.0 to normalize -0.0, which Parquet predicate pushdown would treat as negative.
    return read_table(spark, data_dir, "outside_scores").filter(
        (col("score") + 0.0).between(0, 1)
    )


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_valid_scores(spark, data_dir).filter(
        isnotnull("scorer") & is_binary("is_default")
    )


def attach_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the latest external score to each statement, without dropping or duplicating statements."""
    statements = read_table(spark, data_dir, "firm_years").select(
        *ROW_ID_COLUMNS, "is_default"
    )
    scores = _read_valid_scores(spark, data_dir).drop("is_default")
    scored_df = join_latest(
        statements, scores, "row_id", ["score_id"], count_as="n_scores"
    )
    return scored_df.select(*statements.columns, "n_scores", "scorer", "score")


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each scorer's statements by actual and predicted class."""
    scores = _read_labelled_scores(spark, data_dir)
    return metrics.confusion_counts(
        scores, "is_default", metrics.predicted_class("score"), by=["scorer"]
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each scorer's precision, recall, F1 and accuracy."""
    scores = _read_labelled_scores(spark, data_dir)
    return metrics.classification_report(
        scores, "is_default", metrics.predicted_class("score"), by=["scorer"]
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's full ROC curve, with one point per distinct score."""
    return metrics.roc_curve(
        _read_labelled_scores(spark, data_dir), "is_default", "score", by=["scorer"]
    )


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each scorer's ROC curve with 101 points for plotting, in a single scan."""
    return metrics.approximate_roc_curve(
        _read_labelled_scores(spark, data_dir), "is_default", "score", by=["scorer"]
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's exact ROC AUC."""
    return metrics.roc_auc(
        _read_labelled_scores(spark, data_dir), "is_default", "score", by=["scorer"]
    )
