import hashlib
from dataclasses import replace

import numpy as np
import pytest
from numpy.testing import assert_allclose

from firmrisk.errors import InputError
from firmrisk.plans import classification, classification_sql
from firmrisk.plans.settings import DEFAULT_SETTINGS
from tests import brute_force
from tests.support import assert_same_rows, load_complete_cohort, run_sql, write_table


@pytest.fixture
def small_rows(spark):
    rows = [(i, i % 13 / 13, i % 5, int(i % 13 + i % 4 > 10)) for i in range(200)]
    return spark.createDataFrame(rows, "id long, x double, y int, label int")


def test_random_forest_exceeds_min_auc_on_holdout_set(spark, large_data_dir):
    holdout = classification.class_probability(spark, large_data_dir).toPandas()
    assert holdout.probability.between(0, 1).all()
    assert brute_force.auc(holdout.is_default, holdout.probability) > 0.7


def test_random_forest_scores_every_complete_record(spark, awkward_dir):
    predictions = (
        classification.random_forest(spark, awkward_dir).orderBy("record_id").toPandas()
    )
    columns = ["record_id", "split", "is_default"]
    assert predictions[columns].equals(load_complete_cohort(awkward_dir)[columns])
    assert list(predictions.prediction) == list(predictions.probability > 0.5)


def test_holdout_labels_do_not_leak_into_predictions(spark, awkward_dir, tmp_path):
    rows = load_complete_cohort(awkward_dir)
    settings = replace(DEFAULT_SETTINGS, n_trees=4, max_depth=3, max_forest_rows=300)
    rows.loc[rows.split == "test", "is_default"] ^= 1
    write_table(tmp_path, "cohort", rows.drop(columns="firm_id").to_dict("records"))
    original_df, flipped_df = (
        classification.random_forest(spark, str(input_dir), settings)
        for input_dir in (awkward_dir, tmp_path)
    )
    assert_same_rows(
        original_df.drop("is_default"), flipped_df.drop("is_default"), tolerance=0
    )


def test_logistic_regression_minimizes_penalized_loss(spark, tables):
    rows = load_complete_cohort(tables)
    predictions = (
        classification.logistic_regression(spark, tables)
        .orderBy("record_id")
        .toPandas()
    )
    assert list(predictions.split) == list(rows.split)
    design_matrix = np.column_stack(
        [np.ones(len(rows)), rows[list(classification.COHORT_FEATURES)]]
    )
    weights = np.linalg.lstsq(
        design_matrix, np.log(predictions.probability / (1 - predictions.probability))
    )[0]
    residuals = (predictions.probability - rows.is_default) * (rows.split == "train")
    assert_allclose(residuals @ design_matrix + np.r_[0, weights[1:]], 0, atol=1e-7)


@pytest.mark.parametrize(
    "job", [classification.random_forest, classification.logistic_regression]
)
def test_rejects_label_as_feature(spark, data_dir, job):
    with pytest.raises(InputError, match="must not contain the label"):
        job(spark, data_dir, features=["age", "is_default"])


@pytest.mark.parametrize("folder", ["awkward_dir", "large_data_dir"])
def test_approximate_roc_curve_is_within_tolerance(spark, request, folder):
    input_dir = request.getfixturevalue(folder)
    exact = run_sql(input_dir, classification_sql.ROC_CURVES).to_pandas().dropna()
    approx = (
        classification.approx_roc_curve(spark, input_dir)
        .orderBy("fpr_percent")
        .toPandas()
    )
    assert set(approx.scorer) == set(exact.scorer)
    for scorer, curve in approx.groupby("scorer"):
        points = exact[exact.scorer == scorer]
        assert list(curve.fpr_percent) == list(range(101))
        assert set(curve.n_rows) == {(points.n_true + points.n_false).max()}
        assert curve.tpr.is_monotonic_increasing and curve.tpr.iloc[-1] == 1
        for fpr_percent, tpr in zip(curve.fpr_percent, curve.tpr):
            low, high = (
                max(points.tpr[points.fpr <= fpr_percent / 100 + margin], default=0)
                + margin
                for margin in (-0.001, 0.001)
            )
            assert low <= tpr <= high
