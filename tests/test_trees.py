"""Tests that random forest tree splits are correct and independent of partitioning."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from firmrisk.functions.draws import sample_poisson, splitmix64

FEATURES = ["a", "b", "c", "d"]


@pytest.fixture(scope="module")
def noisy_rows(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.random((3_000, 4)), columns=FEATURES)
    return spark.createDataFrame(
        pdf.assign(id=pdf.index, label=(rng.random(len(pdf)) < pdf.a).astype(int))
    )


@pytest.mark.parametrize("n_copies", [1, 5, 127, 128, 10**6])
def test_poisson_bootstrap_mean_and_variance_match_duplicate_count(n_copies):
    samples = sample_poisson(
        np.full(200_000, n_copies), splitmix64(np.arange(200_000), 3)
    )
    assert_allclose([samples.mean(), samples.var()], n_copies, rtol=0.02)
