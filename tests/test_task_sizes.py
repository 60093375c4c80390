"""Tests that per-task in-memory groups stay bounded even when the number of ranges or cells is limited."""

from decimal import Decimal

import pytest
from numpy.testing import assert_allclose
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit
from firmrisk.functions.numbers import as_bigint
from firmrisk.operators.survival.concordance import concordance
from tests.support import session_conf

TASK_ROWS = 50


def test_bigint_overflow_raises_instead_of_returning_null(spark):
    counts = spark.range(1).select(lit(Decimal(1 << 63)).alias("n_pairs"))
    non_ansi_conf = {"spark.sql.ansi.enabled": "false"}
    with session_conf(spark, non_ansi_conf), pytest.raises(
        SparkRuntimeException, match="n_pairs"
    ):
        counts.select(as_bigint("n_pairs")).collect()
