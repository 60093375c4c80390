import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import col, when

from firmrisk.operators import encoding, evidence, profiling, quantiles
from firmrisk.operators.binning import QuantileBins
from firmrisk.operators.filling import impute_zeros
from firmrisk.operators.joins import salted_join
from firmrisk.operators.ordering import RangeBounds, with_position
from firmrisk.operators.panel import align_event_to_last_row
from firmrisk.session import materialize
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and about a tenth have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 7 > 0, col("id") % 50)
    return spark.range(3_000).withColumn("key", key)


def test_range_partitioning_splits_hot_key_evenly(skewed, many_pieces):
    ranged_df = RangeBounds.of(skewed, ["key", "id"]).assign(skewed, "range")
    sizes = [size for _, size in ranged_df.groupBy("range").count().collect()]
    assert len(sizes) == math.ceil(3_000 / 64) and max(sizes) < 2 * 64


def test_positions_restart_per_group_including_null_key(skewed, many_pieces):
    actual = (
        with_position(skewed, ["id"], "position", by=["key"]).orderBy("id").toPandas()
    )
    assert list(actual.position) == list(actual.groupby("key", dropna=False).cumcount())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, many_pieces, how):
    right_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (5, "c"), (None, "d"), (99, "e")], "key int, name string"
    )
    salted_df = salted_join(skewed, right_df, ["key"], how)
    assert "_salt" in get_physical_plan(salted_df)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        skewed.join(right_df, "key", how)
    )


@pytest.mark.parametrize(
    ("sample_size", "bracket_errors"),
    [(500_000, 3), (2_000, 3), (2_000, 0)],
    ids=["whole", "sampled", "unlucky"],
)
def test_multi_pass_exact_quantiles_match_numpy(
    spark, many_pieces, monkeypatch, sample_size, bracket_errors
):
    monkeypatch.setattr(quantiles, "SAMPLE_VALUES", sample_size)
    monkeypatch.setattr(quantiles, "BRACKET_ERRORS", bracket_errors)
    rng = np.random.default_rng(0)
    values = pd.DataFrame(
        {
            "spread": rng.standard_cauchy(60_001),
            "tied": rng.normal(size=60_001) * (rng.random(60_001) < 0.6),
            "few": rng.integers(0, 3, 60_001),
            "rare": np.where(np.arange(60_001) < 20, np.arange(60_001), np.nan),
            "sorted": np.arange(60_001) * 1e300,
        }
    )
    probabilities = [0, 0.2, Fraction(1, 3), 0.5, 0.77777, 1]
    actual = quantiles.exact_quantiles(
        materialize(spark.createDataFrame(values)), list(values), probabilities
    )
    for name in values:
        assert_allclose(
            actual[name],
            np.nanquantile(values[name], [float(q) for q in probabilities]),
            rtol=1e-12,
        )


@pytest.fixture
def distribution(spark):
    rows = [(float(x), 7.0, math.nan) for x in (1, 2, 3, 4, 10, 20, 100)]
    return spark.createDataFrame(rows, ["x", "constant", "missing"])


def test_boxplot_and_summary_stats_on_small_dataset(distribution):
    assert collect_sorted_rows(
        profiling.boxplot_stats(distribution, distribution.columns)
    ) == [
        ("constant", 7, 7, 7, 7, 7, 7, 0),
        ("missing", 0, None, None, None, None, None, 0),
        ("x", 7, 2.5, 4, 15, 1, 20, 1),
    ]
    expected_summary = ("x", 7, 20, pytest.approx(35.893361), 1, 2.5, 4, 15, 100)
    assert collect_sorted_rows(profiling.describe(distribution, ["x"])) == [
        expected_summary
    ]


def test_binning_handles_varying_constant_and_all_nan_columns(spark, distribution):
    bins = QuantileBins.fit(distribution, distribution.columns, 5)
    assert bins.edges == {
        "x": [1, 2.2, 3.4, 7.6, 18, 100],
        "constant": [7],
        "missing": [],
    }
    assert QuantileBins.from_table(bins.to_table(spark), distribution.columns) == bins
    binned_df = bins.transform(distribution).select("x_bin", "constant_bin")
    assert collect_sorted_rows(binned_df) == [
        (bin_index, 0) for bin_index in (0, 0, 1, 2, 3, 4, 4)
    ]


def test_histogram_handles_varying_constant_and_all_nan_columns(distribution):
    assert collect_sorted_rows(
        profiling.histogram(distribution, distribution.columns, 2)
    ) == [
        ("constant", 0, 6.5, 7, 0),
        ("constant", 1, 7, 7.5, 7),
        ("x", 0, 1, 50.5, 6),
        ("x", 1, 50.5, 100, 1),
    ]


def test_histogram_matches_numpy_for_values_on_bin_edges(spark):
    values = np.arange(0, 201) / 100 - 0.3
    actual = (
        profiling.histogram(
            spark.createDataFrame(pd.DataFrame({"x": values})), ["x"], 20
        )
        .orderBy("bin")
        .toPandas()
    )
    assert list(actual.n_rows) == list(np.histogram(values, 20)[0])


def test_imputation_prefers_forward_fill_and_cleaning_is_idempotent(spark):
    rows = [
        (1, "a", 2018, 0.0, 0),
        (2, "a", 2019, 10.0, 1),
        (3, "a", 2020, 0.0, 0),
        (4, "a", 2021, 30.0, 0),
    ]
    rows += [
        (5, "b", 2019, 0.0, 0),
        (6, "b", 2020, None, 0),
        (7, "c", 2020, -5.0, 1),
        (8, "c", 2020, 0.0, 0),
    ]
    panel = spark.createDataFrame(
        rows, ["id", "société", "year", "fonds propres", "flag"]
    )
    for _ in range(2):
        imputed_df = impute_zeros(panel, ["fonds propres"], "société", ["year", "id"])
        aligned_df = align_event_to_last_row(
            imputed_df, "flag", "société", ["year", "id"], "aligned"
        )
        panel = materialize(
            aligned_df.drop("flag").withColumnRenamed("aligned", "flag")
        )
        expected = [
            (10, 0),
            (10, 0),
            (10, 0),
            (30, 1),
            (None, 0),
            (None, 0),
            (-5, 0),
            (-5, 1),
        ]
        assert [row[3:] for row in collect_sorted_rows(panel)] == expected


def test_information_value_counts_null_as_level_only_for_strings(spark):
    counts = {
        ("a", 1): (3, 1),
        ("b", 2): (1, 6),
        ("c", 3): (0, 2),
        (None, None): (1, 1),
    }
    rows = [
        (*level, label)
        for level, (n_pos, n_neg) in counts.items()
        for label in [1] * n_pos + [0] * n_neg
    ]
    df = spark.createDataFrame(rows, "word string, number int, label int")
    iv_df = evidence.information_values(df, ["word", "number"], "label").select(
        "feature", "n_levels", "iv"
    )
    assert collect_sorted_rows(iv_df) == [
        ("number", 3, pytest.approx(1.335325)),
        ("word", 4, pytest.approx(1.404639)),
    ]
    assert collect_sorted_rows(
        evidence.information_values(df.limit(0), ["word"], "label")
    ) == [("word", 0, 0, 0, 0, 0)]


@pytest.mark.parametrize("n_levels", [20, 2 * encoding.MAX_INLINE_ENTRIES])
def test_encoding_and_spelling_fixes_handle_small_and_large_lookups(
    spark, many_pieces, n_levels
):
    words = [None] * 5 + ["w0"] * 600 + [f"w{i}" for i in range(n_levels)]
    df = spark.createDataFrame(list(enumerate(words)), "id int, word string")
    codes = materialize(encoding.fit_label_codes(df, ["word"]))
    levels = sorted(set(words) - {None})
    expected = [word and levels.index(word) for word in words]
    assert collect_sorted_rows(encoding.apply_label_codes(df, ["word"], codes)) == list(
        enumerate(expected)
    )

    entries = [("word", word, word.upper()) for word in levels[:-1]]
    fixes = spark.createDataFrame(entries, ["label_name", "found_text", "fixed_text"])
    expected = [
        (i, word.upper(), 1) if word in levels[:-1] else (i, word, 0)
        for i, word in enumerate(words)
    ]
    assert (
        collect_sorted_rows(encoding.fix_spellings(df, ["word"], fixes, count_as="n"))
        == expected
    )


def test_indicator_columns(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, None)], "id int, word string")
    encoded_df = encoding.indicator_columns(
        df, "word", encoding.fit_label_codes(df, ["word"])
    )
    assert (encoded_df.columns, collect_sorted_rows(encoded_df)) == (
        ["id", "word_a", "word_b"],
        [(1, 0, 1), (2, 1, 0), (3, 0, 0)],
    )
