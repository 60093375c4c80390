"""Data quality checks and summary statistics for count plots, box plots and histograms."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnan,
    isnotnull,
    isnull,
    least,
    lit,
    nanvl,
    percentile_approx,
    stddev_samp,
    struct,
    when,
    width_bucket,
    xxhash64,
)

from firmrisk.functions.columns import collection_literal, quoted, stack
from firmrisk.functions.numbers import finite_or_null, is_zero
from firmrisk.operators.panel import column_kinds
from firmrisk.operators.quantiles import QUARTILES, SKETCH_ACCURACY, exact_quantiles
from firmrisk.session import create_small_dataframe

# A box plot's fences lie this many interquartile ranges beyond the box.
IQR_MULTIPLIER = 1.5
# 2^14 HyperLogLog registers estimate a distinct count with a standard error below 1%.
DISTINCT_SKETCH_BITS = 14
VALUE_SLOTS = {"integer": "bigint", "float": "double", "text": "string"}
QUARTILE_NAMES = ("q1", "q2", "q3")


def stack_values(df: DataFrame, columns: Sequence[str], variable_column: str) -> Column:
    """Unpivot to one row per column, storing the value in the field for its type and NaN as null.

    Grouping by the typed fields compares values of all columns at once without casting numbers to strings.
    """
    kinds = column_kinds(df)
    nulls = {
        field: lit(None).cast(data_type) for field, data_type in VALUE_SLOTS.items()
    }

    def build_row(name: str) -> dict:
        field = kinds[name] if kinds[name] in VALUE_SLOTS else "text"
        value = col(name).cast(VALUE_SLOTS[field])
        return {
            variable_column: name,
            **nulls,
            field: nanvl(value, nulls[field]) if field == "float" else value,
        }

    return stack(map(build_row, columns))


def _aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_aggs: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Aggregate all columns in one pass and return one row per `column_name`, even for empty input."""
    structs = [
        struct(
            lit(name).alias("column_name"),
            *[value.alias(alias) for alias, value in build_aggs(name).items()],
        )
        for name in columns
    ]
    return df.agg(array(*structs).alias("columns")).select(inline("columns"))


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with `n_rows` and `n_columns`."""
    return df.agg(count("*").alias("n_rows"), lit(len(df.columns)).alias("n_columns"))


def zero_counts(df: DataFrame) -> DataFrame:
    """Compute `n_zero` and `n_null` per column in one pass, without shuffling values. NaN counts as null."""
    kinds = column_kinds(df)

    def build_aggs(name: str) -> dict[str, Column]:
        value = col(quoted(name))
        equals_zero = (
            is_zero(value) if kinds[name] in ("integer", "float") else lit(False)
        )
        is_missing = (
            isnull(value) | isnan(value) if kinds[name] == "float" else isnull(value)
        )
        return {"n_zero": count_if(equals_zero), "n_null": count_if(is_missing)}

    return _aggregate_per_column(df, df.columns, build_aggs)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the table's shape with each column's type category and exact null, zero and distinct counts."""
    has_value = coalesce(
        *[when(isnotnull(field), True) for field in VALUE_SLOTS], lit(False)
    )
    counts_df = (
        df.select(stack_values(df, df.columns, "column_name"))
        .groupBy("column_name", *VALUE_SLOTS)
        .count()
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(when(~has_value, col("count"))).alias("n_null"),
            F.sum(when(is_zero("integer") | is_zero("float"), col("count"))).alias(
                "n_zero"
            ),
            count_if(has_value).alias("n_distinct"),
        )
    )
    kinds_df = create_small_dataframe(
        df.sparkSession, column_kinds(df).items(), "column_name string, kind string"
    )
    n_columns = lit(len(df.columns)).alias("n_columns")
    # The counts have one row per column. The left join keeps every column in the profile of an empty table.
    profile_df = kinds_df.join(broadcast(counts_df), "column_name", "left").fillna(0)
    return profile_df.select(
        "column_name", "kind", "n_rows", n_columns, "n_null", "n_zero", "n_distinct"
    )


def approximate_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact count, min and max, and approximate distinct count and quartiles, in one pass."""

    def build_aggs(name: str) -> dict[str, Column]:
        value = finite_or_null(name).cast("double")
        hashed = when(value.isNotNull(), xxhash64(value))
        n_distinct = hll_sketch_estimate(hll_sketch_agg(hashed, DISTINCT_SKETCH_BITS))
        quartiles = percentile_approx(
            value, [float(q) for q in QUARTILES], SKETCH_ACCURACY
        )
        return {
            "n_values": count(value),
            "n_distinct": least(n_distinct, count(value)),
            "min_value": F.min(value),
            **{alias: quartiles[index] for index, alias in enumerate(QUARTILE_NAMES)},
            "max_value": F.max(value),
        }

    return _aggregate_per_column(df, columns, build_aggs)


def _stack_levels(columns: Sequence[str]) -> Column:
    return stack(
        {"column_name": name, "level_text": col(name).cast("string")}
        for name in columns
    )


def distinct_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct values, including null, with their counts in `n_rows`."""
    return (
        df.select(_stack_levels(columns))
        .groupBy("column_name", "level_text")
        .agg(count("*").alias("n_rows"))
    )


def category_counts(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Count the total, non-defaulted and defaulted rows for each non-null category."""
    return (
        df.select(label, _stack_levels(columns))
        .filter(col("level_text").isNotNull())
        .groupBy("column_name", "level_text")
        .agg(
            count("*").alias("n_all"),
            count_if(col(label) == 0).alias("n_sound"),
            count_if(col(label) == 1).alias("n_default"),
        )
    )


def _quartiles(df: DataFrame, columns: Sequence[str]) -> dict[str, dict[str, Column]]:
    """Return each column's exact quartiles as literals, which are null if it has no finite values."""
    return {
        name: {
            alias: lit(value).cast("double")
            for alias, value in zip(QUARTILE_NAMES, values or [None] * 3)
        }
        for name, values in exact_quantiles(df, columns, QUARTILES).items()
    }


def _fences(quartiles: Mapping[str, Column]) -> tuple[Column, Column]:
    margin = IQR_MULTIPLIER * (quartiles["q3"] - quartiles["q1"])
    return quartiles["q1"] - margin, quartiles["q3"] + margin


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles of each column's finite values."""
    quartiles = _quartiles(df, columns)

    def build_aggs(name: str) -> dict[str, Column]:
        value = finite_or_null(name).cast("double")
        return {
            "n_values": count(value),
            "mean_value": avg(value),
            "std_value": stddev_samp(value),
            "min_value": F.min(value),
            **quartiles[name],
            "max_value": F.max(value),
        }

    return _aggregate_per_column(df, columns, build_aggs)


def boxplot_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts. A whisker never ends inside the box."""
    quartiles = _quartiles(df, columns)

    def build_aggs(name: str) -> dict[str, Column]:
        value, (low, high) = finite_or_null(name).cast("double"), _fences(
            quartiles[name]
        )
        return {
            "n_values": count(value),
            **quartiles[name],
            "whisker_low": least(
                F.min(when(value >= low, value)), quartiles[name]["q1"]
            ),
            "whisker_high": greatest(
                F.max(when(value <= high, value)), quartiles[name]["q3"]
            ),
            "n_outliers": count_if((value < low) | (value > high)),
        }

    return _aggregate_per_column(df, columns, build_aggs)


def boxplot_outliers(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Return one row per finite `amount` strictly outside the IQR fences, with its `column_name` and `side`."""
    quartiles = _quartiles(df, columns)

    def build_row(name: str) -> dict:
        value, (low, high) = finite_or_null(name).cast("double"), _fences(
            quartiles[name]
        )
        return {
            "column_name": name,
            "amount": value,
            "side": when(value < low, "low").when(value > high, "high"),
        }

    return df.select(*keep, stack(map(build_row, columns))).filter(
        col("side").isNotNull()
    )


def histogram(df: DataFrame, columns: Sequence[str], n_bins: int) -> DataFrame:
    """Count values in equal-width bins from each column's minimum to its maximum, including empty bins.

    Each bin includes its lower edge, and the last also includes its upper edge. A constant column spans one unit.
    """
    bounds_df = _aggregate_per_column(
        df,
        columns,
        lambda name: {
            "low": F.min(finite_or_null(name)),
            "high": F.max(finite_or_null(name)),
        },
    )
    bin_edges = {}
    for name, low, high in bounds_df.dropna().collect():
        margin = 0.5 if low == high else 0.0
        bin_edges[name] = np.linspace(low - margin, high + margin, n_bins + 1).tolist()
    bins_df = create_small_dataframe(
        df.sparkSession,
        [
            (name, index, edges[index], edges[index + 1])
            for name, edges in bin_edges.items()
            for index in range(n_bins)
        ],
        "column_name string, bin int, lower_edge double, upper_edge double",
    )
    # Safe to broadcast: the counts have at most one row per column and bin.
    counts_df = broadcast(
        _equal_width_counts(
            df, {name: bin_edges.get(name, []) for name in columns}, n_bins
        )
    )
    return bins_df.join(counts_df, ["column_name", "bin"], "left").fillna(0, ["n_rows"])


def _equal_width_counts(
    df: DataFrame, bin_edges: Mapping[str, list[float]], n_bins: int
) -> DataFrame:
    values = stack(
        {"index": i, "value": finite_or_null(name).cast("double")}
        for i, name in enumerate(bin_edges)
    )
    column_name = lit(list(bin_edges))[col("index")].alias("column_name")
    edges = collection_literal(list(bin_edges.values()), "array<array<double>>")[
        col("index")
    ]
    value, approx_bin = col("value"), col("guess")
    bucket = least(width_bucket(value, edges[0], edges[n_bins], n_bins), lit(n_bins))
    # Rounding can put a value near an edge off by one bin, so correct it against the reported edges.
    exact_bin = (
        approx_bin
        - (value < edges[approx_bin]).cast("int")
        + (value >= edges[approx_bin + 1]).cast("int")
    )
    return (
        df.select(values)
        .dropna()
        .withColumn("guess", bucket.cast("int") - 1)
        .groupBy(column_name, least(exact_bin, lit(n_bins - 1)).alias("bin"))
        .agg(count("*").alias("n_rows"))
    )


def count_by_label(
    df: DataFrame, label: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Return one row for each of the labels 0 and 1, with `n_rows` and the count matching each condition."""
    predicates = {"n_rows": lit(True), **conditions}
    per_label = [
        struct(
            lit(value).alias(label),
            *[
                count_if((col(label) == value) & condition).alias(name)
                for name, condition in predicates.items()
            ],
        )
        for value in (0, 1)
    ]
    return df.agg(array(*per_label).alias("labels")).select(inline("labels"))
