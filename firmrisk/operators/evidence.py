"""Weight of evidence (WoE) and information value (IV): how well a feature separates defaults from non-defaults.

A level with e of E total defaults and m of M total non-defaults has a WoE of ln((e/E) / (m/M)), so
positive means riskier. Single-class levels are skipped rather than smoothed. A missing string is
its own level. A missing number or date is not a level, but its rows still count towards the totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    log,
    try_divide,
    when,
)

from firmrisk.functions.numbers import is_binary
from firmrisk.operators.ordering import top_k
from firmrisk.operators.panel import columns_of_kind
from firmrisk.operators.profiling import VALUE_SLOTS, stack_values
from firmrisk.session import materialize, create_small_dataframe

# Floating-point sums depend on summation order, so values equal to this many decimal places count as a tie.
TIE_DIGITS = 12


def level_counts(
    df: DataFrame, features: Sequence[str], label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count `n_default` and `n_sound` per feature and value, including missing values. Supports streaming input."""
    return (
        df.filter(is_binary(label))
        .select(*by, label, stack_values(df, features, "feature"))
        .groupBy(*by, "feature", *VALUE_SLOTS)
        .agg(
            count_if(col(label) == 1).alias("n_default"),
            count_if(col(label) == 0).alias("n_sound"),
        )
    )


def _level_text() -> Column:
    return coalesce(*[col(slot).cast("string") for slot in VALUE_SLOTS])


def _is_level(text_features: Sequence[str]) -> Column:
    has_value = isnotnull("integer") | isnotnull("float") | isnotnull("text")
    return has_value | col("feature").isin(*text_features)


def _with_woe(counts: DataFrame) -> DataFrame:
    """Add `woe` and `iv_term`, computed from each row's level counts and class totals."""
    default_share = try_divide("n_default", "all_default")
    non_default_share = try_divide("n_sound", "all_sound")
    woe = log(try_divide(default_share, non_default_share))
    return counts.withColumns(
        {
            "woe": woe,
            "iv_term": coalesce((default_share - non_default_share) * woe, lit(0.0)),
        }
    )


def compute_woe(counts: DataFrame, text_features: Sequence[str]) -> DataFrame:
    """Compute each level's `woe` and `iv_term` from ungrouped `level_counts` output."""
    totals = counts.groupBy("feature").agg(
        F.sum("n_default").alias("all_default"), F.sum("n_sound").alias("all_sound")
    )
    # The totals have one row per feature, so they are small enough to broadcast.
    levels = counts.join(broadcast(totals), "feature").filter(_is_level(text_features))
    return _with_woe(levels).select(
        "feature",
        _level_text().alias("level_text"),
        "n_default",
        "n_sound",
        "woe",
        "iv_term",
    )


def woe_table(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Return the class counts, WoE and IV term for every level."""
    return compute_woe(
        materialize(level_counts(df, features, label)), columns_of_kind(df, "text")
    )


def information_values(
    df: DataFrame, features: Sequence[str], label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n_levels`, `n_mixed_levels`, `n_default`, `n_sound` and `iv` per group and feature.

    Identifiers and amounts can have one level per row, but levels with equal counts have equal IV
    terms. These are pre-aggregated, so the window for the totals only processes distinct count pairs.
    """
    count_histogram = (
        level_counts(df, features, label, by)
        .groupBy(*by, "feature", "n_default", "n_sound")
        .agg(
            count("*").alias("n_values"),
            count_if(_is_level(columns_of_kind(df, "text"))).alias("n_levels"),
        )
    )
    if not by:
        count_histogram = count_histogram.union(
            create_small_dataframe(
                df.sparkSession,
                [(name, 0, 0, 0, 0) for name in features],
                count_histogram.schema,
            )
        )
    feature_window = Window.partitionBy(*by, "feature")
    totals = {
        "all_default": F.sum(col("n_default") * col("n_values")).over(feature_window),
        "all_sound": F.sum(col("n_sound") * col("n_values")).over(feature_window),
    }
    return (
        _with_woe(count_histogram.withColumns(totals))
        .groupBy(*by, "feature")
        .agg(
            F.sum("n_levels").alias("n_levels"),
            F.sum(when(isnotnull("woe"), col("n_levels")).otherwise(0)).alias(
                "n_mixed_levels"
            ),
            F.max("all_default").alias("n_default"),
            F.max("all_sound").alias("n_sound"),
            F.sum(col("iv_term") * col("n_levels")).alias("iv"),
        )
    )


def select_by_iv(
    df: DataFrame, features: Sequence[str], label: str, k: int
) -> DataFrame:
    """Return `place`, `feature` and `iv` for the top `k` features by IV, breaking ties by name."""
    iv_df = information_values(df, features, label).select("feature", "iv")
    return top_k(iv_df, [-F.round("iv", TIE_DIGITS), "feature"], k)
