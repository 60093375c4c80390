"""Values, distributions, anomalies and bins of the five financial ratios, computed after imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    max_by,
    posexplode,
)

from firmrisk.functions.columns import any_of, stack
from firmrisk.functions.numbers import finite_or_null, is_binary
from firmrisk.operators import profiling
from firmrisk.operators.binning import QuantileBins
from firmrisk.operators.panel import anchored_history
from firmrisk.operators.quantiles import approximate_quantiles
from firmrisk.plans.preparation import add_ratios, fill_balances
from firmrisk.plans.settings import DEFAULT_SETTINGS, Settings
from firmrisk.schema import RATIO_BINS, RATIOS, ROW_ID_COLUMNS, STATEMENT_KEY
from firmrisk.session import materialize
from firmrisk.sources.tables import read_table


def _load_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_ratios(fill_balances(read_table(spark, data_dir, "firm_years")))


def _rename_to_ratio_name(column_stats: DataFrame) -> DataFrame:
    return column_stats.withColumnRenamed("column_name", "ratio_name")


def financial_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each statement's net margin, return on assets, equity ratio, cash ratio and asset turnover."""
    return _load_ratios(spark, data_dir).select(*ROW_ID_COLUMNS, *RATIOS)


def describe_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ratio's count, mean, standard deviation, min, max and exact quartiles."""
    return _rename_to_ratio_name(
        profiling.describe(
            materialize(_load_ratios(spark, data_dir).select(*RATIOS)), RATIOS
        )
    )


def ratio_means_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean ratios of defaulted and non-defaulted statements."""
    labelled = _load_ratios(spark, data_dir).filter(is_binary("is_default"))
    means = [avg(name).alias(name) for name in RATIOS]
    return labelled.groupBy("is_default").agg(count("*").alias("n_rows"), *means)


def ratio_histogram(spark: SparkSession, data_dir: str, n_bins: int = 20) -> DataFrame:
    """Count the defaulted statements in equal-width bins of each ratio."""
    defaulted = materialize(
        _load_ratios(spark, data_dir).filter(col("is_default") == 1).select(*RATIOS)
    )
    return _rename_to_ratio_name(profiling.histogram(defaulted, RATIOS, n_bins))


def ratio_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """List statements with a negative margin, a margin above one or negative equity, one row per finding."""
    margin = col("net_margin")
    equity_ratio = col("equity_ratio")
    rules = [
        {"finding": "negative_margin", "ratio_value": margin, "applies": margin < 0},
        {"finding": "margin_above_one", "ratio_value": margin, "applies": margin > 1},
        {
            "finding": "negative_equity",
            "ratio_value": equity_ratio,
            "applies": equity_ratio < 0,
        },
    ]
    flagged = _load_ratios(spark, data_dir).filter(
        any_of(rule["applies"] for rule in rules)
    )
    findings = flagged.select("*", stack(rules)).filter("applies")
    debt = finite_or_null("financial_debt").alias("financial_debt")
    return findings.select(
        "row_id",
        "finding",
        *STATEMENT_KEY,
        "is_default",
        "sector",
        "ratio_value",
        "equity",
        debt,
    )


def negative_equity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each firm-year with a negative equity ratio, list the firm's equity ratio and default history."""
    ratios = materialize(
        _load_ratios(spark, data_dir).select(
            *ROW_ID_COLUMNS, "equity_ratio", "is_default"
        )
    )
    anchor_ratio = max_by("equity_ratio", "row_id").alias("anchor_ratio")
    history = anchored_history(
        ratios, *STATEMENT_KEY, col("equity_ratio") < 0, anchor_ratio
    )
    anchor_year = col("anchor_period").alias("anchor_year")
    return history.select(
        "firm_id",
        anchor_year,
        "anchor_ratio",
        "row_id",
        "fiscal_year",
        "equity_ratio",
        "is_default",
    )


def _load_binned_ratios(
    spark: SparkSession, data_dir: str, settings: Settings, *keep: str
) -> tuple[DataFrame, QuantileBins]:
    ratios = materialize(_load_ratios(spark, data_dir).select(*keep, *RATIOS))
    bins = QuantileBins.fit(ratios, RATIOS, settings.n_bins)
    return bins.transform(ratios), bins


def quantile_edges(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit the exact edges of each ratio's equal-frequency bins."""
    _, bins = _load_binned_ratios(spark, data_dir, settings)
    return _rename_to_ratio_name(bins.to_table(spark))


def approx_quantile_edges(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the inner edges of each ratio's bins in a single pass."""
    probabilities = [i / settings.n_bins for i in range(1, settings.n_bins)]
    estimates = _rename_to_ratio_name(
        approximate_quantiles(_load_ratios(spark, data_dir), RATIOS, probabilities)
    )
    edges = estimates.select("*", posexplode("quantiles").alias("position", "edge"))
    return edges.select(
        "ratio_name", (col("position") + 1).alias("edge_index"), "n_values", "edge"
    )


def quantile_bins(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign each statement's ratios to quantile bins to limit the effect of extreme outliers."""
    binned, _ = _load_binned_ratios(spark, data_dir, settings, "row_id")
    return binned.select("row_id", *RATIO_BINS)


def bin_histogram(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count total and defaulted statements per ratio and bin."""
    binned, _ = _load_binned_ratios(spark, data_dir, settings, "is_default")
    return (
        binned.select(
            "is_default",
            stack({"ratio_name": name, "bin": col(f"{name}_bin")} for name in RATIOS),
        )
        .filter(isnotnull("bin"))
        .groupBy("ratio_name", "bin")
        .agg(
            count("*").alias("n_rows"),
            count_if(col("is_default") == 1).alias("n_default"),
        )
    )
