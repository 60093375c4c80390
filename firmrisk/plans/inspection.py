"""Data profiling and quality checks for the raw panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from firmrisk.functions.columns import quoted
from firmrisk.functions.numbers import safe_divide
from firmrisk.operators import panel, profiling
from firmrisk.operators.encoding import fix_spellings
from firmrisk.schema import (
    AMOUNTS,
    BALANCE_AMOUNTS,
    LABELS,
    QUALITATIVE,
    RATIO_TERMS,
    ROW_ID_COLUMNS,
    STATEMENT_KEY,
)
from firmrisk.sources.store import Store
from firmrisk.sources.tables import read_table


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the panel's rows and columns."""
    return profiling.table_shape(
        read_table(spark, data_dir, "firm_years", all_columns=True)
    )


def preview_rows(spark: SparkSession, data_dir: str, n_rows: int = 5) -> DataFrame:
    """Return the first `n_rows` statements, ordered by row ID."""
    return panel.first_rows(read_table(spark, data_dir, "firm_years"), "row_id", n_rows)


def select_by_type(
    spark: SparkSession, data_dir: str, kind: str = "float"
) -> DataFrame:
    """Select the row ID and all columns of the given type: 'integer', 'float' or 'text'."""
    statements = read_table(spark, data_dir, "firm_years", all_columns=True)
    return statements.select(
        "row_id", *map(quoted, panel.columns_of_kind(statements.drop("row_id"), kind))
    )


def filter_by_status(spark: SparkSession, data_dir: str, status: int = 1) -> DataFrame:
    """Return statements whose `is_default` flag equals `status` (1 means defaulted)."""
    statements = read_table(spark, data_dir, "firm_years")
    return statements.filter(col("is_default") == status).select(
        *ROW_ID_COLUMNS, "is_default"
    )


def zero_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count zeros and nulls per column; in this dataset a zero often represents a missing value."""
    return profiling.zero_counts(
        read_table(spark, data_dir, "firm_years", all_columns=True)
    )


def zero_value_firms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per statement and balance-sheet column where the amount is zero."""
    zeros = panel.zero_entries(
        read_table(spark, data_dir, "firm_years"), BALANCE_AMOUNTS, ROW_ID_COLUMNS
    )
    return zeros.select("row_id", "column_name", *STATEMENT_KEY)


def profile_panel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile each column with its type and exact null, zero and distinct counts.

    Fails if a schema column, such as the default flag, is missing. Writes `preview`.
    """
    Store(spark, output).write("preview", preview_rows(spark, data_dir))
    return profiling.profile_columns(read_table(spark, data_dir, "firm_years"))


def approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the amount columns in a single scan, with approximate distinct counts and quartiles."""
    return profiling.approximate_profile(
        read_table(spark, data_dir, "firm_years"), AMOUNTS
    )


def distinct_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for each string column, to help find misspellings."""
    statements = read_table(spark, data_dir, "firm_years")
    return profiling.distinct_levels(
        statements, panel.columns_of_kind(statements, "text")
    )


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each level of the qualitative columns by default status, after correcting spellings."""
    cleaned = fix_spellings(
        read_table(spark, data_dir, "firm_years"),
        LABELS,
        read_table(spark, data_dir, "label_fixes"),
    )
    return profiling.category_counts(cleaned, QUALITATIVE, "is_default")


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, whiskers and the outlier count for each amount column."""
    return profiling.boxplot_stats(read_table(spark, data_dir, "firm_years"), AMOUNTS)


def boxplot_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return amounts outside their column's IQR fences, such as data entry errors off by a factor of 1,000."""
    outliers = profiling.boxplot_outliers(
        read_table(spark, data_dir, "firm_years"), AMOUNTS, ROW_ID_COLUMNS
    )
    return outliers.select("row_id", "column_name", *STATEMENT_KEY, "amount", "side")


def anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count statements whose net margin is negative, above one or undefined, grouped by default status."""
    margin = safe_divide(*RATIO_TERMS["net_margin"])
    anomalies = {
        "n_negative": margin < 0,
        "n_above_one": margin > 1,
        "n_undefined": margin.isNull(),
    }
    return profiling.count_by_label(
        read_table(spark, data_dir, "firm_years"), "is_default", anomalies
    )
