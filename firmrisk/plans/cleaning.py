"""Individual cleaning steps for the raw panel, and the audit reports analysts use to check them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from firmrisk.functions import dates, numbers
from firmrisk.functions.columns import all_not_null, nulls_last
from firmrisk.operators import filling, panel
from firmrisk.operators.encoding import fix_spellings
from firmrisk.operators.ordering import with_position
from firmrisk.plans.preparation import fill_balances, history_order
from firmrisk.plans.settings import DEFAULT_SETTINGS, Settings
from firmrisk.schema import BALANCE_AMOUNTS, LABELS, ROW_ID_COLUMNS, STATEMENT_KEY
from firmrisk.sources.tables import read_table

# Maps the open-ended management experience band to a representative number of years.
EXPERIENCE_BANDS = {"Plus de 10 ans": 11}


def recode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the analysts' spelling fixes to the labels, and count the changes in each row."""
    labels = read_table(spark, data_dir, "firm_years").select("row_id", *LABELS)
    return fix_spellings(
        labels, LABELS, read_table(spark, data_dir, "label_fixes"), count_as="n_fixed"
    )


def recode_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse management experience, which mixes numeric values with a text band, into years."""
    years = numbers.parse_number("management_experience", EXPERIENCE_BANDS).alias(
        "experience_years"
    )
    return read_table(spark, data_dir, "firm_years").select(
        "row_id", "management_experience", years
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed founding dates. Malformed or invalid dates parse to null."""
    founded_date = dates.parse_date("founded_on").alias("founded_date")
    return read_table(spark, data_dir, "firm_years").select(
        "row_id", "founded_on", founded_date
    )


def firm_age(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each firm's age (the survival model's duration) in days, in years and as a rounded value."""
    return (
        parse_dates(spark, data_dir)
        .drop("founded_on")
        .withColumn("age_days", dates.age_in_days("founded_date", settings.as_of))
        .withColumn("age", dates.age_in_years("founded_date", settings.as_of))
        .withColumn("rounded_age", dates.round_age("age"))
    )


def round_age(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count statements and distinct ages per rounded age, to show the ties that rounding introduces."""
    age_counts = (
        firm_age(spark, data_dir, settings)
        .dropna()
        .groupBy("rounded_age", "age")
        .count()
    )
    return age_counts.groupBy("rounded_age").agg(
        F.sum("count").alias("n_rows"), count("*").alias("n_ages")
    )


def _read_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "firm_years").select(
        *ROW_ID_COLUMNS, *BALANCE_AMOUNTS
    )


def zero_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace zero balance-sheet amounts with null, since zero means the amount was not entered."""
    return _read_balances(spark, data_dir).withColumns(
        {name: numbers.zero_to_null(name) for name in BALANCE_AMOUNTS}
    )


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing balance-sheet amounts from earlier statements only, avoiding look-ahead bias."""
    return filling.forward_fill(
        zero_to_null(spark, data_dir), BALANCE_AMOUNTS, "firm_id", history_order()
    )


def backward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward-fill missing balance-sheet amounts from later statements only."""
    return filling.backward_fill(
        zero_to_null(spark, data_dir), BALANCE_AMOUNTS, "firm_id", history_order()
    )


def impute_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each firm's missing balance-sheet amounts by forward fill, falling back to backward fill."""
    return fill_balances(_read_balances(spark, data_dir))


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all statements of each firm with a zero amount, before and after each imputation step."""
    balances = _read_balances(spark, data_dir)
    return filling.audit_imputation(
        balances, BALANCE_AMOUNTS, "firm_id", history_order(), keep=ROW_ID_COLUMNS
    )


def sort_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each statement a zero-based row number, ordered by firm, fiscal year and entry order."""
    statements = read_table(spark, data_dir, "firm_years").select(*ROW_ID_COLUMNS)
    return with_position(
        statements, [*nulls_last("firm_id"), *history_order()], "row_position"
    )


def last_row_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate statements by firm and year, keeping the latest entry and counting the versions."""
    keyed_df = read_table(spark, data_dir, "firm_years").filter(
        all_not_null(STATEMENT_KEY)
    )
    return panel.latest_per_key(
        keyed_df, STATEMENT_KEY, ["row_id"], count_as="n_versions"
    )


def _read_default_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "firm_years").select(
        *ROW_ID_COLUMNS, "is_default"
    )


def default_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a firm's full history for each year it is flagged as in default, to help find misplaced flags."""
    n_flagged = count("*").alias("n_anchor_rows")
    history = panel.anchored_history(
        _read_default_flags(spark, data_dir),
        *STATEMENT_KEY,
        col("is_default") == 1,
        n_flagged,
    )
    anchor_year = col("anchor_period").alias("anchor_year")
    return history.select(
        "firm_id", anchor_year, "n_anchor_rows", "row_id", "fiscal_year", "is_default"
    )


def align_default_to_last_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realign default flags so that a firm that ever defaults is flagged only on its final statement."""
    sort_keys = ["fiscal_year", "row_id"]
    return panel.align_event_to_last_row(
        _read_default_flags(spark, data_dir),
        "is_default",
        "firm_id",
        sort_keys,
        "aligned_default",
    )
