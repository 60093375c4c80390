"""Feature engineering on the raw panel: preparation, encoding, feature scoring and train/test splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, get, isnotnull, posexplode

from firmrisk.functions.columns import collection_literal, quoted
from firmrisk.operators import encoding, evidence, splitting
from firmrisk.plans.preparation import (
    prepare,
    prepare_for_model,
    write_model_table,
    write_prepared_panel,
)
from firmrisk.plans.settings import DEFAULT_SETTINGS, Settings
from firmrisk.schema import (
    CODED_LABELS,
    PANEL_COVARIATES,
    QUALITATIVE,
    RATIO_BINS,
    STATEMENT_COLUMNS,
)
from firmrisk.session import materialize
from firmrisk.sources.store import Store
from firmrisk.sources.tables import read_table

IV_CANDIDATES = (*QUALITATIVE, *RATIO_BINS)


def prepare_panel(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the analysis table with corrected spellings, imputed amounts, ratios, ratio bins and firm age.

    Writes `prepared_panel`, and `bin_edges` for scoring new statements.
    """
    statements = read_table(spark, data_dir, "firm_years")
    fixes = read_table(spark, data_dir, "label_fixes")
    return write_prepared_panel(statements, fixes, Store(spark, output), settings)


def select_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each statement's event flag, age and nine covariates, before row filtering and label encoding.

    Writes `bin_edges`.
    """
    prepared = prepare_for_model(spark, data_dir, Store(spark, output), settings)
    return prepared.select("row_id", "is_default", "age", *PANEL_COVARIATES)


def model_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the survival model's input: event, duration, four label-encoded columns and five ratio bins.

    Writes `model_table`, `bin_edges`, `label_codes` and `dropped_rows`, which includes the drop reasons.
    """
    store = Store(spark, output)
    return write_model_table(prepare_for_model(spark, data_dir, store, settings), store)


def label_encode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode the model's four string covariates as integers in sorted order. Writes `label_codes`."""
    labels = read_table(spark, data_dir, "firm_years").select("row_id", *CODED_LABELS)
    codes = Store(spark, output).write(
        "label_codes", encoding.fit_label_codes(labels, CODED_LABELS)
    )
    return encoding.apply_label_codes(labels, CODED_LABELS, codes)


def one_hot(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    column: str = "sector",
) -> DataFrame:
    """One-hot encode a categorical column (`sector` by default). Writes `indicator_names`."""
    labels = read_table(spark, data_dir, "firm_years").select("row_id", column)
    codes = materialize(encoding.fit_label_codes(labels, [column]))
    Store(spark, output).write("indicator_names", encoding.indicator_names(codes))
    return encoding.one_hot(labels, column, codes)


def encoded_panel(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    column: str = "sector",
) -> DataFrame:
    """Write the prepared panel with `column` one-hot encoded, and summarize the stored indicator columns.

    Writes `encoded_panel` (fully overwritten on rerun) and `bin_edges`.
    """
    store = Store(spark, output)
    statements = read_table(spark, data_dir, "firm_years")
    fixes = read_table(spark, data_dir, "label_fixes")
    prepared, bins = prepare(statements, fixes, settings, statements.columns)
    codes = materialize(encoding.fit_label_codes(prepared, [column]))
    tables = {
        "encoded_panel": encoding.indicator_columns(prepared, column, codes),
        "bin_edges": bins.to_table(spark),
    }
    encoded = store.write_all(tables)[0]

    indicator_cols = encoded.columns[len(prepared.columns) - 1 :]
    value = col("value")
    indicators = array(*map(quoted, indicator_cols)).cast("array<int>")
    counts = (
        encoded.select("is_default", posexplode(indicators).alias("position", "value"))
        .groupBy("position")
        .agg(
            count_if(value == 1).alias("n_ones"),
            count_if(value == 0).alias("n_zeros"),
            count_if((value == 1) & (col("is_default") == 1)).alias("n_defaults"),
        )
    )
    stored_name = get(
        collection_literal(indicator_cols, "array<string>"), "position"
    ).alias("column_name")
    summary = encoding.indicator_names(codes).join(counts, "position")
    return summary.select(
        "indicator_name",
        stored_name,
        (col("position") + 1).alias("place"),
        *counts.columns[1:],
    )


def woe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weight of evidence (WoE) for default at each level of the qualitative columns."""
    return evidence.woe_table(
        read_table(spark, data_dir, "firm_years"), QUALITATIVE, "is_default"
    )


def information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw panel column's information value (IV) against the default flag."""
    features = [name for name in STATEMENT_COLUMNS if name != "is_default"]
    iv_scores = evidence.information_values(
        read_table(spark, data_dir, "firm_years"), features, "is_default"
    )
    return iv_scores.select("feature", "n_levels", "n_mixed_levels", "iv")


def information_value_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each qualitative column's information value by year, to check that its predictive power is stable."""
    statements = read_table(spark, data_dir, "firm_years").filter(
        isnotnull("fiscal_year")
    )
    iv_scores = evidence.information_values(
        statements, QUALITATIVE, "is_default", by=["fiscal_year"]
    )
    return iv_scores.select("fiscal_year", "feature", "n_default", "n_sound", "iv")


def select_by_iv(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    n_features: int = 9,
) -> DataFrame:
    """Rank the qualitative columns and ratio bins by information value and keep the top `n_features`."""
    statements = read_table(spark, data_dir, "firm_years")
    fixes = read_table(spark, data_dir, "label_fixes")
    prepared, _ = prepare(
        statements, fixes, settings, keep=["is_default", *QUALITATIVE]
    )
    return evidence.select_by_iv(prepared, IV_CANDIDATES, "is_default", n_features)


def train_test_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Randomly assign an exact fraction of statements to the test set."""
    statements = read_table(spark, data_dir, "firm_years").select(
        "row_id", "is_default"
    )
    return splitting.split_rows(
        statements, ["row_id"], settings.test_share, settings.seed
    )


def firm_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Randomly assign an exact fraction of firms to the test set, so no firm appears in both splits."""
    statements = read_table(spark, data_dir, "firm_years").select("row_id", "firm_id")
    return splitting.split_groups(
        statements, "firm_id", settings.test_share, settings.seed
    )
