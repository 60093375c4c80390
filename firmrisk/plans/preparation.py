"""Shared preprocessing steps that turn raw statements into the survival model's input."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, isnotnull, when

from firmrisk.functions.columns import ColumnOrName, all_of, all_not_null, nulls_last
from firmrisk.functions.dates import age_in_years, parse_date, round_age
from firmrisk.functions.numbers import finite_or_null, is_binary, finite_ratio
from firmrisk.operators.binning import QuantileBins
from firmrisk.operators.encoding import (
    apply_label_codes,
    fit_label_codes,
    fix_spellings,
)
from firmrisk.operators.filling import impute_zeros
from firmrisk.operators.panel import columns_of_kind
from firmrisk.plans.settings import Settings
from firmrisk.schema import (
    AMOUNTS,
    BALANCE_AMOUNTS,
    CODED_LABELS,
    LABELS,
    PANEL_COVARIATES,
    RATIO_BINS,
    RATIO_TERMS,
    RATIOS,
    ROW_ID_COLUMNS,
)
from firmrisk.session import discarding_intermediates, materialize
from firmrisk.sources.store import Store
from firmrisk.sources.tables import read_table

logger = logging.getLogger(__name__)


def history_order() -> list[ColumnOrName]:
    """Return the sort keys for a firm's statements: fiscal year (nulls last), then insertion order."""
    return [*nulls_last("fiscal_year"), "row_id"]


def fill_balances(statements: DataFrame) -> DataFrame:
    """Impute missing balance-sheet amounts from the firm's other statements."""
    return impute_zeros(statements, BALANCE_AMOUNTS, "firm_id", history_order())


def add_ratios(statements: DataFrame) -> DataFrame:
    """Add the five financial ratios, which make firms of different sizes comparable."""
    return statements.withColumns(
        {name: finite_ratio(*terms) for name, terms in RATIO_TERMS.items()}
    )


def prepare(
    statements: DataFrame,
    fixes: DataFrame,
    settings: Settings,
    keep: Sequence[str],
    fit_filter: Column | None = None,
) -> tuple[DataFrame, QuantileBins]:
    """Fix spellings, impute amounts and derive features. Return the result and the fitted bins.

    The result has the `keep` columns, the ratios, their bins and `age`. No rows are dropped. Bins are
    fitted on the rows matching `fit_filter` (all rows by default). Unused columns are pruned, so they
    are neither shuffled nor stored.
    """
    cleaned = fix_spellings(statements, LABELS, fixes)
    with_age = cleaned.withColumn(
        "age", age_in_years(parse_date("founded_on"), settings.as_of)
    )
    non_imputed = {
        name: finite_or_null(name) for name in AMOUNTS if name not in BALANCE_AMOUNTS
    }
    unbinned = materialize(
        add_ratios(fill_balances(with_age))
        .withColumns(non_imputed)
        .select(*keep, *RATIOS, "age")
    )
    bins = QuantileBins.fit(
        unbinned if fit_filter is None else unbinned.filter(fit_filter),
        RATIOS,
        settings.n_bins,
    )
    return bins.transform(unbinned).select(*keep, *RATIOS, *RATIO_BINS, "age"), bins


def prepare_for_model(
    spark: SparkSession,
    data_dir: str,
    store: Store,
    settings: Settings,
    keep: Sequence[str] = CODED_LABELS,
    fit_filter: Column | None = None,
) -> DataFrame:
    """Prepare the panel, passing through only the ID columns, `is_default` and `keep`. Writes `bin_edges`."""
    statements = read_table(spark, data_dir, "firm_years")
    fixes = read_table(spark, data_dir, "label_fixes")
    prepared, bins = prepare(
        statements, fixes, settings, [*ROW_ID_COLUMNS, "is_default", *keep], fit_filter
    )
    store.write("bin_edges", bins.to_table(spark))
    return prepared


def write_prepared_panel(
    statements: DataFrame, fixes: DataFrame, store: Store, settings: Settings
) -> DataFrame:
    """Write `bin_edges` and `prepared_panel`, and return the prepared panel."""
    with discarding_intermediates(store.spark):
        prepared, bins = prepare(statements, fixes, settings, statements.columns)
        store.write("bin_edges", bins.to_table(store.spark))
        return store.write("prepared_panel", prepared)


def write_model_table(
    prepared: DataFrame,
    store: Store,
    covariates: Sequence[str] = PANEL_COVARIATES,
    extra_cols: Sequence[str] = (),
    fit_filter: Column | None = None,
) -> DataFrame:
    """Write `label_codes`, `dropped_rows` and `model_table`, and return the model table.

    The model table contains the rows that pass validation, with ages rounded and text covariates
    label-encoded. The encoding is fitted on the valid rows, restricted by `fit_filter` if given.
    """
    labels = [name for name in covariates if name in columns_of_kind(prepared, "text")]
    checks = {
        "unusable default flag": isnotnull("is_default") & is_binary("is_default"),
        "unreadable founding date": isnotnull("age"),
        "age not positive": col("age") > 0,
        "missing label": col("_has_labels"),
        "missing ratio or flag": all_not_null(
            name for name in covariates if name not in labels
        ),
    }
    df = prepared.withColumn("_has_labels", all_not_null(labels))
    if labels:
        training = df.filter(all_of(checks.values()))
        if fit_filter is not None:
            training = training.filter(fit_filter)
            checks["label unseen in training"] = all_not_null(labels)
        df = apply_label_codes(
            df,
            labels,
            store.write("label_codes", lambda: fit_label_codes(training, labels)),
        )

    drop_reason = coalesce(
        *[when(~passed, reason) for reason, passed in checks.items()]
    )
    drop_counts = (
        df.groupBy(drop_reason.alias("reason")).agg(count("*").alias("n_rows")).dropna()
    )
    age = round_age("age").alias("age")
    valid = df.filter(all_of(checks.values())).select(
        *ROW_ID_COLUMNS, "is_default", age, *covariates, *extra_cols
    )
    drop_counts, valid = store.write_all(
        {"dropped_rows": drop_counts, "model_table": valid}
    )
    if logger.isEnabledFor(logging.INFO):
        logger.info("Rows left out of the model table: %s", dict(drop_counts.collect()))
    return valid
