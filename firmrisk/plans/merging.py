"""Incrementally upsert filings into a stored panel with one statement per firm and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, isnotnull, lit, max_by, struct, when

from firmrisk.functions.columns import all_not_null, sort_key
from firmrisk.operators.filling import impute_zeros
from firmrisk.operators.panel import latest_per_key
from firmrisk.plans.preparation import add_ratios
from firmrisk.schema import (
    BALANCE_AMOUNTS,
    RATIOS,
    STATEMENT_COLUMNS,
    STATEMENT_KEY,
    TABLES,
)
from firmrisk.session import materialize, row_count
from firmrisk.sources.store import Store, Table
from firmrisk.sources.tables import read_table

# Ordering columns used to pick the latest filing per firm and year; nulls sort as oldest.
FILING_ORDER = ("filed_at", "filing_id")
# The panel also stores the raw amounts so they can be re-imputed when a later filing arrives.
RAW_BALANCE_COLUMNS = {name: f"entered_{name}" for name in BALANCE_AMOUNTS}
SOURCE_COLUMNS = ("origin", *FILING_ORDER, *STATEMENT_COLUMNS)


def merge_filings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert filings into the stored panel and recompute the affected imputed amounts and ratios.

    The first run initializes `panel` from the raw statements. Each run then rewrites only the firms
    with newer filings and reads only their buckets. Rows with a null firm or year are written to
    `unkeyed_statements` and `unkeyed_filings`.
    An interrupted run leaves the panel readable, and a rerun completes the merge.
    """
    store = Store(spark, output)
    has_key = all_not_null(STATEMENT_KEY)
    panel = store.table("panel")
    if not panel.exists():
        statements = read_table(spark, data_dir, "firm_years")
        store.write("unkeyed_statements", statements.filter(~has_key))
        metadata = {
            name: lit(None).cast(TABLES["filings"][name]) for name in FILING_ORDER
        } | {"origin": lit("kept")}
        latest = latest_per_key(statements.filter(has_key), STATEMENT_KEY, ["row_id"])
        panel.upsert(
            _add_derived_columns(latest.withColumns(metadata)),
            STATEMENT_KEY,
            bucket_by="firm_id",
        )

    filings = read_table(spark, data_dir, "filings")
    store.write("unkeyed_filings", filings.filter(~has_key))
    upsert_filings(panel, filings)
    return panel.read().select(
        *STATEMENT_KEY, "origin", "filing_id", "is_default", *BALANCE_AMOUNTS, *RATIOS
    )


def select_newer_filings(filings: DataFrame, table: Table) -> DataFrame:
    """Return the latest filing per firm and year, unless the table already has the same or a newer filing."""
    latest = materialize(
        latest_per_key(
            filings.filter(all_not_null(STATEMENT_KEY)), STATEMENT_KEY, FILING_ORDER
        )
    )
    if not table.exists():
        return latest
    incoming = latest.select(*STATEMENT_KEY, sort_key(FILING_ORDER).alias("offered"))
    existing = table.read(touched_by=latest)
    stale = existing.join(incoming, list(STATEMENT_KEY)).filter(
        col("offered") <= sort_key(FILING_ORDER)
    )
    return materialize(
        latest.join(stale, list(STATEMENT_KEY), "left_anti").select(*latest.columns)
    )


def upsert_filings(panel: Table, filings: DataFrame) -> None:
    """Upsert one batch of filings into the panel. The upsert is idempotent and handles out-of-order batches."""
    updates = select_newer_filings(filings, panel)
    if not row_count(updates):
        return
    affected = panel.read(touched_by=updates).join(updates, "firm_id", "left_semi")
    existing = affected.withColumns(
        {name: col(raw_name) for name, raw_name in RAW_BALANCE_COLUMNS.items()}
    )
    versions = existing.select(*SOURCE_COLUMNS).unionByName(
        updates.withColumn("origin", lit("inserted"))
    )
    merged = versions.groupBy(*STATEMENT_KEY).agg(
        max_by(struct(*SOURCE_COLUMNS), sort_key(FILING_ORDER)).alias("latest"),
        bool_or(col("origin") != "inserted").alias("was_in_panel"),
    )
    origin = when(col("was_in_panel") & isnotnull("filing_id"), "updated").otherwise(
        col("origin")
    )
    panel.upsert(
        _add_derived_columns(
            merged.select("latest.*", "was_in_panel").withColumn("origin", origin)
        ),
        STATEMENT_KEY,
    )


def _add_derived_columns(statements: DataFrame) -> DataFrame:
    """Add imputed amounts and ratios. Each firm has at most one row per year, so `all_short=True` is safe."""
    raw_cols = [
        col(name).alias(raw_name) for name, raw_name in RAW_BALANCE_COLUMNS.items()
    ]
    df = statements.select(*SOURCE_COLUMNS, *raw_cols)
    return add_ratios(
        impute_zeros(df, BALANCE_AMOUNTS, "firm_id", ["fiscal_year"], all_short=True)
    )
