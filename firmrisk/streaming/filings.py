"""Streaming jobs for filings, which are delivered at least once and may arrive out of order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    format_string,
    isnull,
    when,
    year,
)

from firmrisk.functions.columns import all_not_null
from firmrisk.functions.numbers import is_binary, is_zero, safe_divide
from firmrisk.operators import evidence
from firmrisk.operators.profiling import VALUE_SLOTS
from firmrisk.plans.merging import select_newer_filings
from firmrisk.plans.scorecard import Scorecard
from firmrisk.plans.settings import DEFAULT_SETTINGS, Settings
from firmrisk.schema import (
    CODED_LABELS,
    LABELS,
    QUALITATIVE,
    RATIO_AMOUNTS,
    RATIO_TERMS,
    STATEMENT_KEY,
)
from firmrisk.session import materialize
from firmrisk.sources.store import Store
from firmrisk.sources.tables import stream_table
from firmrisk.streaming.runner import process_available_batches, deduplicate_stream


def _stream_deduplicated_filings(
    spark: SparkSession, data_dir: str, files_per_batch: int | None, *columns: str
) -> DataFrame:
    filings_df = stream_table(spark, data_dir, "filings", files_per_batch)
    return deduplicate_stream(filings_df.select("filing_id", *columns), "filing_id")


def _upsert_aggregate(
    counts_df: DataFrame, key: Sequence[str], store: Store, table_name: str
) -> DataFrame:
    """Upsert a streaming aggregate into a table. Rows are running totals, so replaying a batch is idempotent."""
    table = store.table(table_name)
    process_available_batches(
        counts_df,
        store,
        table_name,
        lambda updates_df, _: table.upsert(updates_df, key),
    )
    return table.read_or_empty(counts_df.schema)


def stream_latest_filings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the latest statement for each firm and year. A late-arriving filing never overwrites a newer one.

    Maintains `latest_filings`, and `unkeyed_filings` for filings with a null firm or year.
    """
    store = Store(spark, output)
    filings_df = stream_table(spark, data_dir, "filings", files_per_batch)
    latest_table = store.table("latest_filings")

    def write_batch(batch_df: DataFrame, _: int) -> None:
        null_key_df = batch_df.filter(~all_not_null(STATEMENT_KEY)).dropDuplicates(
            ["filing_id"]
        )
        store.table("unkeyed_filings").upsert(null_key_df, ["filing_id"])
        latest_table.upsert(
            select_newer_filings(batch_df, latest_table),
            STATEMENT_KEY,
            bucket_by="firm_id",
        )

    process_available_batches(filings_df, store, "latest_filings", write_batch)
    return latest_table.read_or_empty(filings_df.schema).drop("filed_at")


def stream_quality_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count filings with zero amounts, invalid default flags and abnormal margins per month.

    Maintains `quality_counts`.
    """
    margin = safe_divide(*RATIO_TERMS["net_margin"])
    conditions = {
        "n_defaults": col("is_default") == 1,
        "n_bad_label": isnull("is_default") | ~is_binary("is_default"),
        "n_zero_equity": is_zero("equity"),
        "n_zero_assets": is_zero("total_assets"),
        "n_zero_liabilities": is_zero("current_liabilities"),
        "n_negative_margin": margin < 0,
        "n_margin_above_one": margin > 1,
    }
    # Use the year and month fields, because formatting the timestamp would involve a time zone conversion.
    month = format_string("%04d-%02d", year("filed_at"), F.month("filed_at"))
    counts_df = (
        _stream_deduplicated_filings(
            spark, data_dir, files_per_batch, "filed_at", "is_default", *RATIO_AMOUNTS
        )
        .groupBy(
            when(isnull("filed_at"), "unknown").otherwise(month).alias("filed_month")
        )
        .agg(
            count("*").alias("n_filings"),
            *[
                count_if(condition).alias(name)
                for name, condition in conditions.items()
            ],
        )
    )
    return _upsert_aggregate(
        counts_df, ["filed_month"], Store(spark, output), "quality_counts"
    )


def stream_woe_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally compute the weight of evidence (WoE) for the qualitative columns.

    Maintains `level_counts`. Every filing affects all weights, so WoE is computed at read time.
    """
    filings_df = _stream_deduplicated_filings(
        spark, data_dir, files_per_batch, "is_default", *QUALITATIVE
    )
    counts_df = evidence.level_counts(filings_df, QUALITATIVE, "is_default")
    stored_df = _upsert_aggregate(
        counts_df, ["feature", *VALUE_SLOTS], Store(spark, output), "level_counts"
    )
    return evidence.compute_woe(stored_df, text_features=LABELS)


def stream_risk_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score each filing exactly once, using a scorecard fitted on the panel and saved by the first call.

    Maintains `risk_scores`.
    """
    store = Store(spark, output)
    scorecard = Scorecard.learn(spark, data_dir, store, settings)
    scores_table = store.table("risk_scores")
    filings_df = _stream_deduplicated_filings(
        spark, data_dir, files_per_batch, *STATEMENT_KEY, *RATIO_AMOUNTS, *CODED_LABELS
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The batch must be consumed to update the state store, even if its scores are already committed.
        scored_df = scorecard.score(materialize(batch_df))
        scores_table.append(
            scored_df.select("filing_id", *STATEMENT_KEY, "partial_hazard"), batch_id
        )

    process_available_batches(filings_df, store, "risk_scores", write_batch)
    return scores_table.read_or_empty(
        "filing_id bigint, firm_id bigint, fiscal_year int, partial_hazard double"
    )
