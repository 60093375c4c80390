"""Incremental ingestion of uploaded workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from firmrisk.plans.intake import INTAKE_TABLES
from firmrisk.session import discarding_intermediates, row_count, shuffle_partitions
from firmrisk.sources.store import Store
from firmrisk.sources.tables import stream_table
from firmrisk.sources.upload_folders import (
    list_files,
    read_upload_contents,
    assign_workbook_ids,
)
from firmrisk.sources.workbooks import unpack_workbooks
from firmrisk.streaming.runner import process_available_batches

LOG_SCHEMA = "workbook_id bigint, file_name string, status string, n_rows bigint, n_defaults bigint"


def stream_workbook_intake(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the uploads table, append each file's statements exactly once, and log its status.

    Maintains `statements`, `rejected_uploads` and `upload_log`, and returns the log.
    """
    store = Store(spark, output)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Repartition because a batch is often a single Parquet file, and shuffling uploads is far cheaper than parsing them.
        _ingest_batch(
            batch_df.repartition(shuffle_partitions(spark), "workbook_id"),
            batch_id,
            store,
        )

    process_available_batches(
        stream_table(spark, data_dir, "workbooks", files_per_batch),
        store,
        "uploads",
        write_batch,
    )
    return store.table("upload_log").read_or_empty(LOG_SCHEMA)


def watch_upload_folder(
    spark: SparkSession,
    upload_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Like `stream_workbook_intake`, but ingest files moved into a folder, including hidden and empty files.

    Each batch is first recorded in `claimed_files`, so an interrupted run resumes with the same batch.
    """
    store = Store(spark, output)
    files_df = list_files(spark, upload_dir)
    manifest_table = store.table("claimed_files")
    batch_id = manifest_table.read().first().batch_id if manifest_table.exists() else -1
    while True:
        if manifest_table.exists() and not all(
            store.table(name).has_batch(batch_id) for name in INTAKE_TABLES
        ):
            with discarding_intermediates(spark):
                _ingest_batch(
                    read_upload_contents(manifest_table.read(), upload_dir),
                    batch_id,
                    store,
                )
        log_df = store.table("upload_log").read_or_empty(LOG_SCHEMA)
        new_df = files_df.join(log_df, "file_name", "left_anti")
        batch_df = assign_workbook_ids(
            (
                new_df.orderBy("file_name").limit(files_per_batch)
                if files_per_batch
                else new_df
            ),
            taken=log_df,
        )
        if not row_count(batch_df):
            return log_df
        batch_id += 1
        manifest_table.replace(batch_df.withColumn("batch_id", lit(batch_id)))


def _ingest_batch(uploads_df: DataFrame, batch_id: int, store: Store) -> None:
    for name, df in zip(INTAKE_TABLES, unpack_workbooks(uploads_df)):
        store.table(name).append(df, batch_id)
