"""Ingest CSV exports and uploaded workbooks into typed tables, quarantining invalid input with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmrisk.schema import STATEMENT_COLUMNS
from firmrisk.session import discarding_intermediates
from firmrisk.sources.csv_exports import (
    parse_valid_lines,
    read_export_files,
    rejected_lines,
)
from firmrisk.sources.store import Store
from firmrisk.sources.tables import read_table
from firmrisk.sources.upload_folders import read_upload_folder
from firmrisk.sources.workbooks import unpack_workbooks

# Output table names for the three fields of `workbooks.IntakeResult`, in field order.
INTAKE_TABLES = ("statements", "upload_log", "rejected_uploads")


def write_export_statements(lines: DataFrame, origin: str, store: Store) -> DataFrame:
    """Write `rejected_lines` and `statements`, and return the latter. `origin` names the lineage column to keep."""
    store.write("rejected_lines", rejected_lines(lines))
    return store.write(
        "statements", parse_valid_lines(lines).select(origin, *STATEMENT_COLUMNS)
    )


def load_panel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the table of CSV export lines using the statement schema.

    Writes `statements` and `rejected_lines`; a rerun overwrites both.
    """
    return write_export_statements(
        read_table(spark, data_dir, "export_lines"), "line_id", Store(spark, output)
    )


def load_export_folder(
    spark: SparkSession, export_dir: str, output: str | None = None
) -> DataFrame:
    """Load statements like `load_panel`, but directly from a directory of CSV files."""
    return write_export_statements(
        read_export_files(spark, export_dir), "file_name", Store(spark, output)
    )


def write_workbook_statements(uploads: DataFrame, store: Store) -> DataFrame:
    """Write `statements`, `upload_log` and `rejected_uploads`, and return `statements`."""
    if store.is_done(*INTAKE_TABLES):
        return store.read("statements")
    with discarding_intermediates(store.spark):
        return store.write_all(dict(zip(INTAKE_TABLES, unpack_workbooks(uploads))))[0]


def ingest_workbooks(
    spark: SparkSession, upload_dir: str, output: str | None = None
) -> DataFrame:
    """Read a directory of .xlsx files into one statement table.

    Writes `statements`, `upload_log` and `rejected_uploads`; a rerun overwrites them.
    """
    return write_workbook_statements(
        read_upload_folder(spark, upload_dir), Store(spark, output)
    )
