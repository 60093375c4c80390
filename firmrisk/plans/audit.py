"""Audit all columns in the uploaded workbooks, including those outside the declared statement schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, explode, lit, try_element_at

from firmrisk.functions.columns import deduplicate_names
from firmrisk.functions.numbers import finite_or_null
from firmrisk.operators import profiling
from firmrisk.operators.evidence import information_values
from firmrisk.operators.panel import columns_of_kind
from firmrisk.schema import STATEMENT_COLUMNS, STATEMENT_HEADERS
from firmrisk.session import concurrently, create_small_dataframe
from firmrisk.sources.store import Store
from firmrisk.sources.upload_folders import read_upload_folder
from firmrisk.sources.workbooks import LOADED, PLAIN_DECIMAL, unpack_workbooks

ROW_POSITION_COLUMNS = ("workbook_id", "sheet_row")


def workbook_column_audit(
    spark: SparkSession, upload_dir: str, output: str | None = None
) -> DataFrame:
    """Report the type, profile and information value of every column in the accepted workbooks.

    An undeclared column is inferred as float if all its values are numeric, and as text otherwise.
    Writes `statements` (all columns), `stored_columns` (maps each header to its name in `statements`),
    `upload_log`, `rejected_uploads`, `text_levels`, `boxplot_stats` and `column_audit`.
    """
    store = Store(spark, output)
    workbooks = unpack_workbooks(
        read_upload_folder(spark, upload_dir), all_columns=True
    )
    accepted_files = workbooks.files.filter(col("status") == LOADED)
    # Safe to collect: each header becomes a table column, so the result is no larger than the schema.
    file_counts = dict(
        accepted_files.select(explode("headers").alias("header"))
        .groupBy("header")
        .count()
        .collect()
    )
    extra_headers = sorted(file_counts.keys() - STATEMENT_HEADERS)

    wide_df = _expand_other_cells(workbooks.statements, extra_headers)
    stored_names = deduplicate_names(
        [*ROW_POSITION_COLUMNS, *STATEMENT_COLUMNS, *extra_headers]
    )
    columns = zip(
        [*STATEMENT_HEADERS, *extra_headers],
        stored_names[len(ROW_POSITION_COLUMNS) :],
        wide_df.drop(*ROW_POSITION_COLUMNS).columns,
    )
    header_rows = [
        (header, *names, file_counts[header])
        for header, *names in columns
        if header in file_counts
    ]
    headers = create_small_dataframe(
        spark,
        header_rows,
        "header string, stored_name string, column_name string, n_files bigint",
    )
    tables = {
        "statements": wide_df.toDF(*stored_names),
        "stored_columns": headers.select("header", "stored_name"),
        "upload_log": workbooks.files.drop("headers"),
        "rejected_uploads": workbooks.rejected,
    }
    statements = (
        store.write_all(tables)[0].toDF(*wide_df.columns).drop(*ROW_POSITION_COLUMNS)
    )
    return _write_reports(statements, headers, store)


def _expand_other_cells(statements: DataFrame, headers: list[str]) -> DataFrame:
    """Expand `other_cells` into typed columns, named by index because headers may contain any character."""
    cells = statements.select(explode("other_cells").alias("header", "cell"))
    non_numeric_cells = cells.filter(
        ~col("cell.is_number") & ~col("cell.text").rlike(PLAIN_DECIMAL)
    )
    text_headers = {
        header for (header,) in non_numeric_cells.select("header").distinct().collect()
    }
    extra_columns = {}
    for index, header in enumerate(headers):
        text = try_element_at("other_cells", lit(header))["text"]
        extra_columns[f"other_{index}"] = (
            text if header in text_headers else finite_or_null(text.try_cast("double"))
        )
    return statements.withColumns(extra_columns).drop("other_cells")


def _write_reports(
    statements: DataFrame, headers: DataFrame, store: Store
) -> DataFrame:
    def write_report(name: str, report: DataFrame) -> None:
        report_with_headers = broadcast(headers.select("column_name", "header")).join(
            report, "column_name"
        )
        store.write(name, report_with_headers.drop("column_name"))

    iv_df = information_values(
        statements, statements.drop("is_default").columns, "is_default"
    )
    audit = (
        headers.join(profiling.profile_columns(statements), "column_name")
        .join(
            iv_df.select(col("feature").alias("column_name"), "iv"),
            "column_name",
            "left",
        )
        .select(
            "header",
            "kind",
            "n_files",
            "n_rows",
            "n_null",
            "n_zero",
            "n_distinct",
            "iv",
        )
    )
    return concurrently(
        store.spark,
        lambda: store.write("column_audit", audit),
        lambda: write_report(
            "text_levels",
            profiling.distinct_levels(statements, columns_of_kind(statements, "text")),
        ),
        lambda: write_report(
            "boxplot_stats",
            profiling.boxplot_stats(statements, columns_of_kind(statements, "float")),
        ),
    )[0]
