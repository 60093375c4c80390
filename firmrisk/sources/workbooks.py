"""Parse uploaded spreadsheets into a table of statements.

An upload is a row of `workbook_id`, `file_name` and `file_bytes`, read from a folder or a table.
Tasks stream cells from the files in parallel, and Spark expressions cast them to the column types.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, get, isnotnull, when, zip_with
from pyspark.sql.pandas.types import from_arrow_schema

from firmrisk.functions.dates import date_from_serial
from firmrisk.functions.numbers import finite_or_null
from firmrisk.operators.joins import lookup_join
from firmrisk.schema import STATEMENT_COLUMNS, STATEMENT_HEADERS, STATEMENT_TYPES
from firmrisk.session import materialize
from firmrisk.sources.xlsx import Cell, UnreadableFile, read_first_sheet_rows

LOADED = "loaded"
UNREADABLE = "unreadable"
MISSING_COLUMN = "missing_column"

PLAIN_DECIMAL = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
ABSENT_CELL = (None, False)
ROWS_PER_BATCH = 2_000

# Parser output: one row of cells per statement, followed by one status row for the file.
UNPACKED_SCHEMA = pa.schema(
    {
        "workbook_id": pa.int64(),
        "sheet_row": pa.int32(),
        "texts": pa.list_(pa.string()),
        "are_numbers": pa.list_(pa.bool_()),
        "other_cells": pa.map_(
            pa.string(), pa.struct({"text": pa.string(), "is_number": pa.bool_()})
        ),
        "file_name": pa.string(),
        "headers": pa.list_(pa.string()),
        "status": pa.string(),
        "reason": pa.string(),
        "file_bytes": pa.binary(),
    }
)


class IntakeResult(NamedTuple):
    """The result of parsing a set of uploads."""

    statements: DataFrame
    """Parsed rows with `workbook_id`, `sheet_row` and the statement columns."""
    files: DataFrame
    """One row per upload with `workbook_id`, `file_name`, `status`, `n_rows` and `n_defaults`."""
    rejected: DataFrame
    """Rejected uploads with their `reason` and original `file_bytes`."""


def unpack_workbooks(uploads_df: DataFrame, all_columns: bool = False) -> IntakeResult:
    """Parse each upload's first sheet once, without shuffling the files. Corrupt or incomplete files are rejected entirely.

    With `all_columns`, statements also include `other_cells` keyed by header, files include `headers`,
    and rows with no value under any header are dropped.
    """
    unpack = partial(_unpack_batches, all_columns=all_columns)
    cells_df = uploads_df.select("workbook_id", "file_name", "file_bytes").mapInArrow(
        unpack, from_arrow_schema(UNPACKED_SCHEMA)
    )
    parsed_df = materialize(_with_typed_columns(cells_df))

    # Corruption may be detected after some of a file's rows have already been emitted.
    rejected_df = parsed_df.where(col("status") != LOADED)
    rows_df = parsed_df.where(isnotnull("sheet_row"))
    statements_df = lookup_join(
        rows_df, rejected_df.select("workbook_id"), ["workbook_id"], "left_anti"
    )
    columns_to_drop = [] if all_columns else ["other_cells", "headers"]
    return IntakeResult(
        statements_df.select(
            "workbook_id", "sheet_row", *STATEMENT_COLUMNS, "other_cells"
        ).drop(*columns_to_drop),
        _build_upload_log(
            statements_df.unionByName(parsed_df.where(isnotnull("status")))
        ).drop(*columns_to_drop),
        rejected_df.select(
            "workbook_id", "file_name", "status", "reason", "file_bytes"
        ),
    )


def _build_upload_log(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.groupBy("workbook_id").agg(
        F.max("file_name").alias("file_name"),
        F.max("status").alias("status"),
        count("sheet_row").alias("n_rows"),
        count_if(col("is_default") == 1).alias("n_defaults"),
        F.max("headers").alias("headers"),
    )


def _unpack_batches(
    batches: Iterator[pa.RecordBatch], all_columns: bool
) -> Iterator[pa.RecordBatch]:
    uploads = (upload for batch in batches for upload in batch.to_pylist())
    records = (
        record
        for upload in uploads
        for record in _parse_workbook(**upload, all_columns=all_columns)
    )
    for chunk in batched(records, ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(chunk, UNPACKED_SCHEMA)


def _parse_workbook(
    workbook_id: int, file_name: str, file_bytes: bytes | None, all_columns: bool
) -> Iterator[dict]:
    file_info, positions, missing_headers = (
        {"workbook_id": workbook_id, "file_name": file_name},
        {},
        STATEMENT_HEADERS,
    )
    try:
        for row_number, cells in read_first_sheet_rows(file_bytes or b""):
            if row_number == 1:
                positions = {
                    header: position
                    for position, (header, _) in sorted(cells.items(), reverse=True)
                }
                missing_headers = [
                    header for header in STATEMENT_HEADERS if header not in positions
                ]
            elif not missing_headers and not (
                all_columns and cells.keys().isdisjoint(positions.values())
            ):
                yield {
                    "workbook_id": workbook_id,
                    "sheet_row": row_number,
                } | _extract_statement_cells(cells, positions, all_columns)
    except UnreadableFile as error:
        yield file_info | {
            "status": UNREADABLE,
            "reason": str(error),
            "file_bytes": file_bytes,
        }
        return
    if missing_headers:
        reason = f"row 1 lacks the header(s): {', '.join(missing_headers)}"
        yield file_info | {
            "status": MISSING_COLUMN,
            "reason": reason,
            "file_bytes": file_bytes,
        }
    else:
        yield file_info | {"status": LOADED, "headers": list(positions)}


def _extract_statement_cells(
    cells: dict[int, Cell], positions: dict[str, int], all_columns: bool
) -> dict:
    """Extract the text and numeric flag of each declared cell in schema order, plus extra cells with `all_columns`.

    `positions` maps each header to its column number, using the leftmost column for duplicate headers.
    """
    texts, numeric_flags = zip(
        *[cells.get(positions[header], ABSENT_CELL) for header in STATEMENT_HEADERS]
    )
    extra_headers = positions.keys() - STATEMENT_HEADERS if all_columns else ()
    other_cells = [
        (header, cells[positions[header]])
        for header in extra_headers
        if positions[header] in cells
    ]
    return {"texts": texts, "are_numbers": numeric_flags, "other_cells": other_cells}


def _with_typed_columns(cells_df: DataFrame) -> DataFrame:
    """Cast raw cells to typed statement columns. Values that are invalid for their column become null."""
    numeric_texts = zip_with(
        "texts",
        "are_numbers",
        lambda text, is_number: when(is_number | text.rlike(PLAIN_DECIMAL), text),
    )
    cast_exprs, validation_exprs = {}, {}
    for index, (name, data_type) in enumerate(STATEMENT_TYPES.items()):
        text, numeric_text = get("texts", index), get("numerals", index)
        if name == "founded_on":
            date = date_from_serial(numeric_text.try_cast("double")).cast("string")
            cast_exprs[name] = when(get("are_numbers", index), date).otherwise(text)
        elif data_type == "string":
            cast_exprs[name] = text
        elif data_type == "double":
            cast_exprs[name] = numeric_text.try_cast("double")
            validation_exprs[name] = finite_or_null(name)
        else:
            # Casting via decimal preserves the precision of large IDs and still parses 2015.0 and 2.015E3.
            cast_exprs[name] = numeric_text.try_cast("decimal(38, 18)")
            validation_exprs[name] = when(
                col(name) % 1 == 0, col(name).try_cast(data_type)
            )
    typed_df = (
        cells_df.withColumn("numerals", numeric_texts)
        .withColumns(cast_exprs)
        .withColumns(validation_exprs)
    )
    return typed_df.drop("texts", "are_numbers", "numerals")
