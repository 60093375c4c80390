"""Read CSV exports of the panel and validate each line against the statement schema.

Spark's CSV parser tolerates stray quotes and pads short lines, so it would accept malformed records.
Lines are therefore validated with regexes first, and only valid ones are parsed. Whitespace is not trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    format_string,
    from_csv,
    isnotnull,
    lit,
    nanvl,
    regexp_extract,
    regexp_extract_all,
    size,
    transform,
    when,
)

from firmrisk.functions.numbers import is_finite
from firmrisk.schema import STATEMENT_COLUMNS, STATEMENT_HEADERS, STATEMENT_TYPES

# Possessive quantifiers ensure linear-time matching and avoid stack overflows on long fields.
FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
WELL_QUOTED = rf"\A{FIELD}(?:,{FIELD})*+\z"
EMPTY_OR_HEADER = rf'\A(?:\z|("?){STATEMENT_HEADERS[0]}\1(?:,|\z))'
MISSING_NUMBER = r'\A("?)(?:NaN)?\1\z'
INTEGER_NUMBER = r'\A("?)(-?[0-9]++)\1\z'
DECIMAL_NUMBER = r'\A("?)(-?[0-9]++(?:\.[0-9]++)?)\1\z'

# Fast path: unquoted numbers too short to overflow. Nearly all lines match and skip per-field validation.
FAST_PATH_FIELDS = {
    "int": "(?:-?[0-9]{1,9}+)?",
    "bigint": "(?:-?[0-9]{1,18}+)?",
    "double": r"(?:-?[0-9]{1,300}+(?:\.[0-9]++)?)?",
    "string": FIELD,
}
FAST_PATH_LINE = (
    r"\A"
    + ",".join(FAST_PATH_FIELDS[dtype] for dtype in STATEMENT_TYPES.values())
    + r"\z"
)


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files under `path` as one row per line, with `file_name` and `line_text`."""
    lines = spark.read.text(path, recursiveFileLookup=True)
    return lines.select(
        col("_metadata.file_path").alias("file_name"), col("value").alias("line_text")
    )


def parse_valid_lines(lines: DataFrame) -> DataFrame:
    """Parse valid data lines into typed statement columns. Empty fields and numeric NaNs become null."""
    raw_fields = from_csv(
        "line_text",
        ", ".join(f"{name} string" for name in STATEMENT_COLUMNS),
        {"escape": '"'},
    )
    typed_cols = [
        _cast_field(col("_texts")[name], dtype).alias(name)
        for name, dtype in STATEMENT_TYPES.items()
    ]
    return (
        _filter_data_lines(lines)
        .filter(_line_rejection_reason().isNull())
        .withColumn("_texts", raw_fields)
        .select(*lines.columns, *typed_cols)
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return invalid data lines with their rejection `reason`. Empty lines and headers are skipped."""
    return (
        _filter_data_lines(lines)
        .withColumn("reason", _line_rejection_reason())
        .filter(isnotnull("reason"))
    )


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(~col("line_text").rlike(EMPTY_OR_HEADER))


def _cast_field(text: Column, dtype: str) -> Column:
    return (
        nanvl(text.try_cast(dtype), lit(None))
        if dtype == "double"
        else text.try_cast(dtype)
    )


def _line_rejection_reason() -> Column:
    text = col("line_text")
    fields = regexp_extract_all(concat(text, lit(",")), lit(rf"\G({FIELD}),"), 1)
    # Wrap the fields in a single-element array so that the line is split only once for all checks.
    return (
        when(text.rlike(FAST_PATH_LINE), None)
        .when(
            text.rlike(WELL_QUOTED),
            transform(array(fields), _field_rejection_reason)[0],
        )
        .otherwise("unclosed or stray quote")
    )


def _field_rejection_reason(fields: Column) -> Column:
    expected = len(STATEMENT_COLUMNS)
    reason = when(
        size(fields) != expected,
        format_string(f"%d field(s) instead of {expected}", size(fields)),
    )
    for index, (name, dtype) in enumerate(STATEMENT_TYPES.items()):
        if dtype != "string":
            digits = regexp_extract(
                fields[index],
                DECIMAL_NUMBER if dtype == "double" else INTEGER_NUMBER,
                2,
            )
            is_valid = coalesce(
                is_finite(digits.try_cast(dtype)), fields[index].rlike(MISSING_NUMBER)
            )
            reason = reason.when(~is_valid, f"{name} is no valid {dtype}")
    return reason
