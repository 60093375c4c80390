"""Spelling correction, label encoding and one-hot encoding of string columns using lookup tables.

A lookup table has `column_name`, `level_text` and one value column. Strings are matched exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    try_element_at,
    when,
)

from firmrisk.functions.columns import collection_literal, quoted, deduplicate_names
from firmrisk.operators.joins import lookup_join
from firmrisk.operators.ordering import with_position
from firmrisk.operators.profiling import distinct_levels
from firmrisk.session import materialize

# Spark scans a map literal linearly, so larger lookup tables are joined instead.
MAX_INLINE_ENTRIES = 256


def _look_up(
    df: DataFrame, columns: Sequence[str], lookup_df: DataFrame, value_col: str
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the DataFrame to select from and a lookup expression per column, null for unmatched values."""
    entries = lookup_df.filter(col("column_name").isin(*columns)).select(
        "column_name", "level_text", value_col
    )
    first_entries = entries.limit(MAX_INLINE_ENTRIES + 1).collect()
    if len(first_entries) <= MAX_INLINE_ENTRIES:
        map_type = f"map<string, {entries.schema[value_col].dataType.simpleString()}>"
        maps = {
            name: {
                level: value for column, level, value in first_entries if column == name
            }
            for name in columns
        }
        return df, {
            name: try_element_at(collection_literal(maps[name], map_type), col(name))
            for name in columns
        }

    for name in columns:
        column_entries = entries.filter(col("column_name") == name)
        column_entries = column_entries.select(
            col("level_text").alias(name), col(value_col).alias(f"_found_{name}")
        )
        df = lookup_join(df, column_entries, [name], "left")
    return df, {name: col(f"_found_{name}") for name in columns}


def fix_spellings(
    df: DataFrame, columns: Sequence[str], fixes: DataFrame, count_as: str | None = None
) -> DataFrame:
    """Replace whole values using `fixes` (`label_name`, `found_text`, `fixed_text`), without chaining replacements.

    If `count_as` is set, add a column with that name counting the changed values in each row.
    """
    lookup_df = fixes.withColumnsRenamed(
        {"label_name": "column_name", "found_text": "level_text"}
    )
    source_df, lookups = _look_up(df, columns, lookup_df, "fixed_text")
    output_cols = [
        coalesce(lookups[name], name).alias(name) if name in lookups else name
        for name in df.columns
    ]
    if count_as:
        change_flags = [
            when(lookups[name] != col(name), 1).otherwise(0) for name in columns
        ]
        output_cols.append(sum(change_flags, lit(0)).alias(count_as))
    return source_df.select(*output_cols)


def fit_label_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a lookup table mapping each column's non-null values to a 0-based `code`, in code point order."""
    levels = materialize(distinct_levels(df, columns).drop("n_rows").dropna())
    codes = with_position(levels, ["level_text"], "code", by=["column_name"])
    return codes.withColumn("code", col("code").cast("int"))


def apply_label_codes(
    df: DataFrame, columns: Sequence[str], codes: DataFrame
) -> DataFrame:
    """Replace each value with its label code, or null if it has none."""
    source_df, lookups = _look_up(df, columns, codes, "code")
    return source_df.select(
        *[lookups[name].alias(name) if name in lookups else name for name in df.columns]
    )


def indicator_names(codes: DataFrame) -> DataFrame:
    """Return the `position` and `indicator_name` of each one-hot indicator defined by `codes`."""
    name = concat_ws("_", "column_name", "level_text")
    return codes.select(
        col("code").alias("position"), name.alias("indicator_name")
    ).orderBy("position")


def one_hot(df: DataFrame, column: str, codes: DataFrame) -> DataFrame:
    """Replace a column with a one-hot `indicators` array and the row's `indicator_name`.

    A null or unseen value produces all zeros and a null name.
    """
    n_levels = codes.filter(col("column_name") == column).count()
    source_df, lookups = _look_up(df, [column], codes, "code")
    code, zero = lookups[column], lit(0)
    indicators = concat(
        array_repeat(zero, code), array(lit(1)), array_repeat(zero, n_levels - 1 - code)
    )
    return source_df.select(
        *[name for name in df.columns if name != column],
        coalesce(indicators, array_repeat(zero, n_levels)).alias("indicators"),
        when(code.isNotNull(), concat(lit(f"{column}_"), column)).alias(
            "indicator_name"
        ),
    )


def indicator_columns(df: DataFrame, column: str, codes: DataFrame) -> DataFrame:
    """Replace a column with one 0/1 column `<column>_<level>` per level, numbering any names that collide.

    The levels become part of the schema, so use `one_hot` for high-cardinality columns.
    """
    levels = [
        row.level_text
        for row in codes.filter(col("column_name") == column).orderBy("code").collect()
    ]
    other_cols = [name for name in df.columns if name != column]
    wide_df = df.select(
        *map(quoted, other_cols),
        *[col(column).eqNullSafe(level).cast("int") for level in levels],
    )
    return wide_df.toDF(
        *deduplicate_names([*other_cols, *[f"{column}_{level}" for level in levels]])
    )
