"""Operators on panel (entity-by-period) data: filtering, deduplication, histories and label correction."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, max_by, struct, when
from pyspark.sql.types import FractionalType, IntegralType, StringType

from firmrisk.errors import InputError
from firmrisk.functions.columns import (
    ColumnOrName,
    any_of,
    all_not_null,
    sort_key,
    stack,
)
from firmrisk.functions.numbers import is_zero
from firmrisk.operators.joins import salted_join

KINDS = {"integer": IntegralType, "float": FractionalType, "text": StringType}


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str = "The input"
) -> None:
    """Raise `InputError` listing any required columns that are missing."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise InputError(
            f"{table_name} lacks the required column(s): {', '.join(missing)}."
        )


def require_features(features: Sequence[str], outcomes: Sequence[str]) -> None:
    """Raise `InputError` if the feature list is empty or contains an outcome column (label leakage)."""
    if not features:
        raise InputError("A model needs at least one feature.")
    leaked = [
        name
        for name in outcomes
        if name.lower() in {feature.lower() for feature in features}
    ]
    if leaked:
        raise InputError(
            f"The features must not contain the label: {', '.join(leaked)}."
        )


def column_kinds(df: DataFrame) -> dict[str, str]:
    """Map each column to its type category: 'integer', 'float', 'text' or 'other'."""
    return {
        field.name: next(
            (
                kind
                for kind, base_type in KINDS.items()
                if isinstance(field.dataType, base_type)
            ),
            "other",
        )
        for field in df.schema
    }


def columns_of_kind(df: DataFrame, kind: str) -> list[str]:
    """Return the names of the columns in the given type category, in schema order."""
    return [
        name for name, column_kind in column_kinds(df).items() if column_kind == kind
    ]


def first_rows(df: DataFrame, id_column: str, n_rows: int) -> DataFrame:
    """Return the rows with the lowest unique ids. Only the ids are fully scanned; file statistics prune the rest."""
    [(max_id,)] = (
        df.select(id_column)
        .orderBy(id_column)
        .limit(n_rows)
        .agg(F.max(id_column))
        .collect()
    )
    return df.filter(col(id_column) <= lit(max_id)).orderBy(id_column).limit(n_rows)


def zero_entries(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Return one row per zero value, with its `column_name`."""
    affected_df = df.filter(any_of(map(is_zero, columns)))
    unpivoted_df = affected_df.select(
        *keep, stack({"column_name": name, "_zero": is_zero(name)} for name in columns)
    )
    return unpivoted_df.filter("_zero").drop("_zero")


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate to the latest row per key, optionally adding the key's row count as `count_as`.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    payload = struct(*[name for name in df.columns if name not in keys])
    latest_df = df.groupBy(*keys).agg(
        max_by(payload, sort_key(order)).alias("_row"), count("*").alias("_count")
    )
    columns = [
        name if name in keys else col("_row")[name].alias(name) for name in df.columns
    ]
    return latest_df.select(
        *columns, *([col("_count").alias(count_as)] if count_as else [])
    )


def join_latest(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    order: Sequence[str],
    count_as: str,
) -> DataFrame:
    """Left-join each row to its latest match in `right_df` and add the match count as `count_as`.

    No row of `left_df` is dropped or duplicated, regardless of the contents of `right_df`.
    """
    latest_df = latest_per_key(
        right_df.filter(col(key).isNotNull()), [key], order, count_as
    )
    return left_df.join(latest_df, key, "left").fillna(0, [count_as])


def anchored_history(
    df: DataFrame, entity: str, period: str, is_anchor: Column, summary: Column
) -> DataFrame:
    """Return an entity's full history once for each period in which one of its rows satisfies `is_anchor`.

    Adds `anchor_period` and `summary`, an aggregate over that period's matching rows. Aggregating the
    anchors by period bounds the output at (periods x rows), even for a heavily skewed entity.
    """
    matching_df = df.filter(is_anchor & all_not_null([entity, period]))
    anchors_df = matching_df.groupBy(entity, col(period).alias("anchor_period")).agg(
        summary
    )
    return salted_join(df.filter(col(entity).isNotNull()), anchors_df, [entity])


def align_event_to_last_row(
    df: DataFrame, event: str, entity: str, order: Sequence[str], output_column: str
) -> DataFrame:
    """Add `output_column`, the event flag moved to the last row of every entity that has an event.

    The flag is unchanged for other entities and for rows with a null entity or order value.
    """
    has_keys = all_not_null([entity, *order])
    last_rows_df = (
        df.filter(has_keys)
        .groupBy(entity)
        .agg(
            F.max(sort_key(order)).alias("_last"),
            bool_or(col(event) == 1).alias("_ever"),
        )
        .filter("_ever")
    )
    aligned = when(
        has_keys & col("_ever"), (sort_key(order) == col("_last")).cast("int")
    )
    return salted_join(df, last_rows_df, [entity], "left").select(
        *df.columns, aligned.otherwise(col(event)).alias(output_column)
    )
