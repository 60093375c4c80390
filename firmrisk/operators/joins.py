"""Equi-joins that handle skewed join keys on the left side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from firmrisk.operators.ordering import RangeBounds
from firmrisk.session import broadcast_bytes, row_count

BYTES_PER_FIELD = 16


def salted_join(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with salting to spread the hot keys of `left_df` over several tasks.

    The salt is a hash of all columns, so `left_df` should include an id. Only the rows of `right_df`
    that match a hot key are replicated. `how` must be inner, left, left_semi or left_anti.
    """
    key_hash = xxhash64(*on)
    hot_keys = RangeBounds.of(left_df, [key_hash]).frequent_values()
    if not hot_keys:
        return left_df.join(right_df, list(on), how)

    n_salts = when(key_hash.isin(*hot_keys), 4 * max(hot_keys.values())).otherwise(1)
    salted_df = left_df.withColumn("_salt", pmod(F.hash(*left_df.columns), n_salts))
    cast_df = right_df.withColumns(
        {name: col(name).try_cast(left_df.schema[name].dataType) for name in on}
    )
    replicated_df = cast_df.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast-join a materialized table of scalar columns, or use a salted join if it is too large."""
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(on), how)
    return salted_join(df, lookup_df, on, how)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of scalar columns if it fits; for joins without hot keys."""
    return broadcast(df) if fits_broadcast(df) else df


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized table of scalar columns is within the session's broadcast threshold."""
    max_bytes = broadcast_bytes(df.sparkSession)
    bytes_per_row = len(df.columns) * BYTES_PER_FIELD
    size_aggs = [
        F.sum(octet_length(name))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    if not size_aggs:
        return row_count(df) * bytes_per_row <= max_bytes
    [(n_rows, *column_bytes)] = df.agg(count("*"), *size_aggs).collect()
    return n_rows * bytes_per_row + sum(size or 0 for size in column_bytes) <= max_bytes
