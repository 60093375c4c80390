"""Running totals and row numbers over ordered data too large for one task.

A window over a whole table, or over a heavily skewed group, runs in a single task. This module
samples the sort key to split the rows into ranges of about equal size, runs windows within each
range, and offsets each range by the total of the preceding ones. The range boundaries are literals
in the query plan, so range assignment is deterministic across task retries.

These operators read their input several times, so pass a scan or a materialized table.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Container, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    asc,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from firmrisk.functions.columns import (
    ColumnOrName,
    as_column,
    collection_literal,
    sort_key,
)
from firmrisk.functions.draws import uniform
from firmrisk.session import chunk_count, row_count

SAMPLES_PER_RANGE = 48
# Range partitioning needs a sample and extra stages, which only pay off for ranges of several regular chunks.
ROW_COST = 0.2


@dataclass(frozen=True)
class RangeBounds:
    """Ascending range boundaries of a sort key; there are fewer than `session.MAX_CHUNKS` of them."""

    key: Column
    key_type: str
    cuts: list[dict]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[ColumnOrName],
        n_rows: int | None = None,
        n_ranges: int | None = None,
        sample_by: str | None = None,
    ) -> RangeBounds:
        """Compute boundaries that split `df` evenly. Equal keys always fall in the same range.

        By default the number of ranges is derived from the row count. Pass a unique id column as
        `sample_by` to make the boundaries independent of how `df` is partitioned.
        """
        key_struct = sort_key(key)
        [(_, key_type)] = df.select(key_struct).dtypes
        if n_rows is None and n_ranges != 1:
            n_rows = row_count(df)
        n_ranges = n_ranges or chunk_count(df.sparkSession, n_rows, ROW_COST)
        if n_ranges == 1:
            return cls(key_struct, key_type, [])
        fraction = min(1.0, SAMPLES_PER_RANGE * n_ranges / max(n_rows, 1))
        sample_df = (
            df.filter(uniform(0, "cuts", sample_by) < fraction)
            if sample_by
            else df.sample(fraction, seed=0)
        )
        keys_df = sample_df.select(key_struct.alias("key")).agg(
            sort_array(collect_list("key")).alias("keys")
        )
        boundaries = transform(
            sequence(lit(1), lit(n_ranges - 1)),
            lambda index: get("keys", (index / n_ranges * size("keys")).cast("int")),
        )
        [(boundaries_json,)] = keys_df.select(
            to_json(array_compact(boundaries))
        ).collect()
        return cls(key_struct, key_type, json.loads(boundaries_json))

    def frequent_values(self) -> dict[Any, int]:
        """Return the boundary count for each value of the first key column that fills at least one range."""
        boundary_counts = Counter(boundary.get("k0") for boundary in self.cuts)
        return {value: count for value, count in boundary_counts.items() if count > 1}

    def within(self, values: Container) -> RangeBounds:
        """Return a copy with only the boundaries whose first key column is in `values`."""
        return replace(
            self,
            cuts=[boundary for boundary in self.cuts if boundary.get("k0") in values],
        )

    def assign(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add each row's range index as `output_column`.

        This is a binary search with one projection per bit of the index, each holding the boundaries
        for its level. Unlike a higher-order function, it stays inside whole-stage code generation.
        """
        df = df.withColumns(
            {output_column: lit(0), "_key": self.key.cast(self.key_type)}
        )
        prefix, key = col(output_column), col("_key")
        for bit in reversed(range(len(self.cuts).bit_length())):
            boundaries = collection_literal(
                self.cuts[(1 << bit) - 1 :: 2 << bit], f"array<{self.key_type}>"
            )
            df = df.withColumn(
                output_column,
                2 * prefix + when(get(boundaries, prefix) <= key, 1).otherwise(0),
            )
        return df.drop("_key")


@dataclass(frozen=True)
class OrderedRows:
    """Range-partitioned rows with a sort order within groups, reusable for multiple running totals."""

    ranged: DataFrame
    order: tuple[Column, ...]
    is_cut: bool

    @classmethod
    def of(
        cls, df: DataFrame, order: Sequence[ColumnOrName], by: Sequence[str] = ()
    ) -> OrderedRows:
        """Order `df` within the groups defined by `by`. Aggregate first if many rows share a sort key."""
        bounds = RangeBounds.of(df, [*by, *order])
        # Without `by`, all rows form one group. Its windows cover at most one range or one row per range,
        # so use a computed 0 as the key: a literal would trigger Spark's unpartitioned window warning.
        group_key = sort_key(by) if by else F.hash(*order) % 1
        ranged_df = bounds.assign(df, "_range").withColumn("_series", group_key)
        return cls(ranged_df, tuple(map(as_column, order)), is_cut=bool(bounds.cuts))

    @property
    def rows(self) -> DataFrame:
        """The input rows with the totals added so far."""
        return self.ranged.drop("_range", "_series")

    def accumulate(
        self, values: Mapping[str, ColumnOrName], descending: bool = False
    ) -> OrderedRows:
        """Add the running total `<name>`, including the current row and its ties, and group total `<name>_total`."""
        direction = desc if descending else asc
        range_window = Window.partitionBy("_series", "_range").orderBy(
            *map(direction, self.order)
        )
        partial_df = self.ranged.withColumns(
            {name: F.sum(value).over(range_window) for name, value in values.items()}
        )
        if not self.is_cut:
            full_window = range_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            totals = {
                f"{name}_total": F.sum(value).over(full_window)
                for name, value in values.items()
            }
            return replace(self, ranged=partial_df.withColumns(totals))

        if any(
            dtype == "double" for name, dtype in partial_df.dtypes if name in values
        ):
            # Summing again in a different order would change the floating-point rounding, so a running
            # total of non-negative terms could decrease at a range boundary.
            last_by = min_by if descending else max_by
            source_df = partial_df
            totals = [
                last_by(name, sort_key(self.order)).alias(name) for name in values
            ]
        else:
            source_df = self.ranged
            totals = [F.sum(value).alias(name) for name, value in values.items()]

        group_window = Window.partitionBy("_series").orderBy(direction("_range"))
        preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = group_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        offsets_df = (
            source_df.groupBy("_series", "_range")
            .agg(*totals)
            .select(
                "_series",
                "_range",
                *[
                    F.sum(name).over(preceding_window).alias(f"_before_{name}")
                    for name in values
                ],
                *[
                    F.sum(name).over(full_window).alias(f"{name}_total")
                    for name in values
                ],
            )
        )
        running_totals = {
            name: col(name) + coalesce(f"_before_{name}", lit(0)) for name in values
        }
        joined_df = partial_df.join(
            offsets_df, ["_series", "_range"], "left"
        ).withColumns(running_totals)
        return replace(
            self, ranged=joined_df.drop(*[f"_before_{name}" for name in values])
        )

    def with_neighbours(self, lag_name: str, lead_name: str) -> DataFrame:
        """Add the lag and lead of the sort key, which must be a single column that is unique within each group."""
        [value] = self.order
        window = Window.partitionBy("_series", "_range").orderBy(value)
        df = self.ranged.withColumns(
            {lag_name: lag(value).over(window), lead_name: lead(value).over(window)}
        )
        if not self.is_cut:
            return df.drop("_range", "_series")
        group_window = Window.partitionBy("_series").orderBy("_range")
        endpoints_df = (
            self.ranged.groupBy("_series", "_range")
            .agg(F.min(value).alias("_first"), F.max(value).alias("_last"))
            .withColumns(
                {
                    "_last": lag("_last").over(group_window),
                    "_first": lead("_first").over(group_window),
                }
            )
        )
        return (
            df.join(endpoints_df, ["_series", "_range"], "left")
            .withColumns(
                {
                    lag_name: coalesce(lag_name, "_last"),
                    lead_name: coalesce(lead_name, "_first"),
                }
            )
            .drop("_range", "_series", "_first", "_last")
        )


def with_position(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    output_column: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a zero-based row number within each group. `order` must be unique within a group."""
    numbered_df = OrderedRows.of(df, order, by).accumulate({output_column: lit(1)}).rows
    return numbered_df.select(
        *df.columns, (col(output_column) - 1).alias(output_column)
    )


def top_k(df: DataFrame, order: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the first `k` rows in ascending order, ranked from 1 in `place`. Each task keeps only `k` rows."""
    keyed_row = struct(sort_key(order).alias("key"), struct(*df.columns).alias("row"))
    top_df = (
        df.orderBy(*order)
        .limit(k)
        .agg(sort_array(collect_list(keyed_row)).alias("best"))
    )
    return top_df.select(posexplode("best.row")).select(
        (col("pos") + 1).alias("place"), "col.*"
    )
