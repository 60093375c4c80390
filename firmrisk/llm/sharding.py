"""Assign rows to contiguous, size-balanced shards using global prefix sums and only DataFrame functions.

Rows are range-partitioned by sort key. Per-range totals give each range's starting offset, and a window
computes the running sum within it. The cumulative byte count is then split at equal intervals.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
)

from firmrisk.errors import InputError
from firmrisk.functions.columns import (
    ColumnOrName,
    as_column,
    collection_literal,
    quoted,
)
from firmrisk.operators.joins import lookup_join
from firmrisk.operators.ordering import RangeBounds
from firmrisk.session import materialize

ADDED_COLUMNS = ("shard", "slot", "byte_offset")
SORT_COLUMNS = ("lead", "group", "key", "serial")


def assign_shards(
    df: DataFrame,
    n_shards: int,
    order: ColumnOrName,
    size: ColumnOrName,
    group: ColumnOrName | None = None,
) -> DataFrame:
    """Add zero-based `shard`, `slot` (index within the shard) and `byte_offset` (total size of preceding rows).

    Shards are contiguous ranges of `order`. Each row is assigned by its byte midpoint, so a shard's
    size deviates from the mean by at most the size of the largest row. Rows with the same `group`
    (a short key such as a digest) are placed after the group's first row and treated as one row.
    A group is split only if it exceeds the target shard size.

    Every input row is returned exactly once, including duplicates; ties in `order` get adjacent slots.
    Null sort keys come first, null or negative sizes count as 0, and rows with a null group stay
    ungrouped. Input columns with the same names as the added columns are replaced. Empty input
    gives empty output, and some shards may be empty if rows are few or very large.
    """
    if n_shards < 1:
        raise InputError("There must be at least one shard.")
    passthrough_columns = [
        quoted(name) for name in df.columns if name.lower() not in ADDED_COLUMNS
    ]
    sized_df = df.select(
        struct(*passthrough_columns).alias("row"),
        as_column(order).alias("key"),
        greatest(as_column(size).cast("long"), lit(0)).alias("size"),
        (lit(None).cast("int") if group is None else as_column(group)).alias("group"),
        monotonically_increasing_id().alias("serial"),
    )
    offsets_df, total_bytes = _with_prefix_sums(
        _with_group_stats(materialize(sized_df)), n_shards
    )
    sharded_df = materialize(
        offsets_df.select(
            "row",
            "position",
            "byte_offset",
            _shard_id(total_bytes, n_shards).alias("shard"),
        )
    )
    shard_starts_df = sharded_df.groupBy("shard").agg(F.min("position").alias("first"))
    slot = col("position") - col("first")
    return lookup_join(sharded_df, shard_starts_df, ["shard"]).select(
        "row.*", "shard", slot.alias("slot"), "byte_offset"
    )


def _with_group_stats(df: DataFrame) -> DataFrame:
    """Add each group's minimum sort key (`lead`), total size and row count."""
    group_stats_df = (
        df.filter(col("group").isNotNull())
        .groupBy("group")
        .agg(
            F.min("key").alias("lead"),
            F.sum("size").alias("group_size"),
            count("*").alias("group_rows"),
        )
        .filter(col("group_rows") > 1)
    )
    singleton_defaults = {
        "lead": coalesce("lead", "key"),
        "group_size": coalesce("group_size", "size"),
    }
    return materialize(
        lookup_join(df, materialize(group_stats_df), ["group"], "left").withColumns(
            singleton_defaults
        )
    )


def _with_prefix_sums(df: DataFrame, n_shards: int) -> tuple[DataFrame, int]:
    """Add `position`, `byte_offset` and `middle` (twice the row or group midpoint); also return the total size."""
    ranges = RangeBounds.of(df, SORT_COLUMNS)
    bucketed_df = ranges.assign(df, "range")
    totals = {
        index: stats
        for index, *stats in bucketed_df.groupBy("range")
        .agg(F.sum("size"), count("*"))
        .collect()
    }
    sizes, counts = zip(
        *[totals.get(index, (0, 0)) for index in range(len(ranges.cuts) + 1)],
        strict=True,
    )

    def get_range_offset(values: tuple[int, ...]) -> Column:
        return get(collection_literal([0, *accumulate(values)], "array<long>"), "range")

    running_window = (
        Window.partitionBy("range")
        .orderBy(*SORT_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sums = {
        "byte_offset": get_range_offset(sizes)
        + F.sum("size").over(running_window)
        - col("size"),
        "position": get_range_offset(counts) + row_number().over(running_window) - 1,
    }
    offsets_df = materialize(bucketed_df.withColumns(prefix_sums))

    group_fits_shard = (col("group_rows") > 1) & (
        col("group_size") <= sum(sizes) // n_shards
    )
    group_starts_df = (
        offsets_df.filter(group_fits_shard)
        .groupBy("group")
        .agg(F.min("byte_offset").alias("group_offset"))
    )
    middle = coalesce(
        2 * col("group_offset") + col("group_size"),
        2 * col("byte_offset") + col("size"),
    )
    return lookup_join(
        offsets_df, materialize(group_starts_df), ["group"], "left"
    ).withColumn("middle", middle), sum(sizes)


def _shard_id(total_bytes: int, n_shards: int) -> Column:
    scaled_midpoint = col("middle").cast("decimal(20, 0)") * n_shards
    return least(
        call_function("div", scaled_midpoint, lit(2 * max(total_bytes, 1))),
        lit(n_shards - 1),
    ).cast("int")
