"""Harrell's concordance index (Harrell et al. 1982), computed without materializing the pairs.

A pair is comparable if one row is an event and the other has a longer duration or is censored at
the same duration. It scores 1 if the event has the higher risk (concordant) and 0.5 if the risks
are equal (tied).

Rows are aggregated into weighted points, which are range-partitioned by time and by risk. A pair
then shares a time range, shares only a risk range, or shares neither. The first two cases are
counted within tasks. The third is the same problem on the much smaller table of (time range,
risk range) cells. Ranges that are too large for one task are split recursively.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, floor, lit, try_divide
from pyspark.sql.types import StructType

from firmrisk.operators.blocks import to_matrix
from firmrisk.operators.ordering import OrderedRows, RangeBounds, with_position
from firmrisk.session import materialize, chunk_count, row_count, task_rows

POINT_COLUMNS = ("time", "censored", "risk")


def concordance(
    df: DataFrame,
    duration_col: str,
    event_col: str,
    risk: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return `n_rows`, `n_events`, `n_pairs` and the exact `concordance` for each group.

    `concordance` is null if there are no comparable pairs. `n_pairs` is a decimal because the pair
    count for ten billion rows would overflow a bigint.
    """
    counts = _pair_counts(
        materialize(weighted_points(df, col(duration_col), event_col, risk, by)), by
    )
    return counts.select(
        *by,
        "n_rows",
        "n_events",
        "n_pairs",
        try_divide(
            col("n_won") + col("n_tied") / 2, col("n_pairs").cast("double")
        ).alias("concordance"),
    )


def weighted_points(
    df: DataFrame, time: Column, event_col: str, risk: Column, by: Sequence[str]
) -> DataFrame:
    """Count `n_events` and `n_rows` for each distinct (`time`, `censored`, `risk`) in each group."""
    point_cols = [
        time.cast("double").alias("time"),
        (col(event_col) == 0).alias("censored"),
        risk.alias("risk"),
    ]
    weights = [
        count_if(col(event_col) == 1).alias("n_events"),
        count("*").alias("n_rows"),
    ]
    return df.groupBy(*by, *point_cols).agg(*weights)


def _merge_points(points: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    return points.groupBy(*key_cols).agg(
        F.sum("n_events").alias("n_events"), F.sum("n_rows").alias("n_rows")
    )


def _comparable_pairs(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return partial counts of rows, events and comparable pairs for each group."""
    times = OrderedRows.of(
        materialize(_merge_points(points, [*by, "time"])), ["time"], by
    )
    n_pairs = col("n_events").cast("decimal(18)") * (
        col("n_at_risk") - col("n_events")
    ).cast("decimal(18)")
    at_risk = times.accumulate({"n_at_risk": "n_rows"}, descending=True).rows
    return at_risk.select(*by, "n_rows", "n_events", n_pairs.alias("n_pairs"))


def _pair_counts(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the rows, events, and comparable, concordant and tied pairs in each group."""
    partials = _comparable_pairs(points, by).unionByName(
        _count_concordant_and_tied(points, by), allowMissingColumns=True
    )
    count_cols = ("n_rows", "n_events", "n_pairs", "n_won", "n_tied")
    return partials.groupBy(*by).agg(
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols]
    )


def _count_concordant_and_tied(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return partial counts of pairs in which an event precedes a point with lower or equal risk."""
    n_points = row_count(points)
    max_task_rows = task_rows(points.sparkSession)
    if n_points > max_task_rows * min(
        chunk_count(points.sparkSession, n_points), max_task_rows // 2
    ):
        tied = _comparable_pairs(points, [*by, "risk"]).select(
            *by, col("n_pairs").cast("double").alias("n_tied")
        )
        return _count_concordant_by_level(points, by, n_points).unionByName(
            tied, allowMissingColumns=True
        )

    # Events at the same time are sorted by risk, so splitting them across ranges adds no spurious pairs.
    time_ranges = RangeBounds.of(points, [*by, *POINT_COLUMNS], n_points)
    if not time_ranges.cuts:
        return _count_pairs_within_partitions(points, by, [])
    risk_ranges = RangeBounds.of(points, [*by, "risk"], n_points)
    in_time_ranges = time_ranges.assign(points, "_range")

    # Replacing time with its range index limits skew: even a very common risk yields one point per range.
    coarse_points = in_time_ranges.withColumns(
        {"time": col("_range"), "censored": lit(False)}
    )
    in_risk_ranges = risk_ranges.assign(
        _merge_points(coarse_points, [*by, *POINT_COLUMNS]), "_range"
    )

    cells = _merge_points(
        in_risk_ranges.withColumn("risk", col("_range")), [*by, *POINT_COLUMNS]
    )
    max_cells = (len(time_ranges.cuts) + 1) * (len(risk_ranges.cuts) + 1)
    if max_task_rows < max_cells < n_points:
        cross_range_counts = _count_concordant_and_tied(materialize(cells), by)
    else:
        cross_range_counts = _count_pairs_within_partitions(cells, by, [])
    partials = [
        _count_pairs_within_partitions(in_time_ranges, by, ["_range"]),
        _count_pairs_within_partitions(in_risk_ranges, by, ["_range"]),
        cross_range_counts.withColumn("n_tied", lit(0.0)),
    ]
    return reduce(DataFrame.unionByName, partials)


def _count_concordant_by_level(
    points: DataFrame, by: Sequence[str], max_group_size: int
) -> DataFrame:
    """Return partial counts of concordant pairs for groups of any size.

    Each recursion level splits every group by row position into few enough ranges that its cells
    fit in one task. Those ranges become the groups of the next level. Equal risks are ordered by
    time before splitting, so they are never counted as concordant.
    """
    max_task_rows = task_rows(points.sparkSession)
    if max_group_size <= max_task_rows:
        return _count_pairs_within_partitions(points, by, []).drop("n_tied")
    range_size = max(
        math.ceil(max_group_size / max(math.isqrt(max_task_rows), 2)), max_task_rows
    )
    range_col = f"_range_{len(by)}"

    def assign_ranges(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        return materialize(
            with_position(df, order_by, range_col, by).withColumn(
                range_col, floor(col(range_col) / range_size)
            )
        )

    by_time = assign_ranges(points, POINT_COLUMNS)
    coarse_points = _merge_points(
        by_time.withColumns({"time": col(range_col), "censored": lit(False)}),
        [*by, *POINT_COLUMNS],
    )
    by_risk = assign_ranges(materialize(coarse_points), ["risk", "time"])
    cells = _merge_points(
        by_risk.withColumn("risk", col(range_col)), [*by, *POINT_COLUMNS]
    )
    ranges = by_time.unionByName(by_risk.withColumn(range_col, -1 - col(range_col)))
    within_range_counts = _count_concordant_by_level(
        ranges, [*by, range_col], range_size
    ).drop(range_col)
    return within_range_counts.unionByName(
        _count_pairs_within_partitions(cells, by, []).drop("n_tied")
    )


def _count_pairs_within_partitions(
    points: DataFrame, by: Sequence[str], partition_cols: Sequence[str]
) -> DataFrame:
    """Count concordant and tied pairs in each partition of a group. The caller must bound partition size."""

    def count_pairs(table: pa.Table) -> pa.Table:
        _, risk, n_events, n_rows = sort_by_time(table)
        n_concordant, n_tied = count_inversions(
            np.unique(risk, return_inverse=True)[1], n_events, n_rows
        )
        return pa.table(
            {
                **{name: table[name][:1] for name in by},
                "n_won": [n_concordant],
                "n_tied": [n_tied],
            }
        )

    return points.groupBy(*by, *partition_cols).applyInArrow(
        count_pairs, result_schema(points, by, "n_won double, n_tied double")
    )


def result_schema(df: DataFrame, by: Sequence[str], measures_ddl: str) -> StructType:
    """Build a nullable schema from the grouping columns of `df` followed by the fields in `measures_ddl`."""
    return StructType(
        [*df.select(*by).schema, *StructType.fromDDL(measures_ddl)]
    ).toNullable()


def sort_by_time(points: pa.Table) -> np.ndarray:
    """Return `time`, `risk`, `n_events` and `n_rows`, sorted so each comparable pair has its event first."""
    order = np.lexsort(to_matrix(points, POINT_COLUMNS).T[::-1])
    return np.ascontiguousarray(
        to_matrix(points, ["time", "risk", "n_events", "n_rows"])[order].T
    )


def count_inversions(
    ranks: np.ndarray, n_events: np.ndarray, n_rows: np.ndarray
) -> tuple[float, float]:
    """Sum n_events[i] * n_rows[j] over i < j, separately for ranks[i] > ranks[j] and for equal ranks.

    A stable radix partition groups points whose ranks share the same leading bits. Within each
    group, the next bit determines the order of every pair that differs in that bit.
    """

    def count_preceding_events(
        prefixes: np.ndarray, event_counts: np.ndarray
    ) -> np.ndarray:
        exclusive_cumsum = np.cumsum(event_counts) - event_counts
        is_group_start = np.r_[True, prefixes[1:] != prefixes[:-1]]
        return exclusive_cumsum - np.maximum.accumulate(
            exclusive_cumsum * is_group_start
        )

    n_inversions = 0.0
    for bit in reversed(range(int(ranks.max()).bit_length())):
        is_bit_set = (ranks >> bit) & 1 == 1
        n_inversions += count_preceding_events(
            ranks >> (bit + 1), n_events * is_bit_set
        ) @ (n_rows * ~is_bit_set)
        order = np.argsort(is_bit_set, kind="stable")
        ranks = ranks[order]
        n_events = n_events[order]
        n_rows = n_rows[order]
    return float(n_inversions), float(count_preceding_events(ranks, n_events) @ n_rows)
