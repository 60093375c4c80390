"""Exact quantiles without a full sort or shuffle, and single-pass approximate quantiles.

Spark's exact `percentile` keeps every distinct value of a column in one buffer. This module instead
brackets each target rank using a sketch of a bounded sample, then locates the rank exactly with a
counting pass over all values (Floyd and Rivest 1975). Both steps repeat until the bracket is small
enough to enumerate. Each iteration shrinks it by a factor of about 200; an unrepresentative sample
costs an extra iteration but does not affect the result.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    percentile_approx,
    rand,
    struct,
    when,
)

from firmrisk.functions.columns import collection_literal, stack
from firmrisk.functions.numbers import finite_or_null
from firmrisk.session import row_count, task_rows

SKETCH_ACCURACY = 10_000
SAMPLE_VALUES = 500_000
GRID_STEPS = 2_000
# Margin on each side of a bracket, in standard errors of the sample's ranks.
BRACKET_ERRORS = 3
QUARTILES = (Fraction(1, 4), Fraction(1, 2), Fraction(3, 4))


class _Interval(NamedTuple):
    """An open interval of a column's values, with the number of values below it."""

    column: str
    low: float = -math.inf
    high: float = math.inf
    n_before: int = 0

    def holds(self, value: Column | float) -> Column | bool:
        return (value < self.high) & (value > self.low)


class _Bracket(NamedTuple):
    """Bounds likely to contain a target rank, with the estimated number of values strictly between them."""

    low: float
    high: float
    size: float


class _Sketch(NamedTuple):
    """An interval's exact value count and the evenly spaced quantiles of its sample."""

    interval: _Interval
    n_values: int = 0
    n_sampled: int = 0
    grid: Sequence[float] | None = None

    def bracket(self, rank: int) -> _Bracket:
        if not self.n_sampled:
            return _Bracket(self.interval.low, self.interval.high, self.n_values)
        rank_error = (
            0.5 / math.sqrt(self.n_sampled) if self.n_sampled < self.n_values else 0.0
        )
        margin = 1 + math.ceil(BRACKET_ERRORS * rank_error * GRID_STEPS)
        grid_index = (rank - self.interval.n_before + 1) * GRID_STEPS // self.n_values
        low_index = grid_index - margin
        high_index = grid_index + 1 + margin
        return _Bracket(
            self.grid[low_index] if low_index >= 0 else self.interval.low,
            self.grid[high_index] if high_index <= GRID_STEPS else self.interval.high,
            self.n_values * min((high_index - low_index) / GRID_STEPS, 1),
        )


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[Fraction | float]
) -> dict[str, list[float]]:
    """Compute exact quantiles of each column's finite values, interpolating linearly at position q(n-1).

    A column without finite values gets an empty list. `df` is read several times.
    """
    values_df = df.select(
        *[finite_or_null(name).cast("double").alias(name) for name in columns]
    )
    sketches = _sketch_intervals(
        values_df, dict.fromkeys(map(_Interval, columns), row_count(df))
    )
    positions, targets = {}, []
    for name, sketch in zip(columns, sketches):
        positions[name] = [
            Fraction(str(q)) * (sketch.n_values - 1)
            for q in probabilities
            if sketch.n_values
        ]
        targets += [
            (sketch, round_fn(pos))
            for pos in positions[name]
            for round_fn in (math.floor, math.ceil)
        ]
    rank_values = _select_by_rank(values_df, targets)

    def interpolate(column: str, pos: Fraction) -> float:
        lower = Fraction(rank_values[column, math.floor(pos)])
        upper = Fraction(rank_values[column, math.ceil(pos)])
        return float(lower + (upper - lower) * (pos % 1))

    return {
        name: [interpolate(name, pos) for pos in column_positions]
        for name, column_positions in positions.items()
    }


def _sketch_intervals(
    df: DataFrame, max_counts: Mapping[_Interval, int]
) -> list[_Sketch]:
    """Sketch disjoint intervals in one pass, given an upper bound on each interval's value count."""
    intervals = list(max_counts)
    index_exprs = defaultdict(list)
    for index, interval in enumerate(intervals):
        index_exprs[interval.column].append(
            when(interval.holds(col(interval.column)), index)
        )
    sample_rates = collection_literal(
        [SAMPLE_VALUES / max(size, 1) for size in max_counts.values()], "array<double>"
    )
    grid = collection_literal(
        [step / GRID_STEPS for step in range(GRID_STEPS + 1)], "array<double>"
    )
    rows = (
        df.select(
            stack(
                {"number": coalesce(*exprs), "value": col(name)}
                for name, exprs in index_exprs.items()
            )
        )
        .dropna()
        .withColumn(
            "sampled", when(rand(seed=0) < sample_rates[col("number")], col("value"))
        )
        .groupBy("number")
        .agg(
            F.count("*"),
            F.count("sampled"),
            percentile_approx("sampled", grid, SKETCH_ACCURACY),
        )
        .collect()
    )
    stats_by_index = {index: stats for index, *stats in rows}
    return [
        _Sketch(interval, *stats_by_index.get(index, ()))
        for index, interval in enumerate(intervals)
    ]


def _select_by_rank(
    df: DataFrame, targets: Sequence[tuple[_Sketch, int]]
) -> dict[tuple[str, int], float]:
    """Return the value at each target rank, keyed by column and rank."""
    if not targets:
        return {}
    brackets = defaultdict(list)
    ranks = defaultdict(set)
    for sketch, rank in targets:
        brackets[sketch.interval.column].append(sketch.bracket(rank))
        ranks[sketch.interval.column].add(rank)
    max_size = task_rows(df.sparkSession) / 4
    gaps = {
        column: _unlisted_gaps(column, column_brackets, max_size)
        for column, column_brackets in brackets.items()
    }
    merged_df = df.select(
        *[
            _merge_gaps(column, column_gaps).alias(column)
            for column, column_gaps in gaps.items()
        ]
    )

    resolved, gap_counts, unresolved = {}, {}, []
    for column, rank, value, n_before, count in _values_at_ranks(merged_df, ranks):
        if gap := next(
            (
                gap._replace(n_before=n_before)
                for gap in gaps[column]
                if gap.holds(value)
            ),
            None,
        ):
            gap_counts[gap] = count
            unresolved.append((gap, rank))
        else:
            resolved[column, rank] = value
    sketches = (
        dict(zip(gap_counts, _sketch_intervals(df, gap_counts))) if gap_counts else {}
    )
    return resolved | _select_by_rank(
        df, [(sketches[gap], rank) for gap, rank in unresolved]
    )


def _values_at_ranks(df: DataFrame, targets: Mapping[str, set[int]]) -> list[Row]:
    """Return the value at each rank, the number of smaller values, and its count, for low-cardinality columns."""
    counts_df = (
        df.unpivot([], df.columns, "column", "value")
        .dropna()
        .groupBy("column", "value")
        .count()
    )
    n_before = F.sum("count").over(Window.partitionBy("column").orderBy("value")) - col(
        "count"
    )
    rank_map = collection_literal(
        {name: sorted(ranks) for name, ranks in targets.items()},
        "map<string, array<bigint>>",
    )
    return (
        counts_df.withColumn("n_before", n_before)
        .withColumn("rank", explode(rank_map[col("column")]))
        .filter((col("rank") - col("n_before")).between(0, col("count") - 1))
        .select("column", "rank", "value", "n_before", "count")
        .collect()
    )


def _unlisted_gaps(
    column: str, brackets: Sequence[_Bracket], max_size: float
) -> list[_Interval]:
    """Return the intervals between bracket endpoints, except those inside a bracket small enough to enumerate."""
    endpoints = sorted(
        {
            -math.inf,
            math.inf,
            *[end for low, high, _ in brackets for end in (low, high)],
        }
    )
    return [
        _Interval(column, start, end)
        for start, end in zip(endpoints, endpoints[1:])
        if not any(
            low <= start and end <= high and size <= max_size
            for low, high, size in brackets
        )
    ]


def _merge_gaps(column: str, gaps: list[_Interval]) -> Column:
    """Map all values in each gap to one representative value so that they are counted together."""
    value = col(column)
    merged = when(value.isNull(), value)
    for gap in gaps:
        merged = merged.when(gap.holds(value), math.nextafter(gap.low, math.inf))
    return merged.otherwise(value)


def approximate_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return `column_name`, `n_values` and `quantiles`, estimated in one pass within a rank error of 0.01%."""
    percentiles = [float(q) for q in probabilities]
    summary_df = df.agg(
        *[
            struct(
                F.count(finite_or_null(name)).alias("n"),
                percentile_approx(
                    finite_or_null(name).cast("double"), percentiles, SKETCH_ACCURACY
                ).alias("quantiles"),
            ).alias(name)
            for name in columns
        ]
    )
    return summary_df.select(
        stack(
            {
                "column_name": name,
                "n_values": col(name)["n"],
                "quantiles": col(name)["quantiles"],
            }
            for name in columns
        )
    )
