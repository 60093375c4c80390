"""Approximate concordance on a grid of duration and risk bins, with a guaranteed error bound.

Binning reduces a group of any size to a bounded table before the only shuffle. That table also
gives the number of pairs that binning may have misclassified: those sharing a time or risk bin.
Groups whose error could exceed the tolerance fall back to the exact computation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull

from firmrisk.operators.joins import lookup_join
from firmrisk.operators.ordering import RangeBounds
from firmrisk.operators.survival.concordance import (
    concordance,
    count_inversions,
    sort_by_time,
    result_schema,
    weighted_points,
)
from firmrisk.session import materialize

TIME_STEPS = 1_024
RISK_GRID_SIZE = 256


def approximate_concordance(
    df: DataFrame,
    id_col: str,
    duration_col: str,
    event_col: str,
    risk: Column,
    by: Sequence[str],
    tolerance: float,
) -> DataFrame:
    """Return `n_rows`, `n_events` and a `concordance` accurate to `tolerance` for each non-null group.

    Bin boundaries are sampled by `id_col`, so the estimate does not depend on row order or partitioning.
    """
    scored_df = df.dropna(subset=list(by)).select(
        *by, id_col, event_col, col(duration_col).cast("double"), risk.alias("_risk")
    )
    n_rows = scored_df.count()
    time_bins, exact_time_bins = _isolate_frequent_values(
        RangeBounds.of(scored_df, [duration_col], n_rows, TIME_STEPS, sample_by=id_col)
    )
    risk_bins, exact_risk_bins = _isolate_frequent_values(
        RangeBounds.of(scored_df, ["_risk"], n_rows, RISK_GRID_SIZE, sample_by=id_col)
    )
    binned_df = risk_bins.assign(
        time_bins.assign(scored_df, "_time_step"), "_risk_step"
    )

    def estimate_concordance(points: pa.Table) -> pa.Table:
        counts = {
            name: [points[name].to_numpy().sum()] for name in ("n_rows", "n_events")
        }
        score = pa.array(
            [
                _concordance_within_tolerance(
                    points, exact_time_bins, exact_risk_bins, tolerance
                )
            ],
            pa.float64(),
        )
        return pa.table(
            {**{name: points[name][:1] for name in by}, **counts, "concordance": score}
        )

    schema = result_schema(
        scored_df, by, "n_rows bigint, n_events bigint, concordance double"
    )
    grouped_points = weighted_points(
        binned_df, col("_time_step"), event_col, col("_risk_step"), by
    ).groupBy(*by)
    estimates = materialize(grouped_points.applyInArrow(estimate_concordance, schema))

    fallback_groups = estimates.filter(isnull("concordance")).select(*by)
    if fallback_groups.isEmpty():
        return estimates
    exact_df = concordance(
        lookup_join(scored_df, fallback_groups, by, "left_semi"),
        duration_col,
        event_col,
        col("_risk"),
        by,
    )
    return estimates.dropna(subset=["concordance"]).union(
        exact_df.select(*estimates.columns)
    )


def _isolate_frequent_values(bins: RangeBounds) -> tuple[RangeBounds, list[int]]:
    """Give each frequent value its own error-free bin. Return the new bounds and those bins' indices."""
    values = [float(cut["k0"]) for cut in bins.cuts]
    duplicates = {
        index for index in range(1, len(values)) if values[index] == values[index - 1]
    }
    adjusted = [
        math.nextafter(value, math.inf) if index in duplicates else value
        for index, value in enumerate(values)
    ]
    return replace(bins, cuts=[{"k0": value} for value in adjusted]), [
        i for i in duplicates if i - 1 not in duplicates
    ]


def _concordance_within_tolerance(
    points: pa.Table,
    exact_time_bins: list[int],
    exact_risk_bins: list[int],
    tolerance: float,
) -> float | None:
    """Return one group's binned concordance, or None if its error could exceed `tolerance`."""
    time, risk, n_events, n_rows = sort_by_time(points)
    time, risk = time.astype(int), risk.astype(int)
    events_per_bin = np.bincount(time, n_events, TIME_STEPS)
    rows_per_bin = np.bincount(time, n_rows, TIME_STEPS)
    n_pairs = events_per_bin @ (np.cumsum(rows_per_bin[::-1])[::-1] - events_per_bin)
    n_time_ambiguous = np.delete(
        events_per_bin * (rows_per_bin - (events_per_bin + 1) / 2), exact_time_bins
    ).sum()
    _, n_risk_ambiguous = count_inversions(
        risk, n_events * ~np.isin(risk, exact_risk_bins), n_rows
    )
    if n_time_ambiguous + n_risk_ambiguous / 2 >= tolerance * (
        n_pairs - n_time_ambiguous
    ):
        return None
    n_concordant, n_tied = count_inversions(risk, n_events, n_rows)
    return (n_concordant + n_tied / 2) / n_pairs
