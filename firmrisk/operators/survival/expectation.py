"""Expected survival time: the area under a record's survival curve, by the trapezoidal rule.

Summing over all durations for every record would cost O(records x durations). However, the area
is an analytic function of the record's log risk alone. It is therefore computed exactly at a bounded
set of Chebyshev nodes, then evaluated for each record by piecewise polynomial interpolation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from firmrisk.functions.columns import collection_literal
from firmrisk.functions.numbers import clamp, is_finite
from firmrisk.operators.blocks import to_matrix
from firmrisk.operators.ordering import OrderedRows
from firmrisk.session import materialize, chunk_count

# Width of the log risk interval covered by each polynomial.
SEGMENT_WIDTH = 0.5
# In double precision, survival rounds to 1 below the minimum cumulative hazard and to 0 above the maximum.
MIN_CUMULATIVE_HAZARD = 1e-17
MAX_CUMULATIVE_HAZARD = 750.0
RELATIVE_PRECISION = 1e-15
STEPS_PER_CHUNK = 256
# Cost of a step relative to an ordinary row, since each step is evaluated at every node.
STEP_COST = 32


def expected_survival(
    df: DataFrame,
    log_risk: Column,
    baseline: DataFrame,
    duration_col: str,
    output_col: str,
    tolerance: float = 0.0,
) -> DataFrame:
    """Add a column with the area under the survival curve between the baseline's first and last durations.

    The polynomial degree is chosen to guarantee `tolerance`. A tolerance of 0 gives full double precision.
    """
    steps = materialize(_trapezoid_widths(baseline, duration_col))
    has_hazard = col("cumulative_hazard") > 0
    [totals] = steps.agg(
        coalesce(F.sum(when(~has_hazard, col("width"))), lit(0.0)).alias("safe_span"),
        F.sum(when(has_hazard, col("width"))).alias("risky_span"),
        F.min(when(has_hazard, col("cumulative_hazard"))).alias("least_hazard"),
        F.max("cumulative_hazard").alias("most_hazard"),
        count("*").alias("n_steps"),
    ).collect()
    if not totals.risky_span:
        return df.withColumn(output_col, when(log_risk.isNotNull(), totals.safe_span))

    grid = _InterpolationGrid(
        low=math.log(MIN_CUMULATIVE_HAZARD) - math.log(totals.most_hazard),
        high=math.log(MAX_CUMULATIVE_HAZARD) - math.log(totals.least_hazard),
        degree=_interpolation_degree(tolerance / totals.risky_span),
    )
    hazard_steps = steps.filter(has_hazard).repartition(
        chunk_count(df.sparkSession, totals.n_steps, STEP_COST)
    )
    interpolated = grid.interpolate(
        df,
        log_risk,
        _compute_survival_areas(hazard_steps, np.exp(grid.nodes())),
        output_col,
    )
    return interpolated.withColumn(
        output_col, totals.safe_span + clamp(output_col, 0.0, totals.risky_span)
    )


@dataclass(frozen=True)
class _InterpolationGrid:
    """Segments covering the log risks over which the area varies. The range of a double bounds their count."""

    low: float
    high: float
    degree: int

    def _nodes_of_piece(self) -> np.ndarray:
        return np.cos(np.pi * np.arange(self.degree + 1) / self.degree)

    def nodes(self) -> np.ndarray:
        """Return the log risks at which the area must be evaluated, ordered by segment."""
        segments = np.arange(math.ceil((self.high - self.low) / SEGMENT_WIDTH) + 1)
        return (
            self.low
            + SEGMENT_WIDTH
            * np.add.outer(segments, (self._nodes_of_piece() + 1) / 2).ravel()
        )

    def interpolate(
        self, df: DataFrame, log_risk: Column, node_values: np.ndarray, output_col: str
    ) -> DataFrame:
        """Add `output_col` by evaluating the polynomial for each row's segment with Horner's rule."""
        coefficients = np.linalg.solve(
            np.vander(self._nodes_of_piece()),
            node_values.reshape(-1, self.degree + 1).T,
        )
        polynomials = collection_literal(
            coefficients.T.tolist(), "array<array<double>>"
        )
        value = col("_polynomial")[0]
        for index in range(1, self.degree + 1):
            value = value * col("_x") + col("_polynomial")[index]
        return (
            df.withColumn(
                "_position",
                (clamp(log_risk, self.low, self.high) - self.low) / SEGMENT_WIDTH,
            )
            .withColumn("_polynomial", polynomials[col("_position").cast("int")])
            .withColumn("_x", 2 * (col("_position") % 1) - 1)
            .select(*df.columns, value.alias(output_col))
        )


def _trapezoid_widths(baseline: DataFrame, duration_col: str) -> DataFrame:
    """Return the total trapezoidal rule `width` for each finite cumulative hazard value."""
    neighbours_df = OrderedRows.of(baseline, [duration_col]).with_neighbours(
        "_previous", "_next"
    )
    width = (coalesce("_next", duration_col) - coalesce("_previous", duration_col)) / 2
    finite_df = neighbours_df.filter(is_finite("cumulative_hazard"))
    return finite_df.groupBy("cumulative_hazard").agg(F.sum(width).alias("width"))


def _interpolation_degree(relative_error: float) -> int:
    """Return the polynomial degree that keeps the interpolation error within `relative_error` times the span.

    Survival stays within the unit circle while the log risk has an imaginary part below pi/2, so
    the error bound for a Bernstein ellipse of that height applies (Trefethen 2013, theorem 8.2).
    """
    height = math.pi / SEGMENT_WIDTH
    rho = height + math.hypot(height, 1)
    return max(
        1,
        math.ceil(
            math.log(4 / (rho - 1) / max(relative_error, RELATIVE_PRECISION), rho)
        ),
    )


def _compute_survival_areas(steps: DataFrame, risks: np.ndarray) -> np.ndarray:
    """Compute the exact area for each of a few thousand risks, summing over the steps in parallel."""

    def compute_partial_areas(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        areas = np.zeros(len(risks))
        for batch in batches:
            for start in range(0, len(batch), STEPS_PER_CHUNK):
                hazards, widths = to_matrix(
                    batch.slice(start, STEPS_PER_CHUNK), ["cumulative_hazard", "width"]
                ).T
                areas += widths @ np.exp(-np.outer(hazards, risks))
        yield pa.record_batch({"node": np.arange(len(risks)), "area": areas})

    totals = (
        steps.mapInArrow(compute_partial_areas, "node bigint, area double")
        .groupBy("node")
        .sum("area")
    )
    return np.array([area for _, area in sorted(totals.collect())])
