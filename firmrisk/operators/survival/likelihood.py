"""Distributed evaluation of the partial likelihood for one or more Cox models.

Risk sets span partitions, so the likelihood cannot be summed over independent partitions. Rows are
range-partitioned by duration once. Each evaluation then takes two passes without a shuffle: the
first computes each partition's moments, and the second computes its likelihood terms given the
cumulative moments of the preceding partitions. Only these summaries are collected to the driver.
Rows with a heavily tied duration are split across partitions like any other range of the sort order.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from firmrisk.functions.numbers import is_binary
from firmrisk.operators.blocks import (
    SINGLE_MODEL_ID,
    column_moments,
    pack,
    iter_segments,
    summarize_segments,
)
from firmrisk.operators.newton import Evaluation, NewtonSearch
from firmrisk.operators.survival.efron import (
    WITHDRAWN,
    Moments,
    LikelihoodAccumulator,
    centre_covariates,
)
from firmrisk.session import (
    MAX_CHUNKS,
    cached,
    materialize,
    shuffle_partitions,
    create_small_dataframe,
)

Coefficients = Mapping[int, np.ndarray]


class RiskSets:
    """Survival data partitioned and sorted for likelihood evaluation.

    There is one model per value of the integer column `by`, or just `SINGLE_MODEL_ID` if it is omitted.
    `n_rows`, `n_events` and the covariate `means` are available for every model that has rows.
    Tied durations are salted with a hash of the covariates and any bigint columns, so including an id
    column also spreads otherwise identical rows across partitions. With `entry` (left truncation), a
    row is at risk only after that time: an offsetting row removes it from the earlier risk sets.
    """

    def __init__(
        self,
        df: DataFrame,
        duration: str,
        event: str,
        covariates: Sequence[str],
        by: str | None = None,
        entry: str | None = None,
    ):
        self._columns = [duration, event, *covariates]
        value_cols = [f"v{index}" for index in range(len(self._columns))]

        def project_rows(time: Column, event_flag: Column) -> DataFrame:
            values = [time, event_flag, *map(col, covariates)]
            return df.select(
                (col(by) if by else lit(SINGLE_MODEL_ID)).cast("bigint").alias("model"),
                *[
                    value.cast("double").alias(name)
                    for value, name in zip(values, value_cols)
                ],
                F.hash(
                    *covariates,
                    *[name for name, dtype in df.dtypes if dtype == "bigint"],
                ).alias("spread"),
            )

        projected_df = project_rows(col(duration), when(is_binary(event), col(event)))
        if entry:
            projected_df = projected_df.union(
                project_rows(
                    when(col(entry) < col(duration), col(entry)), lit(WITHDRAWN)
                )
            )
        sort_keys = [col("model"), desc(value_cols[0]), col(value_cols[1])]
        # Cap the partition count, since every pass broadcasts one small matrix per partition.
        partition_cap = (
            [MAX_CHUNKS] if shuffle_partitions(df.sparkSession) > MAX_CHUNKS else []
        )
        partitioned_df = projected_df.repartitionByRange(
            *partition_cap, *sort_keys, "spread"
        ).drop("spread")
        self._blocks = pack(partitioned_df.sortWithinPartitions(*sort_keys), value_cols)

        moments = column_moments(self._blocks, self._columns)
        self.n_rows = {
            model_id: stats.n_rows // (2 if entry else 1)
            for model_id, stats in moments.items()
        }
        self.n_events = {
            model_id: round(stats.means[1] * stats.n_rows)
            - WITHDRAWN * (stats.n_rows - self.n_rows[model_id])
            for model_id, stats in moments.items()
        }
        self.means = {model_id: stats.means[2:] for model_id, stats in moments.items()}
        self._centres = {
            model_id: stats.centres[2:] for model_id, stats in moments.items()
        }
        self._units = {model_id: stats.units[2:] for model_id, stats in moments.items()}

    def maximize(self) -> dict[int, NewtonSearch]:
        """Run each model's Newton solver until it converges or fails. Active models share each pass."""
        solvers = {
            model_id: NewtonSearch(self._units[model_id], self.n_events[model_id])
            for model_id in self.means
        }
        with cached(self._blocks):
            while coefficients := {
                model_id: solver.point
                for model_id, solver in solvers.items()
                if solver.running
            }:
                for model_id, evaluation in self.evaluate(coefficients).items():
                    solvers[model_id].update(evaluation)
        return solvers

    def evaluate(self, coefficients: Coefficients) -> dict[int, Evaluation]:
        """Compute the log-likelihood, gradient and information matrix for the given models."""
        prefix_moments = self._partition_starts(coefficients)
        evaluations = {
            model_id: total
            for model_id, (total, _) in self._sweep(
                coefficients, prefix_moments
            ).items()
        }
        prefix_moments.destroy()
        return evaluations

    def expected_covariates(
        self, coefficients: np.ndarray
    ) -> tuple[DataFrame, Evaluation]:
        """Return the risk-weighted covariate means per event time and the evaluation for `SINGLE_MODEL_ID`."""
        centres = self._centres.get(SINGLE_MODEL_ID)
        n_columns = len(self._columns)
        spark = self._blocks.sparkSession
        output_cols = [
            self._columns[0],
            *[f"expected_{name}" for name in self._columns[2:]],
        ]
        schema = ", ".join(f"`{name}` double" for name in output_cols)
        if centres is None:
            return create_small_dataframe(spark, [], schema), Evaluation.zero(
                len(coefficients)
            )
        prefix_moments = self._partition_starts({SINGLE_MODEL_ID: coefficients})

        def compute_interior_means(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for model_id, partition_id, matrices in iter_segments(batches, n_columns):
                accumulator = LikelihoodAccumulator(
                    coefficients,
                    centres,
                    Moments.from_vector(prefix_moments.value[model_id, partition_id]),
                )
                for matrix in matrices:
                    yield pa.record_batch(list(accumulator.add(matrix).T), output_cols)
                yield pa.record_batch(
                    list(accumulator.close(keep_ends=True).T), output_cols
                )

        evaluation, boundary_means = self._sweep(
            {SINGLE_MODEL_ID: coefficients}, prefix_moments
        )[SINGLE_MODEL_ID]
        interior_means = self._blocks.mapInArrow(compute_interior_means, schema)
        return (
            materialize(
                interior_means.union(
                    create_small_dataframe(spark, boundary_means.tolist(), schema)
                )
            ),
            evaluation,
        )

    def _partition_starts(self, coefficients: Coefficients) -> Broadcast:
        """First pass: broadcast the cumulative moments preceding each partition, per model."""
        centres = self._centres
        n_columns = len(self._columns)
        zero_moments = Moments.zero(n_columns - 2)

        def compute_moments(
            model_id: int, partition_id: int, matrices: Iterator[np.ndarray]
        ) -> np.ndarray | None:
            if model_id not in coefficients:
                return None
            block_moments = (
                Moments.of(
                    *centre_covariates(
                        matrix, coefficients[model_id], centres[model_id]
                    )
                )
                for matrix in matrices
            )
            return sum(block_moments, zero_moments).to_vector()

        prefix_moments = {}
        with np.errstate(all="ignore"):
            for model_id, summaries in summarize_segments(
                self._blocks, n_columns, compute_moments
            ).items():
                cumulative = zero_moments
                for partition_id, vector in summaries.items():
                    prefix_moments[model_id, partition_id], cumulative = (
                        cumulative.to_vector(),
                        cumulative + Moments.from_vector(vector),
                    )
        return self._blocks.sparkSession.sparkContext.broadcast(prefix_moments)

    def _sweep(
        self, coefficients: Coefficients, prefix_moments: Broadcast
    ) -> dict[int, tuple[Evaluation, np.ndarray]]:
        """Second pass: compute each model's evaluation and its expected covariates at partition boundaries."""
        centres = self._centres

        def compute_terms(
            model_id: int, partition_id: int, matrices: Iterator[np.ndarray]
        ) -> np.ndarray | None:
            if model_id not in coefficients:
                return None
            accumulator = LikelihoodAccumulator(
                coefficients[model_id],
                centres[model_id],
                Moments.from_vector(prefix_moments.value[model_id, partition_id]),
            )
            for matrix in matrices:
                accumulator.add(matrix)
            accumulator.close(keep_ends=True)
            return accumulator.to_vector()

        results = {}
        with np.errstate(all="ignore"):
            for model_id, summaries in summarize_segments(
                self._blocks, len(self._columns), compute_terms
            ).items():
                merged = LikelihoodAccumulator(
                    coefficients[model_id], centres[model_id]
                )
                for vector in summaries.values():
                    merged.add_partition(vector)
                boundary_means = merged.close()
                results[model_id] = merged.total, boundary_means
        return results
