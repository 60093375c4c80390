"""Pack numeric rows into matrix blocks for iterative jobs that scan the same rows many times.

Each task then receives a few binary values, which avoids converting every row on every pass.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from firmrisk.errors import InputError
from firmrisk.session import MAX_CHUNKS, checkpoint, task_rows

BLOCK_SCHEMA = "model bigint, part int, matrix binary"
# The model id used for all rows when there is only one model.
SINGLE_MODEL_ID = 0


def to_matrix(batch: pa.RecordBatch | pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Stack columns of an Arrow batch into a float64 matrix, converting null to NaN."""
    return np.column_stack(
        [batch[name].to_numpy(zero_copy_only=False) for name in columns]
    ).astype(float, copy=False)


def pack(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pack consecutive rows with the same `model` into blocks, preserving partitioning and row order.

    The blocks are checkpointed, so they are read back rather than recomputed after an executor is lost.
    Each block stores its partition id in `part`.
    """

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for batch in filter(len, batches):
            model_ids = batch["model"].to_numpy()
            starts = np.flatnonzero(np.r_[True, model_ids[1:] != model_ids[:-1]])
            matrices = [
                matrix.tobytes()
                for matrix in np.split(to_matrix(batch, columns), starts[1:])
            ]
            yield pa.record_batch(
                {
                    "model": model_ids[starts],
                    "part": np.full(len(starts), partition_id, np.int32),
                    "matrix": matrices,
                }
            )

    return checkpoint(df.mapInArrow(to_blocks, BLOCK_SCHEMA))


def spread(blocks: DataFrame, n_rows: int) -> DataFrame:
    """Repartition blocks if their partitions exceed the target rows per task. Block order is not preserved.

    Spark splits a scan by compressed size, but the same rows are many times larger as matrices.
    """
    n_partitions = min(math.ceil(n_rows / task_rows(blocks.sparkSession)), MAX_CHUNKS)
    if n_partitions <= blocks.rdd.getNumPartitions():
        return blocks
    return blocks.repartition(n_partitions).withColumn("part", spark_partition_id())


def iter_segments(
    batches: Iterator[pa.RecordBatch], n_columns: int
) -> Iterator[tuple[int, int, Iterator[np.ndarray]]]:
    """Unpack a task's blocks, yielding the model id, partition id and matrices for each run of one model."""
    blocks = (
        block
        for batch in batches
        for block in zip(batch["model"], batch["part"], batch["matrix"])
    )
    for (model_id, partition_id), segment in groupby(
        blocks, lambda block: (block[0].as_py(), block[1].as_py())
    ):
        yield model_id, partition_id, (
            np.frombuffer(matrix.as_py()).reshape(-1, n_columns)
            for _, _, matrix in segment
        )


def summarize_segments(
    blocks: DataFrame,
    n_columns: int,
    summarize: Callable[[int, int, Iterator[np.ndarray]], np.ndarray | None],
) -> dict[int, dict[int, np.ndarray]]:
    """Compute a fixed-size summary per model and partition in one pass, sorted by model and partition id."""

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for model_id, partition_id, matrices in iter_segments(batches, n_columns):
            with np.errstate(all="ignore"):
                summary = summarize(model_id, partition_id, matrices)
            if summary is not None:
                yield pa.record_batch(
                    {
                        "model": [model_id],
                        "part": [partition_id],
                        "summary": [np.ravel(summary)],
                    }
                )

    summaries: dict[int, dict[int, np.ndarray]] = {}
    rows = blocks.mapInArrow(
        summarize_partition, "model bigint, part bigint, summary array<double>"
    ).collect()
    for model_id, partition_id, summary in sorted(rows):
        summaries.setdefault(model_id, {})[partition_id] = np.array(
            summary, dtype=float
        )
    return summaries


@dataclass(frozen=True)
class ColumnMoments:
    """The row count, column means and sums of squared deviations of a matrix.

    `centres` and `spreads` are the medians and median absolute deviations (MAD) of one of its larger
    blocks. Unlike the means, they are robust to outliers.
    """

    n_rows: int
    means: np.ndarray
    squares: np.ndarray
    centres: np.ndarray
    spreads: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> ColumnMoments:
        """Compute the moments of one block. Use `+` to merge the moments of several blocks."""
        # Shifting by the first row ensures that a constant column has a deviation of exactly 0.
        shifted = matrix - matrix[0]
        medians = np.median(matrix, axis=0)
        mads = np.median(np.abs(matrix - medians), axis=0)
        return cls(
            len(matrix),
            matrix[0] + shifted.mean(axis=0),
            len(matrix) * shifted.var(axis=0),
            medians,
            mads,
        )

    def __add__(self, other: ColumnMoments) -> ColumnMoments:
        n_rows = self.n_rows + other.n_rows
        delta = other.means - self.means
        sum_squares = (
            self.squares
            + other.squares
            + delta**2 * (self.n_rows * other.n_rows / n_rows)
        )
        larger = self if self.n_rows >= other.n_rows else other
        means = self.means + delta * (other.n_rows / n_rows)
        return ColumnMoments(n_rows, means, sum_squares, larger.centres, larger.spreads)

    @property
    def units(self) -> np.ndarray:
        """Each column's scale: its MAD if positive, else its standard deviation. Zero only for a constant column."""
        return np.where(self.spreads > 0, self.spreads, self.deviations)

    @property
    def deviations(self) -> np.ndarray:
        """The columns' population standard deviations."""
        return np.sqrt(self.squares / self.n_rows)


def column_moments(
    blocks: DataFrame, columns: Sequence[str]
) -> dict[int, ColumnMoments]:
    """Compute each model's column moments in one pass. Raise `InputError` on null, NaN or infinite values."""

    def summarize(
        model_id: int, partition_id: int, matrices: Iterator[np.ndarray]
    ) -> np.ndarray:
        total = reduce(add, map(ColumnMoments.of, matrices))
        return np.r_[
            total.n_rows, total.means, total.squares, total.centres, total.spreads
        ]

    moments = {}
    for model_id, summaries in summarize_segments(
        blocks, len(columns), summarize
    ).items():
        partial_moments = [
            ColumnMoments(int(values[0]), *np.split(values[1:], 4))
            for values in summaries.values()
        ]
        is_finite = np.isfinite([partial.means for partial in partial_moments]).all(
            axis=0
        )
        if not is_finite.all():
            raise InputError(
                f"Null, NaN or infinite values in: {', '.join(np.compress(~is_finite, columns))}."
            )
        moments[model_id] = reduce(add, partial_moments)
    return moments
