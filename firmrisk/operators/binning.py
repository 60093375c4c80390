"""Equal-frequency binning: fit bin edges once, persist them and apply them to new data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from firmrisk.functions.numbers import bin_index
from firmrisk.operators.quantiles import exact_quantiles
from firmrisk.session import create_small_dataframe

# A quantile within this distance of the previous one is dropped to avoid an empty bin.
MIN_BIN_WIDTH = 1e-8


@dataclass(frozen=True)
class QuantileBins:
    """Ascending bin edges for each column, starting at the column's minimum."""

    edges: dict[str, list[float]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str], n_bins: int) -> QuantileBins:
        """Fit bin edges from exact quantiles. A column with many ties may get fewer than `n_bins` bins."""
        quantiles = exact_quantiles(
            df, columns, [Fraction(step, n_bins) for step in range(n_bins + 1)]
        )
        return cls(
            {
                name: values[:1]
                + [
                    edge
                    for prev, edge in zip(values, values[1:])
                    if edge - prev > MIN_BIN_WIDTH
                ]
                for name, values in quantiles.items()
            }
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add `<column>_bin` for each fitted column. Values must be finite or null.

        A value on an edge goes to the upper bin. Out-of-range values are clamped to the first or last bin.
        """
        return df.withColumns(
            {
                f"{name}_bin": bin_index(name, edges[1:-1])
                for name, edges in self.edges.items()
            }
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per edge with `column_name`, `edge_index` and `edge`."""
        rows = [
            (name, index, edge)
            for name, edges in self.edges.items()
            for index, edge in enumerate(edges)
        ]
        return create_small_dataframe(
            spark, rows, "column_name string, edge_index int, edge double"
        )

    @classmethod
    def from_table(cls, table: DataFrame, columns: Sequence[str]) -> QuantileBins:
        """Load bin edges from the output of `to_table`."""
        rows = table.collect()
        return cls(
            {
                name: sorted(row.edge for row in rows if row.column_name == name)
                for name in columns
            }
        )
