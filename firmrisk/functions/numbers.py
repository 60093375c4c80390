"""Column expressions for numeric values and binary labels. Undefined results are always null, never NaN."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    raise_error,
    try_divide,
    when,
)

from firmrisk.functions.columns import ColumnOrName, as_column


def is_finite(value: ColumnOrName) -> Column:
    """Check that the value is neither NaN nor infinite. Relies on Spark ordering NaN above infinity."""
    return F.abs(as_column(value).cast("double")) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def is_zero(value: ColumnOrName) -> Column:
    """Match both 0 and -0.0, which Parquet predicate pushdown would treat as different values."""
    return F.abs(as_column(value).cast("double")) == 0


def zero_to_null(value: ColumnOrName) -> Column:
    """Treat zero and non-finite values as missing and replace them with null."""
    return when(is_finite(value) & ~is_zero(value), as_column(value))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide, returning null if either operand is non-finite or the denominator is 0. The result may overflow."""
    return try_divide(finite_or_null(numerator), finite_or_null(denominator))


def finite_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide like `safe_divide`, but also return null on overflow."""
    ratio = try_divide(numerator, denominator)
    return when(is_finite(denominator) & is_finite(ratio), ratio)


def share_or_zero(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part / total`, or 0 if `total` is 0 or either operand is null."""
    return coalesce(try_divide(part, total), lit(0.0))


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp the value to [`low`, `high`], preserving nulls."""
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def as_bigint(name: str) -> Column:
    """Cast an integer-valued column to bigint, failing the job on overflow regardless of ANSI mode."""
    overflow_error = raise_error(
        concat(lit(f"{name} is too large for a bigint: "), col(name).cast("string"))
    )
    return when(isnotnull(name), coalesce(col(name).try_cast("bigint"), overflow_error))


def is_binary(label: ColumnOrName) -> Column:
    """Check that the label is exactly 0 or 1."""
    return as_column(label).isin(0, 1)


def bin_index(value: ColumnOrName, inner_edges: Sequence[float]) -> Column:
    """Return a finite value's bin index: the number of ascending edges at or below it. Nulls are preserved."""
    value = as_column(value)
    return reduce(
        add, [(value >= edge).cast("int") for edge in inner_edges or [math.inf]]
    )


def linear_score(
    columns: Sequence[str],
    weights: Sequence[float],
    centres: Sequence[float] | None = None,
) -> Column:
    """Return the weighted sum of the columns, subtracting `centres` first if given."""
    values = [col(name) for name in columns]
    if centres is not None:
        values = [
            value - float(centre) for value, centre in zip(values, centres, strict=True)
        ]
    return reduce(
        add,
        [value * float(weight) for value, weight in zip(values, weights, strict=True)],
    )


def parse_number(text: ColumnOrName, band_values: Mapping[str, float]) -> Column:
    """Parse an unsigned decimal, or map a band label to its value in `band_values` by exact match."""
    text = as_column(text)
    number = when(text.rlike(r"\A *[0-9]+(\.[0-9]+)? *\z"), text.try_cast("double"))
    for band, value in band_values.items():
        number = when(text == band, float(value)).otherwise(number)
    return number
