"""Fill missing values from other rows of the same entity, with skew handling for long histories."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    first,
    inline,
    last,
    lit,
    max_by,
    min_by,
    nvl2,
    struct,
    when,
    xxhash64,
)

from firmrisk.functions.columns import ColumnOrName, sort_key
from firmrisk.functions.numbers import finite_or_null, is_zero, zero_to_null
from firmrisk.operators.ordering import RangeBounds

Order = Sequence[ColumnOrName]


class Histories:
    """Per-entity forward-fill and backward-fill expressions, to be selected from `rows`.

    A catch-all entity can hold a large share of the table. Such skewed entities are detected by
    sampling and range-partitioned. Windows run within each range, and its first and last non-null
    values are propagated to the other ranges. Rows with a null entity use only their own values.

    `values` maps names to expressions that are null where a value is missing. `order` must be unique
    within an entity, and `df` should be a scan or a materialized table. Set `all_short` if all
    histories are known to be short: sampling is then skipped and `df` is read only once.
    """

    def __init__(
        self,
        df: DataFrame,
        values: Mapping[str, Column],
        entity: str,
        order: Order,
        all_short: bool = False,
    ):
        self._names = list(values)
        self._entity = entity
        self._order = order
        entity_hash = xxhash64(entity)
        bounds = RangeBounds.of(
            df, [entity_hash, *order], n_ranges=1 if all_short else None
        )
        hot_keys = bounds.frequent_values()
        value_columns = {f"_own_{name}": value for name, value in values.items()}
        ranged_df = (
            bounds.within(hot_keys).assign(df, "_range").withColumns(value_columns)
        )
        # At most two rows per range boundary, so the number of boundaries limits the broadcast size.
        carryover_df = self._across_ranges(
            ranged_df.filter(entity_hash.isin(list(hot_keys)))
        )
        self.rows = self._within_ranges(ranged_df).join(
            broadcast(carryover_df), [entity, "_range"], "left"
        )

    def _within_ranges(self, ranged_df: DataFrame) -> DataFrame:
        """Add per-range fill values for all directions; the optimizer prunes unused windows."""
        range_window = Window.partitionBy(self._entity, "_range")
        past_window = range_window.orderBy(*self._order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        future_window = past_window.orderBy(*map(desc, self._order))
        full_window = past_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        fill_columns = {}
        for name in self._names:
            fill_columns[f"_past_{name}"] = last(f"_own_{name}", ignorenulls=True).over(
                past_window
            )
            fill_columns[f"_future_{name}"] = last(
                f"_own_{name}", ignorenulls=True
            ).over(future_window)
            fill_columns[f"_first_{name}"] = first(
                f"_own_{name}", ignorenulls=True
            ).over(full_window)
        return ranged_df.withColumns(fill_columns)

    def _across_ranges(self, ranged_df: DataFrame) -> DataFrame:
        earlier_window = (
            Window.partitionBy(self._entity)
            .orderBy("_range")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        later_window = earlier_window.orderBy(desc("_range"))
        aggs, carryover_columns = [], []
        for name in self._names:
            value = col(f"_own_{name}")
            key = when(value.isNotNull(), col("_place"))
            aggs += [
                min_by(value, key).alias(f"_first_{name}"),
                max_by(value, key).alias(f"_last_{name}"),
            ]
            carryover_columns += [
                last(f"_last_{name}", ignorenulls=True)
                .over(earlier_window)
                .alias(f"_earlier_{name}"),
                last(f"_first_{name}", ignorenulls=True)
                .over(later_window)
                .alias(f"_later_{name}"),
            ]
        per_range_df = (
            ranged_df.withColumn("_place", sort_key(self._order))
            .groupBy(self._entity, "_range")
            .agg(*aggs)
        )
        return per_range_df.select(self._entity, "_range", *carryover_columns)

    def _first_known(self, name: str, *sources: str) -> Column:
        fill_value = coalesce(*[f"_{source}_{name}" for source in sources])
        return nvl2(self._entity, fill_value, f"_own_{name}")

    def forward(self, name: str) -> Column:
        """Return the row's value, forward-filled if it is null."""
        return self._first_known(name, "past", "earlier")

    def backward(self, name: str) -> Column:
        """Return the row's value, backward-filled if it is null."""
        return self._first_known(name, "future", "later")

    def forward_then_backward(self, name: str) -> Column:
        """Return the row's value, forward-filled if it is null, then backward-filled if still null."""
        # With no earlier value, the next non-null value is the first overall, which avoids a second sort.
        return self._first_known(name, "past", "earlier", "first", "later")


def forward_fill(
    df: DataFrame, columns: Sequence[str], entity: str, order: Order
) -> DataFrame:
    """Fill nulls with the entity's previous non-null value, with no limit on the gap length."""
    histories = Histories(df, {name: col(name) for name in columns}, entity, order)
    return histories.rows.withColumns(
        {name: histories.forward(name) for name in columns}
    ).select(*df.columns)


def backward_fill(
    df: DataFrame, columns: Sequence[str], entity: str, order: Order
) -> DataFrame:
    """Fill nulls with the entity's next non-null value, with no limit on the gap length."""
    histories = Histories(df, {name: col(name) for name in columns}, entity, order)
    return histories.rows.withColumns(
        {name: histories.backward(name) for name in columns}
    ).select(*df.columns)


def impute_zeros(
    df: DataFrame,
    columns: Sequence[str],
    entity: str,
    order: Order,
    all_short: bool = False,
) -> DataFrame:
    """Treat zero and non-finite values as missing, then forward-fill and backward-fill them."""
    histories = Histories(
        df, {name: zero_to_null(name) for name in columns}, entity, order, all_short
    )
    filled_columns = {name: histories.forward_then_backward(name) for name in columns}
    return histories.rows.withColumns(filled_columns).select(*df.columns)


def audit_imputation(
    df: DataFrame,
    columns: Sequence[str],
    entity: str,
    order: Order,
    keep: Sequence[str],
) -> DataFrame:
    """Trace each step of `impute_zeros` per column, for every entity with a zero in that column."""
    values = {name: zero_to_null(name) for name in columns}
    # Flag the zeros and fill the flag like any other value to propagate it to all of the entity's rows.
    zero_flags = {f"zero_{name}": when(is_zero(name), True) for name in columns}
    histories = Histories(
        df.filter(col(entity).isNotNull()), values | zero_flags, entity, order
    )
    traces = [
        struct(
            lit(name).alias("column_name"),
            finite_or_null(name).alias("value_before"),
            histories.forward(name).alias("value_forward"),
            histories.forward_then_backward(name).alias("value_after"),
            histories.forward_then_backward(f"zero_{name}").alias("has_zero"),
        )
        for name in columns
    ]
    filled_from = (
        when(col("value_before") != 0, "own")
        .when(col("value_forward").isNotNull(), "earlier")
        .when(col("value_after").isNotNull(), "later")
        .otherwise("none")
    )
    return (
        histories.rows.select(*keep, array(*traces).alias("traces"))
        .select(*keep, inline("traces"))
        .filter("has_zero")
        .select(
            "column_name",
            *keep,
            "value_before",
            "value_forward",
            "value_after",
            filled_from.alias("filled_from"),
        )
    )
