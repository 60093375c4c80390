"""Predictions from a record's relative risk and a stored `life_tables.baseline_hazard` table.

These functions avoid cross joining records with all durations or collecting the baseline to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    explode,
    expm1,
    isnotnull,
    lit,
    when,
)

from firmrisk.functions.columns import stack
from firmrisk.functions.numbers import bin_index
from firmrisk.operators.joins import lookup_join
from firmrisk.operators.ordering import OrderedRows
from firmrisk.operators.quantiles import exact_quantiles
from firmrisk.session import materialize


def survival_at(
    df: DataFrame,
    risk: Column,
    baseline: DataFrame,
    duration: str,
    times: Sequence[float],
) -> DataFrame:
    """Return one row per record and `time` with the `survival` probability from duration 0 to that time."""
    hazard_exprs = [
        F.max(when(col(duration) <= time, col("cumulative_hazard"))) for time in times
    ]
    [cumulative_hazards] = baseline.agg(*hazard_exprs).collect()
    curve = stack(
        {"time": time, "survival": exp(-hazard * col("_risk")) if hazard else 1.0}
        for time, hazard in zip(times, cumulative_hazards)
    )
    return df.withColumn("_risk", risk).select(*df.columns, curve)


def event_probability(
    df: DataFrame,
    risk: Column,
    baseline: DataFrame,
    duration: str,
    horizons: Sequence[float],
) -> DataFrame:
    """Return each record's event `probability` within each `horizon`, given survival to its duration.

    `beyond_data` flags horizons that extend past the baseline's last duration, after which the
    cumulative hazard is constant. This step function is evaluated by adding the query times to the
    baseline as zero-hazard rows and taking a cumulative sum.
    """
    [(last_duration,)] = baseline.agg(F.max(duration)).collect()
    query_times = (
        df.select(duration)
        .distinct()
        .select(duration, explode(lit(sorted({0, *horizons}))).alias("horizon"))
        .withColumns({"time": col(duration) + col("horizon"), "hazard": lit(0.0)})
    )
    hazard_steps = baseline.filter(col("hazard") > 0).select(
        col(duration).alias("time"), "hazard"
    )
    timeline = materialize(
        query_times.unionByName(hazard_steps, allowMissingColumns=True)
    )
    cumulative_hazards = (
        OrderedRows.of(timeline, ["time"])
        .accumulate({"reached": "hazard"})
        .rows.filter(isnotnull("horizon"))
    )
    hazard_increments = cumulative_hazards.select(
        duration,
        "horizon",
        (col("reached") - F.min("reached").over(Window.partitionBy(duration))).alias(
            "_gain"
        ),
        (col("time") > lit(last_duration)).alias("beyond_data"),
    )
    hazard_increments = materialize(
        hazard_increments.filter(col("horizon").isin(*horizons))
    )
    probability = when(col("_gain") > 0, -expm1(-risk * col("_gain"))).when(
        risk.isNotNull(), 0.0
    )
    joined = lookup_join(df, hazard_increments, [duration])
    return joined.select(
        *df.columns, "horizon", probability.alias("probability"), "beyond_data"
    )


def calibration_table(
    df: DataFrame,
    risk: Column,
    baseline: DataFrame,
    duration: str,
    event: str,
    n_bins: int,
) -> DataFrame:
    """Compare observed and expected events in equal-frequency risk bins.

    `df` must hold the records that `baseline` was estimated from.
    """
    scored_df = df.withColumn("_risk", risk)
    hazard = col("cumulative_hazard")
    bin_edges = exact_quantiles(
        scored_df, ["_risk"], [Fraction(index, n_bins) for index in range(1, n_bins)]
    )["_risk"]
    is_event = col(event) == 1
    bins = (
        lookup_join(
            scored_df, baseline.select(duration, "cumulative_hazard"), [duration]
        )
        .groupBy(bin_index("_risk", bin_edges).alias("bin"))
        .agg(
            count("*").alias("n_rows"),
            count_if(is_event).alias("n_events"),
            avg(event).alias("default_rate"),
            avg("_risk").alias("mean_risk"),
            F.sum(when(hazard > 0, col("_risk") * hazard).otherwise(0.0)).alias(
                "expected_events"
            ),
            count_if(is_event & (hazard == 0)).alias("_n_without_hazard"),
        )
    )
    # The hazard is 0 while the risk set contains a record whose risk overflows a double. That record
    # accounts for all expected events in that period, so add them to the highest bin.
    all_bins = Window.partitionBy(col("bin") * 0)
    overflow_events = when(
        col("bin") == F.max("bin").over(all_bins),
        F.sum("_n_without_hazard").over(all_bins),
    )
    expected_events = col("expected_events") + overflow_events.otherwise(0)
    return bins.withColumn("expected_events", expected_events).drop("_n_without_hazard")
