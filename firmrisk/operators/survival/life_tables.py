"""Tables with one row per distinct duration: risk sets, Kaplan-Meier curves and baseline hazards.

Records are aggregated by duration first, which reduces the shuffle size when there are many ties.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    exp,
    lit,
    log1p,
    try_divide,
    when,
)

from firmrisk.operators.ordering import OrderedRows
from firmrisk.session import materialize


def _risk_sets(
    df: DataFrame, duration: str, event: str, by: Sequence[str], extra: Sequence[Column]
) -> OrderedRows:
    counts = df.groupBy(*by, duration).agg(
        count_if(col(event) == 1).alias("n_events"),
        count_if(col(event) == 0).alias("n_censored"),
        *extra,
    )
    ordered = OrderedRows.of(materialize(counts), [duration], by)
    return ordered.accumulate(
        {"n_at_risk": col("n_events") + col("n_censored")}, descending=True
    )


def risk_set_table(
    df: DataFrame, duration: str, event: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return `n_events`, `n_censored` and `n_at_risk` (rows with an equal or longer duration) per duration."""
    return _risk_sets(df, duration, event, by, ()).rows.select(
        *by, duration, "n_events", "n_censored", "n_at_risk"
    )


def life_table(
    df: DataFrame,
    duration: str,
    event: str,
    by: Sequence[str] = (),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Return the risk sets with `events_so_far`, the Kaplan-Meier `survival` and any `extra` aggregates."""
    log_factor = coalesce(log1p(-try_divide("n_events", "n_at_risk")), lit(-math.inf))
    table = _risk_sets(df, duration, event, by, extra).accumulate(
        {"survival": log_factor, "events_so_far": "n_events"}
    )
    return table.rows.withColumn("survival", exp("survival"))


def kaplan_meier(
    df: DataFrame, duration: str, event: str, by: Sequence[str] = ()
) -> DataFrame:
    """Estimate survival just after each duration (Kaplan and Meier 1958), with one curve per group."""
    return life_table(df, duration, event, by).select(
        *by, duration, "n_events", "n_at_risk", "survival"
    )


def baseline_hazard(
    df: DataFrame, duration: str, event: str, risk: Column
) -> DataFrame:
    """Estimate the baseline hazard, cumulative hazard and survival at relative risk 1 (Breslow 1974)."""
    duration_totals = df.groupBy(duration).agg(
        count_if(col(event) == 1).alias("n_events"), F.sum(risk).alias("risk")
    )
    hazard = when(col("n_events") > 0, try_divide("n_events", "risk_set")).otherwise(
        0.0
    )
    return (
        OrderedRows.of(materialize(duration_totals), [duration])
        .accumulate({"risk_set": "risk"}, descending=True)
        .accumulate({"cumulative_hazard": hazard})
        .rows.select(duration, hazard.alias("hazard"), "cumulative_hazard")
        .withColumn("survival", exp(-col("cumulative_hazard")))
    )
