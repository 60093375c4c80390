"""Internal credit rating: grade each firm by its one-year probability of default."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expm1,
    isnotnull,
    isnull,
    lit,
    when,
)

from firmrisk.errors import InputError
from firmrisk.functions.dates import round_age
from firmrisk.functions.numbers import bin_index
from firmrisk.operators.encoding import apply_label_codes
from firmrisk.operators.panel import latest_per_key
from firmrisk.operators.survival.cox import CoxModel
from firmrisk.plans.experiment import fit_cox_model, write_cox_model
from firmrisk.plans.panel_models import firm_histories, is_plausible_year
from firmrisk.plans.preparation import prepare_for_model, write_model_table
from firmrisk.plans.settings import DEFAULT_SETTINGS, Settings
from firmrisk.schema import (
    CATCH_ALL_FIRMS,
    CODED_LABELS,
    PANEL_COVARIATES,
    ROW_ID_COLUMNS,
)
from firmrisk.session import materialize
from firmrisk.sources.store import Store

# Lower bound of the default probability for each grade, from best to worst. Risk doubles with each grade.
MASTER_SCALE = MappingProxyType(
    {
        "AAA": 0.0,
        "AA": 0.001,
        "A": 0.002,
        "BBB": 0.004,
        "BB": 0.008,
        "B": 0.016,
        "CCC": 0.032,
    }
)
DEFAULTED, NOT_RATED, WITHDRAWN = "D", "NR", "WR"
# If more of the ten inputs were imputed, the grade would reflect the portfolio average rather than the firm.
MAX_IMPUTED_VALUES = 4


def rating_grades(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    scale: Mapping[str, float] = MASTER_SCALE,
    catch_all: Sequence[int] = CATCH_ALL_FIRMS,
) -> DataFrame:
    """Grade every firm by the default probability of its latest statement.

    The Cox model is fitted on the unbalanced model table. `n_assumed` counts how many of a statement's
    ten inputs were imputed with the portfolio average. A statement flagged as defaulted gets 'D' and
    a probability of 1. The placeholder IDs in `catch_all` and non-defaulted statements with too many
    imputed inputs get 'NR' and a null probability. Writes the model table, the model, `firm_grades`
    and `grade_summary`.
    """
    store = Store(spark, output)
    statements, model = _prepare_and_fit(spark, data_dir, store, settings, scale)
    order_by = [is_plausible_year(settings), "fiscal_year", "row_id"]
    latest = latest_per_key(
        statements.filter(isnotnull("firm_id")), ["firm_id"], order_by
    )
    grades = store.write(
        "firm_grades", _assign_grades(latest, model, store, scale, catch_all)
    )
    aggregations = [
        count("*").alias("n_firms"),
        avg("probability").alias("mean_probability"),
    ]
    store.write(
        "grade_summary", grades.groupBy("grade_rank", "grade").agg(*aggregations)
    )
    return grades


def rating_migration(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    scale: Mapping[str, float] = MASTER_SCALE,
    catch_all: Sequence[int] = CATCH_ALL_FIRMS,
) -> DataFrame:
    """Grade every firm-year as in `rating_grades` and count the year-over-year rating transitions.

    A firm with no statement in the next year transitions to 'WR'. No transitions start in the panel's
    last year. The `share` of transitions to 'D' is a grade's observed default rate. Writes the model
    table, the model and `yearly_grades`.
    """
    store = Store(spark, output)
    statements, model = _prepare_and_fit(spark, data_dir, store, settings, scale)
    histories = firm_histories(statements, settings, catch_all)
    grades = store.write(
        "yearly_grades", _assign_grades(histories, model, store, scale, catch_all)
    )
    [(last_year,)] = grades.agg(F.max("fiscal_year")).collect()

    next_year_window = (
        Window.partitionBy("firm_id").orderBy("fiscal_year").rangeBetween(1, 1)
    )
    n_start = F.sum("n_firms").over(Window.partitionBy("fiscal_year", "from_grade"))
    return (
        grades.withColumn(
            "to_grade", coalesce(F.max("grade").over(next_year_window), lit(WITHDRAWN))
        )
        .filter(col("fiscal_year") < lit(last_year))
        .groupBy("fiscal_year", col("grade").alias("from_grade"), "to_grade")
        .agg(count("*").alias("n_firms"))
        .withColumns({"n_start": n_start, "share": col("n_firms") / n_start})
    )


def _prepare_and_fit(
    spark: SparkSession,
    data_dir: str,
    store: Store,
    settings: Settings,
    scale: Mapping[str, float],
) -> tuple[DataFrame, CoxModel]:
    """Return all prepared statements and the Cox model fitted on the complete cases."""
    if list(scale.values()) != sorted(scale.values()):
        raise InputError("The scale must list its grades by rising probability.")
    prepared = prepare_for_model(spark, data_dir, store, settings)
    model = write_cox_model(
        fit_cox_model(write_model_table(prepared, store), store), store
    )
    return (
        prepared.select(*ROW_ID_COLUMNS, "is_default", "age", *PANEL_COVARIATES),
        model,
    )


def _assign_grades(
    statements: DataFrame,
    model: CoxModel,
    store: Store,
    scale: Mapping[str, float],
    catch_all: Sequence[int],
) -> DataFrame:
    encoded = apply_label_codes(
        materialize(statements), CODED_LABELS, store.read("label_codes")
    )
    is_identified_firm = ~col("firm_id").isin(*catch_all)
    has_defaulted = col("is_default") == 1
    is_rated = is_identified_firm & (
        has_defaulted | (col("n_assumed") <= MAX_IMPUTED_VALUES)
    )
    grade_index = when(has_defaulted, len(scale)).otherwise(
        bin_index("probability", list(scale.values())[1:])
    )
    return _with_probability(encoded, model).select(
        "firm_id",
        "row_id",
        "fiscal_year",
        "is_default",
        when(is_rated, when(has_defaulted, 1.0).otherwise(col("probability"))).alias(
            "probability"
        ),
        when(is_rated, lit([*scale, DEFAULTED])[grade_index])
        .otherwise(NOT_RATED)
        .alias("grade"),
        when(is_rated, grade_index + 1).alias("grade_rank"),
        "n_assumed",
    )


def _with_probability(firms: DataFrame, model: CoxModel) -> DataFrame:
    """Add `probability` and `n_assumed` to every row, mean-imputing missing covariates.

    The baseline hazard is uninformative if the age is unknown or no default was observed in the year
    after that age. These rows fall back to the average annual hazard, so no firm is rated risk-free.
    """
    [(average_hazard,)] = model.training.agg(
        F.sum("is_default") / F.sum(model.risk() * col("age"))
    ).collect()
    imputed = firms.withColumns(
        {
            "n_assumed": sum(isnull(name).cast("int") for name in model.covariates),
            "age": when(col("age") > 0, round_age("age")).otherwise(float("inf")),
            **{
                name: coalesce(name, lit(float(mean)))
                for name, mean in zip(model.covariates, model.means)
            },
        }
    )
    needs_fallback = col("probability") == 0
    fallback_probability = -expm1(-average_hazard * model.risk())
    return model.event_probability(imputed, horizons=[1]).withColumns(
        {
            "n_assumed": col("n_assumed") + needs_fallback.cast("int"),
            "probability": when(needs_fallback, fallback_probability).otherwise(
                col("probability")
            ),
        }
    )
