"""Score an unseen portfolio without refitting on it."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from firmrisk.functions.dates import age_in_years, parse_date, round_age
from firmrisk.functions.numbers import finite_or_null, is_finite
from firmrisk.plans.intake import write_export_statements
from firmrisk.plans.preparation import fill_balances
from firmrisk.plans.scorecard import Scorecard
from firmrisk.plans.settings import DEFAULT_SETTINGS, Settings
from firmrisk.schema import PANEL_COVARIATES, STATEMENT_KEY
from firmrisk.session import materialize
from firmrisk.sources.store import Store
from firmrisk.sources.tables import read_table


def score_exports(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Predict relative risk, expected survival and one-year default probability for each exported statement.

    Loads the scorecard from `model_dir` and reads only `export_lines` from `data_dir`. Amounts are
    imputed from the same firm's exported statements. Scores are null if a ratio is missing or a label
    is unknown; the probability is also null if the age is missing or not positive. Writes `statements`,
    `rejected_lines` and `scored_statements`, overwriting them on rerun.
    """
    store = Store(spark, output)
    scorecard = Scorecard.load(Store(spark, model_dir))
    statements = write_export_statements(
        read_table(spark, data_dir, "export_lines"), "line_id", store
    )
    age = age_in_years(parse_date("founded_on"), settings.as_of)
    # Use infinity as a sentinel for unknown ages so that these rows still match a baseline hazard step.
    age_or_inf = when(age > 0, round_age(age)).otherwise(math.inf)
    imputed = fill_balances(
        statements.withColumns({"row_id": col("line_id"), "age": age_or_inf})
    )
    id_cols = ["line_id", *STATEMENT_KEY]
    risks = materialize(
        scorecard.score(imputed).select(
            *id_cols, "age", *PANEL_COVARIATES, "partial_hazard"
        )
    )

    scored = scorecard.model.expected_survival(
        scorecard.model.event_probability(risks, horizons=[1])
    )
    probability = when(is_finite("age"), col("probability")).alias("probability")
    output_cols = [
        *id_cols,
        finite_or_null("age").alias("age"),
        "partial_hazard",
        "expected_years",
        probability,
    ]
    return store.write("scored_statements", scored.select(*output_cols))


def score_new_statements(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit and save a scorecard from the panel, unless `output` has one, and run `score_exports` with it."""
    store = Store(spark, output)
    Scorecard.learn(spark, data_dir, store, settings)
    return score_exports(spark, data_dir, store.folder, store.folder, settings)
