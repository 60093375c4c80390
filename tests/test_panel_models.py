"""End-to-end tests from raw panel to model, checking the model table against DuckDB and the fit against NumPy."""

import math
from datetime import date

import numpy as np
import pytest
from numpy.testing import assert_allclose

from firmrisk.errors import InputError
from firmrisk.plans import features_sql, rating, rating_sql, scoring
from firmrisk.schema import CODED_LABELS, PANEL_COVARIATES
from tests import brute_force
from tests.support import assert_same_rows, run_sql, write_table


def select_model_rows(prepared_df, covariates):
    valid_df = prepared_df[
        prepared_df.is_default.isin([0, 1]) & (prepared_df.age > 0)
    ].dropna(subset=list(covariates))
    return valid_df.assign(
        age=np.where(valid_df.age % 1 >= 0.5, np.ceil(valid_df.age), valid_df.age)
    )


def encode_categoricals(df, columns, train_df):
    codes = {
        name: {level: code for code, level in enumerate(sorted(set(train_df[name])))}
        for name in columns
    }
    return df.assign(**{name: df[name].map(codes[name]) for name in columns}).dropna(
        subset=list(columns)
    )


def test_every_firm_is_graded_by_its_latest_statement(spark, tables, store):
    grades = (
        rating.rating_grades(spark, tables, store.folder)
        .orderBy("probability")
        .toPandas()
    )
    latest_statements = run_sql(
        tables,
        """SELECT DISTINCT ON (firm_id) row_id FROM firm_years WHERE firm_id IS NOT NULL
        ORDER BY fiscal_year BETWEEN 1900 AND 2025 DESC NULLS LAST, fiscal_year DESC, row_id DESC""",
    )
    assert sorted(grades.row_id) == sorted(latest_statements["row_id"].to_pylist())
    assert store.read("grade_summary").toPandas().n_firms.sum() == len(grades)
    is_firm = grades.firm_id != 999_999
    assert list(grades.grade[~is_firm]) == ["NR"]
    assert list(grades.grade == "D") == list(is_firm & (grades.is_default == 1))
    assert list(grades.grade == "NR") == list(grades.probability.isna())
    assert (
        grades.n_assumed[is_firm & (grades.grade == "NR")] > rating.MAX_IMPUTED_VALUES
    ).all()

    rated_df = grades[grades.grade != "NR"]
    assert (
        rated_df.probability.between(0, 1, inclusive="right").all()
        and rated_df.grade_rank.is_monotonic_increasing
    )
    assert (
        rated_df.probability >= rated_df.grade.map({**rating.MASTER_SCALE, "D": 1})
    ).all()

    model_df = run_sql(tables, features_sql.MODEL_TABLE).to_pandas().set_index("row_id")
    complete_cases = rated_df[
        (rated_df.n_assumed == 0)
        & (rated_df.grade != "D")
        & rated_df.row_id.isin(model_df.index)
    ]
    assert len(complete_cases) > (grades.grade != "D").sum() / 2
    expected = brute_force.Cox(model_df, PANEL_COVARIATES).probability(
        model_df.loc[complete_cases.row_id], 1
    )
    assert_allclose(complete_cases.probability, expected, rtol=1e-8)


def test_rating_migrations_are_consistent_with_yearly_grades(spark, awkward_dir, store):
    migrations = rating.rating_migration(spark, awkward_dir, store.folder)
    grades = store.read("yearly_grades")
    assert_same_rows(
        migrations,
        run_sql(awkward_dir, rating_sql.GRADE_MOVES, yearly_grades=grades.toArrow()),
    )
    assert_same_rows(
        grades.select("row_id"), run_sql(awkward_dir, rating_sql.GRADED_STATEMENTS)
    )
    latest_grades = rating.rating_grades(spark, awkward_dir).join(
        grades, "row_id", "left_semi"
    )
    assert_same_rows(grades.join(latest_grades, "row_id", "left_semi"), latest_grades)


def test_stored_model_scores_exports_without_panel(spark, awkward_dir, tmp_path, store):
    scoring.score_new_statements(spark, awkward_dir, store.folder)
    # Panel statements re-ingested as an export must get the same scores as their model table rows.
    panel = run_sql(awkward_dir, "FROM firm_years ORDER BY row_id").to_pylist()
    lines = [
        {
            "line_id": row.pop("row_id"),
            "file_name": "a.csv",
            "line_text": format_csv_line(row),
        }
        for row in panel
    ]
    write_table(tmp_path, "export_lines", lines)
    scores = (
        scoring.score_exports(spark, str(tmp_path), store.folder)
        .toPandas()
        .set_index("line_id")
    )

    model_df = run_sql(awkward_dir, features_sql.MODEL_TABLE).to_pandas()
    model = brute_force.Cox(model_df, PANEL_COVARIATES)
    # CSV exports do not distinguish an empty categorical value from null.
    empty_label_ids = [
        line["line_id"]
        for line, row in zip(lines, panel)
        if "" in [row[name] for name in CODED_LABELS]
    ]
    assert scores.partial_hazard.loc[empty_label_ids].isna().all()
    model_df = model_df[~model_df.row_id.isin(empty_label_ids)]
    actual = scores.loc[model_df.row_id]
    expected = [
        model_df.age,
        model.risk(model_df),
        model.expected_survival(model_df),
        model.probability(model_df, 1),
    ]
    assert_allclose(
        actual[["age", "partial_hazard", "expected_years", "probability"]].T,
        expected,
        rtol=1e-7,
        atol=1e-14,
    )
    assert len(scores) == len(lines) and list(scores.expected_years.isna()) == list(
        scores.partial_hazard.isna()
    )
    assert list(scores.probability.isna()) == list(
        scores.partial_hazard.isna() | scores.age.isna()
    )


def format_csv_line(statement: dict) -> str:
    def format_field(value) -> str:
        if isinstance(value, str):
            return '"' + value.replace('"', '""') + '"'
        return str(value) if value is not None and math.isfinite(value) else ""

    return ",".join(map(format_field, statement.values()))


def test_unsorted_rating_scale_is_rejected(spark, data_dir):
    with pytest.raises(InputError, match="rising probability"):
        rating.rating_grades(spark, data_dir, scale={"bad": 0.1, "good": 0.0})
