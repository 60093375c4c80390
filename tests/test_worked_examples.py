"""Tests with hand-calculated expected results, for jobs that are otherwise only checked against reference SQL."""

from datetime import datetime

import pytest

from firmrisk.plans import classification, cleaning, merging, ratios
from tests.support import collect_sorted_rows, write_table

PANEL = [
    ("row_id", "firm_id", "fiscal_year", "is_default", "equity", "total_assets"),
    (1, 1, 2020, 0, 0.0, 10.0),
    (2, 1, 2022, 1, None, 20.0),
    (3, 1, 2021, 0, -5.0, 50.0),
    (4, 2, 2020, 1, 0.0, 10.0),
    (5, 2, 2020, 1, None, 10.0),
    (6, None, 2020, 1, -1.0, 10.0),
]
SCORES = [
    ("score_id", "row_id", "scorer", "score", "is_default"),
    (1, 1, "a", 0.9, 1),
    (2, 1, "a", 0.5, 1),
    (3, 1, "a", 99.0, 1),
    (4, 2, "a", 0.1, 0),
    (5, 2, None, 0.7, 0),
    (6, 77, "a", 0.2, 0),
]
FILINGS = [
    ("filing_id", "filed_at", "firm_id", "fiscal_year", "equity", "total_assets"),
    (1, datetime(2025, 6, 1), 1, 2021, 4.0, None),
    (2, datetime(2025, 1, 1), 1, 2021, 9.0, 9.0),
    (3, None, 2, 2024, 3.0, 0.0),
    (4, None, None, 2024, 1.0, 1.0),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("examples")
    for name, (columns, *rows) in {
        "firm_years": PANEL,
        "outside_scores": SCORES,
        "filings": FILINGS,
    }.items():
        write_table(input_dir, name, [dict(zip(columns, row)) for row in rows])
    return str(input_dir)


def test_imputation_audit(spark, folder):
    assert collect_sorted_rows(
        cleaning.imputation_audit(spark, folder).drop("firm_id", "fiscal_year")
    ) == [
        ("equity", 1, 0.0, None, -5.0, "later"),
        ("equity", 2, None, -5.0, -5.0, "earlier"),
        ("equity", 3, -5.0, -5.0, -5.0, "own"),
        ("equity", 4, 0.0, None, None, "none"),
        ("equity", 5, None, None, None, "none"),
    ]


def test_default_history(spark, folder):
    actual = cleaning.default_history(spark, folder).select(
        "firm_id", "anchor_year", "n_anchor_rows", "row_id"
    )
    assert collect_sorted_rows(actual) == [
        (1, 2022, 1, 1),
        (1, 2022, 1, 2),
        (1, 2022, 1, 3),
        (2, 2020, 2, 4),
        (2, 2020, 2, 5),
    ]


def test_negative_equity_history(spark, folder):
    columns = ["anchor_year", "anchor_ratio", "row_id", "equity_ratio"]
    actual = ratios.negative_equity_history(spark, folder).select(*columns)
    anchors = [(2020, -0.5), (2021, -0.1), (2022, -0.25)]
    history = [(1, -0.5), (2, -0.25), (3, -0.1)]
    assert collect_sorted_rows(actual) == [
        (*anchor, *row) for anchor in anchors for row in history
    ]


def test_attach_columns(spark, folder):
    actual = classification.attach_columns(spark, folder).select(
        "row_id", "n_scores", "scorer", "score"
    )
    unscored = [(row_id, 0, None, None) for row_id in (3, 4, 5, 6)]
    assert collect_sorted_rows(actual) == [
        (1, 2, "a", 0.5),
        (2, 2, None, 0.7),
        *unscored,
    ]


def test_classification_report(spark, folder):
    assert {
        row[1]: row[2:]
        for row in collect_sorted_rows(
            classification.classification_report(spark, folder)
        )
    } == {
        "0": pytest.approx((2 / 3, 1, 4 / 5, 2)),
        "1": pytest.approx((1, 1 / 2, 2 / 3, 2)),
        "accuracy": (None, None, 3 / 4, 4),
        "macro_avg": pytest.approx((5 / 6, 3 / 4, 11 / 15, 4)),
        "weighted_avg": pytest.approx((5 / 6, 3 / 4, 11 / 15, 4)),
    }


def test_merge_filings(spark, folder):
    actual = merging.merge_filings(spark, folder).select(
        "firm_id", "fiscal_year", "origin", "filing_id", "equity_ratio"
    )
    assert collect_sorted_rows(actual) == [
        (1, 2020, "kept", None, 0.4),
        (1, 2021, "updated", 1, 0.4),
        (1, 2022, "kept", None, 0.2),
        (2, 2020, "kept", None, 0.3),
        (2, 2024, "inserted", 3, 0.3),
    ]
