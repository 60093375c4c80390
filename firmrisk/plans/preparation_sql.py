"""Shared DuckDB fragments for the jobs' reference queries, including the prepared panel."""

from __future__ import annotations

from collections.abc import Iterable

from firmrisk.schema import (
    AMOUNTS,
    BALANCE_AMOUNTS,
    CODED_LABELS,
    LABELS,
    PANEL_COVARIATES,
    RATIO_BINS,
    RATIO_TERMS,
    RATIOS,
)


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for `@` in `template` and join the results with `separator`."""
    return separator.join(template.replace("@", name) for name in names)


def union_template(template: str, names: Iterable[str]) -> str:
    """Expand a query template for each name and combine the queries with UNION ALL."""
    return expand_template(template, names, " UNION ALL ")


_RATIO_VALUES = ", ".join(
    f"CASE WHEN isfinite({numerator} / nullif({denominator}, 0)) THEN {numerator} / {denominator} END AS {name}"
    for name, (numerator, denominator) in RATIO_TERMS.items()
)
_FINITE = "CASE WHEN isfinite(@) THEN @ END AS @"
_NULL_FIRM_CASE = "CASE WHEN firm_id IS NULL THEN nullif(@, 0)"
_FORWARD_FILL = f"{_NULL_FIRM_CASE} ELSE last_value(nullif(@, 0) IGNORE NULLS) OVER past END AS forward_@"
_BACKWARD_FILL = f"{_NULL_FIRM_CASE} ELSE first_value(nullif(@, 0) IGNORE NULLS) OVER future END AS backward_@"


def ratio_ctes(source_table: str) -> str:
    """Build the CTEs that impute the statements in `source_table` and define `ratios` and `ratio_values`."""
    return f"""
finite AS (SELECT * REPLACE ({expand_template(_FINITE, AMOUNTS)}) FROM {source_table}),
neighboured AS (
    SELECT *, {expand_template(_FORWARD_FILL, BALANCE_AMOUNTS)}, {expand_template(_BACKWARD_FILL, BALANCE_AMOUNTS)}
    FROM finite
    WINDOW history AS (PARTITION BY firm_id ORDER BY fiscal_year NULLS LAST, row_id),
        past AS (history ROWS UNBOUNDED PRECEDING),
        future AS (history ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
filled AS (
    SELECT * EXCLUDE ({expand_template("forward_@, backward_@", BALANCE_AMOUNTS)})
        REPLACE ({expand_template("coalesce(forward_@, backward_@) AS @", BALANCE_AMOUNTS)})
    FROM neighboured
),
ratios AS (SELECT *, {_RATIO_VALUES} FROM filled),
ratio_values AS ({union_template("SELECT '@' AS ratio_name, is_default, @ AS x FROM ratios WHERE @ IS NOT NULL", RATIOS)})
"""


RATIO_CTES = ratio_ctes("firm_years")

_BIN = """
CASE WHEN @ IS NOT NULL THEN (SELECT count(*) FROM inner_edges WHERE ratio_name = '@' AND edge <= @)::INT END AS @_bin
"""

BIN_CTES = f"""{RATIO_CTES},
sorted AS (SELECT ratio_name, list(x ORDER BY x) AS xs, count(*) - 1 AS last FROM ratio_values GROUP BY ALL),
quintiles AS (
    SELECT ratio_name, step, xs[step * last // 5 + 1] AS below,
        below + (xs[(step * last + 4) // 5 + 1] - below) * (step * last % 5) / 5 AS edge
    FROM sorted, range(6) AS steps(step)
),
spaced AS (
    SELECT * FROM quintiles QUALIFY step = 0 OR edge - lag(edge) OVER (PARTITION BY ratio_name ORDER BY step) > 1e-8
),
edges AS (
    SELECT ratio_name, (row_number() OVER (PARTITION BY ratio_name ORDER BY step) - 1)::INT AS edge_index, edge
    FROM spaced
),
inner_edges AS (SELECT * FROM edges QUALIFY edge_index BETWEEN 1 AND count(*) OVER (PARTITION BY ratio_name) - 2),
binned AS (SELECT *, {expand_template(_BIN, RATIOS)} FROM ratios)
"""

FIXED_LABELS = expand_template(
    "coalesce((SELECT fixed_text FROM label_fixes WHERE label_name = '@' AND found_text = @), @) AS @",
    LABELS,
)

FOUNDED_DATE = """
CASE WHEN regexp_matches(founded_on, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND founded_on NOT LIKE '0000%'
    THEN try_cast(left(founded_on, 10) AS DATE) END
"""
ROUNDED_AGE = (
    "CASE WHEN age > 0 AND age - floor(age) >= 0.5 THEN floor(age) + 1 ELSE age END"
)

PREPARED_CTES = f"""{BIN_CTES},
prepared AS (
    SELECT * REPLACE ({FIXED_LABELS}), (DATE '2025-12-31' - {FOUNDED_DATE}) / 365.25::DOUBLE AS age FROM binned
)
"""

MODEL_CTES = f"""{PREPARED_CTES},
model_rows AS (
    SELECT row_id, firm_id, fiscal_year, is_default, {ROUNDED_AGE} AS age,
        {expand_template("(dense_rank() OVER (ORDER BY @) - 1)::INT AS @", CODED_LABELS)}, {expand_template("@", RATIO_BINS)}
    FROM prepared
    WHERE is_default IN (0, 1) AND age > 0 AND {expand_template("@ IS NOT NULL", PANEL_COVARIATES, " AND ")}
)
"""
