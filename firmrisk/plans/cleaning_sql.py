"""DuckDB reference queries for the jobs in `cleaning`."""

from firmrisk.plans.preparation_sql import (
    FIXED_LABELS,
    FOUNDED_DATE,
    RATIO_CTES,
    ROUNDED_AGE,
    expand_template,
    union_template,
)
from firmrisk.schema import BALANCE_AMOUNTS, LABELS

RECODED_LABELS = f"""
SELECT fixed.*, {expand_template("(fixed.@ IS DISTINCT FROM firm_years.@)::INT", LABELS, " + ")} AS n_fixed
FROM (SELECT row_id, {FIXED_LABELS} FROM firm_years) AS fixed JOIN firm_years USING (row_id)
"""

EXPERIENCE_YEARS = """
SELECT row_id, management_experience,
    CASE WHEN management_experience = 'Plus de 10 ans' THEN 11
        WHEN regexp_full_match(management_experience, ' *[0-9]+([.][0-9]+)? *')
        THEN trim(management_experience)::DOUBLE END AS experience_years
FROM firm_years
"""

PARSED_DATES = (
    f"SELECT row_id, founded_on, {FOUNDED_DATE} AS founded_date FROM firm_years"
)

FIRM_AGES = f"""
SELECT row_id, founded_date, (DATE '2025-12-31' - founded_date)::INT AS age_days,
    age_days / 365.25::DOUBLE AS age, {ROUNDED_AGE} AS rounded_age
FROM ({PARSED_DATES})
"""

ROUNDED_AGE_TIES = f"""
SELECT rounded_age, count(*) AS n_rows, count(DISTINCT age) AS n_ages
FROM ({FIRM_AGES}) WHERE age IS NOT NULL GROUP BY ALL
"""


def _balances_sql(expr_template: str) -> str:
    amounts = expand_template(f"{expr_template} AS @", BALANCE_AMOUNTS)
    return f"WITH {RATIO_CTES} SELECT row_id, firm_id, fiscal_year, {amounts} FROM neighboured"


ENTERED_BALANCES = _balances_sql("nullif(@, 0)")
FORWARD_FILLED_BALANCES = _balances_sql("forward_@")
BACKWARD_FILLED_BALANCES = _balances_sql("backward_@")
FILLED_BALANCES = _balances_sql("coalesce(forward_@, backward_@)")

_COLUMN_AUDIT_TEMPLATE = """
SELECT '@' AS column_name, row_id, firm_id, fiscal_year, @ AS value_before, forward_@ AS value_forward,
    coalesce(forward_@, backward_@) AS value_after,
    CASE WHEN @ <> 0 THEN 'own' WHEN forward_@ IS NOT NULL THEN 'earlier'
        WHEN backward_@ IS NOT NULL THEN 'later' ELSE 'none' END AS filled_from
FROM neighboured WHERE firm_id IN (SELECT firm_id FROM firm_years WHERE abs(@) = 0)
"""
IMPUTATION_AUDIT = (
    f"WITH {RATIO_CTES} {union_template(_COLUMN_AUDIT_TEMPLATE, BALANCE_AMOUNTS)}"
)

ROW_POSITIONS = """
SELECT row_id, firm_id, fiscal_year,
    row_number() OVER (ORDER BY firm_id NULLS LAST, fiscal_year NULLS LAST, row_id) - 1 AS row_position
FROM firm_years
"""

LAST_ROW_PER_KEY = """
SELECT *, count(*) OVER (PARTITION BY firm_id, fiscal_year) AS n_versions
FROM firm_years
WHERE firm_id IS NOT NULL AND fiscal_year IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY firm_id, fiscal_year)
"""

DEFAULT_HISTORY = """
SELECT firm_id, anchor_year, n_anchor_rows, row_id, fiscal_year, is_default
FROM firm_years JOIN (
    SELECT firm_id, fiscal_year AS anchor_year, count(*) AS n_anchor_rows
    FROM firm_years WHERE is_default = 1 AND fiscal_year IS NOT NULL GROUP BY ALL
) USING (firm_id)
"""

ALIGNED_DEFAULTS = """
SELECT row_id, firm_id, fiscal_year, is_default,
    CASE WHEN firm_id IS NOT NULL AND fiscal_year IS NOT NULL AND bool_or(is_default = 1) OVER firm
        THEN (row_number() OVER (firm ORDER BY fiscal_year DESC, row_id DESC) = 1)::INT
        ELSE is_default END AS aligned_default
FROM firm_years
WINDOW firm AS (PARTITION BY firm_id, fiscal_year IS NULL)
"""
