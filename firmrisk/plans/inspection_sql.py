"""DuckDB reference queries for the `inspection` jobs."""

from firmrisk.plans.preparation_sql import FIXED_LABELS, expand_template, union_template
from firmrisk.schema import AMOUNTS, BALANCE_AMOUNTS, LABELS, QUALITATIVE, TABLES

_TEXTS = ("founded_on", *LABELS)
_INTEGERS = [name for name in TABLES["firm_years"] if name not in (*_TEXTS, *AMOUNTS)]

TABLE_SHAPE = "SELECT count(*) AS n_rows, 26 AS n_columns FROM firm_years"

FIRST_ROWS = "SELECT * FROM firm_years ORDER BY row_id LIMIT 5"

FLOAT_COLUMNS = f"SELECT row_id, {expand_template('@', AMOUNTS)} FROM firm_years"

DEFAULTED_STATEMENTS = "SELECT row_id, firm_id, fiscal_year, is_default FROM firm_years WHERE is_default = 1"

ZERO_VALUE_FIRMS = union_template(
    "SELECT row_id, '@' AS column_name, firm_id, fiscal_year FROM firm_years WHERE abs(@) = 0",
    BALANCE_AMOUNTS,
)


def _profile_sql(kind: str, value_expr: str, zero_filter: str) -> str:
    return f"""
    SELECT '@' AS column_name, '{kind}' AS kind, count(*) AS n_rows, 26 AS n_columns,
        count(*) - count({value_expr}) AS n_null,
        count(*) FILTER ({zero_filter}) AS n_zero, count(DISTINCT {value_expr}) AS n_distinct
    FROM firm_years"""


COLUMN_PROFILE = f"""
{union_template(_profile_sql("integer", "@", "@ = 0"), _INTEGERS)}
UNION ALL {union_template(_profile_sql("float", "CASE WHEN NOT isnan(@) THEN @ + 0 END", "@ = 0"), AMOUNTS)}
UNION ALL {union_template(_profile_sql("text", "@", "false"), _TEXTS)}
"""

ZERO_COUNTS = f"SELECT column_name, n_zero, n_null FROM ({COLUMN_PROFILE})"

DISTINCT_LEVELS = union_template(
    "SELECT '@' AS column_name, @ AS level_text, count(*) AS n_rows FROM firm_years GROUP BY @",
    _TEXTS,
)

CATEGORY_COUNTS = f"""
WITH fixed AS (SELECT * REPLACE ({FIXED_LABELS}) FROM firm_years)
SELECT column_name, level_text, count(*) AS n_all,
    count(*) FILTER (is_default = 0) AS n_sound, count(*) FILTER (is_default = 1) AS n_default
FROM ({union_template("SELECT '@' AS column_name, @::VARCHAR AS level_text, is_default FROM fixed", QUALITATIVE)})
WHERE level_text IS NOT NULL
GROUP BY ALL
"""

_AMOUNT_VALUES = """
SELECT row_id, '@' AS column_name, firm_id, fiscal_year, CASE WHEN isfinite(@) THEN @ END AS amount FROM firm_years
"""
_BOXES = f"""
WITH amounts AS ({union_template(_AMOUNT_VALUES, AMOUNTS)}),
boxes AS (
    SELECT column_name, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.5) AS q2,
        quantile_cont(amount, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM amounts GROUP BY column_name
)
"""

BOXPLOT_STATS = f"""{_BOXES}
SELECT column_name, count(amount) AS n_values, q1, q2, q3,
    least(q1, min(amount) FILTER (amount >= low)) AS whisker_low,
    greatest(q3, max(amount) FILTER (amount <= high)) AS whisker_high,
    count(*) FILTER (amount NOT BETWEEN low AND high) AS n_outliers
FROM amounts JOIN boxes USING (column_name)
GROUP BY column_name, q1, q2, q3
"""

BOXPLOT_OUTLIERS = f"""{_BOXES}
SELECT amounts.*, CASE WHEN amount < low THEN 'low' ELSE 'high' END AS side
FROM amounts JOIN boxes USING (column_name)
WHERE amount NOT BETWEEN low AND high
"""

ANOMALY_COUNTS = """
WITH margins AS (
    SELECT row_id, is_default, net_income / nullif(revenue, 0) AS quotient,
        CASE WHEN isfinite(revenue) AND isfinite(net_income) THEN quotient END AS margin
    FROM firm_years
)
SELECT is_default, count(row_id) AS n_rows, count(*) FILTER (margin < 0) AS n_negative,
    count(*) FILTER (margin > 1) AS n_above_one, count(row_id) - count(margin) AS n_undefined
FROM (VALUES (0), (1)) AS flags(is_default) LEFT JOIN margins USING (is_default)
GROUP BY is_default
"""
