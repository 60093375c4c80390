"""DuckDB reference queries for the jobs in `ratios`."""

from firmrisk.plans.preparation_sql import (
    BIN_CTES,
    RATIO_CTES,
    expand_template,
    union_template,
)
from firmrisk.schema import RATIO_BINS, RATIOS

FINANCIAL_RATIOS = f"WITH {RATIO_CTES} SELECT row_id, firm_id, fiscal_year, {expand_template('@', RATIOS)} FROM ratios"

RATIO_SUMMARY = f"""
WITH {RATIO_CTES}
SELECT ratio_name, count(x) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM (VALUES {expand_template("('@')", RATIOS)}) AS names(ratio_name) LEFT JOIN ratio_values USING (ratio_name)
GROUP BY ratio_name
"""

RATIO_MEANS_BY_STATUS = f"""
WITH {RATIO_CTES}
SELECT is_default, count(*) AS n_rows, {expand_template("avg(@) AS @", RATIOS)} FROM ratios WHERE is_default IN (0, 1) GROUP BY ALL
"""

RATIO_HISTOGRAM = f"""
WITH {RATIO_CTES},
defaulted AS (SELECT * FROM ratio_values WHERE is_default = 1),
spans AS (
    SELECT ratio_name, (min(x) = max(x))::INT / 2 AS margin, min(x) - margin AS low, max(x) + margin AS high
    FROM defaulted GROUP BY ratio_name
),
bins AS (
    SELECT ratio_name, step::INT AS bin, low + step * ((high - low) / 20) AS lower_edge,
        CASE WHEN step = 19 THEN high ELSE low + (step + 1) * ((high - low) / 20) END AS upper_edge
    FROM spans, range(20) AS steps(step)
)
SELECT bins.*, count(x) AS n_rows
FROM bins LEFT JOIN defaulted
    ON bins.ratio_name = defaulted.ratio_name AND x >= lower_edge AND (x < upper_edge OR bin = 19)
GROUP BY ALL
"""


def _finding_sql(name: str, ratio: str, condition: str) -> str:
    return f"""
    SELECT row_id, '{name}' AS finding, firm_id, fiscal_year, is_default, sector, {ratio} AS ratio_value,
        equity, financial_debt
    FROM ratios WHERE {ratio} {condition}"""


RATIOS_OUT_OF_RANGE = f"""
WITH {RATIO_CTES} {_finding_sql("negative_margin", "net_margin", "< 0")}
UNION ALL {_finding_sql("margin_above_one", "net_margin", "> 1")}
UNION ALL {_finding_sql("negative_equity", "equity_ratio", "< 0")}
"""

NEGATIVE_EQUITY_HISTORY = f"""
WITH {RATIO_CTES}
SELECT firm_id, anchor_year, anchor_ratio, row_id, fiscal_year, equity_ratio, is_default
FROM ratios JOIN (
    SELECT firm_id, fiscal_year AS anchor_year, arg_max(equity_ratio, row_id) AS anchor_ratio
    FROM ratios WHERE equity_ratio < 0 AND fiscal_year IS NOT NULL GROUP BY ALL
) USING (firm_id)
"""

QUANTILE_EDGES = f"WITH {BIN_CTES} SELECT * FROM edges"

QUANTILE_BINS = (
    f"WITH {BIN_CTES} SELECT row_id, {expand_template('@', RATIO_BINS)} FROM binned"
)

BIN_HISTOGRAM = f"""
WITH {BIN_CTES}
SELECT ratio_name, bin, count(*) AS n_rows, count(*) FILTER (is_default = 1) AS n_default
FROM ({union_template("SELECT '@' AS ratio_name, @_bin AS bin, is_default FROM binned", RATIOS)})
WHERE bin IS NOT NULL
GROUP BY ALL
"""
