"""DuckDB SQL for the expected results of the `filings` jobs once all filings have been processed."""

from firmrisk.plans.features_sql import woe_levels_sql
from firmrisk.schema import QUALITATIVE

_DEDUPLICATED_FILINGS = "delivered AS (SELECT DISTINCT ON (filing_id) * FROM filings)"

LATEST_FILINGS = """
SELECT * EXCLUDE (filed_at) FROM filings
WHERE firm_id IS NOT NULL AND fiscal_year IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY firm_id, fiscal_year ORDER BY filed_at DESC NULLS LAST, filing_id DESC) = 1
"""

QUALITY_COUNTS = f"""
WITH {_DEDUPLICATED_FILINGS}
SELECT coalesce(strftime(filed_at, '%Y-%m'), 'unknown') AS filed_month, count(*) AS n_filings,
    count(*) FILTER (is_default = 1) AS n_defaults, count(*) - count(*) FILTER (is_default IN (0, 1)) AS n_bad_label,
    count(*) FILTER (equity = 0) AS n_zero_equity, count(*) FILTER (total_assets = 0) AS n_zero_assets,
    count(*) FILTER (current_liabilities = 0) AS n_zero_liabilities,
    count(*) FILTER (margin < 0) AS n_negative_margin, count(*) FILTER (margin > 1) AS n_margin_above_one
FROM (
    SELECT *, CASE WHEN isfinite(net_income) AND isfinite(revenue) THEN net_income / nullif(revenue, 0) END AS margin
    FROM delivered
)
GROUP BY filed_month
"""

FILING_WEIGHTS_OF_EVIDENCE = f"""
WITH {_DEDUPLICATED_FILINGS}
SELECT feature, level_text, n_default, n_sound, woe, iv_term
FROM ({woe_levels_sql("delivered", QUALITATIVE)}) WHERE is_level
"""
