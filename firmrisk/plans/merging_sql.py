"""DuckDB reference query for the panel built by `merging`, written as a full recomputation."""

from firmrisk.plans.preparation_sql import expand_template, ratio_ctes
from firmrisk.schema import BALANCE_AMOUNTS, RATIOS

MERGED_PANEL = f"""
WITH merged AS (
    SELECT *, CASE WHEN filing_id IS NULL THEN 'kept' WHEN count(row_id) OVER same_key = 0 THEN 'inserted'
        ELSE 'updated' END AS origin
    FROM (SELECT * FROM firm_years UNION ALL BY NAME SELECT * FROM filings)
    WHERE firm_id IS NOT NULL AND fiscal_year IS NOT NULL
    WINDOW same_key AS (PARTITION BY firm_id, fiscal_year)
    QUALIFY row_number() OVER (same_key ORDER BY filed_at DESC NULLS LAST, filing_id DESC NULLS LAST, row_id DESC) = 1
), {ratio_ctes("merged")}
SELECT firm_id, fiscal_year, origin, filing_id, is_default, {expand_template("@", (*BALANCE_AMOUNTS, *RATIOS))} FROM ratios
"""
