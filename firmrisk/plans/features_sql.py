"""DuckDB reference queries for the `features` jobs."""

from __future__ import annotations

from collections.abc import Iterable

from firmrisk.plans.preparation_sql import (
    MODEL_CTES,
    PREPARED_CTES,
    expand_template,
    union_template,
)
from firmrisk.schema import (
    CODED_LABELS,
    PANEL_COVARIATES,
    QUALITATIVE,
    RATIO_BINS,
    STATEMENT_COLUMNS,
)

PREPARED_PANEL = f"WITH {PREPARED_CTES} SELECT * FROM prepared"

MODEL_FEATURES = f"WITH {PREPARED_CTES} SELECT row_id, is_default, age, {expand_template('@', PANEL_COVARIATES)} FROM prepared"

MODEL_TABLE = f"WITH {MODEL_CTES} SELECT * FROM model_rows"

_CODE = "CASE WHEN @ IS NOT NULL THEN (dense_rank() OVER (ORDER BY @ NULLS LAST) - 1)::INT END AS @"
LABEL_CODES = f"SELECT row_id, {expand_template(_CODE, CODED_LABELS)} FROM firm_years"

SECTOR_INDICATORS = """
SELECT row_id, [(level IS NOT DISTINCT FROM sector)::INT FOR level IN levels] AS indicators,
    'sector_' || sector AS indicator_name
FROM firm_years,
    (SELECT coalesce(list(DISTINCT sector ORDER BY sector), []) AS levels FROM firm_years WHERE sector IS NOT NULL)
"""


def woe_levels_sql(table: str, features: Iterable[str], group: str = "0") -> str:
    """Build a query for the WoE and IV contribution of each feature level per `group` (aliased as `part`)."""
    counts_template = f"""
        SELECT {group}::INT AS part, '@' AS feature, @::VARCHAR AS level_text,
            typeof(@) = 'VARCHAR' OR @::VARCHAR NOT LIKE '%nan' AS is_level,
            count(*) FILTER (is_default = 1) AS n_default, count(*) FILTER (is_default = 0) AS n_sound
        FROM {table} WHERE is_default IN (0, 1) GROUP BY part, @"""
    return f"""
    SELECT *,
        CASE WHEN n_default > 0 AND n_sound > 0 THEN ln((n_default / all_default) / (n_sound / all_sound)) END AS woe,
        coalesce((n_default / all_default - n_sound / all_sound) * woe, 0) AS iv_term
    FROM (
        SELECT *, (sum(n_default) OVER whole)::BIGINT AS all_default, (sum(n_sound) OVER whole)::BIGINT AS all_sound
        FROM ({union_template(counts_template, features)}) WINDOW whole AS (PARTITION BY part, feature)
    )"""


_IV = "coalesce(sum(iv_term) FILTER (is_level), 0) AS iv"

WEIGHTS_OF_EVIDENCE = f"""
SELECT feature, level_text, n_default, n_sound, woe, iv_term
FROM ({woe_levels_sql("firm_years", QUALITATIVE)}) WHERE is_level
"""

INFORMATION_VALUES = f"""
SELECT feature, count(*) FILTER (is_level) AS n_levels, count(woe) FILTER (is_level) AS n_mixed_levels, {_IV}
FROM ({woe_levels_sql("firm_years", [name for name in STATEMENT_COLUMNS if name != "is_default"])})
GROUP BY feature
"""

INFORMATION_VALUES_BY_YEAR = f"""
SELECT part AS fiscal_year, feature, all_default AS n_default, all_sound AS n_sound, {_IV}
FROM ({woe_levels_sql("firm_years", QUALITATIVE, group="fiscal_year")})
WHERE part IS NOT NULL
GROUP BY part, feature, all_default, all_sound
"""

BEST_FEATURES = f"""
WITH {PREPARED_CTES}
SELECT (row_number() OVER (ORDER BY round(iv, 12) DESC, feature))::INT AS place, feature, iv
FROM (SELECT feature, {_IV} FROM ({woe_levels_sql("prepared", (*QUALITATIVE, *RATIO_BINS))}) GROUP BY feature)
QUALIFY place <= 9
"""
