"""DuckDB reference queries for the exact minority-class neighbours in `balancing`, by brute-force search."""

from firmrisk.plans.cohort_sql import COMPLETE_RECORDS
from firmrisk.plans.preparation_sql import expand_template
from firmrisk.schema import RATIOS

_NUMERIC = ("age", "competition", "reporting_quality", *RATIOS)

MINORITY_DISTANCES = f"""
WITH {COMPLETE_RECORDS},
minority AS (SELECT * FROM complete WHERE is_default = (SELECT (avg(is_default) <= 0.5)::INT FROM complete)),
weight AS (SELECT list_median([{expand_template("stddev_pop(@)", _NUMERIC)}]) AS s FROM minority)
SELECT a.record_id, b.record_id AS neighbour_id,
    sqrt({expand_template("(a.@ - b.@) ** 2", _NUMERIC, " + ")}
        + s * s * ((a.reputation <> b.reputation)::INT + (a.sector <> b.sector)::INT)) AS distance
FROM minority AS a, minority AS b, weight
WHERE a.record_id <> b.record_id
"""

MINORITY_NEIGHBOURS = f"""
SELECT record_id, (row_number() OVER (PARTITION BY record_id ORDER BY distance, neighbour_id))::INT AS place,
    neighbour_id, distance
FROM ({MINORITY_DISTANCES})
QUALIFY place <= 5
"""
