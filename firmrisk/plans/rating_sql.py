"""DuckDB reference queries for the rating migration job."""

GRADED_STATEMENTS = """
SELECT max(row_id) AS row_id FROM firm_years
WHERE firm_id <> 999999 AND fiscal_year BETWEEN 1900 AND 2025
GROUP BY firm_id, fiscal_year
"""

GRADE_MOVES = """
WITH moves AS (
    SELECT a.fiscal_year, a.grade AS from_grade, coalesce(b.grade, 'WR') AS to_grade, count(*) AS n_firms
    FROM yearly_grades AS a LEFT JOIN yearly_grades AS b ON a.firm_id = b.firm_id AND a.fiscal_year + 1 = b.fiscal_year
    WHERE a.fiscal_year < (SELECT max(fiscal_year) FROM yearly_grades)
    GROUP BY ALL
)
SELECT *, (sum(n_firms) OVER (PARTITION BY fiscal_year, from_grade))::BIGINT AS n_start, n_firms / n_start AS share
FROM moves
"""
