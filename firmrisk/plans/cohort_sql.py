"""DuckDB reference queries for the `cohort` jobs that need no model fitting, derived from their definitions."""

from firmrisk.plans.cohort import DEFAULT_COEFFICIENTS
from firmrisk.plans.preparation_sql import expand_template, union_template
from firmrisk.schema import COHORT_COVARIATES

OBSERVED_RECORDS = "observed AS (SELECT * FROM cohort WHERE is_default IN (0, 1) AND isfinite(age) AND age > 0)"

COMPLETE_RECORDS = f"""{OBSERVED_RECORDS},
complete AS (
    SELECT *, CASE WHEN md5('42:' || record_id) < '33333333' THEN 'test' ELSE 'train' END AS split
    FROM observed WHERE {expand_template("isfinite(@::DOUBLE)", COHORT_COVARIATES, " AND ")}
)
"""


def _scored_ctes(train_filter: str = "true") -> str:
    """Build CTEs for each record's partial hazard `w` and the `baseline` estimated from the training rows."""
    linear_predictor = " + ".join(
        f"({name} - avg({name}) FILTER ({train_filter}) OVER ()) * {coefficient}::DOUBLE"
        for name, coefficient in DEFAULT_COEFFICIENTS.items()
    )
    return f"""{COMPLETE_RECORDS},
    scored AS MATERIALIZED (SELECT *, exp({linear_predictor}) AS w FROM complete),
    hazards AS (
        SELECT age, sum(is_default) / sum(sum(w)) OVER (ORDER BY age DESC) AS hazard
        FROM scored WHERE {train_filter} GROUP BY age
    ),
    baseline AS (SELECT *, sum(hazard) OVER (ORDER BY age) AS cumulative_hazard FROM hazards),
    strips AS (
        SELECT age - lag(age) OVER (ORDER BY age) AS width,
            cumulative_hazard AS after, cumulative_hazard - hazard AS before
        FROM baseline
    )"""


_SURVIVAL_AREA = "(SELECT coalesce(sum(width * (exp(-before * w) + exp(-after * w)) / 2), 0) FROM strips)"

RISK_SETS = f"""
WITH {OBSERVED_RECORDS}
SELECT age, count(*) FILTER (is_default = 1) AS n_events, count(*) FILTER (is_default = 0) AS n_censored,
    (sum(count(*)) OVER (ORDER BY age DESC))::BIGINT AS n_at_risk
FROM observed GROUP BY age
"""

KAPLAN_MEIER = f"""
SELECT age, n_events, n_at_risk, product(1 - n_events / n_at_risk) OVER (ORDER BY age) AS survival FROM ({RISK_SETS})
"""

KAPLAN_MEIER_BY_SECTOR = f"""
WITH {OBSERVED_RECORDS}
SELECT *, product(1 - n_events / n_at_risk) OVER (PARTITION BY sector ORDER BY age) AS survival
FROM (
    SELECT sector, age, count(*) FILTER (is_default = 1) AS n_events,
        (sum(count(*)) OVER (PARTITION BY sector ORDER BY age DESC))::BIGINT AS n_at_risk
    FROM observed WHERE sector IS NOT NULL GROUP BY sector, age
)
"""

PARTIAL_HAZARDS = (
    f"WITH {_scored_ctes()} SELECT record_id, firm_id, w AS partial_hazard FROM scored"
)

BASELINE_HAZARD = (
    f"WITH {_scored_ctes()} SELECT *, exp(-cumulative_hazard) AS survival FROM baseline"
)

SURVIVAL_CURVES = f"""
WITH {_scored_ctes()}
SELECT record_id, at_age,
    exp(-w * (SELECT coalesce(sum(hazard), 0) FROM hazards WHERE hazards.age <= at_age)) AS survival
FROM scored, (VALUES (1), (5), (10), (20), (50)) AS ages(at_age)
"""

DEFAULT_PROBABILITIES = f"""
WITH {_scored_ctes()}
SELECT record_id, firm_id, horizon,
    1 - exp(-w * (
        SELECT coalesce(sum(hazard), 0) FROM hazards
        WHERE hazards.age > scored.age AND hazards.age <= scored.age + horizon
    )) AS probability,
    age + horizon > (SELECT max(age) FROM hazards) AS beyond_data
FROM scored, (VALUES (1), (3), (5)) AS horizons(horizon)
WHERE is_default = 0
"""

EXPECTED_SURVIVAL = f"WITH {_scored_ctes()} SELECT record_id, firm_id, {_SURVIVAL_AREA} AS expected_years FROM scored"

RISKIEST_RECORDS = f"""
WITH {_scored_ctes("split = 'train'")}
SELECT (row_number() OVER (ORDER BY round(expected_years, 10), record_id))::INT AS place, *
FROM (SELECT record_id, firm_id, age, is_default, {_SURVIVAL_AREA} AS expected_years FROM scored WHERE split = 'test')
QUALIFY place <= 20
"""


def _concordance_sql(group_col: str) -> str:
    return f"""
    WITH {_scored_ctes()},
    pairs AS (
        SELECT a.{group_col}, count(*) AS n_pairs, avg((sign(a.w - b.w) + 1) / 2) AS concordance
        FROM scored AS a JOIN scored AS b ON a.{group_col} = b.{group_col}
        WHERE a.is_default = 1 AND (b.age > a.age OR b.age = a.age AND b.is_default = 0)
        GROUP BY ALL
    )
    SELECT {group_col}, n_rows, n_events, coalesce(n_pairs, 0) AS n_pairs, concordance
    FROM (SELECT {group_col}, count(*) AS n_rows, count(*) FILTER (is_default = 1) AS n_events FROM scored GROUP BY ALL)
    LEFT JOIN pairs USING ({group_col})"""


CONCORDANCE_BY_SPLIT = f"SELECT * EXCLUDE (n_events) FROM ({_concordance_sql('split')})"

CONCORDANCE_BY_SECTOR = (
    f"SELECT * EXCLUDE (n_pairs) FROM ({_concordance_sql('sector')})"
)

RISK_QUINTILE_DEFAULTS = f"""
WITH {_scored_ctes()},
cuts AS (
    SELECT risks[(step * (len(risks) - 1) + 4) // 5 + 1] AS first_risk
    FROM (SELECT list(w ORDER BY w) AS risks FROM scored), range(1, 5) AS steps(step)
)
SELECT bin, count(*) AS n_rows, count(*) FILTER (is_default = 1) AS n_events, n_events / n_rows AS default_rate,
    avg(w) AS mean_risk, sum(w * cumulative_hazard) AS expected_events
FROM (SELECT *, (SELECT count(*) FROM cuts WHERE first_risk <= w)::INT AS bin FROM scored) JOIN baseline USING (age)
GROUP BY bin
"""

# Risk-weighted moments with Efron's tie correction, per event age, step k and covariate pair.
_EFRON_STEPS = f"""{_scored_ctes()},
long AS ({union_template("SELECT *, '@' AS covariate, @::DOUBLE AS x FROM scored", COHORT_COVARIATES)}),
sums AS (
    SELECT a.age, a.covariate, b.covariate AS other_covariate, sum(a.is_default)::BIGINT AS d,
        sum(a.is_default * ln(a.w)) AS log_risks, sum(a.is_default * a.x) AS observed_x,
        sum(sum(a.w)) OVER older AS r, sum(a.is_default * a.w) AS t,
        sum(sum(a.w * a.x)) OVER older AS rx, sum(a.is_default * a.w * a.x) AS tx,
        sum(sum(a.w * b.x)) OVER older AS ry, sum(a.is_default * a.w * b.x) AS ty,
        sum(sum(a.w * a.x * b.x)) OVER older AS rxy, sum(a.is_default * a.w * a.x * b.x) AS txy
    FROM long AS a JOIN long AS b USING (record_id)
    GROUP BY a.age, a.covariate, b.covariate
    WINDOW older AS (PARTITION BY a.covariate, b.covariate ORDER BY a.age DESC)
),
steps AS (
    SELECT *, r - t * k / d AS total, (rx - tx * k / d) / total AS mean_x,
        (ry - ty * k / d) / total AS mean_y, (rxy - txy * k / d) / total AS mean_xy
    FROM (SELECT *, unnest(range(d)) AS k FROM sums)
),
likelihood AS (
    SELECT covariate, other_covariate, sum(log_risks / d - ln(total)) AS log_likelihood,
        sum(observed_x / d - mean_x) AS gradient, sum(mean_xy - mean_x * mean_y) AS information
    FROM steps GROUP BY ALL
)
"""

COX_LIKELIHOOD = f"WITH {_EFRON_STEPS} SELECT * FROM likelihood"

# Applying the sweep operator to each covariate in turn yields the negated inverse of the information matrix.
_SWEEPS = ",".join(f"""
    swept_{index + 1} AS MATERIALIZED (
        SELECT cell.i, cell.j,
            CASE WHEN cell.i = '{name}' AND cell.j = '{name}' THEN -1 / corner.v
                WHEN '{name}' IN (cell.i, cell.j) THEN cell.v / corner.v
                ELSE cell.v - across.v * down.v / corner.v END AS v
        FROM swept_{index} AS cell
        JOIN swept_{index} AS across ON across.i = cell.i AND across.j = '{name}'
        JOIN swept_{index} AS down ON down.j = cell.j AND down.i = '{name}'
        JOIN swept_{index} AS corner ON corner.i = '{name}' AND corner.j = '{name}'
    )""" for index, name in enumerate(COHORT_COVARIATES))

SCHOENFELD_RESIDUALS = f"""
WITH {_EFRON_STEPS},
swept_0 AS MATERIALIZED (SELECT covariate AS i, other_covariate AS j, information AS v FROM likelihood), {_SWEEPS},
residuals AS (
    SELECT record_id, covariate, age, x - expected AS residual
    FROM long JOIN (SELECT age, covariate, avg(mean_x) AS expected FROM steps GROUP BY ALL) USING (age, covariate)
    WHERE is_default = 1
)
SELECT record_id, i AS covariate, age, sum(residual) FILTER (i = j) AS residual,
    -sum(v * residuals.residual) * (SELECT sum(is_default) FROM scored) AS scaled_residual
FROM residuals JOIN swept_{len(COHORT_COVARIATES)} ON j = covariate
GROUP BY record_id, i, age
"""
