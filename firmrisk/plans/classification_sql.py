"""DuckDB reference queries for the external scorer jobs in `classification`."""

_SCORES = """
scores AS (
    SELECT scorer, score + 0 AS score, is_default, (score > 0.5)::INT AS prediction
    FROM outside_scores WHERE scorer IS NOT NULL AND score + 0 BETWEEN 0 AND 1 AND is_default IN (0, 1)
)
"""

ATTACHED_SCORES = """
SELECT row_id, firm_id, fiscal_year, is_default, coalesce(n_scores, 0) AS n_scores, scorer, score
FROM firm_years LEFT JOIN (
    SELECT row_id, scorer, score, count(*) OVER (PARTITION BY row_id) AS n_scores
    FROM outside_scores WHERE score + 0 BETWEEN 0 AND 1
    QUALIFY score_id = max(score_id) OVER (PARTITION BY row_id)
) USING (row_id)
"""

CONFUSION_COUNTS = f"""
WITH {_SCORES}
SELECT scorer, actual AS is_default, predicted AS prediction,
    count(*) FILTER (scores.is_default = actual AND scores.prediction = predicted) AS n_rows
FROM scores, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells(actual, predicted)
GROUP BY scorer, actual, predicted
"""

CLASSIFICATION_REPORT = f"""
WITH {_SCORES},
counts AS (
    SELECT scorer, class, count(*) FILTER (is_default = class AND prediction = class) AS n_correct,
        count(*) FILTER (prediction = class) AS n_predicted, count(*) FILTER (is_default = class) AS n
    FROM scores, (VALUES (0), (1)) AS classes(class) GROUP BY ALL
),
measures AS (
    SELECT *, n_correct / greatest(n_predicted, 1) AS p, n_correct / greatest(n, 1) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM counts
)
SELECT scorer, class::VARCHAR AS report_line, p AS precision_score, r AS recall_score, f AS f1_score, n AS n_support
FROM measures
UNION ALL SELECT scorer, 'accuracy', NULL, NULL, sum(n_correct) / sum(n), sum(n)::BIGINT FROM measures GROUP BY scorer
UNION ALL SELECT scorer, 'macro_avg', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM measures GROUP BY scorer
UNION ALL SELECT scorer, 'weighted_avg', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n), sum(n)::BIGINT
FROM measures GROUP BY scorer
"""

ROC_CURVES = f"""
WITH {_SCORES}
SELECT DISTINCT scorer, score AS threshold,
    count(*) FILTER (is_default = 1) OVER above AS n_true, count(*) FILTER (is_default = 0) OVER above AS n_false,
    n_true / nullif(sum(is_default) OVER whole, 0) AS tpr, n_false / nullif(sum(1 - is_default) OVER whole, 0) AS fpr
FROM scores
WINDOW whole AS (PARTITION BY scorer), above AS (PARTITION BY scorer ORDER BY score DESC)
"""

# Compute AUC as the normalized Mann-Whitney U statistic, using average ranks for ties.
ROC_AREAS = f"""
WITH {_SCORES},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY scorer ORDER BY score)
        + (count(*) OVER (PARTITION BY scorer, score) - 1) / 2 AS place
    FROM scores
)
SELECT scorer, count(*) FILTER (is_default = 1) AS n_default, count(*) FILTER (is_default = 0) AS n_sound,
    (avg(place) FILTER (is_default = 1) - (n_default + 1) / 2) / nullif(n_sound, 0) AS auc
FROM ranked GROUP BY scorer
"""
