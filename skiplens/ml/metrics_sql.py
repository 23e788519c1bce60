"""Plain SQL statements of the metrics over the stand-in scored table, for checking the Spark jobs (run on DuckDB)."""

from skiplens.ml.datasets_sql import STANDIN_SCORES_SQL

ACCURACY_SQL = STANDIN_SCORES_SQL + """
SELECT count(*) AS n, count(*) FILTER (WHERE label = prediction) AS correct,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE label = prediction))::DOUBLE / count(*) END AS accuracy
FROM scored"""

CONFUSION_MATRIX_SQL = STANDIN_SCORES_SQL + """
SELECT a.actual, p.predicted,
       (SELECT count(*) FROM scored s WHERE s.label = a.actual AND s.prediction = p.predicted) AS count
FROM (VALUES (0), (1)) a(actual), (VALUES (0), (1)) p(predicted)"""

CLASSIFICATION_REPORT_SQL = STANDIN_SCORES_SQL + """,
c AS (
    SELECT count(*) FILTER (WHERE label = 0 AND prediction = 0)::DOUBLE AS c00,
           count(*) FILTER (WHERE label = 0 AND prediction = 1)::DOUBLE AS c01,
           count(*) FILTER (WHERE label = 1 AND prediction = 0)::DOUBLE AS c10,
           count(*) FILTER (WHERE label = 1 AND prediction = 1)::DOUBLE AS c11
    FROM scored
),
per AS (
    SELECT '0' AS class,
           CASE WHEN c00 + c10 > 0 THEN c00 / (c00 + c10) ELSE 0.0 END AS precision,
           CASE WHEN c00 + c01 > 0 THEN c00 / (c00 + c01) ELSE 0.0 END AS recall,
           c00 + c01 AS support FROM c
    UNION ALL
    SELECT '1',
           CASE WHEN c11 + c01 > 0 THEN c11 / (c11 + c01) ELSE 0.0 END,
           CASE WHEN c11 + c10 > 0 THEN c11 / (c11 + c10) ELSE 0.0 END,
           c11 + c10 FROM c
),
rep AS (
    SELECT class, precision, recall,
           CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1,
           support FROM per
)
SELECT class, precision, recall, f1, support::BIGINT AS support FROM rep
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM rep
UNION ALL
SELECT 'weighted avg',
       CASE WHEN sum(support) > 0 THEN sum(precision * support) / sum(support) ELSE 0.0 END,
       CASE WHEN sum(support) > 0 THEN sum(recall * support) / sum(support) ELSE 0.0 END,
       CASE WHEN sum(support) > 0 THEN sum(f1 * support) / sum(support) ELSE 0.0 END,
       sum(support)::BIGINT FROM rep"""

ROC_AUC_SQL = STANDIN_SCORES_SQL + """,
per_score AS (
    SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
    FROM scored GROUP BY score
),
placed AS (
    SELECT pos, neg,
           coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
    FROM per_score
)
SELECT coalesce(sum(pos), 0) AS n_pos, coalesce(sum(neg), 0) AS n_neg,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (below + 0.5 * neg)) / (sum(pos)::DOUBLE * sum(neg)) END AS auc
FROM placed"""
