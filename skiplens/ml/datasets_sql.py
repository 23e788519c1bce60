"""Plain SQL statements of the dictionaries and training tables, for checking the Spark jobs (run on DuckDB)."""

from skiplens.operators.hierarchy_sql import FLAT_CLAIM_TABLES_SQL

_DICTIONARY_SQL = FLAT_CLAIM_TABLES_SQL + """,
dict_values AS (
    SELECT 'dealer_id' AS column_name, dealer_id AS value FROM claims
    UNION ALL SELECT 'vehicle_make', vehicle_make FROM claims
    UNION ALL SELECT 'vehicle_model', vehicle_model FROM claims
    UNION ALL SELECT 'campaign_code', campaign_code FROM jobs
    UNION ALL SELECT 'labor_code', labor_code FROM lines WHERE is_optional
),
dict_distinct AS (SELECT DISTINCT column_name, value FROM dict_values WHERE value IS NOT NULL),
dictionaries AS (
    SELECT column_name, value,
           (row_number() OVER (PARTITION BY column_name ORDER BY value) - 1)::INTEGER AS code
    FROM dict_distinct
),
claim_set AS (
    SELECT c.claim_id, (c.optional_skip_rate > 0.3)::INTEGER AS label, c.campaign_count, c.total_labor_codes,
           coalesce(c.mileage, 0.0) AS mileage, coalesce(c.vehicle_year, 0) AS vehicle_year,
           coalesce(c.avg_labor_codes_per_job, 0.0) AS avg_labor_codes_per_job,
           c.has_multiple_campaigns::INTEGER AS has_multiple_campaigns,
           c.high_complexity::INTEGER AS high_complexity,
           coalesce(dd.code, -1) AS dealer_id_encoded, coalesce(dm.code, -1) AS vehicle_make_encoded,
           coalesce(dv.code, -1) AS vehicle_model_encoded
    FROM claims c
    LEFT JOIN dictionaries dd ON dd.column_name = 'dealer_id' AND dd.value = c.dealer_id
    LEFT JOIN dictionaries dm ON dm.column_name = 'vehicle_make' AND dm.value = c.vehicle_make
    LEFT JOIN dictionaries dv ON dv.column_name = 'vehicle_model' AND dv.value = c.vehicle_model
),
job_set AS (
    SELECT j.claim_id, j.job_id, (j.optional_skipped_count > 0)::INTEGER AS label, j.labor_code_count,
           j.total_labor_hours, j.total_cost, c.campaign_count AS claim_campaign_count,
           c.total_labor_codes AS claim_total_labor_codes, coalesce(c.mileage, 0.0) AS mileage,
           coalesce(c.vehicle_year, 0) AS vehicle_year,
           coalesce(dc.code, -1) AS campaign_code_encoded, coalesce(dd.code, -1) AS dealer_id_encoded,
           coalesce(dm.code, -1) AS vehicle_make_encoded, coalesce(dv.code, -1) AS vehicle_model_encoded
    FROM jobs j JOIN claims c ON j.claim_id IS NOT DISTINCT FROM c.claim_id
    LEFT JOIN dictionaries dc ON dc.column_name = 'campaign_code' AND dc.value = j.campaign_code
    LEFT JOIN dictionaries dd ON dd.column_name = 'dealer_id' AND dd.value = c.dealer_id
    LEFT JOIN dictionaries dm ON dm.column_name = 'vehicle_make' AND dm.value = c.vehicle_make
    LEFT JOIN dictionaries dv ON dv.column_name = 'vehicle_model' AND dv.value = c.vehicle_model
),
line_set AS (
    SELECT l.line_seq, l.claim_id, l.job_id, l.performed::INTEGER AS label,
           j.labor_code_count AS job_labor_count, j.total_cost AS job_total_cost,
           c.campaign_count AS claim_campaign_count, c.total_cost AS claim_total_cost,
           coalesce(c.mileage, 0.0) AS mileage, coalesce(c.vehicle_year, 0) AS vehicle_year,
           coalesce(dc.code, -1) AS campaign_code_encoded, coalesce(dl.code, -1) AS labor_code_encoded,
           coalesce(dd.code, -1) AS dealer_id_encoded, coalesce(dm.code, -1) AS vehicle_make_encoded,
           coalesce(dv.code, -1) AS vehicle_model_encoded
    FROM lines l
    JOIN jobs j ON l.claim_id IS NOT DISTINCT FROM j.claim_id AND l.job_id IS NOT DISTINCT FROM j.job_id
    JOIN claims c ON l.claim_id IS NOT DISTINCT FROM c.claim_id
    LEFT JOIN dictionaries dc ON dc.column_name = 'campaign_code' AND dc.value = j.campaign_code
    LEFT JOIN dictionaries dl ON dl.column_name = 'labor_code' AND dl.value = l.labor_code
    LEFT JOIN dictionaries dd ON dd.column_name = 'dealer_id' AND dd.value = c.dealer_id
    LEFT JOIN dictionaries dm ON dm.column_name = 'vehicle_make' AND dm.value = c.vehicle_make
    LEFT JOIN dictionaries dv ON dv.column_name = 'vehicle_model' AND dv.value = c.vehicle_model
    WHERE l.is_optional
)
"""

ENCODE_CATEGORIES_SQL = _DICTIONARY_SQL + "SELECT * FROM dictionaries"

CLAIM_TRAINING_SET_SQL = _DICTIONARY_SQL + "SELECT * FROM claim_set"

JOB_TRAINING_SET_SQL = _DICTIONARY_SQL + "SELECT * FROM job_set"

LINE_TRAINING_SET_SQL = _DICTIONARY_SQL + "SELECT * FROM line_set"

LABEL_BALANCE_SQL = _DICTIONARY_SQL + """
SELECT 'claim' AS level, label, count(*) AS row_count, (SELECT count(*) FROM claim_set) AS sample_count,
       10 AS feature_count FROM claim_set GROUP BY label
UNION ALL
SELECT 'job', label, count(*), (SELECT count(*) FROM job_set), 11 FROM job_set GROUP BY label
UNION ALL
SELECT 'line', label, count(*), (SELECT count(*) FROM line_set), 11 FROM line_set GROUP BY label"""

# The stand-in scored table of the metric checks.
STANDIN_SCORES_SQL = _DICTIONARY_SQL + """,
scored AS (
    SELECT label, (job_labor_count % 4) / 3.0 AS score, ((job_labor_count % 4) / 3.0 > 0.5)::INTEGER AS prediction
    FROM line_set
)
"""
