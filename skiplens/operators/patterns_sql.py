"""Plain SQL statements of the skip-pattern reports, for checking the Spark jobs (run on DuckDB)."""

from skiplens.operators.hierarchy_sql import FLAT_CLAIM_TABLES_SQL

# Report building blocks over the flat claim tables.
_PATTERN_REPORTS_SQL = FLAT_CLAIM_TABLES_SQL + """,
skip_report AS (
    SELECT campaign_code, labor_code, labor_description,
           count(*) FILTER (WHERE performed) AS performed_count,
           count(*) AS total_occurrences,
           round_even((count(*) FILTER (WHERE performed))::DOUBLE / count(*) * 1000, 0) / 1000
             AS performance_rate,
           count(DISTINCT claim_id) AS unique_claims,
           1 - round_even((count(*) FILTER (WHERE performed))::DOUBLE / count(*) * 1000, 0) / 1000
             AS skip_rate
    FROM optional_with_job
    WHERE campaign_code IS NOT NULL AND labor_code IS NOT NULL AND labor_description IS NOT NULL
    GROUP BY campaign_code, labor_code, labor_description
),
dealer_report AS (
    SELECT dealer_id, count(*) AS claim_count, avg(total_cost) AS avg_cost_per_claim,
           avg(total_labor_hours) AS avg_labor_hours, avg(campaign_count) AS avg_campaigns_per_claim,
           CASE WHEN sum(optional_performed + optional_skipped) > 0
                THEN sum(optional_skipped)::DOUBLE / sum(optional_performed + optional_skipped)
                ELSE 0.0 END AS optional_skip_rate,
           avg(total_labor_codes) AS avg_complexity
    FROM claims GROUP BY dealer_id
),
summary AS (
    SELECT count(*) AS total_claims,
           coalesce(sum(campaign_count), 0) AS total_jobs,
           coalesce(sum(total_labor_codes), 0) AS total_labor_codes,
           avg(campaign_count) AS avg_campaigns_per_claim,
           avg(total_labor_codes) AS avg_labor_codes_per_claim,
           avg(skip_rate) AS overall_skip_rate,
           avg(optional_skip_rate) FILTER (WHERE optional_performed + optional_skipped > 0)
             AS overall_optional_skip_rate,
           coalesce(sum(total_cost), 0.0) AS total_cost,
           avg(total_cost) AS avg_cost_per_claim,
           count(DISTINCT vehicle_id) + coalesce(max(CASE WHEN vehicle_id IS NULL THEN 1 ELSE 0 END), 0)
             AS unique_vehicles,
           count(DISTINCT dealer_id) + coalesce(max(CASE WHEN dealer_id IS NULL THEN 1 ELSE 0 END), 0)
             AS unique_dealers,
           (SELECT count(DISTINCT campaign_code)
                   + coalesce(max(CASE WHEN campaign_code IS NULL THEN 1 ELSE 0 END), 0) FROM jobs)
             AS unique_campaigns
    FROM claims
),
top_code AS (
    SELECT * FROM skip_report
    ORDER BY skip_rate DESC, campaign_code, labor_code, labor_description LIMIT 1
),
top_dealer AS (
    SELECT * FROM dealer_report ORDER BY optional_skip_rate DESC, dealer_id LIMIT 1
),
findings AS (
    SELECT s.total_claims, s.unique_vehicles, s.overall_optional_skip_rate, s.total_cost,
           s.avg_cost_per_claim,
           (SELECT labor_code FROM top_code) AS top_skipped_labor_code,
           (SELECT campaign_code FROM top_code) AS top_skipped_campaign,
           (SELECT skip_rate FROM top_code) AS top_skipped_rate,
           (SELECT total_occurrences FROM top_code) AS top_skipped_occurrences,
           (SELECT dealer_id FROM top_dealer) AS top_dealer_id,
           (SELECT optional_skip_rate FROM top_dealer) AS top_dealer_skip_rate,
           (SELECT claim_count FROM top_dealer) AS top_dealer_claims
    FROM summary s
)
"""

SKIP_PATTERNS_SQL = _PATTERN_REPORTS_SQL + "SELECT * FROM skip_report"

DEALER_PATTERNS_SQL = _PATTERN_REPORTS_SQL + "SELECT * FROM dealer_report"

CAMPAIGN_COMBINATIONS_SQL = FLAT_CLAIM_TABLES_SQL + """
SELECT combination AS campaign_combination, count(*) AS frequency
FROM (
    SELECT claim_id,
           coalesce(string_agg(DISTINCT campaign_code, ' + ' ORDER BY campaign_code), '') AS combination
    FROM jobs GROUP BY claim_id HAVING count(*) > 1
) GROUP BY combination"""

SUMMARY_STATISTICS_SQL = _PATTERN_REPORTS_SQL + "SELECT * FROM summary"

KEY_FINDINGS_SQL = _PATTERN_REPORTS_SQL + "SELECT * FROM findings"

PATTERN_OVERVIEW_SQL = _PATTERN_REPORTS_SQL + """
SELECT 'skip_patterns' AS report, count(*) AS row_count, avg(skip_rate) AS mean_rate,
       max(skip_rate) AS max_rate FROM skip_report
UNION ALL
SELECT 'dealer_patterns', count(*), avg(optional_skip_rate), max(optional_skip_rate) FROM dealer_report"""

OPTIONAL_LINES_SQL = FLAT_CLAIM_TABLES_SQL + """
SELECT o.claim_id, o.campaign_code, o.labor_code, o.labor_description, o.performed,
       c.dealer_id, c.vehicle_make, c.vehicle_model, c.mileage,
       c.total_cost AS claim_total_cost, c.total_labor_codes AS claim_complexity
FROM optional_with_job o JOIN claims c ON o.claim_id IS NOT DISTINCT FROM c.claim_id"""
