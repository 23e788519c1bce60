"""Plain SQL statements of the flat-route rollups, for checking the Spark jobs.

Each constant is one self-contained statement over tables registered under
their stored names (claim_lines, ...).  They restate the definitions in the
simplest relational form -- ordered ``first`` for first-line values, GROUP BY
for rollups -- and are run on DuckDB by the tests.
"""

# Normalized lines of the stored flat line table.
FLAT_LINES_SELECT = """
    SELECT line_seq, claim_id, vehicle_id, claim_date, dealer_id, vehicle_make, vehicle_model,
           vehicle_year, coalesce(mileage, 0.0) AS mileage, job_id, campaign_code, labor_code,
           labor_description, coalesce(performed, true) AS performed,
           coalesce(is_optional, true) AS is_optional,
           coalesce(labor_hours, 0.0) AS labor_hours, coalesce(labor_cost, 0.0) AS labor_cost,
           coalesce(parts_cost, 0.0) AS parts_cost, loaded_at
    FROM claim_lines
"""


def claim_tables_sql(lines_select: str) -> str:
    """CTEs lines, jobs, heads, job_sums, claims and optional_with_job over any normalized line source."""
    return "\nWITH lines AS (" + lines_select + ")," + _CLAIM_TABLES_BODY


_CLAIM_TABLES_BODY = """
jobs AS (
    SELECT claim_id, job_id,
           first(campaign_code ORDER BY line_seq) AS campaign_code,
           count(*) AS labor_code_count,
           sum(CASE WHEN performed THEN labor_hours ELSE 0.0 END) AS total_labor_hours,
           sum(CASE WHEN performed THEN labor_cost ELSE 0.0 END) AS total_labor_cost,
           sum(CASE WHEN performed THEN parts_cost ELSE 0.0 END) AS total_parts_cost,
           sum(CASE WHEN performed THEN labor_cost ELSE 0.0 END)
             + sum(CASE WHEN performed THEN parts_cost ELSE 0.0 END) AS total_cost,
           count(*) FILTER (WHERE performed) AS performed_count,
           count(*) FILTER (WHERE NOT performed) AS skipped_count,
           count(*) FILTER (WHERE is_optional AND performed) AS optional_performed_count,
           count(*) FILTER (WHERE is_optional AND NOT performed) AS optional_skipped_count
    FROM lines GROUP BY claim_id, job_id
),
heads AS (
    SELECT claim_id,
           first(vehicle_id ORDER BY line_seq) AS vehicle_id,
           first(claim_date ORDER BY line_seq) AS claim_date,
           first(dealer_id ORDER BY line_seq) AS dealer_id,
           first(vehicle_make ORDER BY line_seq) AS vehicle_make,
           first(vehicle_model ORDER BY line_seq) AS vehicle_model,
           first(vehicle_year ORDER BY line_seq) AS vehicle_year,
           first(mileage ORDER BY line_seq) AS mileage
    FROM lines GROUP BY claim_id
),
job_sums AS (
    SELECT claim_id,
           count(*) AS campaign_count,
           sum(labor_code_count) AS total_labor_codes,
           sum(performed_count) AS total_performed,
           sum(skipped_count) AS total_skipped,
           sum(optional_performed_count) AS optional_performed,
           sum(optional_skipped_count) AS optional_skipped,
           sum(total_cost) AS total_cost,
           sum(total_labor_hours) AS total_labor_hours,
           count(DISTINCT campaign_code) AS unique_campaigns,
           coalesce(string_agg(DISTINCT campaign_code, ',' ORDER BY campaign_code), '') AS campaign_codes,
           avg(labor_code_count) AS avg_labor_codes_per_job,
           max(total_cost) AS max_job_cost,
           min(total_cost) AS min_job_cost,
           var_pop(total_cost) AS cost_variance
    FROM jobs GROUP BY claim_id
),
claims AS (
    SELECT h.claim_id, h.vehicle_id, h.claim_date, h.dealer_id, h.vehicle_make, h.vehicle_model,
           h.vehicle_year, h.mileage, s.campaign_count, s.total_labor_codes, s.total_performed,
           s.total_skipped, s.optional_performed, s.optional_skipped, s.total_cost, s.total_labor_hours,
           CASE WHEN s.total_labor_codes > 0 THEN s.total_skipped / s.total_labor_codes ELSE 0.0 END
             AS skip_rate,
           CASE WHEN s.optional_performed + s.optional_skipped > 0
                THEN s.optional_skipped / (s.optional_performed + s.optional_skipped) ELSE 0.0 END
             AS optional_skip_rate,
           CASE WHEN s.campaign_count > 0 THEN s.total_cost / s.campaign_count ELSE 0.0 END
             AS avg_cost_per_job,
           s.campaign_count > 1 AS has_multiple_campaigns,
           s.total_labor_codes > 10 AS high_complexity,
           s.total_performed > 0 AND s.total_skipped > 0 AS mixed_performance,
           s.unique_campaigns, s.campaign_codes, s.avg_labor_codes_per_job, s.max_job_cost,
           s.min_job_cost, s.cost_variance
    FROM heads h JOIN job_sums s ON h.claim_id IS NOT DISTINCT FROM s.claim_id
),
optional_with_job AS (
    SELECT l.claim_id, j.campaign_code, l.labor_code, l.labor_description, l.performed, l.line_seq
    FROM lines l JOIN jobs j
      ON l.claim_id IS NOT DISTINCT FROM j.claim_id AND l.job_id IS NOT DISTINCT FROM j.job_id
    WHERE l.is_optional
)
"""

# Normalized lines, their jobs and their claims, shared by the statements below.
FLAT_CLAIM_TABLES_SQL = claim_tables_sql(FLAT_LINES_SELECT)

NORMALIZED_LINES_SQL = FLAT_CLAIM_TABLES_SQL + "SELECT * FROM lines"

JOB_ROLLUP_SQL = FLAT_CLAIM_TABLES_SQL + "SELECT * FROM jobs"

CLAIM_ROLLUP_SQL = FLAT_CLAIM_TABLES_SQL + """
SELECT claim_id, vehicle_id, claim_date, dealer_id, vehicle_make, vehicle_model, vehicle_year,
       mileage, campaign_count, total_labor_codes, total_performed, total_skipped,
       optional_performed, optional_skipped, total_cost, total_labor_hours
FROM claims"""

CLAIM_CAMPAIGN_SET_SQL = FLAT_CLAIM_TABLES_SQL + """
SELECT claim_id, unique_campaigns, campaign_codes FROM claims"""

CLAIM_JOB_SPREAD_SQL = FLAT_CLAIM_TABLES_SQL + """
SELECT claim_id, avg_labor_codes_per_job, max_job_cost, min_job_cost, cost_variance FROM claims"""

CLAIM_RATES_SQL = FLAT_CLAIM_TABLES_SQL + """
SELECT claim_id, skip_rate, optional_skip_rate, avg_cost_per_job FROM claims"""

COMPLEXITY_FLAGS_SQL = FLAT_CLAIM_TABLES_SQL + """
SELECT claim_id, has_multiple_campaigns, high_complexity, mixed_performance FROM claims"""

CLAIM_FEATURES_SQL = FLAT_CLAIM_TABLES_SQL + """
SELECT claim_id, vehicle_id, dealer_id, claim_date, vehicle_make, vehicle_model, vehicle_year,
       mileage, campaign_count, total_labor_codes, total_performed, total_skipped,
       optional_performed, optional_skipped, skip_rate, optional_skip_rate, total_cost,
       total_labor_hours, avg_cost_per_job, has_multiple_campaigns, high_complexity,
       mixed_performance, unique_campaigns, campaign_codes, avg_labor_codes_per_job, max_job_cost,
       min_job_cost, cost_variance
FROM claims"""

LINE_CONTEXT_SQL = FLAT_CLAIM_TABLES_SQL + """
SELECT l.line_seq, l.claim_id, l.job_id, l.labor_code, l.performed, l.is_optional,
       j.campaign_code AS job_campaign_code, j.labor_code_count AS job_labor_count,
       j.total_cost AS job_total_cost, c.campaign_count AS claim_campaign_count,
       c.total_labor_codes AS claim_total_labor_codes, c.total_cost AS claim_total_cost
FROM lines l
JOIN jobs j ON l.claim_id IS NOT DISTINCT FROM j.claim_id AND l.job_id IS NOT DISTINCT FROM j.job_id
JOIN claims c ON l.claim_id IS NOT DISTINCT FROM c.claim_id"""

CLAIMS_WITH_OPTIONAL_SQL = FLAT_CLAIM_TABLES_SQL + """
SELECT claim_id, optional_performed, optional_skipped, optional_skip_rate
FROM claims WHERE optional_performed + optional_skipped > 0"""

JOB_SKIP_VS_COST_SQL = FLAT_CLAIM_TABLES_SQL + """
SELECT claim_id, job_id, campaign_code,
       optional_skipped_count / (optional_performed_count + optional_skipped_count) AS skip_rate,
       total_cost, total_labor_hours AS labor_hours
FROM jobs WHERE optional_performed_count + optional_skipped_count > 0"""
