"""Plain SQL statements of the nested and export routes, for checking the Spark jobs (run on DuckDB)."""

from skiplens.operators.hierarchy_sql import CLAIM_ROLLUP_SQL, claim_tables_sql

_DOC_DATE = """CASE WHEN regexp_full_match(claim_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 OR regexp_full_match(claim_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_cast(replace(claim_date, 'T', ' ') AS TIMESTAMP) END"""

NESTED_LINES_SQL = f"""
WITH j AS (
    SELECT claim_id, vehicle_id, {_DOC_DATE} AS claim_date, dealer_id, vehicle_make, vehicle_model,
           vehicle_year, mileage, unnest(claim_jobs) AS j
    FROM claim_docs
), l AS (SELECT *, unnest(j.labor_codes) AS l FROM j)
SELECT claim_id, vehicle_id, claim_date, dealer_id, vehicle_make, vehicle_model, vehicle_year, mileage,
       j.job_id AS job_id, j.campaign_code AS campaign_code, l.code AS labor_code,
       coalesce(l.description, '') AS labor_description, coalesce(l.performed, false) AS performed,
       coalesce(l.is_optional, true) AS is_optional, coalesce(l.labor_hours, 0.0) AS labor_hours,
       coalesce(l.labor_cost, 0.0) AS labor_cost, coalesce(l.parts_cost, 0.0) AS parts_cost
FROM l"""

_JOB_MEASURES = """
    j.job_id AS job_id, j.campaign_code AS campaign_code,
    len(coalesce(j.labor_codes, [])) AS labor_code_count,
    coalesce(j.total_labor_hours, 0.0) AS total_labor_hours,
    coalesce(j.total_labor_cost, 0.0) AS total_labor_cost,
    coalesce(j.total_parts_cost, 0.0) AS total_parts_cost,
    coalesce(j.total_labor_cost, 0.0) + coalesce(j.total_parts_cost, 0.0) AS total_cost,
    len(list_filter(coalesce(j.labor_codes, []), lambda x: coalesce(x.performed, false))) AS performed_count,
    len(list_filter(coalesce(j.labor_codes, []), lambda x: NOT coalesce(x.performed, false))) AS skipped_count,
    len(list_filter(coalesce(j.labor_codes, []),
        lambda x: coalesce(x.is_optional, true) AND coalesce(x.performed, false))) AS optional_performed_count,
    len(list_filter(coalesce(j.labor_codes, []),
        lambda x: coalesce(x.is_optional, true) AND NOT coalesce(x.performed, false))) AS optional_skipped_count
"""

NESTED_JOBS_SQL = f"""
WITH j AS (SELECT claim_id, unnest(claim_jobs) AS j FROM claim_docs)
SELECT claim_id, {_JOB_MEASURES} FROM j"""

NESTED_CLAIMS_SQL = f"""
WITH d AS (SELECT row_number() OVER () AS doc, * FROM claim_docs),
j AS (SELECT doc, unnest(claim_jobs) AS j FROM d),
m AS (SELECT doc, {_JOB_MEASURES} FROM j),
s AS (
    SELECT doc, count(*) AS campaign_count, sum(labor_code_count) AS total_labor_codes,
           sum(performed_count) AS total_performed, sum(skipped_count) AS total_skipped,
           sum(optional_performed_count) AS optional_performed, sum(optional_skipped_count) AS optional_skipped,
           sum(total_cost) AS total_cost, sum(total_labor_hours) AS total_labor_hours
    FROM m GROUP BY doc
)
SELECT d.claim_id, d.vehicle_id, {_DOC_DATE.replace('claim_date', 'd.claim_date')} AS claim_date,
       d.dealer_id, d.vehicle_make, d.vehicle_model, d.vehicle_year, d.mileage,
       coalesce(s.campaign_count, 0) AS campaign_count, coalesce(s.total_labor_codes, 0) AS total_labor_codes,
       coalesce(s.total_performed, 0) AS total_performed, coalesce(s.total_skipped, 0) AS total_skipped,
       coalesce(s.optional_performed, 0) AS optional_performed,
       coalesce(s.optional_skipped, 0) AS optional_skipped, coalesce(s.total_cost, 0.0) AS total_cost,
       coalesce(s.total_labor_hours, 0.0) AS total_labor_hours
FROM d LEFT JOIN s ON d.doc = s.doc"""


def _decimal(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
            f"THEN trim({c})::DOUBLE END")


def _flag(c: str) -> str:
    return (f"CASE WHEN lower(trim({c})) IN ('true', 't', 'yes', 'y', '1') THEN true "
            f"WHEN lower(trim({c})) IN ('false', 'f', 'no', 'n', '0') THEN false END")


_EXPORT_DATE = """CASE WHEN regexp_full_match(ro_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  OR regexp_full_match(ro_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_cast(ro_date AS TIMESTAMP) END"""
_EXPORT_YEAR = "CASE WHEN regexp_full_match(trim(model_year), '[+-]?[0-9]+') THEN try_cast(trim(model_year) AS INTEGER) END"

# Export columns that are not plain text: how they are read, null if they can't be, and what is loaded then.
EXPORT_VALUES = {
    "ro_date": (_EXPORT_DATE, "null"), "model_year": (_EXPORT_YEAR, "null"), "odometer": (_decimal("odometer"), "0.0"),
    "done": (_flag("done"), "true"), "optional": (_flag("optional"), "true"), "hours": (_decimal("hours"), "0.0"),
    "labor_amt": (_decimal("labor_amt"), "0.0"), "parts_amt": (_decimal("parts_amt"), "0.0"),
}

EXPORT_LINES_SELECT = f"""
    SELECT row_no AS line_seq, ro_number AS claim_id, vin AS vehicle_id,
           {_EXPORT_DATE} AS claim_date,
           dealer_code AS dealer_id, make AS vehicle_make, model AS vehicle_model,
           {_EXPORT_YEAR} AS vehicle_year,
           coalesce({_decimal('odometer')}, 0.0) AS mileage, job_ref AS job_id, campaign AS campaign_code,
           op_code AS labor_code, op_text AS labor_description, coalesce({_flag('done')}, true) AS performed,
           coalesce({_flag('optional')}, true) AS is_optional, coalesce({_decimal('hours')}, 0.0) AS labor_hours,
           coalesce({_decimal('labor_amt')}, 0.0) AS labor_cost,
           coalesce({_decimal('parts_amt')}, 0.0) AS parts_cost
    FROM repair_export
"""

LOAD_REPAIR_EXPORT_SQL = "SELECT * FROM (" + EXPORT_LINES_SELECT + ")"

_EXPORT_CLAIM_ROLLUP_SQL = claim_tables_sql(EXPORT_LINES_SELECT) + """
SELECT claim_id, vehicle_id, claim_date, dealer_id, vehicle_make, vehicle_model, vehicle_year,
       mileage, campaign_count, total_labor_codes, total_performed, total_skipped,
       optional_performed, optional_skipped, total_cost, total_labor_hours
FROM claims"""

APPEND_CLAIMS_SQL = (
    "SELECT 'lines' AS source, * FROM (" + CLAIM_ROLLUP_SQL + ")\nUNION ALL\n"
    "SELECT 'export', * FROM (" + _EXPORT_CLAIM_ROLLUP_SQL + ")\nUNION ALL\n"
    "SELECT 'docs', * FROM (" + NESTED_CLAIMS_SQL + ")"
)


DOCS_KEY_FINDINGS_SQL = f"""
WITH nl AS ({NESTED_LINES_SQL}),
nj AS ({NESTED_JOBS_SQL}),
nc AS ({NESTED_CLAIMS_SQL}),
c AS (
    SELECT *, CASE WHEN total_labor_codes > 0 THEN total_skipped / total_labor_codes ELSE 0.0 END AS skip_rate,
           CASE WHEN optional_performed + optional_skipped > 0
                THEN optional_skipped / (optional_performed + optional_skipped) ELSE 0.0 END AS optional_skip_rate
    FROM nc
),
skip_report AS (
    SELECT campaign_code, labor_code, labor_description, count(*) AS total_occurrences,
           1 - round_even((count(*) FILTER (WHERE performed))::DOUBLE / count(*) * 1000, 0) / 1000 AS skip_rate
    FROM nl WHERE is_optional AND campaign_code IS NOT NULL AND labor_code IS NOT NULL
      AND labor_description IS NOT NULL
    GROUP BY campaign_code, labor_code, labor_description
),
dealer_report AS (
    SELECT dealer_id, count(*) AS claim_count,
           CASE WHEN sum(optional_performed + optional_skipped) > 0
                THEN sum(optional_skipped)::DOUBLE / sum(optional_performed + optional_skipped) ELSE 0.0 END
             AS optional_skip_rate
    FROM c GROUP BY dealer_id
),
top_code AS (SELECT * FROM skip_report
             ORDER BY skip_rate DESC, campaign_code, labor_code, labor_description LIMIT 1),
top_dealer AS (SELECT * FROM dealer_report ORDER BY optional_skip_rate DESC, dealer_id LIMIT 1)
SELECT count(*) AS total_claims,
       count(DISTINCT vehicle_id) + coalesce(max(CASE WHEN vehicle_id IS NULL THEN 1 ELSE 0 END), 0)
         AS unique_vehicles,
       avg(optional_skip_rate) FILTER (WHERE optional_performed + optional_skipped > 0)
         AS overall_optional_skip_rate,
       coalesce(sum(total_cost), 0.0) AS total_cost, avg(total_cost) AS avg_cost_per_claim,
       (SELECT labor_code FROM top_code) AS top_skipped_labor_code,
       (SELECT campaign_code FROM top_code) AS top_skipped_campaign,
       (SELECT skip_rate FROM top_code) AS top_skipped_rate,
       (SELECT total_occurrences FROM top_code) AS top_skipped_occurrences,
       (SELECT dealer_id FROM top_dealer) AS top_dealer_id,
       (SELECT optional_skip_rate FROM top_dealer) AS top_dealer_skip_rate,
       (SELECT claim_count FROM top_dealer) AS top_dealer_claims
FROM c"""
