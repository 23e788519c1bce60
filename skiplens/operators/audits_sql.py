"""Plain SQL statements of the audits, for checking the Spark jobs (run on DuckDB).

Peers are counted line by line here, by comparing each line with all others of
its group.
"""

from skiplens.operators.hierarchy_sql import FLAT_CLAIM_TABLES_SQL, FLAT_LINES_SELECT, claim_tables_sql
from skiplens.operators.nested_sql import EXPORT_VALUES

# Lines with the campaign of their job and the attributes of their claim.
_PLACED_LINES = FLAT_CLAIM_TABLES_SQL + """,
placed AS (
    SELECT l.line_seq, l.claim_id, c.vehicle_id, c.dealer_id, c.claim_date, c.vehicle_make, c.vehicle_model,
           j.campaign_code, l.labor_code, l.performed, l.is_optional, l.labor_cost + l.parts_cost AS line_cost
    FROM lines l
    JOIN jobs j ON l.claim_id IS NOT DISTINCT FROM j.claim_id AND l.job_id IS NOT DISTINCT FROM j.job_id
    JOIN claims c ON l.claim_id IS NOT DISTINCT FROM c.claim_id
)
"""

UNLIKELY_REPAIRS_SQL = _PLACED_LINES + """,
offered AS (
    SELECT campaign_code, labor_code, vehicle_make, vehicle_model, vehicle_id, bool_or(performed) AS had_it
    FROM placed WHERE is_optional GROUP BY ALL
),
compared AS (
    SELECT p.line_seq, p.claim_id, p.vehicle_id, p.dealer_id, p.campaign_code, p.labor_code, p.vehicle_make, p.vehicle_model, p.line_cost,
           (SELECT count(*) FROM offered o
            WHERE o.campaign_code IS NOT DISTINCT FROM p.campaign_code AND o.labor_code IS NOT DISTINCT FROM p.labor_code
              AND o.vehicle_make IS NOT DISTINCT FROM p.vehicle_make AND o.vehicle_model IS NOT DISTINCT FROM p.vehicle_model
              AND o.vehicle_id <> p.vehicle_id) AS peer_vehicles,
           (SELECT count(*) FROM offered o
            WHERE o.campaign_code IS NOT DISTINCT FROM p.campaign_code AND o.labor_code IS NOT DISTINCT FROM p.labor_code
              AND o.vehicle_make IS NOT DISTINCT FROM p.vehicle_make AND o.vehicle_model IS NOT DISTINCT FROM p.vehicle_model
              AND o.vehicle_id <> p.vehicle_id AND NOT o.had_it) AS peers_without
    FROM placed p WHERE p.is_optional AND p.performed
)
SELECT *, CASE WHEN peer_vehicles > 0 THEN peers_without / peer_vehicles END AS peer_skip_share,
       peer_vehicles > 0 AND peers_without / peer_vehicles >= 0.95 AS unlikely
FROM compared"""

DEALER_EXPECTED_SKIPS_SQL = _PLACED_LINES + """,
shared AS (
    SELECT dealer_id, performed, avg(CASE WHEN performed THEN 0.0 ELSE 1.0 END) OVER (PARTITION BY campaign_code, labor_code) AS share
    FROM placed WHERE is_optional
)
SELECT dealer_id, count(*) AS optional_lines, count(*) FILTER (WHERE NOT performed) AS optional_skipped, sum(share) AS expected_skipped,
       CASE WHEN sum(share) > 0 THEN count(*) FILTER (WHERE NOT performed) / sum(share) END AS skip_ratio
FROM shared GROUP BY dealer_id"""

REPEATED_REPAIRS_SQL = _PLACED_LINES + """
SELECT vehicle_id, campaign_code, labor_code, count(DISTINCT claim_id) AS claim_count, min(claim_date) AS first_claim_date,
       max(claim_date) AS last_claim_date, count(DISTINCT dealer_id) AS dealer_count, sum(line_cost) AS total_cost
FROM placed WHERE performed AND claim_id IS NOT NULL AND campaign_code IS NOT NULL AND labor_code IS NOT NULL
GROUP BY vehicle_id, campaign_code, labor_code HAVING count(DISTINCT claim_id) > 1"""

OPEN_SKIPPED_WORK_SQL = _PLACED_LINES + """
SELECT vehicle_id, campaign_code, labor_code, count(DISTINCT claim_id) AS claim_count, min(claim_date) AS first_claim_date,
       max(claim_date) AS last_claim_date, first(dealer_id ORDER BY claim_date DESC NULLS LAST, claim_id DESC) AS last_dealer_id
FROM placed WHERE claim_id IS NOT NULL AND campaign_code IS NOT NULL AND labor_code IS NOT NULL
GROUP BY vehicle_id, campaign_code, labor_code HAVING bool_or(is_optional) AND NOT bool_or(performed)"""

ALTERNATIVE_OPERATIONS_SQL = FLAT_CLAIM_TABLES_SQL + """,
listed AS (
    SELECT l.claim_id, l.job_id, j.campaign_code, l.labor_code, bool_or(l.performed) AS done
    FROM lines l JOIN jobs j USING (claim_id, job_id)
    WHERE l.is_optional AND j.campaign_code IS NOT NULL AND l.labor_code IS NOT NULL GROUP BY ALL
),
pairs AS (
    SELECT a.campaign_code, a.labor_code AS labor_code_a, b.labor_code AS labor_code_b, count(*) AS job_count,
           count(*) FILTER (WHERE a.done AND b.done) AS both_performed, count(*) FILTER (WHERE a.done AND NOT b.done) AS only_a,
           count(*) FILTER (WHERE b.done AND NOT a.done) AS only_b, count(*) FILTER (WHERE NOT a.done AND NOT b.done) AS neither
    FROM listed a JOIN listed b ON a.claim_id = b.claim_id AND a.job_id = b.job_id AND a.labor_code < b.labor_code GROUP BY ALL
)
SELECT *, CASE WHEN neither < job_count THEN both_performed / (both_performed + only_a + only_b) END AS both_share FROM pairs"""

AUDIT_CLAIM_CONFLICTS_SQL = FLAT_CLAIM_TABLES_SQL + ", differing AS (" + "\nUNION ALL\n".join(
    f"""SELECT l.claim_id, '{column}' AS column_name, l.performed, l.labor_cost + l.parts_cost AS cost
        FROM lines l JOIN {table} WHERE l.{column} IS DISTINCT FROM k.{column}"""
    for column, table in {
        **dict.fromkeys(["vehicle_id", "claim_date", "dealer_id", "vehicle_make", "vehicle_model", "vehicle_year", "mileage"], "claims k USING (claim_id)"),
        "campaign_code": "jobs k USING (claim_id, job_id)"}.items()) + """)
SELECT claim_id, column_name, count(*) AS differing_lines, coalesce(sum(cost) FILTER (WHERE performed), 0.0) AS differing_cost
FROM differing GROUP BY claim_id, column_name"""

_COMPARED = ["dealer_id", "claim_date", "total_labor_codes", "optional_performed", "optional_skipped", "total_cost"]
REFRESH_CLAIMS_SQL = f"""
WITH before AS ({claim_tables_sql(FLAT_LINES_SELECT + " WHERE loaded_at <= TIMESTAMP '2024-12-01'")} SELECT * FROM claims),
after AS ({FLAT_CLAIM_TABLES_SQL} SELECT * FROM claims),
touched AS (SELECT DISTINCT claim_id FROM claim_lines WHERE loaded_at > TIMESTAMP '2024-12-01')
SELECT a.claim_id, CASE WHEN b.total_labor_codes IS NULL THEN 'new' ELSE 'changed' END AS change,
       {', '.join(f'b.{c} AS {c}_before, a.{c} AS {c}_after' for c in _COMPARED)}
FROM touched t JOIN after a ON a.claim_id IS NOT DISTINCT FROM t.claim_id LEFT JOIN before b ON b.claim_id IS NOT DISTINCT FROM t.claim_id"""

AUDIT_JOB_TOTALS_SQL = """
WITH jobs AS (SELECT row_number() OVER () AS n, * FROM (SELECT claim_id, dealer_id, unnest(claim_jobs) AS j FROM claim_docs)),
lines AS (SELECT n, unnest(j.labor_codes) AS l FROM jobs),
done AS (
    SELECT n, sum(l.labor_hours) AS hours, sum(l.labor_cost) AS labor, sum(l.parts_cost) AS parts FROM lines WHERE l.performed GROUP BY n
),
compared AS (
    SELECT claim_id, dealer_id, j.job_id AS job_id, j.campaign_code AS campaign_code, unnest([
        {'measure': 'labor_hours', 'supplied': j.total_labor_hours, 'from_lines': coalesce(hours, 0.0)},
        {'measure': 'labor_cost', 'supplied': j.total_labor_cost, 'from_lines': coalesce(labor, 0.0)},
        {'measure': 'parts_cost', 'supplied': j.total_parts_cost, 'from_lines': coalesce(parts, 0.0)}]) AS m
    FROM jobs LEFT JOIN done USING (n)
)
SELECT claim_id, dealer_id, job_id, campaign_code, m.measure AS measure, m.supplied AS supplied, m.from_lines AS from_lines,
       coalesce(m.supplied, 0.0) - m.from_lines AS difference
FROM compared WHERE abs(coalesce(m.supplied, 0.0) - m.from_lines) >= 0.005"""

AUDIT_EXPORT_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, {name} AS value, count(*) AS row_count, '{default}' AS loaded_as FROM repair_export WHERE ({read}) IS NULL GROUP BY {name}"
    for name, (read, default) in EXPORT_VALUES.items())

CLEAN_LINES_SQL = FLAT_CLAIM_TABLES_SQL + """
SELECT DISTINCT * FROM lines WHERE line_seq IN (
    SELECT line_seq FROM claim_lines
    WHERE claim_id IS NOT NULL AND vehicle_id IS NOT NULL AND claim_date IS NOT NULL AND dealer_id IS NOT NULL
      AND job_id IS NOT NULL AND campaign_code IS NOT NULL AND labor_code IS NOT NULL AND performed IS NOT NULL)"""
