"""Plain SQL statements of the chart tables and drill-down analyses, for checking the Spark jobs (run on DuckDB)."""

from skiplens.operators.hierarchy_sql import FLAT_CLAIM_TABLES_SQL
from skiplens.operators.patterns_sql import _PATTERN_REPORTS_SQL

CAMPAIGN_STATS_SQL = FLAT_CLAIM_TABLES_SQL + """
SELECT campaign_code,
       avg(optional_skipped_count::DOUBLE / (optional_performed_count + optional_skipped_count)) AS avg_skip_rate,
       count(*) AS job_count, avg(total_cost) AS avg_total_cost
FROM jobs
WHERE optional_performed_count + optional_skipped_count > 0 AND campaign_code IS NOT NULL
GROUP BY campaign_code"""

MONTHLY_TRENDS_SQL = FLAT_CLAIM_TABLES_SQL + """
SELECT date_trunc('month', claim_date)::DATE AS month, count(*) AS claim_count,
       avg(optional_skip_rate) AS avg_optional_skip_rate, avg(total_cost) AS avg_total_cost,
       avg(campaign_count) AS avg_campaign_count, avg(total_labor_codes) AS avg_complexity
FROM claims WHERE claim_date IS NOT NULL GROUP BY 1"""

DEALER_MONTHLY_TRENDS_SQL = FLAT_CLAIM_TABLES_SQL + """
SELECT dealer_id, date_trunc('month', claim_date)::DATE AS month, count(*) AS claim_count,
       avg(total_cost) AS avg_total_cost,
       CASE WHEN sum(optional_performed + optional_skipped) > 0
            THEN sum(optional_skipped)::DOUBLE / sum(optional_performed + optional_skipped) ELSE 0.0 END
         AS optional_skip_rate
FROM claims WHERE claim_date IS NOT NULL GROUP BY 1, 2"""

VEHICLE_CLAIM_HISTORY_SQL = FLAT_CLAIM_TABLES_SQL + """
SELECT vehicle_id, count(*) AS claim_count, min(claim_date) AS first_claim_date,
       max(claim_date) AS last_claim_date, count(DISTINCT dealer_id) AS dealer_count,
       sum(total_cost) AS total_cost,
       CASE WHEN sum(optional_performed + optional_skipped) > 0
            THEN sum(optional_skipped)::DOUBLE / sum(optional_performed + optional_skipped) ELSE 0.0 END
         AS optional_skip_rate
FROM claims GROUP BY vehicle_id"""

CLAIMS_HIST_SQL_BODY = """,
hist_values AS (
    SELECT 'skip_rate_30' AS chart, 30 AS k, optional_skip_rate AS x FROM claims
      WHERE optional_performed + optional_skipped > 0
    UNION ALL SELECT 'skip_rate_20', 20, optional_skip_rate FROM claims
      WHERE optional_performed + optional_skipped > 0
    UNION ALL SELECT 'total_cost', 20, total_cost FROM claims
    UNION ALL SELECT 'labor_codes', 20, total_labor_codes::DOUBLE FROM claims
),
hist_range AS (
    SELECT chart, k,
           CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
           CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
    FROM hist_values WHERE x IS NOT NULL GROUP BY chart, k
),
hist_bins AS (
    SELECT r.chart, r.k, b.bin, r.lo + b.bin * ((r.hi - r.lo) / r.k) AS lower,
           r.lo + (b.bin + 1) * ((r.hi - r.lo) / r.k) AS upper
    FROM hist_range r, LATERAL (SELECT unnest(range(r.k)) AS bin) b
),
histograms AS (
    SELECT h.chart, h.bin::INTEGER AS bin, h.lower, h.upper,
           (SELECT count(*) FROM hist_values v
             WHERE v.chart = h.chart AND v.x IS NOT NULL
               AND (h.bin = 0 OR v.x >= h.lower) AND (h.bin = h.k - 1 OR v.x < h.upper)) AS count
    FROM hist_bins h
)
"""

CLAIM_HISTOGRAMS_SQL = FLAT_CLAIM_TABLES_SQL + CLAIMS_HIST_SQL_BODY + "SELECT * FROM histograms"

SKIP_RATE_BOX_SQL = FLAT_CLAIM_TABLES_SQL + """,
v AS (SELECT optional_skip_rate AS x FROM claims WHERE optional_performed + optional_skipped > 0),
q AS (SELECT count(*) AS n, avg(x) AS mean, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v),
w AS (SELECT q.*, q3 - q1 AS iqr,
             (SELECT min(x) FROM v WHERE x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
             (SELECT max(x) FROM v WHERE x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker
      FROM q)
SELECT n, mean, q1, median, q3, iqr, lower_whisker, upper_whisker,
       CASE WHEN n > 0 THEN (SELECT count(*) FROM v WHERE x < w.lower_whisker OR x > w.upper_whisker) END
         AS outlier_count
FROM w"""

TOP_SKIPPED_CODES_SQL = _PATTERN_REPORTS_SQL + """
SELECT row_number() OVER (ORDER BY skip_rate DESC, campaign_code, labor_code, labor_description)::INTEGER AS rank,
       campaign_code, labor_code, labor_description, labor_code || ' (' || campaign_code || ')' AS label,
       skip_rate, total_occurrences
FROM skip_report ORDER BY rank LIMIT 20"""

TOP_DEALERS_SQL = _PATTERN_REPORTS_SQL + """
SELECT row_number() OVER (ORDER BY optional_skip_rate DESC, dealer_id)::INTEGER AS rank, dealer_id,
       optional_skip_rate, claim_count, avg_cost_per_claim, avg_complexity
FROM dealer_report ORDER BY rank LIMIT 20"""

TOP_COMBINATIONS_SQL = FLAT_CLAIM_TABLES_SQL + """
SELECT row_number() OVER (ORDER BY frequency DESC, campaign_combination)::INTEGER AS rank,
       campaign_combination, frequency
FROM (
    SELECT combination AS campaign_combination, count(*) AS frequency
    FROM (SELECT claim_id,
                 coalesce(string_agg(DISTINCT campaign_code, ' + ' ORDER BY campaign_code), '') AS combination
          FROM jobs GROUP BY claim_id HAVING count(*) > 1)
    GROUP BY combination
) ORDER BY rank LIMIT 10"""

_TOP_CAMPAIGNS_BODY = """,
top_campaign_rows AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, campaign_code ASC NULLS LAST)::INTEGER AS rank,
           campaign_code, count(*) AS job_count
    FROM jobs GROUP BY campaign_code ORDER BY rank LIMIT 10
)
"""

TOP_CAMPAIGNS_SQL = FLAT_CLAIM_TABLES_SQL + _TOP_CAMPAIGNS_BODY + "SELECT * FROM top_campaign_rows"

EXECUTIVE_SUMMARY_SQL = _PATTERN_REPORTS_SQL + CLAIMS_HIST_SQL_BODY + _TOP_CAMPAIGNS_BODY + """
SELECT 'metrics' AS panel, item, value FROM (
    UNPIVOT (SELECT total_claims::DOUBLE AS total_claims, total_jobs::DOUBLE AS total_jobs,
                    total_labor_codes::DOUBLE AS total_labor_codes,
                    avg_campaigns_per_claim::DOUBLE AS avg_campaigns_per_claim,
                    overall_skip_rate::DOUBLE AS overall_skip_rate,
                    overall_optional_skip_rate::DOUBLE AS overall_optional_skip_rate,
                    total_cost::DOUBLE AS total_cost, avg_cost_per_claim::DOUBLE AS avg_cost_per_claim
             FROM summary)
    ON COLUMNS(*) INTO NAME item VALUE value)
UNION ALL
SELECT CASE chart WHEN 'skip_rate_20' THEN 'skip_rate_hist' WHEN 'total_cost' THEN 'cost_hist'
                  ELSE 'complexity_hist' END, bin::VARCHAR, count::DOUBLE
FROM histograms WHERE chart IN ('skip_rate_20', 'total_cost', 'labor_codes')
UNION ALL
SELECT 'top_campaigns', campaign_code, job_count::DOUBLE FROM top_campaign_rows"""

DEALER_CAMPAIGN_SKIP_SQL = FLAT_CLAIM_TABLES_SQL + """
SELECT c.dealer_id, o.campaign_code, count(*) AS optional_lines,
       count(*) FILTER (WHERE NOT o.performed) AS optional_skipped,
       (count(*) FILTER (WHERE NOT o.performed))::DOUBLE / count(*) AS optional_skip_rate,
       count(DISTINCT o.claim_id) + max(CASE WHEN o.claim_id IS NULL THEN 1 ELSE 0 END) AS claim_count
FROM optional_with_job o JOIN claims c ON o.claim_id IS NOT DISTINCT FROM c.claim_id
GROUP BY c.dealer_id, o.campaign_code"""

LABOR_CODE_COSTS_SQL = FLAT_CLAIM_TABLES_SQL + """
SELECT j.campaign_code, l.labor_code, count(*) AS line_count,
       count(*) FILTER (WHERE l.performed) AS performed_count,
       avg(l.labor_hours) FILTER (WHERE l.performed) AS avg_hours,
       avg(l.labor_cost) FILTER (WHERE l.performed) AS avg_labor_cost,
       avg(l.parts_cost) FILTER (WHERE l.performed) AS avg_parts_cost,
       coalesce(sum(l.labor_cost + l.parts_cost) FILTER (WHERE l.performed), 0.0) AS total_cost
FROM lines l JOIN jobs j
  ON l.claim_id IS NOT DISTINCT FROM j.claim_id AND l.job_id IS NOT DISTINCT FROM j.job_id
GROUP BY j.campaign_code, l.labor_code"""

LOOKUP_REQUESTS_SQL = FLAT_CLAIM_TABLES_SQL + """
SELECT r.request_id, r.claim_id, c.claim_id IS NOT NULL AS found, c.dealer_id, c.total_cost,
       c.optional_skip_rate, c.campaign_count
FROM claim_requests r LEFT JOIN claims c ON r.claim_id = c.claim_id"""

CAMPAIGN_COMPLETION_SQL = FLAT_CLAIM_TABLES_SQL + """
SELECT campaign_code, count(*) AS claims,
       count(*) FILTER (WHERE skipped = 0) AS all_performed,
       count(*) FILTER (WHERE skipped > 0 AND skipped < n) AS partly_skipped,
       count(*) FILTER (WHERE skipped = n) AS all_skipped,
       (count(*) FILTER (WHERE skipped = n))::DOUBLE / count(*) AS all_skipped_share
FROM (SELECT claim_id, campaign_code, count(*) AS n, count(*) FILTER (WHERE NOT performed) AS skipped
      FROM optional_with_job GROUP BY claim_id, campaign_code)
GROUP BY campaign_code"""

DEALER_ID_VARIANTS_SQL = FLAT_CLAIM_TABLES_SQL + """,
spellings AS (
    SELECT dealer_id, count(*) AS claim_count, upper(trim(dealer_id)) AS folded_dealer_id
    FROM claims WHERE dealer_id IS NOT NULL GROUP BY dealer_id
),
folded AS (SELECT folded_dealer_id, count(*) AS variant_count FROM spellings GROUP BY 1 HAVING count(*) > 1)
SELECT s.folded_dealer_id, s.dealer_id, s.claim_count, f.variant_count
FROM spellings s JOIN folded f ON s.folded_dealer_id = f.folded_dealer_id"""

LATE_LINE_SHARE_SQL = """
SELECT date_trunc('month', loaded_at)::DATE AS load_month, count(*) AS lines,
       count(*) FILTER (WHERE date_diff('day', claim_date::DATE, loaded_at::DATE) > 60) AS late_lines,
       (count(*) FILTER (WHERE date_diff('day', claim_date::DATE, loaded_at::DATE) > 60))::DOUBLE / count(*)
         AS late_share,
       max(date_diff('day', claim_date::DATE, loaded_at::DATE))::INTEGER AS max_delay_days
FROM claim_lines GROUP BY 1"""

REPEAT_VISITS_SQL = FLAT_CLAIM_TABLES_SQL + """,
visits AS (
    SELECT vehicle_id, claim_id, claim_date, dealer_id, optional_skipped,
           lag(claim_id) OVER w AS previous_claim_id, lag(claim_date) OVER w AS previous_claim_date,
           lag(dealer_id) OVER w AS previous_dealer_id, lag(optional_skipped) OVER w AS previous_optional_skipped,
           row_number() OVER w AS visit
    FROM claims WHERE claim_date IS NOT NULL AND vehicle_id IS NOT NULL
    WINDOW w AS (PARTITION BY vehicle_id ORDER BY claim_date, claim_id NULLS FIRST)
)
SELECT vehicle_id, claim_id, claim_date, dealer_id, optional_skipped, previous_claim_id, previous_claim_date,
       previous_dealer_id, previous_optional_skipped,
       date_diff('day', previous_claim_date::DATE, claim_date::DATE)::INTEGER AS days_since_previous
FROM visits
WHERE visit > 1 AND date_diff('day', previous_claim_date::DATE, claim_date::DATE) <= 90"""
