"""Plain SQL statements of the line preparation jobs, for checking the Spark jobs (run on DuckDB)."""

from skiplens.operators.hierarchy_sql import FLAT_CLAIM_TABLES_SQL

DERIVED_FEATURES_SQL = FLAT_CLAIM_TABLES_SQL + """,
per_claim AS (
    SELECT claim_id, count(DISTINCT job_id) AS n_jobs, count(labor_code) AS n_labor_codes
    FROM lines WHERE claim_id IS NOT NULL GROUP BY claim_id
)
SELECT l.*, year(l.claim_date)::INTEGER AS claim_year, month(l.claim_date)::INTEGER AS claim_month,
       quarter(l.claim_date)::INTEGER AS claim_quarter, (isodow(l.claim_date) - 1)::INTEGER AS claim_dayofweek,
       isodow(l.claim_date) >= 6 AS claim_is_weekend,
       (year(l.claim_date) - l.vehicle_year)::INTEGER AS vehicle_age,
       l.labor_cost + l.parts_cost AS line_total_cost, p.n_jobs, p.n_labor_codes
FROM lines l LEFT JOIN per_claim p ON l.claim_id = p.claim_id"""

SPLIT_BY_DATE_SQL = FLAT_CLAIM_TABLES_SQL + """
SELECT line_seq, claim_id, claim_date,
       CASE WHEN claim_date <= TIMESTAMP '2024-06-30 00:00:00' THEN 'train'
            WHEN claim_date <= TIMESTAMP '2024-09-30 00:00:00' THEN 'val' ELSE 'test' END AS split
FROM lines WHERE claim_date IS NOT NULL"""

# The ten campaigns with the most jobs and the ten dealers with the most claims,
# the lists the sample filter runs keep.
_BUSIEST_SQL = """,
busiest_campaigns AS (
    SELECT campaign_code FROM jobs WHERE campaign_code IS NOT NULL
    GROUP BY campaign_code ORDER BY count(*) DESC, campaign_code LIMIT 10
),
busiest_dealers AS (
    SELECT dealer_id FROM claims WHERE dealer_id IS NOT NULL
    GROUP BY dealer_id ORDER BY count(*) DESC, dealer_id LIMIT 10
)
"""

FILTER_CAMPAIGNS_SQL = FLAT_CLAIM_TABLES_SQL + _BUSIEST_SQL + """
SELECT * FROM lines WHERE campaign_code IN (SELECT campaign_code FROM busiest_campaigns)"""

FILTER_DEALERS_SQL = FLAT_CLAIM_TABLES_SQL + _BUSIEST_SQL + """
SELECT * FROM lines WHERE dealer_id IN (SELECT dealer_id FROM busiest_dealers)"""
