"""The flat-route rollups and pattern reports against their SQL statements."""

import pytest

from skiplens.operators import hierarchy_sql as HS
from skiplens.operators import patterns_sql as PS
from skiplens.plans import flat as R
from tests.oracle import assert_matches_sql

CASES = [
    (R.run_normalize_lines, HS.NORMALIZED_LINES_SQL, None),
    (R.run_job_rollup, HS.JOB_ROLLUP_SQL, ["claim_id", "job_id"]),
    (R.run_claim_rollup, HS.CLAIM_ROLLUP_SQL, ["claim_id"]),
    (R.run_claim_campaign_set, HS.CLAIM_CAMPAIGN_SET_SQL, ["claim_id"]),
    (R.run_claim_job_spread, HS.CLAIM_JOB_SPREAD_SQL, ["claim_id"]),
    (R.run_claim_rates, HS.CLAIM_RATES_SQL, ["claim_id"]),
    (R.run_complexity_flags, HS.COMPLEXITY_FLAGS_SQL, ["claim_id"]),
    (R.run_claim_features, HS.CLAIM_FEATURES_SQL, ["claim_id"]),
    (R.run_line_context, HS.LINE_CONTEXT_SQL, None),
    (R.run_optional_lines, PS.OPTIONAL_LINES_SQL, None),
    (R.run_skip_patterns, PS.SKIP_PATTERNS_SQL, ["campaign_code", "labor_code", "labor_description"]),
    (R.run_dealer_patterns, PS.DEALER_PATTERNS_SQL, ["dealer_id"]),
    (R.run_campaign_combinations, PS.CAMPAIGN_COMBINATIONS_SQL, ["campaign_combination"]),
    (R.run_summary_statistics, PS.SUMMARY_STATISTICS_SQL, None),
    (R.run_key_findings, PS.KEY_FINDINGS_SQL, None),
    (R.run_pattern_overview, PS.PATTERN_OVERVIEW_SQL, ["report"]),
]


@pytest.mark.parametrize("run,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small_dir, run, sql, keys):
    assert_matches_sql(run(spark, small_dir), sql, small_dir, keys)
