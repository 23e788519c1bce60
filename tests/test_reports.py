"""Chart tables, drill-downs, validation, profiles and preparation against their SQL statements."""

import pytest

from skiplens.operators import prepare_sql as PR
from skiplens.operators import quality_sql as QS
from skiplens.operators import reports_sql as RS
from skiplens.plans import flat as R
from tests.oracle import assert_matches_sql, duck

CASES = [
    (R.run_claims_with_optional, __import__("skiplens.operators.hierarchy_sql", fromlist=["x"]).CLAIMS_WITH_OPTIONAL_SQL, ["claim_id"]),
    (R.run_job_skip_vs_cost, __import__("skiplens.operators.hierarchy_sql", fromlist=["x"]).JOB_SKIP_VS_COST_SQL, ["claim_id", "job_id"]),
    (R.run_campaign_stats, RS.CAMPAIGN_STATS_SQL, ["campaign_code"]),
    (R.run_monthly_trends, RS.MONTHLY_TRENDS_SQL, ["month"]),
    (R.run_dealer_monthly_trends, RS.DEALER_MONTHLY_TRENDS_SQL, ["dealer_id", "month"]),
    (R.run_vehicle_claim_history, RS.VEHICLE_CLAIM_HISTORY_SQL, ["vehicle_id"]),
    (R.run_claim_histograms, RS.CLAIM_HISTOGRAMS_SQL, ["chart", "bin"]),
    (R.run_skip_rate_box, RS.SKIP_RATE_BOX_SQL, None),
    (R.run_top_skipped_codes, RS.TOP_SKIPPED_CODES_SQL, ["rank"]),
    (R.run_top_dealers, RS.TOP_DEALERS_SQL, ["rank"]),
    (R.run_top_combinations, RS.TOP_COMBINATIONS_SQL, ["rank"]),
    (R.run_top_campaigns, RS.TOP_CAMPAIGNS_SQL, ["rank"]),
    (R.run_executive_summary, RS.EXECUTIVE_SUMMARY_SQL, ["panel", "item"]),
    (R.run_dealer_campaign_skip, RS.DEALER_CAMPAIGN_SKIP_SQL, ["dealer_id", "campaign_code"]),
    (R.run_labor_code_costs, RS.LABOR_CODE_COSTS_SQL, ["campaign_code", "labor_code"]),
    (R.run_lookup_requests, RS.LOOKUP_REQUESTS_SQL, ["request_id"]),
    (R.run_campaign_completion, RS.CAMPAIGN_COMPLETION_SQL, ["campaign_code"]),
    (R.run_dealer_id_variants, RS.DEALER_ID_VARIANTS_SQL, ["dealer_id"]),
    (R.run_late_line_share, RS.LATE_LINE_SHARE_SQL, ["load_month"]),
    (R.run_repeat_visits, RS.REPEAT_VISITS_SQL, ["claim_id"]),
    (R.run_validate_lines, QS.VALIDATE_LINES_SQL, ["column_name"]),
    (R.run_validation_summary, QS.VALIDATION_SUMMARY_SQL, None),
    (R.run_flag_text_counts, QS.FLAG_TEXT_COUNTS_SQL, ["column_name"]),
    (R.run_profile_columns, QS.PROFILE_COLUMNS_SQL, ["table_name", "column_name"]),
    (R.run_profile_numeric, QS.PROFILE_NUMERIC_SQL, ["column_name"]),
    (R.run_profile_categorical, QS.PROFILE_CATEGORICAL_SQL, ["column_name", "rank"]),
    (R.run_derived_features, PR.DERIVED_FEATURES_SQL, None),
    (R.run_split_by_date, PR.SPLIT_BY_DATE_SQL, None),
    (R.run_filter_campaigns, PR.FILTER_CAMPAIGNS_SQL, None),
    (R.run_filter_dealers, PR.FILTER_DEALERS_SQL, None),
]


@pytest.mark.parametrize("run,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small_dir, run, sql, keys):
    assert_matches_sql(run(spark, small_dir), sql, small_dir, keys)


def test_approx_distinct_within_five_percent(spark, mid_dir):
    got = R.run_approx_distinct_counts(spark, mid_dir).collect()[0].asDict()
    exact = duck(mid_dir).execute(
        "SELECT count(DISTINCT claim_id), count(DISTINCT vehicle_id), count(DISTINCT dealer_id), "
        "count(DISTINCT campaign_code), count(DISTINCT labor_code) FROM claim_lines").fetchone()
    for name, want in zip(["claims", "vehicles", "dealers", "campaigns", "labor_codes"], exact):
        assert abs(got[f"unique_{name}"] - want) <= 0.05 * want


def test_approx_profile_quartiles_within_rank_tolerance(spark, mid_dir):
    approx = {r["column_name"]: r for r in R.run_approx_profile_numeric(spark, mid_dir).collect()}
    exact = {r["column_name"]: r for r in R.run_profile_numeric(spark, mid_dir).collect()}
    con = duck(mid_dir)
    for col, row in approx.items():
        for stat in ["count", "mean", "std", "min", "max"]:
            assert row[stat] == pytest.approx(exact[col][stat], rel=1e-9, abs=1e-9)
        n = row["count"]
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            below, equal = con.execute(
                f"SELECT count(*) FILTER (WHERE {col} < ?), count(*) FILTER (WHERE {col} = ?) FROM claim_lines",
                [row[name], row[name]]).fetchone()
            target = q * (n - 1)
            assert equal > 0
            # Some rank of the value lies within 1% of n of the target position.
            assert below - 0.01 * n <= target <= below + equal - 1 + 0.01 * n


def test_profile_columns_counts(spark, small_dir):
    rows = R.run_profile_columns(spark, small_dir).collect()
    con = duck(small_dir)
    tables = {r["table_name"] for r in rows}
    assert tables == {"claim_lines", "claim_docs", "repair_export", "claim_requests"}
    for r in rows:
        total, nulls = con.execute(
            f"SELECT count(*), count(*) FILTER (WHERE \"{r['column_name']}\" IS NULL) FROM {r['table_name']}"
        ).fetchone()
        assert (r["row_count"], r["null_count"]) == (total, nulls)
    docs = [r for r in rows if r["table_name"] == "claim_docs" and r["column_name"] == "claim_jobs"][0]
    assert docs["data_type"].startswith("array<struct<job_id:string")


@pytest.mark.parametrize("run,sql,keys", [
    (R.run_campaign_completion, RS.CAMPAIGN_COMPLETION_SQL, ["campaign_code"]),
    (R.run_dealer_id_variants, RS.DEALER_ID_VARIANTS_SQL, ["dealer_id"]),
    (R.run_late_line_share, RS.LATE_LINE_SHARE_SQL, ["load_month"]),
    (R.run_repeat_visits, RS.REPEAT_VISITS_SQL, ["claim_id"]),
], ids=["campaign_completion", "dealer_id_variants", "late_line_share", "repeat_visits"])
def test_added_drilldowns_on_odd_rows(spark, run, sql, keys):
    import os

    from tests.conftest import data_root

    odd = os.path.join(data_root(), "odd")
    assert_matches_sql(run(spark, odd), sql, odd, keys)
