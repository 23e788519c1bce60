"""Nested documents, the text export, appends and the CSV export."""

import os

import pytest

from skiplens.operators import nested_sql as NS
from skiplens.plans import flat, routes
from tests.conftest import data_root
from tests.oracle import assert_matches_sql

CASES = [
    (routes.run_nested_lines, NS.NESTED_LINES_SQL),
    (routes.run_nested_jobs, NS.NESTED_JOBS_SQL),
    (routes.run_nested_claims, NS.NESTED_CLAIMS_SQL),
    (routes.run_load_repair_export, NS.LOAD_REPAIR_EXPORT_SQL),
    (routes.run_append_claims, NS.APPEND_CLAIMS_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small_dir, run, sql):
    assert_matches_sql(run(spark, small_dir), sql, small_dir)


def test_export_lines_reports_rows(spark, small_dir):
    from skiplens.operators.quality_sql import EXPORT_LINES_SQL

    assert_matches_sql(routes.run_export_lines(spark, small_dir), EXPORT_LINES_SQL, small_dir)


def test_quick_analysis_returns_key_findings(spark, small_dir):
    from skiplens.operators.patterns_sql import KEY_FINDINGS_SQL

    assert_matches_sql(routes.run_quick_analysis(spark, small_dir), KEY_FINDINGS_SQL, small_dir)


def test_docs_quick_analysis_returns_key_findings(spark, small_dir):
    assert_matches_sql(routes.run_docs_quick_analysis(spark, small_dir), NS.DOCS_KEY_FINDINGS_SQL, small_dir)


def test_quick_analysis_names_missing_columns(spark, tmp_path):
    lines = flat.flat_lines(spark, os.path.join(data_root(), "sf0.001")).drop("performed", "job_id")
    src = str(tmp_path / "lines.parquet")
    lines.write.parquet(src)
    from skiplens.plans.analysis import quick_analysis

    with pytest.raises(ValueError, match="job_id, performed"):
        quick_analysis(spark, src, str(tmp_path / "out"))


def test_quick_analysis_writes_exact_tables(spark, small_dir, tmp_path):
    from skiplens.operators import hierarchy_sql as HS
    from skiplens.operators import patterns_sql as PS
    from skiplens.plans.analysis import quick_analysis

    out = str(tmp_path / "run")
    quick_analysis(spark, os.path.join(small_dir, "claim_lines.parquet"), out)
    for table, sql in [("jobs", HS.JOB_ROLLUP_SQL), ("claims", HS.CLAIM_ROLLUP_SQL),
                       ("claim_features", HS.CLAIM_FEATURES_SQL), ("skip_patterns", PS.SKIP_PATTERNS_SQL),
                       ("dealer_patterns", PS.DEALER_PATTERNS_SQL),
                       ("campaign_combinations", PS.CAMPAIGN_COMBINATIONS_SQL),
                       ("summary_statistics", PS.SUMMARY_STATISTICS_SQL)]:
        assert_matches_sql(spark.read.parquet(f"{out}/{table}"), sql, small_dir)
