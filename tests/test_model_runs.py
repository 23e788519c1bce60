"""The model jobs from stored lines to results, with few and small trees."""

import pytest
from pyspark.sql import functions as F

from skiplens.ml import runs as R
from skiplens.plans.flat import flat_tables
from skiplens.plans.routes import run_load_repair_export
from skiplens.session import new_run_folder
from skiplens.sources.tables import table_path

SMALL = {"random_forest": {"numTrees": 3, "maxDepth": 3}, "gradient_boosting": {"maxIter": 2, "maxDepth": 2},
         "logistic": {"maxIter": 10}}


def test_all_kinds_share_their_test_rows(spark, small_dir):
    rows = R.run_compare_claim_models(spark, small_dir, SMALL).collect()
    assert [r.model for r in rows] == ["random_forest", "gradient_boosting", "logistic"]
    assert len({(r.n_train, r.n_test, r.tn + r.fp, r.fn + r.tp) for r in rows}) == 1
    assert all(0 <= r.roc_auc <= 1 for r in rows)


@pytest.mark.parametrize("run,scored,score", [
    (R.run_score_claims, lambda t: t.claims, "skip_risk"),
    (R.run_score_jobs, lambda t: t.jobs, "skip_risk"),
    (R.run_score_lines, lambda t: t.lines.where("is_optional"), "perform_probability"),  # repeated lines stay
])
def test_every_row_gets_one_probability(spark, small_dir, run, scored, score):
    scores = run(spark, small_dir, SMALL)
    low, high, rows = scores.agg(F.min(score), F.max(score), F.count(F.lit(1))).first()
    assert 0 <= low <= high <= 1
    assert rows == scored(flat_tables(spark, small_dir)).count()


def test_requests_get_their_jobs_in_order(spark, small_dir):
    known = {r.claim_id for r in flat_tables(spark, small_dir).claims.select("claim_id").collect()}
    rows = R.run_score_hierarchy(spark, small_dir, SMALL).collect()
    assert rows and all(r.claim_id in known for r in rows)
    for r in rows:
        jobs = [j.job_id for j in r.job_predictions if j.job_id is not None]
        assert jobs == sorted(jobs)


def test_full_run_takes_paths_and_leaves_out_what_is_switched_off(spark, small_dir):
    out = f"{new_run_folder(spark, 'full')}/results"
    rows = R.full_analysis(spark, table_path(small_dir, "claim_lines"), out, charts=False, settings=SMALL).collect()
    names = {r.output for r in rows}
    assert {"claims", "model_results", "top_features"} <= names and not any(n.startswith("charts/") for n in names)


def test_export_without_a_required_column_is_refused(spark, small_dir):
    folder = new_run_folder(spark, "export")
    spark.read.parquet(table_path(small_dir, "repair_export")).drop("done").write.parquet(table_path(folder, "repair_export"))
    with pytest.raises(ValueError, match="performed"):
        run_load_repair_export(spark, folder)
