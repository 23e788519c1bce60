"""Loader edge cases, JSON documents, hot keys and plan shape."""

import os

import pytest
from pyspark.sql import functions as F

from skiplens.ml import runs as ml_runs
from skiplens.operators import hierarchy_sql as HS
from skiplens.operators import patterns_sql as PS
from skiplens.operators import nested as N
from skiplens.plans import flat
from skiplens.session import new_run_folder
from skiplens.sources.tables import read_claim_docs, read_claim_docs_json_array
from tests.oracle import assert_matches_sql


def test_json_documents_read_like_parquet(spark, small_dir):
    docs = read_claim_docs(spark, os.path.join(small_dir, "claim_docs.parquet"))
    folder = new_run_folder(spark, "docs-json")
    docs.write.json(f"{folder}/lines")
    back = read_claim_docs(spark, f"{folder}/lines", file_format="json")
    assert back.exceptAll(docs).count() == 0 and docs.exceptAll(back).count() == 0
    # A file holding one JSON array of documents.
    array_path = f"{folder}/array.json".replace("file:", "")
    rows = [r.asDict(recursive=True) for r in docs.limit(3).collect()]
    import json

    with open(array_path, "w") as fh:
        json.dump(rows, fh)
    arr = read_claim_docs_json_array(spark, array_path)
    assert arr.count() == 3
    assert N.nested_claims(arr).count() == 3


@pytest.mark.parametrize("hot", ["null_claim", "one_dealer"])
def test_hot_keys_keep_results_exact(spark, mid_dir, hot):
    """A third of the lines under one key (the null claim, or one dealer) must not change any rule."""
    lines = flat.raw_lines(spark, mid_dir)
    third = (F.xxhash64("line_seq") % 3) == 0
    if hot == "null_claim":
        lines = lines.withColumn("claim_id", F.when(third, F.lit(None)).otherwise(F.col("claim_id")))
    else:
        lines = lines.withColumn("dealer_id", F.when(third, F.lit("DLR00001")).otherwise(F.col("dealer_id")))
    folder = new_run_folder(spark, f"hot-{hot}")
    lines.write.parquet(f"{folder}/claim_lines.parquet")
    local = folder.replace("file:", "")
    for run, sql, keys in [
        (flat.run_claim_features, HS.CLAIM_FEATURES_SQL, ["claim_id"]),
        (flat.run_line_context, HS.LINE_CONTEXT_SQL, None),
        (flat.run_skip_patterns, PS.SKIP_PATTERNS_SQL, ["campaign_code", "labor_code", "labor_description"]),
        (flat.run_dealer_patterns, PS.DEALER_PATTERNS_SQL, ["dealer_id"]),
        (flat.run_summary_statistics, PS.SUMMARY_STATISTICS_SQL, None),
    ]:
        assert_matches_sql(run(spark, local), sql, local, keys)


PLAN_CHECKED = [
    flat.run_claim_features, flat.run_line_context, flat.run_skip_patterns, flat.run_dealer_patterns,
    flat.run_summary_statistics, flat.run_key_findings, flat.run_profile_categorical, flat.run_derived_features,
    flat.run_dealer_campaign_skip, flat.run_lookup_requests, flat.run_campaign_completion,
]


@pytest.mark.parametrize("run", PLAN_CHECKED, ids=[r.__name__ for r in PLAN_CHECKED])
def test_plans_stay_in_the_jvm(spark, small_dir, run):
    plan = run(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("run,scans", [(flat.run_skip_rate_box, 0), (flat.run_key_findings, 1), (ml_runs.run_accuracy, 2)],
                         ids=["skip_rate_box", "key_findings", "accuracy"])
def test_results_do_not_roll_up_again(spark, small_dir, run, scans):
    """Beyond what is already computed, a result reads the lines at most this often."""
    plan = run(spark, small_dir)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan parquet") <= scans


def test_rollups_combine_before_the_shuffle(spark, small_dir):
    plan = flat.flat_tables(spark, small_dir).claims._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("partial_") >= 2 and "SinglePartition" not in plan
