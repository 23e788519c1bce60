"""Dictionaries, training tables, splits, metrics and the level models."""

import pytest
from pyspark.sql import functions as F

from skiplens.ml import datasets as D
from skiplens.ml import datasets_sql as DS
from skiplens.ml import metrics_sql as MS
from skiplens.ml import models as MD
from skiplens.ml import runs as R
from skiplens.operators.ranking import holdout_size, largest_remainder_quotas
from tests.oracle import assert_matches_sql

CASES = [
    (R.run_encode_categories, DS.ENCODE_CATEGORIES_SQL, ["column_name", "value"]),
    (R.run_claim_training_set, DS.CLAIM_TRAINING_SET_SQL, ["claim_id"]),
    (R.run_job_training_set, DS.JOB_TRAINING_SET_SQL, ["claim_id", "job_id"]),
    (R.run_line_training_set, DS.LINE_TRAINING_SET_SQL, None),
    (R.run_label_balance, DS.LABEL_BALANCE_SQL, ["level", "label"]),
    (R.run_accuracy, MS.ACCURACY_SQL, None),
    (R.run_confusion_matrix, MS.CONFUSION_MATRIX_SQL, ["actual", "predicted"]),
    (R.run_classification_report, MS.CLASSIFICATION_REPORT_SQL, ["class"]),
    (R.run_roc_auc, MS.ROC_AUC_SQL, None),
]


@pytest.mark.parametrize("run,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small_dir, run, sql, keys):
    assert_matches_sql(run(spark, small_dir), sql, small_dir, keys)


def test_claim_labels_follow_the_chosen_measure_and_threshold(spark, small_dir):
    from skiplens.plans.flat import flat_tables

    tables = flat_tables(spark, small_dir)
    got = D.claim_training_set(tables, D.encode_categories(tables), target="total_cost", threshold=500.0)
    want = {r.claim_id: int(r.total_cost > 500.0) for r in tables.claims.select("claim_id", "total_cost").collect()}
    assert {r.claim_id: r.label for r in got.collect()} == want and len(set(want.values())) == 2


def test_quotas_and_holdout_size():
    assert holdout_size(10, 0.2) == 2
    assert holdout_size(11, 0.2) == 3
    assert holdout_size(15, 0.2) == 3
    assert largest_remainder_quotas({0: 7, 1: 4}, 3) == {0: 2, 1: 1}
    assert sum(largest_remainder_quotas({0: 923, 1: 877}, 360).values()) == 360


def test_stratified_split_sizes_and_determinism(spark, small_dir):
    rows = R.run_stratified_split(spark, small_dir).collect()
    n = len(rows)
    test = [r for r in rows if r["split"] == "test"]
    assert len(test) == holdout_size(n, 0.2)
    counts = {}
    for r in rows:
        counts[r["label"]] = counts.get(r["label"], 0) + 1
    quotas = largest_remainder_quotas(counts, len(test))
    for label, q in quotas.items():
        assert sum(1 for r in test if r["label"] == label) == q
    again = {r["claim_id"] for r in R.run_stratified_split(spark, small_dir).collect() if r["split"] == "test"}
    assert again == {r["claim_id"] for r in test}


def test_split_does_not_depend_on_partitioning(spark):
    # Made-up rows: 200 keys, every third one positive.
    df = spark.createDataFrame([(f"k{i:03d}", int(i % 3 == 0)) for i in range(200)], "key string, label int")
    a = {r.key for r in D.stratified_split(df.repartition(1), ["key"]).where("split = 'test'").collect()}
    b = {r.key for r in D.stratified_split(df.repartition(7), ["key"]).where("split = 'test'").collect()}
    assert a == b and len(a) == 40


def test_cv_folds_are_consecutive_and_even(spark):
    # Made-up rows: 23 keys of class 0 and 12 of class 1.
    df = spark.createDataFrame([(f"k{i:02d}", int(i >= 23)) for i in range(35)], "key string, label int")
    rows = D.cv_folds(df, ["key"], 5).orderBy("key").collect()
    zeros = [r.fold for r in rows if r.label == 0]
    ones = [r.fold for r in rows if r.label == 1]
    assert zeros == sorted(zeros) and [zeros.count(k) for k in range(5)] == [5, 5, 5, 4, 4]
    assert ones == sorted(ones) and [ones.count(k) for k in range(5)] == [3, 3, 2, 2, 2]


def test_folds_of_small_tables_are_fitted_side_by_side(spark, monkeypatch):
    from threading import Barrier

    both_started, fit = Barrier(2, timeout=60), MD.fit_pipeline
    monkeypatch.setattr(MD, "fit_pipeline", lambda *args: both_started.wait() >= 0 and fit(*args))
    # Made-up claims: the label is 1 exactly when the number of jobs is odd.
    rows = [(f"c{i:02d}", i % 2, *[float(i % 2)] * 10) for i in range(40)]
    df = spark.createDataFrame(rows, "claim_id string, label int, " + ", ".join(f"{c} double" for c in D.CLAIM_LEVEL.features))
    got = MD.cross_validate(df, D.CLAIM_LEVEL, folds=2, overrides={"numTrees": 2, "maxDepth": 2}).orderBy("fold").collect()
    assert [(r.fold, r.n_test, r.fold_auc, r.mean_roc_auc) for r in got] == [(0, 20, 1.0, 1.0), (1, 20, 1.0, 1.0)]


def test_auc_matches_brute_force_with_ties(spark):
    from skiplens.ml.metrics import roc_auc

    # Made-up scores with ties across classes.
    data = [(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1), (1, 0.1), (0, 0.7), (1, 0.7), (0, 0.2)]
    got = roc_auc(spark.createDataFrame(data, "label int, score double")).collect()[0]
    pos = [s for l, s in data if l == 1]
    neg = [s for l, s in data if l == 0]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    assert got["auc"] == pytest.approx(wins / (len(pos) * len(neg)))
    single = roc_auc(spark.createDataFrame([(1, 0.3), (1, 0.4)], "label int, score double")).collect()[0]
    assert single["auc"] is None and single["n_neg"] == 0


def test_unknown_model_kind_and_single_class(spark):
    with pytest.raises(ValueError, match="unknown model kind"):
        MD.make_estimator("svm", 10)
    # Made-up training rows with one class only.
    rows = spark.createDataFrame([(f"c{i}", 1, *[float(i)] * 10) for i in range(20)],
                                 "claim_id string, label int, " + ", ".join(f"{c} double" for c in D.CLAIM_LEVEL.features))
    with pytest.raises(ValueError, match="single class"):
        MD.fit_pipeline(rows, D.CLAIM_LEVEL, "random_forest")


def test_forests_write_no_node_ids_but_boosting_cuts_its_lineage(spark):
    assert MD.make_estimator("random_forest", 10).getCheckpointInterval() == -1
    assert MD.make_estimator("gradient_boosting", 10).getCheckpointInterval() > 0


def test_planted_signal_is_recovered_and_scores_are_probabilities(spark):
    # Made-up claims: the label is 1 exactly when mileage is above 50,000.
    rows = [(f"c{i:04d}", int(i * 97 % 1000 > 500), *[float(i % 7)] * 2, float(i * 97 % 1000 * 100), *[0.0] * 7)
            for i in range(600)]
    cols = ["campaign_count", "total_labor_codes", "mileage", "vehicle_year", "avg_labor_codes_per_job",
            "has_multiple_campaigns", "high_complexity", "dealer_id_encoded", "vehicle_make_encoded",
            "vehicle_model_encoded"]
    df = spark.createDataFrame(rows, "claim_id string, label int, " + ", ".join(f"{c} double" for c in cols))
    trained = MD.train_level(df, D.CLAIM_LEVEL, "random_forest", overrides={"numTrees": 10, "maxDepth": 4})
    result = trained.result.collect()[0]
    assert result["roc_auc"] > 0.95
    assert result["tn"] + result["fp"] + result["fn"] + result["tp"] == result["n_test"] == 120
    probs = MD.score(trained.model, df, D.CLAIM_LEVEL).agg(F.min("probability_1"), F.max("probability_1")).first()
    assert 0.0 <= probs[0] <= probs[1] <= 1.0
    importance = MD.feature_importance([trained]).collect()
    assert sum(r.importance for r in importance) == pytest.approx(1.0)
    assert [r.feature for r in importance if r["rank"] == 1] == ["mileage"]


def test_scoring_without_model_fails(spark, tmp_path):
    with pytest.raises(ValueError, match="no trained model"):
        MD.load_model(str(tmp_path / "missing"))
