"""Fit, evaluate, save and apply the level classifiers with MLlib.

One trainer serves all three levels: it takes a training table, a level spec
and a model kind, splits the rows with the seeded stratified holdout, fits a
``VectorAssembler`` + classifier pipeline on the train rows only and
evaluates on both sides.  Fitting is MLlib's distributed training: executors
aggregate split statistics and the driver only picks the splits.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skiplens.functions.rates import risk_band
from skiplens.ml.datasets import LevelSpec, class_counts, stratified_split
from skiplens.ml.metrics import roc_auc

MODEL_KINDS = ("random_forest", "gradient_boosting", "logistic")

# Default settings of each model kind.
RANDOM_FOREST = {"numTrees": 100, "maxDepth": 10, "seed": 42}
GRADIENT_BOOSTING = {"maxIter": 100, "maxDepth": 5, "stepSize": 0.1, "seed": 42}
LOGISTIC = {"maxIter": 1000}
# Execution settings of the tree learners: they change how the work is batched, not the fitted trees.
# Caching node ids avoids re-walking deep trees for every row at each level; a larger memory budget
# lets one pass over the data split more nodes.
TREE_EXECUTION = {"cacheNodeIds": True, "maxMemoryInMB": 1024}
# A forest of depth 10 would write every row's node ids of all trees to the checkpoint folder before its last level.
FOREST_EXECUTION = {**TREE_EXECUTION, "checkpointInterval": -1}

RESULT_COLUMNS = ["level", "model", "n_train", "n_test", "train_score", "test_score", "roc_auc",
                  "tn", "fp", "fn", "tp"]


def make_estimator(kind: str, n_train: int, overrides: dict | None = None):
    """The classifier of a model kind, reading ``features`` and ``label``.

    'logistic' is L2-penalised with strength C = 1 on unscaled features: over
    n training rows that is ``regParam`` 1/n with no standardisation.
    """
    extra = dict(overrides or {})
    if kind == "random_forest":
        return RandomForestClassifier(featuresCol="features", labelCol="label", featureSubsetStrategy="sqrt",
                                      **{**RANDOM_FOREST, **FOREST_EXECUTION, **extra})
    if kind == "gradient_boosting":
        return GBTClassifier(featuresCol="features", labelCol="label",
                             **{**GRADIENT_BOOSTING, **TREE_EXECUTION, **extra})
    if kind == "logistic":
        return LogisticRegression(featuresCol="features", labelCol="label", elasticNetParam=0.0,
                                  regParam=1.0 / max(n_train, 1), standardization=False, fitIntercept=True,
                                  **{**LOGISTIC, **extra})
    raise ValueError(f"unknown model kind {kind!r}; expected one of {', '.join(MODEL_KINDS)}")


def _features_as_double(df: DataFrame, spec: LevelSpec) -> DataFrame:
    others = [c for c in df.columns if c not in spec.features and c != "label"]
    return df.select(*others, F.col("label").cast("double").alias("label"),
                     *[F.col(c).cast("double").alias(c) for c in spec.features])


def fit_pipeline(train: DataFrame, spec: LevelSpec, kind: str, overrides: dict | None = None) -> PipelineModel:
    """Fit assembler + classifier on ``train``; a single-class label is an error raised before fitting."""
    counts = class_counts(train)
    if len([c for c, n in counts.items() if n > 0]) < 2:
        raise ValueError(f"{spec.level} label has a single class in the training rows ({counts}); "
                         "a classifier cannot be fitted")
    n_train = sum(counts.values())
    assembler = VectorAssembler(inputCols=list(spec.features), outputCol="features", handleInvalid="keep")
    pipeline = Pipeline(stages=[assembler, make_estimator(kind, n_train, overrides)])
    return pipeline.fit(_features_as_double(train, spec))


def score(model: PipelineModel, df: DataFrame, spec: LevelSpec, out: str = "probability_1") -> DataFrame:
    """Rows of ``df`` with the model's probability of class 1 in ``out``."""
    scored = model.transform(_features_as_double(df, spec))
    keep = [c for c in df.columns if c not in spec.features and c != "label"]
    return scored.select(*keep, F.col("label").cast("int").alias("label"),
                         vector_to_array("probability")[1].alias(out))


def evaluate(scored: DataFrame, level: str, kind: str, prob: str = "probability_1") -> DataFrame:
    """One result row: sizes, train and test accuracy, exact test AUC and the test confusion counts.

    The predicted class is 1 when its probability is above 0.5.
    """
    pred = (F.col(prob) > 0.5).cast("int")
    test = F.col("split") == "test"
    auc = roc_auc(scored.where(test), score=prob).select("auc").scalar()
    counts = scored.agg(
        F.count_if(~test).alias("n_train"),
        F.count_if(test).alias("n_test"),
        F.count_if(~test & (pred == F.col("label"))).alias("_ok_train"),
        F.count_if(test & (pred == F.col("label"))).alias("_ok_test"),
        F.count_if(test & (F.col("label") == 0) & (pred == 0)).alias("tn"),
        F.count_if(test & (F.col("label") == 0) & (pred == 1)).alias("fp"),
        F.count_if(test & (F.col("label") == 1) & (pred == 0)).alias("fn"),
        F.count_if(test & (F.col("label") == 1) & (pred == 1)).alias("tp"),
    )
    return counts.select(
        F.lit(level).alias("level"), F.lit(kind).alias("model"), "n_train", "n_test",
        F.try_divide(F.col("_ok_train").cast("double"), F.col("n_train").cast("double")).alias("train_score"),
        F.try_divide(F.col("_ok_test").cast("double"), F.col("n_test").cast("double")).alias("test_score"),
        auc.alias("roc_auc"), "tn", "fp", "fn", "tp",
    )


# Tree ensembles draw their samples per partition, so the layout of the rows is part of a model's definition.
TRAINING_PARTITIONS = 16


def training_partitions(rows: int) -> int:
    """How many partitions ``rows`` training rows are laid out in.

    A task holds the rows of its partition in memory and sends one histogram
    for every tree node.  The count grows with the root of the rows, so that
    neither the rows of a task nor all histograms together grow as fast as the
    input: 32 partitions for 1.5 million rows, 256 for 100 million.
    """
    return max(TRAINING_PARTITIONS, math.isqrt(rows // 1500))


def spread(df: DataFrame, spec: LevelSpec) -> DataFrame:
    """Lay the rows out the same way whatever machine or files they come from.

    They are hashed on their keys into :func:`training_partitions` partitions
    and sorted within each, so equal rows and seeds give equal models.
    """
    return df.repartition(training_partitions(df.count()), *spec.keys).sortWithinPartitions(*spec.keys)


@dataclass
class TrainedLevel:
    """A fitted level model with its evaluation row and where it was saved."""

    spec: LevelSpec
    kind: str
    model: PipelineModel
    result: DataFrame
    path: str | None


def train_level(training: DataFrame, spec: LevelSpec, kind: str = "random_forest", test_size: float = 0.2,
                seed: int = 42, overrides: dict | None = None, save_to: str | None = None,
                split: DataFrame | None = None) -> TrainedLevel:
    """Split, fit on the train rows only, evaluate, and optionally save the fitted pipeline.

    ``split`` may pass an already split table so several model kinds share the
    identical train and test rows.
    """
    if kind not in MODEL_KINDS:
        raise ValueError(f"unknown model kind {kind!r}; expected one of {', '.join(MODEL_KINDS)}")
    if split is None:
        split = spread(stratified_split(training, list(spec.keys), test_size, seed), spec).checkpoint(eager=True)
    model = fit_pipeline(split.where(F.col("split") == "train"), spec, kind, overrides)
    scored = score(model, split, spec).checkpoint(eager=True)
    result = evaluate(scored, spec.level, kind)
    if save_to:
        model.write().save(save_to)
    return TrainedLevel(spec, kind, model, result, save_to)


def load_model(path: str) -> PipelineModel:
    """A saved pipeline; a missing model is an error, so scoring never runs untrained."""
    try:
        return PipelineModel.load(path)
    except Exception as err:
        raise ValueError(f"no trained model at {path}; train the level before scoring") from err


def feature_importance(trained: list[TrainedLevel]) -> DataFrame:
    """(level, feature, importance, rank) for every tree model; importances sum to 1 per level.

    The importances are a vector of one number per feature held by the fitted
    model in the driver, so the table is built from it directly.
    """
    rows = []
    for t in trained:
        stage = t.model.stages[-1]
        if not hasattr(stage, "featureImportances"):
            continue
        weights = stage.featureImportances.toArray().tolist()
        rows += [(t.spec.level, name, float(w)) for name, w in zip(t.spec.features, weights)]
    spark = SparkSession.getActiveSession()
    table = spark.createDataFrame(rows, "level string, feature string, importance double")
    order = Window.partitionBy("level").orderBy(F.desc("importance"), F.asc("feature"))
    return table.withColumn("rank", F.row_number().over(order).cast("int"))


# Rows of all folds that are fitted at the same time; each fit keeps its rows in memory.
ROWS_FITTED_AT_ONCE = 5_000_000


def cross_validate(training: DataFrame, spec: LevelSpec, folds: int = 5, kind: str = "random_forest",
                   overrides: dict | None = None) -> DataFrame:
    """Per fold: test size and exact AUC of a model fitted on the other folds, with mean and std.

    Folds of small tables are fitted side by side, as one fit alone leaves
    cores idle between its many short stages.
    """
    from skiplens.ml.datasets import cv_folds

    dealt = spread(cv_folds(training, list(spec.keys), folds), spec).checkpoint(eager=True)

    def fit_fold(k: int) -> DataFrame:
        model = fit_pipeline(dealt.where(F.col("fold") != k), spec, kind, overrides)
        held = score(model, dealt.where(F.col("fold") == k), spec)
        row = roc_auc(held, score="probability_1").select(
            F.lit(spec.level).alias("level"), F.lit(k).alias("fold"),
            (F.col("n_pos") + F.col("n_neg")).alias("n_test"), F.col("auc").alias("fold_auc"))
        return row.checkpoint(eager=True)

    at_once = max(1, min(folds, ROWS_FITTED_AT_ONCE // max(dealt.count(), 1)))
    with ThreadPool(at_once) as pool:
        rows = pool.map(inheritable_thread_target(training.sparkSession)(fit_fold), range(folds), chunksize=1)
    per_fold = reduce(DataFrame.unionByName, rows)
    summary = per_fold.agg(F.avg("fold_auc").alias("mean_roc_auc"), F.stddev_pop("fold_auc").alias("std_roc_auc"))
    return per_fold.select(
        "level", "fold", "n_test", "fold_auc",
        summary.select("mean_roc_auc").scalar().alias("mean_roc_auc"),
        summary.select("std_roc_auc").scalar().alias("std_roc_auc"),
    )


def hierarchy_scores(requests: DataFrame, claim_scores: DataFrame, job_scores: DataFrame) -> DataFrame:
    """Per request of a known claim: claim skip risk, risk band, and each job's skip risk by job id.

    Only jobs of requested claims are gathered, and a claim's job list is
    bounded by its own jobs.  Requests of unknown claims are left out.
    """
    asked = requests.where(F.col("claim_id").isNotNull())
    wanted = asked.select("claim_id").distinct()
    jobs = job_scores.join(wanted, "claim_id", "left_semi").groupBy("claim_id").agg(
        F.array_sort(F.collect_list(F.struct("job_id", "skip_risk"))).alias("job_predictions"))
    claims = claim_scores.select("claim_id", F.col("skip_risk").alias("claim_level_skip_risk"))
    found = asked.join(claims, "claim_id").join(jobs, "claim_id", "left")
    return found.select(
        "request_id", "claim_id", "claim_level_skip_risk",
        risk_band("claim_level_skip_risk").alias("interpretation"),
        F.coalesce(F.col("job_predictions"),
                   F.array().cast("array<struct<job_id:string,skip_risk:double>>")).alias("job_predictions"),
    )


def unknown_claim_requests(requests: DataFrame, claim_scores: DataFrame) -> DataFrame:
    """Requests whose claim id matches no scored claim (null ids included)."""
    known = claim_scores.select("claim_id").where(F.col("claim_id").isNotNull())
    return requests.join(known, "claim_id", "left_anti").select("request_id", "claim_id")
