"""Models of single dealers beside the model that all dealers share.

Most dealers have few claims and one may have a third of all, so neither a task
nor a Spark job per dealer fits.  Logistic models of all dealers are therefore
fitted side by side by Newton's method: each step sums loss and derivatives by
dealer in one aggregation, which combines before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiplens.ml import datasets as D
from skiplens.ml import models as MD
from skiplens.ml.runs import Settings, stored_tables
from skiplens.operators.hierarchy import ClaimTables
from skiplens.operators.ranking import positions
from skiplens.plans.flat import write_and_read
from skiplens.session import checkpointed, new_run_folder

TRAIN_END = dt.datetime(2024, 6, 30)
#: The claim level without the dealer, which is the same for all claims of a dealer.
OWN_LEVEL = replace(D.CLAIM_LEVEL, features=tuple(f for f in D.CLAIM_LEVEL.features if f != "dealer_id_encoded"))
#: Code of a dealer; null dealers share -1.
DEALER = "dealer_id_encoded"
#: A model is done when a step would lower its loss, or move its weights, by less.
SETTLED = 1e-9


def _newton_step(batches):
    """Move each dealer's weights on, given loss, gradient and second derivatives at the present ones.

    A step that made the loss worse is taken back by half.
    """
    width = len(OWN_LEVEL.features) + 1
    upper, penalty = np.triu_indices(width), np.append(np.ones(width - 1), 0.0)  # the intercept is free
    for dealers in batches:
        moved = []
        for d in dealers.itertuples(index=False):
            weights, step, sums = np.array(d.weights), np.array(d.step), np.array(d.sums)
            loss = sums[0] + penalty @ weights ** 2 / 2
            settled = False
            if loss > d.loss:
                loss, step = d.loss, step / 2
                weights, settled = weights + step, bool(np.abs(step).max() < SETTLED)
            else:
                slope, curve = sums[1:width + 1] + penalty * weights, np.diag(penalty)
                curve[upper] += sums[width + 1:]
                curve = np.triu(curve) + np.triu(curve, 1).T
                step = np.linalg.lstsq(curve, slope, rcond=None)[0]
                weights, settled = weights - step, bool(slope @ step < SETTLED)
            moved.append((getattr(d, DEALER), weights, step, loss, settled))
        yield pd.DataFrame(moved, columns=[DEALER, "weights", "step", "loss", "settled"])


def fit_logistic_models(train: DataFrame, folder: str, overrides: dict | None = None) -> DataFrame:
    """A logistic model for every dealer with both labels in ``train``, saved below ``folder``.

    Returns the dealer's code, ``means`` of its features and ``weights`` for
    features less their means, the intercept last.  The settings are those of
    the shared model: a penalty of strength 1 on unscaled features.
    """
    features, steps = OWN_LEVEL.features, {**MD.LOGISTIC, **(overrides or {})}["maxIter"]
    dealers = checkpointed(train.groupBy(DEALER).agg(
        F.array(*[F.avg(c) for c in features]).alias("means"), F.min("label").alias("low"), F.max("label").alias("high"),
    ).where("low < high").select(DEALER, "means"))
    rows = checkpointed(train.join(dealers, DEALER).select(
        DEALER, "label", *[(F.col(c) - F.col("means")[i]).alias(c) for i, c in enumerate(features)]))

    x = [F.col(c) for c in features] + [F.lit(1.0)]
    margin = sum([x[i] * F.col("weights")[i] for i in range(len(x))], F.lit(0.0))
    loss = F.log1p(F.exp(-F.abs("margin"))) + F.greatest("margin", F.lit(0.0)) - F.col("label") * F.col("margin")
    slopes = [(F.col("p") - F.col("label")) * a for a in x]
    curves = [F.col("p") * (1 - F.col("p")) * a * b for i, a in enumerate(x) for b in x[i:]]
    sums = F.array(*[F.sum(c) for c in (loss, *slopes, *curves)]).alias("sums")

    none = F.array_repeat(F.lit(0.0), len(x))
    moving = dealers.select(DEALER, none.alias("weights"), none.alias("step"), F.lit(float("inf")).alias("loss"))
    dealers.limit(0).select(DEALER, none.alias("weights")).write.parquet(f"{folder}/dealer_weights")
    schema = f"{DEALER} int, weights array<double>, step array<double>, loss double, settled boolean"
    for i in range(steps):
        at = rows.join(moving.select(DEALER, "weights"), DEALER).withColumn("margin", margin).withColumn("p", 1 / (1 + F.exp(-F.col("margin"))))
        moved = checkpointed(moving.join(at.groupBy(DEALER).agg(sums), DEALER).mapInPandas(_newton_step, schema))
        done = F.col("settled") | F.lit(i == steps - 1)
        moved.where(done).select(DEALER, "weights").write.mode("append").parquet(f"{folder}/dealer_weights")
        moving = moved.where(~done)
        if moving.isEmpty():
            break
    return write_and_read(dealers.join(train.sparkSession.read.parquet(f"{folder}/dealer_weights"), DEALER), f"{folder}/dealer_models")


def score_logistic_models(models: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` of dealers with a model, with the probability of label 1 in ``score``."""
    parts = [(F.col(c) - F.col("means")[i]) * F.col("weights")[i] for i, c in enumerate(OWN_LEVEL.features)]
    margin = sum(parts, F.col("weights")[len(parts)])
    return rows.join(models, DEALER).select(DEALER, "label", (1 / (1 + F.exp(-margin))).alias("score"))


def score_separate_models(train: DataFrame, test: DataFrame, kind: str, folder: str, overrides: dict | None = None) -> DataFrame:
    """Fit, save and apply one model after the other, for kinds that can't be fitted together; meant for tens of dealers."""
    both = train.groupBy(DEALER).agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    out = f"{folder}/dealer_scores"
    test.select(DEALER, "label", F.lit(0.0).alias("score")).limit(0).write.parquet(out)
    for (dealer,) in both.select(DEALER).orderBy(DEALER).collect():
        own = F.col(DEALER) == dealer
        model = MD.fit_pipeline(MD.spread(train.where(own), OWN_LEVEL), OWN_LEVEL, kind, overrides)
        model.write().save(f"{folder}/dealer_models/{dealer}")
        MD.score(model, test.where(own), OWN_LEVEL, "score").select(DEALER, "label", "score").write.mode("append").parquet(out)
    return train.sparkSession.read.parquet(out)


def auc_by_dealer(scored: DataFrame, name: str) -> DataFrame:
    """Exact AUC of ``score`` within each dealer in column ``name``, ties one half; null unless both labels occur."""
    counted = scored.groupBy(DEALER, "score").agg(F.count_if(F.col("label") == 1).alias("_pos"), F.count_if(F.col("label") == 0).alias("_neg"))
    placed = positions(counted, [DEALER], ["score"], weight="_neg", out="_below")
    wins = F.sum(F.col("_pos") * (F.col("_below") + 0.5 * F.col("_neg")))
    return placed.groupBy(DEALER).agg(F.try_divide(wins, F.sum("_pos").cast("double") * F.sum("_neg")).alias(name))


def train_dealer_models(tables: ClaimTables, folder: str, kind: str = "logistic", train_end: dt.datetime = TRAIN_END,
                        settings: Settings | None = None) -> DataFrame:
    """Whether a dealer's later visits are foretold better by a model of its own than by the shared one.

    Claims up to ``train_end`` train the models, later ones test them; claims
    without a date are left out.  Returns dealer_id, n_train, n_test, own_auc
    and shared_auc for every dealer.  All models, and the dictionaries that
    hold the dealers' codes, are saved below ``folder``.
    """
    overrides = (settings or {}).get(kind)
    dictionaries = write_and_read(D.encode_categories(tables), f"{folder}/dictionaries")
    claims = D.claim_training_set(tables, dictionaries, keep=("dealer_id", "claim_date")).where("claim_date is not null")
    claims = checkpointed(claims.withColumn("_past", F.col("claim_date") <= F.lit(train_end)))
    train, test = claims.where("_past"), claims.where("not _past")
    shared = MD.fit_pipeline(MD.spread(train, D.CLAIM_LEVEL), D.CLAIM_LEVEL, kind, overrides)
    shared.write().save(f"{folder}/shared_model")
    if kind == "logistic":
        own_scores = score_logistic_models(fit_logistic_models(train, folder, overrides), test)
    else:
        own_scores = score_separate_models(train, test, kind, folder, overrides)
    shared_scores = MD.score(shared, test.withColumn("_dealer", F.col(DEALER)), D.CLAIM_LEVEL, "score").withColumnRenamed("_dealer", DEALER)
    sizes = claims.groupBy("dealer_id", DEALER).agg(F.count_if("_past").alias("n_train"), F.count_if(~F.col("_past")).alias("n_test"))
    result = sizes.join(auc_by_dealer(own_scores, "own_auc"), DEALER, "left").join(auc_by_dealer(shared_scores, "shared_auc"), DEALER, "left")
    return write_and_read(result.select("dealer_id", "n_train", "n_test", "own_auc", "shared_auc"), f"{folder}/result")


def run_train_dealer_models(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    return train_dealer_models(stored_tables(spark, data_dir), new_run_folder(spark, "train_dealer_models"), settings=settings)
