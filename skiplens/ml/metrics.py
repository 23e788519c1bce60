"""Evaluation of any scored table: accuracy, confusion matrix, per-class report, exact ROC AUC.

Every metric is an aggregate over the scored rows; the exact AUC ranks the
distinct scores with the distributed ranking helper, so it needs no sort in a
single task and no binning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skiplens.operators.ranking import positions


def standin_scores(line_set: DataFrame) -> DataFrame:
    """A deterministic stand-in score of the line training table: s = (job_labor_count mod 4) / 3.

    It exercises the metrics without a fitted model; predicted class 1 when s > 0.5.
    """
    score = (F.col("job_labor_count") % 4) / F.lit(3.0)
    return line_set.select("label", score.alias("score"), (score > 0.5).cast("int").alias("prediction"))


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: rows, correct rows and their share (null without rows)."""
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(label) == F.col(prediction)).alias("correct"),
    ).withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("n").cast("double")))


def confusion_matrix(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Four rows (actual, predicted, count), zero-filled."""
    counts = scored.agg(*[
        F.count_if((F.col(label) == a) & (F.col(prediction) == p)).alias(f"c{a}{p}")
        for a in (0, 1) for p in (0, 1)
    ])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(f"c{a}{p}").alias("count"))
        for a in (0, 1) for p in (0, 1)
    ])).alias("r")).select("r.*")


def classification_report(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per class, with macro and weighted means.

    A ratio with a zero denominator is 0.
    """
    c = scored.agg(*[
        F.count_if((F.col(label) == a) & (F.col(prediction) == p)).cast("double").alias(f"c{a}{p}")
        for a in (0, 1) for p in (0, 1)
    ])

    def ratio(a, b):
        return F.coalesce(F.try_divide(a, b), F.lit(0.0))

    per = {}
    for k in (0, 1):
        other = 1 - k
        tp = F.col(f"c{k}{k}")
        predicted = tp + F.col(f"c{other}{k}")
        actual = tp + F.col(f"c{k}{other}")
        precision = ratio(tp, predicted)
        recall = ratio(tp, actual)
        per[k] = (precision, recall, ratio(2 * precision * recall, precision + recall), actual)
    n = sum(F.col(f"c{a}{p}") for a in (0, 1) for p in (0, 1))
    rows = [F.struct(F.lit(str(k)).alias("class"), per[k][0].alias("precision"), per[k][1].alias("recall"),
                     per[k][2].alias("f1"), per[k][3].cast("bigint").alias("support")) for k in (0, 1)]
    rows.append(F.struct(F.lit("macro avg").alias("class"),
                         ((per[0][0] + per[1][0]) / 2).alias("precision"),
                         ((per[0][1] + per[1][1]) / 2).alias("recall"),
                         ((per[0][2] + per[1][2]) / 2).alias("f1"), n.cast("bigint").alias("support")))
    rows.append(F.struct(F.lit("weighted avg").alias("class"),
                         ratio(per[0][0] * per[0][3] + per[1][0] * per[1][3], n).alias("precision"),
                         ratio(per[0][1] * per[0][3] + per[1][1] * per[1][3], n).alias("recall"),
                         ratio(per[0][2] * per[0][3] + per[1][2] * per[1][3], n).alias("f1"),
                         n.cast("bigint").alias("support")))
    return c.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """One row: positives, negatives and the exact AUC (ties count one half; null for one class).

    Rows are first counted per distinct score; for each score the negatives
    ranked below it come from the distributed running sum, and the AUC is
    sum(pos * (neg_below + neg / 2)) / (n_pos * n_neg).
    """
    per_score = scored.groupBy(F.col(score).cast("double").alias("_s")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg"))
    placed = positions(per_score.withColumn("_g", F.lit(0)), ["_g"], ["_s"], weight="_neg", out="_neg_below")
    totals = placed.agg(
        F.coalesce(F.sum("_pos"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.sum("_neg"), F.lit(0)).cast("bigint").alias("n_neg"),
        F.sum(F.col("_pos") * (F.col("_neg_below") + 0.5 * F.col("_neg"))).alias("_wins"),
    )
    return totals.select(
        "n_pos", "n_neg",
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
               F.col("_wins") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double"))).alias("auc"),
    )
