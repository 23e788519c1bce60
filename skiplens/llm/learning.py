"""Bounded samples of labelled documents, and logistic calibration, for the text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a classifier learns from at most; they are chosen by the hash of their id.
SAMPLE_DOCS = 8000


def id_remainder(key: str, divisor: int) -> Column:
    """crc32 of an id as text, modulo ``divisor``: splits documents the same way everywhere."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int = SAMPLE_DOCS) -> DataFrame:
    """At most ``limit`` documents with their 0/1 label as ``label``, and doc_id, text and n_chars.

    Ids with contradicting labels are left out, other values than 0 and 1 too.
    The chosen ids are few by construction, so they are broadcast.
    """
    agreed = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.min(label).alias("label"), F.max(label).alias("_other")).where("label = _other").drop("_other")
    chosen = agreed.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("n_chars").cast("bigint").alias("n_chars"))
    return texts.join(F.broadcast(chosen), "doc_id")


def sigmoid(x: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression by Newton's method; the last one is the constant."""
    x = np.column_stack([x, np.ones(len(x))])
    weights, ridge = np.zeros(x.shape[1]), np.diag([penalty] * (x.shape[1] - 1) + [1e-3])
    for _ in range(steps):
        p = sigmoid(x @ weights)
        gradient = x.T @ (p - y) + ridge @ weights
        weights -= np.linalg.solve(x.T @ (x * (p * (1 - p) + 1e-9)[:, None]) + ridge, gradient)
    return weights
