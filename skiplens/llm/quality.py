"""Text quality by a factorisation machine.

A document is a sparse vector of hashed words, of structure statistics and
metadata sorted into bins, and every pair of its features interacts through the
product of two short vectors.  The sum over all pairs is half of the squared
sum minus the sum of squares, so scoring takes linear time.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from skiplens.llm.learning import SAMPLE_DOCS, id_remainder, labelled_sample, sigmoid
from skiplens.llm.tasks import add_columns, bounded, per_process, texts_of

#: Buckets for hashed words, and bins of each statistic.
WORD_BUCKETS, BINS = 1 << 14, 12
FACTORS, EPOCHS, BATCH, RATE, DECAY = 4, 12, 250, 0.02, 1e-4
#: Share that a document must reach to be kept.
KEPT_FROM = 0.7

SIGNS = re.compile(r"[^\w\s]")
UPPER = re.compile(r"[A-ZÀ-ÖØ-Þ]")
DIGITS = re.compile(r"[0-9]")


def statistics(text: str, words: Counter, n_chars: int | None) -> list[float]:
    """Structure statistics and metadata of a text, each scaled to 0 to 1."""
    chars, n = max(len(text), 1), max(sum(words.values()), 1)
    lines = text.split("\n")
    return [
        min(3 * len(SIGNS.findall(text)) / chars, 1.0), len(UPPER.findall(text)) / chars, min(5 * len(DIGITS.findall(text)) / chars, 1.0),
        min(len(text) / n / 16, 1.0), len(words) / n, words.most_common(1)[0][1] / n if words else 0.0,
        len(set(lines)) / len(lines), min(len(text) / len(lines) / 2000, 1.0), min(np.log2(1 + n) / 16, 1.0),
        min(np.log2(1 + max(n_chars or 0, 0)) / 20, 1.0)]


STATISTICS = 10
FEATURES = WORD_BUCKETS + STATISTICS * BINS


def features(text: str, n_chars: int | None, known: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Indexes and values of a document's features; word values have a squared sum of 1, each statistic fills one bin."""
    words = Counter(text.split())
    bounded(known)
    buckets = []
    for word in words:
        if (bucket := known.get(word)) is None:
            bucket = known[word] = zlib.crc32(word.lower().encode("utf-8", "replace")) % WORD_BUCKETS
        buckets.append(bucket)
    counts = np.sqrt(np.fromiter(words.values(), dtype=np.float32, count=len(words)))
    bins = [WORD_BUCKETS + i * BINS + min(int(x * BINS), BINS - 1) for i, x in enumerate(statistics(text, words, n_chars))]
    norm = np.sqrt((counts ** 2).sum()) if len(counts) else 1.0
    return np.array(buckets + bins, dtype=np.int32), np.concatenate([counts / norm, np.ones(STATISTICS, dtype=np.float32)])


class FactorisationMachine:
    """Constant, linear weights and one short vector per feature."""

    def __init__(self, seed: int = 0):
        self.constant = 0.0
        self.linear = np.zeros(FEATURES, dtype=np.float32)
        self.factors = np.random.default_rng(seed).normal(0, 0.05, (FEATURES, FACTORS)).astype(np.float32)

    def raw(self, indexes: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores before the sigmoid, and the sums of factors, of documents laid one after the other from ``starts``."""
        weighted = self.factors[indexes] * values[:, None]
        sums = np.add.reduceat(weighted, starts)
        pairs = 0.5 * (sums ** 2 - np.add.reduceat(weighted ** 2, starts)).sum(axis=1)
        return self.constant + np.add.reduceat(self.linear[indexes] * values, starts) + pairs, sums

    def score(self, documents: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        if not documents:
            return np.zeros(0)
        indexes, values = map(np.concatenate, zip(*documents))
        starts = np.cumsum([0, *[len(d[0]) for d in documents[:-1]]])
        return sigmoid(self.raw(indexes, values, starts)[0].astype(np.float64))

    def fit(self, documents: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> None:
        """Minimise the log loss by Adam over small batches, in a fixed random order."""
        rng, step = np.random.default_rng(1), 0
        weights = np.column_stack([self.linear, self.factors])
        first, second = np.zeros_like(weights), np.zeros_like(weights)
        for _ in range(EPOCHS):
            for batch in np.array_split(rng.permutation(len(documents)), -(-len(documents) // BATCH)):
                indexes, values = map(np.concatenate, zip(*[documents[i] for i in batch]))
                sizes = np.array([len(documents[i][0]) for i in batch])
                self.linear, self.factors = weights[:, 0], weights[:, 1:]
                raw, sums = self.raw(indexes, values, np.cumsum(sizes) - sizes)
                error = (sigmoid(raw) - labels[batch]) / len(batch)
                self.constant -= RATE * float(error.sum())
                at_value = np.repeat(error, sizes) * values
                by_factor = at_value[:, None] * (np.repeat(sums, sizes, axis=0) - self.factors[indexes] * values[:, None])
                gradient = np.stack([np.bincount(indexes, g, FEATURES) for g in (at_value, *by_factor.T)], axis=1) + DECAY * weights
                step += 1
                first = 0.9 * first + 0.1 * gradient
                second = 0.999 * second + 0.001 * gradient ** 2
                weights = weights - RATE * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        self.linear, self.factors = (w.astype(np.float32) for w in (weights[:, 0], weights[:, 1:]))


def fit_quality(docs: DataFrame, labels: DataFrame, limit: int = SAMPLE_DOCS) -> FactorisationMachine:
    """Learn from documents and their labels (doc_id, quality 0 or 1), at most ``limit`` of them.

    The features are made in tasks and gathered, about 3 kB a document.  Without
    any labels every score is near one half.
    """
    def describe(batches):
        known: dict[str, int] = {}
        for batch in batches:
            rows = [features(t, n, known) for t, n in zip(texts_of(batch, "text"), batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([
                pa.array([i.tobytes() for i, _ in rows], pa.binary()), pa.array([v.astype(np.float32).tobytes() for _, v in rows], pa.binary()),
                batch.column(2)], names=["indexes", "weights", "label"])

    sample = labelled_sample(docs, labels, "quality", limit).select("text", "n_chars", F.col("label").cast("int").alias("label"))
    rows = sample.mapInArrow(describe, "indexes binary, weights binary, label int").toArrow()
    machine = FactorisationMachine()
    if rows.num_rows:
        documents = [(np.frombuffer(i, np.int32), np.frombuffer(v, np.float32))
                     for i, v in zip(rows["indexes"].to_pylist(), rows["weights"].to_pylist())]
        machine.fit(documents, rows["label"].to_numpy().astype(np.float64))
    return machine


def score_quality(docs: DataFrame, machine: FactorisationMachine, column: str = "quality") -> DataFrame:
    """Add ``column`` from 0 to 1 for every whole text of ``docs`` (text, n_chars); null reads as empty, unknown n_chars as 0.

    An input column of that name is replaced.
    """
    def prepare():
        known = per_process(("quality words",), dict)

        def compute(batch: pa.RecordBatch) -> list:
            sizes = batch.column(batch.schema.get_field_index("n_chars")).to_pylist()
            return [pa.array(machine.score([features(t, n, known) for t, n in zip(texts_of(batch, "text"), sizes)]), pa.float64())]

        return compute

    return add_columns(docs, StructType([StructField(column, DoubleType())]), prepare)


def run_score_quality(spark, sf_dir: str) -> DataFrame:
    """Quality of every stored document, by a model that has not seen the labels of every fourth document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "n_chars")
    held_out = F.coalesce(id_remainder("doc_id", 4) == 2, F.lit(False))
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out)
    return score_quality(docs, fit_quality(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= KEPT_FROM).cast("int").alias("predicted"))
