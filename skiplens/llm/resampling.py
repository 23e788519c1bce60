"""Draw the documents of a corpus that look most like a target text collection.

A text is a bag of hashed runs of one to three words.  Features that are more
usual in the target than in the corpus have a positive gain, and a document's
weight is the sum of its gains.  Adding Gumbel noise to the weights and taking
the highest sums draws without replacement in proportion to the exponential of
the weights.

Scoring is array arithmetic: the hash of a run follows from those of its words,
so no run is ever spelled out.  How high a score must be is found by bisection
with count jobs over the stored scores; only the drawn rows are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skiplens.llm.tasks import in_slices, texts_of, written
from skiplens.operators.ranking import positions

BUCKETS = 10_000
#: Longest run of words that is a feature.
LONGEST_RUN = 3
#: Bytes of text hashed at once, so that arrays stay small however long the texts of a batch are.
BYTES_AT_ONCE = 1 << 22
#: Halvings of the searched range that one count job decides.
HALVINGS = 4


def _crc_table() -> np.ndarray:
    """What a byte does to an empty register of CRC-32 (polynomial 0xEDB88320)."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1).astype(np.uint32)
    return table


class RunHasher:
    """CRC-32 of all runs of words in texts, from the checksums of the words.

    A checksum is linear: appending ``n`` bytes moves the register on by ``n``
    zero bytes and adds the checksum of what was appended.  Tables hold that
    move for up to 63 bytes and for 64, 128, ... bytes.
    """

    def __init__(self):
        self.table = _crc_table()
        self.is_word = np.zeros(256, dtype=bool)
        self.is_word[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
        step = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
        short = []
        for _ in range(64):
            short.append(step)
            step = self.table[step & 0xFF] ^ (step >> 8)
        self.short, self.long = np.concatenate([s.ravel() for s in short]), [step.ravel()]
        self.space = np.uint32(zlib.crc32(b" "))

    @staticmethod
    def _moved(tables: np.ndarray, base: np.ndarray | int, crc: np.ndarray) -> np.ndarray:
        return (tables[base + (crc & 0xFF)] ^ tables[base + 256 + (crc >> 8 & 0xFF)]
                ^ tables[base + 512 + (crc >> 16 & 0xFF)] ^ tables[base + 768 + (crc >> 24)])

    def advance(self, crc: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Checksums moved on by so many zero bytes each."""
        crc = self._moved(self.short, (lengths & 63) << 10, crc)
        for bit in range(6, int(lengths.max(initial=0)).bit_length()):
            if bit - 6 == len(self.long):
                self.long.append(self._moved(self.long[-1], 0, self.long[-1]))
            at = np.flatnonzero(lengths >> bit & 1)
            crc[at] = self._moved(self.long[bit - 6], 0, crc[at])
        return crc

    def words(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The checksum of each word: all words take in their next byte together, the longest ones by themselves."""
        order = np.argsort(-lengths, kind="stable")
        first, size = starts[order], lengths[order]
        crc = np.full(len(order), 0xFFFFFFFF, dtype=np.uint32)
        for at in range(min(int(size[0]) if len(size) else 0, 256)):
            n = np.searchsorted(-size, -at)
            crc[:n] = self.table[(crc[:n] ^ data[first[:n] + at]) & 0xFF] ^ (crc[:n] >> 8)
        crc = ~crc
        for i in range(np.searchsorted(-size, -256)):
            crc[i] = zlib.crc32(data[first[i]:first[i] + size[i]])
        found = np.empty_like(crc)
        found[order] = crc
        return found

    def runs(self, texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For runs of one word, two words and so on: their checksums and the index of the text of each."""
        data = np.frombuffer(b" ".join(texts).lower() + b" ", dtype=np.uint8)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], self.is_word[data]]).view(np.int8)))
        starts, lengths = edges[::2], edges[1::2] - edges[::2]
        text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
        words = run = self.words(data, starts, lengths)
        yield run, text
        for more in range(1, LONGEST_RUN):
            run = self.advance(self.advance(run[:-1], np.ones(max(len(run) - 1, 0), np.int64)) ^ self.space, lengths[more:]) ^ words[more:]
            within = text[more:] == text[:-more]
            yield run[within], text[more:][within]


def hashed(texts: list[str], hasher: RunHasher, buckets: int) -> Iterator[tuple[int, list[tuple[np.ndarray, np.ndarray]]]]:
    """Groups of texts, each as its size and its features: buckets and indexes of texts, by length of the run."""
    group, size = [], 0
    for i, text in enumerate(texts, 1):
        group.append(text.encode("utf-8", "replace"))
        size += len(group[-1])
        if size >= BYTES_AT_ONCE or i == len(texts):
            yield len(group), [(run % np.uint32(buckets), text) for run, text in hasher.runs(group)]
            group, size = [], 0


def feature_counts(docs: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket; tasks count first, so few rows are shuffled."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, total = RunHasher(), np.zeros(buckets, dtype=np.int64)
        for batch in in_slices(batches):
            for _, runs in hashed(texts_of(batch, text), hasher, buckets):
                for bucket, _ in runs:
                    total += np.bincount(bucket, minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])

    counts = np.zeros(buckets, dtype=np.int64)
    found = docs.select(F.col(text).alias(text)).mapInArrow(count, "bucket bigint, n bigint")
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most one row per bucket
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed shares in the target and in the corpus, rounded down."""
    in_corpus, in_target, buckets = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log(float(t + 1) * float(in_corpus + buckets) / (float(s + 1) * float(in_target + buckets))))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight of every whole text; null reads as the empty text, without features."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RunHasher()
        for batch in in_slices(batches):
            columns = [[], [], []]
            for size, runs in hashed(texts_of(batch, "text"), hasher, len(gains)):
                by_length = [np.bincount(text, minlength=size) for _, text in runs]
                weight = sum(np.bincount(text, gains[bucket], size) for bucket, text in runs)
                for column, values in zip(columns, (by_length[0], sum(by_length), weight.astype(np.int64))):
                    column.append(values)
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(np.concatenate(c)) for c in columns]],
                                                 names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        score, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def gumbel_noise(seed: int) -> F.Column:
    """Thousandths of a Gumbel variable that depends on the seed and doc_id only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(uniform)))


def cutoff(rows: DataFrame, value: str, wanted: int) -> int:
    """The largest number that at least ``wanted`` rows reach in ``value``, by bisection with exact counts."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        marks = sorted({low - (low - high) * i // (1 << HALVINGS) for i in range(1, (1 << HALVINGS) + 1)} - {low})
        counts = rows.agg(*[F.count_if(F.col(value) >= m) for m in marks]).first()
        enough = sum(n >= wanted for n in counts)
        low, high = marks[enough - 1] if enough else low, marks[enough] - 1 if enough < len(marks) else high
    return low


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents (doc_id, text) by how much they look like ``target`` (text).

    Returns doc_id, n_features, weight, score and rank for every row; rank
    counts from 1 at the highest score and is null for rows not drawn.  Ties go
    to the smaller doc_id.  Texts of fewer than ``least_words`` words and rows
    without doc_id are scored but never drawn and do not count towards the
    percentage.  Repeated rows are drawn like others.  An empty target makes
    usual features cheap and rare ones dear; empty documents give no rows.
    """
    gains = bucket_gains(feature_counts(docs), feature_counts(target))
    scored = written(weigh(docs, gains).withColumn("score", F.col("weight") + gumbel_noise(seed)), "scores")
    result = ["doc_id", "n_features", "weight", "score"]
    eligible = scored.where((F.col("n_words") >= least_words) & F.col("doc_id").isNotNull())
    wanted = percent * eligible.count() // 100
    if not wanted:
        return scored.select(*result, F.lit(None).cast("bigint").alias("rank"))

    least = cutoff(eligible, "score", wanted)
    above = eligible.where(F.col("score") > least).count()
    tied = eligible.where(F.col("score") == least).select(F.bitwise_not("doc_id").alias("reversed"))
    last = ~cutoff(tied, "reversed", wanted - above)
    drawn = ((F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()
             & ((F.col("score") > least) | (F.col("score") == least) & (F.col("doc_id") <= last)))
    ranked = positions(scored.where(drawn).select(*result), [], [F.desc("score"), "doc_id", "n_features", "weight"], out="rank")
    # Repeated rows of the last id may reach beyond what is wanted.
    ranked = ranked.withColumn("rank", F.when(F.col("rank") < wanted, F.col("rank") + 1))
    return scored.where(~F.coalesce(drawn, F.lit(False))).select(*result, F.lit(None).cast("bigint").alias("rank")).unionByName(ranked)


def run_resample_documents(spark, sf_dir: str) -> DataFrame:
    """Draw a twentieth of the stored documents, those most like the benchmark texts."""
    return resample(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
