"""Pack documents into training sequences of a fixed length by repeated patterns.

Which documents share a sequence depends on their lengths alone.  The number of
documents of each length is a table of at most ``capacity`` rows, however large
the corpus, so the plan is made on it: patterns of two or three lengths that
fill a sequence exactly get repeat counts by non-negative least squares.  The
counts are rounded down, patterns with the largest fractions are used once more
while their lengths last, and patterns built by best fit take what is left.
Every document then finds its place from its length and its rank among the
documents of that length, in parallel.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from skiplens.llm.tasks import ROWS_AT_ONCE, add_columns, per_process, texts_of, written
from skiplens.llm.word_pieces import WordEncoder

CAPACITY = 2048
#: Ends every document in the token stream.
END_OF_DOCUMENT = 0
#: Passes of coordinate descent over the patterns; later passes change the counts little.
PASSES = 8

_RANKS = 1 << 44


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, key: str = "doc_id", text: str = "text",
                 ids: bool = False) -> DataFrame:
    """Tokenise whole documents and cut those longer than ``capacity``.

    Returns per piece ``key``, ``piece`` (from 0), ``start``, ``length`` and
    ``ids_crc32`` (of the ids as little-endian 32-bit integers), with ``ids``
    also those bytes as ``token_ids``.  Null or empty texts give one piece that
    holds the end mark only.  ``task`` and ``place`` number the pieces of each
    length: place within the task that made the piece.
    """
    fields = [StructField(key, docs.schema[key].dataType), StructField("piece", IntegerType()),
              StructField("start", LongType()), StructField("length", LongType()), StructField("ids_crc32", LongType()),
              StructField("task", IntegerType()), StructField("place", LongType())]
    schema = StructType(fields + [StructField("token_ids", BinaryType())] * ids)
    end = END_OF_DOCUMENT.to_bytes(4, "little")

    def run(batches):
        encoder = per_process(("word pieces", vocabulary), lambda: WordEncoder(vocabulary))
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype=np.int64)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch, rows = whole.slice(at, ROWS_AT_ONCE), []
                for name, content in zip(batch.column(0).to_pylist(), texts_of(batch, text)):
                    stream = encoder.encode(content) + end
                    for piece, start in enumerate(range(0, len(stream) // 4, capacity)):
                        part = stream[4 * start:4 * (start + capacity)]
                        size = len(part) // 4
                        rows.append((name, piece, start, size, zlib.crc32(part), task, int(seen[size]), part)[:len(schema)])
                        seen[size] += 1
                columns = [pa.array(c, type=t) for c, t in zip(zip(*rows), out_types)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    from pyspark.sql.pandas.types import to_arrow_type

    out_types = [to_arrow_type(f.dataType) for f in schema]
    return docs.select(F.col(key).alias(key), F.col(text).alias(text)).mapInArrow(run, schema)


def fit_counts(patterns: np.ndarray, histogram: np.ndarray, passes: int = PASSES) -> np.ndarray:
    """Repeat counts of patterns (rows of lengths, 0 for none) by non-negative least squares.

    Minimises the squared difference between the histogram and the lengths that
    the patterns use, by coordinate descent: each count in turn takes its best
    value given the others, but never one below zero.
    """
    left = histogram.astype(float).tolist()
    rows = [[n for n in pattern if n] for pattern in patterns.tolist()]
    weights = [sum(lengths.count(n) for n in lengths) for lengths in rows]
    counts = [0.0] * len(rows)
    for _ in range(passes):
        for i, lengths in enumerate(rows):
            step = max(sum([left[n] for n in lengths]) / weights[i], -counts[i])
            if step:
                counts[i] += step
                for n in lengths:
                    left[n] -= step
    return np.array(counts)


def exact_patterns(histogram: np.ndarray, capacity: int) -> np.ndarray:
    """All pairs and triples of present lengths that fill ``capacity`` exactly, longest first length first."""
    present = histogram > 0
    lengths = np.flatnonzero(present)[::-1]
    found = []
    for first in lengths[lengths < capacity]:
        rest = capacity - first
        if rest <= first and present[rest]:
            found.append(np.array([[first, rest, 0]]))
        second = lengths[(lengths <= first) & (lengths < rest) & (2 * lengths >= rest)]
        second = second[present[rest - second]]
        found.append(np.stack([np.full_like(second, first), second, rest - second], axis=1))
    return np.concatenate(found) if found else np.zeros((0, 3), dtype=np.int64)


def plan_patterns(histogram: np.ndarray, capacity: int = CAPACITY) -> list[tuple[list[int], int]]:
    """Patterns of lengths and how often to use each, so that every document is placed once.

    ``histogram[n]`` counts the documents of length n, up to ``capacity``.
    """
    left = histogram.astype(np.int64).copy()
    plan = [([capacity], int(left[capacity]))] if left[capacity] else []
    left[capacity] = 0
    patterns = exact_patterns(left, capacity)
    counts = fit_counts(patterns, left)
    whole = np.floor(counts + 1e-6).astype(np.int64)
    by_fraction = np.argsort(whole - counts, kind="stable")
    for order, wanted in ((range(len(patterns)), whole), (by_fraction.tolist(), counts > whole)):
        for i in order:
            if wanted[i]:
                lengths = [n for n in patterns[i].tolist() if n]
                # Neighbouring counts may ask for more of a length than there is.
                count = min([int(wanted[i]), *[int(left[n]) // lengths.count(n) for n in lengths]])
                if count:
                    plan.append((lengths, count))
                    for n in lengths:
                        left[n] -= count
    while left.any():
        bin_, room = [], capacity
        rest = left.copy()
        while (fits := np.flatnonzero(rest[:room + 1])).size:
            bin_.append(int(fits[-1]))
            rest[bin_[-1]] -= 1
            room -= bin_[-1]
        count = min(int(left[n]) // bin_.count(n) for n in bin_)
        plan.append((bin_, count))
        for n in bin_:
            left[n] -= count
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces made by ``token_pieces`` and written to a table.

    Pieces of a sequence lie one after the other from offset 0 without gaps.
    An empty table gives an empty result.
    """
    counted = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counted.select("length", "task", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_first"))
    histogram = np.zeros(capacity + 1, dtype=np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most one row per length
        histogram[row["length"]] = row["count"]

    slots, sequence, used = [], 0, np.zeros(capacity + 1, dtype=np.int64)
    for lengths, count in plan_patterns(histogram, capacity):
        offset = 0
        for n in lengths:
            slots.append((n * _RANKS + int(used[n]), sequence, offset))
            used[n] += count
            offset += n
        sequence += count
    slots.sort()
    keys, sequences, offsets = np.array(slots, dtype=np.int64).reshape(-1, 3).T

    def prepare():
        def compute(batch: pa.RecordBatch) -> list:
            length, rank = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "_rank"))
            slot = np.searchsorted(keys, length * _RANKS + rank, side="right") - 1
            return [pa.array(sequences[slot] + length * _RANKS + rank - keys[slot]), pa.array(offsets[slot])]

        return compute

    ranked = pieces.join(firsts, ["length", "task"]).withColumn("_rank", F.col("_first") + F.col("place"))
    new = StructType([StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return add_columns(ranked, new, prepare).drop("_rank", "_first", "task", "place")


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and place every piece; one row per piece.

    Repeated documents are packed as often as they occur.  Columns besides
    doc_id and text are ignored.
    """
    pieces = written(token_pieces(docs, vocabulary, capacity), "packing")
    return pack_pieces(pieces, capacity).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def run_pack_documents(spark, sf_dir: str) -> DataFrame:
    """Pack the stored documents into sequences of at most 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), default_vocabulary())
