"""Positional document fingerprints from closed syncmers.

A run of ``K`` characters is an anchor if, among the ``S``-character runs inside
it, the one with the smallest hash is the first or the last.  Whether a run is
chosen depends on nothing around it, so an edit only disturbs the anchors that
it touches.  A fingerprint keeps the anchors with the smallest hashes over the
whole text, each with its position; two fingerprints are compared by the
anchors they share in the same order.
"""

from __future__ import annotations

from bisect import bisect_left
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from skiplens.llm.tasks import add_columns, texts_of

#: Characters of an anchor, and of the runs inside it that decide.
K, S = 20, 6
#: Anchors that a fingerprint keeps: a longer one compares more precisely and takes more space.
ANCHORS = 64

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values * _FACTOR
    values ^= values >> np.uint64(32)
    return values * _FACTOR


def _runs(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` values, built from runs of half the length."""
    if length == 1:
        return _mixed(values + np.uint64(1))
    half = length // 2
    short = _runs(values, half)
    joined = short[:len(short) - half] * np.uint64(31) + short[half:]
    if length % 2:
        joined = joined[:len(values) - length + 1] * np.uint64(31) + values[length - 1:]
    return _mixed(joined)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every window of ``width`` values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def closed_syncmers(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of all anchors of a text; a text without any is one anchor itself."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    if len(points) >= K:
        inner = _runs(points, S)
        least = _smallest(inner, K - S + 1)
        at = np.flatnonzero((inner[:len(least)] == least) | (inner[K - S:] == least))
        if len(at):
            hashes = np.zeros(len(at), dtype=np.uint64)
            for i in range(0, K - S + 1, S):  # inner runs that cover the anchor together
                hashes = _mixed(hashes + inner[at + i])
            return at, _mixed(hashes + inner[at + K - S]) >> np.uint64(32)
    placed = _mixed(points + np.arange(1, len(points) + 1, dtype=np.uint64) * _FACTOR)
    return np.array([0]), _mixed(placed.sum(keepdims=True)) >> np.uint64(32)


def fingerprint(text: str) -> str:
    """``hash:position`` of the anchors with the smallest hashes, in hexadecimal, by hash; empty for an empty text.

    Of an anchor that recurs in the text the first occurrence counts.
    """
    if not text:
        return ""
    at, hashes = closed_syncmers(text)
    hashes, first = np.unique(hashes, return_index=True)
    return " ".join([f"{h:08x}:{p:x}" for h, p in zip(hashes[:ANCHORS].tolist(), at[first[:ANCHORS]].tolist())])


def likeness(one: str, other: str) -> float:
    """Share of the anchors of two texts that both have in the same order, from 0 to 1, estimated from fingerprints.

    Equal fingerprints, also two empty ones, give 1.
    """
    if one == other:
        return 1.0
    a, b = (dict(anchor.split(":") for anchor in f.split()) for f in (one, other))
    both = sorted(a.keys() | b.keys())[:ANCHORS]
    shared = sorted((int(a[h], 16), int(b[h], 16)) for h in both if h in a and h in b)
    ends: list[int] = []  # the longest rising sequence of positions in the other text
    for _, position in shared:
        i = bisect_left(ends, position)
        ends[i:i + 1] = [position]
    return len(ends) / len(both)


def fingerprint_texts(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add a fingerprint of each whole text column; ``columns`` maps text columns to names of new columns.

    Null reads as the empty text, whose fingerprint is empty.  Equal texts have
    equal fingerprints.
    """
    def prepare():
        known = lru_cache(maxsize=8)(fingerprint)  # a text often stands in two columns of neighbouring rows
        return lambda batch: [pa.array(c, type=pa.string()) for c in zip(*[
            [known(t) for t in row] for row in zip(*[texts_of(batch, c) for c in columns])])] or [
                pa.array([], type=pa.string()) for _ in columns]

    return add_columns(df, StructType([StructField(c, StringType()) for c in columns.values()]), prepare)


def compare_fingerprints(df: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Add a likeness from 0 to 1 per entry of ``pairs``: new column to the two fingerprint columns it compares."""
    def prepare():
        return lambda batch: [pa.array([likeness(x, y) for x, y in zip(texts_of(batch, a), texts_of(batch, b))],
                                       type=pa.float64()) for a, b in pairs.values()]

    return add_columns(df, StructType([StructField(c, DoubleType()) for c in pairs]), prepare)


def compare_edits(texts: DataFrame) -> DataFrame:
    """Fingerprint texts and their edited versions, and compare each text with its edit and with the text after it.

    ``texts`` has doc_id, text, edited_text and next_text; null texts read as empty.
    """
    marked = fingerprint_texts(texts.select("doc_id", "text", "edited_text", "next_text"), {
        "text": "fingerprint", "edited_text": "edited_fingerprint", "next_text": "next_fingerprint"}).select(
            "doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("bigint").alias("n_chars"),
            F.sha2(F.coalesce("edited_text", F.lit("")).cast("binary"), 256).alias("edited_sha256"),
            "fingerprint", "edited_fingerprint", "next_fingerprint")
    return compare_fingerprints(marked, {
        "near_edited": ("fingerprint", "edited_fingerprint"),
        "near_next": ("fingerprint", "next_fingerprint")}).drop("next_fingerprint")
