"""Align the tokens that two vocabularies make of the same texts.

Where a token of each vocabulary ends at the same byte, the tokens since the
last such place form a group.  Groups can be found in any part of a text: what
comes before the first common end and after the last one stays open, and the
open ends of neighbouring parts join to a group.  Joining parts is associative,
so the parts of a very long document are aligned in different tasks and
combined as a tree.

The byte ranges of a long document end anywhere.  Both vocabularies start a new
token at a single space between other characters, so a word across the border is
tokenised for both ranges, and each token belongs to the range it ends in.
"""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from skiplens.llm.byte_pairs import SPLIT_PATTERN, byte_characters
from skiplens.llm.tasks import add_columns, in_slices, per_process, texts_of, written

#: Characters of a document that one task aligns; longer ones are split into ranges.
RANGE = 1 << 16
#: Neighbouring parts that one task joins in each pass over the parts of long documents.
JOINED = 16

SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")


class Fragment(NamedTuple):
    """The aligned tokens that end in a part of a text.

    ``head_*`` are the ids up to the first common end, each followed by a comma,
    ``groups`` the closed groups after it (``;a1,a2|b1`` each, null if there is
    no common end), and ``tail_*`` the ids after the last one.  ``links`` holds
    the last two ids of every group as ``a << 32 | b``.  ``whole`` tells whether
    the tokens spell the text.
    """
    n_a: int = 0
    n_b: int = 0
    whole: bool = True
    head_a: str = ""
    head_b: str = ""
    groups: str | None = None
    tail_a: str = ""
    tail_b: str = ""
    links: bytes = b""

    def __add__(self, after: Fragment) -> Fragment:
        """The fragment of two neighbouring parts."""
        sums = self.n_a + after.n_a, self.n_b + after.n_b, self.whole and after.whole
        links = self.links + after.links
        if self.groups is None:
            return Fragment(*sums, self.head_a + after.head_a, self.head_b + after.head_b, after.groups, after.tail_a, after.tail_b, links)
        open_a, open_b = self.tail_a + after.head_a, self.tail_b + after.head_b
        if after.groups is None:
            return Fragment(*sums, self.head_a, self.head_b, self.groups, open_a, open_b, links)
        return Fragment(*sums, self.head_a, self.head_b, self.groups + closed(open_a, open_b) + after.groups, after.tail_a, after.tail_b, links)

    def row(self) -> tuple[int, int, str, bytes]:
        """Tokens, groups and links of a complete text; none if its tokens do not spell it."""
        if self.groups is None or not self.whole:
            return 0, 0, "", b""
        return self.n_a, self.n_b, (closed(self.head_a, self.head_b) + self.groups)[1:], self.links


FRAGMENT = "n_a bigint, n_b bigint, whole boolean, head_a string, head_b string, groups string, tail_a string, tail_b string, links binary"
FRAGMENT_TYPES = [pa.int64(), pa.int64(), pa.bool_(), *[pa.string()] * 5, pa.binary()]


def closed(a: str, b: str) -> str:
    """A group from the ids on both sides."""
    return f";{a[:-1]}|{b[:-1]}"


class Aligner:
    """Aligns a byte-level BPE vocabulary (a) with a piece vocabulary (b)."""

    def __init__(self, byte_level: str, pieces: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        spelled = {c: b for b, c in enumerate(byte_characters())}
        with open(byte_level, encoding="utf-8") as file:
            model = json.load(file)["model"]
        ranks = {bytes(spelled[c] for c in token): i for token, i in model["vocab"].items() if spelled.keys() >= set(token)}
        merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the byte-level vocabulary must list its tokens in the order of their merges")
        self.a = Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_file=pieces)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("pieces must not run across spaces")
        self.size_a, self.size_b = max(ranks.values()) + 1, len(names)
        self.lengths_a, self.lengths_b = np.zeros(self.size_a, dtype=np.int64), np.array(
            [1 if self.b.is_byte(i) else len(n.replace("▁", " ").encode()) for i, n in enumerate(names)])
        self.lengths_a[list(ranks.values())] = [len(b) for b in ranks]
        #: How an id is written: within and at the end of a group, first all of a, then all of b; filled up with zero bytes.
        self.written = np.array([f"{i}{mark}".encode() for size, marks in ((self.size_a, ",|"), (self.size_b, ",;")) for mark in marks for i in range(size)])

    def part(self, text: str, after: int = 0, until: int | None = None) -> Fragment:
        """The fragment of the tokens that end after byte ``after`` and at or before byte ``until`` of a space and ``text``."""
        raw = (" " + text).encode("utf-8", "replace")
        a, b = self.a.encode_ordinary(raw.decode()), self.b.encode(text)
        a, b = np.array(a, dtype=np.int64), np.array(b, dtype=np.int64)
        # Pieces spell the normalised text, unless one is unknown; there "▁" stands for a space.
        if "▁" in text or self.b.normalize(text) != "▁" + text.replace(" ", "▁") or (b == self.b.unk_id()).any():
            return Fragment(whole=False)
        end_a, end_b = np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b])
        if not end_a[-1] == end_b[-1] == len(raw):
            return Fragment(whole=False)
        if after or until is not None and until < len(raw):
            in_a, in_b = (end_a > after) & (end_a <= until), (end_b > after) & (end_b <= until)
            a, b, end_a, end_b = a[in_a], b[in_b], end_a[in_a], end_b[in_b]
        ends = np.zeros(len(raw) + 1, dtype=np.int8)
        ends[end_a] = 1
        ends[end_b] += 1
        last_a, last_b = np.flatnonzero(ends[end_a] == 2), np.flatnonzero(ends[end_b] == 2)  # where groups end
        links = (a[last_a] << 32 | b[last_b]).tobytes()
        if not len(last_a):
            return Fragment(len(a), len(b), True, self._open(a), self._open(b))
        stop_a, stop_b, head_a, head_b = last_a[-1] + 1, last_b[-1] + 1, last_a[0] + 1, last_b[0] + 1
        open_a, open_b = self._open(a[:head_a]), self._open(b[:head_b])
        ids_a, ids_b = a[head_a:stop_a].copy(), b[head_b:stop_b] + 2 * self.size_a
        ids_a[last_a[1:] - head_a] += self.size_a
        ids_b[last_b[1:] - head_b] += self.size_b
        # Of each group the ids of a are written first, so they follow the ids of b of all groups before.
        sizes_a, sizes_b = np.diff(last_a), np.diff(last_b)
        codes = np.empty(len(ids_a) + len(ids_b), dtype=np.int64)
        codes[np.arange(len(ids_a)) + np.repeat(np.cumsum(sizes_b) - sizes_b, sizes_a)] = ids_a
        codes[np.arange(len(ids_b)) + np.repeat(np.cumsum(sizes_a), sizes_b)] = ids_b
        groups = self.written[codes].tobytes().translate(None, b"\0").decode()
        return Fragment(len(a), len(b), True, open_a, open_b, groups and ";" + groups[:-1],
                        self._open(a[stop_a:]), self._open(b[stop_b:]), links)

    @staticmethod
    def _open(ids: np.ndarray) -> str:
        return "".join([f"{i}," for i in ids.tolist()])


def ranges(text: str, size: int = RANGE) -> list[tuple[str, int, int]]:
    """Parts of a text with the bytes after which and until which their tokens count, for :meth:`Aligner.part`.

    A part begins and ends at a safe cut, so words across a border are in both
    parts.  A border without a safe cut since the one before is left out.
    """
    text = " " + text
    cuts = [0, *[m.start() for m in SAFE_CUT.finditer(text, 1)]]
    borders = [0]
    for at in range(size, len(text), size):
        if cuts[bisect_right(cuts, at) - 1] > borders[-1]:
            borders.append(at)
    found = []
    for low, high in zip(borders, [*borders[1:], len(text)]):
        start = cuts[bisect_right(cuts, low) - 1]
        i = bisect_left(cuts, high)
        end = cuts[i] if i < len(cuts) else len(text)
        after = len(text[start:low].encode("utf-8", "replace"))
        found.append((text[start + 1:end], after, after + len(text[low:high].encode("utf-8", "replace"))))
    return found


def _columns(rows: list[tuple], types: list[pa.DataType]) -> list[pa.Array]:
    return [pa.array(c, type=t) for c, t in zip(zip(*rows), types)] if rows else [pa.array([], type=t) for t in types]


def _finished(rows: list[tuple[int, int, str, bytes]]) -> list[pa.Array]:
    """Columns n_a, n_b, groups and links."""
    links = [r[3] for r in rows]
    ends = np.cumsum([0, *[len(row) // 8 for row in links]]).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(links), "<i8")))
    return [*_columns([r[:3] for r in rows], [pa.int64(), pa.int64(), pa.string()]), lists]


def _long_documents(docs: DataFrame, byte_level: str, pieces: str, size: int) -> DataFrame:
    """Fragments of documents longer than ``size``: split, aligned in parts and joined as a tree."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, doc_id, text in zip(*[c.to_pylist() for c in batch.columns]):
                parts = ranges(text, size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row] * len(parts)), pa.array([doc_id] * len(parts), batch.column(1).type), pa.array(range(len(parts)), pa.int64()),
                     *[pa.array(c) for c in zip(*parts)]], names=["row", "doc_id", "part", "text", "after", "until"])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = per_process(("alignment", byte_level, pieces), lambda: Aligner(byte_level, pieces))
        for batch in batches:
            for at in range(0, batch.num_rows, JOINED):
                few = batch.slice(at, JOINED)
                found = [aligner.part(*row) for row in zip(*[c.to_pylist() for c in few.columns[3:]])]
                yield pa.RecordBatch.from_arrays([*few.columns[:3], *_columns(found, FRAGMENT_TYPES)], names=names)

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        whole = reduce(Fragment.__add__, map(Fragment._make, zip(*[table[c].to_pylist() for c in Fragment._fields])))
        first = table.slice(0, 1)
        return pa.table([first["row"], first["doc_id"], pa.array([first["part"][0].as_py() // JOINED]), *_columns([whole], FRAGMENT_TYPES)], names=names)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [f.row() for f in map(Fragment._make, zip(*[c.to_pylist() for c in batch.columns[1:]]))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *_finished(rows)], names=["doc_id", *ALIGNED])

    key = f"row bigint, doc_id {docs.schema['doc_id'].dataType.simpleString()}, part bigint"
    names = ["row", "doc_id", "part", *Fragment._fields]
    numbered = docs.where(F.length("text") > size).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    parts = written(numbered.mapInArrow(split, f"{key}, text string, after bigint, until bigint"), "document-ranges")
    fragments = written(parts.repartition("row", "part").mapInArrow(align, f"{key}, {FRAGMENT}"), "fragments")
    most = parts.agg(F.max("part")).first()[0] or 0
    while most:
        fragments = written(fragments.groupBy("row", F.expr(f"part div {JOINED}")).applyInArrow(join, f"{key}, {FRAGMENT}"), "fragments")
        most //= JOINED
    return fragments.drop("row", "part").mapInArrow(finish, _aligned_schema(docs))


ALIGNED = ["n_a", "n_b", "groups", "links"]


def _aligned_schema(docs: DataFrame) -> str:
    return f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_a bigint, n_b bigint, groups string, links array<bigint>"


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, size: int = RANGE) -> DataFrame:
    """Align the tokens of two vocabularies in every whole text of ``docs`` (doc_id, text).

    ``byte_level`` is a byte-level BPE vocabulary (``tokenizers`` JSON) that
    cuts texts at spaces, ``pieces`` a ``sentencepiece`` model.  Both encode the
    text with a space before it and without special tokens.  Returns per row
    doc_id, ``n_a`` and ``n_b`` (tokens), ``groups`` (ids as
    ``a1,a2|b1;a3|b2,b3``) and ``links`` (the last ids of each group as
    ``a << 32 | b``).  Null and empty texts, and texts that either vocabulary
    cannot spell, have no tokens.  Repeated rows are aligned like others; other
    columns are left out.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = per_process(("alignment", byte_level, pieces), lambda: Aligner(byte_level, pieces))
        for batch in in_slices(batches):
            rows = [(aligner.part(t) if t else Fragment()).row() for t in texts_of(batch, "text")]
            yield pa.RecordBatch.from_arrays([batch.column(0), *_finished(rows)], names=["doc_id", *ALIGNED])

    short = docs.where(F.length("text") <= size).mapInArrow(align, _aligned_schema(docs))
    return short.unionByName(_long_documents(docs, byte_level, pieces, size))


def score_links(aligned: DataFrame) -> DataFrame:
    """Add to rows with ``links``: ``count_sum``, how often the corpus links the same ids, over all links,
    and ``n_best``, the links whose ids are linked at least as often as any others with the same b id.

    Of two linked tokens one spells the end of the other, so the table of
    counts has at most one row for each ending of each token and fits a task.
    """
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").count().toArrow().sort_by("link")
    codes, times = counts["link"].to_numpy(), counts["count"].to_numpy()
    b = codes & 0xFFFFFFFF
    most = np.zeros(int(b.max(initial=0)) + 1, dtype=np.int64)
    np.maximum.at(most, b, times)
    best = times == most[b]

    def prepare():
        def compute(batch: pa.RecordBatch) -> list:
            links = batch.column(batch.schema.get_field_index("links"))
            ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(links), 0).to_pylist()])
            at = np.searchsorted(codes, links.flatten().to_numpy())
            sums = [np.concatenate([[0], np.cumsum(values[at])]) for values in (times, best)]
            return [pa.array(np.diff(s[ends]).astype(np.int64)) for s in sums]

        return compute

    return add_columns(aligned, StructType([StructField("count_sum", LongType()), StructField("n_best", LongType())]), prepare)


def run_align_tokens(spark, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Align a byte-level and a piece vocabulary over all stored documents, with the groups as digests."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    aligned = align_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    stored = written(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned-tokens")
    n_links = F.size("links").cast("bigint")
    return score_links(stored).select("doc_id", "n_a", "n_b", n_links.alias("n_groups"), n_links.alias("n_links"), "n_best", "count_sum", "groups_sha256")
