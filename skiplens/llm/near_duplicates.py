"""Groups of near-duplicate documents by the Jaccard similarity of their word shingles.

Two documents link if they share at least 80 % of all 5-word shingles that
either has.  The join is exact.  It sorts each document's shingles, those that
are frequent in the corpus last, and indexes a prefix that is long enough for
similar documents to meet in it:

* With ``n`` shingles at most ``n/5`` are missing from a similar document, so
  one of the first ``n/5 + 1`` is shared.  If that many are rare, they are
  indexed singly.
* Otherwise the prefix is extended into the frequent ones, and these are
  indexed as combinations: two that follow each other in the document's order.
  Similar documents differ in ``n/4`` shingles at most, and each difference
  breaks one such neighbourhood, so a longer prefix has one that both share.
  Common passages alone rarely give the same combination.

Documents with equal shingle sets count as one text throughout.  The texts that
meet under an index entry form a list.  First they are compared with the two
members that are in most lists; whatever that has linked needs no further comparison.  All
other pairs of a list are compared in tasks that hold the list, or two parts of a long one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skiplens.llm.tasks import free_kept, in_slices, texts_of, written

SHINGLE_WORDS = 5
#: Shingles that count as frequent at most: those most often found at least ``REPEATS`` times in ``CHUNK`` shingles.
#: Which ones are chosen affects the speed only.
FREQUENT, REPEATS, CHUNK = 1 << 18, 2, 1 << 21
#: Index entries that a task gathers before it hands them on.
ENTRIES = 1 << 19
#: Texts of an index list that are compared within one task; longer lists are split.
BLOCK = 2048
#: Bits of the filter that sorts out rows without a partner before a shuffle (8 MB, whatever the input).
FILTER_BITS = 26

#: Passing column of documents that are checked for removal; no column of theirs may have this name.
STAYS = "_stays_in_its_group"

_BASE = 0xD6E8FEB86659FD93
_SALTS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Hashes the distinct word shingles of texts; keeps tables of powers that all texts share."""

    def __init__(self):
        self.powers = self.inverses = np.ones(1, dtype=np.uint64)

    def _grow(self, size: int) -> None:
        if len(self.powers) < size:
            size = 1 << size.bit_length()
            inverse = pow(_BASE, -1, 1 << 64)
            self.powers, self.inverses = (np.concatenate([np.ones(1, np.uint64), np.full(size - 1, b, np.uint64)]).cumprod(dtype=np.uint64)
                                          for b in (_BASE, inverse))

    def words(self, text: str) -> np.ndarray:
        """A hash per word of the text with A-Z in lower case; words end at ASCII white space."""
        raw = np.frombuffer(text.encode("utf-8", "replace").lower() + b" ", dtype=np.uint8)
        self._grow(len(raw) + 1)
        space = (raw == 32) | ((raw >= 9) & (raw <= 13))
        edges = np.flatnonzero(np.diff(np.concatenate([[True], space]).view(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((raw + np.uint64(1)) * self.powers[:len(raw)], dtype=np.uint64)])
        return mixed((sums[ends] - sums[starts]) * self.inverses[starts])

    def shingles(self, text: str) -> np.ndarray:
        """Sorted hashes of the distinct shingles; a text of fewer words is one shingle, one without words has none."""
        words = self.words(text)
        count = len(words) - SHINGLE_WORDS + 1
        if not len(words):
            return words
        if count < 1:
            return mixed((words * _SALTS[:len(words)]).sum(keepdims=True) + np.uint64(len(words)))
        return np.unique(mixed(sum(words[i:i + count] * _SALTS[i] for i in range(SHINGLE_WORDS))))


def set_key(shingles: np.ndarray) -> int:
    """A number that equal sets share."""
    return int(mixed(mixed(shingles ^ _SALTS[0]).sum(keepdims=True) + np.uint64(len(shingles)))[0].astype(np.int64))


def profile(shingles: np.ndarray) -> bytes:
    """How many shingles fall into each of equal ranges of hashes, a half to one on average; packed for :func:`counts_of`."""
    bits = len(shingles).bit_length()
    ranges = (shingles >> np.uint64(63 - bits)) >> np.uint64(1)
    counts = np.minimum(np.bincount(ranges.astype(np.int64), minlength=1 << bits), 255).astype(np.uint8)
    # Few distinct counts in random order: codes by frequency take about two bits each, and looking for repeats is no use.
    packer = zlib.compressobj(1, zlib.DEFLATED, -zlib.MAX_WBITS, zlib.DEF_MEM_LEVEL, zlib.Z_HUFFMAN_ONLY)
    return packer.compress(counts.tobytes()) + packer.flush()


def counts_of(packed: bytes) -> np.ndarray:
    """The counts of a profile, a byte per range; 255 stands for any number from there on."""
    return np.frombuffer(zlib.decompress(packed, -zlib.MAX_WBITS), dtype=np.uint8)


def most_shared(one: bytes, other: bytes) -> float:
    """An upper bound on the number of common shingles, from two profiles."""
    x, y = counts_of(one), counts_of(other)
    if 255 in x or 255 in y:  # a full range may hold any number
        return float("inf")
    size = min(len(x), len(y))
    return float(np.minimum(x.reshape(size, -1).sum(axis=1), y.reshape(size, -1).sum(axis=1)).sum())


def index_entries(shingles: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The entries under which similar sets meet; ``frequent`` is sorted."""
    n = len(shingles)
    missing, differing = n // 5, n // 4
    common = np.zeros(n, dtype=bool)
    if len(frequent):
        common = frequent[np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)] == shingles
    rare = shingles[~common]
    if len(rare) > missing:
        return rare[:missing + 1]
    row = shingles[common][:missing + differing + 2 - 2 * len(rare)]
    return np.concatenate([rare, mixed(row[:-1] * _SALTS[1] + row[1:])])


def _describe(docs: DataFrame) -> DataFrame:
    """Per document the size, key and (once a task) profile of its shingle set; rows without ``n_shingles`` list repeated shingles of a task instead."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, seen, held, size = Shingler(), set(), [], 0

        def batch_of(*columns):
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()))
            return pa.RecordBatch.from_arrays([pa.array(c, type=k) for c, k in zip(columns, kinds)],
                                              names=["doc_id", "n_shingles", "key", "profile", "shingles", "repeats"])

        def repeated():
            found = np.concatenate(held)
            held.clear()
            found.sort()
            starts = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]]))
            counts = np.diff(np.append(starts, len(found)))
            often = counts >= REPEATS
            return batch_of([None], [None], [None], [None], [found[starts[often]].astype(np.int64)], [counts[often]])

        free_kept()
        for batch in in_slices(batches):
            ids, sizes, keys, profiles = batch.column(0).to_pylist(), [], [], []
            for doc_id, text in zip(ids, texts_of(batch, "text")):
                shingles = shingler.shingles(text)
                sizes.append(len(shingles))
                keys.append(set_key(shingles) if len(shingles) and doc_id is not None else None)
                profiles.append(None)
                if keys[-1] is not None and keys[-1] not in seen:
                    profiles[-1] = profile(shingles)
                    seen.add(keys[-1])
                    held.append(shingles)
                    size += len(shingles)
                    if size >= CHUNK:
                        yield repeated()
                        size = 0
            yield batch_of(ids, sizes, keys, profiles, [None] * len(ids), [None] * len(ids))
        if held:
            yield repeated()

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_shingles bigint, key bigint, profile binary, shingles array<bigint>, repeats array<bigint>")


def _lists(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Keys of the texts that share an index entry: rows of ``list`` and ``key``, at least two a list."""
    buckets = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, seen, entries, keys, size = Shingler(), set(), [], [], 0

        def dealt():
            entry, key = np.concatenate(entries), np.concatenate(keys)
            bucket = (entry % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            cuts = np.flatnonzero(np.diff(bucket[order])) + 1
            parts = [(int(bucket[o[0]]), (entry[o] >> np.uint64(32)).astype(np.uint32).tobytes(), key[o].tobytes()) for o in np.split(order, cuts)]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*parts)], names=["bucket", "entries", "keys"])

        free_kept()
        for batch in in_slices(batches):
            for doc_id, text in zip(batch.column(0).to_pylist(), texts_of(batch, "text")):
                shingles = shingler.shingles(text)
                if doc_id is None or not len(shingles) or (key := set_key(shingles)) in seen:
                    continue
                seen.add(key)
                entries.append(index_entries(shingles, frequent))
                keys.append(np.full(len(entries[-1]), key, dtype=np.int64))
                size += len(entries[-1])
                if size >= ENTRIES:
                    yield dealt()
                    entries, keys, size = [], [], 0
        if size:
            yield dealt()

    def meet(table: pa.Table) -> pa.Table:
        entry = np.frombuffer(b"".join(table["entries"].to_pylist()), dtype=np.uint32)
        key = np.frombuffer(b"".join(table["keys"].to_pylist()), dtype=np.int64)
        order = np.lexsort((key, entry))
        entry, key = entry[order], key[order]
        new = np.concatenate([[True], (np.diff(entry) != 0) | (np.diff(key) != 0)])  # copies in several tasks
        entry, key = entry[new], key[new]
        starts = np.flatnonzero(np.concatenate([[True], np.diff(entry) != 0]))
        sizes = np.diff(np.append(starts, len(entry)))
        names = np.add.reduceat(mixed(key.astype(np.uint64)), starts)
        shared = np.flatnonzero(sizes > 1)
        shared = shared[np.unique(names[shared], return_index=True)[1]]
        kept, by_first = [], {}
        for i in shared[np.argsort(-sizes[shared], kind="stable")].tolist():
            members = key[starts[i]:starts[i] + sizes[i]]
            larger = by_first.setdefault(int(members[0]), [])  # a list within a larger one adds no pair
            if not any(np.isin(members, other, assume_unique=True).all() for other in larger):
                if len(larger) < 8:
                    larger.append(members)
                kept.append((names[i].astype(np.int64), members))
        return pa.table({"list": pa.array(np.repeat([n for n, _ in kept], [len(m) for _, m in kept]).astype(np.int64)),
                         "key": pa.array(np.concatenate([m for _, m in kept]) if kept else np.zeros(0, np.int64))})

    posted = docs.select("doc_id", "text").mapInArrow(post, "bucket bigint, entries binary, keys binary")
    return posted.groupBy("bucket").applyInArrow(meet, "list bigint, key bigint").distinct()


def _filter_places(values: np.ndarray) -> np.ndarray:
    one = mixed(values.astype(np.uint64))
    return np.stack([one, mixed(one)]) >> np.uint64(64 - FILTER_BITS)


def membership_filter(values: DataFrame) -> bytes:
    """A Bloom filter of fixed size over a column of integers; a fuller one lets more other rows pass."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            places = np.unique(_filter_places(batch.column(0).to_numpy()))
            at, first = np.unique((places >> np.uint64(3)).astype(np.int32), return_index=True)
            if len(at):
                bits = np.bitwise_or.reduceat(128 >> (places & np.uint64(7)).astype(np.int32), first)
                yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(bits.astype(np.int32))], names=["at", "bits"])

    merged = np.zeros(1 << (FILTER_BITS - 3), dtype=np.uint8)
    marks = values.mapInArrow(mark, "at int, bits int").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    merged[marks["at"].to_numpy()] = marks["bits"].to_numpy()
    return merged.tobytes()


def may_contain(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    places = _filter_places(values)
    return (bits[places >> np.uint64(3)] >> (np.uint64(7) - (places & np.uint64(7))).astype(np.uint8) & 1).all(axis=0)


def _sets(docs: DataFrame, representatives: DataFrame) -> DataFrame:
    """``key`` and packed shingles of the documents whose ids ``representatives`` holds, and of few others."""
    passing = membership_filter(representatives)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, bits = Shingler(), np.frombuffer(passing, dtype=np.uint8)
        for whole in in_slices(batches):
            batch = whole.filter(whole.column(0).is_valid())
            batch = batch.filter(pa.array(may_contain(bits, batch.column(0).to_numpy())))
            rows = [s for t in texts_of(batch, "text") if len(s := shingler.shingles(t))]
            yield pa.RecordBatch.from_arrays([pa.array([set_key(s) for s in rows], pa.int64()), pa.array([s.tobytes() for s in rows], pa.binary())],
                                             names=["key", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(run, "key bigint, shingles binary")


def _linked(docs: DataFrame, pairs: DataFrame, texts: DataFrame, similarity: int) -> DataFrame:
    """The pairs of keys (a, b) whose sets share at least ``similarity`` percent of all their shingles.

    Profiles rule out most pairs.  Only the sets of the others are made again
    and compared.
    """
    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, one, other, n_a, n_b, *ids = batch.columns
            shared = np.array([most_shared(x.as_buffer(), y.as_buffer()) for x, y in zip(one, other)])
            alike = (100 + similarity) * shared >= similarity * (n_a.to_numpy() + n_b.to_numpy())
            yield pa.RecordBatch.from_arrays([a, b, *ids], names=["a", "b", "id_a", "id_b"]).filter(pa.array(alike, pa.bool_()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for one, other in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (one, other))
                shared = len(np.intersect1d(x, y, assume_unique=True))
                alike.append(100 * shared >= similarity * (len(x) + len(y) - shared))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(alike, pa.bool_()))

    of_text = texts.select("key", "profile", "n", "first_id")
    profiled = pairs.join(of_text.toDF("a", "one", "n_a", "id_a"), "a").join(of_text.toDF("b", "other", "n_b", "id_b"), "b")
    left = written(profiled.select("a", "b", "one", "other", "n_a", "n_b", "id_a", "id_b").mapInArrow(
        possible, "a bigint, b bigint, id_a bigint, id_b bigint"), "possible-pairs")
    sets = written(_sets(docs, left.select(F.explode(F.array("id_a", "id_b")))), "compared-sets")
    both = left.select("a", "b").join(sets.toDF("a", "one"), "a").join(sets.toDF("b", "other"), "b").select("a", "b", "one", "other")
    return written(both.mapInArrow(compare, "a bigint, b bigint").distinct(), "links")


def alike_in_list(keys: np.ndarray, sizes: np.ndarray, labels: np.ndarray, parts: np.ndarray, profiles: list[bytes], similarity: int,
                  across: bool = False) -> list[np.ndarray]:
    """Pairs of a list's texts with different labels that sizes and profiles do not rule out; two columns of keys.

    The texts of the most frequent label are linked already and not compared
    with each other.  ``across`` leaves out pairs within one part.
    """
    order, found = np.argsort(sizes, kind="stable"), []
    keys, sizes, labels, parts = keys[order], sizes[order], labels[order], parts[order]
    counts = [counts_of(profiles[i]) for i in order]
    lengths, full = np.array([len(c) for c in counts]), np.array([(c == 255).any() for c in counts])
    names, times = np.unique(labels, return_counts=True)
    linked = labels == names[times.argmax()]
    tables: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
    for length in np.unique(lengths).tolist():
        at = np.flatnonzero(lengths == length)
        own = np.stack([counts[i] for i in at]).astype(np.int16)
        tables[length] = at, own, own.reshape(len(at), -1, 2).sum(axis=2) if length > 1 else own
    for i in np.flatnonzero(~linked):
        row, length = counts[i].astype(np.int16), len(counts[i])
        # A text at most a quarter larger or smaller has a profile of the same length, of half or of twice that.
        for other in (length // 2, length, 2 * length):
            if other not in tables:
                continue
            places, own, halved = tables[other]
            low = np.searchsorted(sizes[places] * 100, similarity * sizes[i], side="left")
            high = np.searchsorted(sizes[places] * similarity, 100 * sizes[i], side="right")
            if low < high:
                table, mine = (halved if other > length else own)[low:high], row.reshape(-1, 2).sum(axis=1) if other < length else row
                near, shared = places[low:high], np.minimum(table, mine).sum(axis=1)
                wanted = (labels[near] != labels[i]) & (linked[near] | (near > i))
                if across:
                    wanted &= parts[near] != parts[i]
                near = near[wanted & ((100 + similarity) * shared >= similarity * (sizes[near] + sizes[i]) | full[near] | full[i])]
                if len(near):
                    found.append(np.sort(np.stack([np.full(len(near), keys[i]), keys[near]], axis=1), axis=1))
    return found


def _unlinked_pairs(rest: DataFrame, similarity: int, block: int = BLOCK) -> DataFrame:
    """Pairs (a, b) that may be alike among the texts of each list.

    Lists of at most ``block`` texts are compared whole, many in one task.
    Longer ones are dealt into parts, and every two parts meet in a group of
    their own.
    """
    buckets = 4 * int(rest.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def search(key: tuple, table: pa.Table) -> pa.Table:
        lists, keys, sizes, labels, parts = (table[c].to_numpy() for c in ("list", "key", "n", "label", "part"))
        profiles, order = table["profile"].to_pylist(), np.argsort(lists, kind="stable")
        found = []
        for at in np.split(order, np.flatnonzero(np.diff(lists[order])) + 1):
            found += alike_in_list(keys[at], sizes[at], labels[at], parts[at], [profiles[i] for i in at], similarity, key[1].as_py() != key[2].as_py())
        pairs = np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 2), dtype=np.int64)
        return pa.table({"a": pairs[:, 0].copy(), "b": pairs[:, 1].copy()})

    lengths = rest.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("parts"))
    dealt = rest.join(lengths, "list").withColumn("part", F.pmod(F.xxhash64("key"), F.col("parts")).cast("int"))
    dealt = dealt.withColumn("met", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.select("list", "key", "n", "label", "profile", "part", F.least("part", "met").alias("one"), F.greatest("part", "met").alias("other"),
                         F.when(F.col("parts") == 1, F.pmod("list", F.lit(buckets))).otherwise(F.col("list")).alias("bucket"))
    return dealt.groupBy("bucket", "one", "other").applyInArrow(search, "a bigint, b bigint").distinct()


def components(links: DataFrame) -> DataFrame:
    """``key`` and ``label`` of all linked keys: the smallest key that links lead to.

    Each pass takes over the smallest label among the neighbours and then the
    label of that label, so long chains shrink fast.
    """
    edges = written(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = written(edges.groupBy(F.col("a").alias("key")).agg(F.least(F.first("a"), F.min("b")).alias("label")), "labels")
    while True:
        near = edges.join(labels.toDF("b", "label"), "b").groupBy(F.col("a").alias("key")).agg(F.min("label").alias("near"))
        least = labels.join(near, "key").select("key", F.col("label").alias("old"), F.least("label", "near").alias("via"))
        onward = labels.toDF("via", "beyond")
        labels = written(least.join(onward, "via", "left").select(
            "key", F.least("via", F.coalesce("beyond", "via")).alias("label"), "old"), "labels")
        if labels.where("label <> old").isEmpty():
            return labels.select("key", "label")
        labels = labels.select("key", "label")


def near_duplicates(docs: DataFrame, similarity: int = 80) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id.

    The component is named by the smallest doc_id that links lead to.  Texts
    without words, null ones included, link with nothing.  Rows without doc_id
    take no part and have no component.  ``similarity`` is a percentage of 80
    or more.
    """
    if similarity < 80:
        raise ValueError("the index finds pairs from a similarity of 80 percent on")
    described = written(_describe(docs), "shingle-sets")
    counted = described.where("shingles is not null").select(F.explode(F.arrays_zip("shingles", "repeats")).alias("s"))
    most = counted.groupBy("s.shingles").agg(F.sum("s.repeats").alias("n")).orderBy(F.desc("n"), "shingles").limit(FREQUENT)
    frequent = np.sort(most.toArrow()["shingles"].to_numpy().astype(np.uint64))

    rows = described.where("n_shingles is not null").select("doc_id", "n_shingles", "key")
    texts = written(described.where("key is not null").groupBy("key").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n"), F.first("profile", ignorenulls=True).alias("profile")), "texts")
    members = written(_lists(docs, frequent).join(texts.select("key", "n"), "key"), "shared-entries")

    # The text that copies were made from shares more entries than any copy, and is alike to all of them.
    named = members.select("list", "key", "n")
    ranked = named.join(named.groupBy("key").agg(F.count(F.lit(1)).alias("lists")), "key")
    central = ranked.groupBy("list").agg(*[F.max(F.struct("lists", order.alias("order"), "key", "n")).alias(name)
                                           for order, name in ((F.col("key"), "one"), (F.bitwise_not("key"), "other"))])
    central = central.select("list", F.explode(F.array("one", "other")).alias("text")).select("list", "text.key", "text.n")
    sized = 100 * F.least("n", "n_central") >= similarity * F.greatest("n", "n_central")
    met = named.join(central.toDF("list", "central", "n_central"), "list").where(sized & (F.col("key") != F.col("central")))
    first = written(met.select(F.least("key", "central").alias("a"), F.greatest("key", "central").alias("b")).distinct(), "pairs")
    links = _linked(docs, first, texts, similarity)
    labels = components(links)

    labelled = named.join(labels, "key", "left").withColumn("label", F.coalesce("label", "key"))
    open_lists = labelled.groupBy("list").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high").select("list")
    rest = labelled.join(open_lists, "list").join(texts.select("key", "profile"), "key").select("list", "key", "n", "label", "profile")
    others = written(_unlinked_pairs(rest, similarity).join(first, ["a", "b"], "left_anti"), "pairs")
    if not others.isEmpty():
        labels = components(links.union(_linked(docs, others, texts, similarity)))

    grouped = rows.join(labels, "key", "left").withColumn("label", F.coalesce("label", "key"))
    smallest = grouped.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "label", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_first(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The document that names its group in ``groups`` (from ``near_duplicates``), for every group.

    Only documents that might have to go are shuffled; a filter tells them from
    the rest.  Repeated rows become one; rows without doc_id stay.
    """
    several = groups.where("doc_id is not null").groupBy("doc_id").agg(
        F.first("component_id").alias("component_id"), F.count(F.lit(1)).alias("rows")).where("rows > 1 or doc_id <> component_id")
    several = written(several.select("doc_id", F.expr("doc_id = component_id").alias(STAYS)), "grouped-documents")
    passing = membership_filter(several.select("doc_id"))

    def where(grouped: bool) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            bits = np.frombuffer(passing, dtype=np.uint8)
            for batch in batches:
                ids = batch.column(batch.schema.get_field_index("doc_id"))
                found = may_contain(bits, ids.fill_null(0).to_numpy()) & ids.is_valid().to_numpy(zero_copy_only=False)
                yield batch.filter(pa.array(found == grouped))

        return docs.mapInArrow(run, docs.schema)

    checked = where(True).join(several, "doc_id", "left").where(F.coalesce(STAYS, F.lit(True))).select(*docs.columns)
    return where(False).unionByName(checked.dropDuplicates(["doc_id", "text"]))


def run_near_duplicates(spark, sf_dir: str) -> DataFrame:
    """Near-duplicate groups among the stored documents."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
