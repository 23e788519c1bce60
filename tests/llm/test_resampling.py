"""Drawing documents like a target: compared with a plain version that spells out every run of words."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from skiplens.llm import resampling

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def buckets_of(text):
    words = WORD.findall((text or "").encode().lower())
    runs = [b" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r) % 10000 for r in runs]


def brute_force(docs, target, percent):
    features = {name: buckets_of(text) for name, text in docs}
    s = Counter(b for _, bs in features.values() for b in bs)
    t = Counter(b for text in target for b in buckets_of(text)[1])
    all_s, all_t = sum(s.values()), sum(t.values())
    rows = {}
    for name, (n_words, bs) in features.items():
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (all_s + 10000) / ((s[b] + 1) * (all_t + 10000)))) for b in bs)
        h = int(hashlib.sha256(f"42:{name}".encode()).hexdigest()[:8], 16)
        rows[name] = [len(bs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((name for name in rows if features[name][0] >= 20), key=lambda name: (-rows[name][2], name))
    for rank, name in enumerate(able[:percent * len(able) // 100], 1):
        rows[name][3] = rank
    return rows


def test_drawn_documents_match_brute_force(spark):
    rng = np.random.default_rng(4)
    vocabulary = [f"w{i}" for i in range(300)] + ["Straße", "漢字" * 40, "x" * 300, "İ", "don't", "A1b2", "\x00", "é" * 31]
    texts = [" ".join(rng.choice(vocabulary, int(rng.integers(0, 90)))) for _ in range(400)]
    texts += [None, "", "-- !!", "one", "a b", "y" * 5000] + ["again " * 25] * 3
    target = [" ".join(rng.choice(vocabulary[:60], 50)) for _ in range(20)] + [None, ""]
    docs = [(i * 7 - 100, t) for i, t in enumerate(texts)]
    frame = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id bigint, text string, score int, rank string")
    found = resampling.resample(frame, spark.createDataFrame([(t,) for t in target], "text string"), percent=20).collect()
    assert {r["doc_id"]: list(r)[1:] for r in found} == brute_force(docs, target, 20)


def test_ties_repeated_rows_and_missing_ids(spark):
    texts = spark.createDataFrame([(1, "same words " * 20)] * 10 + [(None, "same words " * 20)] * 3, "doc_id bigint, text string")
    found = resampling.resample(texts, texts, percent=50).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3, 4, 5]
    assert all(r["rank"] is None for r in found if r["doc_id"] is None) and len(found) == 13
    assert resampling.resample(texts.limit(0), texts.limit(0)).count() == 0


def test_cutoff_is_the_largest_value_that_enough_rows_reach(spark):
    values = [-(1 << 63), -5, -5, 0, 3, 3, 3, 9, (1 << 63) - 1]
    rows = spark.createDataFrame([(v,) for v in values], "v bigint")
    for wanted in range(1, len(values) + 1):
        assert resampling.cutoff(rows, "v", wanted) == sorted(values, reverse=True)[wanted - 1]
