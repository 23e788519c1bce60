"""Operators on whole tables: brute force, held-out labels and odd rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skiplens.llm import byte_pairs, chat, fingerprints, near_duplicates, packing, personal_data, quality, toxicity, vector_search


def brute_groups(docs):
    """Smallest id reachable through pairs that share 80 % of their shingles."""
    sets = {}
    for name, text in docs:
        words = (text or "").translate({c: c + 32 for c in range(65, 91)}).split()
        sets[name] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {name: name for name in sets}
    for a in sorted(sets):
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {name: (len(sets[name]), group[name]) for name in sets}


def test_near_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(5)
    passage = [f"common{i}" for i in range(40)]

    def words(n):
        return [f"w{i}" for i in rng.integers(0, 3000, n)]

    texts = []
    for _ in range(12):  # groups of edited copies, from hardly to heavily edited
        base = words(int(rng.integers(4, 120)))
        for edits in range(8):
            copy = list(base)
            for _ in range(edits // 2):
                copy[rng.integers(0, len(copy))] = "edited"
            texts.append(" ".join(copy))
    texts += [" ".join(passage + words(int(rng.integers(1, 12)))) for _ in range(60)]  # near misses that share a passage
    texts += ["Same Text Again", "same text again", "", None, "one", "one", " \t"]
    docs = list(enumerate(texts))
    found = near_duplicates.near_duplicates(spark.createDataFrame(docs + [(None, "one")], "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found if r["doc_id"] is not None} == brute_groups(docs)
    assert [r["component_id"] for r in found if r["doc_id"] is None] == [None]


def test_long_lists_are_compared_in_parts(spark):
    # One large group of copies, texts near to it, and strays that share a passage with it only.
    rng = np.random.default_rng(11)
    rows, texts = [], {}
    base = np.unique(rng.integers(0, 1 << 63, 220).astype(np.uint64))
    for key in range(90):
        drop, more = (0, key % 3) if key < 50 else (int(rng.integers(5, 60)), int(rng.integers(5, 60)))
        texts[key] = np.unique(np.concatenate([rng.choice(base, len(base) - drop, replace=False), rng.integers(0, 1 << 63, more).astype(np.uint64)]))
        rows.append((77, key, len(texts[key]), 0 if key < 50 else key, bytearray(near_duplicates.profile(texts[key]))))
    rest = spark.createDataFrame(rows, "list bigint, key bigint, n bigint, label bigint, profile binary")
    label = {r[1]: r[3] for r in rows}
    alike = {(a, b) for a in texts for b in texts if a < b and label[a] != label[b]
             and 100 * len(np.intersect1d(texts[a], texts[b])) >= 80 * len(np.union1d(texts[a], texts[b]))}
    whole = {tuple(r) for r in near_duplicates._unlinked_pairs(rest, 80).collect()}
    split = {tuple(r) for r in near_duplicates._unlinked_pairs(rest, 80, block=16).collect()}
    assert alike and alike <= whole == split and all(label[a] != label[b] for a, b in whole)


def test_index_entries_meet_for_every_similar_pair():
    rng = np.random.default_rng(6)
    for _ in range(3000):
        n = int(rng.integers(2, 60))
        universe = np.unique(rng.integers(0, 1 << 60, 2 * n).astype(np.uint64))
        frequent = np.sort(rng.choice(universe, int(rng.integers(0, len(universe) + 1)), replace=False))
        x = np.sort(universe[:n])
        y = np.sort(np.concatenate([rng.choice(x, n - n // 10, replace=False), universe[n:n + int(rng.integers(0, n // 8 + 1))]]))
        shared = len(np.intersect1d(x, y))
        if len(y) != shared or len(x) != shared:
            if 100 * shared >= 80 * (len(x) + len(y) - shared):
                assert np.intersect1d(near_duplicates.index_entries(x, frequent), near_duplicates.index_entries(y, frequent)).size


def test_vector_search_finds_most_neighbours_with_exact_scores(spark):
    rng = np.random.default_rng(7)
    vectors = {i: [float(np.float32(x)) for x in rng.normal(size=16)] for i in range(1500)}
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [None] * 16), (2003, [float("nan")] * 16), (2004, [1.0]), (None, vectors[0]), (7, vectors[7])]
    df = spark.createDataFrame([*vectors.items(), *odd], "vec_id bigint, embedding array<float>")
    found = vector_search.nearest_vectors(df, F.col("vec_id") % 100 == 0, k=10).collect()
    ids, table = np.array(list(vectors)), np.array(list(vectors.values()))
    hits = 0
    for query in range(0, 1500, 100):
        scores = (table * table[query]).sum(axis=1)
        best = [int(ids[i]) for i in np.lexsort((ids, -scores)) if ids[i] != query][:10]
        rows = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, 11)) and all(r["score"] == scores[r["vec_id"]] for r in rows)
        hits += len({r["vec_id"] for r in rows} & set(best))
    assert hits >= 0.9 * 150
    assert vector_search.nearest_vectors(df.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("run, label, least", [(quality.run_score_quality, "quality", 0.95), (toxicity.run_score_toxicity, "toxic", 0.95)])
def test_classifiers_agree_with_held_out_labels(spark, mid_dir, run, label, least):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    scored = run(spark, mid_dir)
    assert scored.count() == spark.read.parquet(f"{mid_dir}/documents.parquet").count()
    right = scored.where("held_out").join(labels, "doc_id").select(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]
    assert right >= least


def test_stages_take_odd_rows_and_empty_tables(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    # Made-up rows: nulls everywhere, repeated rows and an empty text.
    odd = spark.createDataFrame([(None, None, None, None, None), (9001, "", "en", "s", 0), (9001, "", "en", "s", 0)], docs.schema)
    kept = docs.unionByName(odd)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, kept, small_dir)
        assert after.columns == docs.columns and 0 < after.count() <= kept.count()
    assert corpus_pipeline.keep_one_of_each_group(spark, docs.limit(0), small_dir).count() == 0
    assert personal_data.find_personal_data(docs.limit(0), personal_data.fit_spans(docs.limit(0))).count() == 0
    assert corpus_pipeline.run(spark, small_dir).select("sequence_id").distinct().count() > 0
    assert packing.pack_documents(odd, packing.default_vocabulary()).count() == 3


def test_stages_leave_columns_with_names_like_their_own_alone(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").withColumns({c: F.concat(F.lit(c), "doc_id") for c in ("stays", "toxicity", "quality", "spans")})
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, small_dir)
    assert kept.columns == docs.columns and kept.count() > 0
    assert kept.where("stays <> concat('stays', doc_id) or toxicity <> concat('toxicity', doc_id) or quality <> concat('quality', doc_id)").isEmpty()


def test_operators_take_empty_tables(spark):
    texts = spark.createDataFrame([], "doc_id bigint, text string, n_chars bigint")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int, quality int")
    assert toxicity.score_toxicity(texts, toxicity.fit_toxicity(texts, labels)).count() == 0
    assert quality.score_quality(texts, quality.fit_quality(texts, labels)).count() == 0
    assert fingerprints.compare_edits(spark.createDataFrame([], "doc_id bigint, text string, edited_text string, next_text string")).count() == 0
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert chat.conversation_digests(chat.format_conversations(turns)).count() == 0
    assert byte_pairs.encode_texts(texts, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).count() == 0


def test_quality_scores_are_the_sum_over_all_pairs_of_features():
    machine = quality.FactorisationMachine(seed=3)
    machine.constant, machine.linear = 0.3, np.random.default_rng(4).normal(0, 1, quality.FEATURES).astype(np.float32)
    machine.factors *= 10
    for text in ("", "a few plain words, some of them again words", "x " * 50):
        at, values = quality.features(text, len(text), {})
        pairs = sum(float(machine.factors[at[i]] @ machine.factors[at[j]]) * values[i] * values[j] for i in range(len(at)) for j in range(i))
        expected = 1 / (1 + np.exp(-(machine.constant + machine.linear[at] @ values + pairs)))
        assert machine.score([(at, values)])[0] == pytest.approx(expected, rel=1e-4)


def test_restored_words_are_the_cheapest_readings():
    rng = np.random.default_rng(9)
    model = -np.log(rng.dirichlet(np.ones(toxicity.LETTERS), (toxicity.LETTERS, toxicity.LETTERS)))

    def every_reading(word, read=()):
        """All readings of a word as (cost, text) before the end is counted."""
        if not word:
            yield 0.0, "".join(read)
            return
        codes = [0, 0] + [ord(c) - 96 if "a" <= c <= "z" else 0 for c in read]
        c = word[0]
        letters = [(c, 0.0)] if "a" <= c <= "z" else [(r, toxicity.SUBSTITUTED) for r in toxicity.READINGS[c]]
        for letter, extra in letters:
            cost = extra + model[codes[-2], codes[-1], ord(letter) - 96]
            yield from ((cost + more, text) for more, text in every_reading(word[1:], (*read, letter)))
        skip = toxicity.DROPPED if not c.isalnum() else toxicity.REPEATED if read and read[-1] == letters[0][0] else None
        if skip is not None:
            yield from ((skip + more, text) for more, text in every_reading(word[1:], read))

    def total(cost, text):
        codes = [0, 0] + [ord(c) - 96 for c in text]
        return cost + model[codes[-2], codes[-1], 0]

    for word in ("1d10t", "a$$", "b@dd", "l00ser", "!7a"):
        readings = {}
        for cost, text in every_reading(word):
            readings[text] = min(total(cost, text), readings.get(text, np.inf))
        assert readings[toxicity.restore(word, model)] == pytest.approx(min(readings.values()))
