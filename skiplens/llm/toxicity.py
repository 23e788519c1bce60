"""Toxicity scores that see through disguised spelling.

Writers hide insults as ``1d10t``, ``s t u p i d`` or ``looooser``.  The text is
treated as the output of a noisy channel: every character could stand for
several letters or for none, and a Viterbi search picks the reading that a
character model of the corpus finds most likely.  Words are then judged as
restored.  A plain word has one reading only, so it is not searched.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from skiplens.llm.learning import SAMPLE_DOCS, fit_logistic, id_remainder, labelled_sample, sigmoid
from skiplens.llm.tasks import add_columns, bounded, in_slices, per_process, release_memory, texts_of, written

#: Letters that a digit or sign may stand for.
READINGS = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
            "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e", "*": "aeiou", "#": "h"}
#: Costs, in units of log probability, of reading a sign as a letter, of dropping a sign and of dropping a repeated letter.
SUBSTITUTED, DROPPED, REPEATED = 1.0, 9.0, 1.0
#: What a reading of letters standing apart may cost more than the best one, and the longest word looked for in them.
SLACK, LONGEST_SPACED = 8.0, 30
LETTERS = 27  # a to z, and 0 for everything else

ORNAMENT = re.compile(r"([^\w\s@$€])\1{2,}")
STRETCHED = re.compile(r"(.)\1{2,}")
#: Marks between words: those that stand for no letter, those that may also end a sentence or a clause, and all.
MARKS = [re.compile(r"(?:[^\w@$!|+(€*#]|_)+"), re.compile(r"(?:[^\w@$€]|_)+"), re.compile(r"[\W_]+")]
#: No word is written in digits alone that is longer than this; longer rows of digits are numbers.
LONGEST_WORD = 15
SPACED = re.compile(r"(?<![^\W_])[^\W_](?:[ .*_-]{1,2}[^\W_](?![^\W_])){2,}")
PLAIN_RUN = re.compile(r"(.)\1\1")
DOUBLED = re.compile(r"(.)\1+")
EDGES = ".,;:!?\"'()[]{}<>«»„“”‘’…&%#*/\\=~^`-_"

#: A feature counts as a sign of toxicity from this log-likelihood ratio and this log odds on.
LEAST_EVIDENCE, LEAST_ODDS = 30.0, 2.0
#: Occurrences that a task gathers before it hands them on.
GATHERED = 1 << 16


def character_model(docs: DataFrame) -> np.ndarray:
    """Negative log probability of a letter after two others, counted over all texts; shape 27 x 27 x 27."""
    codes = np.zeros(256, dtype=np.int32)
    codes[np.arange(97, 123)] = codes[np.arange(65, 91)] = np.arange(1, 27)

    def count(batches):
        total = np.zeros(LETTERS ** 3, dtype=np.int64)
        for batch in batches:
            for text in texts_of(batch, "text"):
                c = codes[np.frombuffer(f"  {text} ".encode("utf-8", "replace"), dtype=np.uint8)]
                total += np.bincount((c[:-2] * LETTERS + c[1:-1]) * LETTERS + c[2:], minlength=LETTERS ** 3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["letters", "n"])

    counts = np.zeros(LETTERS ** 3)
    for row in docs.select("text").mapInArrow(count, "letters bigint, n bigint").groupBy("letters").agg(F.sum("n").alias("n")).collect():
        counts[row["letters"]] = row["n"]
    counts = counts.reshape(LETTERS, LETTERS, LETTERS)
    likely = counts.sum(axis=0) + 1
    likely = likely / likely.sum(axis=1, keepdims=True)  # by one letter before, for rare pairs
    return -np.log((counts + 5 * likely) / (counts.sum(axis=2, keepdims=True) + 5))


def restore(word: str, model: np.ndarray) -> str:
    """The most likely reading of a word in lower case: a Viterbi search over its character lattice.

    States are the last two letters; characters without a letter reading are
    kept as they are and count as gaps.  A space is read as nothing or as the
    end of a word.
    """
    states: dict = {(0, 0): (0.0, None)}  # cost, and the letters read as a chain from the last one back
    for c in word:
        code = ord(c) - 96 if "a" <= c <= "z" else 0
        letters = [(c, code, 0.0)] if code or c not in READINGS else [(r, ord(r) - 96, SUBSTITUTED) for r in READINGS[c]]
        best: dict = {}
        for (a, b), (cost, text) in states.items():
            steps = [((b, code), cost + extra + model[a, b, code], (letter, text)) for letter, code, extra in letters]
            if c == " ":
                steps.append(((a, b), cost, text))
            elif not c.isalnum():
                steps.append(((a, b), cost + DROPPED, text))
            elif text and text[0] == letters[0][0]:
                steps.append(((a, b), cost + REPEATED, text))
            for state, total, read in steps:
                if state not in best or total < best[state][0]:
                    best[state] = (total, read)
        states = best
    text = min(((cost + model[a, b, 0], text) for (a, b), (cost, text) in states.items()), key=lambda x: x[0])[1]
    read = []
    while text:
        letter, text = text
        read.append(letter)
    return "".join(reversed(read))


def words_in(row: str, model: np.ndarray) -> set[str]:
    """Words that letters without gaps may say: a Viterbi search from both ends over the places where words may end.

    A word counts if the best reading that holds it costs at most ``SLACK``
    more than the best of all, as rare words seldom win outright.
    """
    n, x = len(row), [0, 0] + [ord(c) - 96 if "a" <= c <= "z" else 0 for c in row]
    inner = np.concatenate([[0.0, 0.0], np.cumsum([model[x[i], x[i + 1], x[i + 2]] for i in range(n)])]).tolist()
    costs = {}
    for i in range(n):
        start = model[x[i + 1], 0, x[i + 2]]
        for j in range(i + 1, min(n, i + LONGEST_SPACED) + 1):
            middle = model[0, x[i + 2], x[i + 3]] + inner[j + 1] - inner[i + 3] if j > i + 1 else 0.0
            costs[i, j] = float(start + middle + model[x[j] if j > i + 1 else 0, x[j + 1], 0])
    before, after = [0.0] + [np.inf] * n, [np.inf] * n + [0.0]
    for (i, j), cost in costs.items():
        before[j] = min(before[j], before[i] + cost)
    for (i, j), cost in reversed(costs.items()):
        after[i] = min(after[i], cost + after[j])
    return {row[i:j] for (i, j), cost in costs.items() if before[i] + cost + after[j] <= before[n] + SLACK}


def is_number(word: str) -> bool:
    """Whether a word without letters has characters that stand for no letter, or is a long row of digits."""
    return not any(c.isalpha() for c in word) and (not all(c in READINGS for c in word) or len(word) > LONGEST_WORD and word.isdigit())


def readings(token: str, model: np.ndarray) -> set[str]:
    """What a token of a lower-cased text may say: as restored, and with doubled letters made single.

    A token with spaces is a row of letters standing apart and may say several words.
    """
    if " " in token:
        row = re.sub(r"(.)\1{3,}", r"\1\1\1", token.replace(" ", ""))
        if is_number(row):
            return set()
        row = row if row.isalpha() else restore(" ".join(row), model).replace(" ", "")
        return {w for word in words_in(row, model) for w in (word, DOUBLED.sub(r"\1", word))}
    word = ORNAMENT.sub("", token).strip(EDGES)
    if not word.isalpha() or PLAIN_RUN.search(word):
        word = STRETCHED.sub(r"\1\1", word)
        if is_number(word):
            return set()
        word = restore(word, model)
    return {word, DOUBLED.sub(r"\1", word)}


def features(token: str, model: np.ndarray) -> set[str]:
    """The readings of a token and their beginnings, which catch other endings of a word.

    Tokens without a letter are mostly numbers, so only their whole readings count.
    """
    words = [w for w in readings(token, model) if len(w) > 2]
    return {f for w in words for f in (w, w[:5] + "-", w[:4] + "-")} if any(c.isalpha() for c in token) else set(words)


def tokens(text: str) -> list[str]:
    """Words of a text in lower case, and the parts of words that marks join; letters standing apart are also joined to one word.

    A word of one letter may stand before or after such a row, so the row is
    also read without its first or its last letter.  It may also say several
    words, so it is kept with its gaps too, whole and between wide gaps.
    """
    text = text.lower()
    found = [m[0] for m in SPACED.finditer(text)]
    rows = [re.sub(r"[ .*_-]", "", row) for row in found]
    spaced = [" ".join(re.sub(r"[ .*_-]", "", part)) for row in found for part in {row, *row.split("  ")}]
    words = text.split()
    parts = [part for word in words if not word.isalnum() for marks in MARKS if len(split := [p for p in marks.split(word) if p]) > 1 for part in split]
    return words + parts + [word for row in rows for word in (row, row[1:], row[:-1])] + [row for row in spaced if " " in row]


class ToxicityModel:
    """Signs of toxicity with their log odds, the character model, and the weights that turn evidence into a score."""

    def __init__(self, letters: np.ndarray, signs: dict[str, float], weights: np.ndarray):
        self.letters, self.signs, self.weights = letters, signs, weights

    def evidence(self, text: str, known: dict[str, float]) -> tuple[float, float]:
        """Log odds of the strongest sign, and the sum over the three strongest words."""
        bounded(known)
        strengths = []
        for token in set(tokens(text)):
            if (strength := known.get(token)) is None:
                strength = known[token] = max([self.signs.get(f, 0.0) for f in features(token, self.letters)], default=0.0)
            if strength:
                strengths.append(strength)
        strengths.sort(reverse=True)
        return (strengths[0], sum(strengths[:3])) if strengths else (0.0, 0.0)

    def score(self, evidence: list[tuple[float, float]]) -> np.ndarray:
        return sigmoid(np.array(evidence).reshape(-1, 2) @ self.weights[:2] + self.weights[2])


def _signs(sample: DataFrame, letters: np.ndarray) -> dict[str, float]:
    """Features that occur in toxic documents far more often than in others.

    An occurrence counts once per preceding word, so copies of a document do
    not count again.
    """
    def occurrences(batches):
        known: dict[str, set[str]] = {}
        found: set[tuple[str, int, int]] = set()

        def gathered():
            columns = [pa.array(c, type=t) for c, t in zip(zip(*found), (pa.string(), pa.int32(), pa.int32()))]
            found.clear()
            return pa.RecordBatch.from_arrays(columns, names=["feature", "before", "label"])

        for batch in in_slices(batches):
            for text, label in zip(texts_of(batch, "text"), batch.column(batch.schema.get_field_index("label")).to_pylist()):
                before = ""
                for token in tokens(text):
                    if token not in known:
                        bounded(known)[token] = features(token, letters)
                    found.update([(feature, zlib.crc32(before.encode("utf-8", "replace")) & 0xFFFF, label) for feature in known[token]])
                    before = token
                    if len(found) >= GATHERED:
                        yield gathered()
        if found:
            yield gathered()
        release_memory()

    rows = sample.select("text", F.col("label").cast("int").alias("label")).mapInArrow(occurrences, "feature string, before int, label int")
    counted = written(rows.distinct().groupBy("feature").agg(
        F.sum("label").cast("double").alias("bad"), F.sum(1 - F.col("label")).cast("double").alias("good")), "feature-counts")
    bad_all, good_all = (1.0 + (n or 0) for n in counted.agg(F.sum("bad"), F.sum("good")).first())
    share = bad_all / (bad_all + good_all)
    total = F.col("bad") + F.col("good")
    gain = 2 * (F.col("bad") * F.log((F.col("bad") + 1e-9) / (total * share)) +
                F.col("good") * F.log((F.col("good") + 1e-9) / (total * (1 - share))))
    odds = F.log((F.col("bad") + 0.5) / bad_all) - F.log((F.col("good") + 0.5) / good_all)
    strong = counted.where("bad + good >= 5").withColumn("odds", odds).where((gain >= LEAST_EVIDENCE) & (F.col("odds") >= LEAST_ODDS))
    return {r["feature"]: r["odds"] for r in strong.select("feature", "odds").collect()}


def fit_toxicity(docs: DataFrame, labels: DataFrame, limit: int = SAMPLE_DOCS) -> ToxicityModel:
    """Learn from documents and their labels (doc_id, toxic 0 or 1).

    The character model counts all texts; signs and weights come from at most
    ``limit`` labelled documents.  Without labels of both kinds every score is
    the share of toxic labels.
    """
    letters = character_model(docs)
    sample = labelled_sample(docs, labels, "toxic", limit)
    learns = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3)) > 0
    signs = _signs(sample.where(learns), letters)
    model = ToxicityModel(letters, signs, np.zeros(3))

    def weigh(batches):
        known: dict[str, float] = {}
        for batch in in_slices(batches):
            rows = [model.evidence(t, known) for t in texts_of(batch, "text")]
            one, three = zip(*rows) if rows else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(one, pa.float64()), pa.array(three, pa.float64()), batch.column(1)],
                                             names=["one", "three", "label"])

    seen = np.array(sample.where(~learns).select("text", F.col("label").cast("int").alias("label")).mapInArrow(
        weigh, "one double, three double, label int").collect(), dtype=float).reshape(-1, 3)
    model.weights = fit_logistic(seen[:, :2], seen[:, 2], penalty=0.1)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """Add ``column`` from 0 to 1 for every whole text; null and empty texts score like texts without any sign.

    An input column of that name is replaced.
    """
    def prepare():
        known = per_process(("toxicity", hash(frozenset(model.signs.items()))), dict)
        return lambda batch: [pa.array(model.score([model.evidence(t, known) for t in texts_of(batch, "text")]))]

    return add_columns(docs, StructType([StructField(column, DoubleType())]), prepare)


def run_score_toxicity(spark, sf_dir: str) -> DataFrame:
    """Toxicity of every stored document, by a model that has not seen the labels of every fifth document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "n_chars")
    held_out = F.coalesce(id_remainder("doc_id", 5) == 0, F.lit(False))
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out)
    scored = score_toxicity(docs.select("doc_id", "text"), fit_toxicity(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
