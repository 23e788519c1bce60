"""Find and redact personal data and secrets.

E-mail addresses, IP addresses, card and phone numbers in their usual formats
are found by rule.  Beyond those, generous patterns propose spans that may
overlap, boosted trees judge each by its format and context, and a threshold
per kind, set on candidates that the trees have not seen, selects what is added.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from skiplens.llm.boosting import BoostedTrees
from skiplens.llm.tasks import add_columns, texts_of

KINDS = ("email", "ip", "card", "phone")
#: Kinds that only the learned part finds.
LEARNED_KINDS = ("secret", "number", "address")
SPAN = ArrayType(StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())]))

#: Documents whose candidates the trees learn from at most, chosen by the hash of their id.
SAMPLE_DOCS = 8000
#: Share of accepted candidates that must be right on the unseen ones.
PRECISION = 0.98

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORTH_A_LOOK = re.compile(r"[0-9@=]")
#: Texts without any of these hold no candidate.
WORTH_PROPOSING = re.compile(r"(?i)[0-9@=:]|[(\[]at[)\]]")

#: Patterns that propose candidates: keys and long mixed strings, assigned values, numbers with separators, obscured addresses.
PROPOSALS = (
    ("secret", re.compile(r"(?<![A-Za-z0-9])(?=[A-Za-z]*[0-9])[A-Za-z0-9_/+-]{12,}={0,2}")),
    ("secret", re.compile(r"(?i)\b(?:pass(?:word|wd)?|pwd|token|secret|(?:api|access)[_-]?key)\b[\"']?\s{0,3}[=:]\s{0,3}[\"']?([^\s\"']{4,})")),
    ("number", re.compile(r"(?<![\w.])[(+]?[0-9][0-9 ().-]{5,40}[0-9](?![\w])")),
    ("number", re.compile(r"(?<![\w.-])(?:(?:[0-9]{3}-[0-9]{2}|(?:\+?1[ .-])?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3})[ .-][0-9]{4}|[0-9]{14,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![\w-])")),
    ("address", re.compile(r"(?i)[\w.+-]{1,64} ?(?:@|\(at\)|\[at\]) ?[\w-]{1,64}(?: ?(?:\.|\(dot\)|\[dot\]) ?[\w-]{2,24})+")),
    ("address", re.compile(r"(?i)[\w.+-]{1,64} ?(?:@|\(at\)|\[at\]) ?[\w-]{1,64}(?:(?:\.| ?(?:\(dot\)|\[dot\]) ?)[\w-]{2,24})+")),
)
NAME = re.compile(r"[\w.+-]")
CUES = re.compile(r"(?i)(pass(?!port)|pwd|token|secret|key|credential|login)|\b((?:cell|smart)?phone|tel|call|mobile|fax)|"
                  r"\b((?:credit)?card|visa|account|iban|ssn|social security|passport)|\b(e?mail|contact)")
#: What stands before and in the invented examples.
LEADS = ("", "it was ", "see page ", "between ", "in the year ", "call me at ", "phone: ", "tel. ", "my mobile is ", "ssn ", "account no. ", "passport ",
         "e-mail ", "contact: ", "password: \"", "token=", "the key is ")
FORMS = ("###-##-####", "(###) ###-####", "###-###-####", "###.###.####", "1-###-###-####", "0## #######", "0### ######", "## ## ## ## ##", "########", "#########",
         "20##-0#-1#", "1#.0#.20##", "19## - 20##", "### ### ###", "#.#######", "##.#.####", "#### #### ##", "~~~~~ (at) ~~~~~~ (dot) com", "~~~~.~~~~~[at]~~~~~~~.org",
         "~~~~~~ @ ~~~~~.net", "~~~~ (at) ~~~~. ~~~~~", "~~~ @ ~~~~~. ~~~~", "~~~~~~~~", "~~~~~#~#", "~~~~~~~~-##-~~~~~~", "20##/##/~~~~~-~~~~~~")
#: Numbers that are personal whatever stands before them: social security numbers, and phone numbers in groups of 3, 3 and 4.
NUMBER_FORMAT = re.compile(r"[0-9]{3}-[0-9]{2}-[0-9]{4}|(?:\+?1[ .-])?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}")
DATE = re.compile(r"(?:[0-9]{4}([ .-])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([ .-])[0-9]{1,2}\2(?:[0-9]{2}){1,2})(?: [0-9]{1,2})?|[0-9]{4} ?- ?[0-9]{4}")
ADDRESS_FORMAT = re.compile(r"(?i)[\w.+-]+ ?(?:@|\(at\)|\[at\]) ?[\w-]+(?:(?:\.| ?(?:\(dot\)|\[dot\]) ?)[\w-]+)*(?:\.| ?(?:\(dot\)|\[dot\]) ?)[a-z]{2,24}")
KEY_FORMAT = re.compile(r"AKIA[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|[0-9a-f]{32,}|[A-Za-z0-9_-]{20,}\.[A-Za-z0-9_-]{10,}")


def luhn(digits: str) -> bool:
    """The check that the last digit of card numbers makes possible."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join([c for c in text if "0" <= c <= "9"])


def _emails(text: str) -> list[tuple[str, int, int]]:
    """Addresses from left to right; looks back from each @, so long texts without one cost nothing."""
    found, free = [], 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            found.append(("email", start, m.end()))
            free = m.end()
    return found


def rule_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of all data that follows a rule, by start and then kind."""
    if not WORTH_A_LOOK.search(text):
        return []
    found = _emails(text)
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in CARD.finditer(text) if 14 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def candidates(text: str) -> list[tuple[str, int, int]]:
    """Spans that might be personal; they may overlap."""
    if not WORTH_PROPOSING.search(text):
        return []
    found = [(kind, *m.span(m.lastindex or 0)) for kind, pattern in PROPOSALS for m in pattern.finditer(text)]
    return [(kind, _start_of_name(text, start) if kind == "address" else start, end) for kind, start, end in found]


def _start_of_name(text: str, start: int) -> int:
    """Where the name of an address begins; patterns look at its last 64 characters only, so that they stay fast."""
    while start and NAME.match(text[start - 1]):
        start -= 1
    return start


def _cue(before: str) -> int:
    """Which group of cue words the last cue before a span belongs to; 0 without any."""
    return max(((m.start(), m.lastindex) for m in CUES.finditer(before)), default=(0, 0))[1]


def known_format(kind: str, span: str) -> bool:
    """Whether the format alone proves that a candidate is personal."""
    if kind == "number":
        return bool(NUMBER_FORMAT.fullmatch(span)) or 14 <= len(d := _digits(span)) <= 19 and luhn(d)
    return bool((KEY_FORMAT if kind == "secret" else ADDRESS_FORMAT).fullmatch(span))


def describe(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format and context of a candidate as numbers."""
    span, before, after = text[start:end], text[max(0, start - 24):start], text[end:end + 1]
    digits = _digits(span)
    classes = [bool(re.search(p, span)) for p in ("[a-z]", "[A-Z]", "[0-9]", r"[^\w\s]")]
    cue = _cue(before)
    groups = [len(g) for g in re.findall("[0-9]+", span)]
    changes = sum(a.isdigit() != b.isdigit() for a, b in zip(span, span[1:]))
    return [LEARNED_KINDS.index(kind), len(span), len(digits), len(digits) / len(span), sum(classes), changes / len(span),
            len(set(span)) / len(span), *[float(cue == i) for i in (1, 2, 3, 4)], before[-1:] in "=:\"'", after in "\"'", "." in span, "@" in span,
            luhn(digits) if len(digits) > 11 else 0, span.startswith("+"), span.count(" "), span[:1].isupper(),
            len(groups), *(groups + [0, 0, 0])[:3], groups[-1] if groups else 0, ". " in span or " ." in span,
            known_format(kind, span), bool(DATE.fullmatch(span))]


def covered(kind: str, start: int, end: int, spans: list[tuple[str, int, int]]) -> bool:
    """Whether one of ``spans`` overlaps a candidate; only a secret may hold shorter ones, as the rest of it must go too."""
    return any(s < end and start < e and not (kind == "secret" and start <= s and e <= end and e - s < end - start) for _, s, e in spans)


def known_personal(text: str, kind: str, start: int, end: int) -> bool:
    """Label for learning: the format of the span or the cue word before it proves what it is."""
    span = text[start:end]
    if known_format(kind, span):
        return True
    cue = _cue(text[max(0, start - 24):start])
    if kind == "number":
        return not DATE.fullmatch(span) and 7 <= len(_digits(span)) <= {2: 15, 3: 19}.get(cue, 0)
    if kind == "address":
        return "@" in span and cue == 4
    return cue == 1 and text[start - 1:start] in "=:\"'"


def examples() -> list[str]:
    """Invented texts with personal and harmless spans in forms that a corpus may hold too rarely to learn from.

    ``#`` becomes a digit and ``~`` a letter; every form follows every lead.
    """
    rng = np.random.default_rng(0)
    fill = {"#": "0123456789", "~": "abcdefghijklmnopqrstuvwxyz"}
    return [re.sub("[#~]", lambda m: str(rng.choice(list(fill[m[0]]))), f"{lead}{form} {tail}")
            for lead in LEADS for form in FORMS for tail in ("and more", "")]


class SpanModel:
    """Boosted trees and the least score of each learned kind."""

    def __init__(self, trees: BoostedTrees, thresholds: dict[str, float]):
        self.trees, self.thresholds = trees, thresholds

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """All personal data of a text: everything found by rule, and accepted candidates that overlap nothing better."""
        kept = rule_spans(text)
        if proposed := candidates(text):
            scores = self.trees.score(np.array([describe(text, *c) for c in proposed], dtype=float))
            for score, (kind, start, end) in sorted(zip(scores.tolist(), proposed), key=lambda x: (-x[0], x[1][1], -x[1][2])):
                if score >= self.thresholds[kind] and not covered(kind, start, end, kept):
                    kept.append((kind, start, end))
        order = KINDS + LEARNED_KINDS
        return sorted(kept, key=lambda s: (s[1], order.index(s[0])))


def fit_spans(docs: DataFrame, limit: int = SAMPLE_DOCS) -> SpanModel:
    """Learn from the candidates of at most ``limit`` documents, labelled by checks and formats that prove what they are.

    Candidates that overlap data found by rule are never added, so they do not
    count here.  Invented examples stand for forms that the documents lack.  A
    third of all sets the thresholds.  A kind without a threshold that is right
    often enough adds nothing.
    """
    chosen = docs.select("doc_id").where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit).distinct()
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text")

    def labelled(text):
        ruled = rule_spans(text)
        return [[*map(float, describe(text, *c)), float(known_personal(text, *c))] for c in candidates(text) if not covered(*c, ruled)]

    def label(batches):
        for batch in batches:
            rows = [row for text in texts_of(batch, "text") for row in labelled(text)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64()))], names=["row"])

    rows = [r[0] for r in sample.mapInArrow(label, "row array<double>").collect()]
    table = np.array(sorted(rows + [row for text in examples() for row in labelled(text)]), dtype=float)
    table = table[np.random.default_rng(0).permutation(len(table))]
    x, y = table[:, :-1], table[:, -1]
    unseen = np.arange(len(y)) % 3 == 0
    trees = BoostedTrees().fit(x[~unseen], y[~unseen])
    scores, thresholds = trees.score(x), {}
    for i, kind in enumerate(LEARNED_KINDS):
        of_kind = unseen & (x[:, 0] == i)
        order = np.argsort(-scores[of_kind], kind="stable")
        right = np.cumsum(y[of_kind][order]) / np.arange(1, len(order) + 1)
        enough = np.flatnonzero(right >= PRECISION)
        ranked = np.append(scores[of_kind][order], 0.0)  # the threshold lies halfway to the first one left out
        thresholds[kind] = max(float(ranked[enough[-1]] + ranked[enough[-1] + 1]) / 2, 0.5) if len(enough) else 2.0
    return SpanModel(trees, thresholds)


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``spans`` (array of kind, start and end in characters, end exclusive) for every whole text.

    Null and empty texts have none.
    """
    def prepare():
        def compute(batch: pa.RecordBatch) -> list:
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            return [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in model.spans(t)] for t in texts_of(batch, "text")], type=kind)]

        return compute

    return add_columns(docs, StructType([StructField("spans", SPAN)]), prepare)


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """Replace each span by its kind in brackets; overlapping spans become one, named by the first."""
    out, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def redact_documents(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; null texts stay null."""
    def prepare():
        return lambda batch: [pa.array([None if t is None else redact(t, model.spans(t)) for t in batch.column(
            batch.schema.get_field_index("text")).to_pylist()], type=pa.string())]

    return add_columns(docs, StructType([StructField("text", StringType())]), prepare).select(*docs.columns)


def span_digests(found: DataFrame) -> DataFrame:
    """Counts per rule-based kind, and the spans as text, for documents with ``spans``."""
    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    ruled, counts = of(*KINDS), [F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(ruled).cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def run_find_personal_data(spark, sf_dir: str) -> DataFrame:
    """Personal data in every stored document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return span_digests(find_personal_data(docs, fit_spans(docs)).drop("text"))
