"""Byte-level BPE: texts to token ids with character offsets, and back.

A byte-level vocabulary spells each byte as one printable character.  Texts are
cut by the vocabulary's split pattern, the bytes of every part are mapped to
those characters and the ``tokenizers`` library merges them.  Parts recur all
the time, so each Python worker remembers the ids of those it has seen.
"""

from __future__ import annotations

import base64
import os
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from skiplens.llm.tasks import add_columns, per_process, texts_of

#: How the rank files' vocabularies cut a text before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Parts remembered per Python worker (about 200 bytes each); all are forgotten when it is full.
REMEMBERED = 600_000


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next free one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    stand_in = {b: 0x100 + i for i, b in enumerate(others)}
    return [chr(stand_in.get(b, b)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: per line base64 of the bytes, a space and the id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def merges_of(ranks: dict[bytes, int]) -> list[tuple[bytes, bytes]]:
    """The merge that makes each token of several bytes, in order of rank.

    A token arises from the two parts that are left when its bytes are merged
    using lower ranks only.
    """
    merges = []
    for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            best, at = min((ranks.get(a + b, rank), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if best >= rank:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        if len(parts) == 2:
            merges.append((parts[0], parts[1]))
    return merges


class PartEncoder:
    """Token ids of texts by a byte-level BPE model, remembered per part of a text."""

    def __init__(self, path: str):
        from tokenizers.models import BPE

        ranks = read_ranks(path)
        characters = byte_characters()
        self.spell = dict(enumerate(characters))
        spelled = {token: "".join(characters[b] for b in token) for token in ranks}
        self.model = BPE({spelled[t]: i for t, i in ranks.items()}, [(spelled[a], spelled[b]) for a, b in merges_of(ranks)])
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.adjacent_spaces = regex.compile(r"\s\s")
        self.parts: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def part(self, part: str) -> bytes:
        """Ids of one match of the split pattern, as 32-bit integers."""
        if (known := self.parts.get(part)) is None:
            mapped = part.encode("utf-8", "replace").decode("latin-1").translate(self.spell)
            known = array("i", [t.id for t in self.model.tokenize(mapped)]).tobytes()
            self.parts[part] = known
        return known

    def word(self, word: str) -> bytes:
        """Ids of a run without spaces, with the space before it: mostly letters only, and so one part."""
        if word[1:].isalpha() and word[0] == " ":
            return self.part(word)
        if (known := self.words.get(word)) is None:
            known = self.words[word] = b"".join([self.part(p) for p in self.pattern.findall(word)])
        return known

    def encode(self, text: str) -> bytes:
        """Ids of a whole text.

        No match of the pattern runs across a space between two other
        characters, so such texts are looked up word by word.
        """
        if len(self.parts) + len(self.words) > REMEMBERED:
            self.parts.clear()
            self.words.clear()
        if self.adjacent_spaces.search(text):
            return b"".join([self.part(p) for p in self.pattern.findall(text)])
        first, *rest = text.split(" ")
        parts, words, word = self.parts, self.words, self.word
        return word(first) + b"".join([parts.get(w) or words.get(w) or word(w) for w in [" " + w for w in rest]])


def _lists(rows: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *(len(r) // 4 for r in rows)], dtype=np.int64).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(rows), dtype="<i4")))


def character_starts(text: str, ids: np.ndarray, byte_lengths: np.ndarray) -> np.ndarray:
    """Index of the character in which each token starts; tokens inside one character share its index."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    character = np.cumsum((raw & 0xC0) != 0x80) - 1
    starts = np.cumsum(byte_lengths[ids]) - byte_lengths[ids]
    return character[starts]


def encode_texts(df: DataFrame, ranks_path: str, text: str = "text", offsets: bool = False) -> DataFrame:
    """Add ``token_ids`` (array of int), and with ``offsets`` also ``token_starts``, for every whole text.

    Null and empty texts have no tokens.  Strings that look like special tokens
    are ordinary text.  Equal texts have equal ids; input columns named like
    the new ones are replaced.
    """
    fields = [StructField("token_ids", ArrayType(IntegerType()))]
    if offsets:
        fields.append(StructField("token_starts", ArrayType(IntegerType())))

    def prepare():
        encoder = per_process(("byte pairs", "encoder", ranks_path), lambda: PartEncoder(ranks_path))
        lengths = per_process(("byte pairs", "lengths", ranks_path), lambda: _token_lengths(ranks_path)) if offsets else None

        def compute(batch: pa.RecordBatch) -> list:
            texts = texts_of(batch, text)
            ids = [encoder.encode(t) for t in texts]
            columns = [_lists(ids)]
            if offsets:
                columns.append(_lists([character_starts(t, np.frombuffer(i, "<i4"), lengths).astype("<i4").tobytes() if i else b""
                                       for t, i in zip(texts, ids)]))
            return columns

        return compute

    return add_columns(df, StructType(fields), prepare)


def _token_table(path: str) -> list[bytes]:
    ranks = read_ranks(path)
    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


def _token_lengths(path: str) -> np.ndarray:
    return np.array([len(t) for t in _token_table(path)], dtype=np.int64)


def decode_tokens(df: DataFrame, ranks_path: str, tokens: str = "token_ids") -> DataFrame:
    """Add ``decoded`` (binary): the bytes that the ids in ``tokens`` spell.

    Characters whose bytes lie in several tokens come out whole, since bytes
    are joined before anything reads them as text; see ``as_text``.  Null is
    decoded like an empty list.  An unknown id raises an error.
    """
    def prepare():
        table = per_process(("byte pairs", "bytes", ranks_path), lambda: _token_table(ranks_path))

        def compute(batch: pa.RecordBatch) -> list:
            column = batch.column(batch.schema.get_field_index(tokens))
            ids, ends = column.flatten().to_pylist(), np.cumsum(pc.fill_null(pc.list_value_length(column), 0).to_numpy())
            return [pa.array([b"".join([table[i] for i in ids[a:b]]) for a, b in zip([0, *ends], ends)], type=pa.binary())]

        return compute

    return add_columns(df, StructType([StructField("decoded", BinaryType())]), prepare)


def as_text(decoded):
    """Decoded bytes as text; bytes of a character that was cut off read as U+FFFD."""
    return F.decode(decoded, "UTF-8")


def run_byte_pair_round_trip(spark, sf_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and give both as digests."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_texts(documents, path).drop("text")
    return decode_tokens(encoded, path).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
