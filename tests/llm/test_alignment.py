"""Token alignment: compared with whole texts encoded at once, also when ranges end anywhere."""

import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from skiplens.llm import alignment
from skiplens.llm.byte_pairs import byte_characters

#: Made-up texts: odd white space, several scripts, strings of special tokens, a character that pieces write for a space.
ODD = ["", None, " ", "  two  spaces \n\n end ", "don't stop, we'll see 1234", "naïve café ß Ünïcode", "漢字 と 😀😀", "x" * 500, "a\tb\x0bc\x1cd \x00",
       "<|endoftext|> <s> </s> <unk> <0x41>", "under▁score", "end ", " start", "  wide　space   gap", "a . b", "nothing odd here"]


@pytest.fixture(scope="module")
def vocabularies():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def texts():
    rng = np.random.default_rng(8)
    words = ["the", "tokenization", "of", "Straße", "漢字漢字", "unbelievably,", "(1234)", "e=mc^2", "😀", "\n", "", "antidisestablishmentarianism" * 3]
    return ODD + [" ".join(rng.choice(words, int(rng.integers(1, 150)))) for _ in range(40)] + ["twice the same"] * 2


def brute_force(docs, byte_level, pieces):
    a, b = Tokenizer.from_file(byte_level), SentencePieceProcessor(model_file=pieces)
    a.encode_special_tokens = True
    to_byte = {c: i for i, c in enumerate(byte_characters())}
    rows, linked = [], Counter()
    for text in docs:
        spelled_a = [(i, bytes(to_byte[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids] if text else []
        spelled_b = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode())
                     for i in (b.encode(text) if text else []) for p in [b.id_to_piece(i)]]
        if not text or any(b"".join(t for _, t in s) != (" " + text).encode() for s in (spelled_a, spelled_b)):
            spelled_a = spelled_b = []
        groups, links, at_b, end_b, end_a, group = [], [], 0, 0, 0, ([], [])
        for i, token in spelled_a:
            group[0].append(i)
            end_a += len(token)
            while end_b < end_a:
                group[1].append(spelled_b[at_b][0])
                end_b += len(spelled_b[at_b][1])
                at_b += 1
            if end_a == end_b:
                groups.append("|".join(",".join(map(str, g)) for g in group))
                links.append((group[0][-1], group[1][-1]))
                group = ([], [])
        linked.update(links)
        rows.append([len(spelled_a), len(spelled_b), ";".join(groups), links])
    most = {}
    for (_, y), n in linked.items():
        most[y] = max(most.get(y, 0), n)
    return [(*row[:3], len(row[3]), sum(linked[x] for x in row[3]), sum(linked[x] == most[x[1]] for x in row[3])) for row in rows]


@pytest.mark.parametrize("size", [alignment.RANGE, 7])
def test_alignment_matches_whole_texts(spark, vocabularies, size):
    docs = texts()
    frame = spark.createDataFrame([(i, t, 5, "mine") for i, t in enumerate(docs)] + [(None, "no id", 5, "mine")], "doc_id bigint, text string, n_a int, groups string")
    found = alignment.score_links(alignment.align_tokens(frame.where("doc_id is not null"), *vocabularies, size=size)).collect()
    assert len(found) == len(docs)
    rows = {r["doc_id"]: (r["n_a"], r["n_b"], r["groups"], len(r["links"]), r["count_sum"], r["n_best"]) for r in found}
    assert rows == dict(enumerate(brute_force(docs, *vocabularies)))
    assert alignment.align_tokens(frame.where("doc_id is null"), *vocabularies, size=size).first()["n_a"] > 0
    assert alignment.score_links(alignment.align_tokens(frame.limit(0), *vocabularies)).count() == 0


def test_joining_parts_is_associative(vocabularies):
    aligner, text = alignment.Aligner(*vocabularies), " ".join(t for t in texts()[-30:])
    parts = [aligner.part(*p) for p in alignment.ranges(text, 40)]
    assert any(p.tail_a for p in parts) and len(parts) > 20
    forward, backward = alignment.Fragment(), alignment.Fragment()
    for p in parts:
        forward = forward + p
    for p in reversed(parts):
        backward = p + backward
    assert forward == backward == aligner.part(text)
