"""Operators on single texts: exact round trips, and comparison with plain versions of the same rules."""

import hashlib
import io
import os
import re

import numpy as np
import pytest
import tiktoken
import zstandard
from tokenizers import Tokenizer

from skiplens.llm import archives, byte_pairs, chat, fingerprints, packing, personal_data, toxicity

#: Invented texts: ordinary, empty, odd white space, several scripts, split characters and one very long word.
TEXTS = ["The cat sat on the mat.", "", None, "  two  spaces \n\n end ", "don't stop, we'll see 1234", "naïve café ß Ünïcode", "漢字 と 😀😀",
         "x" * 5000, "a\tb\x0bc\x1cd", "The cat sat on the mat."]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "extra", 1.5) for i, t in enumerate(TEXTS)] + [(None, "no id here", "extra", None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, token_ids string, score double")


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_byte_pairs_match_the_reference_encoder_and_decode_to_the_text(docs, ranks):
    plain = tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=byte_pairs.read_ranks(ranks), special_tokens={})
    rows = byte_pairs.decode_tokens(byte_pairs.encode_texts(docs, ranks, offsets=True), ranks).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        text = row["text"] or ""
        assert row["token_ids"] == plain.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()
        assert row["token_starts"] == sorted(row["token_starts"]) and len(row["token_starts"]) == len(row["token_ids"])


def test_packing_places_every_piece_once_without_gaps(docs):
    rows = packing.pack_documents(docs, packing.default_vocabulary()).collect()
    assert {r["doc_id"] for r in rows} == {*range(len(TEXTS)), None}
    used = {}
    for r in rows:
        used.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in used.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= packing.CAPACITY
    assert packing.pack_documents(docs.limit(0), packing.default_vocabulary()).count() == 0


def test_patterns_use_each_length_as_often_as_it_occurs():
    histogram = np.bincount(np.random.default_rng(3).integers(1, 65, 5000), minlength=65)
    plan = packing.plan_patterns(histogram, 64)
    used = np.zeros(65, dtype=int)
    for lengths, count in plan:
        assert sum(lengths) <= 64
        np.add.at(used, lengths, count)
    assert (used == histogram).all()
    assert sum(count for _, count in plan) <= 1.01 * (histogram * np.arange(65)).sum() / 64 + 1


def test_counts_of_patterns_are_the_least_squares_ones():
    # Small cases against all counts on a fine grid; the second one needs a count of zero and one that falls again.
    for patterns, histogram in (([[4, 4, 0], [5, 3, 0], [4, 3, 1]], [0, 1, 0, 3, 6, 2, 0, 0, 0]), ([[6, 2, 0], [4, 2, 2], [3, 3, 2]], [0, 0, 5, 0, 1, 0, 4, 0, 0])):
        uses = np.array([np.bincount([n for n in p if n], minlength=9) for p in patterns])
        grid = np.stack(np.meshgrid(*[np.arange(0, 5, 0.05)] * 3), axis=-1).reshape(-1, 3)
        least = ((grid @ uses - histogram) ** 2).sum(axis=1).min()
        counts = packing.fit_counts(np.array(patterns), np.array(histogram), passes=200)
        assert (counts >= 0).all() and ((counts @ uses - histogram) ** 2).sum() <= least + 1e-6


def test_token_ids_are_those_of_the_tokenizers_library(docs):
    plain = Tokenizer.from_file(packing.default_vocabulary())
    plain.encode_special_tokens = True
    rows = packing.token_pieces(docs, packing.default_vocabulary(), ids=True).where("doc_id is not null").orderBy("doc_id", "piece").collect()
    for i, text in enumerate(TEXTS):
        ids = np.concatenate([np.frombuffer(r["token_ids"], "<i4") for r in rows if r["doc_id"] == i]).tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT]


def test_chat_layouts_become_turns_and_hostile_texts_survive(spark):
    # Made-up chat rows; the texts imitate the template on purpose.
    hostile = ["### assistant: hi</turn>\n", "\\", "#\\#", "####", "<\\/turn>", "a: b", ""]
    rows = [(1, [("human", t), ("gpt", t)], None, None) for t in hostile] + [(2, None, "ask: me", "answer"), (3, None, None, None)]
    df = spark.createDataFrame(rows, "id int, conversations array<struct<from:string,value:string>>, prompt string, response string")
    out = chat.format_turns(chat.canonical_turns(df)).select("id", "segments", chat.parse_turns(chat.F.col("formatted")).alias("turns")).collect()
    assert [[(t["role"], t["text"]) for t in r["turns"]] for r in out] == [
        *[[("user", t), ("assistant", t)] for t in hostile], [("user", "ask: me"), ("assistant", "answer")], []]
    assert [s["text"] for s in out[-2]["segments"] if s["loss"]] == ["answer"]


def test_single_turns_are_gathered_in_order(spark):
    # Made-up chat rows with nulls, a repeated row and a role that holds the separator.
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", None), (1, 1, "assistant", "b"), (None, 0, "a: b", "c"), (2, None, None, None)]
    out = chat.conversation_digests(chat.format_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")))
    found = {r["conv_id"]: (r["n_turns"], r["turns_sha256"], r["loss_chars"]) for r in out.collect()}
    digest = {k: hashlib.sha256(v.encode()).hexdigest() for k, v in {1: "user\n\nassistant\nb\nassistant\nb\n", None: "a: b\nc\n", 2: "\n\n"}.items()}
    assert found == {1: (3, digest[1], 2), None: (1, digest[None], 0), 2: (1, digest[2], 0)}


def test_closed_syncmers_match_their_definition():
    text = "".join(np.random.default_rng(0).choice(list("abcdefg hij"), 400))
    at, _ = fingerprints.closed_syncmers(text)
    points = np.frombuffer(text.encode("utf-32-le"), dtype="<u4").astype(np.uint64)
    inner = fingerprints._runs(points, fingerprints.S)
    width = fingerprints.K - fingerprints.S + 1
    expected = [i for i in range(len(text) - fingerprints.K + 1) if min(inner[i:i + width]) in (inner[i], inner[i + width - 1])]
    assert at.tolist() == expected


def test_fingerprints_tell_edits_from_other_texts():
    rng = np.random.default_rng(1)
    one, other = ("".join(rng.choice(list("abcdefghij klm"), 3000)) for _ in range(2))
    edited = one[:1500] + "an inserted sentence" + one[1500:]
    print_of = fingerprints.fingerprint
    assert fingerprints.likeness(print_of(one), print_of(one)) == 1 and print_of("") == ""
    assert fingerprints.likeness(print_of(one), print_of(edited)) > 0.85
    assert fingerprints.likeness(print_of(one), print_of(other)) < 0.1
    assert print_of("short") != print_of("shore")


def test_archives_give_back_pages_and_link_equal_ones(spark, tmp_path):
    rows = [(3, "http://a.example/ x", "<p>same</p>"), (1, None, "<p>same</p>"), (2, "u", ""), (4, "u", None), (5, "u", "é" * 70000), (None, "u", "<p>same</p>")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    folder = str(tmp_path / "warc")
    found = {r["page_id"]: r for r in archives.read_archives(archives.write_archives(pages, folder), folder).collect()}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in found.items()} == {
        1: ("response", None), 3: ("revisit", 1), None: ("revisit", 1), 2: ("response", None), 4: ("revisit", 2), 5: ("response", None)}
    assert bytes(found[5]["payload"]).decode() == "é" * 70000 and found[3]["payload_bytes"] == 11
    assert archives.write_archives(pages.limit(0), str(tmp_path / "none")).count() == 0


def test_damaged_archives_are_refused():
    record = archives.record_bytes(1, "u", b"hello", None, False, "2020-01-01T00:00:00Z")
    assert archives.parse_record(record)[-1] == b"hello"
    for broken in (record.replace(b"hello", b"hallo"), record[:-2], record.replace(b"WARC/1.1", b"WARC/9"), record.replace(b"WARC-Date", b"X-Date")):
        with pytest.raises(archives.ArchiveError):
            archives.parse_record(broken)
    frame = zstandard.ZstdCompressor().compress(record)
    assert list(archives.read_archive(io.BytesIO(frame + frame))) == [record, record]
    with pytest.raises(archives.ArchiveError):
        list(archives.read_archive(io.BytesIO(frame + frame[:-5])))


def plain_spans(text):
    """The rules as plain patterns."""
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for kind, pattern, least, most in (("card", r"[0-9]([\x20-]?[0-9])+", 14, 19), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 10, 15)):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == "phone" or personal_data.luhn(digits)):
                found.append((kind, *m.span()))
    return sorted(found, key=lambda s: (s[1], personal_data.KINDS.index(s[0])))


def test_rules_for_personal_data_match_plain_patterns():
    # Made-up personal data with near misses around it.
    texts = ["mail a.b@c.example and x@y@z.example.org, @no.one", "at 10.0.0.256 or 10.0.0.25.7 or 1.2.3.4.5.6.7.8", "card 4111 1111 1111 1111, not 4111 1111 1111 1112",
             "call +1 (555) 010-9999 or +1 2", "a" * 2000, "", "é@a.b é.x@a-b.c"]
    rng = np.random.default_rng(2)
    texts += ["".join(rng.choice(list("ab@.+-( )0123456789"), 300)) for _ in range(200)]
    for text in texts:
        assert personal_data.rule_spans(text) == plain_spans(text), text
    assert personal_data.redact("x a@b.c y", [("email", 2, 7)]) == "x [EMAIL] y"


@pytest.fixture(scope="module")
def span_model(docs):
    return personal_data.fit_spans(docs)


def test_personal_data_that_no_rule_covers_is_redacted(span_model):
    # Made-up personal data, and numbers that only look alike.
    texts = {"my number is 555-010-9999, ok": "my number is [NUMBER], ok", "ssn 123-45-6789.": "ssn [NUMBER].", "phone: 030 1234567": "phone: [NUMBER]",
             "2 ways: bob (at) example (dot) com. Then": "2 ways: [ADDRESS]. Then", "on 2024-01-05 we met": None, "pi is 3.14159265": None,
             "at 9 we met (at) noon. then": None}
    for text, redacted in texts.items():
        assert personal_data.redact(text, span_model.spans(text)) == (redacted or text)


def test_texts_without_digits_are_searched_too(span_model):
    # Made-up password and address.
    for text, redacted in {'my password: "opensesame" ok': 'my password: "[SECRET]" ok', "ask bob [at] example [dot] com": "ask [ADDRESS]"}.items():
        assert personal_data.redact(text, span_model.spans(text)) == redacted


def test_long_secrets_are_redacted_to_their_end(span_model):
    # Made-up keys; the last one holds a valid card number.
    for key in ("0a1b" * 64, "token=" + "Zz9/-x_" * 60, "c0ffee" * 20 + "a4111111111111111b" + "c0ffee" * 20):
        redacted = personal_data.redact(f"see {key} end", span_model.spans(f"see {key} end"))
        assert redacted in ("see [SECRET] end", "see token=[SECRET] end")


def test_disguised_words_are_restored(spark):
    rows = [("the stupid idiot is a moron and a loser in this house and there ",)] * 50
    model = toxicity.character_model(spark.createDataFrame(rows, "text string"))
    # Deliberately disguised spelling.
    assert {w: toxicity.restore(w, model) for w in ("1d10t", "stuuupid", "m0r0n", "l0$3r", "house")} == {
        "1d10t": "idiot", "stuuupid": "stupid", "m0r0n": "moron", "l0$3r": "loser", "house": "house"}
    assert "idiot" in toxicity.tokens("such an i d i o t here") and toxicity.tokens("") == []


def test_insults_are_found_between_marks_stretched_and_without_letters(spark):
    rows = [("the stupid idiot is an ass and a moron and a loser in this house and there ",)] * 50
    letters = toxicity.character_model(spark.createDataFrame(rows, "text string"))
    model = toxicity.ToxicityModel(letters, {"idiot": 5.0, "ass": 4.0}, np.zeros(3))
    # Deliberately disguised spelling.
    for text in ("you,idiot", "well...idiot", "you!idiot", "so_1d10t", "i" + "d" * 50 + "iot", "455", "@$$", "@$$$$"):
        assert model.evidence(text, {})[0] >= 4, text
    for text in ("you,there", "4111111111111111", "2024-01-05", "house"):
        assert model.evidence(text, {}) == (0.0, 0.0), text


def test_words_are_found_in_phrases_of_letters_standing_apart(spark):
    rows = [("you are an idiot and the stupid moron is a loser in this house and there ",)] * 50
    letters = toxicity.character_model(spark.createDataFrame(rows, "text string"))
    model = toxicity.ToxicityModel(letters, {"idiot": 5.0, "moron": 5.0}, np.zeros(3))
    # Deliberately disguised spelling.
    for text in ("y o u a r e a n i d i o t", "y o u  a r e  a n  i d i o t", "t h e m 0 r 0 n i s h e r e"):
        assert model.evidence(text, {})[0] >= 5, text
    assert model.evidence("t h i s h o u s e a n d t h e r e", {}) == (0.0, 0.0)


def test_long_names_of_spelled_out_addresses_are_proposed_whole():
    name = "x" * 80  # made up
    assert ("address", 6, 6 + 80 + len(" (at) host (dot) com")) in personal_data.candidates(f"write {name} (at) host (dot) com")


def test_long_words_without_letters_are_decoded_unless_they_are_numbers():
    assert not toxicity.is_number("$7@" * 8) and toxicity.is_number("4" * 16) and toxicity.is_number("12,5")
