"""Token ids by a word-end BPE vocabulary stored as a ``tokenizers`` JSON file.

Such a vocabulary ignores white space, so a text's ids are the ids of its words
in a row.  Each Python worker remembers the words it has encoded.
"""

from __future__ import annotations

import codecs
import json
from array import array

import regex

from skiplens.llm.byte_pairs import byte_characters

#: Words and parts remembered per Python worker (about 200 bytes each); all are forgotten when it is full.
REMEMBERED = 400_000
#: White space to ``str.split`` but not to the vocabulary's normaliser.
SEPARATOR_CONTROLS = regex.compile("[\x1c-\x1f]")


class WordEncoder:
    """Ids of whole texts, without special tokens; strings that look like those are ordinary text."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            cut, _ = json.load(file)["pre_tokenizer"]["pretokenizers"]
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.normalizer = self.tokenizer.normalizer
        self.pattern = regex.compile(cut["pattern"]["Regex"])
        self.spell = "".join(byte_characters())
        self.parts: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def part(self, part: str) -> bytes:
        remembered = self.words if part.isalpha() else self.parts  # letters alone are a word of their own
        if (known := remembered.get(part)) is None:
            # Letters of ASCII stand for themselves.
            mapped = part if part.isascii() and part.isalpha() else codecs.charmap_decode(part.encode(), "strict", self.spell)[0]
            known = remembered[part] = array("i", [t.id for t in self.model.tokenize(mapped)]).tobytes()
        return known

    def word(self, word: str) -> bytes:
        if (known := self.words.get(word)) is None:
            # Below U+0180 normalising a word is lower-casing it.
            plain = word.lower() if word.isascii() or max(word) < "ƀ" else self.normalizer.normalize_str(word)
            if plain.isalpha():
                known = self.part(plain)
            elif plain[:-1].isalpha():  # the pattern parts a word from a single sign
                known = self.part(plain[:-1]) + self.part(plain[-1])
            else:
                known = b"".join([self.part(p) for p in self.pattern.findall(plain)])
            self.words[word] = known
        return known

    def encode(self, text: str) -> bytes:
        """All ids of a text as 32-bit integers."""
        if SEPARATOR_CONTROLS.search(text):
            return array("i", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if len(self.parts) + len(self.words) > REMEMBERED:
            self.parts.clear()
            self.words.clear()
        words, word = self.words, self.word
        return b"".join([words.get(w) or word(w) for w in text.split()])
