"""Token ids of whole texts from a tokenizer file, with a cache of words.

The tokenizer drops white space, so the ids of a text are the ids of its space-separated
words in a row.  Each distinct word goes through the tokenizers library once per worker;
the cache is emptied when it is full.
"""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Iterable, Iterator
from itertools import islice
from operator import itemgetter
from unicodedata import normalize

import numpy as np

CACHED_WORDS = 1_000_000
# Words sent through the tokenizer in one text.
JOINED_WORDS = 256
# Texts whose new words are looked up together.
TEXTS_AT_ONCE = 256

# Latin letters that stay letters in lower case; İ is not one of them.
_latin = re.compile("[A-Za-zÀ-ÖØ-öø-įı-ɏ]+").fullmatch
_MARKS = string.punctuation.replace("_", "")

# Splits that keep a run of letters whole.
_WHOLE_LETTERS = {r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}

_encoders: dict[str, "WordEncoder"] = {}


def _without_rules(definition: dict) -> dict | None:
    """The definition for lower-case Latin words between spaces, which its own rules leave as they are.

    None if it has rules that may change or split such words.
    """
    rules, splits = definition["normalizer"] or {}, definition["pre_tokenizer"] or {}
    changes = [(r["type"], r.get("pattern")) for r in rules.get("normalizers", [rules] if rules else [])]
    harmless = [("NFC", None), ("Lowercase", None), ("Replace", {"Regex": r"\s+"})]
    steps = splits.get("pretokenizers", [])
    if any(c not in harmless for c in changes) or [s["type"] for s in steps] != ["Split", "ByteLevel"]:
        return None
    if steps[0]["pattern"].get("Regex") not in _WHOLE_LETTERS or steps[1]["add_prefix_space"] or steps[1]["use_regex"]:
        return None
    spaces = {"type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, steps[1]]}
    return definition | {"normalizer": None, "pre_tokenizer": spaces, "added_tokens": []}


class WordEncoder:
    """Encodes texts with a tokenizer that ignores case and never joins words across white space."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.words: dict[str, bytes] = {"": b""}
        whole = json.loads(definition)
        suffix = whole["model"].get("end_of_word_suffix")
        self.word_ends = None
        if suffix:
            self.word_ends = np.zeros(size, dtype=bool)
            for token, number in self.tokenizer.get_vocab().items():
                self.word_ends[number] = token.endswith(suffix)
        bare = _without_rules(whole)
        # For lower-case Latin words; much faster than the rules for any text.
        self.latin = Tokenizer.from_str(json.dumps(bare)) if bare else self.tokenizer

    def _letters(self, words: list[str], tokenizer) -> None:
        """Learn words of letters alone, many in one call: each ends in a word-end token."""
        for at in range(0, len(words), JOINED_WORDS):
            part = words[at : at + JOINED_WORDS]
            found = tokenizer.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids
            ids = np.array(found, dtype=self.dtype)
            stops = (np.flatnonzero(self.word_ends[ids]) + 1).tolist()
            if len(stops) != len(part):
                self._each(part)
                continue
            data, width, begin = ids.tobytes(), self.dtype.itemsize, 0
            for word, stop in zip(part, stops):
                self.words[word] = data[begin * width : stop * width]
                begin = stop

    def _each(self, words: list[str]) -> None:
        for word, found in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            self.words[word] = np.array(found.ids, dtype=self.dtype).tobytes()

    def _learn(self, words: Iterable[str]) -> None:
        if self.word_ends is None:
            return self._each(list(words))
        built, latin, letters, others = [], set(), set(), []
        for word in words:
            # Marks after letters are a word of their own, and case is ignored.
            core = word if word.isalpha() else word.rstrip(_MARKS)
            if core.isascii() and core.isalpha() or _latin(core):
                low = core.lower()
                latin.add(low)
                if low != word:
                    built.append((word, low, word[len(core) :]))
            # Some letters leave a loose accent when normalized, which would join the marks.
            elif core.isalpha() and normalize("NFC", core).lower().isalpha():
                letters.add(core)
                if core != word:
                    built.append((word, core, word[len(core) :]))
            else:
                others.append(word)
        known = self.words
        self._each([*others, *{marks for _, _, marks in built}.difference(known)])
        self._letters(list(latin.difference(known)), self.latin)
        self._letters(list(letters.difference(known)), self.tokenizer)
        for word, core, marks in built:
            known[word] = known[core] + known[marks] if marks else known[core]

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text, without special tokens at its ends; none for null or empty."""
        texts = iter(texts)
        while part := [(t or "").replace("\n", " ").split(" ") for t in islice(texts, TEXTS_AT_ONCE)]:
            if len(self.words) > CACHED_WORDS:
                self.words = {"": b""}
            if new := set().union(*part).difference(self.words):
                self._learn(new)
            known = self.words
            for words in part:
                # The empty word has no ids; with it there are always several to get.
                yield np.frombuffer(b"".join(itemgetter("", *words)(known)), dtype=self.dtype)


def encoder(definition: str) -> WordEncoder:
    """The worker's encoder for a tokenizer definition (the content of its JSON file)."""
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = WordEncoder(definition)
    return _encoders[definition]


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()
