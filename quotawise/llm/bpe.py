"""Byte-level BPE encoding and decoding.

A short word is a contiguous array of parts with the merge rank of every two neighbours.
The lowest rank is found by a scan, its boundary deleted and the two ranks beside it
refreshed, until no neighbours can merge.  Long words without a break take the same
merges from a heap.  Distinct words are merged once per worker.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CACHED_WORDS = 700_000
# Parts up to which scanning the whole array beats a heap.
SHORT = 128

_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# Runs between white space with the space before them, or white space by itself.
_CHUNKS = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
# The published split of this vocabulary: endings, letters, digits and other signs.
_WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+")

_NONE = 1 << 60


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a vocabulary file."""
    plain = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """Encoder and decoder of one vocabulary file in the tokenizers JSON format."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        letters = _byte_letters()
        vocab = model["model"]["vocab"]
        self.tokens = [b""] * (max([*vocab.values(), *(t["id"] for t in model["added_tokens"])]) + 1)
        for token, number in vocab.items():
            self.tokens[number] = bytes(letters[c] for c in token)
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        for token, number in self.special.items():
            self.tokens[number] = token.encode()
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.bytes = [vocab[letter] for letter, _ in sorted(letters.items(), key=lambda x: x[1])]
        self.ranks: dict[tuple[int, int], int] = {}
        self.merged: list[int] = []
        for merge in model["model"]["merges"]:
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            self.ranks.setdefault((vocab[a], vocab[b]), len(self.merged))
            self.merged.append(vocab[a + b])
        self.chunks: dict[str, bytes] = {}
        self.words: dict[str, list[int]] = {}

    def merge(self, word: bytes) -> list[int]:
        """The ids of one word."""
        parts = [self.bytes[b] for b in word]
        if len(parts) > SHORT:
            return self._merge_long(parts)
        get, merged = self.ranks.get, self.merged
        ranks = [get(pair, _NONE) for pair in zip(parts, parts[1:])]
        while ranks:
            low = min(ranks)
            if low == _NONE:
                break
            i = ranks.index(low)
            parts[i] = merged[low]
            del parts[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = get((parts[i], parts[i + 1]), _NONE)
            if i:
                ranks[i - 1] = get((parts[i - 1], parts[i]), _NONE)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        get, n = self.ranks.get, len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:])) if (r := get((a, b))) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j >= n or parts[j] != b:
                continue  # one of the two parts has been merged since
            parts[i], parts[j] = self.merged[rank], -1
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < n and (r := get((parts[left], parts[right]))) is not None:
                    heapq.heappush(heap, (r, left, parts[left], parts[right]))
        return [p for p in parts if p >= 0]

    def _chunk(self, chunk: str) -> bytes:
        ids: list[int] = []
        for word in _WORDS.findall(chunk):
            found = self.words.get(word)
            if found is None:
                found = self.merge(word.encode())
                if len(word) <= SHORT:
                    self.words[word] = found
            ids += found
        coded = np.array(ids, dtype="<u4").tobytes()
        if len(chunk) <= SHORT:
            self.chunks[chunk] = coded
        return coded

    def encode(self, text: str | None) -> bytes:
        """Little-endian unsigned 32-bit ids of a whole text; none for null or empty."""
        if max(len(self.chunks), len(self.words)) > CACHED_WORDS:
            self.chunks, self.words = {}, {}
        text = text or ""
        if self.special_split is None or not any(s in text for s in self.special):
            get, chunk = self.chunks.get, self._chunk
            return b"".join([get(c) or chunk(c) for c in _CHUNKS.findall(text)])
        out = []
        for part in self.special_split.split(text):
            number = self.special.get(part)
            if number is not None:
                out.append(number.to_bytes(4, "little"))
            else:
                out += [self.chunks.get(c) or self._chunk(c) for c in _CHUNKS.findall(part)]
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        """UTF-8 text of coded ids; bytes that form no character become U+FFFD."""
        tokens = self.tokens
        raw = b"".join([tokens[i] for i in memoryview(ids).cast("I")])
        return raw.decode("utf-8", "replace").encode()


_loaded: dict[str, BytePairs] = {}


def byte_pairs(definition: str) -> BytePairs:
    """The worker's encoder for a vocabulary."""
    if definition not in _loaded:
        _loaded.clear()
        _loaded[definition] = BytePairs(definition)
    return _loaded[definition]


def round_trip(docs: DataFrame, definition: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode every text; returns the id count and digests of ids and decoded text.

    Null and empty texts have no ids.  Repeated rows each give a row; columns other than
    the key and the text are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = byte_pairs(shared.value)
        for batch in batches:
            rows = []
            for body in batch["body"]:
                ids = pairs.encode(body)
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(pairs.decode(ids)).hexdigest()))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            out.insert(0, "doc", batch["doc"].astype("Int64"))
            yield out

    return (
        docs.select(F.col(f"`{key}`").cast("long").alias("doc"), F.col(f"`{text}`").alias("body"))
        .mapInPandas(run, "doc long, n_tokens long, ids_sha256 string, decoded_sha256 string")
        .withColumnRenamed("doc", key)
    )
