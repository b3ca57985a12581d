"""Passages that occur more than once in a corpus, found by grouping suffixes in passes.

A suffix repeats if its first ``length`` bytes also start elsewhere.  Sorting suffixes by
all those bytes would move every position of the corpus, so suffixes are grouped by hashes
of long runs of bytes, and only groups that still hold several suffixes go on:

1. Neighbouring suffixes are first sorted together.  Among the ``3/4 length`` places from
   a suffix's start, the one with the smallest hash is its anchor.  Equal windows have
   equal anchors, and all suffixes of an anchor contain the same inner bytes.  Anchors
   whose inner bytes occur once hold no repeat and are dropped.
2. If the outer bytes, which all suffixes of the anchor span together, occur again, every
   one of them repeats.
3. What is left are anchors near the edge of a repeated passage.  One representative of
   each class of equal outer bytes is split into smaller runs of suffixes, which are
   sorted in the same way, down to single windows.

Shorter passages of a given number of words go through the same passes: windows of words share
an anchor word, and those that its surroundings leave open are compared one by one.

Byte runs are compared by two 64-bit hashes (inner and outer).  Texts of any length are read in
blocks, so a very long one needs little more memory than its own bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import written

# Bytes hashed at once, of one long text or several short ones; keeps the arrays inside a core's cache.
BLOCK = 1 << 17
# Rows handed on at once.
_ROWS = 1 << 14
# Neighbouring suffixes that the middle pass sorts together.
RUN = 16
_GRAM = 16

_random = np.random.default_rng(20)
_BYTES = _random.integers(0, 1 << 63, 256, dtype=np.uint64)
_FACTORS = _random.integers(0, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)

# Snippets overlap, which zstd makes use of.
_stored = partial(written, codec="zstd")

_ITEM = "row long, at int, low int, high int, inside long, outside long"


def _hashes(data: np.ndarray, wanted: list[int]) -> dict[int, np.ndarray]:
    """Hashes of the runs of the wanted lengths (powers of two) that start at each byte."""
    found, level, size = {}, _BYTES[data], 1
    while True:
        if size in wanted:
            found[size] = level
        if size >= max(wanted) or len(level) <= size:
            return found
        left = level[:-size] >> np.uint64(29)
        left ^= level[:-size]
        left *= _FACTORS[size.bit_length()]
        left += level[size:]
        level, size = left, size * 2


def _power(length: int) -> int:
    return 1 << (length.bit_length() - 1)


def _run_hash(level: np.ndarray, size: int, start: np.ndarray, end: np.ndarray, salt: np.ndarray) -> np.ndarray:
    """Hash of the bytes from ``start`` to ``end``, from four overlapping runs that cover them."""
    room = end - start - size
    out = salt.astype(np.uint64) * _FACTORS[40] + (end - start).astype(np.uint64)
    for k in range(4):
        out = (out ^ (out >> np.uint64(31))) * _FACTORS[41 + k] + level[start + room * k // 3]
    return (out ^ (out >> np.uint64(32))).view(np.int64)


def _least(hashes: np.ndarray, span: int) -> np.ndarray:
    """Place of the smallest hash among the ``span`` places from each place on."""
    # Hash above, place below: the minimum is the smallest hash, the first one if tied.
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    size = 1
    while size * 2 <= span:
        least, size = np.minimum(least[:-size], least[size:]), size * 2
    least = np.minimum(least[: len(hashes) - span + 1], least[span - size :])
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _anchors(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor, first and last suffix of each run of suffixes with one anchor, and hashes."""
    span = 3 * length // 4
    small, large = _power(length - span + 1), _power(length)
    levels = _hashes(data, sorted({_GRAM, small, large}))
    least = _least(levels[_GRAM], span)
    valid = np.zeros(len(data), dtype=bool)
    begin = 0
    for end in ends.tolist():
        if end - begin >= length:
            valid[begin : end - length + 1] = True
        begin = end
    starts = np.flatnonzero(valid)
    anchor = least[starts]
    new = np.flatnonzero((anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)) + 1
    first = np.concatenate([[0], new])
    low, high, anchor = starts[first], starts[np.append(new, len(starts)) - 1], anchor[first]
    inside = _run_hash(levels[small], small, anchor, anchor + length - span + 1, np.zeros(len(low), dtype=np.int64))
    outside = _run_hash(levels[large], large, low, high + length, anchor - low)
    return anchor, low, high, inside, outside


def _blocks(rows: Iterator[tuple[int, bytes]], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Texts of at least ``length`` bytes in blocks: rows, places in the texts, bytes and ends.

    Long texts are split into parts that share ``length - 1`` bytes, so that every window
    lies in exactly one part.
    """
    keys: list[int] = []
    begins: list[int] = []
    parts: list[bytes] = []
    size = 0

    def block() -> tuple[np.ndarray, ...]:
        data = np.frombuffer(b"".join(parts), dtype=np.uint8)
        return np.array(keys), np.array(begins), data, np.cumsum([len(p) for p in parts])

    for key, data in rows:
        for begin in range(0, len(data) - length + 1, BLOCK):
            keys.append(key)
            begins.append(begin)
            parts.append(data[begin : begin + BLOCK + length - 1])
            size += len(parts[-1])
            if size >= BLOCK:
                yield block()
                keys, begins, parts, size = [], [], [], 0
    if parts:
        yield block()


def _items(row, at, low, high, inside, outside) -> pd.DataFrame:
    columns = {"row": row, "at": at, "low": low, "high": high, "inside": inside, "outside": outside}
    return pd.DataFrame(columns).astype({"at": "int32", "low": "int32", "high": "int32"})


def _first_pass(length: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts = ((r, t.encode("utf-8", "replace")) for b in batches for r, t in zip(b["row"], b["text"]))
        for keys, begins, data, ends in _blocks(texts, length):
            anchor, low, high, inside, outside = _anchors(data, ends, length)
            of = np.searchsorted(ends, low, side="right")
            # Place in the text = place in the block - shift.
            shift = np.concatenate([[0], ends])[of] - begins[of]
            yield _items(keys[of], anchor - shift, low - shift, high - shift, inside, outside)

    return run


def _next_pass(length: int, run_size: int):
    """Split the suffixes of every snippet into runs counted from its anchor."""
    small, large = _power(length - run_size + 1), _power(length)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = batch.iloc[at : at + 256]
                sizes = rows["bytes"].str.len().to_numpy()
                data = np.frombuffer(b"".join(rows["bytes"]), dtype=np.uint8)
                levels = _hashes(data, sorted({small, large}))
                low, high, anchor = (rows[c].to_numpy().astype(np.int64) for c in ("low", "high", "at"))
                # Place in the block = place in the text + shift.
                shift = np.cumsum(sizes) - sizes - rows["base"].to_numpy()
                n = (anchor - low) // run_size - (anchor - high) // run_size + 1
                of = np.repeat(np.arange(len(rows)), n)
                number = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n) + ((anchor - high) // run_size)[of]
                # The run of suffixes that start ``number * run_size`` and more before the anchor.
                last = anchor[of] - number * run_size
                first = last - run_size + 1
                own_low, own_high = np.maximum(first, low[of]), np.minimum(last, high[of])
                inside = _run_hash(levels[small], small, last + shift[of], first + length + shift[of], number)
                outside = _run_hash(
                    levels[large], large, own_low + shift[of], own_high + length + shift[of], (last - own_low) * run_size + number
                )
                # Windows are equal only if what their anchors have in common is.
                inside = inside ^ rows["inside"].to_numpy()[of]
                yield _items(rows["row"].to_numpy()[of], anchor[of], own_low, own_high, inside, outside)

    return run


def _sorted_groups(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One pass of the sort: repeated runs, and representatives that need a finer pass."""
    items = _stored(items, "suffixes")
    several = _stored(items.groupBy("inside").agg(F.count("*").alias("n")).where("n > 1").select("inside"), "digits")
    alive = _stored(items.join(several, "inside"), "suffixes")
    classes = _stored(
        alive.groupBy("inside", "outside").agg(
            F.count("*").alias("n"), F.min(F.struct("row", "at", "low", "high")).alias("first")
        ),
        "classes",
    )
    repeated = alive.join(classes.where("n > 1").select("inside", "outside"), ["inside", "outside"])
    mixed = _stored(classes.groupBy("inside").agg(F.count("*").alias("m")).where("m > 1").select("inside"), "digits")
    open_ = classes.join(mixed, "inside").select("inside", "first.*")
    return repeated.select("row", "low", "high"), open_


def _snippets(length: int):
    """Cut the bytes of each run's suffixes out of its text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = batch["at"].str.len().to_numpy()
            found = pd.DataFrame({c: np.concatenate(batch[c].to_list()) for c in ("at", "low", "high", "inside")})
            found.insert(0, "row", np.repeat(batch["row"].to_numpy(), counts))
            texts, of = batch["text"].tolist(), np.repeat(np.arange(len(batch)), counts)
            current, data = -1, b""
            for k in range(0, len(found), _ROWS):
                part, cut = found.iloc[k : k + _ROWS], []
                for i, low, high in zip(of[k : k + _ROWS].tolist(), part["low"].tolist(), part["high"].tolist()):
                    if i != current:
                        current, data = i, texts[i].encode("utf-8", "replace")
                    cut.append(data[low : high + length])
                yield part.assign(bytes=cut)

    return run


def _merge(low: pd.Series, end: pd.Series) -> pd.Series:
    """Ascending ranges without overlaps or gaps of 0, from any ranges."""
    out = []
    for starts, ends in zip(low, end):
        if not len(starts):
            out.append([])
            continue
        order = np.argsort(starts, kind="stable")
        starts, ends = starts[order], np.maximum.accumulate(ends[order])
        new = np.flatnonzero(starts[1:] > ends[:-1]) + 1
        first, last = np.append(0, new), np.append(new, len(starts)) - 1
        out.append([{"start": int(a), "end": int(b)} for a, b in zip(starts[first], ends[last])])
    return pd.Series(out)


def _words(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of some bytes start and end."""
    inside = np.concatenate([[False], (codes != 32) & ((codes < 9) | (codes > 13)), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def _digests(parts: Iterable[bytes]) -> np.ndarray:
    """Two 64-bit hashes of each part."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, parts)), dtype=np.int64).reshape(-1, 2)


def _word_items(find, length: int):
    """Rows for the sort from runs of windows of words; -1 as their place sets them apart."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, size = [], 0
        for row, low, end, inside, outside in find(batches):
            found.append((row, np.full(len(low), -1), low, end - length, inside, outside))
            size += len(low)
            if size >= _ROWS:
                yield _items(*map(np.concatenate, zip(*found)))
                found, size = [], 0
        if found:
            yield _items(*map(np.concatenate, zip(*found)))

    return run


def _word_pass(words: int, length: int):
    """Runs of neighbouring windows of so many whole words, if shorter than ``length`` bytes.

    The anchor is the word with the smallest hash in the first two thirds of a window, so
    equal windows have equal anchors and share the ``words // 3 + 1`` words from there on.
    """
    common = words // 3 + 1
    span, gram = words - common + 1, min(_GRAM, _power(2 * common - 1))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for batch in batches:
            for row, text in zip(batch["row"], batch["text"]):
                data = text.encode("utf-8", "replace")
                for begin in range(0, len(data), BLOCK):
                    # One byte before, to see where a word starts, and all bytes of a short window after.
                    origin = max(begin - 1, 0)
                    codes = np.frombuffer(data[origin : begin + BLOCK + length], dtype=np.uint8)
                    starts, ends = _words(codes)
                    low, end = starts[: max(len(starts) - words + 1, 0)] + origin, ends[words - 1 :] + origin
                    own = np.flatnonzero((end - low < length) & (low >= begin) & (low < begin + BLOCK))
                    if not len(own):
                        continue
                    hashes = _hashes(codes, [gram])[gram]
                    anchor = _least(hashes[starts[starts < len(hashes)]], span)[own]
                    new = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1
                    first, last = np.append(0, new), np.append(new, len(own)) - 1
                    low, end, anchor = low[own[first]], end[own[last]], anchor[first]
                    inner = zip((starts[anchor] + origin).tolist(), (ends[anchor + common - 1] + origin).tolist())
                    inside = _digests(data[a:b] for a, b in inner)[:, 0]
                    outside = _digests(data[a:b] for a, b in zip(low.tolist(), end.tolist()))[:, 0]
                    yield np.full(len(low), row), low, end, inside, outside

    return _word_items(find, length)


def _word_windows(words: int, length: int):
    """The single windows of every snippet of words."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = batch.iloc[at : at + 256]
                data = b" ".join(rows["bytes"])
                borders = np.cumsum(rows["bytes"].str.len().to_numpy() + 1)
                starts, ends = _words(np.frombuffer(data, dtype=np.uint8))
                low, end = starts[: len(starts) - words + 1], ends[words - 1 :]
                of = np.searchsorted(borders, low, side="right")
                own = (end < borders[of]) & (end - low < length)
                low, end, of = low[own], end[own], of[own]
                # Place in the text = place in the block + shift.
                shift = (rows["low"].to_numpy() - np.append(0, borders[:-1]))[of]
                found = _digests(data[a:b] for a, b in zip(low.tolist(), end.tolist()))
                yield rows["row"].to_numpy()[of], low + shift, end + shift, found[:, 0], found[:, 1]

    return _word_items(find, length)


def repeated_spans(docs: DataFrame, length: int, text: str = "text", words: int | None = None) -> DataFrame:
    """``docs`` with ``spans``: the UTF-8 byte ranges covered by repeated windows.

    A window is any ``length`` bytes inside one text; it repeats if the same bytes start
    anywhere else, in the same text or another, overlaps included.  ``spans`` is in
    ascending order, without overlaps, and empty where nothing repeats: for null, empty and
    short texts too.  Repeated rows repeat each other.  With ``words``, a second column
    ``passages`` holds the ranges covered by these windows or by so many whole words that
    occur again, however short they are.
    """
    if length < 64:
        raise ValueError("length must be at least 64 bytes")
    names = ["spans", "passages"] if words else ["spans"]
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    others = [F.col(f"`{c}`") for c in docs.columns if c not in names]
    # Rows with equal columns have equal spans, so the hash of a row can stand for it.
    own = F.xxhash64(*[F.col(f"`{c}`") for c, kind in docs.dtypes if "map<" not in kind])
    texts = docs.select(own.alias("row"), body.alias("text"))
    spans, rest = _sorted_groups(texts.where(F.octet_length("text") >= length).mapInPandas(_first_pass(length), _ITEM))
    if words:
        long_enough = texts.where(F.octet_length("text") >= 2 * words - 1)
        short, some = _sorted_groups(long_enough.mapInPandas(_word_pass(words, length), _ITEM))
        rest = rest.unionByName(some)
    wanted = rest.groupBy("row").agg(F.collect_list(F.struct("at", "low", "high", "inside")).alias("runs"))
    snippets = _stored(
        texts.join(wanted, "row")
        .select("row", "text", "runs.at", "runs.low", "runs.high", "runs.inside")
        .mapInPandas(_snippets(length), "row long, at int, low int, high int, inside long, bytes binary"),
        "snippets",
    )
    if words:
        # Cheaper to find twice than to store.
        single = snippets.where("at < 0").mapInPandas(_word_windows(words, length), _ITEM)
        several = single.groupBy("inside", "outside").agg(F.count("*").alias("n")).where("n > 1").select("inside", "outside")
        single = _stored(single.join(several, ["inside", "outside"]).select("row", "low", "high"), "words")
        short = short.union(single)
        snippets = snippets.where("at >= 0")
    snippets = snippets.withColumn("base", F.col("low"))
    more, rest = _sorted_groups(snippets.mapInPandas(_next_pass(length, RUN), _ITEM))
    # The runs still open are cut out of the snippets of their anchors.
    open_ = rest.select("row", "at", "low", "high").distinct()
    # Where a block ends, an anchor has two snippets.
    cut_out = snippets.select("row", "at", "inside", "base", "bytes").dropDuplicates(["row", "at", "base"])
    narrow = open_.join(cut_out, ["row", "at"]).where(F.col("low").between(F.col("base"), F.col("base") + F.octet_length("bytes") - length))
    last, _ = _sorted_groups(narrow.mapInPandas(_next_pass(length, 1), _ITEM))
    runs = spans.union(more).union(last).withColumn("long", F.lit(True))
    if words:
        # Longer windows of words repeat only inside the spans.
        runs = runs.union(short.withColumn("long", F.lit(False)))
    end = F.col("high") + length
    merged = F.pandas_udf(_merge, "array<struct<start:int,end:int>>")
    lists = {"spans": F.col("long"), "passages": F.lit(True)}
    found = (
        runs.groupBy("row")
        .agg(*[F.collect_list(F.when(lists[n], c)).alias(f"{n}_{k}") for n in names for k, c in (("low", F.col("low")), ("end", end))])
        .select(F.col("row").alias("_row"), *[merged(f"{n}_low", f"{n}_end").alias(n) for n in names])
    )
    none = F.array().cast("array<struct<start:int,end:int>>")
    return (
        docs.select(*others, own.alias("_own"))
        .join(found, F.col("_own") == F.col("_row"), "left")
        .select(*others, *[F.coalesce(name, none).alias(name) for name in names])
    )


def _outside(data: bytes, spans) -> list[bytes]:
    """The parts of some bytes before, between and after spans."""
    edges = [0, *(edge for span in spans for edge in (span["start"], span["end"])), len(data)]
    return [data[a:b] for a, b in zip(edges[::2], edges[1::2])]


def without_spans(text: Column, spans: Column) -> Column:
    """The UTF-8 bytes of a text that lie outside its spans, as binary; none for null."""

    def cut(texts: pd.Series, ranges: pd.Series) -> pd.Series:
        return pd.Series([b"".join(_outside(t.encode("utf-8", "replace"), r)) for t, r in zip(texts, ranges)])

    # Only texts with spans pass through Python.
    body = F.coalesce(text, F.lit(""))
    changed = F.pandas_udf(cut, "binary")(F.when(F.size(spans) > 0, body).otherwise(""), spans)
    return F.when(F.size(spans) > 0, changed).otherwise(body.cast("binary"))


def cut_repeats(docs: DataFrame, length: int, text: str = "text", words: int | None = None) -> DataFrame:
    """``docs`` with every repeated window of ``length`` bytes, or of ``words``, taken out of its text.

    All occurrences go, the first one too.  A character that a cut would split is dropped
    whole.  Texts without repeats, null ones included, stay as they are.
    """

    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        parts = (_outside(body.encode("utf-8", "replace"), ranges) for body, ranges in zip(texts, spans))
        return pd.Series(["".join(part.decode("utf-8", "ignore") for part in kept) for kept in parts])

    # The other columns travel together, whatever their names are.
    whole = docs.select(F.struct("*").alias("document"), F.col(f"`{text}`").alias("body"))
    found = repeated_spans(whole, length, "body", words)
    spans = "passages" if words else "spans"
    changed = F.pandas_udf(cut, "string")(F.when(F.size(spans) > 0, F.col("body")).otherwise(""), spans)
    new = F.when(F.size(spans) > 0, changed).otherwise(F.col("body"))
    return found.select(*[new.alias(c) if c == text else F.col("document")[c].alias(c) for c in docs.columns])
