"""Spelling variants in a vocabulary: words one edit apart, and the form each stands for.

The vocabulary is an automaton that accepts its words.  Composed with a transducer that
makes exactly one edit, and with itself again, it accepts the pairs of words that are one
inserted, deleted or replaced character apart.

An edit leaves at least half of a word as it was.  Words that share a half therefore share
an initial state, and each initial state is enumerated on its own, wherever Spark puts it.
An initial state that too many words share is replaced by those one character further on.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from os.path import commonprefix

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import written

LETTERS = "[A-Za-zÀ-ÿ]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Words behind one initial state; more are dealt out to later states.
STATE_WORDS = 20_000
# States kept in a worker before it starts anew.
_STATES = 500_000

_STATE = ["size", "left", "right"]


class Acceptor:
    """A minimal automaton for many sets of words: equal endings are stored once."""

    def __init__(self):
        self.numbers: dict[tuple, int] = {}
        self.final: list[bool] = []
        self.arcs: list[dict[str, int]] = []
        self.shared: dict[tuple[int, int], list[str]] = {}

    def _state(self, final: bool, arcs: dict[str, int]) -> int:
        sign = (final, *arcs.items())
        if sign not in self.numbers:
            self.numbers[sign] = len(self.final)
            self.final.append(final)
            self.arcs.append(arcs)
        return self.numbers[sign]

    def add(self, words: Iterable[str]) -> int:
        """The initial state that accepts just these words, which ascend."""
        path: list[list] = [[False, {}]]
        last = ""

        def close(depth: int) -> None:
            while len(path) - 1 > depth:
                state = self._state(*path.pop())
                path[-1][1][last[len(path) - 1]] = state

        for word in words:
            close(len(commonprefix([last, word])))
            path.extend([False, {}] for _ in word[len(path) - 1 :])
            path[-1][0] = True
            last = word
        close(0)
        return self._state(*path[0])

    def endings(self, a: int, b: int) -> list[str]:
        """What both states accept."""
        if (a, b) not in self.shared:
            found, path, todo = [], [], [(a, b, 0, "")]
            while todo:
                p, q, depth, char = todo.pop()
                path[max(depth - 1, 0) :] = [char]
                if self.final[p] and self.final[q]:
                    found.append("".join(path))
                others = self.arcs[q]
                todo.extend((t, others[c], depth + 1, c) for c, t in self.arcs[p].items() if c in others)
            self.shared[a, b] = found
        return self.shared[a, b]

    def one_edit_apart(self, start: int) -> Iterator[tuple[str, str]]:
        """Pairs of words that ``start`` accepts: one character is replaced or left out."""
        path: list[str] = []
        todo = [(start, 0, "")]
        while todo:
            state, depth, char = todo.pop()
            path[max(depth - 1, 0) :] = [char]
            arcs = list(self.arcs[state].items())
            before = None
            for i, (c, t) in enumerate(arcs):
                edits = [(d, self.endings(t, u)) for d, u in arcs[i + 1 :]] + [("", self.endings(t, state))]
                for d, endings in edits:
                    if endings:
                        before = "".join(path) if before is None else before
                        for end in endings:
                            yield before + c + end, before + d + end
                todo.append((t, depth + 1, c))


def _enumerate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Near words behind every initial state; rows come sorted by state and middle."""
    acceptor = Acceptor()
    rows = (row for batch in batches for row in zip(*(batch[c] for c in [*_STATE, "middle"])))
    a: list[str] = []
    b: list[str] = []
    for (size, left, right), group in groupby(rows, lambda row: row[:3]):
        middles = [row[3] for row in group]
        if len(middles) > 1:
            if len(acceptor.final) > _STATES:
                acceptor = Acceptor()
            # What all middles begin with takes no part.
            same = len(commonprefix([middles[0], middles[-1]]))
            left, rest = left + middles[0][:same], size - len(left) - len(right) - same
            for u, v in acceptor.one_edit_apart(acceptor.add(m[same:] for m in middles)):
                # Two words of the shorter length meet in a state of their own size.
                if len(u) == rest:
                    a.append(left + u + right)
                    b.append(left + v + right)
        if len(a) > 50_000:
            yield pd.DataFrame({"a": a, "b": b})
            a, b = [], []
    yield pd.DataFrame({"a": a, "b": b}, dtype=object)


def _states(words: DataFrame) -> DataFrame:
    """Every word behind its initial states: those of its halves, as the longer word of a pair or the shorter."""
    length = F.length("word")
    sized = words.select("word", length.alias("length"), F.explode(F.array(length, length + 1)).alias("size"))
    head, tail = F.floor(F.col("size") / 2).cast("int"), F.ceil(F.col("size") / 2).cast("int")
    rest = F.col("length")
    return sized.select(
        "size",
        F.inline(
            F.array(
                F.struct(
                    F.substring("word", F.lit(1), head).alias("left"),
                    F.lit("").alias("right"),
                    F.substring("word", head + 1, rest).alias("middle"),
                ),
                F.struct(
                    F.lit("").alias("left"),
                    F.substring("word", rest - tail + 1, rest).alias("right"),
                    F.substring("word", F.lit(1), rest - tail).alias("middle"),
                ),
            )
        ),
    )


def _further(rows: DataFrame) -> DataFrame:
    """The same words behind later states: the edit is at the next character, or after it."""
    first, others = F.substring("middle", 1, 1), F.substring("middle", F.lit(2), F.length("middle"))
    shorter = F.length("left") + F.length("middle") + F.length("right") < F.col("size")
    after = F.struct(F.concat("left", first).alias("left"), F.col("right"), others.alias("middle"))
    here = F.struct(
        F.col("left"),
        F.when(shorter, F.concat("middle", "right")).otherwise(F.concat(others, "right")).alias("right"),
        F.when(shorter, "").otherwise(first).alias("middle"),
    )
    # Nothing comes after an empty middle.
    return rows.select("size", F.inline(F.when(F.col("middle") == "", F.array(here)).otherwise(F.array(here, after))))


def near_words(words: DataFrame, state_words: int = STATE_WORDS) -> DataFrame:
    """``a`` and ``b``, one edit apart, once in each order, for distinct non-null ``word``s."""
    ready = written(_states(words), "spelling-states")
    parts = []
    while True:
        sizes = ready.groupBy(*_STATE).agg(F.count("*").alias("words"), F.max(F.length("middle")).alias("longest"))
        # Middles of one character differ in it alone: there is no later state.
        crowded = written(sizes.where((F.col("words") > state_words) & (F.col("longest") > 1)).select(*_STATE), "crowded-states")
        if not crowded.limit(1).count():
            break
        parts.append(ready.join(crowded, _STATE, "left_anti"))
        ready = written(_further(ready.join(crowded, _STATE, "left_semi")), "spelling-states")
    for part in parts:
        ready = ready.unionByName(part)
    sorted_rows = ready.repartition(*_STATE).sortWithinPartitions(*_STATE, "middle")
    pairs = sorted_rows.mapInPandas(_enumerate, "a string, b string")
    return pairs.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))).distinct()


def word_counts(docs: DataFrame, text: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and ``n`` of the words that are long and frequent enough.

    A word is a run of Latin letters; only A to Z are lower-cased.  Null texts have none.
    """
    runs = docs.select(F.explode(F.regexp_extract_all(F.col(f"`{text}`"), F.lit(LETTERS), F.lit(0))).alias("run"))
    lower = F.translate("run", _UPPER, _UPPER.lower())
    counts = runs.where(F.length("run") >= min_length).groupBy(lower.alias("word")).agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= min_count)


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of each word's chain of forms, in steps that double."""
    links = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = written(links.join(ahead, "root", "left"), "roots")
        links = joined.select("word", F.coalesce("next", "root").alias("root"))
        if not joined.where("next IS NOT NULL").limit(1).count():
            return links


def spelling_variants(
    docs: DataFrame, text: str = "text", min_length: int = 5, min_count: int = 3, ratio: int = 2
) -> DataFrame:
    """Each frequent word with the far more frequent word that it may be a slip of.

    ``form`` is the most frequent word one edit away (ties: the smallest in code-point
    order) if it occurs at least ``ratio`` times as often, else null; ``root`` ends the chain
    of forms and is the word itself without one.  ``n``, ``n_near`` and ``form_n`` count
    occurrences, near words and the form's occurrences.

    Null and empty texts add no words, repeated rows count each time, no texts give no rows,
    and other columns are ignored.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or forms could point at each other")
    words = written(word_counts(docs, text, min_length, min_count), "words")
    near = near_words(words.select("word")).join(words.select(F.col("word").alias("b"), "n"), "b")
    best: Column = F.min(F.struct((-F.col("n")).alias("less"), F.col("b").alias("form")))
    found = near.groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), best.alias("best"))
    taken = -F.col("best.less") >= ratio * F.col("n")
    forms = written(
        words.join(found, "word", "left").select(
            "word",
            F.when(taken, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(taken, -F.col("best.less")).alias("form_n"),
        ),
        "forms",
    )
    roots = _roots(forms.where("form IS NOT NULL"))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
