"""Spelling variants against a brute-force comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quotawise.llm import spelling

SCHEMA = "doc_id long, text string, word string, n int"


def _one_edit(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if len(long) - len(short) > 1 or a == b:
        return False
    i = next((k for k, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[i + (len(short) == len(long)) :] == long[i + 1 :]


def _expected(texts, min_length=5, min_count=3):
    lower = {i: i + 32 for i in range(65, 91)}
    found = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in found.items() if len(w) >= min_length and n >= min_count}
    near = {w: [x for x in words if _one_edit(w, x)] for w in words}
    best = {w: min(near[w], key=lambda x: (-words[x], x)) for w in words if near[w]}
    form = {w: b for w, b in best.items() if words[b] >= 2 * words[w]}
    rows = set()
    for w in words:
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, words[w], len(near[w]), words.get(form.get(w))))
    return rows


def _texts():
    """Made-up words with slips, over an alphabet so small that most words have near ones."""
    pick = random.Random(3)
    base = ["".join(pick.choices("abé", k=pick.randrange(3, 9))) for _ in range(150)]
    words = [w for w in base for _ in range(pick.choice([1, 3, 4, 9, 20]))]
    words += ["Straße", "strasse", "STRAßE", "Éclair", "éclair", "aaaaaa", "aaaaa"] * 4
    pick.shuffle(words)
    return [" ".join(words[i::40]) for i in range(40)] + [None, "", "12,5 ×÷ abc-abcabc"]


@pytest.mark.parametrize("state_words", [spelling.STATE_WORDS, 3])
def test_near_words_are_all_pairs_one_edit_apart(spark, state_words):
    words = sorted({w for t in _texts() if t for w in t.split()} | {"a", "ab", "b"})
    table = spark.createDataFrame([(w,) for w in words], "word string")
    got = [tuple(r) for r in spelling.near_words(table, state_words).collect()]
    assert len(got) == len(set(got))
    assert set(got) == {(a, b) for a in words for b in words if _one_edit(a, b)}


def test_variants_match_brute_force(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    got = {tuple(r) for r in spelling.spelling_variants(docs).collect()}
    assert got == _expected(texts)
    assert any(form for _, form, *_ in got)


def test_very_long_words_and_repeated_rows(spark):
    long = "ab" * 100_000
    texts = [long + "c", long, "z" + long] * 3
    docs = spark.createDataFrame([(1, t, None, None) for t in texts], SCHEMA)
    rows = {r.word: r for r in spelling.spelling_variants(docs).collect()}
    assert {w: r.n_near for w, r in rows.items()} == {long + "c": 1, long: 2, "z" + long: 1}
    assert all(r.form is None and r.root == w and r.n == 3 for w, r in rows.items())


def test_no_texts_give_no_words(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert spelling.spelling_variants(empty).count() == 0
    assert spelling.spelling_variants(empty.union(empty).withColumn("text", F.lit(None).cast("string"))).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_variants(empty, ratio=1)
