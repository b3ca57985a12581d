"""Hard negatives against a brute-force ranking of all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotawise.llm import negatives

SCHEMA = "id long, label string, v array<long>, score int, uid string"


def _rows(n, size, labels, spread):
    """Made-up vectors around a few centres, with repeated rows and ties."""
    pick = np.random.default_rng(7)
    centres = pick.integers(-spread, spread, (5, size))
    rows = [
        (i, labels[pick.integers(len(labels))], (centres[pick.integers(5)] + pick.integers(-3, 4, size)).tolist(), 1, "u")
        for i in range(n)
    ]
    return rows + rows[: n // 4]


def _expected(rows, every, positives=5, count=10, window=(30, 90)):
    """(anchor, positive, rank, the two scores); ids of equal scores are left to the caller."""
    rows = [r for r in rows if r[0] is not None and r[1] is not None and r[2] is not None and None not in r[2]]
    size = max((len(r[2]) for r in rows), default=0)
    vectors = [r[2] + [0] * (size - len(r[2])) for r in rows]
    found = []
    for i, a in enumerate(rows):
        if a[0] % every:
            continue
        scores = [sum(x * y for x, y in zip(vectors[i], v)) for v in vectors]
        order = sorted(range(len(rows)), key=lambda j: (-scores[j], rows[j][0]))
        for p in [j for j in order if j != i and rows[j][1] == a[1]][:positives]:
            fits = [j for j in order if rows[j][1] != a[1] and window[0] * scores[p] <= 100 * scores[j] <= window[1] * scores[p]]
            found += [(a[0], rows[p][0], k + 1, rows[j][0], scores[p], scores[j]) for k, j in enumerate(fits[:count])]
    return sorted(found)


def _mined(spark, rows, every, **options):
    table = spark.createDataFrame(rows, SCHEMA)
    return sorted(tuple(r) for r in negatives.hard_negatives(table, F.col("id") % every == 0, "id", "v", "label", **options).collect())


@pytest.mark.parametrize("spread", [20, 1 << 30])
def test_equals_brute_force(spark, monkeypatch, spread):
    # Several blocks, so that their results are merged.
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 150)
    rows = _rows(400, 9, ["a", "b", "ü"], spread)
    got = _mined(spark, rows, 20)
    assert got == _expected(rows, 20) and got


def test_rows_with_nulls_take_no_part_and_short_vectors_count(spark):
    rows = _rows(60, 3, ["a", "b"], 9) + [(0, None, [1, 2, 3], 1, "u"), (None, "a", [9, 9, 9], 1, "u")]
    rows += [(500, "a", None, 1, "u"), (501, "b", [90, None, 90], 1, "u"), (502, "b", [7], 1, "u"), (503, "a", [], 1, "u")]
    assert _mined(spark, rows, 5, positives=2, negatives=3, window=(10, 95)) == _expected(rows, 5, 2, 3, (10, 95))


def test_nothing_to_mine(spark):
    assert _mined(spark, [], 1) == []
    assert _mined(spark, [(1, "a", [1, 2], 1, "u")], 1) == []
    assert _mined(spark, [(1, "a", [1], 1, "u"), (2, "a", [1], 1, "u")], 3) == []


def test_cells_come_in_falling_order():
    pick = np.random.default_rng(1)
    a, b = pick.normal(size=7), pick.normal(size=5)
    found = list(negatives._falling(a, b))
    assert [t for t, *_ in found] == sorted((x + y for x in a for y in b), reverse=True)
    assert len({(i, j) for _, i, j in found}) == 35
