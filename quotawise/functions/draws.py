"""Reproducible uniform draws as Column expressions.

A draw is a pure function of a seed, the row's key columns and a tag that
names the use, so the same rows come out under any partitioning, retry or
re-run, and every use in a row (time, quantity, price) gets its own
independent value.  The hash is computed on the executors inside generated
code; there is no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def uniform(seed: int, *keys: Column | str, tag: str) -> Column:
    """A double in [0, 1) fixed by ``seed``, ``keys`` and ``tag``."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), F.lit(tag), *cols)
    mantissa = F.shiftrightunsigned(h, 64 - _MANTISSA_BITS)
    return mantissa.cast("double") / float(1 << _MANTISSA_BITS)
