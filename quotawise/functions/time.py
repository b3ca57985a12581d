"""Zone-free time literals and comparisons.

All timestamps in the tables are ``timestamp_ntz``.  Python ``datetime``
literals would become zoned timestamps, so literals are built from text.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_literal(value: _dt.datetime | _dt.date | str | None) -> Column:
    """A ``timestamp_ntz`` literal; ``None`` means the session's current local time."""
    if value is None:
        return F.localtimestamp()
    if isinstance(value, _dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def date_literal(value: _dt.date | str) -> Column:
    text = value.isoformat() if isinstance(value, _dt.date) else value
    return F.lit(text).cast("date")


def midnight(c: Column | str) -> Column:
    """A date as the ``timestamp_ntz`` of its midnight."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("timestamp_ntz")
