"""Column helpers for text: name folding, escaping and fixed-point display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: Column | str) -> Column:
    """Compare key for names and SKUs: lower-cased, trailing spaces removed.

    This mirrors a case-insensitive collation that ignores trailing blanks;
    leading spaces and accents still matter.  ``rtrim`` removes only the
    space character, not tabs or other white space.
    """
    return F.lower(F.rtrim(col(c)))


def html_escape(c: Column | str) -> Column:
    """Escape every ``&``, ``<`` and ``>``, ampersands first."""
    out = F.replace(col(c), F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    return F.replace(out, F.lit(">"), F.lit("&gt;"))


def fixed(c: Column | str, places: int) -> Column:
    """Decimal text rounded half-up to ``places`` decimals, no grouping.

    A decimal cast to a smaller scale rounds half-up; the string cast of a
    decimal is plain (no exponent, no separators).  Doubles go through the
    same cast, which rounds their shortest decimal representation.
    """
    return col(c).cast(T.DecimalType(38, places)).cast("string")


def fixed_or_empty(c: Column | str, places: int) -> Column:
    return F.coalesce(fixed(c, places), F.lit(""))


def iso_date_text(c: Column | str) -> Column:
    """``yyyy-MM-dd`` of a timestamp or date; empty text for NULL."""
    return F.coalesce(F.date_format(col(c), "yyyy-MM-dd"), F.lit(""))


# Character sequences that betray an SQL injection attempt in a typed value:
# a single quote, a line comment, a statement separator, a block comment.
SQL_METACHARACTERS = ("'", "--", ";", "/*")


def has_sql_metacharacters(c: Column | str) -> Column:
    """True when the value holds an SQL metacharacter; False for NULL."""
    value = col(c)
    hit = None
    for token in SQL_METACHARACTERS:
        probe = value.contains(token)
        hit = probe if hit is None else hit | probe
    return F.coalesce(hit, F.lit(False))
