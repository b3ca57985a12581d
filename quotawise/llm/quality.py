"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps the measurements and
one bit per failed rule, so policies (sets of rules) can be applied, versioned and
compared later without reading a text again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII white space: tab, line feed, vertical tab, form feed, carriage return, space.
SPACES = "\t\n\x0b\f\r "
SYMBOLS = "#*$%&|<>"

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_exclamations",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# Rule name and the condition under which a document fails it.  A rule's bit is its
# place in this list: add rules at the end only, so that stored ledgers keep their meaning.
RULES = (
    ("few_words", "n_words < 50"),
    ("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    ("symbols", "100 * n_symbols > 30 * n_words"),
    ("exclamations", "100 * n_exclamations > 50 * n_words"),
    ("duplicate_lines", "100 * n_dup_lines > 50 * n_lines"),
    ("word_length", "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
)


@dataclass(frozen=True)
class Policy:
    """A named, versioned set of rules a document must pass."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        places = {rule: i for i, (rule, _) in enumerate(RULES)}
        return sum(1 << places[rule] for rule in self.rules)


BASE = Policy("base", 1, ("few_words", "repeated_words"))
PROSE = Policy("prose", 1, tuple(name for name, _ in RULES))


def _repeat_words(words: Column, df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside a 3-word window that occurs twice or more."""
    df = df.withColumn(
        "_windows",
        F.when(
            F.size(words) >= 3,
            F.transform(
                F.sequence(F.lit(0), F.size(words) - 3),
                lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
            ),
        ),
    )
    # Most texts repeat no window; only the others pay for the sort by (window, place).
    df = df.withColumn(
        "_sorted",
        F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )

    def same(a: Column, b: Column) -> Column:
        return F.coalesce(a["h"] == b["h"], F.lit(False))

    df = df.withColumn(
        "_places",
        F.sort_array(
            F.transform(
                F.filter(
                    "_sorted",
                    lambda x, k: same(x, F.get("_sorted", k + 1)) | same(x, F.get("_sorted", k - 1)),
                ),
                lambda x: x["i"],
            )
        ),
    )
    # A window covers three words, less those that the next repeated window covers too.
    covered = F.aggregate(
        F.transform(
            "_places", lambda p, k: F.least(F.lit(3), F.coalesce(F.get("_places", k + 1) - p, F.lit(3)))
        ),
        F.lit(0).cast("long"),
        lambda total, x: total + x,
    )
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop(
        "_windows", "_sorted", "_places"
    )


def quality_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measurements and ``failed_rules``, one bit per failed rule.

    A null text counts as empty: all measurements are 0 and it fails ``few_words``.
    Repeated rows are measured one by one.  Existing columns with the names of
    measurements are replaced; all others stay.
    """
    keep = [c for c in docs.columns if c not in (*MEASURES, "failed_rules")]
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    trimmed = F.btrim(body, F.lit(SPACES))
    lines = F.filter(F.split(body, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    df = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("_row"),
        F.when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, "[ \\t-\\r]+"))
        .alias("_words"),
        lines.alias("_lines"),
        F.length(F.regexp_replace(body, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        (F.length(body) - F.length(F.replace(body, F.lit("!"), F.lit("")))).cast("long").alias("n_exclamations"),
    )
    df = df.select(
        "*",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
    )
    df = _repeat_words(F.col("_words"), df)
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, (_, rule) in enumerate(RULES)]
    failed = bits[0].cast("long")
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit.cast("long"))
    # Generated columns: a filter on them stays above and doesn't evaluate the rules again.
    ledger = F.inline_outer(F.array(F.struct(*MEASURES, failed.alias("failed_rules"))))
    return df.select("_row", ledger).select(*[F.col("_row")[c].alias(c) for c in keep], *MEASURES, "failed_rules")


def passes(policy: Policy, failed: str = "failed_rules") -> Column:
    """True where a ledger row fails no rule of the policy."""
    return F.col(failed).bitwiseAND(F.lit(policy.mask).cast("long")) == 0


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of the policy: documents that fail it, and those that only it rejects.

    The second figure is what dropping the rule would let in.  Documents are first
    counted per combination of failure bits, so one small row per combination moves.
    """
    combos = ledger.groupBy(
        F.col("failed_rules").bitwiseAND(F.lit(policy.mask).cast("long")).alias("bits")
    ).agg(F.count("*").alias("n"))
    places = {rule: i for i, (rule, _) in enumerate(RULES)}
    rules = F.array(
        *[F.struct(F.lit(r).alias("rule"), F.lit(1 << places[r]).cast("long").alias("bit")) for r in policy.rules]
    )
    return (
        combos.select("bits", "n", F.explode(rules).alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("only_rejected_by"),
        )
    )
