"""Chat turns as training text that can be read back without loss.

A turn is rendered between control strings, ``<|im_start|>role``, a new line, the text and
``<|im_end|>``.  A parser with no choices to make reads such text back.  Every turn is
rendered and parsed: if another turn comes out, its text holds control strings of its own,
which are then escaped.  Texts that read back as they are stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START = "<|im_start|>"
END = "<|im_end|>"
# A control string, with any number of backslashes that escape it.
_ESCAPED = r"<\\(\\*)\|(im_start|im_end)\|>"
_ANY = r"<(\\*)\|(im_start|im_end)\|>"


def escape(text: Column) -> Column:
    """One more backslash in every control string, escaped ones included."""
    return F.regexp_replace(text, _ANY, r"<\\$1|$2|>")


def unescape(text: Column) -> Column:
    """One backslash less in every escaped control string."""
    return F.regexp_replace(text, _ESCAPED, r"<$1|$2|>")


def _render(role: Column, text: Column) -> Column:
    """One turn; a role that isn't a plain word is written like a part of a web address."""
    return F.concat(F.lit(START), F.url_encode(role), F.lit("\n"), text, F.lit(END + "\n"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, in order."""

    def turn(piece: Column) -> Column:
        header = F.substring_index(piece, "\n", 1)
        body = F.substring(piece, F.length(header) + 2, F.length(piece))
        return F.struct(
            F.url_decode(header).alias("role"), unescape(F.substring_index(body, END, 1)).alias("text")
        )

    pieces = F.split(formatted, START.replace("|", r"\|"))
    return F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), turn)


def masked_text(formatted: Column, spans: Column) -> Column:
    """What the spans of a formatted conversation hold, unescaped and joined."""
    return F.array_join(
        F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), ""
    )


def format_conversations(
    turns: DataFrame,
    key: str = "conv_id",
    order: str = "turn",
    role: str = "role",
    text: str = "text",
    learned: str = "assistant",
) -> DataFrame:
    """One row per conversation: ``key``, ``formatted`` and ``loss_spans``.

    ``loss_spans`` are the places (start from 0 and length, in characters) of the texts of the
    ``learned`` role, without control strings; only they count for the training loss.

    Turns follow ``order``, null last, and with equal places role and text decide.  Null roles
    and texts count as empty, repeated rows are turns of their own, and rows with a null key
    form one conversation.  Other columns are ignored.  No turns give no rows.  A conversation
    is one training example, so one row holds all of it.
    """
    own = F.coalesce(F.col("source.text"), F.lit(""))
    who = F.coalesce(F.col("source.role"), F.lit(""))
    rows = turns.select(
        F.col(f"`{key}`").alias("conversation"),
        F.col(f"`{order}`").alias("place"),
        F.struct(F.col(f"`{role}`").alias("role"), F.col(f"`{text}`").alias("text")).alias("source"),
    ).select("conversation", "place", who.alias("role"), own.alias("text"))

    def reads_back(content: Column) -> Column:
        wanted = F.array(F.struct(F.col("role"), F.col("text")))
        return read_turns(_render(F.col("role"), content)) == wanted

    # One escape always suffices: no bare control string is left, and reading takes it back.
    content = F.when(reads_back(F.col("text")), F.col("text")).otherwise(escape(F.col("text")))
    rendered = rows.withColumn("content", content).withColumn("piece", _render(F.col("role"), F.col("content")))
    so_far = Window.partitionBy("conversation").orderBy(F.col("place").asc_nulls_last(), "role", "text")
    before = F.sum(F.length("piece")).over(so_far.rowsBetween(Window.unboundedPreceding, -1))
    begin = F.coalesce(before, F.lit(0)) + F.length("piece") - F.length("content") - len(END) - 1
    placed = rendered.select(
        "conversation",
        F.struct(
            F.row_number().over(so_far).alias("number"),
            "piece",
            F.struct("role", "text").alias("source"),
            F.when(F.col("role") == learned, F.struct(begin.alias("start"), F.length("content").cast("long").alias("length"))).alias("span"),
        ).alias("turn"),
    )
    whole = placed.groupBy("conversation").agg(F.array_sort(F.collect_list("turn")).alias("turns")).select(
        "conversation",
        F.array_join("turns.piece", "").alias("formatted"),
        F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"),
        F.col("turns.source").alias("source"),
    )
    same = read_turns(F.col("formatted")) == F.col("source")
    checked = F.when(same, F.col("formatted")).otherwise(
        F.raise_error(F.lit("a formatted conversation doesn't read back as its turns")).cast("string")
    )
    return whole.select(F.col("conversation").alias(key), checked.alias("formatted"), "loss_spans")
