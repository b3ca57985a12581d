"""Batch rendering of one HTML dashboard statement per agent.

A dashboard page shows one signed-in agent at a time.  Here every agent with a current period gets its statement in one job, as a
table of (agent_id, page_no, html).  The template is split into literal text and
named fields once, on the driver; each row is then one ``concat`` of
literals and columns, evaluated in generated code.  Every inserted value is
HTML-escaped (all occurrences), and inserted text is never re-scanned for
placeholders.

A statement lists every sales line.  It comes in pages of a fixed number of
lines, so that no row grows with an agent's history; an agent's pages joined
in order are one complete document.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotawise.functions.text import fixed_or_empty, html_escape, iso_date_text
from quotawise.operators.details import join_in_line_order
from quotawise.operators.metrics import display_values

STATEMENT_TEMPLATE = """<section class="statement band-{band}">
<h1>Sales {year} for {user_name}</h1>
<table class="figures">
<tr><th></th><th>{year}</th><th>{prev_year}</th></tr>
<tr><td>Sales</td><td>{sales}</td><td>{prev_sales}</td></tr>
<tr><td>Target</td><td>{target}</td><td></td></tr>
<tr><td>Discount</td><td>{discount}</td><td></td></tr>
</table>
<p class="lines">{line_count} sales lines, newest first.</p>
<table class="lines">
<tr><th>Date</th><th>Product</th><th>Quantity</th><th>Unit price</th></tr>
{lines}</table>
</section>
"""

_FIELD = re.compile(r"\{([a-z_]+)\}")


def fill_template(template: str, fields: dict[str, Column]) -> Column:
    """One string column: ``template`` with ``{name}`` replaced by ``fields[name]``.

    Unknown names become empty text; NULL values become empty text.
    """
    parts: list[Column] = []
    pos = 0
    for m in _FIELD.finditer(template):
        if m.start() > pos:
            parts.append(F.lit(template[pos : m.start()]))
        value = fields.get(m.group(1))
        parts.append(F.coalesce(value.cast("string"), F.lit("")) if value is not None else F.lit(""))
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts)


def _row_html() -> Column:
    cells = [
        iso_date_text("sale_ts"),
        F.coalesce(html_escape("product_name"), F.lit("")),
        fixed_or_empty("quantity", 1),
        fixed_or_empty("unit_price", 2),
    ]
    inner = [F.lit("<tr>")]
    for c in cells:
        inner += [F.lit("<td>"), c, F.lit("</td>")]
    inner.append(F.lit("</tr>\n"))
    return F.concat(*inner)


def agent_statements(
    metrics: DataFrame, lines: DataFrame, *, page_lines: int = 500, template: str = STATEMENT_TEMPLATE
) -> DataFrame:
    """agent_id, page_no (from 1) and html for each agent in ``metrics``.

    ``lines`` are numbered sales lines.  The first page opens the statement and the last
    one closes it; an agent without sales has one page without lines.
    """
    page = F.floor((F.col("line_no") - 1) / page_lines).cast("int") + 1
    rendered = lines.groupBy("agent_id", page.alias("page_no")).agg(
        join_in_line_order(_row_html()).alias("lines_html"), F.max("line_no").alias("last_line")
    )
    # Lines are numbered without gaps, so the last number is their count.
    own_pages = Window.partitionBy("agent_id")
    pages = display_values(metrics, "user_name").join(rendered, "agent_id", "left").select(
        "*",
        F.coalesce(F.max("last_line").over(own_pages), F.lit(0)).alias("line_count"),
        F.coalesce(F.max("page_no").over(own_pages), F.lit(1)).alias("last_page"),
    ).withColumn("page_no", F.coalesce("page_no", F.lit(1)))
    fields = {
        "band": html_escape(F.coalesce(F.col("band"), F.lit("none"))),
        "year": F.col("year_text"),
        "prev_year": F.col("prev_year_text"),
        "user_name": html_escape("user_name"),
        "sales": F.col("sales_text"),
        "prev_sales": F.col("prev_sales_text"),
        "target": F.col("target_text"),
        "discount": F.col("discount_text"),
        "line_count": F.col("line_count"),
    }
    head, tail = template.split("{lines}")
    html = F.concat(
        F.when(F.col("page_no") == 1, fill_template(head, fields)).otherwise(""),
        F.coalesce("lines_html", F.lit("")),
        F.when(F.col("page_no") == F.col("last_page"), fill_template(tail, fields)).otherwise(""),
    )
    return pages.select("agent_id", "page_no", html.alias("html"))
