"""Generated sample data: yearly targets and one candidate sale per user-name character.

Sample sales data is derived from the agent and product tables alone.
The rules run as Spark plans over any number of agents:

* targets: ``years`` yearly rows per agent, each a growth step below the
  next (constant amounts folded on the driver, then an ``inline`` per agent);
* characters: every user name split into code points with positions;
* product at position: the character's code used as a zero-based offset into
  the catalog ordered by id -- a rank computed once, then an equi-join;
* sales: time, quantity and price from seeded uniform draws, so the same
  seed always yields the same rows under any partitioning.
"""

from __future__ import annotations

import datetime as _dt
import math
from decimal import Decimal, localcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotawise.functions.draws import uniform
from quotawise.functions.time import date_literal
from quotawise.operators.numbering import number_rows
from quotawise.schema import MONEY

# Sales happen in an eight-hour day from 09:00.
DAY_START_MS = 9 * 3600 * 1000
DAY_SECONDS = 8 * 3600


def target_amounts(year: int, base: int | Decimal, growth: Decimal | str, years: int):
    """(1 January of year - k, floor(base / growth^k)) for k = 0 .. years-1."""
    g = Decimal(str(growth))
    out = []
    with localcontext() as ctx:
        ctx.prec = 40
        for k in range(years):
            amount = Decimal(base) / (g**k)
            out.append((_dt.date(year - k, 1, 1), Decimal(math.floor(amount))))
    return out


def generate_targets(
    agents: DataFrame,
    year: int,
    base: int | Decimal = 50000,
    growth: Decimal | str = Decimal("1.05"),
    years: int = 3,
) -> DataFrame:
    """agent_id, target_year, target_amount: ``years`` rows per agent."""
    rows = F.array(
        *[
            F.struct(
                date_literal(day).alias("target_year"),
                F.lit(amount).cast(MONEY).alias("target_amount"),
            )
            for day, amount in target_amounts(year, base, growth, years)
        ]
    )
    return agents.select("agent_id", F.inline(rows))


def username_characters(agents: DataFrame) -> DataFrame:
    """agent_id, position, ch, code for each code point of the user name.

    Trailing spaces are removed first; an empty name yields no rows (the
    sequence is only built when the length is at least 1).
    """
    name = F.rtrim(F.col("user_name"))
    sized = agents.select("agent_id", name.alias("_name"), F.length(name).alias("_n")).where(
        F.col("_n") >= 1
    )
    exploded = sized.select(
        "agent_id", "_name", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("position")
    )
    ch = F.substring(F.col("_name"), F.col("position"), F.lit(1))
    return exploded.select(
        "agent_id",
        F.col("position").cast("int").alias("position"),
        ch.alias("ch"),
        F.ascii(ch).cast("int").alias("code"),
    )


def ranked_products(products: DataFrame) -> DataFrame:
    """Products with their zero-based offset in product_id order."""
    return number_rows(
        products.select("product_id", "list_price"), ["product_id"], start=0, name="offset"
    )


def product_at_position(agents: DataFrame, products: DataFrame) -> DataFrame:
    """agent_id, position, product_id, list_price of the product at offset ``code``."""
    chars = username_characters(agents)
    ranked = ranked_products(products)
    return chars.join(ranked, chars["code"] == ranked["offset"], "inner").select(
        "agent_id", "position", "product_id", "list_price"
    )


def generate_sales(
    agents: DataFrame,
    products: DataFrame,
    year: int,
    seed: int,
    *,
    ranked: DataFrame | None = None,
) -> DataFrame:
    """One sale per user-name character whose code addresses a product.

    sale_ts: 1 January of ``year`` plus ``code`` days, 09:00:00.000 to
    16:59:59.999 in whole milliseconds; quantity 1 + floor(sqrt(500 u));
    unit_price list_price * (1 - 0.1 sqrt(u')) rounded half-up to cents.
    ``ranked`` (product_id, list_price, offset) can
    be passed when the catalog's offsets are already known.
    """
    chars = username_characters(agents)
    if ranked is None:
        ranked = ranked_products(products)
    picked = chars.join(ranked, chars["code"] == ranked["offset"], "inner")
    keys = ("agent_id", "position")
    u_sec = uniform(seed, *keys, tag="second")
    u_ms = uniform(seed, *keys, tag="millisecond")
    u_qty = uniform(seed, *keys, tag="quantity")
    u_price = uniform(seed, *keys, tag="price")
    day = F.date_add(date_literal(_dt.date(year, 1, 1)), F.col("code"))
    offset_ms = (
        F.lit(DAY_START_MS) + F.floor(u_sec * DAY_SECONDS) * 1000 + F.floor(u_ms * 1000)
    )
    sale_ts = F.timestamp_add("MILLISECOND", offset_ms, day.cast("timestamp_ntz"))
    quantity = (F.lit(1) + F.floor(F.sqrt(u_qty * 500))).cast(MONEY)
    factor = (F.lit(1.0) - F.lit(0.1) * F.sqrt(u_price)).cast(T.DecimalType(20, 18))
    unit_price = F.round(F.col("list_price") * factor, 2).cast(MONEY)
    return picked.select(
        "agent_id",
        "position",
        sale_ts.alias("sale_ts"),
        "product_id",
        quantity.alias("quantity"),
        unit_price.alias("unit_price"),
    )
