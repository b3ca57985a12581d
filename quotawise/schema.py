"""Declared schemas and constraints of the five source tables.

Each table is described once by a ``TableSpec``: its Spark schema plus the
constraints the operational database declares (NOT NULL columns, primary key,
case-folded unique columns, length limits, foreign keys and column defaults).
Readers, audits and loaders all work from these specs, so a constraint is
written down in exactly one place.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

# The end date given to the last validity period of an agent: the last
# target stays valid until this day.
OPEN_END = _dt.date(2099, 12, 31)


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    not_null: tuple[str, ...] = ()
    primary_key: tuple[str, ...] = ()
    folded_unique: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()
    first_of_january: tuple[str, ...] = ()
    defaults: tuple[str, ...] = ()
    id_column: str | None = None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


AGENTS = TableSpec(
    name="agents",
    schema=_struct(
        ("agent_id", T.LongType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("user_name", T.StringType()),
        ("secret", T.StringType()),
    ),
    not_null=("agent_id", "first_name", "last_name", "user_name", "secret"),
    primary_key=("agent_id",),
    folded_unique=("user_name",),
    # Declared column limits: 100 characters for names and secret, 128 for the user name.
    max_length={"first_name": 100, "last_name": 100, "user_name": 128, "secret": 100},
    id_column="agent_id",
)

PRODUCTS = TableSpec(
    name="products",
    schema=_struct(
        ("product_id", T.LongType()),
        ("sku", T.StringType()),
        ("product_name", T.StringType()),
        ("color", T.StringType()),
        ("size", T.StringType()),
        ("list_price", MONEY),
    ),
    not_null=("product_id", "sku", "product_name", "list_price"),
    primary_key=("product_id",),
    folded_unique=("sku",),
    # Declared column limits: 30 characters for sku and size, 100 for name and color.
    max_length={"sku": 30, "product_name": 100, "color": 100, "size": 30},
    id_column="product_id",
)

SALES_TARGETS = TableSpec(
    name="sales_targets",
    schema=_struct(
        ("agent_id", T.LongType()),
        ("target_year", T.DateType()),
        ("target_amount", MONEY),
    ),
    not_null=("agent_id", "target_year", "target_amount"),
    primary_key=("agent_id", "target_year"),
    foreign_keys=(ForeignKey("agent_id", "agents", "agent_id"),),
    first_of_january=("target_year",),
)

AGENT_SALES = TableSpec(
    name="agent_sales",
    schema=_struct(
        ("sale_ts", T.TimestampNTZType()),
        ("agent_id", T.LongType()),
        ("product_id", T.LongType()),
        ("quantity", MONEY),
        ("unit_price", MONEY),
        ("recorded_at", T.TimestampNTZType()),
    ),
    not_null=("sale_ts", "agent_id", "product_id", "quantity", "unit_price"),
    primary_key=("sale_ts", "agent_id", "product_id"),
    foreign_keys=(
        ForeignKey("agent_id", "agents", "agent_id"),
        ForeignKey("product_id", "products", "product_id"),
    ),
    defaults=("sale_ts",),
)

LOGIN_ATTEMPTS = TableSpec(
    name="login_attempts",
    schema=_struct(
        ("attempt_id", T.LongType()),
        ("attempted_at", T.TimestampNTZType()),
        ("user_name", T.StringType()),
        ("secret", T.StringType()),
    ),
    primary_key=("attempt_id",),
)

SPECS: dict[str, TableSpec] = {
    s.name: s for s in (AGENTS, PRODUCTS, SALES_TARGETS, AGENT_SALES, LOGIN_ATTEMPTS)
}

# Load order: parents before children.  Clearing runs in reverse.
LOAD_ORDER = ("agents", "products", "sales_targets", "agent_sales")

# Tables the jobs keep in a store, besides the five source tables.
SALES_QUARANTINE = TableSpec(
    name="sales_quarantine",
    schema=T.StructType(AGENT_SALES.schema.fields + [T.StructField("reason", T.StringType(), True)]),
)

# Every row of the feed with the row rule it breaks, if any.
SALES_CHECKED = TableSpec(name="sales_checked", schema=SALES_QUARANTINE.schema)

# Source rows that a setup leaves out, with the constraint they break.
SET_ASIDE = {
    s.name: TableSpec(
        name=f"{s.name}_set_aside",
        schema=T.StructType(s.schema.fields + [T.StructField("reason", T.StringType(), True)]),
    )
    for s in (AGENTS, PRODUCTS)
}

SALES_CLEAN = TableSpec(name="sales_clean", schema=AGENT_SALES.schema, primary_key=AGENT_SALES.primary_key)
