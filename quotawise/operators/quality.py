"""Constraint checks the operational database would enforce, as DataFrame operators.

Spark's Parquet tables accept NULLs in required columns, duplicate keys and
dangling references, so every declared constraint becomes an operator that
returns the offending rows (or keys), and ``constraint_audit`` counts them all
in one report.  Key checks aggregate first (map-side combined), and foreign
key checks aggregate the child's key values before the anti-join, so the
join sees one row per distinct value however skewed the child is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotawise.functions.text import fold
from quotawise.schema import SPECS, TableSpec


def null_violations(df: DataFrame, required: list[str] | tuple[str, ...]) -> DataFrame:
    """Rows with a NULL required column, plus ``null_columns`` (in ``required`` order)."""
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
    missing = F.filter(names, lambda x: x.isNotNull())
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
    return df.where(any_null).select(*df.columns, missing.alias("null_columns"))


def length_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """table_name, row_id, column_name, length for each value over its limit."""
    checks = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.length(F.col(c)).alias("length"),
                F.lit(limit).alias("limit"),
            )
            for c, limit in spec.max_length.items()
        ]
    )
    over = F.filter(checks, lambda s: s["length"] > s["limit"])
    return (
        df.select(F.col(spec.id_column).alias("row_id"), F.explode(over).alias("v"))
        .select(
            F.lit(spec.name).alias("table_name"),
            "row_id",
            F.col("v.column_name").alias("column_name"),
            F.col("v.length").cast("int").alias("length"),
        )
    )


def key_violations(df: DataFrame, key: list[str] | tuple[str, ...]) -> DataFrame:
    """Key values held by two or more rows: key, copies, distinct_rows.

    Rows with a NULL key part are left out.  ``distinct_rows`` compares all
    columns, NULLs equal.
    """
    rest = [c for c in df.columns if c not in key]
    complete = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key]))
    other = F.struct(*rest) if rest else F.lit(1)
    return (
        complete.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(other).alias("distinct_rows"))
        .where(F.col("copies") > 1)
    )


def type_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows whose value does not fit its declared decimal type.

    A value that ``try_cast`` turns into NULL overflows the declared
    precision (for example 12345678901.00 for ``decimal(12,2)``); values with
    more decimals than declared round on insert and are not violations.
    Returns the row's id (when the table has one), column_name and the
    value as text.
    """
    from pyspark.sql import types as T

    checks = []
    for f in spec.schema.fields:
        if isinstance(f.dataType, T.DecimalType) and f.name in df.columns:
            value = F.col(f.name)
            fits = F.expr(f"try_cast(`{f.name}` AS {f.dataType.simpleString()})")
            checks.append(
                F.when(
                    value.isNotNull() & fits.isNull(),
                    F.struct(F.lit(f.name).alias("column_name"), value.cast("string").alias("value")),
                )
            )
    if not checks:
        return df.sparkSession.createDataFrame([], "row_id bigint, column_name string, value string")
    found = F.filter(F.array(*checks), lambda x: x.isNotNull())
    row_id = F.col(spec.id_column) if spec.id_column and spec.id_column in df.columns else F.lit(None)
    return df.select(row_id.cast("long").alias("row_id"), F.explode(found).alias("v")).select(
        "row_id", "v.column_name", "v.value"
    )


def repeated_rows(df: DataFrame) -> DataFrame:
    """Whole rows that occur two or more times, with ``copies`` (NULLs equal)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).where(
        F.col("copies") > 1
    )


def folded_duplicates(df: DataFrame, column: str, id_column: str) -> DataFrame:
    """folded_value, copies, ids (ascending) for folded values held by 2+ rows."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(fold(column).alias("folded_value"))
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.sort_array(F.collect_list(F.col(id_column))).alias("ids"),
        )
        .where(F.col("copies") > 1)
    )


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """missing_id, rows: child values missing from the parent, with their row count."""
    used = (
        child.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("missing_id"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    known = parent.select(F.col(parent_column).alias("missing_id"))
    return used.join(known, "missing_id", "left_anti")


def not_first_of_january(c: Column) -> Column:
    return c.isNotNull() & ~((F.month(c) == 1) & (F.dayofmonth(c) == 1))


def check_violations(df: DataFrame, violated: Column) -> DataFrame:
    return df.where(violated)


def with_reason(df: DataFrame, spec: TableSpec) -> DataFrame:
    """``df`` with ``reason``, the constraint of its own table that a row breaks, else NULL.

    Rows that share a primary key all break it.  Of valid rows with the same folded unique
    value, the one with the smallest id keeps it.
    """
    key = list(spec.primary_key)
    broken = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in spec.not_null]
    broken += [F.when(F.length(c) > n, F.lit(f"length:{c}")) for c, n in spec.max_length.items()]
    repeated = key_violations(df.select(*key), key).select(*key, F.lit("primary_key").alias("_repeated"))
    out = df.join(repeated, key, "left").select(*df.columns, F.coalesce(*broken, "_repeated").alias("reason"))
    for c in spec.folded_unique:
        first = (
            out.where("reason IS NULL").groupBy(fold(F.col(c)).alias("_value")).agg(F.min(spec.id_column).alias("_first"))
        )
        later = F.when(F.col(spec.id_column) != F.col("_first"), F.lit(f"unique:{c}"))
        out = out.join(first, fold(F.col(c)) == F.col("_value"), "left").select(
            *df.columns, F.coalesce("reason", later).alias("reason")
        )
    return out


def _report(table: str, counts: list[tuple[str, Column]], df: DataFrame) -> DataFrame:
    """One global aggregate (one row, also for an empty table) unpivoted to rows."""
    agg = df.agg(*[expr.cast("long").alias(f"c{i}") for i, (_, expr) in enumerate(counts)])
    cells = F.array(
        *[
            F.struct(F.lit(name).alias("constraint_name"), F.col(f"c{i}").alias("violations"))
            for i, (name, _) in enumerate(counts)
        ]
    )
    return agg.select(F.lit(table).alias("table_name"), F.inline(cells))


def _count_rows(df: DataFrame, table: str, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(name).alias("constraint_name"), "violations"
    )


def _sum_rows(df: DataFrame, column: str, table: str, name: str) -> DataFrame:
    return df.agg(F.coalesce(F.sum(column), F.lit(0)).cast("long").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(name).alias("constraint_name"), "violations"
    )


def audit_table(df: DataFrame, spec: TableSpec, parents: dict[str, DataFrame]) -> DataFrame:
    """table_name, constraint_name, violations for every constraint of ``spec``.

    Row-level checks (NOT NULL, length, date check) share one scan; key,
    unique and foreign-key checks each add one aggregation.
    """
    row_checks: list[tuple[str, Column]] = []
    for c in spec.not_null:
        row_checks.append((f"not_null:{c}", F.count_if(F.col(c).isNull())))
    for c, limit in spec.max_length.items():
        row_checks.append((f"length:{c}", F.count_if(F.length(F.col(c)) > limit)))
    for c in spec.first_of_january:
        row_checks.append(("first_of_january", F.count_if(not_first_of_january(F.col(c)))))
    parts = [_report(spec.name, row_checks, df)]
    if spec.primary_key:
        dup = key_violations(df.select(*spec.primary_key), spec.primary_key)
        parts.append(_count_rows(dup, spec.name, "primary_key"))
    for c in spec.folded_unique:
        dup = folded_duplicates(df.select(c, *([spec.id_column] if spec.id_column else [])), c, spec.id_column or c)
        parts.append(_count_rows(dup, spec.name, f"unique:{c}"))
    for fk in spec.foreign_keys:
        if fk.parent not in parents:
            continue
        missing = orphans(df, fk.column, parents[fk.parent], fk.parent_column)
        parts.append(_sum_rows(missing, "rows", spec.name, f"foreign_key:{fk.column}"))
    return reduce(DataFrame.unionByName, parts)


def constraint_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Violation counts of every constraint of every given table, zeros included."""
    parts = [audit_table(df, SPECS[name], tables) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)
