"""Declared-schema conformance of landed rows and constraint audits of stored tables.

Raw rows that could not have landed in a table with the declared constraints
(over-long text, a missing required value, a repeated id) are quarantined: every
later job treats them as absent. Stored warehouse tables are audited against their
declared constraints before a run publishes them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TableSpec:
    """Declared constraints of a landed table."""

    name: str
    qualified: str
    id_col: str
    required: tuple[str, ...]
    max_lengths: dict = field(default_factory=dict)


def _row_violations(spec: TableSpec) -> list[Column]:
    out = []
    for c, limit in spec.max_lengths.items():
        out.append(
            F.when(
                F.char_length(F.col(c)) > F.lit(limit),
                F.struct(F.lit("LENGTH").alias("violation"), F.lit(c).alias("column_name")),
            )
        )
    for c in spec.required:
        out.append(
            F.when(
                F.col(c).isNull(),
                F.struct(F.lit("NOT_NULL").alias("violation"), F.lit(c).alias("column_name")),
            )
        )
    return out


def row_conforms(spec: TableSpec) -> Column:
    """True when a row breaks no length or required-value constraint."""
    checks = [F.coalesce(F.char_length(F.col(c)) <= F.lit(n), F.lit(True)) for c, n in spec.max_lengths.items()]
    checks += [F.col(c).isNotNull() for c in spec.required]
    return reduce(lambda a, b: a & b, checks)


def repeated_ids(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Ids that occur more than once, with their ``_copies`` (only the id column is shuffled)."""
    return (
        df.where(F.col(spec.id_col).isNotNull())
        .groupBy(spec.id_col)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") > 1)
    )


def violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per violation: LENGTH and NOT_NULL per column, DUPLICATE_KEY per copy."""
    fired = F.filter(F.array(*_row_violations(spec)), lambda s: s.isNotNull())
    row_level = df.select(
        F.lit(spec.qualified).alias("table_name"),
        F.col(spec.id_col).cast("bigint").alias("record_id"),
        F.explode(fired).alias("_v"),
    ).select("table_name", "record_id", "_v.violation", "_v.column_name")
    # One row per copy, in two steps, as an id may have very many copies.
    last = F.col("_copies") - 1
    copies = repeated_ids(df, spec).withColumn("_thousand", F.explode(F.sequence(F.lit(0), F.floor(last / 1000))))
    copies = copies.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.least(F.lit(999), last - 1000 * F.col("_thousand")))))
    copies = copies.select(
        F.lit(spec.qualified).alias("table_name"),
        F.col(spec.id_col).cast("bigint").alias("record_id"),
        F.lit("DUPLICATE_KEY").alias("violation"),
        F.lit(spec.id_col).alias("column_name"),
    )
    return row_level.unionByName(copies)


def conforming(df: DataFrame, spec: TableSpec, duplicate_ids: DataFrame | None = None) -> DataFrame:
    """Rows of ``df`` with no violation.

    ``duplicate_ids`` (one column, the id) may be passed when a run has already stored
    its quarantine; a stored table's size is known to the planner, which then
    broadcasts it only if it is actually small.
    """
    if duplicate_ids is None:
        duplicate_ids = repeated_ids(df, spec).select(spec.id_col)
    return df.where(row_conforms(spec)).join(duplicate_ids, on=spec.id_col, how="left_anti")


# ---------------------------------------------------------------------------
# Constraint audit of stored tables


@dataclass(frozen=True)
class Constraints:
    """Declared constraints of a stored table.

    ``broken`` names each CHECK and gives the SQL condition of rows that break it (NULL
    passes); ``references`` maps a foreign key to its parent table and that table's key.
    """

    required: Sequence[str]
    unique: Sequence[str]
    broken: dict[str, str] = field(default_factory=dict)
    max_lengths: dict[str, int] = field(default_factory=dict)
    references: dict[str, tuple[str, str]] = field(default_factory=dict)


def _counted(df: DataFrame, counts: Sequence[tuple[str, str, str]]) -> DataFrame:
    """One row per (table, rule, SQL aggregate), all of them taken in one aggregate over ``df``."""
    rows = ", ".join(
        f"struct('{table}' AS table_name, '{rule}' AS rule, CAST({count} AS BIGINT) AS violations)"
        for table, rule, count in counts
    )
    return df.agg(F.expr(f"array({rows})").alias("found")).selectExpr("inline(found)")


def _row_counts(df: DataFrame, table: str, declared: Constraints) -> DataFrame:
    bad = {f"not_null:{x}": f"{x} IS NULL" for x in declared.required}
    bad |= {f"check:{name}": condition for name, condition in declared.broken.items()}
    bad |= {f"length:{x}": f"char_length({x}) > {n}" for x, n in declared.max_lengths.items()}
    return _counted(df, [(table, rule, f"count_if({condition})") for rule, condition in bad.items()])


def _key_counts(tables: dict[str, DataFrame], declared: dict[str, Constraints]) -> DataFrame:
    """Repeated unique keys and references without a parent, of all tables at once.

    Every key value is counted where it is declared and where it is referred to. Counts are
    combined before the shuffle, so a parent with very many children is a few rows there.
    """
    counts, refs, parts = [], [], []
    for table, rules in declared.items():
        types = {f.name: f.dataType.typeName() for f in tables[table].schema.fields}
        uses = []
        for x in rules.unique:
            uses.append((x, f"{table}.{x}", -1))
            counts.append((table, f"unique:{x}", f"coalesce(sum(own) FILTER (WHERE name = '{table}.{x}' AND own > 1), 0)"))
        for x, (parent, key) in rules.references.items():
            uses.append((x, f"{parent}.{key}", len(refs)))
            counts.append((table, f"foreign_key:{x}->{parent}", f"coalesce(sum(ref_{len(refs)}) FILTER (WHERE own = 0), 0)"))
            refs.append(f"ref_{len(refs)}")
        # Dates are compared by their day number.
        values = {x: f"unix_date({x})" if types[x] == "date" else x for x, _, _ in uses}
        keys = [f"struct('{name}' AS name, CAST({values[x]} AS BIGINT) AS value, {role} AS role)" for x, name, role in uses]
        parts.append(tables[table].selectExpr(f"inline(array({', '.join(keys)}))"))
    found = reduce(DataFrame.union, parts).where("value IS NOT NULL").groupBy("name", "value")
    own = F.expr("count_if(role = -1)").alias("own")
    return _counted(found.agg(own, *[F.expr(f"count_if(role = {k})").alias(x) for k, x in enumerate(refs)]), counts)


def audit(tables: dict[str, DataFrame], declared: dict[str, Constraints]) -> DataFrame:
    """table_name, rule and violations of every violated constraint of ``tables``."""
    parts = [_row_counts(tables[name], name, rules) for name, rules in declared.items()]
    return reduce(DataFrame.union, [*parts, _key_counts(tables, declared)]).where("violations > 0")
