"""Keyed upserts on immutable files.

Parquet has no ``MERGE`` or ``UPDATE``: each operator computes the next version of a
table from the previous version and the incoming rows, and the caller writes it to a
new location. Rows are never deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import differs
from ledgerline.operators.keys import assign_surrogates
from ledgerline.session import hold

Getter = Callable[[str], Column]
Compare = Callable[[Getter], Column]

NEW = "_new_"


def upsert_changed(
    target: DataFrame,
    incoming: DataFrame,
    key: str | Sequence[str],
    columns: Sequence[str],
    now,
    compare: Sequence[Compare] | None = None,
    surrogate: str | None = None,
    audit: bool = True,
    insert_columns: Sequence[str] = (),
    surrogate_order: Sequence[str] | None = None,
) -> DataFrame:
    """Next version of ``target`` after upserting ``incoming`` (both unique in ``key``).

    * A key only in ``target`` is kept as it is.
    * A key only in ``incoming`` is inserted; it gets the next ``surrogate`` values
      (in ``key`` order) and, with ``audit``, ``created_at = updated_at = now``.
    * A key in both is overwritten with the incoming ``columns`` when any ``compare``
      expression differs null-safely between the two sides (always when ``compare`` is
      None). The surrogate and ``created_at`` are kept and ``updated_at`` becomes
      ``now``. Otherwise the stored row stays untouched.

    ``surrogate_order`` (default: the key, whose first column must be numeric) orders
    the inserted rows for numbering. ``insert_columns`` are taken from ``incoming`` for
    inserted rows only. Returns the
    columns of ``target`` in its order.
    """
    keys = [key] if isinstance(key, str) else list(key)
    out_cols = target.columns
    now_lit = F.lit(now).cast("timestamp_ntz")
    if surrogate is None:
        # Nothing has to be known about the new rows first, so one join finds them as well.
        stored = target.withColumn("_stored", F.lit(True))
        how, inserted = "full", [*columns, *insert_columns]
    else:
        # The incoming rows are read twice (matched and new keys); keep them after the first
        # pass instead of re-deriving them. Callers clear the cache once the result is written.
        incoming = hold(incoming)
        stored, how, inserted = target, "left", columns
    renamed = incoming.select(
        *keys, *[F.col(c).alias(NEW + c) for c in dict.fromkeys(inserted)], F.lit(True).alias("_incoming")
    )
    merged = stored.join(renamed, on=keys, how=how)
    if compare:
        changed = reduce(
            lambda a, b: a | b,
            [differs(f(F.col), f(lambda c: F.col(NEW + c))) for f in compare],
        )
    else:
        changed = F.lit(True)
    new = F.col("_stored").isNull() if surrogate is None else F.lit(False)
    take_new = new | (F.col("_incoming").isNotNull() & changed)
    projected = []
    for c in out_cols:
        if c in columns:
            projected.append(F.when(take_new, F.col(NEW + c)).otherwise(F.col(c)).alias(c))
        elif audit and c == "updated_at":
            projected.append(F.when(take_new, now_lit).otherwise(F.col(c)).alias(c))
        elif surrogate is None and audit and c == "created_at":
            projected.append(F.when(new, now_lit).otherwise(F.col(c)).alias(c))
        elif surrogate is None and c in insert_columns:
            projected.append(F.when(new, F.col(NEW + c)).otherwise(F.col(c)).alias(c))
        else:
            projected.append(F.col(c))
    existing = merged.select(projected)
    if surrogate is None:
        return existing

    fresh = incoming.join(target.select(*keys), on=keys, how="left_anti")
    extra = []
    if audit:
        extra = [now_lit.alias("created_at"), now_lit.alias("updated_at")]
    plain = [c for c in dict.fromkeys([*keys, *columns, *insert_columns])]
    fresh = fresh.select(*plain, *extra)
    fresh = assign_surrogates(fresh, list(surrogate_order or keys), surrogate, issued=target)
    for c in out_cols:
        if c not in fresh.columns:
            fresh = fresh.withColumn(c, F.lit(None).cast(target.schema[c].dataType))
    return existing.unionByName(fresh.select(out_cols))


def insert_missing(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """``target`` plus the ``source`` rows whose ``key`` it lacks."""
    return target.unionByName(source.join(target.select(key), on=key, how="left_anti"))
