"""Grouped and parent lookups that stay balanced when one key holds most rows.

A window partitioned by a natural key would send a large key (one subscription with a tenth
of all payments) to a single task, and so would a plain join. Instead:

* ``keep_lowest`` takes, per key, the minimum of a struct led by the id: the whole row
  with the lowest id, found by partial aggregation with no join back.
* ``lookup_join`` cuts the rows of a large key into parts of bounded size and repeats the
  other side's rows once per part. Rows without a key match nothing and go anywhere.
* ``attach_lowest`` looks up the lowest id of every repeated key that way.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import hold

# Rows of one key that a task may take; keys with more are cut into parts.
ROWS_PER_TASK = 2_000_000


def _all_present(keys) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def keep_lowest(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Keep, per natural key, only the row with the lowest ``order_col`` (unique).

    Rows with a NULL key part are dropped (callers filter them earlier anyway). The
    minimum of ``struct(order_col, other columns)`` is the lowest-id row itself, so
    a hot key reduces map-side to one candidate per task. All columns of ``df`` move between
    tasks, so callers select those they need first.
    """
    others = [c for c in df.columns if c not in keys and c != order_col]
    lowest = F.min(F.struct(F.col(order_col), *[F.col(c) for c in others])).alias("_lowest")
    picked = df.where(_all_present(keys)).groupBy(*keys).agg(lowest)
    return picked.select(*keys, *[F.col(f"_lowest.{c}").alias(c) for c in [order_col, *others]]).select(df.columns)


def large_keys(counts: DataFrame, keys: Sequence[str], rows_per_task: int) -> DataFrame:
    """The keys of ``counts`` (keys, rows) with more rows than a task may take, and their ``parts``.

    There are at most as many as the table has tasks' worth of rows.
    """
    parts = F.ceil(F.col("rows") / rows_per_task).cast("bigint").alias("parts")
    return counts.where(F.col("rows") > rows_per_task).select(*keys, parts)


def _joined_in_parts(child: DataFrame, parent: DataFrame, keys: list[str], how: str, large: DataFrame) -> DataFrame:
    any_large = not large.isEmpty()
    if how == "inner" and not any_large:
        # Rows stay grouped by the key, so that later steps that group by it need not move them again.
        return child.join(parent, on=keys, how="inner")
    row = F.xxhash64(*child.columns)
    part, parts = F.lit(0).cast("bigint"), F.array(F.lit(0).cast("bigint"))
    if any_large:
        child = child.join(F.broadcast(large), on=keys, how="left")
        parent = parent.join(F.broadcast(large), on=keys, how="left")
        part = F.pmod(row, F.coalesce("parts", F.lit(1)))
        parts = F.sequence(F.lit(0).cast("bigint"), F.coalesce("parts", F.lit(1)) - 1)
    child = child.withColumn("_part", F.when(_all_present(keys), part).otherwise(row)).drop("parts")
    parent = parent.withColumn("_part", F.explode(parts)).drop("parts")
    return child.join(parent, on=[*keys, "_part"], how=how).drop("_part")


def lookup_join(
    child: DataFrame, parent: DataFrame, key: str, how: str = "inner", rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """``child`` joined to ``parent`` on ``key``, with large keys of ``child`` spread over tasks.

    ``how`` is ``inner`` or ``left``. Keys are counted first, by one small job that reads
    nothing but the key column.
    """
    counts = child.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return _joined_in_parts(child, parent, [key], how, large_keys(counts, [key], rows_per_task))


def attach_lowest(
    df: DataFrame, keys: list[str], order_col: str, out: str = "lowest", rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """All rows, each with the lowest ``order_col`` of its key, or NULL where no other row has
    the key or a part of it is NULL."""
    repeated = (
        df.where(_all_present(keys))
        .groupBy(*keys)
        .agg(F.min(order_col).alias(out), F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )
    # Read by the join and by the search for large keys.
    repeated = hold(repeated)
    return _joined_in_parts(df, repeated.drop("rows"), keys, "left", large_keys(repeated, keys, rows_per_task))
