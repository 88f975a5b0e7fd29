"""Stable surrogate keys without a global sort in one task.

A new row's key is ``start + rank``, where ``rank`` orders the new rows by their
source id (then any further order columns). Keys once issued are stored with the
row and never recomputed, so they survive reruns and repartitioning.

The rank is computed in parallel: the source-id range is cut into contiguous
buckets at approximate quantiles (a bounded list of at most ``MAX_BUCKETS``
boundaries), each bucket's size is counted, a running sum over the bucket sizes
gives each bucket's offset, and ``row_number`` runs within each bucket only. Where
that many buckets would still be large, each is cut further into even id ranges, so
the number of numbering tasks grows with the rows. Because buckets are contiguous ranges, the result equals a
single global ``row_number`` over the source id, whatever the partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import hold

MAX_BUCKETS = 1024
COARSE_BUCKETS = 64
TARGET_BUCKET_ROWS = 2_000_000


def _probs(buckets: int) -> list[float]:
    return [i / buckets for i in range(1, buckets)]


def _bucket_expr(c: Column, bounds: list) -> Column:
    """Index of the range that ``c`` falls in, as a balanced tree of comparisons."""

    def build(lo: int, hi: int) -> Column:
        # buckets lo..hi; bounds[i] is the first value of bucket i + 1
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(c < F.lit(bounds[mid]), build(lo, mid)).otherwise(build(mid + 1, hi))

    return build(0, len(bounds))


def _sliced(bucketed: DataFrame, c: Column, bounds: list, slices: int) -> DataFrame:
    """``bucketed`` with every bucket cut into ``slices`` even ranges of ``c``, numbered in order."""
    ends = bucketed.agg(F.min(c), F.max(c)).first()
    edges = F.array(*[F.lit(x) for x in (ends[0], *bounds, ends[1] + 1)])
    low, high = F.get(edges, F.col("_bucket")), F.get(edges, F.col("_bucket") + 1)
    part = F.floor((c - low) / (high - low) * slices)
    # A null counts as the first of its bucket, as in the order within a bucket.
    part = F.coalesce(F.greatest(F.lit(0), F.least(part, F.lit(slices - 1))), F.lit(0))
    return bucketed.withColumn("_bucket", F.col("_bucket") * slices + part)


def assign_surrogates(
    new_rows: DataFrame,
    order_cols: list[str],
    key_col: str,
    issued: DataFrame | None = None,
    target_bucket_rows: int = TARGET_BUCKET_ROWS,
) -> DataFrame:
    """Add ``key_col`` = ``start`` + 1, 2, ... to ``new_rows`` in ``order_cols`` order.

    ``new_rows`` must be unique in ``order_cols``; its first order column must be
    numeric. ``start`` is the greatest ``key_col`` in ``issued`` (0 when it is None or
    empty). ``new_rows`` is persisted (memory and disk) because it is read three
    times: for its size and quantiles, for the bucket sizes and for the numbering.
    One small action fetches the size, the quantiles and ``start`` together.
    """
    new_rows = hold(new_rows)
    first = order_cols[0]
    stats = new_rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col(first), _probs(COARSE_BUCKETS), 10_000).alias("q"),
    )
    if issued is not None:
        stats = stats.crossJoin(issued.agg(F.max(key_col).alias("start")))
    stats = stats.first()
    start = int(stats["start"] or 0) if issued is not None else 0
    n = stats["n"]
    buckets = math.ceil(n / target_bucket_rows)
    wanted = min(MAX_BUCKETS, buckets)
    if wanted <= 1:
        bounds = []
    else:
        quantiles, resolution = stats["q"], COARSE_BUCKETS
        if wanted > COARSE_BUCKETS:
            # Only very large inputs need the fine quantiles (a second small action).
            resolution = MAX_BUCKETS
            quantiles = new_rows.agg(F.percentile_approx(F.col(first), _probs(MAX_BUCKETS), 10_000)).first()[0]
        wanted = min(wanted, resolution)
        step = resolution / wanted
        picked = [quantiles[int(round(i * step)) - 1] for i in range(1, wanted)]
        bounds = sorted({b for b in picked if b is not None})
    bucketed = new_rows.withColumn("_bucket", _bucket_expr(F.col(first), bounds))
    slices = math.ceil(buckets / MAX_BUCKETS)
    if slices > 1:
        bucketed = _sliced(bucketed, F.col(first), bounds, slices)
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    # One row per bucket of millions of rows: one partition is fine for this running sum.
    offsets = sizes.select(
        "_bucket",
        F.coalesce(
            F.sum("_size").over(
                Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    rank = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order_cols))
    # Beyond MAX_BUCKETS rows, Spark chooses the join by the measured size.
    return (
        bucketed.join(offsets if slices > 1 else F.broadcast(offsets), on="_bucket", how="inner")
        .withColumn(key_col, (F.lit(start) + F.col("_offset") + rank).cast("bigint"))
        .drop("_bucket", "_offset")
    )
