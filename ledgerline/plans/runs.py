"""The run log: opening a run with its ingestion window and completing it.

A run's window is ``(lower, upper]`` on ``ingested_at``: ``upper`` is the run's start
time and ``lower`` is the upper bound of the latest completed run (1900-01-01 when
there is none). A run that never completes stays RUNNING, so the next run covers
its window again. FAILED is never written by a load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions.columns import EPOCH

c = F.col


def latest_status(events: DataFrame) -> DataFrame:
    """The run log as a table: the latest status event of each run."""
    w = Window.partitionBy("run_id").orderBy(c("event_seq").desc())
    return (
        events.withColumn("_rn", F.row_number().over(w))
        .where(c("_rn") == 1)
        .select([f.name for f in schemas.ETL_RUNS.fields])
    )


def new_run(runs: DataFrame, now) -> DataFrame:
    """The one RUNNING row a new run appends to ``runs`` (an ``etl_runs`` table)."""
    now_lit = F.lit(now).cast("timestamp_ntz")
    bounds = runs.agg(
        F.coalesce(F.max("run_id"), F.lit(0)).alias("_last_id"),
        F.coalesce(
            F.max(F.when(c("status") == "COMPLETED", c("watermark_upper_bound"))),
            F.lit(EPOCH).cast("timestamp_ntz"),
        ).alias("_lower"),
    )
    out = bounds.select(
        (c("_last_id") + 1).cast("bigint").alias("run_id"),
        now_lit.alias("started_at"),
        F.lit(None).cast("timestamp_ntz").alias("ended_at"),
        F.lit("RUNNING").alias("status"),
        F.to_date(now_lit).alias("batch_effective_date"),
        c("_lower").alias("watermark_lower_bound"),
        now_lit.alias("watermark_upper_bound"),
    )
    return schemas.conform(out, schemas.ETL_RUNS)


def completed(runs: DataFrame, run_id: int, ended_at) -> DataFrame:
    """``runs`` with run ``run_id`` marked COMPLETED at ``ended_at``."""
    hit = c("run_id") == F.lit(run_id)
    return runs.select(
        "run_id",
        "started_at",
        F.when(hit, F.lit(ended_at).cast("timestamp_ntz")).otherwise(c("ended_at")).alias("ended_at"),
        F.when(hit, F.lit("COMPLETED")).otherwise(c("status")).alias("status"),
        "batch_effective_date",
        "watermark_lower_bound",
        "watermark_upper_bound",
    )


def in_window(df: DataFrame, lower, upper, col: str = "ingested_at") -> DataFrame:
    """Rows with ``lower < col <= upper``; business dates play no part."""
    return df.where((c(col) > F.lit(lower)) & (c(col) <= F.lit(upper)))
