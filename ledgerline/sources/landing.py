"""Landing raw batches: append-only and unvalidated.

Batches with ids are refused when an id repeats; rows without ids get new ones.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline import schemas
from ledgerline.session import new_workspace


class DuplicateBatchError(ValueError):
    """A landing batch carries ids already present in the target (or repeated within it)."""


def read_landed(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(target)
    except AnalysisException:
        # Nothing has landed at ``target`` yet.
        return spark.createDataFrame([], schema)


def land_batch(
    spark: SparkSession, target: str, batch: DataFrame, id_col: str, schema: StructType, now
) -> DataFrame:
    """Append ``batch`` to the raw table at ``target`` and return the table.

    Values are kept as they are (no trimming, casing or validation); a NULL
    ``ingested_at`` becomes ``now``. The batch is refused, and nothing is written,
    when one of its ids already exists in the target or occurs twice in the batch,
    because raw ids must stay unique.
    """
    stamped = schemas.conform(batch, schema).withColumn(
        "ingested_at", F.coalesce(F.col("ingested_at"), F.lit(now).cast("timestamp_ntz"))
    )
    existing = read_landed(spark, target, schema)
    ids = stamped.select(id_col)
    clash = (
        ids.unionByName(existing.select(id_col))
        .groupBy(id_col)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .limit(1)
        .count()
    )
    if clash:
        raise DuplicateBatchError(f"batch repeats {id_col} values already landed at {target}")
    stamped.write.mode("append").parquet(target)
    return spark.read.schema(schema).parquet(target)


def land_new_rows(
    spark: SparkSession, target: str, batch: DataFrame, id_col: str, schema: StructType, now
) -> DataFrame:
    """Append rows that have no ids yet to the raw table at ``target`` and return the table.

    The rows get the ids after the greatest stored one, without gaps; an ``id_col`` in the
    batch is ignored. Values are kept as they are, and equal rows each land. Missing or NULL
    times (``source_updated_at``, ``ingested_at``) become ``now``.

    The batch is written with each row's task and place in it, so that ids stay the same if a
    task runs again. Only one count per task is summed in one place, and no row is shuffled.
    """
    times = [x for x in ("source_updated_at", "ingested_at") if x in schema.names]
    stamp = F.lit(now).cast("timestamp_ntz")
    filled = {x: F.coalesce(x, stamp) if x in batch.columns else stamp for x in times}
    rows = batch.withColumns(filled | {id_col: F.lit(None)})
    staged = new_workspace(spark, "new-rows")
    schemas.conform(rows, schema).withColumn(
        "_place", F.monotonically_increasing_id()
    ).write.parquet(staged)

    # The upper bits of a place are its task, the lower 33 its number there.
    placed = spark.read.parquet(staged).withColumn("_task", F.shiftright("_place", 33))
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = placed.groupBy("_task").agg(F.count("*").alias("_rows"))
    tasks = tasks.select("_task", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    last = read_landed(spark, target, schema).agg(F.greatest(F.max(id_col), F.lit(0))).first()[0]
    number = F.lit(last + 1) + F.col("_before") + F.col("_place").bitwiseAND((1 << 33) - 1)
    numbered = placed.join(F.broadcast(tasks), "_task").withColumn(id_col, number)
    numbered.select(*schema.names).write.mode("append").parquet(target)
    return spark.read.schema(schema).parquet(target)
