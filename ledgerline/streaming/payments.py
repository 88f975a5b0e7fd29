"""Per-subscription payment counts maintained over the transaction landing stream.

A row counts when its subscription, date and status are present, the status is
allowed and the amount is present and not negative. Among counting rows only the
lowest ``tx_id`` of each ``(sub_id, tx_date, status)`` counts, even when it arrives
after a higher one.

State lives in two stored tables, versioned per micro-batch: the counted row of
every key (``keys``) and the per-subscription result (``rollup``). Each batch
reduces its rows to one candidate per key (map-side), compares the candidates with
the stored keys, and folds only the differences into the result:

* a new key adds one to its status count (and its amount when successful);
* a lower id for a known key replaces the counted amount (its status is unchanged).

A batch is committed by writing a marker after both tables; a replayed batch whose
marker exists is skipped, and a batch cut short is recomputed in full from the last
committed version, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline import schemas
from ledgerline.schemas import _schema
from ledgerline.plans.rules import PAYMENT_STATUSES

c = F.col

KEYS = _schema("sub_id BIGINT, tx_date DATE, status STRING, tx_id BIGINT, amount DECIMAL(10,2)")
ROLLUP = _schema(
    "sub_id BIGINT, success_count BIGINT, failed_count BIGINT, refunded_count BIGINT, success_amount DECIMAL(38,2)"
)


def counting_rows(tx: DataFrame) -> DataFrame:
    return tx.where(
        c("sub_id").isNotNull()
        & c("tx_date").isNotNull()
        & c("status").isin(PAYMENT_STATUSES)
        & c("amount").isNotNull()
        & (c("amount") >= 0)
    )


def _lowest_per_key(tx: DataFrame) -> DataFrame:
    lowest = F.min(F.struct(c("tx_id"), c("amount"))).alias("_m")
    return (
        counting_rows(tx)
        .groupBy("sub_id", "tx_date", "status")
        .agg(lowest)
        .select("sub_id", "tx_date", "status", c("_m.tx_id").alias("tx_id"), c("_m.amount").alias("amount"))
    )


class PaymentRollupState:
    """Stored state of the rollup under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def committed(self) -> list[int]:
        try:
            rows = self.spark.read.schema("batch_id BIGINT").parquet(f"{self.root}/_commits").collect()
        except AnalysisException:
            # No batch has been committed yet.
            return []
        return sorted(r[0] for r in rows)

    def _read(self, name: str, schema: StructType, batch_id: int | None) -> DataFrame:
        if batch_id is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}/batch_id={batch_id}")

    def result(self) -> DataFrame:
        done = self.committed()
        return self._read("rollup", ROLLUP, done[-1] if done else None)

    def fold(self, batch: DataFrame, batch_id: int) -> None:
        done = self.committed()
        if batch_id in done:
            return
        previous = max((b for b in done if b < batch_id), default=None)
        keys = self._read("keys", KEYS, previous)
        rollup = self._read("rollup", ROLLUP, previous)

        candidates = _lowest_per_key(batch)
        stored = keys.select(
            "sub_id", "tx_date", "status", c("tx_id").alias("_old_id"), c("amount").alias("_old_amount")
        )
        compared = candidates.join(stored, on=["sub_id", "tx_date", "status"], how="left")
        is_new = c("_old_id").isNull()
        wins = is_new | (c("tx_id") < c("_old_id"))
        changes = compared.where(wins)
        ok = c("status") == "Success"
        deltas = changes.groupBy("sub_id").agg(
            F.count_if(is_new & ok).alias("d_success"),
            F.count_if(is_new & (c("status") == "Failed")).alias("d_failed"),
            F.count_if(is_new & (c("status") == "Refunded")).alias("d_refunded"),
            F.coalesce(
                F.sum(F.when(ok, c("amount") - F.coalesce(c("_old_amount"), F.lit(0)))), F.lit(0)
            ).alias("d_amount"),
        )
        next_rollup = rollup.join(deltas, on="sub_id", how="full_outer").select(
            "sub_id",
            (F.coalesce(c("success_count"), F.lit(0)) + F.coalesce(c("d_success"), F.lit(0))).alias("success_count"),
            (F.coalesce(c("failed_count"), F.lit(0)) + F.coalesce(c("d_failed"), F.lit(0))).alias("failed_count"),
            (F.coalesce(c("refunded_count"), F.lit(0)) + F.coalesce(c("d_refunded"), F.lit(0))).alias("refunded_count"),
            (F.coalesce(c("success_amount"), F.lit(0)) + F.coalesce(c("d_amount"), F.lit(0))).alias("success_amount"),
        )
        next_keys = keys.join(
            changes.select("sub_id", "tx_date", "status"), on=["sub_id", "tx_date", "status"], how="left_anti"
        ).unionByName(changes.select("sub_id", "tx_date", "status", "tx_id", "amount"))

        schemas.conform(next_keys, KEYS).write.mode("overwrite").parquet(f"{self.root}/keys/batch_id={batch_id}")
        schemas.conform(next_rollup, ROLLUP).write.mode("overwrite").parquet(
            f"{self.root}/rollup/batch_id={batch_id}"
        )
        self.spark.createDataFrame([(batch_id,)], "batch_id BIGINT").write.mode("append").parquet(
            f"{self.root}/_commits"
        )


def run_payment_rollup(
    spark: SparkSession, source: str, state_root: str, checkpoint: str, max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
) -> DataFrame:
    """Process every transaction file available under ``source`` (those matching
    ``file_pattern`` when given) and return the rollup.

    Can be called again after new files land, or after a stop: the stream resumes
    from ``checkpoint`` and the state from ``state_root``.
    """
    state = PaymentRollupState(spark, state_root)
    reader = spark.readStream.schema(schemas.RAW_TRANSACTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    query = (
        reader.parquet(source)
        .writeStream.foreachBatch(lambda df, batch_id: state.fold(df, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return state.result()
