"""Row-level transaction quality rules over the transaction landing stream.

The five rules that need no other row (missing parts, status, date range, NULL
amount, negative amount) run on each arriving row; rows breaking the declared raw
row constraints are skipped. Issues are appended to a Parquet sink whose commit log
and the stream checkpoint make each micro-batch land exactly once, so a restart
neither loses nor repeats issues. Within one row, the NULL-amount detail wins over
the missing-parts detail, as in the persistent log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline import schemas
from ledgerline.operators.conformance import row_conforms
from ledgerline.plans import rules

ROW_RULES = [
    "dq_transaction_nulls",
    "dq_transaction_status",
    "dq_transaction_date_range",
    "dq_transaction_null_amount",
    "dq_transaction_negative",
]


def transaction_row_issues(tx: DataFrame) -> DataFrame:
    """Issues of the row-level transaction rules (works on batch and streaming frames)."""
    selected = [rules.RULES_BY_NAME[n] for n in ROW_RULES]
    spec = rules.RAW_SPECS["raw_transactions"]
    return rules.transaction_issues(tx.where(row_conforms(spec)), tx, selected)


def run_transaction_quality(
    spark: SparkSession, source: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
) -> DataFrame:
    """Check every transaction file under ``source`` (those matching ``file_pattern``
    when given); return all issues so far."""
    reader = spark.readStream.schema(schemas.RAW_TRANSACTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    query = (
        transaction_row_issues(reader.parquet(source))
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(schemas.ISSUES).parquet(sink)
