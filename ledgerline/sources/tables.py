"""Table scans with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` with the declared schema of ``name``."""
    schema = schemas.SOURCES[name]
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class RawTables:
    """The four raw CRM tables as one value, as a load run sees them."""

    customers: DataFrame
    plans: DataFrame
    subscriptions: DataFrame
    transactions: DataFrame

    def map(self, fn) -> "RawTables":
        return RawTables(
            fn("raw_customers", self.customers),
            fn("raw_plans", self.plans),
            fn("raw_subscriptions", self.subscriptions),
            fn("raw_transactions", self.transactions),
        )

    def landed_by(self, bound) -> "RawTables":
        """The raw state at time ``bound``: rows with ``ingested_at <= bound``."""
        return self.map(lambda _n, df: df.where(F.col("ingested_at") <= F.lit(bound)))

    def items(self):
        return [
            ("raw_customers", self.customers),
            ("raw_plans", self.plans),
            ("raw_subscriptions", self.subscriptions),
            ("raw_transactions", self.transactions),
        ]


def read_raw(spark: SparkSession, folder: str) -> RawTables:
    """Read the four raw CRM tables of ``folder``."""
    return RawTables(
        read_table(spark, folder, "raw_customers"),
        read_table(spark, folder, "raw_plans"),
        read_table(spark, folder, "raw_subscriptions"),
        read_table(spark, folder, "raw_transactions"),
    )


def latest_landing(raw: RawTables):
    """Greatest ``ingested_at`` over the four raw tables (one small aggregate)."""
    parts = [df.agg(F.max("ingested_at").alias("m")) for _, df in raw.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.agg(F.max("m")).first()[0]
