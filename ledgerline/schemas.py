"""Declared schemas of every table the warehouse reads or writes.

Raw tables are read with these schemas (never inferred). Clean, dimensional,
fact, mart, log and run tables are written with them, so a reader of any layer
sees the same types whatever produced the files.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES = {
    "BIGINT": LongType(),
    "INT": IntegerType(),
    "STRING": StringType(),
    "DATE": DateType(),
    "TIMESTAMP_NTZ": TimestampNTZType(),
    "BOOLEAN": BooleanType(),
    "DECIMAL(10,2)": DecimalType(10, 2),
    "DECIMAL(12,2)": DecimalType(12, 2),
    "DECIMAL(38,2)": DecimalType(38, 2),
    "ARRAY<STRING>": ArrayType(StringType()),
}


def _schema(columns: str) -> StructType:
    """A schema from ``"name TYPE, name TYPE, ..."`` using the column types above.

    Built without a Spark session, so the package imports anywhere.
    """
    fields = []
    for part in columns.split(", "):
        name, type_name = part.strip().split(" ", 1)
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


RAW_CUSTOMERS = _schema(
    "customer_id BIGINT, company_name STRING, country STRING, industry STRING, "
    "signup_date DATE, source_updated_at TIMESTAMP_NTZ, ingested_at TIMESTAMP_NTZ"
)
RAW_PLANS = _schema(
    "plan_id BIGINT, plan_name STRING, plan_type STRING, billing_cycle_months INT, "
    "category STRING, base_price DECIMAL(12,2), source_updated_at TIMESTAMP_NTZ, "
    "ingested_at TIMESTAMP_NTZ"
)
RAW_SUBSCRIPTIONS = _schema(
    "sub_id BIGINT, customer_id BIGINT, plan_id BIGINT, start_date DATE, end_date DATE, "
    "amount DECIMAL(12,2), source_updated_at TIMESTAMP_NTZ, ingested_at TIMESTAMP_NTZ"
)
RAW_TRANSACTIONS = _schema(
    "tx_id BIGINT, sub_id BIGINT, tx_date DATE, status STRING, amount DECIMAL(10,2), "
    "ingested_at TIMESTAMP_NTZ"
)

CUSTOMER_EDITS = _schema(
    "edit_id BIGINT, customer_id BIGINT, company_name STRING, country STRING, "
    "industry STRING, signup_date DATE, source_updated_at TIMESTAMP_NTZ, "
    "edited_at TIMESTAMP_NTZ, edited_columns ARRAY<STRING>"
)
SUBSCRIPTION_EDITS = _schema(
    "edit_id BIGINT, sub_id BIGINT, plan_id BIGINT, start_date DATE, end_date DATE, "
    "amount DECIMAL(12,2), source_updated_at TIMESTAMP_NTZ, edited_at TIMESTAMP_NTZ, "
    "edited_columns ARRAY<STRING>"
)
PLAN_EDITS = _schema(
    "edit_id BIGINT, plan_id BIGINT, plan_name STRING, plan_type STRING, "
    "billing_cycle_months INT, category STRING, base_price DECIMAL(12,2), "
    "source_updated_at TIMESTAMP_NTZ, edited_at TIMESTAMP_NTZ, edited_columns ARRAY<STRING>"
)

ETL_RUNS = _schema(
    "run_id BIGINT, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ, status STRING, "
    "batch_effective_date DATE, watermark_lower_bound TIMESTAMP_NTZ, "
    "watermark_upper_bound TIMESTAMP_NTZ"
)
# The stored run log is a list of status events; the latest event of a run wins.
RUN_EVENTS = _schema(
    "run_id BIGINT, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ, status STRING, "
    "batch_effective_date DATE, watermark_lower_bound TIMESTAMP_NTZ, "
    "watermark_upper_bound TIMESTAMP_NTZ, event_seq BIGINT, stream_batch_id BIGINT, landed BIGINT"
)

ISSUES = _schema(
    "table_name STRING, record_id BIGINT, issue_type STRING, detail_key STRING, detail STRING"
)
DQ_LOG = _schema(
    "log_id BIGINT, run_id BIGINT, last_seen_run_id BIGINT, table_name STRING, "
    "record_id BIGINT, issue_type STRING, detail_key STRING, detail STRING, "
    "detected_at TIMESTAMP_NTZ"
)
QUARANTINE = _schema(
    "table_name STRING, record_id BIGINT, violation STRING, column_name STRING"
)

CLEAN_CUSTOMERS = _schema(
    "customer_id BIGINT, source_customer_id BIGINT, company_name STRING, country STRING, "
    "industry STRING, signup_date DATE, source_updated_at TIMESTAMP_NTZ, "
    "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
)
CLEAN_PLANS = _schema(
    "plan_id BIGINT, source_plan_id BIGINT, plan_name STRING, plan_type STRING, "
    "billing_cycle_months INT, category STRING, base_price DECIMAL(12,2), "
    "source_updated_at TIMESTAMP_NTZ, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
)
CLEAN_SUBSCRIPTIONS = _schema(
    "sub_id BIGINT, source_sub_id BIGINT, customer_id BIGINT, plan_id BIGINT, "
    "start_date DATE, end_date DATE, amount DECIMAL(12,2), source_updated_at TIMESTAMP_NTZ, "
    "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
)
CLEAN_TRANSACTIONS = _schema(
    "tx_id BIGINT, source_tx_id BIGINT, sub_id BIGINT, tx_date DATE, status STRING, "
    "amount DECIMAL(10,2), created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
)

DIM_DATE = _schema(
    "date_key INT, full_date DATE, year INT, quarter INT, month INT, month_name STRING, "
    "day_of_month INT, day_of_week INT, day_name STRING, is_weekend BOOLEAN, "
    "week_of_year INT"
)
DIM_CUSTOMER = _schema(
    "customer_id BIGINT, source_customer_id BIGINT, company_name STRING, country STRING, "
    "industry STRING, signup_date DATE, source_updated_at TIMESTAMP_NTZ, valid_from DATE, "
    "valid_to DATE, is_current BOOLEAN, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
)
DIM_PLAN = _schema(
    "plan_id BIGINT, source_plan_id BIGINT, plan_name STRING, plan_type STRING, "
    "billing_cycle_months INT, category STRING, base_price DECIMAL(12,2), "
    "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
)
FACT_SUBSCRIPTION = _schema(
    "sub_id BIGINT, customer_id BIGINT, plan_id BIGINT, start_date_key INT, "
    "end_date_key INT, amount DECIMAL(12,2), subscription_duration_days INT, "
    "is_active BOOLEAN, total_successful_payments INT, total_failed_payments INT, "
    "total_refunded_payments INT, sum_successful_payments DECIMAL(12,2)"
)
FACT_TRANSACTION = _schema(
    "tx_id BIGINT, sub_id BIGINT, customer_id BIGINT, plan_id BIGINT, date_key INT, "
    "amount DECIMAL(10,2), is_success BOOLEAN, is_failed BOOLEAN, is_refunded BOOLEAN, "
    "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
)
SALES_PERFORMANCE = _schema(
    "calendar_month STRING, plan_category STRING, country STRING, "
    "active_subscriptions BIGINT, new_subscriptions BIGINT, churned_subscriptions BIGINT, "
    "total_contract_value DECIMAL(38,2), total_collected DECIMAL(38,2)"
)

RAW = {
    "raw_customers": RAW_CUSTOMERS,
    "raw_plans": RAW_PLANS,
    "raw_subscriptions": RAW_SUBSCRIPTIONS,
    "raw_transactions": RAW_TRANSACTIONS,
}
EDITS = {
    "customer_edits": CUSTOMER_EDITS,
    "subscription_edits": SUBSCRIPTION_EDITS,
    "plan_edits": PLAN_EDITS,
}
SOURCES = {**RAW, **EDITS, "etl_runs": ETL_RUNS}

# Tables a load run writes, with their schemas, in publication order.
WAREHOUSE = {
    "quarantine": QUARANTINE,
    "clean_plans": CLEAN_PLANS,
    "clean_customers": CLEAN_CUSTOMERS,
    "clean_subscriptions": CLEAN_SUBSCRIPTIONS,
    "clean_transactions": CLEAN_TRANSACTIONS,
    "dim_date": DIM_DATE,
    "dim_plan": DIM_PLAN,
    "dim_customer": DIM_CUSTOMER,
    "fact_subscription": FACT_SUBSCRIPTION,
    "fact_transaction": FACT_TRANSACTION,
    "dq_log": DQ_LOG,
    "dm_sales_performance": SALES_PERFORMANCE,
}


def empty(spark, schema: StructType):
    """A table without rows. Spark knows from the filter that it is empty, so joins with it move nothing."""
    return spark.createDataFrame([], schema).where("false")


def conform(df, schema: StructType):
    """Select and cast ``df`` to ``schema``'s columns, in its order (unchanged when it
    already has exactly those columns and types)."""
    from pyspark.sql import functions as F

    current = [(f.name, f.dataType) for f in df.schema.fields]
    if current == [(f.name, f.dataType) for f in schema.fields]:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
