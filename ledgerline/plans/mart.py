"""The monthly sales-performance mart and the analyses built on its expansion.

Every subscription fact spans the calendar months from its start month to its end
month, or to the dataset cap month while it is open. A span is expanded to one row per
month (at most 132) only where the rows are counted at once: joins take the spans, so
that no expanded row has to move between tasks. Successful payments are summed per
subscription and month before they are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions.columns import month_label, month_start

c = F.col


def key_date(col) -> F.Column:
    """Date of a ``yyyymmdd`` key."""
    k = c(col)
    return F.make_date(F.floor(k / 10000).cast("int"), F.floor(k / 100).cast("int") % 100, k % 100)


def dataset_cap(fact_sub: DataFrame) -> DataFrame:
    """One row: the greatest end date, or start date when open, over all facts."""
    return fact_sub.agg(
        F.max(F.coalesce(key_date("end_date_key"), key_date("start_date_key"))).alias("cap_date")
    )


def subscription_spans(fact_sub: DataFrame, dim_plan: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """One row per subscription fact with the first and last month it spans (and the fact's
    pinned customer version as ``customer_id``)."""
    cap = dataset_cap(fact_sub)
    facts = fact_sub.select(
        "sub_id",
        "plan_id",
        "customer_id",
        "amount",
        key_date("start_date_key").alias("start_date"),
        key_date("end_date_key").alias("end_date"),
    )
    joined = (
        facts.join(dim_plan.select("plan_id", c("category").alias("plan_category")), on="plan_id", how="inner")
        .join(dim_customer.select("customer_id", "country"), on="customer_id", how="inner")
        .crossJoin(F.broadcast(cap))
    )
    return joined.select(
        "sub_id",
        "customer_id",
        month_start("start_date").alias("first_month"),
        month_start(F.coalesce("end_date", "cap_date")).alias("last_month"),
        "plan_category",
        "country",
        "amount",
        "start_date",
        "end_date",
    )


def subscription_months(spans: DataFrame) -> DataFrame:
    """One row per subscription fact and calendar month it spans."""
    first, last = c("first_month"), c("last_month")
    months = F.when(last >= first, F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).otherwise(
        F.array().cast("array<date>")
    )
    return spans.withColumn("calendar_month", F.explode(months)).drop("first_month", "last_month")


def payment_months(fact_tx: DataFrame) -> DataFrame:
    """Successful payment amounts per subscription and month of payment."""
    return (
        fact_tx.where(c("is_success"))
        .groupBy("sub_id", month_start(key_date("date_key")).alias("payment_month"))
        .agg(F.sum("amount").cast("decimal(38,2)").alias("monthly_payments"))
    )


def sales_performance(spans: DataFrame, pay_months: DataFrame) -> DataFrame:
    """Active, new and churned subscriptions, contract value and cash collected per
    month, plan category and country. Empty groups have no row."""
    by_month = F.map_from_entries(F.collect_list(F.struct("payment_month", "monthly_payments")))
    paid = pay_months.where(c("payment_month").isNotNull()).groupBy("sub_id").agg(by_month.alias("payments"))
    out = (
        subscription_months(spans.join(paid, on="sub_id", how="left"))
        .withColumn("monthly_payments", c("payments")[c("calendar_month")])
        .groupBy(month_label("calendar_month").alias("calendar_month"), "plan_category", "country")
        .agg(
            F.count(F.lit(1)).alias("active_subscriptions"),
            F.count_if(month_start("start_date") == c("calendar_month")).alias("new_subscriptions"),
            F.count_if(c("end_date").isNotNull() & (month_start("end_date") == c("calendar_month"))).alias(
                "churned_subscriptions"
            ),
            F.coalesce(F.sum("amount"), F.lit(0)).alias("total_contract_value"),
            F.coalesce(F.sum("monthly_payments"), F.lit(0)).alias("total_collected"),
        )
    )
    return schemas.conform(out, schemas.SALES_PERFORMANCE)


def build_mart(fact_sub, fact_tx, dim_plan, dim_customer) -> DataFrame:
    return sales_performance(subscription_spans(fact_sub, dim_plan, dim_customer), payment_months(fact_tx))


def collection_gap(fact_sub, fact_tx, dim_plan, dim_customer) -> DataFrame:
    """Per subscription fact: successful payments outside its expanded months.

    ``fact_collected - uncounted_amount`` equals what the mart collects for it.
    """
    spans = subscription_spans(fact_sub, dim_plan, dim_customer).select("sub_id", "first_month", "last_month")
    pays = fact_tx.where(c("is_success")).select(
        "sub_id", month_start(key_date("date_key")).alias("payment_month"), "amount"
    )
    # Payments are aggregated per (sub, month) before meeting the month rows.
    monthly = pays.groupBy("sub_id", "payment_month").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_amount")
    )
    covered = F.coalesce(c("payment_month").between(c("first_month"), c("last_month")), F.lit(False))
    uncovered = monthly.join(spans, on="sub_id", how="left").where(~covered)
    per_sub = uncovered.groupBy("sub_id").agg(
        F.sum("_n").cast("bigint").alias("uncounted_payments"),
        F.sum("_amount").cast("decimal(38,2)").alias("uncounted_amount"),
    )
    return per_sub.join(
        fact_sub.select("sub_id", c("sum_successful_payments").alias("fact_collected")), on="sub_id", how="inner"
    ).select("sub_id", "uncounted_payments", "uncounted_amount", "fact_collected")


def approx_monthly_active_customers(
    sub_months: DataFrame, dim_customer: DataFrame | None = None, rsd: float = 0.01
) -> DataFrame:
    """Distinct customers with an active subscription per month and country, estimated
    with a HyperLogLog++ sketch (relative standard deviation ``rsd``).

    ``sub_months`` must carry the ``source_customer_id``, or the fact's pinned ``customer_id``
    version surrogate if ``dim_customer`` is given to look it up.
    """
    if dim_customer is not None:
        sub_months = sub_months.join(
            dim_customer.select("customer_id", "source_customer_id"), on="customer_id", how="inner"
        )
    return sub_months.groupBy(month_label("calendar_month").alias("calendar_month"), "country").agg(
        F.approx_count_distinct("source_customer_id", rsd).cast("double").alias("approx_customers")
    )
