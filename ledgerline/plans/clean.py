"""Clean-layer loads: validate, deduplicate, and upsert keyed by source id.

Each load filters the rows it may accept, then keeps the lowest source id per
natural key among those rows only, then upserts into the previous clean table under
its change guard. Customers, subscriptions and transactions take only the rows of
the run's ingestion window; plans are re-read in full on every run. Stored text keeps
its source case and spaces.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import in_range
from ledgerline.operators.groups import keep_lowest, lookup_join
from ledgerline.operators.merge import upsert_changed
from ledgerline.plans import rules

c = F.col


def _all_present(cols):
    return reduce(lambda a, b: a & b, [c(x).isNotNull() for x in cols])


# What counts as a change of a clean customer: name and country only beyond letter case.
CUSTOMER_CHANGES = [
    lambda g: F.upper(g("company_name")),
    lambda g: F.upper(g("country")),
    lambda g: g("industry"),
    lambda g: g("signup_date"),
    lambda g: g("source_updated_at"),
]


def sound_customers(raw_customers: DataFrame) -> DataFrame:
    """Customers with all four attributes and a signup date in range."""
    return raw_customers.where(
        _all_present(["company_name", "country", "industry", "signup_date"]) & in_range("signup_date")
    )


def valid_customers(raw_customers: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Sound customers, one per natural key (and value of the columns ``per``)."""
    valid = sound_customers(raw_customers)
    kept = keep_lowest(rules.customer_key_columns(valid), [*rules.CUSTOMER_KEY, *per], "customer_id")
    return kept.select(
        *per,
        c("customer_id").alias("source_customer_id"),
        "company_name",
        "country",
        "industry",
        "signup_date",
        "source_updated_at",
    )


def load_customers(prior: DataFrame, raw_window: DataFrame, now) -> DataFrame:
    """Next clean_customers."""
    return upsert_changed(
        prior,
        valid_customers(raw_window),
        key="source_customer_id",
        columns=["company_name", "country", "industry", "signup_date", "source_updated_at"],
        now=now,
        compare=CUSTOMER_CHANGES,
        surrogate="customer_id",
    )


PLAN_ATTRIBUTES = ["plan_name", "plan_type", "billing_cycle_months", "category", "base_price"]


def sound_plans(raw_plans: DataFrame) -> DataFrame:
    """Plans with every attribute present and allowed."""
    return raw_plans.where(
        _all_present(PLAN_ATTRIBUTES)
        & c("plan_type").isin(rules.PLAN_TYPES)
        & c("category").isin(rules.PLAN_CATEGORIES)
        & (c("base_price") > 0)
        & (c("billing_cycle_months") > 0)
    )


def valid_plans(raw_plans: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Sound plans, one per (upper name, type) and value of the columns ``per``."""
    kept = keep_lowest(rules.plan_key_columns(sound_plans(raw_plans)), [*rules.PLAN_KEY, *per], "plan_id")
    return kept.select(*per, c("plan_id").alias("source_plan_id"), *PLAN_ATTRIBUTES, "source_updated_at")


def load_plans(prior: DataFrame, raw_plans: DataFrame, now) -> DataFrame:
    """Next clean_plans from every landed plan; any exact difference overwrites."""
    cols = [*PLAN_ATTRIBUTES, "source_updated_at"]
    return upsert_changed(
        prior,
        valid_plans(raw_plans),
        key="source_plan_id",
        columns=cols,
        now=now,
        compare=[(lambda name: (lambda g: g(name)))(x) for x in cols],
        surrogate="plan_id",
    )


def valid_subscriptions(raw_window: DataFrame, clean_customers: DataFrame, clean_plans: DataFrame) -> DataFrame:
    """Window subscriptions of clean customers and plans with sound dates and amount."""
    customers = clean_customers.select(
        c("source_customer_id").alias("customer_id"),
        c("customer_id").alias("_clean_customer_id"),
        c("signup_date").alias("_signup_date"),
    )
    plans = clean_plans.select(c("source_plan_id").alias("plan_id"), c("plan_id").alias("_clean_plan_id"))
    return sound_subscriptions(lookup_join(raw_window, customers, "customer_id").join(plans, on="plan_id", how="inner"))


def sound_subscriptions(joined: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Subscriptions, ``joined`` to their clean customer and plan, with sound dates and amount: one per natural
    key (and value of the columns ``per``)."""
    valid = joined.where(
        c("start_date").isNotNull()
        & in_range("start_date")
        & (c("end_date").isNull() | (in_range("end_date") & (c("end_date") >= c("start_date"))))
        & c("amount").isNotNull()
        & (c("amount") > 0)
        & (c("_signup_date") <= c("start_date"))
    ).select(
        *per,
        "sub_id",
        *rules.SUBSCRIPTION_KEY,
        "_clean_customer_id",
        "_clean_plan_id",
        "end_date",
        "amount",
        "source_updated_at",
    )
    kept = keep_lowest(valid, [*rules.SUBSCRIPTION_KEY, *per], "sub_id")
    return kept.select(
        *per,
        c("sub_id").alias("source_sub_id"),
        c("_clean_customer_id").alias("customer_id"),
        c("_clean_plan_id").alias("plan_id"),
        "start_date",
        "end_date",
        "amount",
        "source_updated_at",
    )


SUBSCRIPTION_COLUMNS = ["customer_id", "plan_id", "start_date", "end_date", "amount", "source_updated_at"]


def load_subscriptions(prior, raw_window, clean_customers, clean_plans, now) -> DataFrame:
    return upsert_changed(
        prior,
        valid_subscriptions(raw_window, clean_customers, clean_plans),
        key="source_sub_id",
        columns=SUBSCRIPTION_COLUMNS,
        now=now,
        compare=[(lambda name: (lambda g: g(name)))(x) for x in SUBSCRIPTION_COLUMNS],
        surrogate="sub_id",
    )


def valid_transactions(raw_window: DataFrame, clean_subs: DataFrame) -> DataFrame:
    """Window payments of clean subscriptions, dated within the subscription's span."""
    subs = clean_subs.select(
        c("source_sub_id").alias("sub_id"),
        c("sub_id").alias("_clean_sub_id"),
        c("start_date").alias("_start"),
        c("end_date").alias("_end"),
    )
    return sound_transactions(lookup_join(raw_window, subs, "sub_id"))


def sound_transactions(joined: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Payments, ``joined`` to their clean subscription, dated within its span: one per natural key (and value
    of the columns ``per``)."""
    valid = joined.where(
        c("tx_date").isNotNull()
        & c("status").isin(rules.PAYMENT_STATUSES)
        & c("amount").isNotNull()
        & (c("amount") >= 0)
        & in_range("tx_date")
        & (c("tx_date") >= c("_start"))
        & (c("_end").isNull() | (c("tx_date") <= c("_end")))
    ).select(*per, "tx_id", *rules.TRANSACTION_KEY, "_clean_sub_id", "amount")
    kept = keep_lowest(valid, [*rules.TRANSACTION_KEY, *per], "tx_id")
    return kept.select(
        *per,
        c("tx_id").alias("source_tx_id"),
        c("_clean_sub_id").alias("sub_id"),
        "tx_date",
        "status",
        "amount",
    )


TRANSACTION_COLUMNS = ["sub_id", "tx_date", "status", "amount"]


def load_transactions(prior, raw_window, clean_subs, now) -> DataFrame:
    return upsert_changed(
        prior,
        valid_transactions(raw_window, clean_subs),
        key="source_tx_id",
        columns=TRANSACTION_COLUMNS,
        now=now,
        compare=[(lambda name: (lambda g: g(name)))(x) for x in TRANSACTION_COLUMNS],
        surrogate="tx_id",
    )


def payment_rollup(clean_tx: DataFrame) -> DataFrame:
    """Per clean subscription surrogate: payments by status and the successful sum.

    Aggregated map-side first, so a subscription with a large share of payments
    costs one partial row per task.
    """
    ok = c("status") == "Success"
    return clean_tx.groupBy("sub_id").agg(
        F.count_if(ok).alias("total_successful_payments"),
        F.count_if(c("status") == "Failed").alias("total_failed_payments"),
        F.count_if(c("status") == "Refunded").alias("total_refunded_payments"),
        F.coalesce(F.sum(F.when(ok, c("amount"))), F.lit(0)).alias("sum_successful_payments"),
    )
