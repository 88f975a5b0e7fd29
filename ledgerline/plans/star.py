"""Dimensional loads: calendar, plan (type 1), customer (type 2) and the two facts.

All read the whole clean layer on every run.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions.columns import OPEN_END, RANGE_END, RANGE_START, date_key, differs
from ledgerline.operators.groups import lookup_join
from ledgerline.operators.keys import assign_surrogates
from ledgerline.operators.merge import insert_missing, upsert_changed
from ledgerline.plans.clean import PLAN_ATTRIBUTES, payment_rollup

c = F.col


def calendar(spark: SparkSession, start: dt.date = RANGE_START, end: dt.date = RANGE_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with ISO weekday and week."""
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), c("id").cast("int"))
    frame = spark.range(0, max(days, 0), numPartitions=1).select(d.alias("full_date"))
    dow = F.weekday("full_date") + 1  # Monday = 1 ... Sunday = 7
    out = frame.select(
        date_key("full_date").alias("date_key"),
        "full_date",
        F.year("full_date").alias("year"),
        F.quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.dayofmonth("full_date").alias("day_of_month"),
        dow.alias("day_of_week"),
        F.date_format("full_date", "EEEE").alias("day_name"),
        (dow >= 6).alias("is_weekend"),
        F.weekofyear("full_date").alias("week_of_year"),
    )
    return schemas.conform(out, schemas.DIM_DATE)


def load_dim_date(prior: DataFrame, spark: SparkSession) -> DataFrame:
    """Calendar rows not yet stored are added; stored rows are left untouched."""
    return insert_missing(prior, calendar(spark), "date_key")


def load_dim_plan(prior: DataFrame, clean_plans: DataFrame, now) -> DataFrame:
    """Type 1 plan dimension: overwrite the five attributes when any differs.

    The dimension holds one row per clean plan and never deletes, so a new row takes
    its clean plan's surrogate, which is already unique and stable.
    """
    return upsert_changed(
        prior,
        clean_plans.select("source_plan_id", "plan_id", *PLAN_ATTRIBUTES),
        key="source_plan_id",
        columns=PLAN_ATTRIBUTES,
        now=now,
        compare=[(lambda name: (lambda g: g(name)))(x) for x in PLAN_ATTRIBUTES],
        insert_columns=["plan_id"],
    )


# What opens a new customer version: a change of letter case or of the signup date does not.
TRACKED = [lambda g: F.upper(g("company_name")), lambda g: F.upper(g("country")), lambda g: g("industry")]


def customer_version_changes(prior: DataFrame, clean_customers: DataFrame) -> DataFrame:
    """Each clean customer with its current version (if any) and whether it changed.

    Only changes of the :data:`TRACKED` attributes count.
    """
    current = prior.where(c("is_current")).select(
        "source_customer_id",
        c("customer_id").alias("_cur_id"),
        *[c(x).alias(f"_cur_{x}") for x in ("company_name", "country", "industry")],
    )
    known = prior.groupBy("source_customer_id").agg(F.lit(True).alias("_has_version"))
    cmp = clean_customers.join(current, on="source_customer_id", how="left").join(
        known, on="source_customer_id", how="left"
    )
    other = reduce(lambda a, b: a | b, [differs(f(c), f(lambda x: c(f"_cur_{x}"))) for f in TRACKED])
    changed = c("_cur_id").isNotNull() & other
    return cmp.withColumn("_changed", changed)


def load_dim_customer(prior: DataFrame, clean_customers: DataFrame, now) -> DataFrame:
    """Type 2 customer dimension.

    A changed current version is closed the day before the clean row's
    ``source_updated_at`` date. A customer left without a current version gets one,
    valid from that date, or from its signup date if it had no version before, until
    the open end. Both steps come from one comparison with the previous dimension.
    """
    now_lit = F.lit(now).cast("timestamp_ntz")
    cmp = customer_version_changes(prior, clean_customers)
    closing = cmp.where(c("_changed")).select(
        c("_cur_id").alias("customer_id"),
        F.date_sub(F.to_date("source_updated_at"), 1).alias("_closed_to"),
    )
    closed = prior.join(closing, on="customer_id", how="left").select(
        "customer_id",
        "source_customer_id",
        "company_name",
        "country",
        "industry",
        "signup_date",
        "source_updated_at",
        "valid_from",
        F.coalesce("_closed_to", "valid_to").alias("valid_to"),
        F.when(c("_closed_to").isNotNull(), F.lit(False)).otherwise(c("is_current")).alias("is_current"),
        "created_at",
        F.when(c("_closed_to").isNotNull(), now_lit).otherwise(c("updated_at")).alias("updated_at"),
    )
    opening = cmp.where(c("_cur_id").isNull() | c("_changed")).select(
        "source_customer_id",
        "company_name",
        "country",
        "industry",
        "signup_date",
        "source_updated_at",
        F.when(c("_has_version").isNotNull(), F.to_date("source_updated_at"))
        .otherwise(c("signup_date"))
        .alias("valid_from"),
        F.lit(OPEN_END).alias("valid_to"),
        F.lit(True).alias("is_current"),
        now_lit.alias("created_at"),
        now_lit.alias("updated_at"),
    )
    opened = assign_surrogates(opening, ["source_customer_id", "valid_from"], "customer_id", issued=prior)
    return closed.unionByName(schemas.conform(opened, schemas.DIM_CUSTOMER))


def subscription_facts(
    clean_subs: DataFrame,
    clean_customers: DataFrame,
    clean_plans: DataFrame,
    clean_tx: DataFrame,
    dim_customer: DataFrame,
    dim_plan: DataFrame,
) -> DataFrame:
    """One fact per clean subscription whose customer has a version valid at its start
    and whose plan is in the plan dimension."""
    customers = clean_customers.select(c("customer_id").alias("_cc_id"), "source_customer_id")
    versions = dim_customer.select(
        "source_customer_id", c("customer_id").alias("_dim_customer_id"), "valid_from", "valid_to"
    )
    plans = clean_plans.select(c("plan_id").alias("_cp_id"), "source_plan_id")
    dplans = dim_plan.select("source_plan_id", c("plan_id").alias("_dim_plan_id"))
    rollup = payment_rollup(clean_tx).withColumnRenamed("sub_id", "_cs_id")
    subs = clean_subs.select(
        c("sub_id").alias("_cs_id"),
        "source_sub_id",
        c("customer_id").alias("_cc_id"),
        c("plan_id").alias("_cp_id"),
        "start_date",
        "end_date",
        "amount",
    )
    # Versions are named by the clean customer first, so subscriptions meet them in one join.
    versions = customers.join(versions, on="source_customer_id", how="inner").drop("source_customer_id")
    base = (
        lookup_join(subs, versions, "_cc_id")
        .where((c("start_date") >= c("valid_from")) & (c("start_date") <= c("valid_to")))
        .join(plans, on="_cp_id", how="inner")
        .join(dplans, on="source_plan_id", how="inner")
        .join(rollup, on="_cs_id", how="left")
    )
    return fact_columns(base)


def fact_columns(base: DataFrame) -> DataFrame:
    """Subscription facts of clean subscriptions joined to their customer version, plan and payment totals."""
    out = base.select(
        c("source_sub_id").alias("sub_id"),
        c("_dim_customer_id").alias("customer_id"),
        c("_dim_plan_id").alias("plan_id"),
        date_key("start_date").alias("start_date_key"),
        date_key("end_date").alias("end_date_key"),
        "amount",
        F.datediff("end_date", "start_date").alias("subscription_duration_days"),
        c("end_date").isNull().alias("is_active"),
        F.coalesce("total_successful_payments", F.lit(0)).alias("total_successful_payments"),
        F.coalesce("total_failed_payments", F.lit(0)).alias("total_failed_payments"),
        F.coalesce("total_refunded_payments", F.lit(0)).alias("total_refunded_payments"),
        F.coalesce("sum_successful_payments", F.lit(0)).alias("sum_successful_payments"),
    )
    return schemas.conform(out, schemas.FACT_SUBSCRIPTION)


def load_fact_subscription(prior: DataFrame, facts: DataFrame) -> DataFrame:
    """Upsert by ``sub_id``: recomputed facts overwrite, earlier facts without a
    recomputed row stay."""
    return facts.unionByName(prior.join(facts.select("sub_id"), on="sub_id", how="left_anti"))


FACT_TX_COLUMNS = ["sub_id", "customer_id", "plan_id", "date_key", "amount", "is_success", "is_failed", "is_refunded"]


def transaction_facts(clean_tx: DataFrame, clean_subs: DataFrame, fact_sub: DataFrame) -> DataFrame:
    """One fact per clean transaction whose subscription has a fact.

    The per-subscription lookup (clean surrogate to fact keys) is joined first, so
    the payment rows take part in a single join.
    """
    lookup = clean_subs.select(c("sub_id").alias("_cs_id"), c("source_sub_id").alias("_fact_sub_id")).join(
        fact_sub.select(
            c("sub_id").alias("_fact_sub_id"),
            c("customer_id").alias("_f_customer_id"),
            c("plan_id").alias("_f_plan_id"),
        ),
        on="_fact_sub_id",
        how="inner",
    )
    rows = lookup_join(clean_tx, lookup.withColumnRenamed("_cs_id", "sub_id"), "sub_id")
    return rows.select(
        c("source_tx_id").alias("tx_id"),
        c("_fact_sub_id").alias("sub_id"),
        c("_f_customer_id").alias("customer_id"),
        c("_f_plan_id").alias("plan_id"),
        date_key("tx_date").alias("date_key"),
        "amount",
        (c("status") == "Success").alias("is_success"),
        (c("status") == "Failed").alias("is_failed"),
        (c("status") == "Refunded").alias("is_refunded"),
    )


def load_fact_transaction(prior: DataFrame, facts: DataFrame, now) -> DataFrame:
    return upsert_changed(
        prior,
        facts,
        key="tx_id",
        columns=FACT_TX_COLUMNS,
        now=now,
        compare=[(lambda name: (lambda g: g(name)))(x) for x in FACT_TX_COLUMNS],
    )
