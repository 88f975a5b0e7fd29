"""The CRM data-quality rules and the raw-layer conformance specs.

Twenty-five rules scan the whole raw layer on every run and three check the star
after it loads. Rules only log issues; the clean loads apply their own filters.
``order`` is each rule's position in a run: where two rules of one table produce the
same log key (plan type and category, transaction nulls and NULL amount, payment
before start and after end) the later rule's detail is kept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import joined, out_of_range, text
from ledgerline.operators.conformance import TableSpec, conforming
from ledgerline.operators.groups import attach_lowest, lookup_join
from ledgerline.operators.quality import Rule, issues_from, union_all
from ledgerline.sources.tables import RawTables

# Allowed values, compared exactly (case and spaces count).
PLAN_TYPES = ["Monthly", "Annual"]
PLAN_CATEGORIES = ["Starter", "Professional", "Enterprise"]
PAYMENT_STATUSES = ["Success", "Failed", "Refunded"]

CUSTOMERS = "raw.raw_customers"
PLANS = "raw.raw_plans"
SUBSCRIPTIONS = "raw.raw_subscriptions"
TRANSACTIONS = "raw.raw_transactions"
FACT_SUBSCRIPTION = "dimensional.fact_subscription"
FACT_TRANSACTION = "dimensional.fact_transaction"

# Declared raw constraints: required columns and text lengths in characters.
RAW_SPECS = {
    "raw_customers": TableSpec(
        "raw_customers",
        CUSTOMERS,
        "customer_id",
        ("customer_id", "ingested_at", "source_updated_at"),
        {"company_name": 100, "country": 100, "industry": 100},
    ),
    "raw_plans": TableSpec(
        "raw_plans",
        PLANS,
        "plan_id",
        ("plan_id", "ingested_at", "source_updated_at"),
        {"plan_name": 100, "plan_type": 50, "category": 50},
    ),
    "raw_subscriptions": TableSpec(
        "raw_subscriptions",
        SUBSCRIPTIONS,
        "sub_id",
        ("sub_id", "ingested_at", "source_updated_at"),
        {},
    ),
    "raw_transactions": TableSpec(
        "raw_transactions",
        TRANSACTIONS,
        "tx_id",
        ("tx_id", "ingested_at"),
        {"status": 100},
    ),
}

c = F.col
DUP = "lowest_id"
PARENT = "parent"
LOWEST = "lowest"


def _nulls(cols):
    return (
        lambda: reduce(lambda a, b: a | b, [c(x).isNull() for x in cols]),
        lambda: joined([F.when(c(x).isNull(), F.lit(f"{x} IS NULL")) for x in cols]),
    )


def _dup_rule(name, table, id_col, order):
    return Rule(
        name,
        table,
        "DUPLICATE",
        lambda: c(DUP).isNotNull() & (c(id_col) > c(DUP)),
        lambda: F.concat(F.lit(f"duplicate of {id_col} = "), text(DUP)),
        order,
        needs=frozenset({LOWEST}),
    )


_cust_null_flag, _cust_null_detail = _nulls(["company_name", "country", "industry", "signup_date"])
_plan_null_flag, _plan_null_detail = _nulls(
    ["plan_name", "plan_type", "billing_cycle_months", "category", "base_price"]
)
_sub_null_flag, _sub_null_detail = _nulls(["customer_id", "plan_id", "start_date"])
_tx_null_flag, _tx_null_detail = _nulls(["sub_id", "tx_date", "status"])

RAW_RULES = [
    Rule("dq_customer_nulls", CUSTOMERS, "NULL_VALUE", _cust_null_flag, _cust_null_detail, 1),
    Rule(
        "dq_customer_date_range",
        CUSTOMERS,
        "DATE_OUT_OF_RANGE",
        lambda: out_of_range("signup_date"),
        lambda: F.concat(F.lit("signup_date = "), text("signup_date")),
        2,
    ),
    _dup_rule("dq_customer_duplicates", CUSTOMERS, "customer_id", 3),
    Rule("dq_plan_nulls", PLANS, "NULL_VALUE", _plan_null_flag, _plan_null_detail, 4),
    Rule(
        "dq_plan_type",
        PLANS,
        "INVALID_CATEGORY",
        lambda: c("plan_type").isNotNull() & ~c("plan_type").isin(PLAN_TYPES),
        lambda: F.concat(F.lit("plan_type = "), c("plan_type")),
        5,
    ),
    Rule(
        "dq_plan_category",
        PLANS,
        "INVALID_CATEGORY",
        lambda: c("category").isNotNull() & ~c("category").isin(PLAN_CATEGORIES),
        lambda: F.concat(F.lit("category = "), c("category")),
        6,
    ),
    Rule(
        "dq_plan_negative",
        PLANS,
        "NEGATIVE_NUMBER",
        lambda: (c("base_price") < 0) | (c("billing_cycle_months") <= 0),
        lambda: joined(
            [
                F.when(c("base_price") < 0, F.concat(F.lit("base_price = "), text("base_price"))),
                F.when(
                    c("billing_cycle_months") <= 0,
                    F.concat(F.lit("billing_cycle_months = "), text("billing_cycle_months")),
                ),
            ]
        ),
        7,
    ),
    _dup_rule("dq_plan_duplicates", PLANS, "plan_id", 8),
    Rule("dq_subscription_nulls", SUBSCRIPTIONS, "NULL_VALUE", _sub_null_flag, _sub_null_detail, 9),
    Rule(
        "dq_subscription_date_order",
        SUBSCRIPTIONS,
        "DATE_LOGIC_ERROR_DATES",
        lambda: c("end_date") < c("start_date"),
        lambda: F.concat(
            F.lit("end_date ("), text("end_date"), F.lit(") < start_date ("), text("start_date"), F.lit(")")
        ),
        10,
    ),
    Rule(
        "dq_subscription_before_signup",
        SUBSCRIPTIONS,
        "DATE_LOGIC_ERROR_SIGNUP",
        lambda: c("p_customer_exists") & (c("p_signup_date") > c("start_date")),
        lambda: F.concat(
            F.lit("signup_date ("),
            text("p_signup_date"),
            F.lit(") > start_date ("),
            text("start_date"),
            F.lit(")"),
        ),
        11,
        needs=frozenset({"customer"}),
    ),
    Rule(
        "dq_subscription_date_range",
        SUBSCRIPTIONS,
        "DATE_OUT_OF_RANGE",
        lambda: out_of_range("start_date") | out_of_range("end_date"),
        lambda: joined(
            [
                F.when(out_of_range("start_date"), F.concat(F.lit("start_date = "), text("start_date"))),
                F.when(out_of_range("end_date"), F.concat(F.lit("end_date = "), text("end_date"))),
            ]
        ),
        12,
    ),
    Rule(
        "dq_subscription_amount",
        SUBSCRIPTIONS,
        "NEGATIVE_NUMBER",
        lambda: c("amount") <= 0,
        lambda: F.when(
            c("amount") == 0, F.lit("amount = 0 (zero-amount subscriptions are not allowed)")
        ).otherwise(F.concat(F.lit("amount = "), text("amount"))),
        13,
    ),
    _dup_rule("dq_subscription_duplicates", SUBSCRIPTIONS, "sub_id", 14),
    Rule(
        "dq_subscription_missing_customer",
        SUBSCRIPTIONS,
        "MISSING_FK",
        lambda: c("customer_id").isNotNull() & c("p_customer_exists").isNull(),
        lambda: F.concat(
            F.lit("customer_id = "), text("customer_id"), F.lit(" not found in raw.raw_customers")
        ),
        15,
        detail_key="customer_id",
        needs=frozenset({"customer"}),
    ),
    Rule(
        "dq_subscription_missing_plan",
        SUBSCRIPTIONS,
        "MISSING_FK",
        lambda: c("plan_id").isNotNull() & c("p_plan_exists").isNull(),
        lambda: F.concat(F.lit("plan_id = "), text("plan_id"), F.lit(" not found in raw.raw_plans")),
        16,
        detail_key="plan_id",
        needs=frozenset({"plan"}),
    ),
    Rule("dq_transaction_nulls", TRANSACTIONS, "NULL_VALUE", _tx_null_flag, _tx_null_detail, 17),
    Rule(
        "dq_transaction_status",
        TRANSACTIONS,
        "INVALID_CATEGORY",
        lambda: c("status").isNotNull() & ~c("status").isin(PAYMENT_STATUSES),
        lambda: F.concat(F.lit("status = "), c("status")),
        18,
    ),
    Rule(
        "dq_transaction_before_start",
        TRANSACTIONS,
        "DATE_LOGIC_ERROR_DATES",
        lambda: c("p_sub_exists") & (c("tx_date") < c("p_start_date")),
        lambda: F.concat(
            F.lit("tx_date ("), text("tx_date"), F.lit(") < start_date ("), text("p_start_date"), F.lit(")")
        ),
        19,
        needs=frozenset({"subscription"}),
    ),
    Rule(
        "dq_transaction_date_range",
        TRANSACTIONS,
        "DATE_OUT_OF_RANGE",
        lambda: out_of_range("tx_date"),
        lambda: F.concat(F.lit("tx_date = "), text("tx_date")),
        20,
    ),
    _dup_rule("dq_transaction_duplicates", TRANSACTIONS, "tx_id", 21),
    Rule(
        "dq_transaction_missing_subscription",
        TRANSACTIONS,
        "MISSING_FK",
        lambda: c("sub_id").isNotNull() & c("p_sub_exists").isNull(),
        lambda: F.concat(F.lit("sub_id = "), text("sub_id"), F.lit(" not found in raw.raw_subscriptions")),
        22,
        needs=frozenset({"subscription"}),
    ),
    Rule(
        "dq_transaction_null_amount",
        TRANSACTIONS,
        "NULL_VALUE",
        lambda: c("amount").isNull(),
        lambda: F.lit("amount IS NULL"),
        23,
    ),
    Rule(
        "dq_transaction_negative",
        TRANSACTIONS,
        "NEGATIVE_NUMBER",
        lambda: c("amount") < 0,
        lambda: F.concat(F.lit("amount = "), text("amount")),
        24,
    ),
    Rule(
        "dq_transaction_after_end",
        TRANSACTIONS,
        "DATE_LOGIC_ERROR_DATES",
        lambda: c("p_sub_exists") & (c("tx_date") > c("p_end_date")),
        lambda: F.concat(
            F.lit("tx_date ("), text("tx_date"), F.lit(") > end_date ("), text("p_end_date"), F.lit(")")
        ),
        25,
        needs=frozenset({"subscription"}),
    ),
]

RULES_BY_NAME = {r.name: r for r in RAW_RULES}

# Natural keys of the duplicate rules (and of the clean-layer dedup).
CUSTOMER_KEY = ["_k_name", "_k_country", "signup_date"]
PLAN_KEY = ["_k_name", "plan_type"]
SUBSCRIPTION_KEY = ["customer_id", "plan_id", "start_date"]
TRANSACTION_KEY = ["sub_id", "tx_date", "status"]


def customer_key_columns(df: DataFrame) -> DataFrame:
    """Adds the case-folded name and country of the customer natural key."""
    return df.withColumn("_k_name", F.upper("company_name")).withColumn("_k_country", F.upper("country"))


def plan_key_columns(df: DataFrame) -> DataFrame:
    return df.withColumn("_k_name", F.upper("plan_name"))


def _needs(rules) -> set:
    return set().union(*[r.needs for r in rules]) if rules else set()


def customer_issues(customers: DataFrame, rules) -> DataFrame:
    frame = customers
    if LOWEST in _needs(rules):
        frame = attach_lowest(customer_key_columns(frame), CUSTOMER_KEY, "customer_id", out=DUP)
    return issues_from(frame, "customer_id", CUSTOMERS, rules)


def plan_issues(plans: DataFrame, rules) -> DataFrame:
    frame = plans
    if LOWEST in _needs(rules):
        frame = attach_lowest(plan_key_columns(frame), PLAN_KEY, "plan_id", out=DUP)
    return issues_from(frame, "plan_id", PLANS, rules)


def subscription_issues(subs: DataFrame, customers: DataFrame, plans: DataFrame, rules) -> DataFrame:
    frame = subs
    needs = _needs(rules)
    if LOWEST in needs:
        frame = attach_lowest(frame, SUBSCRIPTION_KEY, "sub_id", out=DUP)
    if "customer" in needs:
        parent = customers.select(
            "customer_id",
            F.col("signup_date").alias("p_signup_date"),
            F.lit(True).alias("p_customer_exists"),
        )
        frame = lookup_join(frame, parent, "customer_id", how="left")
    if "plan" in needs:
        frame = frame.join(
            plans.select("plan_id", F.lit(True).alias("p_plan_exists")), on="plan_id", how="left"
        )
    return issues_from(frame, "sub_id", SUBSCRIPTIONS, rules)


def transaction_issues(tx: DataFrame, subs: DataFrame, rules) -> DataFrame:
    frame = tx
    needs = _needs(rules)
    if LOWEST in needs:
        frame = attach_lowest(frame, TRANSACTION_KEY, "tx_id", out=DUP)
    if "subscription" in needs:
        parent = subs.select(
            "sub_id",
            F.col("start_date").alias("p_start_date"),
            F.col("end_date").alias("p_end_date"),
            F.lit(True).alias("p_sub_exists"),
        )
        frame = lookup_join(frame, parent, "sub_id", how="left")
    return issues_from(frame, "tx_id", TRANSACTIONS, rules)


def conforming_raw(raw: RawTables, duplicate_ids: dict | None = None) -> RawTables:
    """Raw tables without quarantined rows."""
    duplicate_ids = duplicate_ids or {}
    return raw.map(lambda name, df: conforming(df, RAW_SPECS[name], duplicate_ids.get(name)))


def raw_issues(raw: RawTables, names=None) -> DataFrame:
    """Issues of the selected raw rules (all 25 by default) over conforming raw rows.

    One row per log key; each table's rules run in one projection.
    """
    selected = [r for r in RAW_RULES if names is None or r.name in names]
    by_table = {t: [r for r in selected if r.table == t] for t in (CUSTOMERS, PLANS, SUBSCRIPTIONS, TRANSACTIONS)}
    parts = []
    if by_table[CUSTOMERS]:
        parts.append(customer_issues(raw.customers, by_table[CUSTOMERS]))
    if by_table[PLANS]:
        parts.append(plan_issues(raw.plans, by_table[PLANS]))
    if by_table[SUBSCRIPTIONS]:
        parts.append(subscription_issues(raw.subscriptions, raw.customers, raw.plans, by_table[SUBSCRIPTIONS]))
    if by_table[TRANSACTIONS]:
        parts.append(transaction_issues(raw.transactions, raw.subscriptions, by_table[TRANSACTIONS]))
    return union_all(parts)


# ---------------------------------------------------------------------------
# Rules over the loaded star


def fact_subscription_missing(clean_subs: DataFrame, clean_customers: DataFrame, fact_sub: DataFrame) -> DataFrame:
    """Clean subscriptions (with their clean customer) that have no subscription fact."""
    rows = clean_subs.join(
        clean_customers.select("customer_id", "source_customer_id"), on="customer_id", how="inner"
    ).join(fact_sub.select(F.col("sub_id").alias("source_sub_id")), on="source_sub_id", how="left_anti")
    return rows.select(
        F.lit(FACT_SUBSCRIPTION).alias("table_name"),
        F.col("source_sub_id").alias("record_id"),
        F.lit("MISSING_FK").alias("issue_type"),
        F.lit("").alias("detail_key"),
        F.concat(
            F.lit("source_customer_id = "),
            text("source_customer_id"),
            F.lit(", start_date = "),
            text("start_date"),
            F.lit(" has no matching fact_subscription row"),
        ).alias("detail"),
    )


def fact_active_mismatch(fact_sub: DataFrame) -> DataFrame:
    """Subscription facts whose active flag disagrees with having no end date."""
    bad = ~F.col("is_active").eqNullSafe(F.col("end_date_key").isNull())
    return fact_sub.where(bad).select(
        F.lit(FACT_SUBSCRIPTION).alias("table_name"),
        F.col("sub_id").alias("record_id"),
        F.lit("DERIVED_VALUE_MISMATCH").alias("issue_type"),
        F.lit("").alias("detail_key"),
        F.concat(
            F.lit("is_active = "),
            F.coalesce(text("is_active"), F.lit("NULL")),
            F.lit(", end_date_key = "),
            F.coalesce(text("end_date_key"), F.lit("NULL")),
        ).alias("detail"),
    )


def fact_transaction_missing(clean_tx: DataFrame, fact_tx: DataFrame) -> DataFrame:
    """Clean transactions that have no transaction fact."""
    rows = clean_tx.join(fact_tx.select(F.col("tx_id").alias("source_tx_id")), on="source_tx_id", how="left_anti")
    return rows.select(
        F.lit(FACT_TRANSACTION).alias("table_name"),
        F.col("source_tx_id").alias("record_id"),
        F.lit("MISSING_FK").alias("issue_type"),
        F.lit("").alias("detail_key"),
        F.concat(
            F.lit("source_tx_id = "), text("source_tx_id"), F.lit(" has no matching fact_transaction row")
        ).alias("detail"),
    )
