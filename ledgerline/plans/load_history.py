"""The clean layer and the star after many loads, worked out for all of them at once.

As in :mod:`ledgerline.plans.customer_history`, every row carries the ``bound`` whose load stored it,
and the result is that of one load per boundary. Only customers can make a load fail, so their history
tells which loads are kept. For those:

* A load takes a subscription if its customer and plan are clean by then, and a payment if its
  subscription is, with the dates that it has then.
* A load computes the facts of all clean subscriptions anew. A customer's versions cover every day from
  the first one's start, so a subscription loses its fact's source only when its own start moves before
  that day. Its fact then stays as the last load before the move left it.

Clean plans, subscriptions and payments, which get no second key here, go by their source ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import OPEN_END
from ledgerline.operators.conformance import TableSpec, row_conforms
from ledgerline.operators.groups import lookup_join
from ledgerline.plans import clean, rules, star
from ledgerline.plans.customer_history import landed_once, with_load

c = F.col


def _spans(versions: DataFrame, key: str) -> DataFrame:
    """``versions`` with the bound whose load replaced each (``_replaced``, NULL if none did)."""
    return versions.withColumn("_replaced", F.lead("bound").over(Window.partitionBy(key).orderBy("bound")))


def _held(at: Column) -> Column:
    """Whether a version from ``_stored`` until ``_replaced`` is in its table after the load at ``at``."""
    return (c("_stored") <= at) & (c("_replaced").isNull() | (c("_replaced") > at))


def plan_versions(taken: DataFrame, kept: Sequence) -> DataFrame:
    """Every row that clean plans have held, from the conforming plan states that loads have ``taken``.

    Loads read all plans again, and what they keep of a natural key changes only when a plan with that key
    comes or goes. So each key is looked at for those loads alone.
    """
    plans = rules.plan_key_columns(clean.sound_plans(taken))
    per_key = Window.partitionBy(*rules.PLAN_KEY)
    plans = plans.withColumn("_first", F.min("bound").over(per_key))
    # A plan that is there from the first load on and never changes beats all higher ids in every load.
    lasting = F.min(F.when(c("until").isNull() & (c("bound") == c("_first")), c("plan_id"))).over(per_key)
    plans = plans.withColumn("_lasting", lasting).where(c("_lasting").isNull() | (c("plan_id") <= c("_lasting")))
    plans = plans.drop("_first", "_lasting").withColumnRenamed("bound", "_from")
    turns = plans.select(*rules.PLAN_KEY, F.explode(F.array("_from", "until")).alias("_turn"))
    loads = with_load(turns, "_turn", kept).select(*rules.PLAN_KEY, "bound").distinct()
    seen = plans.join(loads, on=rules.PLAN_KEY).where(
        (c("_from") <= c("bound")) & (c("until").isNull() | (c("until") > c("bound")))
    )
    return clean.valid_plans(seen, per=["bound"])


def subscription_versions(taken: DataFrame, customers: DataFrame, plans: DataFrame) -> DataFrame:
    """Every row that clean subscriptions have held, given the versions of clean ``customers`` and ``plans``."""
    customers = _spans(customers, "source_customer_id").select(
        c("source_customer_id").alias("customer_id"),
        c("source_customer_id").alias("_clean_customer_id"),
        c("signup_date").alias("_signup_date"),
        c("bound").alias("_stored"),
        "_replaced",
    )
    plans = plans.groupBy(c("source_plan_id").alias("plan_id")).agg(F.min("bound").alias("_plan_stored"))
    joined = lookup_join(taken, customers, "customer_id").where(_held(c("bound"))).join(plans, on="plan_id")
    joined = joined.where(c("_plan_stored") <= c("bound")).withColumn("_clean_plan_id", c("plan_id"))
    return clean.sound_subscriptions(joined, per=["bound"])


def landed_payments(raw: DataFrame, spec: TableSpec, again: DataFrame, kept: Sequence) -> DataFrame:
    """The conforming payments, each with the ``bound`` of the load in whose window it landed."""
    rows = with_load(landed_once(raw, spec, again), "ingested_at", kept)
    return rows.where(row_conforms(spec) & (c("_again").isNull() | (c("bound") < c("_again")))).drop("_again")


def clean_payments(landed: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Clean payments, given the versions of clean ``subscriptions``."""
    subs = _spans(subscriptions, "source_sub_id").select(
        c("source_sub_id").alias("sub_id"),
        c("source_sub_id").alias("_clean_sub_id"),
        c("start_date").alias("_start"),
        c("end_date").alias("_end"),
        c("bound").alias("_stored"),
        "_replaced",
    )
    return clean.sound_transactions(lookup_join(landed, subs, "sub_id").where(_held(c("bound"))), per=["bound"])


def dim_customer_before(dim_customer: DataFrame, bound) -> DataFrame:
    """The customer dimension as the loads before ``bound`` left it."""
    reopened = ~c("is_current") & (c("updated_at") >= F.lit(bound))
    return dim_customer.where(c("created_at") < F.lit(bound)).withColumns(
        {
            "valid_to": F.when(reopened, F.lit(OPEN_END)).otherwise(c("valid_to")),
            "is_current": c("is_current") | reopened,
            "updated_at": F.when(reopened, c("created_at")).otherwise(c("updated_at")),
        }
    )


def latest(versions: DataFrame, key: str) -> DataFrame:
    """The table whose rows ``versions`` lists, after the last load."""
    return _spans(versions, key).where(c("_replaced").isNull()).drop("_replaced")


def subscription_facts(subscriptions: DataFrame, payments: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Subscription facts after the last load that the given histories hold."""
    covered = dim_customer.groupBy(c("source_customer_id").alias("customer_id")).agg(F.min("valid_from").alias("_covered"))
    subs = lookup_join(_spans(subscriptions, "source_sub_id"), covered, "customer_id").where(c("start_date") >= c("_covered"))
    # The fact is as the load left it that last saw this row of the subscription.
    subs = latest(subs.withColumnRenamed("_replaced", "_left"), "source_sub_id").drop("bound")
    versions = dim_customer.select(
        c("source_customer_id").alias("customer_id"),
        c("customer_id").alias("_dim_customer_id"),
        "valid_from",
        "valid_to",
        c("created_at").alias("_opened"),
        F.when(~c("is_current"), c("updated_at")).alias("_closed"),
    )
    # A version that was closed only later had no end yet.
    valid_to = F.when(c("_closed") >= c("_left"), F.lit(OPEN_END)).otherwise(c("valid_to"))
    pinned = lookup_join(subs, versions, "customer_id").where(
        (c("_left").isNull() | (c("_opened") < c("_left"))) & c("start_date").between(c("valid_from"), valid_to)
    )
    counted = lookup_join(payments, subs.select(c("source_sub_id").alias("sub_id"), "_left"), "sub_id").where(
        c("_left").isNull() | (c("bound") < c("_left"))
    )
    totals = clean.payment_rollup(counted).withColumnRenamed("sub_id", "source_sub_id")
    return star.fact_columns(pinned.withColumn("_dim_plan_id", c("plan_id")).join(totals, on="source_sub_id", how="left"))


def transaction_facts(payments: DataFrame, fact_subscription: DataFrame) -> DataFrame:
    """Payment facts of the clean ``payments`` whose subscription has a fact."""
    known = fact_subscription.select("sub_id", c("sub_id").alias("source_sub_id"))
    return star.transaction_facts(payments, known, fact_subscription)
