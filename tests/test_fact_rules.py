"""Rules over the loaded star, on hand-made tables in which each finds something."""

from decimal import Decimal

from ledgerline import schemas
from ledgerline.plans import rules

from helpers import D


def fact(sub_id, end_key, active):
    return (sub_id, 1, 1, 20240101, end_key, Decimal(9), None, active, 0, 0, 0, Decimal(0))


def test_facts_that_are_missing_or_disagree_with_their_end_date(spark):
    facts = spark.createDataFrame(
        [fact(901, None, True), fact(902, 20240301, True), fact(903, None, None), fact(904, 20240301, False)],
        schemas.FACT_SUBSCRIPTION,
    )
    subs = spark.createDataFrame(
        [(1, 901, 7, D(2024, 1, 1)), (2, 905, 7, D(2024, 2, 3))],
        "sub_id BIGINT, source_sub_id BIGINT, customer_id BIGINT, start_date DATE",
    )
    customers = spark.createDataFrame([(7, 501)], "customer_id BIGINT, source_customer_id BIGINT")
    missing = rules.fact_subscription_missing(subs, customers, facts).collect()
    assert [tuple(r) for r in missing] == [
        (
            "dimensional.fact_subscription", 905, "MISSING_FK", "",
            "source_customer_id = 501, start_date = 2024-02-03 has no matching fact_subscription row",
        )
    ]
    mismatch = {r.record_id: r.detail for r in rules.fact_active_mismatch(facts).collect()}
    assert mismatch == {902: "is_active = true, end_date_key = 20240301", 903: "is_active = NULL, end_date_key = NULL"}


def test_payments_without_a_fact(spark):
    payments = spark.createDataFrame([(31,), (32,)], "source_tx_id BIGINT")
    facts = spark.createDataFrame([(31,)], "tx_id BIGINT")
    got = [tuple(r) for r in rules.fact_transaction_missing(payments, facts).collect()]
    assert got == [
        ("dimensional.fact_transaction", 32, "MISSING_FK", "", "source_tx_id = 32 has no matching fact_transaction row")
    ]
