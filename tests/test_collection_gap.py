"""Successful payments that the monthly mart does not count, over hand-made facts."""

from decimal import Decimal

from ledgerline import schemas
from ledgerline.plans.mart import collection_gap


def test_payments_outside_the_subscribed_months(spark):
    plans = spark.createDataFrame([(1, 1, "Solo", "Monthly", 1, "Starter", Decimal(5), None, None)], schemas.DIM_PLAN)
    customer = (1, 1, "Skerry", "NO", "Energy", None, None, None, None, True, None, None)
    customers = spark.createDataFrame([customer], schemas.DIM_CUSTOMER)
    subs = spark.createDataFrame(
        [
            (1, 1, 1, 20210110, 20210220, Decimal(9), 41, False, 3, 1, 0, Decimal(22)),
            (2, 1, 1, 20210110, None, Decimal(9), None, True, 1, 0, 0, Decimal(4)),
        ],
        schemas.FACT_SUBSCRIPTION,
    )
    payments = [
        (1, 1, 20210131, 10, True),
        (2, 1, 20210305, 7, True),
        (3, 1, 20210320, 5, True),
        (4, 1, 20210401, 0, False),
        (5, 2, 20210215, 4, True),
    ]
    facts = spark.createDataFrame(
        [(t, s, 1, 1, day, Decimal(x), ok, not ok, False, None, None) for t, s, day, x, ok in payments],
        schemas.FACT_TRANSACTION,
    )
    got = [tuple(r) for r in collection_gap(subs, facts, plans, customers).collect()]
    assert got == [(1, 2, Decimal("12.00"), Decimal("22.00"))]
