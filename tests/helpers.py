"""Small builders for hand-made raw tables used by the tests."""

import datetime as dt
import decimal

from ledgerline import schemas
from ledgerline.sources.tables import RawTables

D = dt.date
T = dt.datetime


def money(x):
    return None if x is None else decimal.Decimal(str(x)).quantize(decimal.Decimal("0.01"))


LANDED = T(2025, 1, 1)
UPDATED = T(2024, 12, 1)


def customers(spark, rows):
    """rows: (id, name, country, industry, signup[, source_updated_at, ingested_at])."""
    full = [
        (r[0], r[1], r[2], r[3], r[4], r[5] if len(r) > 5 else UPDATED, r[6] if len(r) > 6 else LANDED) for r in rows
    ]
    return spark.createDataFrame(full, schemas.RAW_CUSTOMERS)


def plans(spark, rows):
    """rows: (id, name, type, cycle, category, price[, source_updated_at, ingested_at])."""
    full = [
        (r[0], r[1], r[2], r[3], r[4], money(r[5]), r[6] if len(r) > 6 else UPDATED, r[7] if len(r) > 7 else LANDED)
        for r in rows
    ]
    return spark.createDataFrame(full, schemas.RAW_PLANS)


def subscriptions(spark, rows):
    """rows: (id, customer, plan, start, end, amount[, source_updated_at, ingested_at])."""
    full = [
        (r[0], r[1], r[2], r[3], r[4], money(r[5]), r[6] if len(r) > 6 else UPDATED, r[7] if len(r) > 7 else LANDED)
        for r in rows
    ]
    return spark.createDataFrame(full, schemas.RAW_SUBSCRIPTIONS)


def transactions(spark, rows):
    """rows: (id, sub, date, status, amount[, ingested_at])."""
    full = [(r[0], r[1], r[2], r[3], money(r[4]), r[5] if len(r) > 5 else LANDED) for r in rows]
    return spark.createDataFrame(full, schemas.RAW_TRANSACTIONS)


def raw(spark, cust=(), pl=(), subs=(), tx=()):
    return RawTables(customers(spark, cust), plans(spark, pl), subscriptions(spark, subs), transactions(spark, tx))
