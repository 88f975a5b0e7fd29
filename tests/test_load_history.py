"""Clean tables and facts after many loads, worked out together, over made-up tables."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerline import schemas
from ledgerline.plans import load_history

from helpers import D


def day(n):
    return dt.datetime(2025, 1, 1) + dt.timedelta(days=n)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # Acme's signup moves to 2023, which opens no version, and then pass 11 to a day before Acme's first
    # version: its fact stays as the load of day 4 left it, in Sweden and with one payment. Pass 13 lands
    # with such a start and never gets a fact. Acme moves to Norway on day 6.
    root = tmp_path_factory.mktemp("history")
    tables = {
        "raw_customers": [(1, "Acme", "SE", "Retail", D(2024, 1, 10), day(0), day(0))],
        "raw_plans": [(7, "Deck", "Monthly", 1, "Starter", Decimal(20), day(0), day(0))],
        "raw_subscriptions": [
            (11, 1, 7, D(2024, 7, 1), D(2024, 7, 20), Decimal(40), day(0), day(0)),
            (12, 1, 7, D(2024, 8, 1), None, Decimal(50), day(0), day(1)),
            (13, 1, 7, D(2024, 1, 4), None, Decimal(60), day(0), day(8)),
        ],
        "raw_transactions": [
            (1, 11, D(2024, 7, 2), "Success", Decimal(20), day(0)),
            (2, 11, D(2024, 7, 3), "Success", Decimal(20), day(8)),
            (3, 12, D(2024, 8, 2), "Failed", Decimal(0), day(1)),
            (4, 13, D(2024, 8, 2), "Success", Decimal(60), day(8)),
            (5, 12, D(2024, 8, 3), "Success", Decimal(7), day(39)),
        ],
        "customer_edits": [
            (1, 1, None, None, None, D(2023, 12, 1), day(0), day(4), ["signup_date"]),
            (2, 1, None, "NO", None, None, dt.datetime(2024, 6, 1), day(6), ["country"]),
        ],
        "subscription_edits": [(1, 11, None, D(2024, 1, 5), None, None, day(0), day(5), ["start_date"])],
        "plan_edits": [],
        "etl_runs": [(n, day(n), day(n), "COMPLETED", day(n).date(), day(n - 1), day(n)) for n in range(40)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.SOURCES[name]).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def found(spark, job, folder):
    """The rows of a job, which may not take as many Spark jobs as a load for each of the 40 boundaries would."""
    spark.sparkContext.setJobGroup(job.__name__, job.__name__)
    try:
        rows = [tuple(r) for r in job(spark, folder).collect()]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(job.__name__)) < 200
    return rows


def test_plans_that_share_a_name_take_turns(spark):
    taken = [
        (1, "Deck", day(2), day(4)),
        (1, "Raft", day(4), None),
        (2, "Deck", day(0), None),
        (3, "DECK", day(1), None),
    ]
    rows = [(i, name, "Monthly", 1, "Starter", Decimal(9), day(0), bound, until) for i, name, bound, until in taken]
    columns = "plan_id BIGINT, plan_name STRING, plan_type STRING, billing_cycle_months INT, category STRING, base_price DECIMAL(12,2)"
    states = spark.createDataFrame(
        rows, f"{columns}, source_updated_at TIMESTAMP_NTZ, bound TIMESTAMP_NTZ, until TIMESTAMP_NTZ"
    )
    versions = load_history.plan_versions(states, [day(n) for n in range(6)])
    assert sorted((r.bound, r.source_plan_id, r.plan_name) for r in versions.collect()) == [
        (day(0), 2, "Deck"), (day(2), 1, "Deck"), (day(4), 1, "Raft"), (day(4), 2, "Deck"),
    ]
