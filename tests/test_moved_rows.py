"""Loads move rows between tasks no more often than their result needs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.operators.conformance import violations
from ledgerline.operators.groups import keep_lowest, lookup_join
from ledgerline.operators.merge import upsert_changed
from ledgerline.plans import mart, rules

from helpers import D, transactions

NOW = dt.datetime(2026, 7, 1)


@pytest.fixture
def plan_of(spark):
    """The physical plan of joins that are too large for a broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield lambda df: df._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_an_empty_table_takes_rows_without_a_join(spark, plan_of):
    rows = spark.range(5).selectExpr("id", "id * 2 AS v")
    merged = upsert_changed(schemas.empty(spark, rows.schema), rows, "id", ["v"], NOW, audit=False)
    assert "Exchange" not in plan_of(merged)
    assert sorted(map(tuple, merged.collect())) == [(i, 2 * i) for i in range(5)]


def test_upsert_without_surrogates_reads_both_sides_once(spark, plan_of):
    stamps = "created_at timestamp_ntz, updated_at timestamp_ntz"
    old = dt.datetime(2025, 1, 1)
    target = spark.createDataFrame([(1, 1, 7, old, old), (2, 1, 7, old, old), (3, 1, 7, old, old)], f"id int, v int, first int, {stamps}")
    incoming = spark.createDataFrame([(2, 1, 8), (3, 5, 8), (4, None, 8)], "id int, v int, first int")
    merged = upsert_changed(target, incoming, "id", ["v"], NOW, compare=[lambda g: g("v")], insert_columns=["first"])
    assert plan_of(merged).count("Exchange") == 2
    assert sorted(map(tuple, merged.collect())) == [
        (1, 1, 7, old, old), (2, 1, 7, old, old), (3, 5, 7, old, NOW), (4, None, 8, NOW, NOW),
    ]


def test_rows_joined_by_a_key_are_grouped_where_they_are(spark, plan_of):
    child = spark.range(50).selectExpr("id", "id % 5 AS k", "id % 2 AS part")
    joined = lookup_join(child, spark.range(5).selectExpr("id AS k", "id AS name"), "k")
    kept = keep_lowest(joined, ["k", "part"], "id")
    assert plan_of(kept).count("Exchange") == 2
    assert sorted(r.id for r in kept.collect()) == list(range(10))


def test_every_copy_of_a_repeated_id_is_a_violation(spark):
    # Made-up payments: one id lands 2,345 times.
    rows = transactions(spark, [(1, 7, D(2025, 1, 1), "Success", 5, NOW), (2, 7, D(2025, 1, 1), "Success", 5, NOW)])
    rows = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.when(F.col("tx_id") == 1, 2345).otherwise(1)))).drop("copy")
    found = violations(rows, rules.RAW_SPECS["raw_transactions"]).groupBy("record_id", "violation", "column_name").count()
    assert [tuple(r) for r in found.collect()] == [(1, "DUPLICATE_KEY", "tx_id", 2345)]


def test_expanded_months_are_counted_before_they_move(spark, plan_of):
    spans = spark.createDataFrame(
        [(1, 1, D(2025, 1, 1), D(2025, 3, 1), "Starter", "SE", 10, D(2025, 1, 5), None),
         (2, 2, D(2025, 2, 1), D(2025, 2, 1), "Starter", "SE", 20, D(2025, 2, 5), D(2025, 2, 9))],
        "sub_id int, customer_id int, first_month date, last_month date, plan_category string, country string, "
        "amount int, start_date date, end_date date",
    )
    paid = spark.createDataFrame(
        [(1, D(2025, 2, 1), 3), (1, D(2025, 4, 1), 100), (2, D(2025, 2, 1), 4)], "sub_id int, payment_month date, monthly_payments int"
    )
    found = mart.sales_performance(spans, paid)
    assert "calendar_month" not in "".join(
        line for line in plan_of(found).splitlines() if "Exchange" in line and "sub_id" in line
    )
    assert sorted((r[0], *map(int, r[3:])) for r in found.collect()) == [
        ("2025-01", 1, 1, 0, 10, 0), ("2025-02", 2, 1, 1, 30, 7), ("2025-03", 1, 0, 0, 10, 0),
    ]
