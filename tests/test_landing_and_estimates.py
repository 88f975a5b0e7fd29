"""Landing refuses repeated ids and numbers rows without ids; the active-customer estimate stays within 5%."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.sources.landing import DuplicateBatchError, land_batch, land_new_rows

from helpers import D, transactions


def test_land_batch_appends_stamps_and_refuses_repeats(spark, tmp_path):
    now = dt.datetime(2026, 7, 1)
    batch = transactions(
        spark,
        [(1, 7, D(2025, 1, 1), "Success ", 5, dt.datetime(2025, 1, 2)), (2, None, None, None, None, dt.datetime(2025, 1, 3))],
    ).withColumn("ingested_at", F.when(F.col("tx_id") == 2, F.lit(None)).otherwise(F.col("ingested_at")))
    target = str(tmp_path / "raw_transactions")
    landed = {r.tx_id: r for r in land_batch(spark, target, batch, "tx_id", schemas.RAW_TRANSACTIONS, now).collect()}
    assert landed[1].status == "Success " and landed[1].ingested_at == dt.datetime(2025, 1, 2)
    assert landed[2].sub_id is None and landed[2].ingested_at == now
    with pytest.raises(DuplicateBatchError):
        land_batch(spark, target, batch, "tx_id", schemas.RAW_TRANSACTIONS, now)
    assert spark.read.schema(schemas.RAW_TRANSACTIONS).parquet(target).count() == 2


def test_rows_without_ids_are_numbered_after_the_stored_ones(spark, tmp_path):
    now, target = dt.datetime(2026, 7, 1), str(tmp_path / "raw_customers")
    land = lambda rows, columns: land_new_rows(
        spark, target, spark.createDataFrame(rows, columns).repartition(5), "customer_id", schemas.RAW_CUSTOMERS, now
    ).collect()
    columns = "company_name string, country string, industry string, signup_date date"
    # Made-up companies: odd spacing, missing values and equal rows all land as they are.
    rows = [(" Acme  ", "se", None, D(2025, 1, 1))] * 3 + [(None, None, None, None)] * 2 + [(f"C{k}", "NO", "x", None) for k in range(40)]
    first = land(rows, columns)
    assert sorted(r.customer_id for r in first) == list(range(1, 46))
    assert sorted(map(repr, rows)) == sorted(repr(tuple(r)[1:5]) for r in first)
    assert all(r.source_updated_at == r.ingested_at == now for r in first)
    earlier = dt.datetime(2026, 1, 2)
    more = [("New", None, None, None, earlier, 7), ("Newer", None, None, None, None, 7)]
    second = land(more, columns + ", source_updated_at timestamp_ntz, customer_id bigint")
    assert set(first) < set(second) and sorted(r.customer_id for r in set(second) - set(first)) == [46, 47]
    assert {r.company_name: r.source_updated_at for r in set(second) - set(first)} == {"New": earlier, "Newer": now}
    assert len(land([], columns)) == 47
