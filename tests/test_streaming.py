"""Streaming jobs over landed files: results equal a batch computation, also after
the stream is stopped and restarted between landings."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.streaming.payments import run_payment_rollup
from ledgerline.streaming.quality import run_transaction_quality, transaction_row_issues

from helpers import D, transactions


def _land(df, path):
    df.coalesce(1).write.mode("overwrite").parquet(path)


def test_payment_rollup_counts_lowest_id_even_when_it_arrives_late(spark, tmp_path):
    t = dt.datetime(2025, 1, 1)
    first = transactions(
        spark,
        [
            (10, 1, D(2025, 1, 5), "Success", 30, t),
            (11, 1, D(2025, 1, 6), "Failed", 0, t),
            (12, 2, D(2025, 1, 5), "Success", 7, t),
            (13, 2, D(2025, 1, 5), "success", 7, t),  # not an allowed status
            (14, None, D(2025, 1, 5), "Success", 7, t),
        ],
    )
    second = transactions(
        spark,
        [
            (5, 1, D(2025, 1, 5), "Success", 20, t),  # lower id for a counted key: replaces 30
            (15, 1, D(2025, 1, 5), "Success", 99, t),  # higher id: ignored
            (16, 2, D(2025, 1, 9), "Refunded", 7, t),
            (17, 2, D(2025, 1, 10), "Success", -1, t),  # negative: does not count
        ],
    )
    src, state, ckpt = str(tmp_path / "landing"), str(tmp_path / "state"), str(tmp_path / "ckpt")
    _land(first, f"{src}/b=1")
    run_payment_rollup(spark, src, state, ckpt)
    _land(second, f"{src}/b=2")
    out = {r.sub_id: r for r in run_payment_rollup(spark, src, state, ckpt).collect()}
    assert set(out) == {1, 2}
    assert (out[1].success_count, out[1].failed_count, out[1].refunded_count, int(out[1].success_amount)) == (1, 1, 0, 20)
    assert (out[2].success_count, out[2].failed_count, out[2].refunded_count, int(out[2].success_amount)) == (1, 0, 1, 7)
    # A further restart with nothing new changes nothing.
    again = {r.sub_id: r for r in run_payment_rollup(spark, src, state, ckpt).collect()}
    assert again == out


def test_transaction_quality_stream_equals_batch(spark, tmp_path, sample):
    tx = spark.read.parquet(f"{sample}/raw_transactions.parquet")
    src = str(tmp_path / "landing")
    _land(tx.where(F.col("tx_id") % 2 == 0), f"{src}/b=1")
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    run_transaction_quality(spark, src, sink, ckpt)
    _land(tx.where(F.col("tx_id") % 2 == 1), f"{src}/b=2")
    got = run_transaction_quality(spark, src, sink, ckpt)
    expect = transaction_row_issues(tx)
    assert got.count() == expect.count() > 0
    assert got.exceptAll(expect).count() == 0
