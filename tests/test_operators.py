"""Generic operators against brute-force answers on small hand-built rows."""

import datetime as dt
import random
from ledgerline.operators.groups import attach_lowest, keep_lowest, lookup_join
from ledgerline.operators.keys import assign_surrogates


def test_lowest_ids_match_brute_force_with_a_key_cut_into_parts(spark):
    rng = random.Random(7)
    rows = [(i, "large" if i % 3 == 0 else f"k{rng.randint(0, 400)}", None if i % 17 == 0 else "x") for i in range(1, 600)]
    df = spark.createDataFrame(rows, "id BIGINT, k STRING, k2 STRING")
    expect = {}
    for i, k, k2 in rows:
        same = [j for j, kk, kk2 in rows if kk == k and kk2 == k2]
        expect[i] = min(same) if k2 and len(same) > 1 else None
    for rows_per_task in (50, 1_000):
        found = attach_lowest(df, ["k", "k2"], "id", rows_per_task=rows_per_task).collect()
        assert len(found) == len(rows)
        assert {r.id: r.lowest for r in found} == expect


def test_keep_lowest_drops_higher_ids(spark):
    df = spark.createDataFrame([(5, "a"), (3, "a"), (9, "b"), (4, "c"), (2, "c")], "id BIGINT, k STRING")
    assert sorted(r.id for r in keep_lowest(df, ["k"], "id").collect()) == [2, 3, 9]


def test_surrogates_equal_global_rank_across_buckets(spark):
    ids = [77] + [1_000_000_000 + i * 37 for i in range(300)] + [5_000_000_000 + i for i in range(200)]
    df = spark.createDataFrame([(i,) for i in ids], "source_id BIGINT").repartition(5)
    issued = spark.createDataFrame([(40,)], "k BIGINT")
    got = assign_surrogates(df, ["source_id"], "k", issued=issued, target_bucket_rows=50).collect()
    expect = {s: 40 + n for n, s in enumerate(sorted(ids), start=1)}
    assert {r.source_id: r.k for r in got} == expect


def test_surrogates_with_fine_quantile_buckets(spark):
    ids = [3 * i + (i % 7) for i in range(700)]
    df = spark.createDataFrame([(i,) for i in ids], "source_id BIGINT").repartition(4)
    got = assign_surrogates(df, ["source_id"], "k", target_bucket_rows=5).collect()
    assert {r.source_id: r.k for r in got} == {s: n for n, s in enumerate(sorted(ids), start=1)}


def test_surrogates_cut_buckets_further_when_there_are_many_rows(spark):
    ids = [i * i for i in range(2500)] + [10**15 + i for i in range(200)]
    df = spark.createDataFrame([(i,) for i in ids], "source_id BIGINT").repartition(4)
    got = assign_surrogates(df, ["source_id"], "k", target_bucket_rows=1).collect()
    assert {r.source_id: r.k for r in got} == {s: n for n, s in enumerate(sorted(ids), start=1)}


def test_surrogates_stable_under_repartitioning(spark):
    df = spark.createDataFrame([(i * 13 % 1000,) for i in range(1000)], "s BIGINT").distinct()
    a = {r.s: r.k for r in assign_surrogates(df.repartition(3), ["s"], "k", target_bucket_rows=64).collect()}
    b = {r.s: r.k for r in assign_surrogates(df.repartition(11), ["s"], "k").collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, len(a) + 1))


def test_lookup_join_spreads_large_and_missing_keys_without_changing_the_result(spark):
    child = spark.createDataFrame(
        [(i, 1 if i % 2 == 0 else (None if i % 7 == 0 else i % 5 + 2)) for i in range(200)], "id BIGINT, k BIGINT"
    )
    # Two rows for one key, as a customer has several versions.
    parent = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")], "k BIGINT, name STRING")
    order = lambda df: sorted((r.id, r.k or 0, r.name or "") for r in df.select("id", "k", "name").collect())
    for how in ("inner", "left"):
        for rows_per_task in (30, 1_000):
            assert order(lookup_join(child, parent, "k", how, rows_per_task)) == order(child.join(parent, "k", how))


def test_rows_of_a_large_key_and_without_a_key_reach_many_tasks(spark):
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        child = spark.range(4_000).selectExpr("id", "IF(id % 2 = 0, 1, NULL) AS k")
        parent = spark.createDataFrame([(1, "a")], "k INT, name STRING")
        joined = lookup_join(child, parent, "k", "left", rows_per_task=100)
        tasks = joined.selectExpr("k", "spark_partition_id() AS task").groupBy("k").agg({"task": "approx_count_distinct"})
        assert all(r[1] >= 4 for r in tasks.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
