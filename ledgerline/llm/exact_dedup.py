"""Exact deduplication against a persistent index of every text seen so far.

The index is the state of a streaming aggregation, held on disk (RocksDB) without expiry. For
each text it keeps a SHA-256 digest, the smallest document id and the place of that document's
row (file and row number). A run lands one small fingerprint row per document, streams the new
fingerprints into the state, and reads the state back as a table. Running again with the same
``index`` folder and more documents compares them with all earlier ones.

A digest that several documents share is a hit, and hits are checked on their full bytes: the
smallest and the greatest text of the digest must be the same. Texts that differ under one
digest are told apart by the text itself.

Texts are equal when they are identical after every run of white space (space and ``\\t`` to
``\\r``) becomes one space; null counts as empty, and empty texts equal each other. Of equal
texts the row with the smallest doc_id stays; among rows that repeat one doc_id and text, the
first in file order. A null doc_id orders before all others. Other columns play no part.

Everything runs as DataFrame operations. Counts and minima are combined before each shuffle,
and texts meet by document id, so a text that a third of all documents share needs no task of
its own.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import shared_root

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Without it each state partition reserves megabytes of disk ahead of need.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
LANDED = "doc_id bigint, digest string, file string, row bigint"


def normalised(text: Column) -> Column:
    """Every run of white space as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def find_copies(
    docs: DataFrame, index: str | None = None, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """One row per document: doc_id, file, row, keep_id, group_size, kept, digest.

    ``docs`` must come straight from Parquet files (its rows are located by file and row
    number). ``index`` is a folder that all executors share; by default a fresh one.
    """
    spark = docs.sparkSession
    index = index or f"{shared_root(spark)}/text-index-{uuid.uuid4().hex[:12]}"
    batch = f"{index}/landed/batch={uuid.uuid4().hex[:12]}"
    text = normalised(F.col("text"))
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]
    docs.select("doc_id", digest(text).alias("digest"), *place).write.parquet(batch)

    seen = _absorb(spark, index)
    landed = spark.read.schema(LANDED).parquet(batch)
    found = landed.join(seen, "digest").select(
        "doc_id",
        "file",
        "row",
        F.col("first.doc_id").alias("keep_id"),
        F.col("documents").alias("group_size"),
        F.struct("doc_id", "file", "row").eqNullSafe(F.col("first")).alias("kept"),
        "digest",
    )

    # Hits: only their texts move, by document id, and copies merge before the shuffle.
    hits = found.where("group_size > 1").select("doc_id").distinct()
    compared = (
        docs.select("doc_id", text.alias("text"))
        .join(hits, "doc_id", "left_semi")
        .groupBy(digest(F.col("text")).alias("digest"))
        .agg(F.min("text").alias("least"), F.max("text").alias("greatest"))
    )
    clashes = [r.digest for r in compared.where("least <> greatest").select("digest").limit(CLASHES + 1).collect()]
    if not clashes:
        return found
    if len(clashes) > CLASHES:
        raise ValueError("the digest tells too few texts apart; use a longer one")
    return found.where(~F.col("digest").isin(clashes)).unionByName(_by_text(docs, text, digest, clashes))


# More clashes than this among SHA-256 digests means that the digest function is broken.
CLASHES = 1000


def _absorb(spark: SparkSession, index: str) -> DataFrame:
    """Stream landed fingerprints that the state has not seen into it, and read it back."""
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        query = (
            spark.readStream.schema(LANDED)
            .parquet(f"{index}/landed/*")
            .groupBy("digest")
            .agg(F.min(F.struct("doc_id", "file", "row")).alias("first"), F.count("*").alias("documents"))
            .writeStream.format("noop")
            .outputMode("update")
            .option("checkpointLocation", f"{index}/state")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        state = spark.read.format("statestore").load(f"{index}/state")
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    first, documents = state.schema["value"].dataType.names
    return state.select(
        F.col("key.digest").alias("digest"),
        F.col(f"value.`{first}`").alias("first"),
        F.col(f"value.`{documents}`").alias("documents"),
    )


def _by_text(docs: DataFrame, text: Column, digest: Callable[[Column], Column], clashes: list[str]) -> DataFrame:
    """The rows of clashing digests, grouped by digest and full text."""
    rows = docs.select(
        "doc_id",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
        digest(text).alias("digest"),
        text.alias("text"),
    ).where(F.col("digest").isin(clashes))
    groups = rows.groupBy("digest", "text").agg(
        F.min(F.struct("doc_id", "file", "row")).alias("first"), F.count("*").alias("group_size")
    )
    return rows.join(groups, ["digest", "text"]).select(
        "doc_id",
        "file",
        "row",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        F.struct("doc_id", "file", "row").eqNullSafe(F.col("first")).alias("kept"),
        "digest",
    )


def drop_copies(docs: DataFrame, index: str | None = None) -> DataFrame:
    """``docs`` without the rows whose text an earlier document has; columns unchanged."""
    kept = find_copies(docs, index).where("kept").select("file", "row")
    return (
        docs.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row"))
        .join(kept, (F.col("__file") == kept["file"]) & (F.col("__row") == kept["row"]), "left_semi")
        .select(*docs.columns)
    )
