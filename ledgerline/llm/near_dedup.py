"""Near-duplicate detection by MinHash with tensored banding, and exact verification.

Documents are linked when the Jaccard similarity of their sets of word shingles reaches a
threshold, and every connected group keeps its smallest doc_id.

*Tensored banding*: two small collections of hashes are computed per document, and the key of
table (i, j) combines hash i of the first with hash j of the second. ``m`` by ``m`` tables thus
cost only ``2 m`` short bands of minhashes. Two documents meet in a table when they agree in
some hash of each collection.

Every pair of documents that meet in a table and are similar enough ends in one group, yet
large groups are not compared pair by pair:

* Documents with equal sets form one class and continue as one row.
* Groups are first built from few pairs: in a table a document is paired with the most central
  document of its bucket and with a few others. Central documents share their hashes with many
  others: in a group of edited copies they are those nearest to the original. Equal keys met
  within one task are reduced before the shuffle. Each document's most frequent partner is
  verified first.
* Then all documents that met any other are compared across groups by their rarest shingles
  (:mod:`ledgerline.llm.similar_sets`), which misses no link between groups still apart.

Verification compares full shingle sets. Words are runs of other than ASCII white space, with
A-Z lowered; a text of fewer words than a shingle is one shingle; texts without words (and
nulls) have an empty set and are linked with nothing. Every row is returned, also those that
repeat a doc_id. Rows without a doc_id take part, but give no group its name.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm import textscan as ts
from ledgerline.llm.components import stored
from ledgerline.llm.similar_sets import (
    ENTRIES,
    commonness,
    count_by_bits,
    entry_batch,
    join_groups,
    links_between,
    node_names,
    rarest,
    read_sets,
    shared_entries,
    shingles_of,
    similar,
    smallest_ids,
    with_shingles,
)

SKETCH = "doc_id bigint, n_shingles bigint, node bigint, first array<bigint>, second array<bigint>"
# For the first groups a document meets the most central one of its bucket and so many others.
NEIGHBOURS = 4
BUCKET = "key bigint, node bigint, weight bigint, other bigint"


@dataclass(frozen=True)
class NearDuplicates:
    """Shingle length, similarity in percent, minhashes to a band, and the chance to find a pair at the limit."""

    shingle_words: int = 5
    percent: int = 80
    band: int = 2
    recall: float = 0.999

    @property
    def bands(self) -> int:
        """The fewest bands per collection with which a pair at the limit meets with chance ``recall``."""
        together = (self.percent / 100) ** self.band
        return next(m for m in range(1, 200) if (1 - (1 - together) ** m) ** 2 >= self.recall)


def sketch(docs: DataFrame, rules: NearDuplicates) -> DataFrame:
    """Set size, the set's name and both hash collections of every document."""
    bands, size = rules.bands, rules.band
    seeds = ts.mix(np.arange(1, 2 * bands * size + 1, dtype=np.uint64) << np.uint64(20)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in ts.pieces(batch):
                shingles, counts = shingles_of(texts, rules.shingle_words)
                full = np.flatnonzero(counts)
                starts = (np.cumsum(counts) - counts)[full]
                hashes = np.zeros((len(counts), 2 * bands), np.uint64)
                if len(full):
                    for k, seed in enumerate(seeds):
                        # The high half of a product with an odd seed orders shingles anew for each seed.
                        least = np.minimum.reduceat((shingles * seed) >> np.uint64(32), starts)
                        hashes[full, k // size] = ts.mix(hashes[full, k // size] + least + np.uint64(k + 1))
                flat = hashes.view(np.int64)
                ends = pa.array(np.arange(len(counts) + 1, dtype=np.int32) * bands)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id"),
                        pa.array(counts.astype(np.int64)),
                        pa.array(node_names(shingles, counts)),
                        pa.ListArray.from_arrays(ends, pa.array(flat[:, :bands].ravel())),
                        pa.ListArray.from_arrays(ends, pa.array(flat[:, bands:].ravel())),
                    ],
                    ["doc_id", "n_shingles", "node", "first", "second"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, SKETCH)


def _meet(classes: DataFrame) -> DataFrame:
    """All tables' rows: a document under its key, or a pair (node, other) already met in the task.

    Within a task only the most central document of equal keys goes on under the key. The
    others become pairs with it and with a few of each other, under a key that spreads them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            node = batch.column("node").to_numpy()
            first, second = (
                batch.column(x).flatten().to_numpy().view(np.uint64).reshape(len(node), -1) for x in ("first", "second")
            )
            bands = first.shape[1]
            table = ts.mix(np.arange(1, bands * bands + 1, dtype=np.uint64)).reshape(bands, bands)
            weight = batch.column("weight").to_numpy()
            keys = ts.mix((first[:, :, None] + ts.mix(second)[:, None, :] + table).ravel())
            nodes = np.repeat(node, bands * bands)
            weights = np.repeat(weight, bands * bands)
            central = np.lexsort((nodes, -weights, keys))
            shuffled = np.lexsort((ts.mix(nodes.view(np.uint64) ^ keys), keys))
            keys = keys[central]
            heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            centres, centre_weights = nodes[central][heads], weights[central][heads]
            nodes = nodes[shuffled]
            met = [np.stack([nodes, np.repeat(centres, np.diff(heads, append=len(keys)))], 1)]
            for back in range(1, NEIGHBOURS + 1):
                near = keys[back:] == keys[:-back]
                met.append(np.stack([nodes[back:][near], nodes[:-back][near]], 1))
            pairs = np.concatenate(met)
            pairs = np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0)
            spread = ts.mix(pairs[:, 0].astype(np.uint64))
            other = np.append(np.zeros(len(heads), np.int64), pairs[:, 1])
            columns = [
                pa.array(np.append(keys[heads], spread).view(np.int64)),
                pa.array(np.append(centres, pairs[:, 0])),
                pa.array(np.append(centre_weights, np.zeros(len(pairs), np.int64))),
                pa.array(other, mask=np.arange(len(other)) < len(heads)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["key", "node", "weight", "other"])

    hashes = classes.select("node", F.explode(F.concat("first", "second")).alias("hash"))
    shared = hashes.groupBy("hash").agg(F.count("*").alias("documents")).where("documents > 1")
    weights = hashes.join(shared, "hash").groupBy("node").agg(F.sum("documents").alias("weight"))
    # Documents that share no hash meet nobody.
    return classes.join(weights, "node").select("node", "weight", "first", "second").mapInArrow(run, BUCKET)


def _candidates(classes: DataFrame) -> DataFrame:
    """Distinct pairs (node, partner) that meet in some table, with the number of meetings."""
    bucket = Window.partitionBy("key").orderBy(F.col("other").desc_nulls_last(), F.desc("weight"), "node")
    # The window looks only at rows already read, so a large bucket is never held in memory.
    single = F.when(F.col("other").isNull(), F.col("node"))
    near = {f"near_{k}": F.lag(single, k).over(bucket) for k in range(1, NEIGHBOURS + 1)}
    met = _meet(classes).withColumns(near | {"centre": F.first(single, ignorenulls=True).over(bucket)})
    partners = F.when(F.col("other").isNotNull(), F.array("other")).otherwise(F.array("centre", *near))
    return (
        met.select("node", F.explode(F.array_distinct(partners)).alias("partner"))
        .where("partner <> node")
        .groupBy("node", "partner")
        .agg(F.count("*").alias("meetings"))
    )


def _shingle_counts(sets: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = count_by_bits(np.zeros(0, np.uint64))
        for batch in batches:
            counts += count_by_bits(batch.column("shingles").flatten().to_numpy().view(np.uint64))
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["bits", "n"])

    return sets.select("shingles").mapInArrow(run, "bits bigint, n bigint")


def _entries(sets: DataFrame, common: np.ndarray, percent: int) -> DataFrame:
    """Every set's entries in the lists of its rarest shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("shingles")
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            found = rarest(lists.flatten().to_numpy().view(np.uint64), sizes, common, percent)
            yield entry_batch(batch.column("node").to_numpy(), sizes, *found)

    return sets.mapInArrow(run, ENTRIES)


def find_near_copies(docs: DataFrame, rules: NearDuplicates = NearDuplicates()) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (its group's smallest doc_id) and kept."""
    sketches = stored(sketch(docs, rules), "sketches")
    classes = stored(
        sketches.where("n_shingles > 0")
        .groupBy("node")
        .agg(F.min("doc_id").alias("least"), F.first("first").alias("first"), F.first("second").alias("second")),
        "classes",
    )
    candidates = stored(_candidates(classes), "candidates")
    involved = candidates.select(F.explode(F.array("node", "partner")).alias("node")).distinct()
    involved = stored(classes.select("node", "least").join(involved, "node"), "involved")
    sets = stored(read_sets(docs, involved, rules.shingle_words), "texts-of-sets")

    closest = candidates.groupBy("node").agg(F.max_by("partner", F.struct("meetings", -F.col("partner"))).alias("partner"))
    groups = involved.select("node", F.col("node").alias("component"))
    groups = join_groups(groups, similar(closest, sets, rules.shingle_words, rules.percent))
    shingles = with_shingles(sets.withColumnRenamed("text", "shingles"), ["shingles"], rules.shingle_words)
    common = commonness(_shingle_counts(shingles))
    shared = shared_entries(_entries(shingles, common, rules.percent), rules.percent)
    groups = join_groups(groups, links_between(shared, sets, groups, common, rules.shingle_words, rules.percent))
    named = sketches.select("doc_id", "n_shingles", "node").join(smallest_ids(classes, groups), "node", "left")
    # A document without words is a group of its own.
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return named.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.expr("doc_id <=> component_id")
    )


def drop_near_copies(docs: DataFrame, rules: NearDuplicates = NearDuplicates()) -> DataFrame:
    """``docs`` with one document of every group; columns and other rows unchanged."""
    dropped = find_near_copies(docs, rules).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")
