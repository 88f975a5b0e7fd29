"""An exact self-join of documents on the similarity of their word shingles, by size-aware heavy-light.

Two documents link when ``100 * intersection >= percent * union`` of their shingle sets. What is
cheapest depends on the size of a set, so there are two ways:

* *Light*: similar small sets have all but a few shingles in common. Every subset of each size
  that a similar pair needs is enumerated; sets that meet in a subset share it. It is enough to
  link them to the smallest set that has the subset, since that one asks for the least overlap.
* *Heavy*: the number of subsets explodes with the size. Larger sets, and those small ones that
  can be similar to a larger set, are entered in the inverted lists of their rarest shingles,
  and the lists are scanned for links (:mod:`ledgerline.llm.similar_sets`).

The boundary is the greatest size at which the subsets cost no more rows than the lists.

Words are runs of other than ASCII white space, with A-Z lowered; a text of fewer words than a
shingle is one shingle; texts without words (and nulls) have an empty set and link with nothing.
Every row is returned, also those that repeat a doc_id. Rows without a doc_id take part, but give
no group its name. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import textscan as ts
from ledgerline.llm.components import stored
from ledgerline.llm.similar_sets import (
    ENTRIES,
    alike,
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
    smallest_ids,
    with_shingles,
)

SCANNED = "doc_id bigint, n_shingles bigint, node bigint, overlap int, subset bigint, bits bigint, n bigint"
# An entry in a list is written, counted and joined, and leads to comparisons of whole sets.
ENTRY_COST = 8
# With thresholds near 100 % subsets stay cheap for long.
MAX_BOUNDARY = 64


def overlaps(size: int, percent: int) -> list[int]:
    """The numbers of shingles that a set of ``size`` must share with similar sets, by their sizes."""
    partners = range(-(-percent * size // 100), 100 * size // percent + 1)
    return sorted({-(-percent * (size + x) // (100 + percent)) for x in partners})


def boundary(percent: int) -> int:
    """The greatest size of sets whose subsets cost no more than their entries in lists."""
    size = 1
    while size < MAX_BOUNDARY:
        subsets = sum(math.comb(size + 1, x) for x in overlaps(size + 1, percent))
        entries = size + 2 - -(-percent * (size + 1) // 100)
        if subsets > ENTRY_COST * entries:
            break
        size += 1
    return size


def _subsets(shingles: np.ndarray, counts: np.ndarray, largest: int, percent: int) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Row, size and hash of all subsets by which small sets can meet."""
    starts = np.cumsum(counts) - counts
    for size in range(2, largest + 1):
        rows = np.flatnonzero(counts == size)
        if not len(rows):
            continue
        members = ts.mix(shingles[starts[rows][:, None] + np.arange(size)])
        for overlap in overlaps(size, percent):
            left_out = np.array(list(combinations(range(size), size - overlap)), np.int64)
            sums = members.sum(1, dtype=np.uint64)[:, None] - members[:, left_out].sum(2, dtype=np.uint64)
            yield np.repeat(rows, len(left_out)), overlap, ts.mix(sums.ravel())


def _scan(docs: DataFrame, length: int, percent: int, largest: int) -> DataFrame:
    """Three kinds of rows: every document with its set's size and name, subsets of small sets, and shingle counts."""

    def rows(**columns) -> pa.RecordBatch:
        names = {x.split()[0]: pa.int32() if x.endswith(" int") else pa.int64() for x in SCANNED.split(", ")}
        n = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[x], t) if x in columns else pa.nulls(n, t) for x, t in names.items()], list(names)
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = count_by_bits(np.zeros(0, np.uint64))
        for batch in batches:
            for piece, texts in ts.pieces(batch):
                shingles, counts = shingles_of(texts, length)
                nodes = node_names(shingles, counts)
                total += count_by_bits(shingles)
                yield rows(doc_id=piece.column("doc_id").cast(pa.int64()), n_shingles=counts, node=nodes)
                for row, overlap, subset in _subsets(shingles, counts, largest, percent):
                    yield rows(
                        n_shingles=counts[row], node=nodes[row], overlap=np.full(len(row), overlap), subset=subset.view(np.int64)
                    )
        found = np.flatnonzero(total)
        yield rows(bits=found, n=total[found])

    return docs.select("doc_id", "text").mapInArrow(run, SCANNED)


def _small_links(subsets: DataFrame, percent: int) -> DataFrame:
    """Links (left, right) of small sets to the smallest one that has the same subset."""
    met = subsets.groupBy("overlap", "subset").agg(
        F.min(F.struct("n_shingles", "node")).alias("smallest"), F.max("node").alias("high"), F.min("node").alias("low")
    )
    met = met.where("low < high").select("overlap", "subset", "smallest.*").toDF("overlap", "subset", "size", "right")
    return (
        subsets.join(met, ["overlap", "subset"])
        .where(f"node <> right AND {100 + percent} * overlap >= {percent} * (n_shingles + size)")
        .select(F.col("node").alias("left"), "right")
        .distinct()
    )


def _entries(docs: DataFrame, common: np.ndarray, length: int, percent: int, smallest: int) -> DataFrame:
    """Entries of all sets of at least ``smallest`` shingles in the lists of their rarest ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in ts.pieces(batch):
                shingles, counts = shingles_of(texts, length)
                nodes = node_names(shingles, counts)
                # Copies in one piece are entered once.
                again, _ = ts.repeats(nodes)
                use = (counts >= smallest) & ~again
                shingles, counts = shingles[np.repeat(use, counts)], counts[use]
                yield entry_batch(nodes[use], counts, *rarest(shingles, counts, common, percent))

    return docs.select("text").mapInArrow(run, ENTRIES)


def join_similar(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest doc_id reachable by links."""
    largest = boundary(percent)
    scanned = stored(_scan(docs, shingle_words, percent, largest), "scanned-sets")
    found = scanned.where("subset IS NULL AND bits IS NULL").select("doc_id", "n_shingles", "node")
    classes = found.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("least"))
    common = commonness(scanned.where("bits IS NOT NULL"))

    smallest = -(-percent * (largest + 1) // 100)
    shared = shared_entries(_entries(docs, common, shingle_words, percent, smallest), percent)
    small = stored(_small_links(scanned.where("subset IS NOT NULL"), percent), "small-links")

    # Most copies join their group through the set that comes first in the longest of their lists.
    lists = shared.groupBy("shingle").agg(
        F.count("*").alias("n"), F.min_by("node", F.expr("struct(size - rest, node)")).alias("partner")
    )
    nearest = stored(
        shared.join(lists, "shingle").groupBy("node").agg(F.max_by("partner", F.expr("struct(n, rest)")).alias("partner")),
        "nearest-sets",
    )
    # Texts are large: each is read with its partner's name, and only partners move a second time.
    partners = nearest.where("node <> partner").select(F.col("partner").alias("node"), F.lit(True).alias("central")).distinct()
    involved = classes.join(nearest, "node").join(partners, "node", "left")
    sets = stored(read_sets(docs, involved, shingle_words), "texts-of-sets")
    central = sets.where("central").select(F.col("node").alias("partner"), F.col("text").alias("b"))
    own = sets.where("node <> partner").select("node", "partner", F.col("text").alias("a"))
    compared = with_shingles(own.join(central, "partner"), ["a", "b"], shingle_words)
    links = small.unionByName(alike(compared, percent))
    nodes = nearest.select("node").unionByName(small.select(F.explode(F.array("left", "right")).alias("node"))).distinct()
    groups = join_groups(nodes.select("node", F.col("node").alias("component")), links)
    groups = join_groups(groups, links_between(shared, sets, groups, common, shingle_words, percent))
    named = found.join(smallest_ids(classes, groups), "node", "left")
    # A document without words is a group of its own.
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return named.select("doc_id", "n_shingles", component.alias("component_id"))
