"""Finding every link between similar sets of word shingles without comparing large groups pair by pair.

Two sets are similar when ``100 * intersection >= percent * union``. Sets are compared through
inverted lists of their *rarest* shingles: similar sets share at least one of these. Most lists
are short, and the sets in them are compared directly. A long list usually holds many edited
copies of one text. Its sets are compared with a *pivot* instead, one central set of the list:

* Sets similar to the pivot are linked to it, which joins them all.
* Any other similar pair of the list must differ from the pivot in the same places. With
  ``cost = 100 * shingles of the pivot that the set lacks + percent * shingles that only the set
  has``, two sets are similar exactly when they share ``(cost + cost' - (100 - percent) * |pivot|)
  / (100 + percent)`` or more of their differences. Differences are few and mostly a set's own, so
  lists of them, again of the rarest, are short where the shingles' lists are long.
* A set that has little in common with the pivot differs from it in nearly all its shingles. It is
  entered under few of them: only those that follow the shingle by which it came into the list, as
  rarer ones are in lists of their own, and only while enough others follow for a similar set.

So the rows made grow with the sets, not with the square of a group, and no link between
groups is missed. A set is named by a hash of its content, equal sets are one node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import textscan as ts
from ledgerline.llm.components import connected_components, stored

# In lists of up to so many sets all pairs are compared.
SHORT_LIST = 10
# Shingles are counted by so many leading bits of their hash: a table of fixed size for any corpus.
COUNTED_BITS = 18
SHIFT = np.uint64(64 - COUNTED_BITS)

ENTRIES = "shingle bigint, node bigint, size int, rest int"
DIFFERENCES = (
    "node bigint, component bigint, pivot bigint, near boolean, cost bigint, allowed bigint, "
    "shingle bigint, rest int, narrow boolean"
)


def shingles_of(texts: ts.Texts, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all documents on end, and how many each has.

    A-Z are lowered. A text of fewer words than ``length`` is one shingle.
    """
    words = ts.words_of(texts)
    hashes = ts.span_hashes(ts.BYTE_CODES[ts.LOWER[texts.data]], words.starts, words.ends)
    shingles, at = ts.window_hashes(hashes, words.first, length)
    document = words.document[at]
    short = np.flatnonzero((words.counts > 0) & (words.counts < length))
    if len(short):
        whole = ts.span_hashes(hashes, words.first[short], words.first[short + 1])
        place = np.searchsorted(document, short)
        shingles, document = np.insert(shingles, place, whole), np.insert(document, place, short)
    again, _ = ts.repeats(ts.within(shingles, document))
    return shingles[~again], np.bincount(document[~again], minlength=len(words.counts))


def node_names(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A hash of every set's content, whatever the order of its shingles; 0 for empty sets."""
    names = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if len(full):
        starts = (np.cumsum(counts) - counts)[full]
        other = np.add.reduceat(ts.mix(shingles + np.uint64(1)), starts)
        names[full] = ts.mix(np.add.reduceat(shingles, starts) ^ ts.mix(other))
    return names.view(np.int64)


def read_sets(docs: DataFrame, nodes: DataFrame, length: int) -> DataFrame:
    """A text of each of ``nodes`` (node, least: a doc_id that has this set), with their other columns.

    Hashes of a text's shingles take several times its room and cannot be compressed, so texts are
    what is stored and moved; :func:`with_shingles` makes sets of them where they are compared.
    """
    kept = [x for x in nodes.columns if x != "least"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in ts.pieces(batch):
                shingles, counts = shingles_of(texts, length)
                # Another text under the same doc_id has another name.
                own = rows.column("node").to_numpy() == node_names(shingles, counts)
                yield rows.filter(pa.array(own))

    # The nodes grow with the corpus, so they are never broadcast on an estimate of their size.
    texts = docs.select("doc_id", "text").join(nodes.hint("merge"), F.expr("doc_id <=> least"))
    types = dict(nodes.dtypes)
    return texts.select(*kept, "text").mapInArrow(run, ", ".join(f"{x} {types[x]}" for x in kept) + ", text string")


def with_shingles(frame: DataFrame, columns: list[str], length: int) -> DataFrame:
    """``frame`` with the texts in ``columns`` replaced by their sets of shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _ in ts.pieces(batch, columns[0]):
                made = []
                for name in rows.schema.names:
                    column = rows.column(name)
                    if name in columns:
                        shingles, counts = shingles_of(ts.texts_of(column), length)
                        ends = pa.array(np.append(0, np.cumsum(counts)).astype(np.int32))
                        column = pa.ListArray.from_arrays(ends, pa.array(shingles.view(np.int64)))
                    made.append(column)
                yield pa.RecordBatch.from_arrays(made, rows.schema.names)

    types = [(x, "array<bigint>" if x in columns else t) for x, t in frame.dtypes]
    return frame.mapInArrow(run, ", ".join(f"{x} {t}" for x, t in types))


def count_by_bits(shingles: np.ndarray) -> np.ndarray:
    return np.bincount((shingles >> SHIFT).astype(np.int64), minlength=1 << COUNTED_BITS)


def commonness(counted: DataFrame) -> np.ndarray:
    """How common the shingles of each value of the counted bits are.

    ``counted`` has (bits, n). Any order that is the same for all sets finds all links; this one
    puts rare shingles first. Counts are not rounded: many shingles share each value, and what a
    common one adds to them is a small part.
    """
    found = counted.groupBy("bits").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNTED_BITS, np.int64)
    counts[found.column("bits").to_numpy()] = found.column("n").to_numpy()
    return counts


def rarest(shingles: np.ndarray, sizes: np.ndarray, common: np.ndarray, percent: int) -> tuple[np.ndarray, ...]:
    """Row, shingle and rest of each set's rarest shingles, as many as make sure that similar sets share one.

    A similar set holds at least ``percent`` of the set, so it cannot miss all of the others and
    one more. ``rest`` is how many shingles of the set come at this place of the order or later.
    """
    row = np.repeat(np.arange(len(sizes)), sizes)
    shingles = shingles[np.lexsort((shingles, common[(shingles >> SHIFT).astype(np.int64)], row))]
    rest = np.cumsum(sizes)[row] - np.arange(len(row))
    rare = rest >= -(-percent * sizes // 100)[row]
    return row[rare], shingles[rare], rest[rare]


def entry_batch(nodes: np.ndarray, sizes: np.ndarray, row: np.ndarray, shingles: np.ndarray, rest: np.ndarray) -> pa.RecordBatch:
    columns = [shingles.view(np.int64), nodes[row], sizes[row].astype(np.int32), rest.astype(np.int32)]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["shingle", "node", "size", "rest"])


def _first(percent: int) -> str:
    """Whether a list is needed for the smaller of two similar sets.

    Where a shingle is the first that two sets share, they have no more in common than what
    follows it, so the smaller set (or one of equal sets) needs even fewer of its rarest.
    """
    return f"rest * {100 + percent} >= {2 * percent} * size"


def shared_entries(entries: DataFrame, percent: int) -> DataFrame:
    """The entries of lists that hold different sets."""
    lists = (
        entries.groupBy("shingle")
        .agg(F.min("node").alias("low"), F.max("node").alias("high"), F.max(F.expr(_first(percent))).alias("first"))
        .where("low < high AND first")
    )
    return stored(entries.join(lists.select("shingle"), "shingle").distinct(), "shared-shingles")


def alike(compared: DataFrame, percent: int) -> DataFrame:
    """The pairs (node, partner) whose sets a and b are similar, as links (left, right)."""
    common = F.size(F.array_intersect("a", "b"))
    union = F.size("a") + F.size("b") - common
    smaller, larger = F.least(F.size("a"), F.size("b")), F.greatest(F.size("a"), F.size("b"))
    return (
        compared.where(100 * smaller >= percent * larger)
        .where(100 * common >= percent * union)
        .select(F.col("node").alias("left"), F.col("partner").alias("right"))
    )


def with_sets(pairs: DataFrame, sets: DataFrame, partner: str, length: int) -> DataFrame:
    """``pairs`` (node, ``partner``) with the shingles a and b of both.

    Texts are large, so those that are nobody's partner are left out before they move.
    """
    sets = sets.select("node", "text")
    partners = sets.join(pairs.select(F.col(partner).alias("node")).distinct(), "node", "left_semi")
    texts = pairs.join(sets.toDF("node", "a"), "node").join(partners.toDF(partner, "b"), partner)
    return with_shingles(texts, ["a", "b"], length)


def similar(pairs: DataFrame, sets: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs (node, partner) whose full sets are similar, as links (left, right)."""
    return alike(with_sets(pairs, sets, "partner", length), percent)


def _differences(pairs: DataFrame, common: np.ndarray, percent: int) -> DataFrame:
    """How each set (a) differs from its pivot (b): its rarest differences, as many as similar sets must share one.

    A pair that the pivot does not join holds a set that is not near it. ``narrow`` marks what
    is enough for comparisons with such sets; sets that are not near give more, for those with
    near ones. A near set without such differences has one row, without a shingle.

    ``since`` is a set's rarest shingle by which it can meet others here. Whatever two sets share
    before it, they meet by that in another list.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sides = []
            for name in ("a", "b"):
                column = batch.column(name)
                sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
                sides.append((column.flatten().to_numpy().view(np.uint64), sizes))
            (own, own_sizes), (pivot, pivot_sizes) = sides
            n = batch.num_rows
            row = np.append(np.repeat(np.arange(n), own_sizes), np.repeat(np.arange(n), pivot_sizes))
            lacks = np.arange(len(row)) >= len(own)
            shingles = np.append(own, pivot)
            order = np.lexsort((shingles, row))
            row, lacks, shingles = row[order], lacks[order], shingles[order]
            twice = np.zeros(len(row) + 1, bool)
            twice[1:-1] = (row[1:] == row[:-1]) & (shingles[1:] == shingles[:-1])
            alone = ~(twice[1:] | twice[:-1])
            row, lacks, shingles = row[alone], lacks[alone], shingles[alone]
            sizes = np.bincount(row, minlength=n)
            missing = np.bincount(row[lacks], minlength=n)
            cost = 100 * missing + percent * (sizes - missing)
            allowed = (100 - percent) * pivot_sizes
            near = cost <= allowed
            rarity = common[(shingles >> SHIFT).astype(np.int64)]
            order = np.lexsort((shingles, rarity, lacks, row))
            row, shingles, lacks, rarity = row[order], shingles[order], lacks[order], rarity[order]
            rest = np.cumsum(sizes)[row] - np.arange(len(row))
            narrow = rest >= (cost // (100 + percent) + 1)[row]
            # A similar set pays for what both lack or have: this must make up for what the cost is above the allowed.
            lacked = np.minimum(rest, missing[row])
            enough = 100 * (rest - lacked) + percent * lacked >= (cost - allowed)[row]
            since = batch.column("since").to_numpy().view(np.uint64)
            since, met = since[row], common[(since >> SHIFT).astype(np.int64)][row]
            before = ~lacks & ((rarity < met) | ((rarity == met) & (shingles < since)))
            take = ~before & np.where(near[row], narrow, enough)
            row, shingles, rest, narrow = row[take], shingles[take], rest[take], narrow[take]
            bare = np.setdiff1d(np.flatnonzero(near), row)
            row = np.append(row, bare)
            known = np.arange(len(row)) >= len(shingles)
            fill = np.zeros(len(bare), np.int64)
            columns = [batch.column(x).take(pa.array(row)) for x in ("node", "component", "pivot")]
            columns += [pa.array(x[row]) for x in (near, cost, allowed)]
            columns += [
                pa.array(np.append(shingles.view(np.int64), fill), mask=known),
                pa.array(np.append(rest, fill).astype(np.int32)),
                pa.array(np.append(narrow, fill > 0)),
            ]
            yield pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in DIFFERENCES.split(", ")])

    return pairs.select("node", "component", "pivot", "since", "a", "b").mapInArrow(run, DIFFERENCES)


def links_between(
    shared: DataFrame, sets: DataFrame, groups: DataFrame, common: np.ndarray, length: int, percent: int
) -> DataFrame:
    """Links (left, right) that join all ``groups`` (node, component) between which any sets are similar."""
    tagged = shared.join(groups, "node").withColumn("first", F.expr(_first(percent)))
    lists = (
        tagged.groupBy("shingle")
        .agg(
            F.count("*").alias("n"),
            F.min("component").alias("low"),
            F.max("component").alias("high"),
            F.max("first").alias("needed"),
            # The set that has the fewest rarer shingles than this one is closest to what the list has in common.
            F.min_by(F.struct("node", "component"), F.expr("struct(size - rest, node)")).alias("centre"),
        )
        .where("low < high AND needed")
        .select("shingle", "n", "centre.*")
    )
    lists = stored(lists, "shingle-lists")
    # Lists of the same copies get the same pivot.
    pivots = (
        lists.where(f"n > {SHORT_LIST}")
        .groupBy("component", "node")
        .agg(F.sum("n").alias("n"))
        .groupBy("component")
        .agg(F.max_by("node", F.struct("n", "node")).alias("pivot"))
    )
    lists = lists.drop("node").join(pivots, "component", "left").select("shingle", "n", "pivot")
    met = stored(tagged.join(lists, "shingle"), "met-sets")

    short = met.where(f"n <= {SHORT_LIST}")
    other = short.select("shingle", *[F.col(x).alias(f"other_{x}") for x in ("node", "size", "rest", "component")])
    enough = f"least(rest, other_rest) * {100 + percent} >= {percent} * (size + other_size)"
    pairs = short.where("first").join(other, "shingle").where("component <> other_component AND size <= other_size").where(enough)

    long = met.where(f"n > {SHORT_LIST}").groupBy("node", "component", "pivot").agg(F.max_by("shingle", "rest").alias("since"))
    # Stored first, so that Spark knows whether they are few and the sets can stay where they are.
    long = stored(long, "pivots")
    compared = stored(_differences(with_sets(long, sets, "pivot", length), common, percent), "differences")
    joined = compared.where("near AND node <> pivot").select(F.col("node").alias("left"), F.col("pivot").alias("right")).distinct()
    other = compared.where("narrow").select(
        "pivot", "shingle", *[F.col(x).alias(f"other_{x}") for x in ("node", "component", "cost", "rest")]
    )
    enough = f"least(rest, other_rest) * {100 + percent} >= cost + other_cost - allowed"
    apart = compared.where("NOT near").join(other, ["pivot", "shingle"]).where("component <> other_component").where(enough)

    ends = [F.least("node", "other_node").alias("node"), F.greatest("node", "other_node").alias("partner")]
    pairs = stored(pairs.select(ends).unionByName(apart.select(ends)).distinct(), "close-pairs")
    return joined.unionByName(similar(pairs, sets, length, percent))


def join_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (node, component) after ``links`` have made some of them one."""
    ends = (
        links.join(groups.toDF("left", "a"), "left")
        .join(groups.toDF("right", "b"), "right")
        .select(F.col("a").alias("left"), F.col("b").alias("right"))
    )
    merged = connected_components(ends).toDF("component", "whole")
    return stored(
        groups.join(merged, "component", "left").select("node", F.coalesce("whole", "component").alias("component")), "groups"
    )


def smallest_ids(classes: DataFrame, groups: DataFrame) -> DataFrame:
    """(node, component_id) with the smallest doc_id of each node's group; ``classes`` has (node, least)."""
    grouped = classes.join(groups, "node", "left").select("node", "least", F.coalesce("component", "node").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    return grouped.join(smallest, "component").select("node", "component_id")
