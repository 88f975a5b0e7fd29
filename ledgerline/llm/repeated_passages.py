"""Removal of passages that an earlier document already has, by prefix-partitioned suffix trees.

Every word position starts a suffix of its document. Suffixes that share their first
``window`` words lie under one deep internal node of the suffix tree of all documents; the
smallest doc_id under that node keeps the passage, and the words it covers are removed
elsewhere. The tree is never built as a whole:

1. *Prefixes.* A suffix's prefix ends at the k-word group with the smallest hash among those
   within its first ``window`` words. It is as long as the words make it, equal suffixes have
   equal prefixes, and neighbouring suffixes mostly share theirs, so a document has few.
   Prefixes of one document alone head no deep node and are left out.
2. *Subtrees.* The suffixes of each remaining prefix are told apart by all of their first
   ``window`` words. Only nodes at that depth matter, so a subtree is the table of its deep
   nodes with the smallest and greatest doc_id below. These are combined before the shuffle:
   a passage that every document has needs no task of its own.
3. *Removal.* Suffixes below a node whose smallest doc_id is smaller than their own mark
   their words.

Documents that repeat an earlier one word for word lose all words at once and take no part
in the tree. Words are runs of other than ASCII white space, compared as they are. Null and
empty texts have no words; documents shorter than the window keep all of theirs. Rows that
share a doc_id never remove words from each other. A null doc_id orders before all others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import textscan as ts
from ledgerline.llm.components import stored

# Words of the groups that end a prefix; passages of ``window`` words hold window - GROUP + 1 of them.
GROUP = 20


def _prefixes(hashes: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Prefix, depth label and first word of every suffix of at least ``window`` words."""
    labels, starts = ts.window_hashes(hashes, first, window)
    if not len(starts):
        return labels, labels, starts
    least = ts.span_hashes(hashes, np.arange(len(hashes) - GROUP + 1), np.arange(GROUP, len(hashes) + 1))
    # Running minimum over the groups of a window, by doubling.
    span, reach = 1, window - GROUP + 1
    while span < reach:
        step = min(span, reach - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    return least[starts], labels, starts


def _scan(docs: DataFrame, window: int) -> DataFrame:
    """Word count, SHA-256 of the single-spaced words and distinct prefixes of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in ts.pieces(batch):
                words = ts.words_of(texts)
                joined = ts.single_spaced(texts, words, np.arange(len(words.starts)))
                hashes = ts.span_hashes(ts.BYTE_CODES[texts.data], words.starts, words.ends)
                prefixes, _, starts = _prefixes(hashes, words.first, window)
                document = words.document[starts]
                again, _ = ts.repeats(ts.within(prefixes, document))
                counts = np.bincount(document[~again], minlength=rows.num_rows)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pa.array(prefixes[~again].view(np.int64))
                )
                columns = [
                    rows.column("doc_id"),
                    pa.array(words.counts),
                    pa.array([hashlib.sha256(x).hexdigest() for x in joined]),
                    lists,
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "sha256", "prefixes"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_words bigint, sha256 string, prefixes array<bigint>"
    )


def _suffixes(texts_with_prefixes: DataFrame, window: int) -> DataFrame:
    """(text_id, doc_id, prefix, label, at) of every suffix whose prefix is among the row's shared ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in ts.pieces(batch):
                words = ts.words_of(texts)
                hashes = ts.span_hashes(ts.BYTE_CODES[texts.data], words.starts, words.ends)
                prefixes, labels, starts = _prefixes(hashes, words.first, window)
                document = words.document[starts]
                shared = rows.column("shared")
                owner = np.repeat(np.arange(rows.num_rows), shared.value_lengths().to_numpy(zero_copy_only=False))
                wanted = ts.within(shared.flatten().to_numpy().view(np.uint64), owner)
                found = np.isin(ts.within(prefixes, document), wanted)
                # Prefix and label together make a node's name of 128 bits.
                columns = [
                    rows.column("text_id").take(pa.array(document[found])),
                    rows.column("doc_id").take(pa.array(document[found])),
                    pa.array(prefixes[found].view(np.int64)),
                    pa.array(labels[found].view(np.int64)),
                    pa.array((starts - words.first[document])[found].astype(np.int32)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["text_id", "doc_id", "prefix", "label", "at"])

    return texts_with_prefixes.mapInArrow(
        run, "text_id bigint, doc_id bigint, prefix bigint, label bigint, at int"
    )


def _cut(texts_with_places: DataFrame, window: int) -> DataFrame:
    """The texts without the words that the windows beginning at ``places`` cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in ts.pieces(batch):
                words = ts.words_of(texts)
                places = rows.column("places")
                sizes = places.value_lengths().to_numpy(zero_copy_only=False)
                starts = places.flatten().to_numpy() + np.repeat(words.first[:-1], sizes)
                removed = ts.covered(starts, window, len(words.starts))
                whole = ts.single_spaced(texts, words, np.arange(len(words.starts)))
                joined = ts.single_spaced(texts, words, np.flatnonzero(~removed))
                columns = [
                    rows.column("doc_id"),
                    pa.array([hashlib.sha256(x).hexdigest() for x in whole]),
                    pa.array(ts.sums_between(removed, words.first)),
                    pa.array([hashlib.sha256(x).hexdigest() for x in joined]),
                    pa.array([x.decode("utf-8", "replace") for x in joined]),
                ]
                names = ["doc_id", "sha256", "n_removed", "kept_sha256", "kept_text"]
                yield pa.RecordBatch.from_arrays(columns, names)

    return texts_with_places.mapInArrow(
        run, "doc_id bigint, sha256 string, n_removed bigint, kept_sha256 string, kept_text string"
    )


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_sha256 and kept_text.

    ``kept_text`` holds the words left, joined by single spaces, of documents that lose some
    but not all of them; it is null where nothing was removed and empty where nothing is left.
    """
    docs = docs.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("doc_id"), "text")
    scanned = stored(_scan(docs, window), "passage-prefixes")
    first = scanned.groupBy("sha256").agg(F.min("doc_id").alias("original"))
    marked = scanned.drop("prefixes").join(first, "sha256")

    # Copies hold the same prefixes as their original, so they are taken out of the counts.
    originals = scanned.where(F.size("prefixes") > 0).join(
        first.toDF("sha256", "doc_id"), ["sha256", "doc_id"], "left_semi"
    )
    heads = originals.select("doc_id", F.explode("prefixes").alias("prefix"))
    shared = (
        heads.groupBy("prefix")
        .agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("greatest"))
        .where("least < greatest")
    )
    suspects = heads.join(shared.select("prefix"), "prefix").groupBy("doc_id").agg(F.collect_set("prefix").alias("shared"))
    texts = docs.join(suspects, "doc_id").withColumn("text_id", F.monotonically_increasing_id())
    texts = stored(texts, "suspect-texts")
    suffixes = stored(_suffixes(texts, window), "suffixes")
    nodes = (
        suffixes.groupBy("prefix", "label")
        .agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("greatest"))
        .where("least < greatest")
        .drop("greatest")
    )
    places = (
        suffixes.join(nodes, ["prefix", "label"])
        .where("doc_id > least")
        .groupBy("text_id")
        .agg(F.sort_array(F.collect_list("at")).alias("places"))
    )
    # Rows that repeat a doc_id and text are cut alike.
    cut = _cut(texts.drop("shared").join(places, "text_id"), window).dropDuplicates(["doc_id", "sha256"])

    whole_copy = (F.col("doc_id") > F.col("original")) & (F.col("n_words") >= window)
    empty = hashlib.sha256(b"").hexdigest()
    return marked.join(cut, ["doc_id", "sha256"], "left").select(
        F.when(F.col("doc_id") != -(2**63), F.col("doc_id")).alias("doc_id"),
        "n_words",
        F.when(whole_copy, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(whole_copy, empty).otherwise(F.coalesce("kept_sha256", "sha256")).alias("kept_sha256"),
        F.when(whole_copy, "").otherwise(F.col("kept_text")).alias("kept_text"),
    )
