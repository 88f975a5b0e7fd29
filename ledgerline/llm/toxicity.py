"""Toxicity by multiple-instance learning: documents are labelled, sentences are judged.

A document is toxic when at least one of its sentences is. Every sentence gets a probability
from the words it holds, and a document's score is their noisy-or, ``1 - prod(1 - p)``. The
word weights are fitted through the noisy-or to the labels of whole documents, so the model
also tells which sentence gave rise to a score.

Training takes a bounded sample of labelled documents (``max_documents``); scoring reads every
text whole. Sentences end at ``.``, ``!``, ``?`` or a line feed. Words are compared without
case and outer punctuation. A null or empty text has no sentence and gets the score of one
empty sentence; repeated rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import textscan as ts
from ledgerline.llm.components import stored

PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[list(b""".,;:!?"'()[]{}<>*#$%&|-_/""")] = True
STOPS = np.zeros(256, bool)
STOPS[list(b".!?")] = True

RESULT = "doc_id bigint, score double, worst_score double, worst_start bigint, worst_sentence string"


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted word hashes, their weights, and the weight that every sentence has."""

    words: np.ndarray
    weights: np.ndarray
    base: float


def _sentences(texts: ts.Texts) -> tuple[ts.Words, np.ndarray, np.ndarray]:
    """Words, their hashes without case and outer punctuation, and the sentence of each (counted on)."""
    words = ts.words_of(texts)
    starts, ends = words.starts.copy(), words.ends.copy()
    for _ in range(4):
        more = ends - starts > 1
        ends -= more & PUNCTUATION[texts.data[ends - 1]]
        more = ends - starts > 1
        starts += more & PUNCTUATION[texts.data[starts]]
    hashes = ts.span_hashes(ts.BYTE_CODES[ts.LOWER[texts.data]], starts, ends)
    feeds = np.append(0, np.cumsum(texts.data == 10))
    breaks = np.ones(len(hashes), bool)
    breaks[1:] = (
        STOPS[texts.data[words.ends[:-1] - 1]]
        | (feeds[words.starts[1:]] > feeds[words.ends[:-1]])
        | (words.document[1:] != words.document[:-1])
    )
    return words, hashes, np.cumsum(breaks) - 1


def _word_counts(sample: DataFrame) -> DataFrame:
    """In how many documents, and in how many toxic ones, every word occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in ts.pieces(batch):
                words, hashes, _ = _sentences(texts)
                again, _ = ts.repeats(ts.within(hashes, words.document))
                toxic = rows.column("toxic").take(pa.array(words.document[~again]))
                yield pa.RecordBatch.from_arrays([pa.array(hashes[~again].view(np.int64)), toxic], ["word", "toxic"])

    held = sample.select("text", "toxic").mapInArrow(run, "word bigint, toxic double")
    return held.groupBy("word").agg(F.count("*").alias("documents"), F.sum("toxic").alias("bad"))


def _telling_sentences(sample: DataFrame, telling: np.ndarray) -> DataFrame:
    """Per document: its label, the telling words of its sentences, and how many sentences have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in ts.pieces(batch):
                words, hashes, number = _sentences(texts)
                place = np.searchsorted(telling, hashes)
                use = np.flatnonzero(np.append(telling, np.uint64(0))[place] == hashes)
                n = rows.num_rows
                owner = words.document[np.flatnonzero(np.diff(number, prepend=-1))]
                kept = np.unique(number[use])
                plain = np.bincount(owner, minlength=n) - np.bincount(owner[kept], minlength=n)
                ends = pa.array(np.append(0, np.cumsum(np.bincount(words.document[use], minlength=n))).astype(np.int32))
                lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (place[use], np.searchsorted(kept, number[use]))]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("toxic"), pa.array(plain), *lists], ["toxic", "plain", "words", "sentences"]
                )

    return sample.select("text", "toxic").mapInArrow(
        run, "toxic double, plain bigint, words array<int>, sentences array<int>"
    )


def fit(labelled: DataFrame, max_documents: int = 8_000, rounds: int = 300) -> ToxicityModel:
    """Fit on at most ``max_documents`` rows of (doc_id, text, toxic), chosen by a hash of doc_id.

    Texts stay with the executors: the driver gets the telling words of each sentence only.
    """
    sample = labelled.where("toxic IS NOT NULL").orderBy(F.xxhash64("doc_id")).limit(max_documents)
    sample = stored(sample.select("doc_id", "text", F.col("toxic").cast("double").alias("toxic")).repartition("doc_id"), "labelled")
    size = sample.agg(F.count("*").alias("n"), F.avg("toxic").alias("rate")).first()
    if not size.n:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -3.0)

    # Words that toxic and clean documents hold about equally often say nothing: leave them out.
    surprise = (F.col("bad") - F.col("documents") * size.rate) / F.sqrt(
        F.col("documents") * (size.rate * (1 - size.rate)) + 1e-9
    )
    found = _word_counts(sample).where((F.col("documents") >= 5) & (F.abs(surprise) >= 4)).select("word").toArrow()
    telling = np.sort(found.column("word").to_numpy().view(np.uint64))

    rows = _telling_sentences(sample, telling).toArrow().combine_chunks()
    toxic, plain = rows.column("toxic").to_numpy(), rows.column("plain").to_numpy()
    lists = [rows.column(x).combine_chunks() for x in ("words", "sentences")]
    feature, sentence = (x.flatten().to_numpy() for x in lists)
    row = np.repeat(np.arange(len(toxic)), lists[0].value_lengths().to_numpy(zero_copy_only=False))
    heads = np.ones(len(row), bool)
    heads[1:] = (row[1:] != row[:-1]) | (sentence[1:] != sentence[:-1])
    at, owner = np.cumsum(heads) - 1, row[heads]

    weights, base = np.zeros(len(telling)), -6.0
    speed, speed_base = np.full(len(telling), 1e-6), 1e-6
    for _ in range(rounds):
        logit = base + np.bincount(at, weights=weights[feature], minlength=len(owner))
        total = np.bincount(owner, weights=np.logaddexp(0, logit), minlength=len(toxic)) + plain * np.logaddexp(0, base)
        pull = 1 - toxic / -np.expm1(-np.maximum(total, 1e-9))
        slope = pull[owner] / (1 + np.exp(-logit))
        slope_base = slope.sum() + (pull * plain).sum() / (1 + np.exp(-base))
        change = np.bincount(feature, weights=slope[at], minlength=len(telling)) + 0.05 * weights
        speed += change**2
        speed_base += slope_base**2
        weights -= 0.5 * change / np.sqrt(speed)
        base -= 0.5 * slope_base / np.sqrt(speed_base)
    return ToxicityModel(telling, weights, float(base))


def _judge(texts: ts.Texts, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str | None]]:
    """Each document's score, and its likeliest sentence: probability (-1 if none), first word and text."""
    words, hashes, number = _sentences(texts)
    n = len(words.counts)
    at = np.searchsorted(model.words, hashes)
    known = np.append(model.words, np.uint64(0))[at] == hashes
    logit = model.base + np.bincount(number, weights=np.where(known, np.append(model.weights, 0.0)[at], 0.0))
    heads = np.flatnonzero(np.diff(number, prepend=-1))
    tails = np.append(heads[1:], len(number)) - 1
    owner = words.document[heads]
    total = np.bincount(owner, weights=np.logaddexp(0, logit), minlength=n)
    total[words.counts == 0] = np.logaddexp(0, model.base)

    # The earliest of equally likely sentences.
    order = np.lexsort((heads, -logit, owner))
    top = order[np.flatnonzero(np.diff(owner[order], prepend=-1))]
    chance, start = np.full(n, -1.0), np.zeros(n, np.int64)
    chance[owner[top]] = 1 / (1 + np.exp(-logit[top]))
    start[owner[top]] = heads[top] - words.first[owner[top]]
    sentences: list[str | None] = [None] * n
    for k in top[logit[top] > 0].tolist():
        sentences[owner[k]] = (
            texts.data[words.starts[heads[k]] : words.ends[tails[k]]].tobytes().decode("utf-8", "replace")
        )
    return -np.expm1(-total), chance, start, sentences


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score, and the likeliest sentence: its score, first word, and text if it is likely toxic."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in ts.pieces(batch):
                scores, chance, start, sentences = _judge(texts, model)
                none = chance < 0
                columns = [pa.array(scores), pa.array(chance, mask=none), pa.array(start, mask=none)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), *columns, pa.array(sentences, pa.string())],
                    ["doc_id", "score", "worst_score", "worst_start", "worst_sentence"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, RESULT)


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``limit``, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in ts.pieces(batch):
                yield rows.filter(pa.array(_judge(texts, model)[0] < limit))

    return docs.mapInArrow(run, docs.schema)
