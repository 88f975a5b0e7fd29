"""Text quality by a generalised additive model with pairwise interactions.

Each document is described by a few shares and counts. The model is a sum of lookup tables:
one per feature, and one per pair of features that together explain what the single tables
leave over. Shallow trees on binned features are boosted in turn, feature after feature with
a small step, and each tree is added to its table, so scoring is a few array additions and
every table can be read.

Training takes the features of a bounded sample of labelled documents (``max_documents``);
scoring reads every text whole. Null and empty texts have the features of no words and get a
score like any other; repeated rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import textscan as ts

BINS = 24
FEATURES = (
    "log_words",
    "word_length",
    "symbol_share",
    "upper_share",
    "digit_share",
    "separator_share",
    "stop_share",
    "same_word_share",
    "repeat_share",
    "words_per_line",
)


def _class(characters: bytes) -> np.ndarray:
    marks = np.zeros(256, bool)
    marks[list(characters)] = True
    return marks


SYMBOL, UPPER, DIGIT = _class(b"#*$%&<>~^\\="), _class(bytes(range(65, 91))), _class(b"0123456789")
SEPARATOR, STOP = _class(b"|>"), _class(b".!?,;:")


def features_of(texts: ts.Texts) -> np.ndarray:
    """One row of :data:`FEATURES` per document."""
    words, data = ts.words_of(texts), texts.data
    count = np.maximum(words.counts, 1)
    hashes = ts.span_hashes(ts.BYTE_CODES[data], words.starts, words.ends)
    echo = np.append(False, hashes[1:] == hashes[:-1])[: len(hashes)]
    phrases, at = ts.window_hashes(hashes, words.first, 3)
    again, _ = ts.repeats(ts.within(phrases, words.document[at]))
    size = np.maximum(texts.per_document(~ts.SPACE[data]), 1)
    share = lambda kind: texts.per_document(kind[data]) / size
    return np.stack(
        [
            np.log1p(words.counts),
            size / count,
            share(SYMBOL),
            share(UPPER),
            share(DIGIT),
            texts.per_document(SEPARATOR[data]) / count,
            texts.per_document(STOP[data]) / count,
            ts.sums_between(echo, words.first) / count,
            np.bincount(words.document[at[again]], minlength=len(count)) / count,
            words.counts / (texts.per_document(data == 10) + 1),
        ],
        axis=1,
    )


@dataclass(frozen=True)
class QualityModel:
    """Bin edges and a table per feature; pairs of features with a table over both bins."""

    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray
    base: float

    def score(self, features: np.ndarray) -> np.ndarray:
        bins = _binned(features, self.edges)
        total = np.full(len(features), self.base)
        for k, table in enumerate(self.tables):
            total += table[bins[:, k]]
        for (a, b), table in zip(self.pairs, self.pair_tables, strict=True):
            total += table[bins[:, a], bins[:, b]]
        return 1 / (1 + np.exp(-total))


def _binned(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, features[:, k], "right") for k, e in enumerate(edges)], 1)


def _gain(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope**2 / (weight + 1.0)


def _tree(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree of up to four leaves over a feature's bins: the step for each bin."""
    parts = [(0, len(slope))]
    for _ in range(2):
        split = []
        for low, high in parts:
            left, heft = np.cumsum(slope[low:high])[:-1], np.cumsum(weight[low:high])[:-1]
            both = _gain(left, heft) + _gain(slope[low:high].sum() - left, weight[low:high].sum() - heft)
            cut = low + 1 + int(np.argmax(both)) if len(both) else high
            split += [(low, cut), (cut, high)] if cut < high else [(low, high)]
        parts = split
    step = np.zeros(len(slope))
    for low, high in parts:
        step[low:high] = -slope[low:high].sum() / (weight[low:high].sum() + 1.0)
    return step


def _quarter(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of a table of two features into four leaves: its gain and the step for each cell."""
    corner, heft = slope.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    leaves = lambda c: (c, c[:, -1:] - c, c[-1:] - c, c[-1, -1] - c[:, -1:] - c[-1:] + c)
    slopes, hefts = leaves(corner), leaves(heft)
    gain = sum(_gain(s, np.maximum(w, 0)) for s, w in zip(slopes, hefts, strict=True))
    i, j = np.unravel_index(np.argmax(gain), gain.shape)
    low, left = np.arange(len(slope))[:, None] <= i, np.arange(slope.shape[1])[None, :] <= j
    step = np.zeros(slope.shape)
    for place, s, w in zip((low & left, low & ~left, ~low & left, ~low & ~left), slopes, hefts, strict=True):
        step += place * (-s[i, j] / (max(w[i, j], 0) + 1.0))
    return float(gain[i, j]), step


def fit(labelled: DataFrame, max_documents: int = 8_000, rounds: int = 150, max_pairs: int = 5) -> QualityModel:
    """Fit on at most ``max_documents`` rows of (doc_id, text, quality), chosen by a hash of doc_id."""
    sample = labelled.where("quality IS NOT NULL").orderBy(F.xxhash64("doc_id")).limit(max_documents)
    rows = measure(sample.select("doc_id", "text", F.col("quality").cast("double").alias("label"))).toArrow()
    good = rows.column("label").to_numpy()
    features = np.stack([rows.column(x).to_numpy() for x in FEATURES], 1) if len(good) else np.zeros((1, len(FEATURES)))
    good = good if len(good) else np.array([0.5])
    edges = [np.unique(np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1])) for x in features.T]
    bins = _binned(features, edges)
    rate = np.clip(good.mean(), 0.01, 0.99)
    base = float(np.log(rate / (1 - rate)))
    total = np.full(len(good), base)
    tables = np.zeros((len(FEATURES), BINS))
    for _ in range(rounds):
        for k in range(len(FEATURES)):
            chance = 1 / (1 + np.exp(-total))
            slope = np.bincount(bins[:, k], weights=chance - good, minlength=BINS)
            weight = np.bincount(bins[:, k], weights=chance * (1 - chance), minlength=BINS)
            step = 0.1 * _tree(slope, weight)
            tables[k] += step
            total += step[bins[:, k]]

    def sums(a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        cell = bins[:, a] * BINS + bins[:, b]
        count = lambda x: np.bincount(cell, weights=x, minlength=BINS * BINS).reshape(BINS, BINS)
        return count(chance - good), count(chance * (1 - chance))

    ranked = sorted(combinations(range(len(FEATURES)), 2), key=lambda p: -_quarter(*sums(*p))[0])
    pairs = ranked[:max_pairs]
    pair_tables = np.zeros((len(pairs), BINS, BINS))
    for _ in range(rounds // 2):
        for k, (a, b) in enumerate(pairs):
            step = 0.1 * _quarter(*sums(a, b))[1]
            pair_tables[k] += step
            total += step[bins[:, a], bins[:, b]]
    return QualityModel(edges, tables, pairs, pair_tables, base)


def measure(docs: DataFrame) -> DataFrame:
    """doc_id, :data:`FEATURES` and the column ``label`` of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in ts.pieces(batch):
                columns = [rows.column("doc_id"), rows.column("label"), *map(pa.array, features_of(texts).T.copy())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "label", *FEATURES])

    return docs.mapInArrow(run, "doc_id bigint, label double, " + ", ".join(f"{x} double" for x in FEATURES))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in ts.pieces(batch):
                scores = pa.array(model.score(features_of(texts)))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), scores], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, score double")
