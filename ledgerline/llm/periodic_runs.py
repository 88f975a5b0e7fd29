"""Detection and collapse of periodic runs: stretches of words that repeat over and over.

A run is a stretch of consecutive words in which words ``period`` apart are identical, with the
smallest such period, at least ``exponent`` periods and ``shortest`` words long, and which no
neighbouring word extends. Runs are found by *recursive frequency splitting*:

1. *Split.* A word of a run occurs at least ``exponent`` times within it. A word that occurs
   less often in its segment (at first the whole text) can lie in no run there, so it splits the
   segment. Shorter segments make more words rare; splitting goes on until nothing changes.
   Ordinary prose falls apart within a few rounds.
2. *Lag scan.* In what is left, every lag up to a fraction of the segment is tried. A run of four
   periods holds three whole blocks that begin at multiples of its period, so one look per block
   is enough to find it, and a segment of n words costs about n log n looks. The two ends of a
   run are then found by bisection over hashes of word sequences.

Words are runs of other than ASCII white space, compared as they are. Null and empty texts have
no words and no runs; repeated rows get equal results; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.llm import textscan as ts

RESULT = (
    "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed_text string"
)
# Splitting may stop here without loss: the lag scan finds every run in any segments.
MAX_ROUNDS = 50
# Blocks looked at together.
BLOCKS = 1 << 20

PRIME = np.uint64((1 << 31) - 1)
BASES = (1_226_874_159, 905_640_187)


class SequenceHashes:
    """Comparison of word sequences that lie ``lag`` apart, by two hashes modulo a prime."""

    def __init__(self, words: np.ndarray):
        self.powers, self.sums = [], []
        for lane, base in enumerate(BASES):
            power = np.ones(1, np.uint64)
            while len(power) < len(words) + 1:
                step = np.uint64(pow(base, len(power), int(PRIME)))
                power = np.concatenate([power, power * step % PRIME])
            codes = ts.mix(words + np.uint64(lane)) % PRIME
            self.powers.append(power)
            self.sums.append(np.append(np.uint64(0), np.cumsum(codes * power[: len(words)] % PRIME)))

    def same(self, at: np.ndarray, lag: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the ``length`` words from ``at`` equal those from ``at + lag``."""
        equal = np.ones(len(at), bool)
        for power, total in zip(self.powers, self.sums, strict=True):
            here = (total[at + length] - total[at]) % PRIME
            there = (total[at + lag + length] - total[at + lag]) % PRIME
            equal &= here * power[lag] % PRIME == there
        return equal


def _segments(words: np.ndarray, document: np.ndarray, often: int, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the segments in which every word occurs ``often`` times or more."""
    at, segment = np.arange(len(words)), document
    for _ in range(MAX_ROUNDS):
        _, which, counts = np.unique(ts.within(words[at], segment), return_inverse=True, return_counts=True)
        stays = counts[which] >= often
        at, segment = at[stays], segment[stays]
        heads = np.ones(len(at), bool)
        heads[1:] = (at[1:] != at[:-1] + 1) | (segment[1:] != segment[:-1])
        segment = np.cumsum(heads) - 1
        long = np.bincount(segment)[segment] >= shortest if len(at) else stays[:0]
        at, segment = at[long], segment[long]
        if stays.all() and long.all():
            break
    heads = np.flatnonzero(np.diff(segment, prepend=-1))
    sizes = np.diff(heads, append=len(at))
    return at[heads], at[heads] + sizes


def _reach(same, limit: np.ndarray) -> np.ndarray:
    """The greatest length up to ``limit`` for which ``same(length)`` holds, by bisection."""
    low, high = np.zeros_like(limit), limit.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        holds = same(middle)
        low, high = np.where(holds, middle, low), np.where(holds, high, middle - 1)
    return low


def find_runs(
    words: np.ndarray, document: np.ndarray, exponent: int = 4, shortest: int = 6
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of all runs, by start and then end; ``words`` are hashes of all documents' words."""
    opens, closes = _segments(words, document, exponent, shortest)
    none = np.zeros(0, np.int64)
    if not len(opens):
        return none, none, none
    hashes = SequenceHashes(words)
    # One row per segment and lag, then one per block of that lag.
    lags = (closes - opens) // exponent
    segment = np.repeat(np.arange(len(opens)), lags)
    lag = np.arange(len(segment)) - np.repeat(np.cumsum(lags) - lags, lags) + 1
    blocks = (closes - opens)[segment] // lag - 2
    before = np.append(0, np.cumsum(blocks))
    found, row = [(none, none, none)], 0
    while row < len(lag):
        stop = max(row + 1, int(np.searchsorted(before, before[row] + BLOCKS, "right")) - 1)
        own = np.repeat(np.arange(row, stop), blocks[row:stop])
        block = np.arange(before[row], before[stop]) - before[own]
        q = lag[own]
        at = opens[segment[own]] + block * q
        alike = np.flatnonzero((words[at] == words[at + q]) & (words[at + q] == words[at + 2 * q]))
        alike = alike[hashes.same(at[alike], q[alike], 2 * q[alike])]
        # Of neighbouring blocks in one run the first is enough.
        first = np.ones(len(alike), bool)
        first[1:] = (alike[1:] != alike[:-1] + 1) | (own[alike[1:]] != own[alike[:-1]])
        alike = alike[first]
        at, q, own = at[alike], q[alike], segment[own[alike]]
        right = _reach(lambda n: hashes.same(at, q, n), closes[own] - at - q)
        left = _reach(lambda n: hashes.same(at - n, q, n), at - opens[own])
        start, end = at - left, at + q + right
        enough = end - start >= np.maximum(shortest, exponent * q)
        found.append((start[enough], end[enough], q[enough]))
        row = stop
    start, end, period = (np.concatenate(x) for x in zip(*found, strict=True))
    # Multiples of a period give the same stretch again: the smallest period counts.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    return start[new], end[new], period[new]


def collapse_runs(docs: DataFrame, exponent: int = 4, shortest: int = 6) -> DataFrame:
    """One row per document: doc_id, n_words, its ``runs`` and ``collapsed_text``.

    ``runs`` are ordered by start and period, counted in words from 0. ``collapsed_text`` keeps
    one period of every run and all words outside runs, joined by single spaces. ``exponent``
    is 4 or more.
    """
    if exponent < 4:
        raise ValueError("a run must hold at least four periods")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in ts.pieces(batch):
                words = ts.words_of(texts)
                hashes = ts.span_hashes(ts.BYTE_CODES[texts.data], words.starts, words.ends)
                start, end, period = find_runs(hashes, words.document, exponent, shortest)
                document = words.document[start]
                order = np.lexsort((period, start))
                start, end, period, document = start[order], end[order], period[order], document[order]
                change = np.zeros(len(hashes) + 1, np.int64)
                np.add.at(change, start + period, 1)
                np.add.at(change, end, -1)
                kept = ts.single_spaced(texts, words, np.flatnonzero(np.cumsum(change[:-1]) == 0))
                bounds = np.append(0, np.cumsum(np.bincount(document, minlength=rows.num_rows))).astype(np.int32)
                places = [start - words.first[document], end - start, period]
                runs = pa.StructArray.from_arrays([pa.array(x) for x in places], ["start", "length", "period"])
                columns = [
                    rows.column("doc_id"),
                    pa.array(words.counts),
                    pa.ListArray.from_arrays(pa.array(bounds), runs),
                    pa.array([x.decode("utf-8", "replace") for x in kept], pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed_text"])

    return docs.select("doc_id", "text").mapInArrow(run, RESULT)
