"""Vectorised scanning of text columns inside Arrow batches.

Words are runs of bytes other than the six ASCII white-space characters (space and
``\\t`` to ``\\r``), so they can be found in UTF-8 without decoding. All functions work on
whole batches of documents at once; :func:`pieces` cuts a batch into runs of documents of a
few megabytes so that the intermediate arrays stay small. A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Documents are scanned together until their text reaches this many bytes.
PIECE_BYTES = 2 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def _power_table(kind: str, size: int) -> np.ndarray:
    """Powers of the hash base ("up") or of its inverse modulo 2**64 ("down")."""
    if len(_powers[kind]) < size:
        base = _BASE if kind == "up" else pow(_BASE, -1, 1 << 64)
        table = np.full(max(size, PIECE_BYTES + 1), base, np.uint64)
        table[0] = 1
        _powers[kind] = np.multiply.accumulate(table)
    return _powers[kind][:size]


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``codes[start:end]`` for every span, equal exactly for equal content."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _power_table("up", len(codes)), out=sums[1:])
    own = (sums[ends] - sums[starts]) * _power_table("down", len(codes) + 1)[starts]
    return mix(own + (ends - starts).astype(np.uint64))


@dataclass
class Texts:
    """Some documents' UTF-8 bytes on end; document i is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    def per_document(self, marks: np.ndarray) -> np.ndarray:
        """Sum of a per-byte array within each document."""
        return sums_between(marks, self.bounds)

    def text(self, i: int) -> str:
        return self.data[self.bounds[i] : self.bounds[i + 1]].tobytes().decode("utf-8", "replace")


@dataclass
class Words:
    """Byte spans of words; those of document i are ``first[i]`` to ``first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def document(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def texts_of(column: pa.Array) -> Texts:
    """The bytes of a string column without copying more than a slice."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Texts(data[bounds[0] : bounds[-1]], bounds - bounds[0])


def pieces(
    batch: pa.RecordBatch, column: str = "text", size: int = PIECE_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Runs of rows whose texts hold at most ``size`` bytes together, one row at least."""
    whole = texts_of(batch.column(column))
    row = 0
    while row < batch.num_rows:
        end = int(np.searchsorted(whole.bounds, whole.bounds[row] + size, "right")) - 1
        end = min(max(end, row + 1), batch.num_rows)
        bounds = whole.bounds[row : end + 1]
        yield batch.slice(row, end - row), Texts(whole.data[bounds[0] : bounds[-1]], bounds - bounds[0])
        row = end


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs of true bytes; a run never crosses a document's bounds."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(inside))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def words_of(texts: Texts) -> Words:
    starts, ends = runs(~SPACE[texts.data], texts.bounds)
    return Words(starts, ends, np.searchsorted(starts, texts.bounds))


def lines_of(texts: Texts) -> Words:
    """Non-empty lines (between line feeds) as spans, in the same form as words."""
    starts, ends = runs(texts.data != 10, texts.bounds)
    return Words(starts, ends, np.searchsorted(starts, texts.bounds))


def window_hashes(hashes: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``length`` consecutive words of one document, and the index of their first word."""
    if len(hashes) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    document = np.repeat(np.arange(len(first) - 1), np.diff(first))
    starts = np.flatnonzero(document[: len(hashes) - length + 1] == document[length - 1 :])
    return span_hashes(hashes, starts, starts + length), starts


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two marks per key: an equal key comes earlier; the key occurs twice or more."""
    if not len(keys):
        return np.zeros(0, bool), np.zeros(0, bool)
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys), bool)
    same[1:] = keys[order[1:]] == keys[order[:-1]]
    later = np.zeros(len(keys), bool)
    later[order] = same
    same[:-1] |= same[1:]
    often = np.zeros(len(keys), bool)
    often[order] = same
    return later, often


def within(keys: np.ndarray, document: np.ndarray) -> np.ndarray:
    """Keys that are equal only within one document."""
    return mix(keys ^ mix(document.astype(np.uint64) + np.uint64(1)))


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Marks of the ``size`` positions that lie in a window of ``length`` beginning at ``starts``."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + length, size), -1)
    return np.cumsum(change[:-1]) > 0


def single_spaced(texts: Texts, words: Words, kept: np.ndarray) -> list[bytes]:
    """Each document's kept words joined by one space."""
    data = texts.data.copy()
    take = np.zeros(len(data) + 1, np.int8)
    np.add.at(take, words.starts[kept], 1)
    np.add.at(take, words.ends[kept], -1)
    take = np.cumsum(take[:-1], dtype=np.int8).astype(bool)
    # The byte after a word is white space: it becomes the joint unless the word is the last kept one.
    document = words.document[kept]
    followed = kept[np.append(document[1:] == document[:-1], False)] if len(kept) else kept
    data[words.ends[followed]] = 32
    take[words.ends[followed]] = True
    sizes = texts.per_document(take)
    joined = data[take].tobytes()
    ends = np.cumsum(sizes).tolist()
    return [joined[e - n : e] for e, n in zip(ends, sizes.tolist(), strict=True)]
