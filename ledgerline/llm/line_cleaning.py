"""Line-first cleaning: judge every line, drop the failing ones, then judge what is left.

A line fails when it is mostly symbols, mostly capitals, a menu (short cells between separators
and no sentence), many words without the end of a sentence (but for Thai and Lao, which mark none), a known legal or site notice, one
word said over and over, or a repeat of an earlier line of the document. A document whose failing lines hold too much of its text is
rejected; otherwise its remaining lines are its cleaned text. Documents under a minimum of
words or made largely of repeated phrases are rejected whatever their lines say.

Null or white-space texts have no words: they are rejected and their cleaned text is empty.
Every row is judged by itself, so repeated rows get equal verdicts and extra columns (also
ones named like a result) are left out of the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerline.llm import textscan as ts

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
UPPER = np.zeros(256, bool)
UPPER[65:91] = True
LETTER = UPPER.copy()
LETTER[97:123] = True

# What ends a sentence (also in Urdu, Armenian, Amharic, Khmer, Burmese and Tibetan), and what may
# follow it within the last word.
STOPS = ".!?…。！？؟।۔։።፧។៕။།"
CLOSING = "\"')]”’»"

# Openings of notices that say nothing about a page's subject.
NOTICES = (
    "all rights reserved",
    "licensed under",
    "released under the",
    "this work is licensed under",
    "copyright",
    "©",
    "privacy policy",
    "terms of use",
    "we use cookies",
    "accept cookies",
    "subscribe to our newsletter",
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the line and document rules; shares are of a line's or document's word bytes."""

    max_symbol_share: float = 0.10
    max_upper_share: float = 0.70
    min_upper_letters: int = 12
    max_separators: int = 2
    max_separator_share: float = 0.025
    min_sentence_words: int = 4
    max_words_without_stop: int = 30
    max_same_word_share: float = 0.50
    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.50


RESULT = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, n_failed_lines bigint, lost_share double, base_failed boolean, kept boolean, "
    "clean_text string"
)


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Verdict, counts and cleaned text of every row of ``docs`` (needs doc_id and text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in ts.pieces(batch):
                yield _judge(rows, texts, rules)

    return docs.select("doc_id", "text").mapInArrow(run, RESULT)


def _judge(rows: pa.RecordBatch, texts: ts.Texts, rules: LineRules) -> pa.RecordBatch:
    data, words, lines = texts.data, ts.words_of(texts), ts.lines_of(texts)
    visible = ~ts.SPACE[data]
    chars = texts.per_document(visible & ((data & 0xC0) != 0x80))
    symbols = SYMBOLS[data]
    codes = ts.BYTE_CODES[data]

    # Words in phrases of three that the document holds twice or more.
    hashes = ts.span_hashes(codes, words.starts, words.ends)
    phrases, at = ts.window_hashes(hashes, words.first, 3)
    _, often = ts.repeats(ts.within(phrases, words.document[at]))
    repeated = ts.sums_between(ts.covered(at[often], 3, len(hashes)), words.first)

    # Lines without a word are neither counted nor judged.
    first_word = np.searchsorted(words.starts, lines.starts)
    end_word = np.searchsorted(words.starts, lines.ends)
    real = end_word > first_word
    starts, ends, document = lines.starts[real], lines.ends[real], lines.document[real]
    first_word, end_word = first_word[real], end_word[real]
    again, _ = ts.repeats(ts.within(ts.span_hashes(codes, starts, ends), document))

    between = lambda marks: _sums(marks, starts, ends)
    size = between(visible)
    upper, letters = between(UPPER[data]), between(LETTER[data])
    # A word equal to the one before it, on the same line.
    echo = np.zeros(len(hashes), bool)
    echo[1:] = hashes[1:] == hashes[:-1]
    said_again = _sums(echo, first_word, end_word)
    separator = (data == ord("|")) | (data == ord(">"))
    separators = between(separator)
    stops = _stops(data, words)
    # A sentence is a stop after some words of the same line without a separator.
    opening = np.arange(len(hashes)) - rules.min_sentence_words + 1
    line_start = np.zeros(len(hashes), np.int64)
    line_start[first_word] = first_word
    whole = stops & (opening >= np.maximum.accumulate(line_start))
    whole[whole] = _sums(separator, words.starts[opening[whole]], words.ends[whole]) == 0
    menu = (separators > rules.max_separators) & (separators > rules.max_separator_share * size)
    # Thai and Lao letters are three bytes long and begin with E0 B8 to E0 BB.
    thai = np.zeros(len(data), bool)
    thai[:-1] = (data[:-1] == 0xE0) & (data[1:] >= 0xB8) & (data[1:] <= 0xBB)
    unmarked = 6 * between(thai) > size
    failed = (
        again
        | (between(symbols) > rules.max_symbol_share * size)
        | ((upper > rules.max_upper_share * letters) & (letters >= rules.min_upper_letters))
        | (menu & (_sums(whole, first_word, end_word) == 0))
        | ((end_word - first_word > rules.max_words_without_stop) & (_sums(stops, first_word, end_word) == 0) & ~unmarked)
        | (said_again > rules.max_same_word_share * (end_word - first_word))
        | _notices(data, starts, ends)
    )

    n = rows.num_rows
    lost = np.bincount(document[failed], weights=size[failed], minlength=n)
    lost_share = lost / np.maximum(texts.per_document(visible), 1)
    n_words = words.counts
    base_failed = (n_words < rules.min_words) | (100 * repeated > rules.max_repeat_percent * n_words)
    count = lambda marks: np.bincount(document[marks], minlength=n).astype(np.int64)
    out = [
        rows.column("doc_id"),
        n_words,
        chars,
        texts.per_document(symbols),
        count(again),
        repeated,
        count(failed),
        lost_share,
        base_failed,
        ~base_failed & (lost_share <= rules.max_lost_share),
        _without(rows.column("text"), texts, document[failed], starts[failed], ends[failed]),
    ]
    names = [x.split()[0] for x in RESULT.split(", ")]
    return pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in out], names)


def _sums(marks: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.zeros(len(marks) + 1, np.int64)
    np.cumsum(marks, out=total[1:])
    return total[ends] - total[starts]


def _stops(data: np.ndarray, words: ts.Words) -> np.ndarray:
    """Words that end in a sentence's last mark, with closing quotes or brackets after it or not."""

    def length(marks: str, ends: np.ndarray) -> np.ndarray:
        found = np.zeros(len(ends), np.int64)
        for code in (x.encode() for x in marks):
            could = np.flatnonzero(data[ends - 1] == code[-1])
            could = could[ends[could] - words.starts[could] >= len(code)]
            for k, byte in enumerate(code[:-1]):
                could = could[data[ends[could] - len(code) + k] == byte]
            found[could] = len(code)
        return found

    ends = words.ends
    for _ in range(2):
        closing = length(CLOSING, ends)
        ends = np.where(ends - closing > words.starts, ends - closing, ends)
    return length(STOPS, ends) > 0


def _notices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Lines that open with a known notice, whatever the case."""
    found = np.zeros(len(starts), bool)
    for notice in NOTICES:
        code = np.frombuffer(notice.encode(), np.uint8)
        could = np.flatnonzero(~found & (ends - starts >= len(code)))
        for k, byte in enumerate(code):
            could = could[ts.LOWER[data[starts[could] + k]] == byte]
        found[could] = True
    return found


def _without(
    column: pa.Array, texts: ts.Texts, document: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """The texts without the given lines and their line feeds; untouched texts are not copied one by one."""
    touched = np.unique(document)
    if not len(touched):
        return pc.fill_null(column.cast(pa.string()), "")
    keep = np.ones(len(texts.data) + 1, np.int8)
    for a, b, end in zip(starts.tolist(), ends.tolist(), texts.bounds[document + 1].tolist(), strict=True):
        keep[a : min(b + 1, end)] = 0
    cleaned = {}
    for i in touched.tolist():
        a, b = texts.bounds[i], texts.bounds[i + 1]
        cleaned[i] = texts.data[a:b][keep[a:b] == 1].tobytes().decode("utf-8", "replace").rstrip("\n")
    mask = np.zeros(len(column), bool)
    mask[touched] = True
    replaced = pa.array([cleaned[i] for i in touched.tolist()], pa.string())
    return pc.replace_with_mask(pc.fill_null(column.cast(pa.string()), ""), pa.array(mask), replaced)
