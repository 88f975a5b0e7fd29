"""Token ids of whole batches of texts, encoding every distinct word once.

A byte-level BPE vocabulary splits a text into words first and never merges across them, so
its ids follow from the ids of the distinct words. Words are found for a whole batch at once;
texts that hold one of the vocabulary's special tokens, and vocabularies of another kind, go
through the tokenizer as they are.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable
from itertools import chain

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from ledgerline.llm import textscan as ts

# Distinct words remembered from batch to batch. Every Python worker has a memo of its own.
MEMO_WORDS = 500_000

LETTER, NUMBER, OTHER, BLANK = 1, 2, 3, 0
# Unicode's White_Space property.
BLANKS = [*range(9, 14), 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288]
# How byte-level vocabularies split texts into words.
WORD_PATTERN = r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")


def _character_kinds() -> np.ndarray:
    """What the word pattern takes each code point for."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    for code in range(0x110000):
        category = unicodedata.category(chr(code))[0]
        if category == "L":
            kinds[code] = LETTER
        elif category == "N":
            kinds[code] = NUMBER
    kinds[BLANKS] = BLANK
    return kinds


class BatchEncoder:
    """Encodes :class:`~ledgerline.llm.textscan.Texts` with a tokenizer given as JSON."""

    def __init__(self, spec: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = Tokenizer.from_str(spec)
        parts = json.loads(spec)
        splitter = parts.get("pre_tokenizer") or {}
        self.by_word = (
            parts.get("normalizer") is None
            and splitter.get("type") == "ByteLevel"
            and not splitter.get("add_prefix_space")
            and splitter.get("use_regex", True)
        )
        self.encode_text = self._ranked(parts) if self.by_word else self._plain
        self.line_feed = self.encode_text("\n")[0] if self.by_word else None
        self.special = [x["content"] for x in parts.get("added_tokens", [])]
        self.kinds = _character_kinds() if self.by_word else None
        self._forget()

    def encode(self, texts: ts.Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids on end (unsigned 32-bit), and how many each text has."""
        whole = texts.data.tobytes().decode("utf-8", "replace")
        if not self.by_word or any(x in whole for x in self.special):
            got = [self._plain(texts.text(i)) for i in range(len(texts.bounds) - 1)]
            return np.fromiter((x for ids in got for x in ids), np.uint32), np.array([len(x) for x in got], np.int64)
        codes = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
        leads = np.zeros(len(texts.data) + 1, np.int64)
        np.cumsum((texts.data & 0xC0) != 0x80, out=leads[1:])
        bounds = leads[texts.bounds]
        if not len(codes):
            return np.zeros(0, np.uint32), np.zeros(len(bounds) - 1, np.int64)

        starts = np.flatnonzero(self._word_starts(codes, bounds))
        ends = np.append(starts[1:], len(codes))
        hashes = ts.span_hashes((codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93), starts, ends)
        distinct, at, which = np.unique(hashes, return_index=True, return_inverse=True)
        begins, sizes = self._known(distinct, whole, starts[at], ends[at])
        per_word = sizes[which]
        ends_out = np.cumsum(per_word)
        take = np.repeat(begins[which] - (ends_out - per_word), per_word) + np.arange(ends_out[-1])
        return self.ids[take], ts.sums_between(per_word, np.searchsorted(starts, bounds))

    def _ranked(self, parts: dict) -> Callable[[str], list[int]]:
        """A faster encoder of the same vocabulary, where ids rise in the order of the merges."""
        vocab, merges = parts["model"]["vocab"], parts["model"]["merges"]
        made = [vocab["".join(x) if isinstance(x, list) else x.replace(" ", "")] for x in merges]
        if made != sorted(made):
            return self._plain
        shown = [x for x in range(256) if 33 <= x <= 126 or 161 <= x <= 172 or x >= 174]
        hidden = [x for x in range(256) if x not in shown]
        byte = {chr(x): x for x in shown} | {chr(256 + k): x for k, x in enumerate(hidden)}
        special = {x["content"] for x in parts.get("added_tokens", [])}
        ranks = {bytes(byte[c] for c in word): k for word, k in vocab.items() if word not in special}
        return tiktoken.Encoding("words", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def _plain(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _known(
        self, distinct: np.ndarray, whole: str, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Where each distinct word's ids begin in the memo, and how many it has."""
        at = np.searchsorted(self.words, distinct)
        new = np.flatnonzero(np.append(self.words, np.uint64(0))[at] != distinct)
        if len(self.words) + len(new) > MEMO_WORDS:
            self._forget()
            at, new = np.zeros(len(distinct), np.int64), np.arange(len(distinct))
        if len(new):
            spans = zip(new.tolist(), starts[new].tolist(), ends[new].tolist(), strict=True)
            words = sorted(((k, whole[a:b]) for k, a, b in spans), key=lambda x: x[1].isspace())
            new = np.array([k for k, _ in words])
            ids, sizes = self._encode_words([x for _, x in words])
            begins = len(self.ids) + np.cumsum(sizes) - sizes
            order = np.argsort(new)
            new, begins, sizes = new[order], begins[order], sizes[order]
            self.ids = np.append(self.ids, ids)
            self.words = np.insert(self.words, at[new], distinct[new])
            self.places = np.insert(self.places, at[new], np.stack([begins, sizes], 1), axis=0)
            at = np.searchsorted(self.words, distinct)
        return self.places[at, 0], self.places[at, 1]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words on end, and how many each has; blank words must come last.

        Other words are encoded in one call, parted by line feeds, which never join them.
        """
        inked = next((k for k, x in enumerate(words) if x.isspace()), len(words))
        ids = np.array(self.encode_text("\n".join([*words[:inked], ""])), np.uint32)
        stops = np.flatnonzero(ids == self.line_feed)
        blank = [self.encode_text(x) for x in words[inked:]]
        sizes = [*(np.diff(stops, prepend=-1) - 1).tolist(), *map(len, blank)]
        return np.append(np.delete(ids, stops), np.array([*chain.from_iterable(blank)], np.uint32)), np.array(sizes)

    def _forget(self) -> None:
        """Empty the memo: sorted word hashes, where their ids begin and how many, and the ids."""
        self.words = np.zeros(0, np.uint64)
        self.places = np.zeros((0, 2), np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _word_starts(self, codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where words begin: at a change of kind, a single blank going with the word after it."""
        kind = self.kinds[codes]
        edge = np.zeros(len(codes) + 1, bool)
        edge[bounds] = True
        before = np.empty_like(kind)
        before[0], before[1:] = BLANK, kind[:-1]
        after = np.empty_like(kind)
        after[-1], after[:-1] = BLANK, kind[1:]
        blank = kind == BLANK
        spaced = np.zeros(len(codes), bool)  # a plain space precedes it in the same text
        spaced[1:] = (codes[:-1] == 32) & ~edge[1:-1]
        # The last blank of several stands apart when a word follows in the same text.
        apart = blank & (before == BLANK) & (after != BLANK) & ~edge[1:]
        starts = np.where(blank, (before != BLANK) | apart, (kind != before) & ~spaced)
        starts |= edge[:-1]
        self._contractions(codes, kind, edge, spaced, starts)
        return starts

    @staticmethod
    def _contractions(
        codes: np.ndarray, kind: np.ndarray, edge: np.ndarray, spaced: np.ndarray, starts: np.ndarray
    ) -> None:
        """An apostrophe that begins a word takes a contraction's letters with it, and the word ends there."""
        quotes = np.flatnonzero((codes == 39) & starts & ~spaced)
        for ending in CONTRACTIONS:
            size = len(ending)
            at = quotes[quotes + size < len(codes)]
            for k, letter in enumerate(ending, 1):
                at = at[(codes[at + k] == ord(letter)) & ~edge[at + k]]
            starts[at + 1] = False
            rest = at[at + size + 1 < len(codes)] + size + 1
            starts[rest[kind[rest] == LETTER]] = True
