"""Personal data by weak supervision: fixed patterns, and a span classifier trained on votes.

E-mail addresses, IP addresses, card numbers and phone numbers have fixed patterns, and their
matches always count. Credentials have no fixed form. Several simple labelers vote on every
candidate (a long word that mixes letters and digits): its shape, a gazetteer of credential
names, its surroundings, and its make-up. Expectation-maximisation finds from the votes alone
how reliable each labeler is; the resulting probabilities train a logistic classifier on
measured features, which decides on the candidates.

Patterns are only tried where they could match: e-mail addresses in words with ``@``, the
others in runs of digits and number punctuation. That gives the same leftmost,
non-overlapping matches as a search of the whole text. Offsets count code points. Null and
empty texts have no spans; repeated rows get equal ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import textscan as ts
from ledgerline.llm.components import stored

KINDS = ("email", "ip", "card", "phone", "credential")
# An address is found from its @: a search from the left would start anew at each letter of a long word.
MAILBOX = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(rb"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# No match can begin within a run of digits, so none is tried there.
IP = re.compile(rb"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(rb"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")

# Names that credentials go by.
CREDENTIAL_NAMES = re.compile(rb"(?i)(?:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key|auth)")
KEY_SHAPE = re.compile(rb"(?:AKIA|ghp_|sk-|xox[bap]-)[A-Za-z0-9_-]{12,}|\b[0-9a-f]{16,}\b")
VALUE = re.compile(rb"[A-Za-z0-9_+/=-]{12,}")

NUMBERS = np.zeros(256, bool)
NUMBERS[list(b"0123456789 ().+-")] = True
DIGITS = np.zeros(256, bool)
DIGITS[48:58] = True
LETTERS = np.zeros(256, bool)
LETTERS[65:91] = LETTERS[97:123] = True

SPAN = "kind int, start int, stop int, votes int, features array<double>"
FOUND = f"doc_id bigint, spans array<struct<{SPAN.replace(' ', ':').replace(',:', ',')}>>"


def _luhn(digits: bytes) -> bool:
    values = [x - 48 for x in reversed(digits)]
    return sum(values[::2]) % 10 == -sum(sum(divmod(2 * x, 10)) for x in values[1::2]) % 10


def emails(word: bytes) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping addresses: a mailbox name, ``@`` and a domain of two parts or more."""
    free = 0
    for m in DOMAIN.finditer(word):
        start = free + len(word[free : m.start()].rstrip(MAILBOX))
        if start < m.start():
            yield start, m.end()
            free = m.end()
        else:
            free = m.start() + 1


def _numbers(run: bytes) -> Iterator[tuple[int, int, int]]:
    for m in IP.finditer(run):
        if all(len(x.lstrip(b"0")) < 4 and int(x) <= 255 for x in m[0].split(b".")):
            yield 1, m.start(), m.end()
    for kind, pattern, least, most in ((2, CARD, 13, 19), (3, PHONE, 9, 15)):
        for m in pattern.finditer(run):
            digits = re.sub(rb"[^0-9]", b"", m[0])
            if least <= len(digits) <= most and (kind == 3 or _luhn(digits)):
                yield kind, m.start(), m.end()


def _credential(word: bytes, before: bytes) -> Iterator[tuple[int, int, int, list[float]]]:
    """Candidates of a word: place, votes (two bits per labeler: 1 for, 2 against) and features."""
    for m in VALUE.finditer(word):
        value = m[0]
        digits = sum(48 <= x < 58 for x in value)
        if not digits or digits == len(value) or b"@" in word:
            continue
        named = bool(CREDENTIAL_NAMES.search(word) or CREDENTIAL_NAMES.search(before))
        shaped = bool(KEY_SHAPE.search(value))
        quoted = value != word and (word[:1] in b"\"'" or b"=" in word or before[-1:] in b":=")
        changes = sum((48 <= a < 58) != (48 <= b < 58) for a, b in zip(value, value[1:], strict=False))
        mixed = changes / len(value)
        votes = [1 if shaped else 2, 1 if named else 0, 1 if quoted else 2, 1 if mixed > 0.2 else 2 if mixed < 0.1 else 0]
        features = [len(value) / 20, digits / len(value), mixed, float(quoted), float(b"-" in value or b"/" in value)]
        yield m.start(), m.end(), sum(v << (2 * k) for k, v in enumerate(votes)), features


def find_spans(docs: DataFrame) -> DataFrame:
    """doc_id and all pattern matches and credential candidates of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in ts.pieces(batch):
                yield _find(rows, texts)

    return docs.select("doc_id", "text").mapInArrow(run, FOUND)


def _find(rows: pa.RecordBatch, texts: ts.Texts) -> pa.RecordBatch:
    data, words = texts.data, ts.words_of(texts)
    raw = data.tobytes()
    leads = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    digits = np.append(0, np.cumsum(DIGITS[data]))
    found: list[tuple[int, int, int, int, list[float]]] = []

    ats = np.append(0, np.cumsum(data == ord("@")))
    for k in np.flatnonzero(ats[words.ends] > ats[words.starts]).tolist():
        a = int(words.starts[k])
        found += [(0, a + i, a + j, 0, []) for i, j in emails(raw[a : words.ends[k]])]

    starts, ends = ts.runs(NUMBERS[data], texts.bounds)
    for k in np.flatnonzero(digits[ends] - digits[starts] >= 4).tolist():
        a = int(starts[k])
        found += [(kind, a + i, a + j, 0, []) for kind, i, j in _numbers(raw[a : ends[k]])]

    letters = np.append(0, np.cumsum(LETTERS[data]))
    begins = np.zeros(len(words.starts) + 1, bool)
    begins[words.first] = True
    has = lambda total: total[words.ends] > total[words.starts]
    for k in np.flatnonzero(has(digits) & has(letters) & (words.ends - words.starts >= 12)).tolist():
        a = int(words.starts[k])
        before = raw[int(words.starts[k - 1]) : int(words.ends[k - 1])] if k and not begins[k] else b""
        found += [(4, a + i, a + j, v, f) for i, j, v, f in _credential(raw[a : words.ends[k]], before)]

    spans: list[list[dict]] = [[] for _ in range(rows.num_rows)]
    for kind, a, b, votes, features in sorted(found):
        row = int(np.searchsorted(texts.bounds, a, "right")) - 1
        base = leads[texts.bounds[row]]
        spans[row].append(
            {"kind": kind, "start": int(leads[a] - base), "stop": int(leads[b] - base), "votes": votes, "features": features}
        )
    kind = pa.list_(
        pa.struct(
            [
                ("kind", pa.int32()),
                ("start", pa.int32()),
                ("stop", pa.int32()),
                ("votes", pa.int32()),
                ("features", pa.list_(pa.float64())),
            ]
        )
    )
    return pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])


def reliabilities(patterns: dict[int, int], labelers: int = 4, rounds: int = 50) -> dict[int, float]:
    """Probability of each vote pattern to be right, from how often each pattern occurs."""
    if not patterns:
        return {}
    votes = np.array([[(p >> (2 * k)) & 3 for k in range(labelers)] for p in patterns])
    count = np.array(list(patterns.values()), float)
    # Start from the majority of votes.
    belief = np.clip(0.5 + ((votes == 1).sum(1) - (votes == 2).sum(1)) / (2 * labelers), 0.05, 0.95)
    for _ in range(rounds):
        prior = np.clip((count * belief).sum() / count.sum(), 0.01, 0.99)
        score = np.full(len(votes), np.log(prior / (1 - prior)))
        for k in range(labelers):
            for vote in range(3):
                cast = votes[:, k] == vote
                real = ((count * belief)[cast].sum() + 1) / ((count * belief).sum() + 3)
                false = ((count * (1 - belief))[cast].sum() + 1) / ((count * (1 - belief)).sum() + 3)
                score[cast] += np.log(real / false)
        belief = np.clip(1 / (1 + np.exp(-score)), 1e-3, 1 - 1e-3)
    return dict(zip(patterns, belief.tolist(), strict=True))


def _train(features: np.ndarray, belief: np.ndarray) -> np.ndarray:
    """Logistic weights (the last is the constant) for probabilities as labels, by Newton steps."""
    inputs = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(inputs.shape[1])
    for _ in range(15):
        chance = 1 / (1 + np.exp(-inputs @ weights))
        curve = inputs.T @ (inputs * (chance * (1 - chance))[:, None]) + 0.1 * np.eye(len(weights))
        weights -= np.linalg.solve(curve, inputs.T @ (chance - belief) + 0.1 * weights)
    return weights


def find_personal_data(docs: DataFrame, max_candidates: int = 20_000) -> DataFrame:
    """One row per document: doc_id and spans, an array of (kind, start, stop) in the order of :data:`KINDS`.

    The classifier is fitted on at most ``max_candidates`` credential candidates; votes are
    counted over all of them.
    """
    found = stored(find_spans(docs), "personal-data")
    candidates = found.select("doc_id", F.explode("spans").alias("span")).where("span.kind = 4").select("doc_id", "span.*")
    patterns = {r.votes: r["count"] for r in candidates.groupBy("votes").count().orderBy("votes").collect()}
    belief = reliabilities(patterns)
    sample = candidates.orderBy(F.xxhash64("doc_id", "start")).limit(max_candidates).select("votes", "features").collect()
    weights = [0.0] * 5 + [-1.0]
    if sample:
        weights = _train(np.array([r.features for r in sample]), np.array([belief[r.votes] for r in sample])).tolist()
    terms = " + ".join(f"x.features[{k}] * double('{w!r}')" for k, w in enumerate(weights[:-1]))
    return found.select(
        "doc_id",
        F.expr(
            f"transform(filter(spans, x -> x.kind < 4 OR {terms} + double('{weights[-1]!r}') > 0), "
            "x -> struct(x.kind AS kind, x.start AS start, x.stop AS stop))"
        ).alias("spans"),
    )
