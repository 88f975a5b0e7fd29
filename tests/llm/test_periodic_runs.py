"""Periodic runs against a scan of every lag, over small made-up texts."""

import random
import re

import pytest

from ledgerline.llm.periodic_runs import collapse_runs


def plain_runs(words):
    """(start, length, period) of all runs, found lag by lag, and the words that stay."""
    runs = {}
    for q in range(1, len(words) // 4 + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - at >= max(6, 4 * q):
                runs.setdefault((at, end + q - at), q)
            at = end + 1
    found = sorted(((s, n, q) for (s, n), q in runs.items()), key=lambda x: (x[0], x[2]))
    gone = {k for s, n, q in found for k in range(s + q, s + n)}
    return found, " ".join(w for k, w in enumerate(words) if k not in gone)


def made_text(pick):
    words = []
    for _ in range(pick.randrange(6)):
        if pick.random() < 0.5:
            words += [pick.choice(["a", "b", "é", "dd"]) for _ in range(pick.randrange(12))]
        else:
            words += ([pick.choice("abcd") for _ in range(pick.randrange(1, 6))] * 12)[: pick.randrange(40)]
    return pick.choice([" ", "\n", " \t "]).join(words)


def test_runs_of_every_period(table):
    pick = random.Random(2)
    rows = [(i, made_text(pick)) for i in range(400)]
    rows += [(1000, None), (1001, ""), (1002, " \n"), (None, "x " * 9), (1, rows[1][1])]
    rows += [(1003, "same " * 100_000), (1004, " ".join(str(k % 5000) for k in range(60_000)))]
    got = {(r.doc_id, r.n_words): ([tuple(x) for x in r.runs], r.collapsed_text) for r in collapse_runs(table(rows)).collect()}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        if len(words) < 10_000:
            assert got[i, len(words)] == plain_runs(words)
    assert got[1003, 100_000] == ([(0, 100_000, 1)], "same")
    assert got[1004, 60_000][0] == [(0, 60_000, 5000)]


def test_no_documents_and_too_few_periods(table):
    assert collapse_runs(table([])).count() == 0
    with pytest.raises(ValueError):
        collapse_runs(table([]), exponent=3)
