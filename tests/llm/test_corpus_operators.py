"""Corpus operators against plain versions of what they compute, over small made-up texts."""

import hashlib
import os
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import exact_dedup, line_cleaning, mixing, near_dedup, packing, personal_data
from ledgerline.llm import quality, repeated_passages, textscan, toxicity

WORDS = [a + b for a in ("ba", "ce", "di", "fo", "gu", "ha") for b in ("lm", "nt", "rsk", "st", "ve", "zo")]


def prose(seed, length):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(WORDS) for _ in range(length))


LONG = prose(1, 30_000)
ODD = [
    (None, "no id"),
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, prose(4, 120)),
    (5, prose(4, 120).replace(" ", "\n ")),
    (6, prose(4, 119) + " end"),
    (7, LONG),
    (8, LONG),
    (9, prose(9, 60) + " " + prose(4, 70)),
    (10, "Éa ß — 日本 it's 'll <|endoftext|>"),
    (10, "another text under one id"),
    (4, prose(4, 120)),
]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_exact_copies(table):
    docs = table(ODD)
    normal = lambda x: re.sub(r"[\x20\x09-\x0D]+", " ", x or "")
    for digest in (exact_dedup.sha256, lambda x: F.substring(F.md5(x.cast("binary")), 1, 1)):
        got = exact_dedup.find_copies(docs, digest=digest).collect()
        assert len(got) == len(ODD)
        texts = {}
        for i, text in ODD:
            texts.setdefault(normal(text), []).append(-1 if i is None else i)
        expected = sorted((i, min(ids), len(ids)) for ids in texts.values() for i in ids)
        assert sorted((-1 if r.doc_id is None else r.doc_id, -1 if r.keep_id is None else r.keep_id, r.group_size) for r in got) == expected
        assert sum(r.kept for r in got) == len(texts)
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns and left.count() == len({normal(x) for _, x in ODD})


def test_an_index_remembers_earlier_documents(table, tmp_path):
    index = str(tmp_path / "index")
    exact_dedup.find_copies(table([(5, "one text"), (6, "two")]), index).count()
    got = {r.doc_id: (r.keep_id, r.kept) for r in exact_dedup.find_copies(table([(9, "one  text"), (8, "three")]), index).collect()}
    assert got == {9: (5, False), 8: (8, True)}


def test_near_copies(table):
    edited = [(100 + k, " ".join(["changed" if i % 97 == k else w for i, w in enumerate(words(prose(3, 400)))])) for k in range(40)]
    rows = [(i, t) for i, t in ODD if i not in (None, 10)] + edited + [(200 + k, prose(200 + k, 80)) for k in range(30)]
    got = {r.doc_id: r for r in near_dedup.find_near_copies(table(rows), near_dedup.NearDuplicates(3, 85)).collect()}
    sets = {}
    for i, text in rows:
        w = words((text or "").lower())
        sets[i] = {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    group = {i: i for i in sets}
    for _ in range(5):
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    assert {i: (r.component_id, r.n_shingles) for i, r in got.items()} == {i: (group[i], len(s)) for i, s in sets.items()}
    assert all(r.kept == (r.component_id == i) for i, r in got.items())


def test_near_copies_among_many_documents_of_one_template(table):
    # Made-up texts: all share 266 words, and only 2k and 2k + 1 share 15 more, which takes them over the limit.
    rows = [(k, f"{prose(5, 266)} {prose(10_000 + k // 2, 15)} {prose(20_000 + k, 19)}") for k in range(2000)]
    got = near_dedup.find_near_copies(table(rows), near_dedup.NearDuplicates(3, 85)).collect()
    assert [(r.doc_id, r.component_id) for r in sorted(got)] == [(k, k - k % 2) for k in range(2000)]


def test_repeated_passages(table):
    rows = [(i, t) for i, t in ODD if i is not None]
    got = repeated_passages.remove_repeated_passages(table(rows)).collect()
    assert len(got) == len(rows)
    first = {}
    for i, text in rows:
        w = words(text)
        for k in range(len(w) - 49):
            first[tuple(w[k : k + 50])] = min(i, first.get(tuple(w[k : k + 50]), i))
    expected = []
    for i, text in rows:
        w = words(text)
        gone = {p for k in range(len(w) - 49) if first[tuple(w[k : k + 50])] < i for p in range(k, k + 50)}
        kept = " ".join(x for p, x in enumerate(w) if p not in gone)
        expected.append((i, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in got) == sorted(expected)


def test_pieces_hold_no_more_than_asked_for_but_one_row_at_least():
    texts = ["abcd", "", "efgh", "ijklmnopqrstuv", "w"]
    batch = pa.RecordBatch.from_pydict({"text": texts})
    found = [rows.column("text").to_pylist() for rows, _ in textscan.pieces(batch, size=8)]
    assert found == [["abcd", "", "efgh"], ["ijklmnopqrstuv"], ["w"]]


def test_packing_is_an_exact_round_trip(table):
    spec = packing.vocabulary()
    tokenizer = Tokenizer.from_str(spec)
    pieces = packing.pack(table(ODD), length=64, spec=spec).orderBy("sequence_id", "offset").collect()
    ids, at = [], 0
    for p in pieces:
        assert (p.sequence_id, p.offset) == divmod(at, 64) and len(p.ids) == 4 * p.length
        at += p.length
        ids += [int.from_bytes(p.ids[k : k + 4], "little") for k in range(0, len(p.ids), 4)]
    texts, own = [], []
    for x in ids:
        own.append(x)
        if x == 1:
            texts.append(own)
            own = []
    assert sorted(texts) == sorted([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for _, t in ODD)


def test_line_cleaning(table):
    good = "\n".join(prose(k, 20) + "." for k in range(5))
    menu = "home | about | news | shop\n" * 3
    rows = [*ODD, (20, good), (21, good + "\n" + menu), (22, " ".join(["%%%" + w for w in words(good)])), (23, good.upper())]
    got = {r.doc_id: r for r in line_cleaning.clean_lines(table(rows)).collect()}
    assert got[20].kept and got[20].clean_text == good and got[20].n_failed_lines == 0
    assert got[21].kept and got[21].clean_text == good and got[21].n_dup_lines == 2
    assert not got[22].kept and not got[23].kept and not got[1].kept
    assert got[22].n_symbols == 300 and got[7].n_words == 30_000


def test_lines_with_separators_or_without_sentences(table):
    # Made-up lines: prose with a few separators, a menu, and words that never end a sentence.
    long = " ".join(prose(k, 20) + (". a | b > c | d" if k == 3 else '."' if k % 2 else "。") for k in range(8))
    menu = "Home | About us | News | Shop | Contact."
    rows = [(1, long), (2, long + "\n" + menu), (3, long + "\n" + prose(50, 40)), (4, long + "\n" + prose(50, 9))]
    got = {r.doc_id: r for r in line_cleaning.clean_lines(table(rows)).collect()}
    assert all(r.kept for r in got.values())
    assert [got[k].clean_text for k in (1, 2, 3, 4)] == [long, long, long, rows[3][1]]


def test_sentence_marks_of_other_scripts(table):
    # Made-up words with the full stops of Urdu, Armenian, Amharic, Khmer and Burmese; Thai has none.
    rows = [(k, " ".join([prose(k, 59) + stop, prose(k + 50, 60) + stop])) for k, stop in enumerate("۔։።។။")]
    rows += [(10, " ".join(chr(0xE01 + k // 9) * (k % 9 + 1) for k in range(90))), (11, prose(11, 120))]
    got = {r.doc_id: r.kept for r in line_cleaning.clean_lines(table(rows)).collect()}
    assert got == {0: True, 1: True, 2: True, 3: True, 4: True, 10: True, 11: False}


def test_classifiers_learn_and_score_every_row(table):
    # "grobnik" stands for an insult; labels are of whole documents.
    rows = [(k, ". ".join([prose(k, 9), prose(-k, 5) + " grobnik" * (k % 3 == 0), prose(k + 999, 9)])) for k in range(300)]
    docs = table(rows)
    labelled = docs.withColumn("toxic", (F.col("doc_id") % 3 == 0).cast("int")).where("doc_id < 200")
    model = toxicity.fit(labelled)
    got = {r.doc_id: r for r in toxicity.score(docs, model).collect()}
    assert all((got[k].score > 0.5) == (k % 3 == 0) for k in range(200, 300))
    assert "grobnik" in got[240].worst_sentence and got[241].worst_sentence is None
    assert toxicity.drop_toxic(docs, model).count() == 200
    shouted = table([(k, t.upper() if k % 2 else t) for k, t in rows])
    fine = quality.fit(shouted.withColumn("quality", 1 - F.col("doc_id") % 2).where("doc_id < 200"))
    assert all((r.score > 0.5) == (r.doc_id % 2 == 0) for r in quality.score(shouted, fine).collect())
    odd = table(ODD)
    assert toxicity.score(odd, model).where("score BETWEEN 0 AND 1").count() == len(ODD)
    assert quality.score(odd, fine).where("score BETWEEN 0 AND 1").count() == len(ODD)


def test_mix_meets_its_targets(table):
    # Two made-up languages with different letters, and some texts of both.
    one, two = "abba cadda bacca " * 30, "mnnom poppo nommo " * 30
    rows = [(k, one) for k in range(60)] + [(k, two) for k in range(60, 80)] + [(k, one + two) for k in range(80, 90)]
    docs = table([*rows, (500, None), (501, "")])
    labelled = docs.where("doc_id < 80").select("text", F.when(F.col("doc_id") < 60, "one").otherwise("two").alias("domain"))
    for least in (0.0, 1.0):
        mixed = mixing.mix(docs, labelled, {"one": 0.5, "two": 0.5}, least=least)
        totals = mixed.agg(*[F.sum(F.expr(f"tokens * rate * domain[{k}]")) for k in range(2)]).first()
        assert totals[0] == pytest.approx(totals[1], rel=0.01)
        assert mixed.count() == 92 and mixed.where(F.col("rate") < least).isEmpty()
    again = mixing.repeat_documents(docs, mixed)
    assert again.columns == docs.columns and again.select("doc_id").distinct().count() == 92


def test_personal_data(table):
    # Made-up addresses, numbers and credentials.
    text = "É mail a.b@c.example.org or +1 (555) 010-9999, 10.0.0.255 not 10.0.0.256; 4111 1111 1111 1111 password=9f8a7b6c5d4e3f2a1b"
    rows = [*ODD, (30, text), *[(k, f"token secret={hashlib.md5(str(k).encode()).hexdigest()} end") for k in range(40, 60)]]
    got = {r.doc_id: [(s.kind, s.start, s.stop) for s in r.spans] for r in personal_data.find_personal_data(table(rows)).collect()}
    found = {personal_data.KINDS[k]: text[a:b] for k, a, b in got[30]}
    assert found == {
        "email": "a.b@c.example.org",
        "phone": "+1 (555) 010-9999",
        "ip": "10.0.0.255",
        "card": "4111 1111 1111 1111",
        "credential": "password=9f8a7b6c5d4e3f2a1b",
    }
    assert got[1] == [] and got[7] == []


def test_personal_data_equals_plain_searches():
    email = re.compile(rb"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
    ip = re.compile(rb"[0-9]+(?:\.[0-9]+){3}")
    pick = random.Random(1)
    for _ in range(20_000):
        word = bytes(pick.choice(b"ab.@@.-_(") for _ in range(pick.randint(1, 18)))
        assert list(personal_data.emails(word)) == [m.span() for m in email.finditer(word)]
        number = bytes(pick.choice(b"12.. ") for _ in range(pick.randint(1, 20)))
        assert [m.span() for m in personal_data.IP.finditer(number)] == [m.span() for m in ip.finditer(number)]


def test_very_long_words_hold_no_personal_data(table):
    rows = [(1, "1" * 1_000_000), (2, "a" * 1_000_000 + "@" + "b" * 1_000_000), (3, "1.1 " * 250_000)]
    assert all(r.spans == [] for r in personal_data.find_personal_data(table(rows)).collect())


def test_empty_tables(table):
    none = table([])
    assert exact_dedup.find_copies(none).count() == 0
    assert near_dedup.find_near_copies(none).count() == 0
    assert repeated_passages.remove_repeated_passages(none).count() == 0
    assert packing.pack(none).count() == 0
    assert line_cleaning.clean_lines(none).count() == 0
    assert personal_data.find_personal_data(none).count() == 0
    labelled = none.selectExpr("*", "1 AS toxic", "1 AS quality")
    assert toxicity.score(none, toxicity.fit(labelled)).count() == 0
    assert quality.score(none, quality.fit(labelled)).count() == 0
    assert mixing.mix(none, none.selectExpr("text", "lang AS domain"), {"en": 1.0}).count() == 0


def test_pipeline_runs_over_a_folder(spark, data_dir):
    import corpus_pipeline

    packed = corpus_pipeline.run(spark, os.path.join(data_dir, "sf0.001"))
    assert packed.where("length > 2048 OR offset + length > 2048").isEmpty()
    filled = packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n < 2048")
    assert packed.count() > 0 and filled.count() <= 1
