"""The similarity join against a comparison of all pairs, over small made-up texts."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ledgerline.llm import near_dedup, similar_sets, textscan
from ledgerline.llm.shingle_join import boundary, join_similar, overlaps


def plain_groups(rows, length, percent):
    """(doc_id, set size, smallest doc_id of its group), linking all pairs of texts."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[k : k + length]) for k in range(max(1, len(words) - length + 1))} if words else set())
    group = list(range(len(rows)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            group[top(j)] = top(i)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least.setdefault(top(i), []).append(doc_id)
    names = {i: min([x for x in ids if x is not None], default=None) for i, ids in least.items()}
    return sorted([(doc_id, len(sets[i]), names[top(i)]) for i, (doc_id, _) in enumerate(rows)], key=str)


def made_texts(seed):
    """Edited copies in groups small and large, short texts, and texts with common endings."""
    pick = random.Random(seed)
    words = lambda n, kinds=3000: [f"w{pick.randrange(kinds)}" for _ in range(n)]
    texts = []
    for size, copies, edits in [(100, 60, 5), (60, 50, 3), (250, 8, 9), (12, 60, 2), (16, 60, 2), (7, 40, 2), (30, 60, 3)]:
        base = words(size)
        for _ in range(copies):
            text = list(base)
            for _ in range(pick.randrange(edits + 1)):
                at = pick.randrange(len(text))
                text[at : at + pick.randrange(2)] = words(pick.randrange(2)) or [base[0]]
            texts.append(" ".join(text))
    ending = words(40)
    texts += [" ".join(words(40) + ending) for _ in range(40)] + [" ".join(words(pick.randrange(1, 6), 4)) for _ in range(60)]
    odd = [(None, texts[3]), (None, "only here"), (5, None), (5, ""), (6, " \n"), (7, "One"), (7, "one two three"), (8, "ONE")]
    return [*enumerate(texts, 100), (100, texts[0]), (101, texts[100]), *odd]


@pytest.mark.parametrize("length, percent", [(4, 85), (1, 60), (3, 100)])
def test_groups_of_all_similar_pairs(table, length, percent):
    rows = made_texts(length)
    got = join_similar(table(rows), length, percent).collect()
    assert sorted([tuple(r) for r in got], key=str) == plain_groups(rows, length, percent)


def test_near_copies_find_the_same_groups(table):
    rows = made_texts(9)
    got = near_dedup.find_near_copies(table(rows), near_dedup.NearDuplicates(3, 85)).collect()
    assert sorted([tuple(r)[:3] for r in got], key=str) == plain_groups(rows, 3, 85)


def test_sets_unlike_their_pivot_are_entered_under_few_differences(spark):
    """A set of 100 shingles and one with 85 of them and no others are similar, so 16 entries make sure that they meet."""
    common = np.zeros(1 << similar_sets.COUNTED_BITS, np.int64)
    pairs = spark.createDataFrame(
        [(1, 1, 2, 1, list(range(1, 101)), list(range(1001, 1101))), (3, 3, 2, 11, list(range(1, 101)), list(range(1001, 1101)))],
        "node bigint, component bigint, pivot bigint, since bigint, a array<bigint>, b array<bigint>",
    )
    entered = similar_sets._differences(pairs, common, 85).groupBy("node").count().collect()
    assert dict(map(tuple, entered)) == {1: 16, 3: 6}


def test_texts_stand_for_sets_until_they_are_compared(spark, table):
    """The text whose set is asked for is kept as it is, not another one under the same doc_id."""
    made = similar_sets.shingles_of(textscan.texts_of(pa.array(["one two three four"])), 2)
    node = int(similar_sets.node_names(*made)[0])
    nodes = spark.createDataFrame([(node, 1)], "node bigint, least bigint")
    kept = similar_sets.read_sets(table([(1, "one two three four"), (1, "another text")]), nodes, 2)
    assert [tuple(x) for x in kept.collect()] == [(node, "one two three four")]
    sets = similar_sets.with_shingles(kept, ["text"], 2).collect()
    assert sorted(sets[0].text) == sorted(made[0].view(np.int64).tolist())


def test_the_boundary_follows_from_the_cost(spark):
    assert overlaps(10, 85) == [9, 10]
    assert boundary(85) < boundary(95)


def test_no_documents(table):
    assert join_similar(table([])).count() == 0
