"""The conversation trie against one built node by node, over small made-up conversations."""

import hashlib
import random

import pytest

from ledgerline.llm.conversation_trie import build_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, n_convs int"


def plain_trie(conversations):
    """Nodes by their first turns: the expected rows of ``build_trie``."""
    members = {}
    for i, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(i)
    rows = []
    for node, ids in members.items():
        below = [x for x in members if x[: len(node)] == node]
        parents = {x[:-1] for x in members if x}
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        rows.append(
            (
                min(ids),
                len(node),
                min(members[node[:-1]]) if node else None,
                len(ids),
                sum(x[:-1] == node for x in members if x),
                sum(x not in parents for x in below),
                saved,
                hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return sorted(rows, key=str)


def rows_of(conversations):
    return [(i, k, role, text, 7) for i, turns in conversations.items() for k, (role, text) in enumerate(turns)]


@pytest.fixture(params=[2, 10_000])
def batch_rows(spark, request):
    """Small batches, so that most nodes continue from one to the next, and the usual ones."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, request.param)
    yield
    spark.conf.set(name, before)


def test_every_node_and_its_totals(spark, batch_rows):
    pick = random.Random(4)
    turn = lambda: (pick.choice(["user", "assistant"]), pick.choice(["a", "bé", ""]))
    conversations = {i * 7 - 50: tuple(turn() for _ in range(pick.randrange(7))) for i in range(150)}
    # Copies of one conversation, and long ones that part at their last turn.
    conversations |= {5000 + i: (("user", "hello"), ("assistant", "hi")) for i in range(60)}
    conversations |= {i: (("user", "hello"),) * 300 + (("user", str(i % 2)),) for i in (9001, 9002, 9003)}
    ids = spark.createDataFrame([(i, "x") for i in conversations], "conv_id bigint, path string")
    shuffled = rows_of(conversations)
    pick.shuffle(shuffled)
    got = build_trie(spark.createDataFrame(shuffled, SCHEMA).repartition(5), ids)
    assert sorted((tuple(r) for r in got.collect()), key=str) == plain_trie(conversations)


def test_nulls_repeated_rows_and_turn_order(spark):
    rows = [
        (1, 2, "user", "b", 0),
        (1, None, "user", "a", 0),
        (2, 1, None, None, 0),
        (2, 1, None, None, 0),
        (None, 1, "user", "no conversation", 0),
    ]
    conversations = {1: (("user", "a"), ("user", "b")), 2: (("", ""), ("", ""))}
    got = build_trie(spark.createDataFrame(rows, SCHEMA))
    assert sorted((tuple(r) for r in got.collect()), key=str) == plain_trie(conversations)


def test_conversations_without_turns_and_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert build_trie(none).count() == 0
    only = build_trie(none, spark.createDataFrame([(3,), (2,)], "conv_id bigint")).collect()
    assert [tuple(r) for r in only] == plain_trie({3: (), 2: ()})
