"""The prefix trie of conversations, with totals for every node, by truncation peeling.

A node of depth d stands for a distinct sequence of d first turns (role and text); the root has
none. Conversations that share their beginning share nodes, so the trie tells how many tokens a
training run saves by computing shared beginnings once.

1. Every conversation becomes its *path*: 16 bytes of digest per turn. Paths are sorted over all
   tasks by range, copies by their id, so a first turn or a whole conversation that a third of
   all rows share is spread over many tasks.
2. *Peeling.* Each batch of sorted paths is peeled from its greatest depth down: conversations
   that end at this depth join the nodes that survive from below, the nodes are complete and go
   out with their totals, their last turn is stripped, and what is then equal is grouped again.
   Every node is touched once, when it is discovered.
3. *Seams.* Only nodes on the first and last path of a batch can continue in another one. Their
   parts are added up afterwards, less what both sides of a seam have counted.

A null role or text counts as empty. Turns are ordered by ``turn`` (null first), equal ones by
their content. Rows without a conv_id belong to no conversation and are left out, as are other
columns; an empty table has no trie. The turns of one conversation must fit into a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import stored

DIGEST = 16
EMPTY = hashlib.sha256(b"").hexdigest()
TOTALS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE = pa.schema(
    [("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64())]
    + [(x, pa.int64()) for x in TOTALS]
    # Closed nodes carry the digest of the ids that end there, parts of open nodes the ids themselves.
    + [("ends", pa.string()), ("first_end", pa.int64()), ("node_key", pa.binary()), ("parent_key", pa.binary())]
    # The first and last path of every task, to join the seams between tasks.
    + [("task", pa.int32()), ("edge", pa.int32()), ("path", pa.binary()), ("sizes", pa.list_(pa.int32()))]
)
NODE_SQL = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_tokens bigint, ends string, first_end bigint, node_key binary, parent_key binary, "
    "task int, edge int, path binary, sizes array<int>"
)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id, path (digests of its turns on end) and sizes (UTF-8 bytes of each turn's text)."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turn = F.struct("turn", digest.alias("digest"), F.octet_length(text).alias("size"))
    paths = (
        turns.where("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .selectExpr("conv_id", "unhex(array_join(turns.digest, '')) AS path", "turns.size AS sizes")
    )
    if conversations is None:
        return paths
    known = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct()
    return known.join(paths, "conv_id", "left").selectExpr(
        "conv_id", "coalesce(path, X'') AS path", "coalesce(sizes, array()) AS sizes"
    )


def _shared(a: bytes, b: bytes) -> int:
    """Turns that two paths have in common from the start."""
    low, high = 0, min(len(a), len(b)) // DIGEST
    while low < high:
        middle = (low + high + 1) // 2
        if a[: middle * DIGEST] == b[: middle * DIGEST]:
            low = middle
        else:
            high = middle - 1
    return low


def _keys(path: bytes) -> list[bytes]:
    """A name of 16 bytes for every node on a path, the root first."""
    state = hashlib.blake2b(digest_size=DIGEST)
    keys = [state.digest()]
    for at in range(0, len(path), DIGEST):
        state.update(path[at : at + DIGEST])
        keys.append(state.copy().digest())
    return keys


def _peel(ids: np.ndarray, paths: list[bytes], sizes: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
    """The nodes of sorted paths; turn d of conversation k has ``sizes[first[k] + d - 1]`` bytes."""
    length = np.array([len(x) // DIGEST for x in paths])
    shared = np.array([-1, *map(_shared, paths[:-1], paths[1:])])
    # A path's end is a leaf if it is new, and no longer one if the next path goes on from it.
    leaf = (length > shared).astype(np.int64)
    leaf[:-1] -= (shared[1:] == length[:-1]) & (length[1:] > length[:-1])
    names = [str(x) for x in ids.tolist()]
    edges = {0: _keys(paths[0]), 1: _keys(paths[-1])}
    by_length = np.argsort(length, kind="stable")
    ends_at = np.searchsorted(length[by_length], np.arange(length.max() + 2))

    out: dict[str, list] = {x: [] for x in NODE.names}
    rows, parts = np.zeros(0, np.int64), np.zeros((0, 4), np.int64)
    lowest = np.zeros(0, np.int64)
    below = None  # the arrays of the last level that still need their parents
    for depth in range(int(length.max()), -1, -1):
        # Survivors and conversations that end here, each with its first row and totals.
        ended = by_length[ends_at[depth] : ends_at[depth + 1]]
        new = np.stack([np.ones_like(ended), np.zeros_like(ended), leaf[ended], np.zeros_like(ended)], 1)
        order = np.argsort(np.append(rows, ended), kind="stable")
        is_end = (np.arange(len(order)) >= len(rows))[order]
        rows = np.append(rows, ended)[order]
        parts = np.concatenate([parts, new])[order]
        lowest = np.append(lowest, ids[ended])[order]
        # What is equal after the last turn was stripped becomes one node.
        heads = np.flatnonzero(shared[rows] < depth)
        group = np.repeat(np.arange(len(heads)), np.diff(heads, append=len(rows)))
        parts[:, 1] = ~is_end
        parts, lowest = np.add.reduceat(parts, heads), np.minimum.reduceat(lowest, heads)
        finished = np.add.reduceat(is_end.astype(np.int64), heads)
        rows = rows[heads]
        if depth:
            parts[:, 3] += (parts[:, 0] - 1) * sizes[first[rows] + depth - 1]

        keys: list[bytes | None] = [None] * len(rows)
        if length[-1] >= depth:
            keys[-1] = edges[1][depth]
        if length[0] >= depth:
            keys[0] = edges[0][depth]
        if below is not None:
            owner = group[~is_end].tolist()
            out["parent_conv_id"] += [None if keys[k] else int(lowest[k]) for k in owner]
            out["parent_key"] += [keys[k] for k in owner]
        # The conversations that end at a node come first among its rows, by their ids.
        ends, firsts = [EMPTY] * len(rows), [None] * len(rows)
        for k in np.flatnonzero(finished).tolist():
            joined = ",".join(names[rows[k] : rows[k] + finished[k]])
            ends[k] = joined if keys[k] else hashlib.sha256(joined.encode()).hexdigest()
            firsts[k] = int(ids[rows[k]])
        for k in {0, len(rows) - 1}:
            if keys[k] and not finished[k]:
                ends[k] = None
        out["conv_id"].append(lowest)
        out["depth"].append(np.full(len(rows), depth))
        for x, column in zip(TOTALS, parts.T, strict=True):
            out[x].append(column.copy())
        out["ends"] += ends
        out["first_end"] += firsts
        out["node_key"] += keys
        below = rows
    out["parent_conv_id"].append(None)
    out["parent_key"].append(None)
    return _batch({x: np.concatenate(v) if v and isinstance(v[0], np.ndarray) else v for x, v in out.items() if v})


def _batch(columns: dict) -> pa.RecordBatch:
    """Rows of :data:`NODE`; columns not given are null."""
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in NODE], schema=NODE
    )


def _seam(before: bytes, path: bytes, sizes: np.ndarray) -> pa.RecordBatch:
    """What the nodes shared by two neighbouring paths have too much, or too little, if the paths are peeled apart."""
    depth = _shared(before, path)
    longer = len(path) > depth * DIGEST
    lost = -int(not longer or len(before) == depth * DIGEST)
    # Each shared turn below a node is computed once less.
    saved = np.cumsum(np.append(0, sizes[:depth])[::-1])[::-1]
    n = depth + 1
    keys = _keys(path[: depth * DIGEST])
    return _batch(
        {
            "depth": np.arange(n),
            "n_convs": np.zeros(n, np.int64),
            "n_children": np.append(np.full(depth, -1), 0),
            "n_leaves": np.full(n, lost),
            "saved_tokens": saved,
            "node_key": keys,
            "parent_key": [None, *keys[:-1]],
        }
    )


def _peel_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    task, last = TaskContext.get().partitionId(), None

    def edge(place: int, path: bytes, sizes: np.ndarray) -> pa.RecordBatch:
        return _batch({"task": [task], "edge": [place], "path": [path], "sizes": [sizes]})

    for batch in batches:
        if not batch.num_rows:
            continue
        paths = batch.column("path").to_pylist()
        sizes = batch.column("sizes")
        counts = sizes.value_lengths().to_numpy(zero_copy_only=False)
        flat = sizes.flatten().to_numpy().astype(np.int64)
        if last is None:
            yield edge(0, paths[0], flat[: counts[0]])
        else:
            yield _seam(last[0], paths[0], flat[: counts[0]])
        yield _peel(batch.column("conv_id").to_numpy(), paths, flat, np.cumsum(counts) - counts)
        last = paths[-1], flat[len(flat) - counts[-1] :]
    if last is not None:
        yield edge(1, *last)


def _join_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The seams between tasks, from the first and last path of each in order."""
    before = None
    for batch in batches:
        for row in batch.select(["edge", "path", "sizes"]).to_pylist():
            if row["edge"] == 0 and before is not None:
                yield _seam(before, row["path"], np.array(row["sizes"], np.int64))
            before = row["path"]


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Open nodes from their parts, sorted by node and the ids that end there, which stream through the digest."""
    done: list[dict] = []
    node, ended, some = None, hashlib.sha256(), False
    for batch in batches:
        for row in batch.select(["node_key", "parent_key", "conv_id", "depth", *TOTALS, "ends"]).to_pylist():
            ids = row.pop("ends")
            if node is not None and row["node_key"] == node["node_key"]:
                for x in TOTALS:
                    node[x] += row[x]
                node["conv_id"] = min((x for x in (node["conv_id"], row["conv_id"]) if x is not None), default=None)
            else:
                if node is not None:
                    done.append(node | {"ends": ended.hexdigest()})
                node, ended, some = row, hashlib.sha256(), False
            if ids is not None:
                ended.update(("," * some + ids).encode())
                some = True
        if done:
            yield _batch({x: [row[x] for row in done] for x in done[0]})
            done = []
    if node is not None:
        yield _batch({x: [v] for x, v in (node | {"ends": ended.hexdigest()}).items()})


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, turn, role, text).

    conv_id (the smallest member), depth, parent_conv_id (null for the root), n_convs,
    n_children, n_leaves, saved_tokens (UTF-8 bytes of text that sharing the nodes of the
    subtree saves) and ends_sha256 (SHA-256 of the ids of the conversations that end at the
    node, ascending and joined by commas). ``conversations`` may name conversations (conv_id)
    that have no turns; they end at the root.
    """
    paths = stored(conversation_paths(turns, conversations), "conversation-paths")
    ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    peeled = stored(ordered.mapInArrow(_peel_all, NODE_SQL), "trie-nodes")
    # Two rows per task.
    seams = peeled.where("task IS NOT NULL").repartition(1).sortWithinPartitions("task", "edge").mapInArrow(_join_tasks, NODE_SQL)
    parts = peeled.where("node_key IS NOT NULL").unionByName(seams)
    whole = stored(
        parts.repartition("node_key").sortWithinPartitions("node_key", "first_end").mapInArrow(_add_up, NODE_SQL), "open-nodes"
    )
    names = whole.select(F.col("node_key").alias("parent_key"), F.col("conv_id").alias("parent"))
    closed = peeled.where("node_key IS NULL AND task IS NULL")
    below_open = closed.where("parent_key IS NOT NULL").unionByName(whole).join(names, "parent_key", "left")
    columns = ["conv_id", "depth", "parent_conv_id", *TOTALS, F.col("ends").alias("ends_sha256")]
    return (
        closed.where("parent_key IS NULL")
        .select(columns)
        .unionByName(below_open.withColumn("parent_conv_id", F.col("parent")).select(columns))
    )
