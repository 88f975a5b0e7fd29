"""Concatenate-and-cut packing of documents into fixed token sequences.

All documents are put on end in table order and cut every ``length`` tokens, so only the last
sequence has room left. Each document ends with an end token.

1. Every task encodes its documents once and writes their ids with a running sum of tokens.
2. One total per task (not per document) goes to the driver, where a prefix sum gives each
   task's first position in the whole. A document's position follows, and with it, without
   any shuffle, the pieces in which sequence boundaries cut it.

A null text counts as empty and gives its end token alone. Repeated rows are packed each time
they occur, and an empty table gives no sequence. Columns other than doc_id and text are not
used.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import textscan as ts
from ledgerline.llm.tokens import BatchEncoder
from ledgerline.session import shared_root

ENCODED = "doc_id bigint, part int, before bigint, doc_tokens bigint, ids binary"
# Texts encoded at once: the arrays over their characters take some fifty times as much memory.
ENCODED_BYTES = 1 << 19
_encoders: dict[str, BatchEncoder] = {}


def vocabulary(path: str | None = None) -> str:
    """A tokenizer's JSON; by default ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, spec: str, end_id: int = 1) -> DataFrame:
    """Ids (little-endian unsigned 32-bit) of every document, with its place within its task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(spec) or _encoders.setdefault(spec, BatchEncoder(spec))
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows, texts in ts.pieces(batch, size=ENCODED_BYTES):
                ids, counts = encoder.encode(texts)
                ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
                counts += 1
                ends = np.cumsum(counts)
                stored = pa.Array.from_buffers(
                    pa.large_binary(), len(counts), [None, pa.py_buffer(np.append(0, 4 * ends)), pa.py_buffer(ids)]
                )
                columns = [
                    rows.column("doc_id"),
                    pa.array(np.full(len(counts), part, np.int32)),
                    pa.array(before + ends - counts),
                    pa.array(counts),
                    stored.cast(pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in ENCODED.split(", ")])
                before += int(ends[-1])

    return docs.select("doc_id", "text").mapInArrow(run, ENCODED)


def pack(docs: DataFrame, length: int = 2048, spec: str | None = None, end_id: int = 1) -> DataFrame:
    """One row per piece of a document in a sequence.

    doc_id, start (ids of the document before the piece), length, ids, doc_tokens, sequence_id
    and offset (ids of the sequence before the piece).
    """
    spark = docs.sparkSession
    folder = f"{shared_root(spark)}/token-ids-{uuid.uuid4().hex[:12]}"
    encode_documents(docs, spec or vocabulary(), end_id).write.option("compression", "zstd").parquet(folder)
    encoded = spark.read.schema(ENCODED).parquet(folder)

    totals = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("tokens")).orderBy("part").collect()
    tokens = np.array([r.tokens for r in totals], np.int64)
    bases = [(r.part, int(x)) for r, x in zip(totals, np.cumsum(tokens) - tokens, strict=True)]
    placed = encoded.join(F.broadcast(spark.createDataFrame(bases, "part int, base bigint")), "part").withColumn(
        "position", F.col("base") + F.col("before")
    )
    # A piece takes its ids along, so that a long document's ids are not copied whole for each piece.
    cut = f"""inline(transform(
        sequence(position div {length}, (position + doc_tokens - 1) div {length}),
        s -> named_struct(
            'sequence_id', s,
            'start', greatest(s * {length} - position, 0L),
            'stop', least((s + 1) * {length} - position, doc_tokens),
            'ids', substring(
                ids,
                int(4 * greatest(s * {length} - position, 0L) + 1),
                int(4 * (least((s + 1) * {length} - position, doc_tokens) - greatest(s * {length} - position, 0L)))))))"""
    return placed.selectExpr("doc_id", "doc_tokens", "position", cut).selectExpr(
        "doc_id",
        "start",
        "stop - start AS length",
        "ids",
        "doc_tokens",
        "sequence_id",
        f"(position + start) % {length} AS offset",
    )
