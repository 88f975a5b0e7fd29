"""From a table of documents to packed training sequences.

Five stages, each over all rows that the one before it kept: toxic documents go, exact copies
go, one document of each group of near copies stays, documents are repeated towards a mix of
languages (none is dropped), and the rest is cut into sequences of token ids.

    python -c "import corpus_pipeline, pyspark.sql as s; corpus_pipeline.run(s.SparkSession.builder.getOrCreate(), '/data')"
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm import exact_dedup, mixing, near_dedup, packing, queries, toxicity
from ledgerline.session import shared_root

# Weights of the languages' tokens in the finished corpus.
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return toxicity.drop_toxic(docs, toxicity.fit(queries.learnable(spark, folder)))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_dedup.drop_near_copies(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    samples = queries.language_samples(spark, folder)
    return mixing.repeat_documents(docs, mixing.mix(docs, samples, LANGUAGE_WEIGHTS, least=1.0))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.pack(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``folder``'s documents; each stage's rows are written before the next reads them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    base = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
