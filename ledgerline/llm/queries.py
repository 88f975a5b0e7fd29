"""Corpus queries over a folder of tables; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    exact_dedup,
    extraction,
    line_cleaning,
    mixing,
    near_dedup,
    packing,
    periodic_runs,
    personal_data,
    quality,
    repeated_passages,
    shingle_join,
    toxicity,
)

LANGUAGES = ("en", "de", "fr", "es")
# Classifiers are fitted on at most so many labelled documents, chosen by a hash of their id.
MAX_LABELLED = 8_000


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def held_out() -> Column:
    """A quarter of all documents, set aside by their id: classifiers never learn from their labels."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def _chosen_labels(spark: SparkSession, folder: str) -> DataFrame:
    """At most :data:`MAX_LABELLED` labels, chosen before they meet the texts, so no other text moves."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    return labels.orderBy(F.xxhash64("doc_id")).limit(MAX_LABELLED)


def learnable(spark: SparkSession, folder: str) -> DataFrame:
    """Texts with labels that classifiers may learn from."""
    chosen = _chosen_labels(spark, folder)
    return documents(spark, folder).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def language_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Texts of the labelled sample with their language as ``domain``."""
    chosen = _chosen_labels(spark, folder).select("doc_id")
    docs = documents(spark, folder).select("doc_id", "text", F.col("lang").alias("domain"))
    return docs.join(F.broadcast(chosen), "doc_id", "left_semi").select("text", "domain")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for every text, and how many documents have it."""
    return exact_dedup.find_copies(documents(spark, folder)).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document and the sentence that gave rise to it."""
    scored = toxicity.score(documents(spark, folder), toxicity.fit(learnable(spark, folder)))
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
        "worst_sentence",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document."""
    scored = quality.score(documents(spark, folder), quality.fit(learnable(spark, folder)))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def cleaned_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and the verdict of line-first cleaning on every document."""
    return line_cleaning.clean_lines(documents(spark, folder)).drop("clean_text")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of a document in sequences of 2048 tokens."""
    pieces = packing.pack(documents(spark, folder), length=2048)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    rules = near_dedup.NearDuplicates(shingle_words=3, percent=85)
    return near_dedup.find_near_copies(documents(spark, folder), rules)


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of 50 words that an earlier document has."""
    return repeated_passages.remove_repeated_passages(documents(spark, folder), window=50).drop("kept_text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extraction.extract_text(spark.read.parquet(f"{folder}/pages.parquet"))


def language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use every document for equal numbers of tokens in each of four languages."""
    targets = dict.fromkeys(LANGUAGES, 0.25)
    mixed = mixing.mix(documents(spark, folder), language_samples(spark, folder), targets)
    shares = [F.col("domain")[k].alias(f"share_{x}") for k, x in enumerate(LANGUAGES)]
    return mixed.select("doc_id", "tokens", *shares, "rate", "copies")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data.find_personal_data(documents(spark, folder))
    named = "concat_ws(',', transform({}, x -> concat_ws(':', element_at(array({}), x.kind + 1), x.start, x.stop)))"
    kinds = ", ".join(f"'{x}'" for x in personal_data.KINDS)
    base = "filter(spans, x -> x.kind < 4)"
    return found.select(
        "doc_id",
        *[F.expr(f"size(filter(spans, x -> x.kind = {k}))").cast("long").alias(f"n_{x}") for k, x in enumerate(personal_data.KINDS)],
        F.sha2(F.expr(named.format(base, kinds)), 256).alias("base_sha256"),
        F.expr(named.format("spans", kinds)).alias("spans"),
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: how many, the one with most periods, and digests of all and of what is left."""
    found = periodic_runs.collapse_runs(docs)
    # Runs are in order of start and period, so the first of equal ones stays.
    longest = F.expr(
        "aggregate(runs, CAST(NULL AS struct<start: bigint, length: bigint, period: bigint>), (best, x) -> "
        "IF(best IS NULL OR x.length * best.period > best.length * x.period, x, best))"
    )
    listed = F.expr("array_join(transform(runs, x -> concat(x.start, ',', x.length, ',', x.period, '\n')), '')")
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.expr("longest.length * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents joined to all that share 85 % of their four-word shingles."""
    return shingle_join.join_similar(documents(spark, folder), shingle_words=4, percent=85)
