"""Mixing documents to target domain weights when a document may belong to several domains.

A classifier trained on a labelled table gives each document a probability per domain. Every
document then gets a rate, the expected number of times it is used, such that the expected
tokens of each domain match the targets. The rates solve a non-negative least-squares problem
by projected gradient steps; a step needs one small vector of domain totals from the cluster
and every document works out its own rate from the vectors so far, so nothing but those
totals ever leaves the executors.

The classifier is a multinomial naive Bayes over letters, counted in whole texts by column
expressions; ``evidence`` says how many letters' worth of proof a text counts for, so that
texts of mixed content keep mixed probabilities. Everything runs as DataFrame operations.

A null or empty text has no tokens: its rate is that of its prior alone and it changes no
total. Repeated rows each get the same rate. A domain without labelled documents or tokens
cannot be raised; its target goes unmet while the others are matched.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import stored

LETTERS = "abcdefghijklmnopqrstuvwxyzäöüßéèêçàñíóáú"


def _letters(text: Column) -> Column:
    """How often each of :data:`LETTERS` occurs in a lower-case text (lengths in bytes need no scan)."""
    return F.array(
        *[
            ((F.octet_length(text) - F.octet_length(F.replace(text, F.lit(x)))) / len(x.encode())).cast("int")
            for x in LETTERS
        ]
    )


def _lowered() -> Column:
    return F.lower(F.coalesce("text", F.lit(""))).alias("lowered")


def _numbers(values: np.ndarray) -> Column:
    return F.array(*[F.lit(float(x)) for x in values])


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def classify(docs: DataFrame, labelled: DataFrame, domains: list[str], evidence: float = 60.0) -> DataFrame:
    """doc_id, tokens (words) and ``domain`` (a probability per entry of ``domains``) of every row.

    ``labelled`` has text and domain; all its rows count.
    """
    lowered = labelled.select("domain", _lowered())
    counts = lowered.select("domain", _letters(F.col("lowered")).alias("letters")).groupBy("domain")
    sums = counts.agg(F.count("*").alias("n"), *[F.sum(F.col("letters")[k]).alias(f"l{k}") for k in range(len(LETTERS))])
    found = {r.domain: r for r in sums.where(F.col("domain").isin(domains)).collect()}
    seen = np.array([[found[d][f"l{k}"] if d in found else 0 for k in range(len(LETTERS))] for d in domains], float)
    prior = np.array([found[d].n if d in found else 0 for d in domains], float) + 0.5
    shares = (seen + 1) / (seen + 1).sum(1, keepdims=True)
    known = np.log(prior / prior.sum())

    size = F.aggregate("letters", F.lit(0), lambda total, x: total + x)
    proof = evidence / F.greatest(size, F.lit(evidence))
    logits = F.array(
        *[
            _dot(F.col("letters"), _numbers(np.log(row))) * F.col("proof") + float(base)
            for row, base in zip(shares, known, strict=True)
        ]
    )
    scaled = F.transform("logits", lambda x: F.exp(x - F.array_max("logits")))
    total = F.aggregate("scaled", F.lit(0.0), lambda total, x: total + x)
    tokens = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    return (
        docs.select("doc_id", tokens.cast("long").alias("tokens"), _lowered())
        .select("doc_id", "tokens", _letters(F.col("lowered")).alias("letters"))
        .select("doc_id", "tokens", "letters", proof.alias("proof"))
        .select("doc_id", "tokens", logits.alias("logits"))
        .select("doc_id", "tokens", scaled.alias("scaled"))
        .select("doc_id", "tokens", F.transform("scaled", lambda x: x / total).alias("domain"))
    )


def fit_rates(
    classified: DataFrame, targets: list[float], least: float = 0.0, max_steps: int = 12, tolerance: float = 1e-3
) -> DataFrame:
    """``classified`` with ``rate`` and ``copies``, so that domain tokens follow ``targets``.

    ``targets`` are weights of the domains. With ``least`` 0 the corpus keeps its number of
    tokens; with ``least`` 1 no document is dropped and the corpus grows instead.
    ``copies`` rounds the rate up or down by a hash of doc_id, right on average.
    """
    size = len(targets)
    weights = np.array(targets, float) / sum(targets)
    part = [F.col("domain")[k] for k in range(size)]
    moments = classified.agg(
        F.sum("tokens").alias("all"),
        *[F.sum(F.col("tokens") * x).alias(f"d{i}") for i, x in enumerate(part)],
        *[F.sum(F.col("tokens") * x * y).alias(f"m{i}_{j}") for i, x in enumerate(part) for j, y in enumerate(part)],
    ).first()
    everything = float(moments["all"] or 0) or 1.0
    totals = np.array([moments[f"d{i}"] or 0.0 for i in range(size)]) / everything
    if least:
        weights = weights * least * max(totals / np.maximum(weights, 1e-9))
    curve = np.array([[moments[f"m{i}_{j}"] or 0.0 for j in range(size)] for i in range(size)]) / everything

    # Steps follow the gradient scaled by the curvature of the squared error.
    scale = np.linalg.pinv(curve + 1e-9 * np.eye(size))
    steps: list[np.ndarray] = []

    def rate() -> Column:
        start = F.lit(max(1.0, float(least)))
        if not steps:
            return start
        history = F.array(*[_numbers(x) for x in steps])
        return F.aggregate(history, start, lambda r, step: F.greatest(F.lit(float(least)), r - _dot(F.col("domain"), step)))

    while len(steps) < max_steps and np.abs(totals * (1 if steps else max(1.0, least)) - weights).max() > tolerance:
        error = totals * (1 if steps else max(1.0, least)) - weights
        steps.append(scale @ error)
        got = classified.withColumn("rate", rate()).agg(
            *[F.sum(F.col("tokens") * F.col("rate") * x).alias(f"d{i}") for i, x in enumerate(part)]
        )
        totals = np.array([x or 0.0 for x in got.first()]) / everything
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    return classified.withColumn("rate", rate()).withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))


def mix(
    docs: DataFrame, labelled: DataFrame, targets: dict[str, float], least: float = 0.0, evidence: float = 60.0
) -> DataFrame:
    """doc_id, tokens, domain probabilities (in the order of ``targets``), rate and copies per row."""
    classified = stored(classify(docs, labelled, list(targets), evidence), "domains")
    return fit_rates(classified, list(targets.values()), least)


def repeat_documents(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """Every row of ``docs`` as many times as ``mixed`` has ``copies`` for its doc_id; columns unchanged."""
    copies = mixed.groupBy(F.col("doc_id").alias("__id")).agg(F.max("copies").alias("__copies"))
    return (
        docs.join(copies, F.col("doc_id").eqNullSafe(F.col("__id")))
        .withColumn("__copy", F.explode(F.array_repeat(F.lit(1), F.col("__copies"))))
        .select(*docs.columns)
    )
