"""Connected components of a large graph by spreading the smallest node."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import shared_root


# With this setting, Spark deletes a write's shuffle files as soon as the write has ended.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(frame: DataFrame, label: str) -> DataFrame:
    """The frame written to the shared folder and read back: lineage ends there.

    Nothing needs the shuffles before it any more, so they leave the disks at once.
    """
    spark = frame.sparkSession
    folder = f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        frame.write.parquet(folder)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(frame.schema).parquet(folder)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected ``links`` (left, right).

    ``component`` is the smallest node that can be reached. Each round replaces a link's ends
    by the smallest neighbour known for them and drops links that have become loops, so the
    graph shrinks by at least half of its nodes per round. Minima are combined before every
    shuffle, so a node with very many links needs no task of its own.
    """

    def distinct(ends: DataFrame) -> DataFrame:
        ordered = ends.select(F.least("left", "right").alias("left"), F.greatest("left", "right").alias("right"))
        return stored(ordered.where("left < right").distinct(), "links")

    links, steps = distinct(links), []
    while not links.isEmpty():
        ends = links.unionByName(links.select(F.col("right").alias("left"), F.col("left").alias("right")))
        nearest = ends.groupBy("left").agg(F.min("right").alias("up"))
        nearest = nearest.select(F.col("left").alias("node"), F.least("left", "up").alias("up"))
        # A node's smallest neighbour may itself point further down; following it once keeps chains short.
        further = nearest.toDF("up", "next")
        step = stored(nearest.join(further, "up").select("node", F.least("up", "next").alias("up")), "steps")
        steps.append(step)
        links = distinct(
            links.join(step.toDF("left", "a"), "left")
            .join(step.toDF("right", "b"), "right")
            .select(F.col("a").alias("left"), F.col("b").alias("right"))
        )
    if not steps:
        return links.select(F.col("left").alias("node"), F.col("right").alias("component"))
    # Every round's nodes are among those that the round before pointed to.
    known = steps[0].toDF("node", "component")
    for step in steps[1:]:
        moved = step.toDF("component", "up")
        known = known.join(moved, "component", "left").select("node", F.coalesce("up", "component").alias("component"))
    return known
