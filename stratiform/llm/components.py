"""Connected components of a link table, as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratiform.sources.scratch import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Every linked id with the smallest id of its component, as (id, component).

    ``links`` holds pairs (a, b) of ids; direction, repeats and self-links don't matter, and a pair
    with a null is ignored. In every round each id joins its neighbour (or itself) of lowest random
    priority and links are redrawn between the joined groups, so a star ends in one round and a chain
    in a number of rounds that grows with the logarithm of its length. Each round is written to the
    checkpoint folder; nothing but a row count comes to the driver.
    """
    edges = materialize(_between(links.select("a", "b")), "links")
    joined: list[DataFrame] = []
    while not edges.isEmpty():
        turn = len(joined)
        priority = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("order"), c.alias("id"))
        both = edges.select(F.col("a").alias("id"), F.col("b").alias("other")).union(
            edges.select("b", "a")
        )
        step = materialize(
            both.groupBy("id")
            .agg(F.min(priority(F.col("other"))).alias("low"))
            .select("id", F.least("low", priority(F.col("id")))["id"].alias("root")),
            "roots",
        )
        joined.append(step)
        ends = edges
        for end in ("a", "b"):
            ends = ends.join(step.withColumnRenamed("id", end), end).drop(end)
            ends = ends.withColumnRenamed("root", end)
        edges = materialize(_between(ends), "links")
    if not joined:
        return links.select(F.col("a").alias("id"), F.col("a").alias("component")).limit(0)
    roots = joined[-1]
    for step in reversed(joined[:-1]):
        later = roots.select(F.col("id").alias("root"), F.col("root").alias("last"))
        roots = step.join(later, "root", "left").select("id", F.coalesce("last", "root").alias("root"))
    lowest = roots.groupBy("root").agg(F.min(F.least("id", "root")).alias("component"))
    return roots.join(lowest, "root").select("id", "component")


def _between(links: DataFrame) -> DataFrame:
    """Distinct links between different ids."""
    return (
        links.where("a <> b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
