"""Connected components of a graph that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routehouse.session import job_folder


def _written(edges: DataFrame, name: str) -> DataFrame:
    folder = job_folder(edges.sparkSession, name)
    edges.write.parquet(folder)
    return edges.sparkSession.read.schema(edges.schema).parquet(folder)


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie the larger (or the smaller) neighbours of each node to the smallest node near it."""
    both = edges.union(edges.select("b", "a")) if larger else edges
    lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    near = both.join(lowest, "a")
    if larger:
        return near.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return (near.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(lowest.select("a", F.col("low").alias("b"))))


def connected_components(edges: DataFrame, name: str = "components") -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b); component is its smallest node.

    Alternating stars: each round ties the neighbours of every node to the
    smallest of them, which shortens paths exponentially.  Minima are combined
    before the shuffle and a hub's links meet only its one minimum, so adaptive
    execution can split a hub that touches a third of all links.  Rounds go on
    until nothing changes.  Self-links and repeated links are harmless; null
    ends are no links.
    """
    edges = _written(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct(), name)
    state = None
    while True:
        stars = _star(_star(edges, True).where("a != b").distinct(), False).where("a != b").distinct()
        edges = _written(stars, name)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select("b", "b")).distinct())
