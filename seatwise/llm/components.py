"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm.frames import staged


def _towards_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Each node's neighbours (only the larger ones, or only the smaller ones
    and itself) linked to the least node among the node and its neighbours.

    The least neighbour is an aggregate joined back, so that a node with very
    many neighbours is never gathered in one place."""
    if larger_only:
        near = links.union(links.select("b", "a")).toDF("node", "near")
    else:
        near = links.select(F.col("b").alias("node"), F.col("a").alias("near"))
    least = near.groupBy("node").agg(F.min("near").alias("least")).select(
        "node", F.least("node", "least").alias("least"))
    moved = near.join(least, "node")
    if larger_only:
        moved = moved.where("near > node").select(F.col("least").alias("a"), F.col("near").alias("b"))
    else:
        moved = moved.select(F.col("least").alias("a"), F.col("near").alias("b")).union(
            least.select("least", "node"))
    return moved.where("a < b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for each node of ``links`` (a, b): root is the least node
    that can be reached. Nodes that have no link, or only one to themselves,
    are left out.

    Turns of the large-star and small-star steps, each written to the shared
    folder, until every node hangs on its root."""
    state = None
    links = staged(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .where("a < b").distinct(), "links")
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return links.select(F.col("b").alias("node"), F.col("a").alias("root")).union(
                links.select("a", "a").distinct())
        state = now
        links = staged(_towards_least(_towards_least(links, True), False), "links")
