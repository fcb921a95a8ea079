"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.tables import stored


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link each node of ``(node, other)`` and its smaller neighbours to the
    smallest of them."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    joined = links.join(least, "node")
    others = joined.select(F.col("other").alias("node"), F.col("least").alias("other"))
    return least.select("node", F.col("least").alias("other")).union(others).where("node > other").distinct()


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest node around it."""
    both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    joined = both.join(least, "node").where("other > node")
    return joined.select(F.col("other").alias("node"), F.col("least").alias("other")).where("node > other").distinct()


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node with a link to another one; the
    component is named by its smallest node.

    Links are rewired to smaller nodes until every component is a star. Each
    round is a grouping and a join over at most one link per node and
    neighbour, and is written to the shared folder.
    """
    big, small = F.greatest(left, right), F.least(left, right)
    current = stored(links.select(big.alias("node"), small.alias("other")).where("node > other").distinct())
    state = None
    while True:
        marks = current.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if marks == state or not marks[0]:
            return current.withColumnRenamed("other", "component").union(
                current.select("other", "other").distinct()
            )
        state = marks
        current = stored(_to_smallest(_larger_to_smallest(current)))
