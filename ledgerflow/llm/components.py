"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import keep


def _link_to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of each node to its smallest one."""
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    if larger:
        pairs = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    # Merged, as a broadcast would gather up to a whole table of nodes in the driver.
    joined = pairs.join(smallest.hint("merge"), "a")
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            smallest.select("a", F.col("low").alias("b"))
        )
    return moved.where("a != b").distinct()


def _are_stars(links: DataFrame) -> bool:
    """Whether each linked node has a single link, to a node that has none itself."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up")).unionByName(
        links.select(F.col("b").alias("node"), F.lit(0).alias("up"))
    )
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("least"))
    return not nodes.agg(F.count_if((F.col("up") > 1) | (F.col("up") > F.col("least")))).first()[0]


def components(links: DataFrame) -> DataFrame:
    """(a, b): each linked node ``a`` with the smallest node ``b`` of its component.

    ``links`` has pairs (a, b) of longs. The smallest node itself has no row. Links
    are turned towards ever smaller neighbours until every component is a star,
    which takes a number of steps logarithmic in its size.
    """
    links = links.where("a != b").distinct()
    while True:
        links = keep(_link_to_smallest(_link_to_smallest(links, larger=True), larger=False), "component-links")
        if _are_stars(links):
            return links
