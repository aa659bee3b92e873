"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strewn.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges (a, b)``: root is the smallest node it is linked with.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours.  Each step
    keeps the components and ends in stars around their smallest nodes, after a
    number of rounds that grows with the logarithm of the graph's size.  The
    number of edges never grows, and they are stored between rounds.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    links = stored(links, "links")
    before = None
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = both.groupBy("high").agg(F.least(F.min("low"), F.first("high")).alias("smallest"))
        up = both.where("low > high").join(smallest, "high").select(F.col("low").alias("high"), F.col("smallest").alias("low"))
        up = up.where("high <> low").distinct()
        smallest = up.groupBy("high").agg(F.min("low").alias("smallest"))
        down = up.join(smallest, "high").where("low <> smallest").select(F.col("low").alias("high"), F.col("smallest").alias("low"))
        kept = smallest.select("high", F.col("smallest").alias("low"))
        links = stored(kept.unionByName(down).distinct(), "links")
    roots = links.select(F.col("low").alias("node")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(roots.select("node", F.col("node").alias("root")))
