"""Connected components of a graph whose links are a table.

Alternates two steps until nothing changes: every node links its larger
neighbours to its smallest one, then every node links its smaller neighbours to
its smallest one. Each step is an aggregate with map-side combining and an
equi-join, so a node with very many links is split like any other skewed key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import WorkTables


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def _link_larger(links: DataFrame) -> DataFrame:
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = _smallest(both).select("a", F.least("a", "low").alias("low"))
    return both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _link_smaller(links: DataFrame) -> DataFrame:
    low = _smallest(links)
    moved = links.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(low.select("a", F.col("low").alias("b"))).distinct()


def components(links: DataFrame, work: WorkTables) -> DataFrame:
    """The component of every linked node, named by its smallest node.

    ``links`` has two columns of one orderable type; direction, repeats and
    links of a node to itself do not matter. Returns (node, root) without the
    nodes that have no link to another node. An empty table gives an empty one.
    """
    a, b = links.columns
    links = (links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
             .where("a > b").distinct())
    links = work.store(links, "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if not state[0] or tuple(state) == seen:
            break
        seen = tuple(state)
        links = work.store(_link_smaller(_link_larger(links)), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
