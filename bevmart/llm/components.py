"""Connected groups of a graph that is held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bevmart.llm.common import stored


def _link_to_smallest(links: DataFrame) -> DataFrame:
    """One step over each node's larger neighbours and one over its smaller ones.

    Both link them to the smallest node next to it instead. Groups stay as
    they are, and every node comes closer to its group's smallest. The smallest
    neighbours are stored first: Spark splits the links of a node with very
    many only if the other side of the join is no aggregation.
    """
    both = links.union(links.select("b", "a"))
    least = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "least-neighbours")
    links = both.where("b > a").join(least, "a").select(F.col("least").alias("a"), "b").distinct()

    links = stored(links, "links")
    least = stored(links.groupBy("b").agg(F.min("a").alias("least")), "least-neighbours")
    near = links.join(least, "b")
    return near.select(F.col("least").alias("a"), "b").union(near.select("least", "a")).where("a < b").distinct()


def smallest_reachable(nodes: DataFrame, key: str, value: str, links: DataFrame) -> DataFrame:
    """For each node, the smallest ``value`` of any node that links (a, b) lead to: key, smallest.

    Nodes without a link keep their own value. Each step writes the links to
    the shared folder; the steps end when every link leads straight to its
    group's smallest node.
    """
    links = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), "links")
    state = lambda df: df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before = state(links)
    while before[0]:
        links = stored(_link_to_smallest(links), "links")
        now = state(links)
        if now == before:
            break
        before = now
    # Now every b has one link, to the smallest node of its group.
    rooted = nodes.join(links.select(F.col("b").alias(key), F.col("a").alias("root")), key, "left").withColumn(
        "root", F.coalesce("root", key))
    least = stored(rooted.groupBy("root").agg(F.min(value).alias("smallest")), "least-values")
    return rooted.join(least, "root").select(key, "smallest")
