"""Connected components of a large graph, as repeated joins over its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmetrics.llm.common import settled


def linked_to_smallest(links: DataFrame, smaller_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them and the node.

    With ``smaller_only``, a node hands over its smaller neighbours and itself,
    else its larger neighbours. A node's minimum is aggregated before it is
    joined back, so a node with very many links is no single task's work.
    """
    flipped = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    if smaller_only:
        sides = flipped.where("a > b").union(links.where("a > b"))
    else:
        sides = links.union(flipped)
    least = sides.groupBy("a").agg(F.min("b").alias("m")).select(
        "a", F.least("a", "m").alias("m"))
    met = sides.join(least, "a")
    if smaller_only:
        out = met.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b")))
    else:
        out = met.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return out.where("a != b").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """node and root (its component's smallest node) for every node in ``links`` (a, b).

    Alternates two steps that keep components and shorten paths, until every
    node is linked to its root alone. The links of each step are written to the
    shared checkpoint folder, as the next step reads them several times. Nodes
    that equal their root are left out.
    """
    links = settled(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where("a != b").distinct())
    state = None
    while True:
        links = settled(linked_to_smallest(links, False))
        links = settled(linked_to_smallest(links, True))
        new = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = new
