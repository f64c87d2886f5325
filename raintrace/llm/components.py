"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raintrace.llm.common import stored


def connected(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); connected nodes share a component, named by one of them.

    In each round a node follows the neighbour that comes first, then that one's own
    choice, and the graph is drawn together along these steps.  The order is that of a
    hash, so a long chain of links shrinks to a part of its length in every round.
    """
    labels = None
    order = F.xxhash64
    links = links.where("a <> b").select("a", "b")
    while True:
        both = links.union(links.select("b", "a")).toDF("node", "near")
        steps = both.groupBy("node").agg(F.min_by("near", order("near")).alias("near"))
        steps = stored(steps.select("node", F.when(order("near") < order("node"), F.col("near")).otherwise(F.col("node")).alias("next")), "steps")
        parents = stored(steps.join(steps.toDF("next", "parent"), "next").select("node", "parent"), "parents")
        if labels is None:
            labels = parents.select("node", F.col("parent").alias("component"))
        else:
            labels = stored(labels.join(parents.toDF("component", "parent"), "component", "left")
                            .select("node", F.coalesce("parent", "component").alias("component")), "components")
        links = stored(links.join(parents.toDF("a", "x"), "a").join(parents.toDF("b", "y"), "b").where("x <> y")
                       .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
        if links.isEmpty():
            return labels
