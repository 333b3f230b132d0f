"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlab.llm.scratch import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Group nodes that links join, directly or through others.

    ``edges`` has two long columns ``a`` and ``b``. Returns ``node, component``, one row per
    node that has an edge to another node; the component is its smallest node. Each round
    hooks every node to its smallest neighbour and contracts the graph to the edges between
    the hooked nodes, so a star of any size vanishes in one round and a chain at least
    halves. Groups are only ever aggregated or joined, never gathered in one task.
    """
    edges = written(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    labels = None
    while not edges.isEmpty():
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooks = written(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")), "hooks")
        if labels is None:
            labels = hooks.select(F.col("a").alias("node"), F.col("to").alias("component"))
        else:
            hook = hooks.select(F.col("a").alias("component"), "to")
            labels = labels.join(hook, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
        labels = written(labels, "labels")
        edges = (
            edges.join(hooks.withColumnRenamed("to", "a2"), "a")
            .join(hooks.select(F.col("a").alias("b"), F.col("to").alias("b2")), "b")
            .where("a2 != b2")
            .select(F.greatest("a2", "b2").alias("a"), F.least("a2", "b2").alias("b"))
            .distinct()
        )
        edges = written(edges, "edges")
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels
