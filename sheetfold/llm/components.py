"""Connected components of a graph that is stored as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetfold.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node that has an edge.

    ``edges`` has the columns ``a`` and ``b`` of one orderable type; direction,
    repeats and loops do not matter, and edges with a null end are ignored.
    Returns ``node`` and ``component``, one row per node; no edges give no rows.

    Each pass lets every node follow its smallest neighbour, shortens those
    paths once, and replaces the nodes of an edge by where they lead.  A node
    that leads nowhere smaller has only larger neighbours, so the nodes that
    still have edges at least halve.  Minima are combined before the shuffle
    and both sides of every join are read from tables, so that Spark can split
    the edges of a node which has very many.
    """
    edges = edges.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    edges = stored(edges.distinct(), "edges")
    labels = None
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("next"))
        smallest = stored(smallest, "smallest-neighbours")
        onward = smallest.select(F.col("node").alias("next"), F.col("next").alias("beyond"))
        step = stored(smallest.join(onward, "next").select("node", F.col("beyond").alias("next")), "steps")
        if labels is None:
            labels = step.withColumnRenamed("next", "component")
        else:
            moved = step.withColumnRenamed("node", "component")
            labels = labels.join(moved, "component", "left").select(
                "node", F.coalesce("next", "component").alias("component")
            )
        labels = stored(labels, "components")
        at_a = step.select(F.col("node").alias("a"), F.col("next").alias("to_a"))
        at_b = step.select(F.col("node").alias("b"), F.col("next").alias("to_b"))
        led = edges.join(at_a, "a").join(at_b, "b").filter("to_a <> to_b")
        edges = stored(led.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "edges")
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels
