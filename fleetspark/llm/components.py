"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.common import written


def _least_neighbours(edges: DataFrame) -> DataFrame:
    return written(edges.groupBy("a").agg(F.min("b").alias("least")), "component-least")


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges(a, b)``; root is the smallest node of its component.

    Alternates large-star and small-star steps, which needs a number of rounds logarithmic in the
    component size and never gathers a component in one place. Self-loops and null ends are
    ignored; an empty graph gives an empty table.
    """
    edges = written(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "component-edges",
    )
    state = _state(edges)
    while state[0]:
        # Large star: neighbours above a node hang from the smallest node it knows.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (
            both.join(_least_neighbours(both), "a")
            .where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
            .distinct()
        )
        large = written(large, "component-large")
        # Small star: neighbours below a node, and the node itself, hang from the smallest of them.
        joined = large.join(_least_neighbours(large), "a")
        small = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").unionByName(
            joined.select("a", F.col("least").alias("b"))
        )
        edges = written(small.distinct(), "component-edges")
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
