"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """(a, least): the smallest of each node and its listed neighbours."""
    return edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns ``a``, ``b``)
    that is not itself the smallest node of its component.

    Alternates two rewirings until nothing changes: first every node links
    its larger neighbours to the smallest node it knows, then it links its
    smaller neighbours there. Both keep components intact, never add more
    edges than there are and end in one star per component, after a number
    of passes that grows with the logarithm of the longest chain. Each pass
    is checkpointed, so a lost executor costs one pass at most. Null ends
    and self-links are ignored; an empty list gives an empty result.
    """
    edges = (edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    state = _state(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = (both.filter("b > a").join(_least_neighbour(both), "a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        edges = (edges.join(_least_neighbour(edges), "a")
                 .select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
                 .select("e.a", "e.b").filter("a <> b").distinct().checkpoint())
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
