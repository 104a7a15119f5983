"""Distributed connected components for large graphs.

This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The edge count never grows, no step collects an adjacency list, and
even long paths converge in few iterations. Each edge points from its ``high`` to its ``low`` node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from payvigil.operators.joins import lookup_join
from payvigil.workspace import IterationState


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with the smallest node in its ``component``."""
    endpoint_cols = pairs.columns
    edges = pairs.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    edges = edges.where("high != low")
    state = IterationState(pairs.sparkSession)
    while not _is_star_forest(edges):
        edges = state.advance(_small_star(_large_star(edges)).distinct())
    members = edges.toDF("node", "component")
    return members.union(members.select("component", "component").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each node's incoming edges to the minimum of the node and its neighbours."""
    joined = _with_smallest_neighbour(edges, of="low")
    return joined.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of those neighbours."""
    high = col("high")
    low = col("low")
    smallest = col("smallest")
    return _with_smallest_neighbour(edges, of="high").select(
        when(low == smallest, high).otherwise(low).alias("high"), smallest.alias("low")
    )


def _with_smallest_neighbour(edges: DataFrame, of: str) -> DataFrame:
    smallest_neighbours = edges.groupBy("high").agg(F.min("low")).toDF(of, "smallest")
    return lookup_join(edges, smallest_neighbours, [of])


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("links")
    )
    return degrees.where("is_high = 1 AND links > 1").isEmpty()
