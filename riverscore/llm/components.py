"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from riverscore.sources.workspace import shared_dir


def components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns ``a`` and ``b``): columns ``node`` and ``component``.

    The label is the smallest node of the component. Edges are moved towards
    smaller nodes until all of them end at a smallest one; the number of rounds
    grows with the logarithm of the longest path. Repeated edges and loops are
    allowed. Each round is checkpointed in the session's shared folder.
    """
    shared_dir(edges.sparkSession)
    edges = _directed(edges).distinct().checkpoint()
    before = None
    while before != (state := _state(edges)):
        before = state
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _to_smallest(both, F.col("b") > F.col("a"))
        edges = _to_smallest(_directed(edges).distinct(), F.lit(True)).distinct().checkpoint()
    return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )


def _directed(edges: DataFrame) -> DataFrame:
    """Each edge from its larger node ``a`` to its smaller node ``b``."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def _to_smallest(edges: DataFrame, moved: Column) -> DataFrame:
    """Link each node ``a``, and its neighbours ``b`` that are ``moved``, to the smallest of them all."""
    smallest = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    neighbours = edges.where(moved).join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _directed(neighbours.union(smallest.select("a", F.col("low").alias("b"))))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
