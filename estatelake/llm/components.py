"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.operators.stats import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a, b``), where ``component``
    is the smallest node that can be reached.

    Alternates two steps until nothing changes: every node hands its larger neighbours, then its
    smaller ones, over to the smallest node it knows.  Each step is a grouped minimum and a
    join, so a node with very many neighbours is combined before the shuffle and split in the
    join.  The rounds grow with the logarithm of the longest path.  Every round is written to
    the shared folder, which survives a lost executor.  Repeated edges and loops do no harm;
    nodes with only a loop are left out.
    """
    links = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                     F.least("a", "b").alias("b")).distinct(), "links")
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = (both.join(least, "a").where("b > a")
                  .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        larger = materialize(larger, "links")
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = (larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                   .unionByName(least.select("a", F.col("least").alias("b"))).distinct())
        links = materialize(smaller, "links")
        before, state = state, _state(links)
        if state == before:
            break
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct())


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
