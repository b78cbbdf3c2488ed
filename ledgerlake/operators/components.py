"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.sources.io import Scratch, materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): for every node of ``links`` (columns ``a`` and ``b``) the
    smallest node it is connected to, itself included.

    Every round ties the neighbours of a node to the smallest one among them, first
    the larger neighbours, then the smaller ones. The links soon form stars around
    the smallest nodes. Each round is a stored table, so a lost executor costs no
    more than that round."""
    a, b = F.col("a"), F.col("b")
    edges = links.where(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct()
    spark, before = links.sparkSession, None
    rounds = Scratch(spark)
    edges = rounds(edges, "links")
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if state == before:
            break
        before = state
        both = edges.union(edges.select("lo", "hi")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("m"))
        large = both.where("other > node").join(least, "node").select(F.col("other").alias("hi"), F.least("node", "m").alias("lo"))
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi").where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        with rounds:  # drops the round before once the next one is stored
            after = Scratch(spark)
            edges = after(small.union(least).distinct(), "links")
        rounds = after
    with rounds:
        return materialize(
            edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(edges.select("lo", "lo").distinct()), "components")
