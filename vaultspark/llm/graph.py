"""Connected components of links, computed by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultspark.llm.tables import salted_join, written


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is the smallest node reachable.

    Every pass first points each link at the smallest neighbour of its lower
    end, then ties all lower neighbours of a node to the smallest of them.
    Links shrink to stars around the smallest nodes in a few passes, each of
    them linear in the links.  Nodes with very many links are dealt over tasks.
    """
    edges = written(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                         .where("u != v").distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        before = state
        lowest = edges.groupBy(F.col("u").alias("v")).agg(F.min("v").alias("low"))
        jumped = salted_join(edges, lowest, "v", F.col("u"), "left").select(
            "u", F.coalesce("low", "v").alias("v")).distinct()
        lowest = jumped.groupBy("u").agg(F.min("v").alias("low"))
        tied = salted_join(jumped, lowest, "u", F.col("v")).select(F.explode(F.array(
            F.struct(F.col("u").alias("u"), F.col("low").alias("v")),
            F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("e")).select("e.*")
        edges = written(tied.where("u != v").distinct())
