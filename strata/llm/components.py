"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
    return tuple(row)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node in ``edges`` (columns ``u``, ``v``)
    that is not itself the smallest node of its component.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones.  Each step is
    a minimum, combined before the shuffle, and an equi-join, so a node with
    very many neighbours is split like any skewed key.  The number of rounds
    grows with the logarithm of the graph, and each is written to the shared
    checkpoint folder.
    """
    edges = edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")) \
        .distinct()
    edges = stored(edges)
    before = None
    while (now := _state(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(least.withColumnRenamed("m", "v").unionByName(smaller).distinct())
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
