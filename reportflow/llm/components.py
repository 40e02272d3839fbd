"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportflow.llm.storage import keep


def _least_neighbour(links: DataFrame) -> DataFrame:
    """For links (u, v), each u with the smallest of itself and its neighbours as ``m``."""
    return (links.groupBy("u").agg(F.min("v").alias("m"))
            .select(F.col("u").alias("n"), F.least("u", "m").alias("m")))


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = links.select("u", "v").union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (both.join(_least_neighbour(both), F.col("u") == F.col("n")).where("v > u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them (links point to smaller nodes)."""
    joined = links.join(_least_neighbour(links), F.col("u") == F.col("n"))
    pairs = F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
                    F.struct(F.col("u").alias("u"), F.col("m").alias("v")))
    return joined.select(F.explode(pairs).alias("p")).select("p.u", "p.v").where("u > v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Components by alternating large-star and small-star steps until no link changes.

    ``links`` has columns a and b of one orderable type; loops and rows with a
    null are ignored. Returns (node, component) for every node that is not its
    component's smallest, with component the smallest node it can reach. Each
    step is written to the shared folder, and only a count and a checksum of
    the links come to the driver.
    """
    links = keep(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                 .where("a <> b").distinct(), "links")
    seen = None
    while True:
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if state == seen or state[0] == 0:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = state
        links = keep(_small_star(_large_star(links)), "links")
