"""Distributed connected components, and the split of large groups into pairs of blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busflow.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` (its smallest node) for every node of the links ``a, b``.

    Alternates two steps: each node hands its larger neighbours to the
    smallest node it knows, then its smaller ones. Both keep the components
    and end in stars, after a number of turns that grows with the logarithm of
    the longest chain. Each turn is written to the shared folder. A hub with
    very many neighbours is counted before it is joined, so the engine can
    split it.
    """
    def turn(links: DataFrame, larger: bool) -> DataFrame:
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        kept = both.where(F.col("b") > F.col("a")) if larger else both.where(F.col("b") < F.col("a"))
        handed = kept.join(least, "a").select(F.greatest("b", "least").alias("a"), F.least("b", "least").alias("b"))
        own = least.select("a", F.col("least").alias("b"))
        return handed.union(own).where(F.col("a") != F.col("b")).distinct()

    links = materialize(edges.select("a", "b").where(F.col("a") != F.col("b"))
                        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        summary = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if summary == state:
            break
        state = summary
        links = materialize(turn(turn(links, True), False), "links")
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))


def block_pairs(members: DataFrame, cell: list[str], key: str, block: int) -> DataFrame:
    """Repeat ``members`` so that any two of a cell meet in one group of bounded size.

    Cells are cut by a hash of ``key`` into blocks of about ``block`` members.
    Adds ``block`` (the member's own), ``left`` and ``right``: group by the
    cell, ``left`` and ``right`` to see each pair of blocks once.
    """
    sizes = members.groupBy(*cell).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (members.join(sizes, cell)
            .withColumn("block", F.pmod(F.xxhash64(F.lit(9), key), F.col("blocks")).cast("int"))
            .withColumn("other", other)
            .withColumn("left", F.least("block", "other")).withColumn("right", F.greatest("block", "other"))
            .drop("blocks", "other"))
