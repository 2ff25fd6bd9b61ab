"""Reproducible shuffle of a corpus into shards with computable places."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from busflow.llm.common import hash_ordered_prefix_sums, read_table

FEISTEL_ROUNDS = 6


def permute(index: Column, n: int, seed: int = 0) -> Column:
    """A pseudo-random permutation of 0 .. n-1 as a column expression.

    A Feistel network permutes the smallest square of at least ``n`` places.
    Results outside 0 .. n-1 are permuted again until they fall inside (cycle
    walking); at most ``side**2 - n`` places lie outside, which bounds the walk.
    """
    side = math.isqrt(max(n, 1) - 1) + 1
    outside = side * side - n

    def network(x: Column) -> Column:
        left, right = F.floor(x / side).cast("long"), x % side
        for r in range(FEISTEL_ROUNDS):
            left, right = right, (left + F.pmod(F.xxhash64(F.lit(seed), F.lit(r), right), F.lit(side))) % side
        return left * side + right

    once = network(index.cast("long"))
    if outside <= 0:
        return once
    walked = F.aggregate(F.sequence(F.lit(1), F.lit(outside)), once,
                         lambda x, _: F.when(x < n, x).otherwise(network(x)))
    return F.when(once < n, once).otherwise(walked)


def shard_rows(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """All columns of ``df`` in ``row``, with ``shard`` and ``slot``.

    Every row gets a global row number from a hash of its contents, the number
    is permuted, and the permuted place ``p`` gives shard ``p % shards`` and
    slot ``p // shards``: shard sizes differ by one row at most and slots have
    no gaps. Reruns agree whatever the partitioning. Equal rows, null values
    and rows without text are placed like any other; an empty input gives an
    empty result.
    """
    place = permute(F.col("before"), df.count(), seed)
    return (hash_ordered_prefix_sums(df, F.lit(1), seed=seed)
            .select("row", place.alias("place"))
            .select("row", (F.col("place") % shards).cast("int").alias("shard"),
                    F.floor(F.col("place") / shards).cast("long").alias("slot")))


def shard_documents(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard_rows(docs, shards).select("row.*", F.lit("rows").alias("law"), "shard", "slot",
                                           F.lit(None).cast("int").alias("grown_shard"))
