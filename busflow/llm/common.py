"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Java and Python regular expression of one word: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_remainder(doc_id: Column, modulus: int) -> Column:
    """crc32 of the id written as text, modulo ``modulus``; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % modulus


def hash_ordered_prefix_sums(df: DataFrame, weight: Column, group: Column | None = None, *,
                             seed: int = 0, bucket_bits: int = 12) -> DataFrame:
    """Running sums of ``weight`` over the rows of each ``group`` in a hash-random order.

    Returns ``row`` (a struct of all columns of ``df``), ``weight``, ``group`` and
    ``before``, the weight of the rows ahead of this one. The order follows a
    64-bit hash of the whole row, so it does not depend on how the rows are
    stored or partitioned. The leading bits of that hash cut every group into
    ranges; only one sum per range meets in a window, and each range is then
    summed on its own, so a group holding most of the rows is still spread over
    ``2**bucket_bits`` tasks. Equal rows are counted first and expanded last.
    """
    keyed = (df.select(F.struct("*").alias("row"), weight.cast("long").alias("weight"),
                       (F.lit(0) if group is None else group).alias("group"))
             .withColumn("key", F.xxhash64(F.lit(seed), "row"))
             .withColumn("bucket", F.shiftrightunsigned("key", 64 - bucket_bits).cast("int")))
    ahead = Window.partitionBy("group").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (keyed.groupBy("group", "bucket").agg(F.sum("weight").alias("total"))
              .select(F.col("group").alias("start_group"), F.col("bucket").alias("start_bucket"),
                      F.coalesce(F.sum("total").over(ahead), F.lit(0)).alias("start")))
    distinct = keyed.groupBy("group", "bucket", "key", "row", "weight").agg(F.count("*").alias("copies"))
    inside = (Window.partitionBy("group", "bucket").orderBy("key", "row")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (distinct
            .join(starts, F.col("group").eqNullSafe(F.col("start_group")) & (F.col("bucket") == F.col("start_bucket")))
            .withColumn("first", F.col("start") + F.coalesce(F.sum(F.col("weight") * F.col("copies")).over(inside),
                                                             F.lit(0)))
            .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
            .select("row", "weight", "group", (F.col("first") + F.col("copy") * F.col("weight")).alias("before")))
