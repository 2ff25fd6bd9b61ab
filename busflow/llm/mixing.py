"""Mix sources to target weights: how many words of each document a training mix takes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from busflow.llm.common import WORD, read_table
from busflow.operators.scan import prefix_before
from busflow.session import materialize

#: Weights given in turn to the sources in code-point order, null last.
SOURCE_WEIGHTS = (5, 2, 1)
#: A source is repeated at most this many times.
MAX_EPOCHS = 3
#: Targets (one short row per source) are broadcast up to this many sources and joined by shuffle beyond it.
BROADCAST_SOURCES = 50_000


def source_targets(sizes: DataFrame, weights=SOURCE_WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, size``.

    The targets share the total size by weight. No target exceeds
    ``max_epochs`` times its source; the excess is shared by weight among the
    rest. This has a closed form: with sources ordered by how soon they reach
    their limit, the first whose even share fits its limit sets the level for
    all after it. The windows see one row per source.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    by_limit = Window.orderBy("limit_per_weight", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
            .withColumn("limit", F.col("source_size") * F.lit(float(max_epochs)))
            .withColumn("limit_per_weight", F.col("limit") / F.col("weight"))
            .withColumn("limits_before", F.coalesce(F.sum("limit").over(
                by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
            .withColumn("weights_left", F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("share", (F.sum("source_size").over(everything) - F.col("limits_before"))
                        / F.col("weights_left"))
            .withColumn("level", F.max(F.when(F.col("share") <= F.col("limit_per_weight"), F.col("share")))
                        .over(everything))
            .select("source", "source_size",
                    F.least("limit", F.col("weight") * F.col("level")).alias("target")))


def mix_sources(df: DataFrame, size: Column, source: Column) -> DataFrame:
    """``row`` (all columns of ``df``), ``size``, ``source_size``, ``target``, ``taken``, ``copies``.

    Documents of a source stand in hash-random order. The mix takes whole
    passes over the source as long as they fit its target, then the documents
    before the cut. ``taken`` counts words exactly, so a source's sum is its
    target rounded down; of the document under the cut only the words before
    it count. ``copies`` rounds ``taken`` to whole documents for writing.
    Documents without words take nothing; a null source is a source; equal
    rows are separate documents; no rows give no rows.

    Only hashes and sizes are sorted and added up, to find each source's cut.
    The documents themselves stay where they are and compare their own hash with it.
    """
    place = F.struct(*[F.xxhash64(F.lit(seed), "row").alias(f"hash_{seed}") for seed in range(2)])
    rows = (df.select(F.struct("*").alias("row"), size.cast("long").alias("size"), source.alias("source"))
            .withColumn("place", place))
    short = materialize(rows.select("source", "size", "place"), "mix-sizes")
    budget = F.floor("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    targets = materialize(source_targets(short).select(
        F.col("source").alias("target_source"), "source_size", "target", passes.alias("passes"),
        (budget - passes * F.col("source_size")).alias("rest")), "mix-targets")
    cuts = (prefix_before(short, "place", "size", "sum", ("source",), "before")
            .join(targets, F.col("source").eqNullSafe(F.col("target_source")))
            .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("_here")))
            .select(F.col("source").alias("cut_source"), F.col("place").alias("cut"), (F.col("rest") - F.col("before")).alias("left"),
                    F.col("_here").alias("cut_size")))
    targets = materialize(targets.join(cuts, F.col("target_source").eqNullSafe(F.col("cut_source")), "left"), "mix-cuts")
    if targets.count() <= BROADCAST_SOURCES:
        targets = F.broadcast(targets)

    joined = rows.join(targets, F.col("source").eqNullSafe(F.col("target_source")))
    at_cut = F.coalesce(F.col("place") == F.col("cut"), F.lit(False))
    repeated = at_cut & (F.col("cut_size") > F.col("size"))  # equal rows under the cut: each takes its own share
    extra = F.when(F.col("place") < F.col("cut"), F.col("size")).when(at_cut, F.col("left")).otherwise(0)
    single = joined.where(~repeated).withColumn("taken", F.col("passes") * F.col("size") + extra)
    before = F.col("copy") * F.col("size")
    copied = (joined.where(repeated).groupBy("row", "size", "source_size", "target", "passes", "left").agg(F.count("*").alias("n"))
              .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
              .withColumn("taken", F.col("passes") * F.col("size")
                          + F.greatest(F.lit(0), F.least(F.col("size"), F.col("left") - before))))
    columns = ["row", "size", "source_size", "target", "taken"]
    return single.select(*columns).union(copied.select(*columns)).withColumn(
        "copies", F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int"))


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    docs = materialize(read_table(spark, folder, "documents")
                       .select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    return (mix_sources(docs, F.col("size"), F.col("source"))
            .select("row.doc_id", "size", "source_size", "target", "taken"))
