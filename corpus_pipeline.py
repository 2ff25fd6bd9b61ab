"""Prepare a text corpus for training: five stages from raw documents to numbered shards.

Each stage takes the documents that the one before it kept, and its decisions
take effect in what it returns. ``run`` writes every stage's result to the
shared checkpoint folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busflow.llm.common import read_table
from busflow.llm.decontamination import find_passages
from busflow.llm.language import identify_language, train_language_model
from busflow.llm.mixing import mix_sources, word_count
from busflow.llm.ngram_join import join_similar
from busflow.llm.sharding import shard_rows
from busflow.session import materialize

SHARDS = 8


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told: without text or letters, or too close between two.

    Repeated rows are judged alike, and all stay or all go.
    """
    found = identify_language(docs, F.col("text"), train_language_model(docs))
    return found.where(~F.col("rejected")).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of every group of near-identical documents keep one; repeated rows are such a group.

    Documents without words are like no other, so all of them stay. Rows are
    numbered first, so repeated or null ids neither hide nor multiply documents.
    """
    numbered = materialize(docs.select(F.monotonically_increasing_id().alias("doc_id"), F.struct("*").alias("row")),
                           "numbered-documents")
    first = join_similar(numbered.select("doc_id", "row.text")).where(F.col("doc_id") == F.col("component_id")).select("doc_id")
    return numbered.join(first, "doc_id", "left_semi").select("row.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark, copies included; those without text hold none."""
    found = find_passages(docs, F.col("text"), read_table(spark, folder, "benchmark"))
    return found.where(F.size("passages") == 0).select("row.*")


def mix_by_weight(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights.

    A null source is a source. Documents without words are left out; repeated rows are separate documents.
    """
    mixed = mix_sources(docs, word_count(F.col("text")), F.col("source"))
    return (mixed.where(F.col("copies") > 0)
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("row.*"))


def place_in_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Shuffle all documents into SHARDS shards, repeated rows and those without text included.

    Adds ``shard`` and ``slot``, in place of columns of these names.
    """
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in ("shard", "slot")]
    return shard_rows(docs, SHARDS).select(*kept, "shard", "slot")


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_by_weight),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in turn over the table ``documents`` in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
