"""Group near-identical embeddings: hyperplane hashing, exact cosines, connected components."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busflow.llm.common import read_table
from busflow.llm.components import block_pairs, connected_components
from busflow.session import materialize, ship_to_workers

LEAST_COSINE = 0.9
#: Chance that a pair at the threshold agrees on one random sign, and that it meets in at least one table.
AGREE, RECALL = 1 - math.acos(LEAST_COSINE) / math.pi, 0.995
#: Vectors that one bucket of a table holds on average, at most; more vectors get more bits and more tables.
BUCKET = 500
#: Vectors compared with each other in one task, at most twice as many.
BLOCK = 2_000


def hash_layout(vectors: int) -> tuple[int, int]:
    """Tables and bits for so many vectors: buckets stay small, and the recall at the threshold stays the same."""
    bits = max(10, math.ceil(math.log2(max(1, vectors) / BUCKET)))
    return math.ceil(math.log(1 - RECALL) / math.log(1 - AGREE ** bits)), bits


def sign_codes(vectors: np.ndarray, tables: int, bits: int) -> np.ndarray:
    """For each vector and table, the signs of its products with the table's random hyperplanes."""
    planes = np.random.default_rng(3).normal(size=(vectors.shape[1], tables * bits))
    signs = (vectors @ planes > 0).reshape(len(vectors), tables, bits)
    return (signs << np.arange(bits)).sum(2).astype(np.int32)


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups that the links ``a[i], b[i]`` connect; each group is named by its first member."""
    while True:
        a, b = root[a], root[b]
        open_links = a != b
        if not open_links.any():
            return root
        a, b = a[open_links], b[open_links]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]


def _vectors(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    vectors = flat.reshape(len(column), -1)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)  # squares can't overflow or vanish
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _encoder(tables: int, bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([len(v) for v in batch.column(2)], np.int64)
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                codes = sign_codes(_vectors(part.column(2)), tables, bits)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(codes), pa.list_(pa.int32()))],
                                                 ["first_id", "copies", "embedding", "codes"])
    return encode


def _link(key: tuple, group: pa.Table) -> pa.Table:
    """Links of one pair of blocks in one table: their number for each vector, and the groups that they form.

    A pair that meets in several tables counts in the first one only. The
    groups are connected components, so chains of links stay together.
    """
    table, left, right = (key[k].as_py() for k in (0, 3, 4))
    ids, copies, blocks = (group[c].to_numpy() for c in ("first_id", "copies", "block"))
    vectors, codes = _vectors(group["embedding"].combine_chunks()), np.array(group["codes"].to_pylist(), np.int32)
    rows, columns = np.flatnonzero(blocks == left), np.flatnonzero(blocks == right)
    links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for at in range(0, len(rows), 200):
        a, b = np.nonzero(vectors[rows[at:at + 200]] @ vectors[columns].T >= LEAST_COSINE)
        a, b = rows[at:at + 200][a], columns[b]
        new = ~(codes[a, :table] == codes[b, :table]).any(1) & ((a < b) if left == right else True)
        a, b = a[new], b[new]
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        root = join_roots(root, a, b)
    found = links > 0
    return pa.table({"first_id": ids[found], "links": links[found], "root": ids[root[found]]})


def group_embeddings(df: DataFrame) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding``.

    Equal vectors are compared once and counted as often as they occur; a
    repeated row is another vector. Null, empty and zero vectors and vectors
    with null or non-finite components link with nothing; vectors of different
    lengths never link.
    """
    ship_to_workers()
    vector = F.col("embedding")
    usable = F.coalesce(F.exists(vector, lambda x: x != 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    rows = df.select(F.col("vec_id").cast("long").alias("vec_id"), vector, usable.alias("usable"))
    distinct = materialize(rows.where("usable and vec_id is not null").groupBy("embedding").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")).select("first_id", "copies", "embedding"),
        "distinct-vectors")
    kind = df.schema["embedding"].dataType.simpleString()
    members = (distinct.mapInArrow(_encoder(*hash_layout(distinct.count())),
                                  f"first_id long, copies long, embedding {kind}, codes array<int>")
               .select("*", F.posexplode("codes").alias("table", "code"), F.size("embedding").alias("length")))
    found = materialize(
        block_pairs(members, ["table", "code", "length"], "first_id", BLOCK)
        .repartition("table", "code", "length", "left", "right")
        .groupBy("table", "code", "length", "left", "right")
        .applyInArrow(_link, "first_id long, links long, root long"), "vector-links")
    links = found.groupBy("first_id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("first_id").alias("a"), F.col("root").alias("b")))
    classes = (distinct.join(links, "first_id", "left")
               .join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
               .select("embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                       F.coalesce("component", "first_id").alias("component_id")))
    linked = rows.where("usable and vec_id is not null").join(classes, "embedding")
    alone = rows.where("not usable or vec_id is null").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return (linked.select("vec_id", "n_links", "component_id").union(alone)
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def document_embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-identical embeddings over the whole table."""
    return group_embeddings(read_table(spark, folder, "embeddings"))
