"""Join documents whose word 5-grams have a Jaccard similarity of 0.8 or more, exactly.

Candidates come from PartEnum signatures. Sets are banded by size, so that two
similar sets lie in the same or in neighbouring bands. Within a band their
number of differing shingles is bounded. The shingle domain is divided into
more parts than that, so at least one part holds the same shingles in both
sets, and its contents are the signature they share. In small sets every shingle
is a part of its own, and the signatures are all subsets that leave out as many
shingles as a similar set may lack.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from busflow.llm.common import read_table
from busflow.llm.components import block_pairs, connected_components
from busflow.llm.word_hashes import hashed_words, mix
from busflow.session import materialize, ship_to_workers

SHINGLE_WORDS = 5
#: Links need 100 * intersection >= PERCENT * union.
PERCENT = 80
#: Sets compared with each other in one task, at most twice as many.
BLOCK = 2_000

#: Sets up to this size sign their subsets. Their parts would often be empty, which unlike sets share.
SMALL = 14
#: Stands for the band in signatures of subsets.
_SUBSETS = 127

_FACTORS = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64))
#: First size of each band. The next band begins above size / 0.8, so similar sets are at most one band apart.
_BANDS = [1]
while _BANDS[-1] < 1 << 40:
    _BANDS.append(_BANDS[-1] * 100 // PERCENT + 1)


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """Sorted distinct hashes of every text's word 5-grams; of all its words if there are fewer."""
    words, first = hashed_words(column)
    padded = np.append(words, np.zeros(SHINGLE_WORDS, np.uint64))
    grams = mix(sum(padded[k:k + len(words)] * f for k, f in enumerate(_FACTORS)))
    sets = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= SHINGLE_WORDS:
            sets.append(np.unique(grams[a:b - SHINGLE_WORDS + 1]))
        else:
            sets.append(mix((words[a:b] * _FACTORS[:b - a]).sum(keepdims=True)) if b > a else words[:0])
    return sets


def set_key(shingles: np.ndarray) -> int:
    """One signed 64-bit number for the whole set."""
    return int(mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


@cache
def _left_out(size: int, count: int) -> np.ndarray:
    """Every choice of ``count`` positions of ``size``, one per row."""
    return np.array(list(combinations(range(size), count)), np.int64).reshape(comb(size, count), count)


def subset_signatures(shingles: np.ndarray) -> np.ndarray:
    """Signatures of all subsets that a similar set can have in common with this one.

    A similar set holds at least 80% of these shingles, so both sign what they share.
    """
    hashes = mix(shingles)
    missing = np.concatenate([hashes[_left_out(len(shingles), k)].sum(axis=1, dtype=np.uint64)
                              for k in range(len(shingles) * (100 - PERCENT) // 100 + 1)])
    return (mix(hashes.sum() - missing) | np.uint64(_SUBSETS)).view(np.int64)


def signatures(shingles: np.ndarray) -> list[tuple[int, np.ndarray, int]]:
    """``(band, signatures, needed)`` for the set's subsets if it is small, for its own band and for the next one.

    A pair of sizes a and b differs in at most (a + b) / 9 shingles. If more
    parts than that hold two or more of this set's shingles, one of them is
    untouched, and only such parts are used: a part with a single common
    shingle would bring many unlike sets together. Sets too small for that use
    all parts with a shingle, or all parts. Of two sets the stricter one finds
    the pair. ``needed`` is how many signatures the set shares at least with any similar one.
    """
    n = len(shingles)
    found = [(_SUBSETS, subset_signatures(shingles), 1)] if n <= SMALL else []
    if n * 100 < (SMALL + 1) * PERCENT:  # all similar sets are small as well
        return found
    own = bisect_right(_BANDS, n) - 1
    for band in (own, own + 1):
        largest = _BANDS[band + 1] - 1
        differing = (100 - PERCENT) * (n + min(largest, n * 100 // PERCENT)) // (100 + PERCENT)
        parts = int(1.3 * 2 * largest * (100 - PERCENT) / (100 + PERCENT)) + 1
        part = (shingles >> np.uint64(20)) % np.uint64(parts)
        filled = np.bincount(part.astype(np.int64), minlength=parts)
        least = next((k for k in (2, 1) if (filled >= k).sum() > differing), 0)
        contents = np.zeros(parts, np.uint64)
        np.add.at(contents, part.astype(np.int64), mix(shingles))
        used = np.flatnonzero(filled >= least)
        signed = mix(contents[used] + mix(used.astype(np.uint64) + np.uint64(band << 40)))
        # The band stands in the lowest bits.
        signed = (signed & ~np.uint64(127)) | np.uint64(band)
        found.append((band, signed.view(np.int64), len(used) - differing if least == 2 else 1))
    return found


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = shingle_sets(batch.column(1))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
             pa.array([set_key(s) if len(s) else None for s in sets], pa.int64())], ["doc_id", "n_shingles", "set"])


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``set, signature, needed`` rows. Copies met again in the same task add nothing."""
    seen: set[int] = set()
    for batch in batches:
        for at in range(0, len(batch), 1000):
            keys, signed, needed = [], [], []
            for shingles in shingle_sets(batch.column(0).slice(at, 1000)):
                if len(shingles) and (key := set_key(shingles)) not in seen:
                    seen.add(key)
                    for _, values, least in signatures(shingles):
                        keys.append(np.full(len(values), key))
                        signed.append(values)
                        needed.append(np.full(len(values), least, np.int32))
            if keys:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (keys, signed, needed)],
                                                 ["set", "signature", "needed"])


def similar_sets(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, the first index of those it is linked with, directly or through others."""
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    mark = np.zeros(codes.max() + 1, np.int64)
    root = np.arange(len(sets))
    for i, (a, n) in enumerate(zip(starts, sizes, strict=True)):
        own = codes[a:a + n]
        mark[own] = 1
        shared = np.add.reduceat(mark[codes], starts)
        mark[own] = 0
        linked = np.unique(root[100 * shared >= PERCENT * (n + sizes - shared)])
        if len(linked) > 1:
            root[np.isin(root, linked)] = linked[0]
    return root


def _link(group: pa.Table) -> pa.Table:
    """Links of one pair of blocks as a forest: every set with the first one of its component."""
    sets = shingle_sets(group["text"].combine_chunks())
    keyed = {set_key(s): s for s in sets if len(s)}
    keys = np.array(sorted(keyed), np.int64)
    root = similar_sets([keyed[k] for k in keys.tolist()])
    linked = root != np.arange(len(keys))
    return pa.table({"a": keys[linked], "b": keys[root[linked]]})


def _shared(rows: DataFrame) -> DataFrame:
    """Rows whose signature occurs in two or more sets, with the smallest of these."""
    same = Window.partitionBy("signature")
    return (rows.withColumn("least", F.min("set").over(same)).withColumn("most", F.max("set").over(same))
            .where("least < most").drop("most"))


def join_similar(df: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``doc_id, text``.

    Equal sets are one node from the start. Sets with shared signatures form
    candidate clusters; within each, all pairs are compared exactly, block by
    block, and only a spanning forest of the links is kept. Null texts and
    texts without words have no shingles and stay alone; repeated rows are
    linked like copies; an empty input gives no rows.
    """
    ship_to_workers()
    kind = df.schema["doc_id"].dataType.simpleString()
    docs = materialize(df.select("doc_id", "text").mapInArrow(
        _describe, f"doc_id {kind}, n_shingles long, set long"), "shingle-sets")
    first = materialize(docs.where("set is not null").groupBy("set").agg(F.min("doc_id").alias("first_id")), "set-ids")

    shared = materialize(_shared(df.select("text").mapInArrow(_sign, "set long, signature long, needed int"))
                         .drop("least").distinct(), "shared-signatures")
    band = F.col("signature").bitwiseAND(127).alias("band")
    enough = (shared.groupBy("set", band, "needed").count().where("count >= needed").select("set", "band"))
    likely = shared.withColumn("band", band).join(enough, ["set", "band"], "left_semi")
    clusters = connected_components(_shared(likely).select(F.col("set").alias("a"), F.col("least").alias("b")))

    members = (clusters.withColumnRenamed("node", "set").join(first, "set")
               .select("component", "set", F.col("first_id").alias("doc_id")))
    texts = df.select("doc_id", "text").join(members, "doc_id")
    links = (block_pairs(texts, ["component"], "set", BLOCK).select("component", "left", "right", "text")
             .repartition("component", "left", "right")  # else all of a cluster stays where its texts were joined
             .groupBy("component", "left", "right").applyInArrow(_link, "a long, b long"))
    groups = connected_components(links).withColumnRenamed("node", "set")

    named = groups.join(first, "set")
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = first.join(named.join(names, "component").select("set", "component_id"), "set", "left").select(
        "set", F.coalesce("component_id", "first_id").alias("component_id"))
    return docs.join(classes, "set", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-identical documents, named by their smallest id."""
    return join_similar(read_table(spark, folder, "documents"))
