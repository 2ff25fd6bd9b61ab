"""Find benchmark passages in documents, also when words were changed, added or left out.

The CGK walk embeds edit distance into Hamming distance: a pointer stands on a
word, writes it down, and then moves on or stays, as a random bit for that word
and step says. Two texts that differ by an edit soon walk in step again, so
their written sequences agree in most places. Bit sampling then hashes a few of
these places; similar passages share such a hash at one of many starts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from busflow.llm.common import read_table
from busflow.llm.word_hashes import NOT_WORD, hashed_words, mix
from busflow.session import ship_to_workers

#: A passage matches if at most this share of its words must be edited.
EDITS = 0.25
#: Steps of the walk, which covers half as many words on average, and the least words of an item to use it for.
WALKS = ((16, 12), (4, 4))
#: Random walks, and samples of places from each.
SEEDS = 1
SAMPLES = 3
#: Places in one sample.
PLACES = {16: 6, 4: 3}
#: Items that every task holds at once; more are searched in several passes.
ITEMS_AT_ONCE = 20_000
_SLICE = 1 << 16


def _separated(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with a zero after each text, and where each text begins."""
    words, first = hashed_words(column, NOT_WORD)
    bounds = first + np.arange(len(first))
    tokens = np.zeros(bounds[-1], np.uint64)
    tokens[np.arange(len(words)) + np.repeat(np.arange(len(column)), np.diff(first))] = words
    return tokens, bounds


def walk_hashes(tokens: np.ndarray, steps: int, seed: int, measure: bool = False
                ) -> tuple[list[np.ndarray], np.ndarray]:
    """For walks from every word: a hash of each sample of places, and with ``measure`` how far the last place lies.

    All walks are computed together, from their last step back to the first:
    what a walk writes from step j on depends only on where it stands. The zero
    that ends a text never lets a walk pass.
    """
    rng = np.random.default_rng((steps, seed))
    chosen = np.zeros((SAMPLES, steps), bool)
    for sample in chosen:
        sample[rng.choice(steps, PLACES[steps], replace=False)] = True
    factors = rng.integers(1, 1 << 62, steps, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    bits = np.where(tokens == 0, np.uint64(0), mix(tokens ^ factors[0]))
    hashes = [np.zeros(len(tokens) + 1, np.uint64) for _ in range(SAMPLES)]
    reach = np.zeros(len(tokens) + 1, np.uint8)
    for j in reversed(range(steps)):
        move = (bits >> np.uint64(j) & np.uint64(1)).astype(bool)
        written = tokens * factors[j]
        for h, sample in zip(hashes, chosen, strict=True):
            h[:-1] = np.where(move, h[1:], h[:-1])
            if sample[j]:
                h[:-1] += written
        if measure and j < steps - 1:
            reach[:-1] = np.where(move, reach[1:] + 1, reach[:-1])
    return [h[:-1] for h in hashes], reach[:-1]


class Passage:
    """Words of an item, ready for comparison with text."""

    def __init__(self, words: list[int]):
        self.length = len(words)
        self.edits = int(EDITS * len(words))
        self.places: dict[int, int] = {}
        for i, word in enumerate(words):
            self.places[word] = self.places.get(word, 0) | 1 << i

    def best_match(self, text: list[int]) -> tuple[int, int]:
        """Fewest word edits that turn the item into any part of ``text``, and where that part ends.

        Myers' algorithm: one column of the distance table is a pair of bit sets.
        """
        everything, last = (1 << self.length) - 1, 1 << (self.length - 1)
        more, less, edits = everything, 0, self.length
        best = (edits, 0)
        for end, word in enumerate(text, 1):
            equal = self.places.get(word, 0)
            diagonal = (((equal & more) + more) ^ more) | equal | less
            up, down = less | (everything & ~(diagonal | more)), more & diagonal
            edits += bool(up & last) - bool(down & last)
            up, down = up << 1 & everything, down << 1 & everything
            more = down | (everything & ~(equal | less | up))
            less = up & (equal | less)
            best = min(best, (edits, end))
        return best


class PassageIndex:
    """Sampled walk hashes of all items, from every word that has a whole walk ahead."""

    def __init__(self, texts: list[str | None]):
        tokens, bounds = _separated(pa.array(texts, pa.string()))
        self.items = [Passage(tokens[a:b - 1].tolist()) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        item = np.repeat(np.arange(len(texts)), np.diff(bounds))
        offset = np.arange(len(tokens)) - bounds[item] if len(tokens) else item
        lengths = np.array([p.length for p in self.items], np.int64)
        self.tables = []
        upper = np.inf
        for steps, least in WALKS:
            own = (lengths >= least) & (lengths < upper)
            upper = least
            for seed in range(SEEDS if own.any() else 0):
                hashes, reach = walk_hashes(tokens, steps, seed, measure=True)
                whole = np.flatnonzero(own[item] & (offset + reach < lengths[item]))
                tables = []
                for h in hashes:
                    order = whole[np.argsort(h[whole], kind="stable")]
                    present = np.zeros(1 << 20, bool)
                    present[h[order] >> np.uint64(44)] = True
                    tables.append((present, h[order], item[order], offset[order]))
                self.tables.append((steps, seed, tables))

    def _candidates(self, tokens: np.ndarray) -> np.ndarray:
        """``(item, place in tokens where the item would begin)`` for every shared hash."""
        found = [np.zeros((0, 2), np.int64)]
        for at in range(0, len(tokens), _SLICE):
            for steps, seed, tables in self.tables:
                part = tokens[at:at + _SLICE + steps]
                for h, (present, keys, item, offset) in zip(walk_hashes(part, steps, seed)[0], tables, strict=True):
                    h = h[:_SLICE]
                    place = np.flatnonzero(present[h >> np.uint64(44)])
                    a, b = (np.searchsorted(keys, h[place], side) for side in ("left", "right"))
                    n = b - a
                    entry = np.repeat(a - np.cumsum(n) + n, n) + np.arange(n.sum())
                    found.append(np.column_stack([item[entry], at + np.repeat(place, n) - offset[entry]]))
        return np.unique(np.concatenate(found), axis=0)

    def search(self, column: pa.Array) -> list[list[tuple[int, int, int]]]:
        """For each text ``(item, edits, word where it ends)`` of the closest passage of every item found."""
        tokens, bounds = _separated(column)
        found: list[dict[int, tuple[int, int]]] = [{} for _ in range(len(column))]
        checked = (-1, -1, -1)
        for item, start in self._candidates(tokens).tolist():
            passage = self.items[item]
            text = int(np.searchsorted(bounds, max(start, 0) + passage.length // 2, "right")) - 1
            for t in {text, max(text - 1, 0), min(text + 1, len(column) - 1)} - {len(column)}:
                slack = 2 * passage.edits
                a, b = max(start - slack, bounds[t]), min(start + passage.length + slack, bounds[t + 1] - 1)
                if b - a < passage.length - passage.edits or checked == (item, t, start // max(passage.edits, 1)):
                    continue
                checked = (item, t, start // max(passage.edits, 1))
                edits, end = passage.best_match(tokens[a:b].tolist())
                if edits <= passage.edits:
                    match = (edits, int(a - bounds[t]) + end)
                    found[t][item] = min(found[t].get(item, match), match)
        return [[(item, *match) for item, match in sorted(matches.items())] for matches in found]


def find_passages(df: DataFrame, text: Column, items: DataFrame) -> DataFrame:
    """``row`` (all columns of ``df``) and ``passages``: an array of ``item_id, edits, last_word``.

    ``items`` has ``item_id, text``. Words are compared without case and
    punctuation. Null and empty texts hold no passage; items of fewer than four
    words are left out, as such phrases occur by chance; repeated rows of
    either table are treated alike.
    """
    ship_to_workers()
    named = items.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    passes = -(-named.count() // ITEMS_AT_ONCE)
    marked = df.select(F.struct("*").alias("row"), text.alias("text"),
                       F.array().cast("array<struct<item_id:long,edits:int,last_word:int>>").alias("passages"))
    for k in range(passes):
        part = named.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).orderBy("item_id", "text").collect()
        marked = _search(marked, PassageIndex([r["text"] for r in part]), [r["item_id"] for r in part],
                         last=k == passes - 1)
    return marked.select("row", "passages")


def _search(marked: DataFrame, index: PassageIndex, ids: list[int], last: bool) -> DataFrame:
    """One pass: add the found items to ``passages``. Texts come back from Python only for another pass."""
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32()), ("last_word", pa.int32())]))
    kept = ["row", "passages"] if last else ["row", "passages", "text"]
    source = marked.select(F.struct(*kept).alias("kept"), "text")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                found = [[{"item_id": ids[i], "edits": edits, "last_word": end} for i, edits, end in matches]
                         for matches in index.search(part.column(1))]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, kind)], ["kept", "found"])

    schema = (f"kept {source.schema['kept'].dataType.simpleString()}, "
              "found array<struct<item_id:long,edits:int,last_word:int>>")
    return (source.mapInArrow(search, schema).select("kept.*", "found")
            .withColumn("passages", F.concat("passages", "found")).drop("found"))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, one row for each document and item."""
    docs = read_table(spark, folder, "documents")
    return (find_passages(docs.select("doc_id", "text"), F.col("text"), read_table(spark, folder, "benchmark"))
            .select("row.doc_id", F.explode("passages").alias("p")).select("doc_id", "p.*"))
