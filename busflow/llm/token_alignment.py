"""Align the tokens of two tokenizers: a byte-level BPE (A) and a piece BPE with byte fallback (B).

Both cut " " + text into tokens that cover every byte. Where tokens of both end at
the same byte, the text falls into groups; tokens whose bytes overlap are linked.
Copies of a text are aligned once and counted as often as they occur.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busflow.llm.common import read_table
from busflow.session import materialize, run_dir, ship_to_workers

BYTE_LEVEL_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: How a byte-level BPE splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: No token of either tokenizer goes on from a visible character into a space.
LATER_SPACE = re.compile(r"(?<=\S) ")
#: Texts with a space after other white space, or at their start.
SPACES = re.compile(r"\s |^ ")
#: Bytes of text whose words are tokenized together.
BLOCK = 4 << 20
#: Words kept with their links in one task, about; then the table starts anew.
WORDS = 500_000
#: Pairs that make up at least this share of all links are looked up in the tasks: at most 2 million.
HELD_SHARE = 5e-7


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Tokenizers:
    """Both tokenizers with the bytes of their tokens."""

    def __init__(self, byte_level: str, piece: str):
        import sentencepiece
        import tiktoken

        with open(byte_level, encoding="utf-8") as file:
            described = json.load(file)
        of = byte_characters()
        special = {t["id"] for t in described["added_tokens"]}
        ranks = {bytes(of[c] for c in token): i for token, i in described["model"]["vocab"].items() if i not in special}
        encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        model = sentencepiece.SentencePieceProcessor(model_file=piece)
        self.encode = (encoding.encode_ordinary, lambda text: model.encode(text[1:], num_threads=1))
        names = {i: token for token, i in ranks.items()}
        self.tokens = ([names.get(i, b"") for i in range(max(names) + 1)], [
            bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i) else
            b"" if model.is_control(i) or model.is_unknown(i) else
            model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())])
        if len(self.tokens[0]) * len(self.tokens[1]) > 1 << 31:
            raise ValueError("pairs of these vocabularies do not fit an integer")
        self.lengths = tuple(np.array([len(t) for t in tokens]) for tokens in self.tokens)
        # Each id as it is written inside and at the end of its side of a group.
        self.written = tuple((np.array([f"{i}," for i in range(len(tokens))], object),
                              np.array([f"{i}{end}" for i in range(len(tokens))], object))
                             for tokens, end in zip(self.tokens, "|;", strict=True))

    def cut(self, words: list[str]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Ids of A and of B over all words in a row, the bytes of each word, and whether B keeps the word."""
        sizes = np.array([len(w.encode()) for w in words])
        kept = np.ones(len(words), bool)
        ids: tuple[list[int], list[int]] = ([], [])
        start = 0
        for stop, word in enumerate(words, 1):
            # Words in a row are read as in a text. White space at the end of one would run on into the next.
            if stop - start == 2000 or stop == len(words) or not word[-1:].strip():
                self._cut(words[start:stop], start, ids, kept)
                start = stop
        sizes[~kept] = 0
        return [np.array(x, np.int64) for x in ids], sizes, kept

    def _cut(self, words: list[str], at: int, ids: tuple[list[int], list[int]], kept: np.ndarray) -> None:
        text = "".join(words)
        a, b = (encode(text) for encode in self.encode)
        whole = text.encode()
        if all(b"".join(map(tokens.__getitem__, x)) == whole for tokens, x in zip(self.tokens, (a, b), strict=True)):
            ids[0].extend(a)
            ids[1].extend(b)
        elif len(words) == 1:
            kept[at] = False
        else:
            for i, word in enumerate(words):
                self._cut([word], at + i, ids, kept)


tokenizers = cache(Tokenizers)


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...`` for each i in turn, ``counts[i]`` numbers each."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


class WordTable:
    """Links and groups of the words met so far; a word is tokenized and aligned only once.

    No token and no group goes over the start of a word, so a text's links and
    groups are those of its words in a row.
    """

    def __init__(self, both: Tokenizers):
        self.both = both
        self.number: defaultdict[str, int] = defaultdict(itertools.count().__next__)
        self.kept = np.zeros(0, bool)
        self.links = np.zeros(0, np.int32)
        self.counts = np.zeros((0, 4), np.int64)  # tokens of A and of B, groups, links
        self.written: list[str] = []

    def read(self, text: str) -> np.ndarray:
        """The numbers of the text's words. Each stands for a space and what follows up to the next word."""
        words = (LATER_SPACE.split if SPACES.search(text) else _at_spaces)(text)
        return np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))

    def align_new(self) -> None:
        """Tokenize and align the words that were read for the first time since the last call."""
        words = [" " + w for w in itertools.islice(self.number, len(self.written), None)]
        if not words:
            return
        (a, b), sizes, kept = self.both.cut(words)
        ends_a, ends_b = np.cumsum(self.both.lengths[0][a]), np.cumsum(self.both.lengths[1][b])
        # Each stretch between two cuts, of whichever tokenizer, lies in one token of A and one of B.
        cuts, shared = np.union1d(ends_a, ends_b), np.intersect1d(ends_a, ends_b, assume_unique=True)
        links = a[np.searchsorted(ends_a, cuts)] * len(self.both.tokens[1]) + b[np.searchsorted(ends_b, cuts)]
        counts = np.stack([np.diff(np.searchsorted(ends, np.cumsum(sizes), "right"), prepend=0)
                           for ends in (ends_a, ends_b, shared, cuts)], 1)
        # Ids in writing order: group by group, first those of A.
        order = np.argsort(np.concatenate([2 * np.searchsorted(shared, ends_a), 2 * np.searchsorted(shared, ends_b) + 1]),
                           kind="stable")
        pieces = np.concatenate([np.where(np.isin(ends, shared, assume_unique=True), last[ids], inner[ids]) for ids, ends, (inner, last)
                                 in zip((a, b), (ends_a, ends_b), self.both.written, strict=True)])[order].tolist()
        stops = np.cumsum(counts[:, 0] + counts[:, 1]).tolist()
        self.written += ["".join(pieces[i:j]) for i, j in zip([0, *stops], stops)]
        self.kept = np.concatenate([self.kept, kept])
        self.links = np.concatenate([self.links, links.astype(np.int32)])
        self.counts = np.concatenate([self.counts, counts])


def _at_spaces(text: str) -> list[str]:
    return text.split(" ")


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...`` for each i in turn, ``counts[i]`` numbers each."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(values, pa.int32()))


def align_texts(texts: list[str], table: WordTable) -> dict[str, pa.Array]:
    """Measures of every text, and its distinct linked pairs with their numbers.

    A text of which B changes a character has no tokens.
    """
    words = [table.read(text) for text in texts]
    table.align_new()
    sizes = np.array([len(w) for w in words])
    word, text = np.concatenate(words), np.repeat(np.arange(len(texts)), sizes)
    kept = np.bincount(text, ~table.kept[word], len(texts)) == 0
    word, text = word[kept[text]], text[kept[text]]
    a, b, groups, links = (np.bincount(text, table.counts[word, k], len(texts)).astype(np.int64) for k in range(4))
    first = np.cumsum(table.counts[:, 3]) - table.counts[:, 3]
    code = table.links[_ranges(first[word], table.counts[word, 3])].astype(np.int64)
    pairs, times = np.unique(np.repeat(np.arange(len(texts)), links) << 32 | code, return_counts=True)
    written = table.written
    digests = [hashlib.sha256("".join([written[k] for k in w.tolist()])[:-1].encode()).hexdigest() if keep else ""
               for w, keep in zip(words, kept.tolist(), strict=True)]
    distinct = np.bincount(pairs >> 32, minlength=len(texts))
    return {"n_a": pa.array(a), "n_b": pa.array(b), "n_groups": pa.array(groups), "n_links": pa.array(links),
            "groups_sha256": pa.array(digests, pa.string()),
            "pairs": _lists(pairs & 0xFFFFFFFF, distinct), "times": _lists(times, distinct)}


def _align(batches: Iterator[pa.RecordBatch], byte_level: str, piece: str) -> Iterator[pa.RecordBatch]:
    table = WordTable(tokenizers(byte_level, piece))
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy())
        at = 0
        while at < len(batch):
            stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + BLOCK, "right")))
            part = batch.slice(at, stop - at)
            if len(table.written) > WORDS:
                table = WordTable(table.both)
            found = align_texts(part.column("text").to_pylist(), table)
            yield pa.RecordBatch.from_arrays([part.column("text_key"), part.column("copies"), *found.values()],
                                             ["text_key", "copies", *found])
            at = stop


def align_tokenizers(df: DataFrame, byte_level: str, piece: str) -> tuple[DataFrame, DataFrame]:
    """Align both tokenizers over the texts of ``doc_id, text``.

    Returns two tables. The first has for every row ``doc_id, n_a, n_b, n_groups,
    n_links, n_best, count_sum, groups_sha256``: tokens, groups and links of the
    text, the links whose pair is the most frequent one of its token of B, ties
    included, and the sum of the links' corpus-wide pair counts. The second is the
    table of pairs ``a, b, links, best``: how many links of the corpus join two
    ids, and whether no other id of A has more with this ``b``.

    Null and empty texts, and texts of which B changes a character, have no
    tokens: zeros and an empty string. Repeated rows count as often as they
    occur; an empty input gives two empty tables. Both files must be readable on
    every worker.
    """
    ship_to_workers()
    spark = df.sparkSession
    folder = run_dir(spark, "aligned-texts")
    # Texts meet whole, so each is aligned once; one that is copied very often is counted before it is moved.
    (df.where("text != ''").groupBy("text").agg(F.count("*").alias("copies"))
     .select("text", F.unhex(F.sha2("text", 256)).alias("text_key"), "copies")
     .mapInArrow(partial(_align, byte_level=byte_level, piece=piece),
                 "text_key binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                 "pairs array<int>, times array<int>")
     .withColumn("text_id", F.monotonically_increasing_id())
     .write.option("compression", "zstd").parquet(folder))
    texts = spark.read.parquet(folder)
    links = texts.select("text_id", "copies", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")

    pieces = F.lit(len(tokenizers(byte_level, piece).tokens[1]))
    counts = links.groupBy("pair").agg(F.sum(F.col("times") * F.col("copies")).alias("links"))
    highest = counts.groupBy((F.col("pair") % pieces).alias("b")).agg(F.max("links").alias("most"))
    counts = materialize(counts.withColumn("b", F.col("pair") % pieces).join(highest, "b")
                         .select("pair", "links", (F.col("links") == F.col("most")).alias("best")), "pair-counts")

    total = counts.agg(F.coalesce(F.sum("links"), F.lit(0))).first()[0]
    frequent = F.col("links") >= HELD_SHARE * total  # so few that they can be sent to every task
    held = F.broadcast(counts.where(frequent))
    rare = links.join(held, "pair", "left_anti").join(counts.where(~frequent), "pair")
    measures = (links.join(held, "pair").select("text_id", "times", "links", "best")
                .union(rare.select("text_id", "times", "links", "best"))
                .groupBy("text_id").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                        F.sum(F.col("times") * F.col("links")).alias("count_sum")))
    measured = texts.drop("pairs", "times", "copies").join(measures, "text_id", "left").drop("text_id")
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    rows = (df.select("doc_id", F.unhex(F.sha2("text", 256)).alias("text_key")).join(measured, "text_key", "left")
            .select("doc_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers],
                    F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256")))
    return rows, counts.select(F.floor(F.col("pair") / pieces).cast("int").alias("a"), (F.col("pair") % pieces).alias("b"),
                               "links", "best")


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers fall together in every document.

    The tokenizers' files lie in the folder that TOKENIZER_DIR names.
    """
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_LEVEL_FILE, PIECE_FILE))
    return align_tokenizers(read_table(spark, folder, "documents"), *files)[0]
