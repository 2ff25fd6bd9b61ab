"""Score texts with a Katz back-off bigram model counted over the whole corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from busflow.llm.common import id_remainder, read_table
from busflow.llm.word_hashes import hashed_words, mix
from busflow.session import materialize, run_dir, ship_to_workers

#: Words and word pairs that make up at least this share of all training tokens
#: are known to every task. There can be no more than 1/share of each, whatever
#: the size of the corpus. All others are joined by shuffle, where none of them
#: has enough rows to fill a task.
SHARE = 1e-6
#: Counts up to this one are discounted by Good-Turing; larger ones are reliable.
DISCOUNTED = 5
#: Texts handled at a time in a task; bounds its memory.
BLOCK = 2_000
#: Stands for the end of a text.
END = np.uint64(0x5EED)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, BLOCK) for batch in batches for at in range(0, len(batch), BLOCK))


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with an end token after each text, and where each text begins."""
    words, first = hashed_words(column)
    bounds = first + np.arange(len(first))
    tokens = np.full(bounds[-1], END, np.uint64)
    tokens[np.arange(len(words)) + np.repeat(np.arange(len(column)), np.diff(first))] = words
    return tokens, bounds


def _lookup(keys: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    """Position of each key in ``sorted_keys``, or -1."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[at] == keys, at, -1)


def _pairs(tokens: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all tokens that have a history (one before them in their text), and a key for each such pair."""
    inside = np.ones(len(tokens), bool)
    inside[bounds[:-1]] = False
    at = np.flatnonzero(inside)
    history = tokens[at - 1]
    return at, (history << np.uint64(1) | history >> np.uint64(63)) ^ tokens[at]


def _pair_key(history: Column, word: Column) -> Column:
    """The key that ``_pairs`` gives to a pair."""
    return F.shiftleft(history, 1).bitwiseOR(F.shiftrightunsigned(history, 63)).bitwiseXOR(word)


def _count_words(texts: DataFrame) -> DataFrame:
    """``key, n`` of all words and the end of text; each block is counted before it is shuffled."""
    ship_to_workers()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _blocks(batches):
            keys, n = np.unique(_tokens(batch.column(0))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

    return texts.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _count_pairs(texts: DataFrame) -> DataFrame:
    """``history, word, n`` of all neighbours within a text; each block is counted before it is shuffled."""
    ship_to_workers()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _blocks(batches):
            tokens, bounds = _tokens(batch.column(0))
            at, keys = _pairs(tokens, bounds)
            _, first, n = np.unique(keys, return_index=True, return_counts=True)
            tokens, at = tokens.view(np.int64), at[first]
            yield pa.RecordBatch.from_arrays([pa.array(tokens[at - 1]), pa.array(tokens[at]), pa.array(n)],
                                             ["history", "word", "n"])

    return (texts.select("text").mapInArrow(count, "history long, word long, n long")
            .groupBy("history", "word").agg(F.sum("n").alias("n")))


def discounts(counts_of_counts: dict[int, int]) -> list[float]:
    """Katz's factors for counts 1 .. DISCOUNTED; 1 where the statistics don't define one."""
    n = [counts_of_counts.get(r, 0) for r in range(DISCOUNTED + 2)]
    spare = (DISCOUNTED + 1) * n[-1] / n[1] if n[1] else 1
    factors = []
    for r in range(1, DISCOUNTED + 1):
        ratio = (r + 1) * n[r + 1] / n[r] / r if n[r] else 1
        d = (ratio - spare) / (1 - spare) if spare < 1 else 1
        factors.append(d if 0 < d <= 1 else 1.0)
    return factors


class BackoffModel:
    """The part of the model that every task holds: frequent words and frequent pairs.

    A text's score is a sum over its words and pairs. Every word adds its
    single-word log probability and its back-off weight as a history; every
    pair seen in training adds a correction that turns these into the pair's
    own log probability.
    """

    def __init__(self, n_tokens: int, n_words: int, least: float, words: DataFrame, pairs: DataFrame):
        self.total, self.least = n_tokens + 0.5 * (n_words + 1), least
        self.words, self.counts, self.backoff_log = self._sorted(words)
        self.pairs, _, self.pair_log = self._sorted(pairs)

    def _sorted(self, table: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keys, counts and corrections of the frequent entries; nothing is found for position -1."""
        rows = table.where(F.col("n") >= self.least).select("key", "n", "correction").toPandas()
        keys = rows["key"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(keys)
        return (keys[order], np.append(rows["n"].to_numpy(np.int64)[order], 0),
                np.append(rows["correction"].to_numpy(np.float64)[order], 0.0))

    def word_log(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 0.5) / self.total)


def _with_word(pairs: DataFrame, column: str, words: DataFrame, least: float) -> DataFrame:
    """Add the columns of ``words`` for the word in ``column``.

    Frequent words stand in many pairs, which would all meet in one task of a
    shuffle, so those words go to the pairs instead.
    """
    words = words.withColumnRenamed("key", column)
    frequent, others = (words.where(w).drop("n") for w in (F.col("n") >= least, F.col("n") < least))
    return (pairs.join(F.broadcast(frequent), column)
            .unionByName(pairs.join(F.broadcast(frequent.select(column)), column, "left_anti").join(others, column)))


def train_backoff_model(texts: DataFrame, share: float = SHARE) -> tuple[BackoffModel, DataFrame, int]:
    """Count ``text`` of all rows. Returns what tasks hold, the table of all words and pairs, and the token count.

    Pair probabilities are discounted counts over one more than their
    history's count, so that every history keeps some mass for unseen words;
    its back-off weight spreads exactly that mass over the words it has no
    pair with. The table (``key, n, correction``) is partitioned by order:
    1 for words, with their back-off weights, and 2 for pairs.
    """
    spark, folder = texts.sparkSession, run_dir(texts.sparkSession, "backoff-model")
    words = materialize(_count_words(texts), "word-counts")
    size = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    total, least = size["tokens"] + 0.5 * (size["words"] + 1), size["tokens"] * share
    pairs = materialize(_count_pairs(texts), "pair-counts")
    factors = discounts({r["n"]: r["m"] for r in pairs.where(F.col("n") <= DISCOUNTED + 1)
                         .groupBy("n").agg(F.count("*").alias("m")).collect()})
    discounted = F.col("n") * F.element_at(F.array(*map(F.lit, [*factors, 1.0])),
                                           F.least("n", F.lit(DISCOUNTED + 1)).cast("int"))
    pairs = _with_word(pairs, "word", words.select("key", "n", ((F.col("n") + 0.5) / total).alias("single")), least)

    left = 1 - F.sum(discounted) / (F.sum("n") + 1)
    unseen = F.greatest(1 - F.sum("single"), F.lit(0.5 / total))
    weights = pairs.groupBy(F.col("history").alias("key")).agg(F.log10(left / unseen).alias("correction"))
    (words.join(weights, "key", "left").select("key", "n", F.coalesce("correction", F.lit(0.0)).alias("correction"))
     .write.parquet(f"{folder}/order=1"))
    table = spark.read.schema("key long, n long, correction double, order int").parquet(folder)
    histories = table.where("order = 1").select("key", "n", F.col("n").alias("times"), "correction")
    (_with_word(pairs, "history", histories, least)
     .select(_pair_key(F.col("history"), F.col("word")).alias("key"), "n",
             (F.log10(discounted / (F.col("times") + 1) / F.col("single")) - F.col("correction")).alias("correction"))
     .write.parquet(f"{folder}/order=2"))
    table = spark.read.schema(table.schema).parquet(folder)
    model = BackoffModel(size["tokens"], size["words"], least, table.where("order = 1"), table.where("order = 2"))
    return model, table, size["tokens"]


def score_texts(df: DataFrame, model: BackoffModel, table: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` for every row's whole ``text``.

    ``base_score`` uses single words only, ``score`` the back-off model. Words
    and pairs that are not frequent are first taken as unseen, counted once per
    text, and joined with ``table``, which makes up the difference for those it
    has. A null text is an empty one, which has the end token only.
    """
    ship_to_workers()
    kind = df.schema["doc_id"].dataType

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _blocks(batches):
            tokens, bounds = _tokens(batch.column(2))
            word = _lookup(tokens, model.words)
            at, keys = _pairs(tokens, bounds)
            pair = _lookup(keys, model.pairs)
            extra = model.backoff_log[word]
            extra[at] += model.pair_log[pair]
            sums = [np.add.reduceat(x, bounds[:-1]) for x in (
                (word >= 0).astype(np.int64), model.word_log(model.counts[word]), extra)]
            rare = np.concatenate([np.flatnonzero(word < 0), at[pair < 0]])
            key = np.concatenate([tokens[word < 0], keys[pair < 0]])
            text = np.searchsorted(bounds, rare, "right") - 1
            order = np.lexsort((key, text))
            text, key = text[order], key[order]
            new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (key[1:] != key[:-1]))[:len(key)])
            # A row for each text, under a key that spreads them evenly, then one for each of its rare words and pairs.
            row_id = batch.column(0).to_numpy()
            own = [batch.column(1), *map(pa.array, (np.diff(bounds), *sums))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([row_id, row_id[text[new]]])),
                 pa.array(np.concatenate([mix(row_id.view(np.uint64)), key[new]]).view(np.int64)),
                 pa.array(np.concatenate([np.zeros(len(row_id), np.int64), np.diff(np.append(new, len(key)))])),
                 *(pa.concat_arrays([column, pa.nulls(len(new), column.type)]) for column in own)],
                ["row_id", "key", "times", "doc_id", "n_tokens", "known", "base", "extra"])

    parts = df.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", "text").mapInArrow(
        score, f"row_id long, key long, times long, doc_id {kind.simpleString()}, n_tokens long, known long, "
               "base double, extra double")
    is_word = F.col("order") == 1
    rare = table.where(F.col("n") < model.least).select(
        "key", is_word.cast("int").alias("is_word"), "correction",
        F.when(is_word, F.log10(2 * F.col("n") + 1)).otherwise(0.0).alias("word_log"))

    def total(own: str, *found: str) -> Column:
        return F.sum(F.coalesce(own, F.lit(0)) + F.col("times") * sum((F.coalesce(x, F.lit(0)) for x in found), F.lit(0)))

    return (parts.join(rare, "key", "left").groupBy("row_id")
            .agg(F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"),
                 total("known", "is_word").alias("n_known"), total("base", "word_log").alias("base_score"),
                 total("extra", "correction").alias("extra"))
            .select("doc_id", "n_tokens", "n_known", "base_score", (F.col("base_score") + F.col("extra")).alias("score")))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model counted on four fifths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = id_remainder(F.col("doc_id"), 5) == 1
    model, table, n_tokens = train_backoff_model(docs.where(~held_out))
    return (score_texts(docs, model, table)
            .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                    F.lit(n_tokens).cast("long").alias("train_tokens"), "base_score", "score"))
