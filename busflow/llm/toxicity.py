"""Toxicity scores from a small convolutional text classifier, trained on all labelled texts.

Spark deals the texts out: tasks train on their own texts, and after each pass
over them all, the tasks' models are averaged. A task holds one model and a few
texts at a time, and only models and counts reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busflow.llm.common import id_remainder, read_table
from busflow.llm.language import LanguageModel, train_language_model
from busflow.llm.word_hashes import NOT_WORD, hashed_words, mix
from busflow.session import materialize, ship_to_workers

#: Letters (bytes) of a word's second embedding.
PREFIX = 5
DIMENSIONS = 8
FILTERS = 6
WIDTHS = (1, 2, 3)
EPOCHS = 4
LEAST_TEXTS = 8
LEAST_SCORE = 3.5
#: Words that don't tell the labels apart have an embedding if they stand in this share of the texts.
#: A text has few words, so few words can.
COMMON = 1e-3
#: Texts that a model sees at least before it is averaged with others, and the most models at a time.
TEXTS_PER_MODEL = 4_000
MODELS = 100
#: Texts handled at a time in a task.
BLOCK = 1_000
#: Near copies share all hashes of some band.
BANDS, BAND = 4, 3
#: Each of these orders hashes in another way.
_ODD = np.random.default_rng(7).integers(1, 1 << 63, BANDS * BAND, np.uint64) * np.uint64(2) + np.uint64(1)
#: Bits of a hash by which its embedding is looked up.
_LEADING = 18
#: Thresholds are found to one part in so many of a unit of log odds.
STEPS = 1_000


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class ConvolutionalClassifier:
    """Hashed word embeddings, filters of several widths, max pooling, and a logistic output.

    A word's embedding is the sum of one for the word and one for its first
    letters, which carries over to endings not seen in training. Only hashes
    found in LEAST_TEXTS training texts have an embedding: the others would only
    memorise those texts.
    """

    def __init__(self, seed: int = 1):
        self.rng = np.random.default_rng(seed)
        self.known = np.zeros(0, np.uint64)
        self.embedding = np.zeros((1, DIMENSIONS), np.float32)  # the last row stays zero
        self.filters = [self.rng.normal(0, 0.3, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
        for f in self.filters:
            f[0, 0, 0] = 1.0
        self.weights = np.full(FILTERS * len(WIDTHS), 0.3, np.float32)
        self.bias = np.full(1, -1, np.float32)
        self.squares = [np.full_like(p, 1e-2) for p in self._parameters()]
        self.thresholds: dict[str, float] = {}

    def _parameters(self) -> list[np.ndarray]:
        return [self.bias, self.weights, *self.filters, self.embedding]

    def learn_words(self, hashes: np.ndarray, odds: np.ndarray) -> None:
        """Give embeddings to ``hashes``; their first dimension starts as ``odds``, the log odds between the labels."""
        order = np.argsort(hashes)
        self.known = hashes[order]
        self.starts = np.searchsorted(self.known, np.arange(1 << _LEADING, dtype=np.uint64) << np.uint64(64 - _LEADING)).astype(np.int32)
        self.embedding = self.rng.normal(0, 0.05, (len(hashes) + 1, DIMENSIONS)).astype(np.float32)
        self.embedding[:-1, 0] = odds[order]
        self.embedding[-1] = 0
        self.squares[-1] = np.full_like(self.embedding, 1e-2)

    def state(self) -> np.ndarray:
        """All that training changes, as one vector."""
        return np.concatenate([p.ravel() for p in [*self._parameters(), *self.squares]])

    def restore(self, state: np.ndarray) -> None:
        at = 0
        for p in [*self._parameters(), *self.squares]:
            p[...] = state[at:at + p.size].reshape(p.shape)
            at += p.size

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        """Rows of the embedding table; the last one for hashes that have no embedding."""
        if not len(self.known):
            return np.zeros(hashes.shape, np.int64)
        # Hashes are spread evenly, so their leading bits say almost where they stand.
        known, at = np.append(self.known, np.uint64(2**64 - 1)), self.starts[hashes >> np.uint64(64 - _LEADING)]
        for _ in range(np.diff(self.starts, append=len(self.known)).max()):
            at += known[at] < hashes
        return np.where(known[at] == hashes, at, len(self.known))

    def _responses(self, rows: np.ndarray, first: np.ndarray):
        """Responses of all filters, text boundaries in them, and the rows of the embedding table they stand on.

        Every text is followed by empty places, so that filters don't reach
        into the next one and an empty text still has a response. All parts of
        all filters meet the embeddings in one product, then each part is shifted
        to the place where its filter begins.
        """
        pad, n = max(WIDTHS), np.diff(first)
        bounds = first + pad * np.arange(len(first))
        padded = np.full((bounds[-1], rows.shape[1]), len(self.known), np.int64)
        padded[np.arange(len(rows)) + pad * np.repeat(np.arange(len(n)), n)] = rows
        embedded = sum(np.take(self.embedding, feature, axis=0) for feature in padded.T)
        products = np.hstack([part for f in self.filters for part in f]).T @ embedded.T
        responses, at = np.zeros((FILTERS * len(WIDTHS), len(padded)), np.float32), 0
        for w, width in enumerate(WIDTHS):
            for k in range(width):
                responses[w * FILTERS:(w + 1) * FILTERS, :len(padded) - k] += products[at:at + FILTERS, k:]
                at += FILTERS
        return responses, bounds, padded

    def raw(self, hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Log odds of each text before calibration, computed some texts at a time to bound memory."""
        found = [np.zeros(0)]
        for at in range(0, len(first) - 1, 30):
            part = first[at:at + 31]
            responses, bounds, _ = self._responses(self.rows(hashes[part[0]:part[-1]]), part - part[0])
            found.append(self.weights @ np.maximum(np.maximum.reduceat(responses, bounds[:-1], axis=1), 0) + self.bias)
        return np.concatenate(found)

    def fit(self, hashes: np.ndarray, first: np.ndarray, labels: np.ndarray, rng: np.random.Generator,
            batch: int = 50, rate: float = 0.1) -> None:
        """One pass of stochastic gradient steps (Adagrad) on the logistic loss."""
        n, rows = np.diff(first), self.rows(hashes)
        steps = [rate] + [0.3 * rate] * (1 + len(self.filters))
        order = rng.permutation(len(n))
        for i in range(0, len(order), batch):
            chosen = order[i:i + batch]
            part = np.concatenate([rows[first[d]:first[d + 1]] for d in chosen])
            responses, bounds, padded = self._responses(part, np.concatenate([[0], np.cumsum(n[chosen])]))
            where = np.stack([a + responses[:, a:b].argmax(1) for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
            top = responses[np.arange(len(responses)), where]
            active = np.maximum(top, 0)
            error = (_sigmoid(active @ self.weights + self.bias) - labels[chosen]) / len(chosen)
            back = error[:, None] * self.weights * (top > 0)
            gradients = [error.sum(), active.T @ error]
            touched, slopes = [], []
            for w, f in enumerate(self.filters):
                own = slice(w * FILTERS, (w + 1) * FILTERS)
                gradient = np.zeros_like(f)
                for k in range(len(f)):
                    for at in padded[np.minimum(where[:, own] + k, len(padded) - 1)].transpose(2, 0, 1):
                        gradient[k] += np.einsum("bf,bfd->df", back[:, own], self.embedding[at])
                        touched.append(at.ravel())
                        slopes.append((back[:, own, None] * f[k].T).reshape(-1, DIMENSIONS))
                gradients.append(gradient)
            ids, places = np.unique(np.concatenate(touched), return_inverse=True)
            slope = np.zeros((len(ids), DIMENSIONS), np.float32)
            np.add.at(slope.reshape(-1), (places[:, None] * DIMENSIONS + np.arange(DIMENSIONS)).ravel(),
                      np.concatenate(slopes).astype(np.float32).ravel())
            slope[ids == len(self.known)] = 0
            for p, g, s, step in zip(self._parameters(), gradients, self.squares, steps, strict=False):
                s += g * g
                p -= step * g / np.sqrt(s)
            self.squares[-1][ids] += slope * slope
            self.embedding[ids] -= 0.1 * rate * slope / np.sqrt(self.squares[-1][ids])

    def calibrate(self, language: str, outputs: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> None:
        """Set the threshold of a language ("" serves all others) to the output with the fewest errors.

        ``clean`` and ``toxic`` count the texts with each of the ``outputs``, which ascend.
        """
        if min(clean.sum(), toxic.sum()) < 20:
            return
        errors = np.concatenate([[0], np.cumsum(toxic)]) + np.concatenate([np.cumsum(clean[::-1])[::-1], [0]])
        cuts = np.concatenate([[outputs[0] - 1], (outputs[1:] + outputs[:-1]) / 2, [outputs[-1] + 1]])
        self.thresholds[language] = float(np.median(cuts[errors == errors.min()]))

    def score(self, raw: np.ndarray, languages: list[str]) -> np.ndarray:
        common = self.thresholds.get("", 0.0)
        return _sigmoid(raw - np.array([self.thresholds.get(x, common) for x in languages]))


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes for every word: all of it, and its first letters."""
    words, first = hashed_words(column, NOT_WORD, PREFIX)
    return np.column_stack([words[:, 0], ~words[:, 1]]), first


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, BLOCK) for batch in batches for at in range(0, len(batch), BLOCK))


def _sketches(column: pa.Array) -> np.ndarray:
    """BANDS numbers for each text. Near copies are likely to share one, other texts are not.

    A number stands for the least of BAND hashes over the text's word triples.
    """
    words, first = hashed_words(column, NOT_WORD)
    n = np.diff(first)
    filled, found = np.flatnonzero(n), np.zeros((len(n), BANDS), np.uint64)
    if not len(filled):
        return found.view(np.int64)
    padded = np.append(words, np.zeros(2, np.uint64))
    triples = mix(padded[:-2] + (padded[1:-1] << np.uint64(20)) + (padded[2:] << np.uint64(40)))
    for back in (1, 2):  # the last words of a text begin no triple; the first triple stands there once more
        long = n >= 3
        triples[first[1:][long] - back] = triples[first[:-1][long]]
    for short in np.flatnonzero((n > 0) & (n < 3)):  # too short for a triple of its own words
        triples[first[short]:first[short + 1]] = words[first[short]:first[short + 1]]
    for look in range(BANDS * BAND):
        least = np.minimum.reduceat(triples * _ODD[look], first[filled])
        found[filled, look // BAND] = mix(found[filled, look // BAND] + least)
    return found.view(np.int64)


def _varied_texts(docs: DataFrame, labels: DataFrame | None) -> DataFrame:
    """``text, toxic`` of all labelled texts, where near copies with the same label count once.

    Copies would let the classifier take any of their words as a sign. Labels
    meet the sketches of texts first, so whole texts are moved only once.
    """
    texts = docs.where(F.col("text").isNotNull()).withColumn("id", F.xxhash64("doc_id", "text"))
    mark = "toxic" if labels is None else "doc_id"

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _blocks(batches):
            bands = _sketches(batch.column(2))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *(pa.array(b) for b in bands.T)],
                                             ["id", mark, *(f"band{k}" for k in range(BANDS))])

    marks = texts.select("id", mark, "text").mapInArrow(
        sketch, f"id long, {mark} {texts.schema[mark].dataType.simpleString()}, " + ", ".join(f"band{k} long" for k in range(BANDS)))
    if labels is not None:
        marks = marks.join(labels, "doc_id")
    bands = F.posexplode(F.array(*(f"band{k}" for k in range(BANDS)))).alias("place", "band")
    chosen = (marks.where(F.col("toxic").isin(0, 1)).select("id", "toxic", bands)
              .groupBy("toxic", "place", "band").agg(F.min("id").alias("id"))
              .groupBy("id", "toxic").agg(F.count("*").alias("n")).where(F.col("n") == BANDS).drop("n"))
    return (texts.select("id", "text").join(chosen, "id").groupBy("id", "toxic").agg(F.first("text").alias("text"))
            .select("text", F.col("toxic").cast("int").alias("toxic")))


def _count_words(examples: DataFrame) -> DataFrame:
    """``word, clean, toxic``: how many texts of each label have a word or its first letters."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _blocks(batches):
            words, first = _features(batch.column(0))
            values, codes = np.unique(words, return_inverse=True)
            text = np.repeat(np.arange(len(batch)), np.diff(first))
            seen = np.unique((text[:, None] * len(values) + codes.reshape(words.shape)).ravel())
            toxic = batch.column(1).to_numpy()[seen // max(len(values), 1)] == 1
            counts = [np.bincount(seen[y] % max(len(values), 1), minlength=len(values)) for y in (~toxic, toxic)]
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), *map(pa.array, counts)], ["word", "clean", "toxic"])

    return (examples.mapInArrow(count, "word long, clean long, toxic long")
            .groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))


def _train_pass(examples: DataFrame, model: ConvolutionalClassifier, number: int) -> None:
    """Let every task go on training ``model`` with its own texts, then take the mean of their models."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng, texts = np.random.default_rng(number), 0
        for batch in _blocks(batches):
            model.fit(*_features(batch.column(0)), batch.column(1).to_numpy(), rng)
            texts += len(batch)
        state = model.state()
        for at in range(0, len(state) if texts else 0, 1 << 16):
            values = pa.array([state[at:at + (1 << 16)]], pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([texts]), values], ["at", "texts", "state"])

    def mean(parts: pa.Table) -> pa.Table:
        states = np.stack(parts["state"].to_numpy())
        values = np.average(states, axis=0, weights=parts["texts"].to_numpy()).astype(np.float32)
        return pa.table({"at": parts["at"][:1], "state": pa.array([values], pa.list_(pa.float32()))})

    parts = (examples.mapInArrow(train, "at long, texts long, state array<float>")
             .groupBy("at").applyInArrow(mean, "at long, state array<float>").toArrow().sort_by("at"))
    model.restore(np.concatenate(parts["state"].to_numpy()))


def _calibrate(examples: DataFrame, model: ConvolutionalClassifier, languages: LanguageModel) -> None:
    """Set the thresholds from the outputs for all texts, counted by language."""

    def outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _blocks(batches):
            raw = np.rint(np.clip(model.raw(*_features(batch.column(0))), -30, 30) * STEPS).astype(np.int64)
            guesses = [languages.predict(text.as_py())[0] for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(guesses, pa.string()), pa.array(raw), batch.column(1)],
                                             ["language", "output", "toxic"])

    counts = (examples.mapInArrow(outputs, "language string, output long, toxic int").groupBy("language", "output")
              .agg(F.count_if(F.col("toxic") == 0).alias("clean"), F.count_if(F.col("toxic") == 1).alias("toxic")).toPandas())
    for language, own in [("", counts), *counts.groupby("language")]:
        own = own.groupby("output")[["clean", "toxic"]].sum().sort_index()
        model.calibrate(language, own.index.to_numpy() / STEPS, own["clean"].to_numpy(), own["toxic"].to_numpy())


def train_toxicity_model(docs: DataFrame, languages: LanguageModel, labels: DataFrame | None = None) -> ConvolutionalClassifier:
    """Train on ``text`` and ``toxic`` (0 or 1) of all whole texts that have a label.

    ``toxic`` is a column of ``docs``, or of ``labels`` by ``doc_id``. Near copies count once per label.
    """
    ship_to_workers()
    model = ConvolutionalClassifier()
    examples = materialize(_varied_texts(docs, labels), "labelled-texts")
    totals = {r["toxic"]: r["n"] for r in examples.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(totals) < 2:
        return model
    n = sum(totals.values())
    clean, toxic = ((F.col(c) + 0.5) / (totals[y] + 1) for y, c in enumerate(("clean", "toxic")))
    texts = F.col("clean") + F.col("toxic")
    telling = F.abs(toxic - clean) > LEAST_SCORE * F.sqrt(texts / n * (1 / totals[0] + 1 / totals[1]))
    words = (_count_words(examples).where((texts >= LEAST_TEXTS) & (telling | (texts >= COMMON * n)))
             .select("word", F.when(telling, F.log(toxic / clean)).otherwise(0.0).alias("odds")).toPandas())
    model.learn_words(words["word"].to_numpy(np.int64).view(np.uint64), words["odds"].to_numpy(np.float64))
    dealt = examples.coalesce(min(MODELS, max(1, n // TEXTS_PER_MODEL)))
    for number in range(EPOCHS):
        _train_pass(dealt, model, number)
    _calibrate(examples, model, languages)
    return model


def score_toxicity(df: DataFrame, model: ConvolutionalClassifier, languages: LanguageModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and guessed ``language`` from whole ``text``; null texts count as empty."""
    ship_to_workers()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                guesses = [languages.predict(text.as_py())[0] for text in part.column(1)]
                scores = model.score(model.raw(*_features(part.column(1))), guesses)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores, pa.float64()),
                                                  pa.array(guesses, pa.string())], ["doc_id", "score", "language"])

    kind = df.schema["doc_id"].dataType.simpleString()
    return df.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, language string")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    languages = train_language_model(docs.where(~held_out))
    labels = (read_table(spark, folder, "labels").where(~held_out & F.col("toxic").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    model = train_toxicity_model(docs.where(~held_out), languages, labels)
    return (score_toxicity(docs, model, languages)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))
