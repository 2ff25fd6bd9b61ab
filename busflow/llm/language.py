"""Language identification by compression: the language whose dictionary helps most."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from busflow.llm.common import id_remainder, read_table
from busflow.session import ship_to_workers

UNDETERMINED = "und"
#: Bounds of the training sample: excerpts per language, and characters of each.
EXCERPTS = 60
EXCERPT_CHARS = 1_000
#: Bytes compressed at a time; short enough that the dictionary keeps mattering in long texts.
CHUNK = 8_192
#: Reject when the best language saves less than this share over the next best.
LEAST_MARGIN = 0.002

_LETTER = re.compile(r"[^\W\d_]")


class LanguageModel:
    """Raw-content zstandard dictionaries, one per language."""

    def __init__(self, samples: dict[str, bytes], level: int = 5):
        self.languages = sorted(samples)
        self.samples, self.level = samples, level
        self._compressors = None

    def __getstate__(self):
        return self.__dict__ | {"_compressors": None}

    def _sizes(self, text: str) -> np.ndarray:
        if self._compressors is None:
            self._compressors = []
            for language in self.languages:
                content = zstandard.ZstdCompressionDict(self.samples[language],
                                                        dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                content.precompute_compress(level=self.level)
                self._compressors.append(zstandard.ZstdCompressor(dict_data=content, write_content_size=False,
                                                                  write_dict_id=False))
        data = text.lower().encode("utf-8", "replace")
        chunks = [data[i:i + CHUNK] for i in range(0, len(data), CHUNK)]
        return np.array([sum(len(c.compress(chunk)) for chunk in chunks) for c in self._compressors], float)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, confidence (0 to 1), and whether the margin is too narrow to trust."""
        if not text or not self.languages or not _LETTER.search(text):
            return UNDETERMINED, 0.0, True
        sizes = self._sizes(text)
        best = int(sizes.argmin())
        # The confidence halves roughly when a rival comes within one percent of the best size.
        score = 1 / np.exp((sizes[best] - sizes) / (0.01 * sizes[best])).sum()
        margin = np.inf if len(sizes) == 1 else np.partition(sizes, 1)[1] / sizes[best] - 1
        return self.languages[best], float(score), bool(margin < LEAST_MARGIN)


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Learn dictionaries from ``text`` and non-null ``lang`` of ``docs``.

    An excerpt is EXCERPT_CHARS characters from anywhere in a text, or all of a
    shorter one; a hash of the text says where. About EXCERPTS distinct ones are
    taken per language, or all if there are no more, spread by a hash. Copies
    don't count, so they can't crowd out the rest of a language.
    """
    start = F.pmod(F.xxhash64(F.lit(5), "text"), F.greatest(F.length("text") - EXCERPT_CHARS + 1, F.lit(1))) + 1
    excerpts = (docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\S"))
                .select("lang", F.lower(F.substr("text", start.cast("int"), F.lit(EXCERPT_CHARS))).alias("text"))
                .where(F.col("text").rlike(r"\S")))
    place = F.xxhash64("text")
    totals = {r["lang"]: r["n"] for r in excerpts.groupBy("lang").agg(F.count_distinct(place).alias("n")).collect()}
    if not totals:
        return LanguageModel({})
    rates = F.create_map(*(F.lit(x) for lang, n in totals.items() for x in (lang, min(1.0, EXCERPTS / n))))
    place = F.pmod(place, F.lit(1 << 30)) / float(1 << 30)
    samples: dict[str, list[str]] = {}
    for row in (excerpts.where(place < F.element_at(rates, F.col("lang"))).distinct()
                .orderBy("lang", F.xxhash64("text"), "text").toLocalIterator()):
        texts = samples.setdefault(row["lang"], [])
        if len(texts) < 2 * EXCERPTS:
            texts.append(row["text"])
    return LanguageModel({lang: "\n".join(texts).encode() for lang, texts in samples.items() if any(texts)})


def identify_language(df: DataFrame, text: Column, model: LanguageModel) -> DataFrame:
    """``row`` (all columns of ``df``), ``lang_pred``, ``score``, ``rejected``.

    Whole texts are compressed with each dictionary. Texts that are null or
    have no letter are undetermined and rejected; of languages that do equally
    well the first by name is predicted, and the text rejected. Repeated rows are
    judged alike; an empty input gives no rows.
    """
    ship_to_workers()
    source = df.select(F.struct("*").alias("row"), text.alias("text"))
    schema = f"row {source.schema['row'].dataType.simpleString()}, lang_pred string, score double, rejected boolean"

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch.column(1)]
            columns = [[f[i] for f in found] for i in range(3)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(columns[0], pa.string()), pa.array(columns[1], pa.float64()),
                 pa.array(columns[2], pa.bool_())], ["row", "lang_pred", "score", "rejected"])

    return source.mapInArrow(predict, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    model = train_language_model(docs.where(~held_out))
    return (identify_language(docs.select("doc_id", "text"), F.col("text"), model)
            .select("row.doc_id", "lang_pred", "score", "rejected")
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"))
