"""Read texts that the word count set aside as not UTF-8, and correct its counts.

The quarantine stays as the job wrote it. A recovery notes which of its messages it
has read, and publishes a new count for every window and word that they change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from busflow.functions.text import words_of
from busflow.functions.timefmt import window_start
from busflow.operators.windows import pair_with_one, sum_per_key
from busflow.sources.files import file_status, list_names
from busflow.streaming.wordcount import WordCountJob, as_count_messages, published_counts

QUARANTINE = "message_id string, data binary, publish_time timestamp"
_ASCII = r"[\x01-\x7f]"


def _ascii_of_utf16(chars: Column, pair: str) -> Column:
    """The ASCII letters of UTF-16 text given as one character per byte; a NUL and a space stand for any other unit.

    Each match takes a run of ASCII units and the one unit (or single last byte) behind it.
    """
    marked = F.regexp_replace(chars, F.lit(rf"(?s)\G((?:{pair})*+)(?:..?)"), F.lit("$1 "))
    return F.replace(marked, F.lit("\x00"), F.lit(""))


def text_in_older_encoding(data: Column) -> Column:
    """Text of a body that is not UTF-8: UTF-16 if it starts with a byte order mark, else ISO 8859-1.

    Of UTF-16 only ASCII is kept and the rest becomes spaces, which is all that the word pattern needs:
    unpaired surrogates and a single last byte then separate words like any other character.
    """
    chars = F.decode(data, "ISO-8859-1")
    return (F.when(F.startswith(chars, F.lit("\xff\xfe")), _ascii_of_utf16(chars, rf"{_ASCII}\x00"))
            .when(F.startswith(chars, F.lit("\xfe\xff")), _ascii_of_utf16(chars, rf"\x00{_ASCII}"))
            .otherwise(chars))


class TextRecovery:
    """Recoveries of one word-count job, numbered from 1, in a folder of their own.

    ``changes`` holds the corrected counts, ``corrections`` the messages that publish them,
    and ``recovered`` the ids of the messages read; each has one part per run. The ids
    come last and finish a run. One that stopped before is repeated under its number.
    """

    def __init__(self, job: WordCountJob, folder: str):
        self.job, self.folder = job, folder

    def _read(self, spark: SparkSession, part: str, schema: str) -> DataFrame:
        """The rows of all finished runs in ``part``, with their ``run``."""
        runs = [n for n in list_names(spark, f"{self.folder}/recovered")
                if file_status(spark, f"{self.folder}/recovered/{n}/_SUCCESS")]
        if not runs:
            return spark.createDataFrame([], f"{schema}, run int")
        return (spark.read.schema(f"{schema}, run int").option("basePath", f"{self.folder}/{part}")
                .parquet(*[f"{self.folder}/{part}/{n}" for n in runs]))

    def waiting(self, spark: SparkSession) -> DataFrame:
        """Messages that are still quarantined."""
        return (spark.read.schema(QUARANTINE).parquet(self.job.quarantine_path)
                .join(self._read(spark, "recovered", "message_id string"), "message_id", "left_anti"))

    def changes(self, spark: SparkSession) -> DataFrame:
        """Every correction: ``window_start, word, published_n, n, run``."""
        return self._read(spark, "changes", "window_start timestamp, word string, published_n long, n long")

    def recover(self, spark: SparkSession) -> None:
        """Read what is quarantined in its older encoding and publish each count that this changes once."""
        waiting = self.waiting(spark)
        if waiting.isEmpty():
            return
        run = (self._read(spark, "recovered", "message_id string").agg(F.max("run")).first()[0] or 0) + 1
        words = waiting.select(window_start(F.col("publish_time")).alias("window_start"),
                               F.explode(words_of(text_in_older_encoding(F.col("data")))).alias("word"))
        added = sum_per_key(pair_with_one(words), ["window_start", "word"], "one", "added")
        published = (published_counts(spark, self.job.output).withColumn("run", F.lit(0))
                     .unionByName(self.changes(spark).drop("published_n"))
                     .groupBy("window_start", "word").agg(F.max_by("n", "run").alias("published_n")))
        before = F.coalesce("published_n", F.lit(0)).cast("long")
        changed = (added.join(published, ["window_start", "word"], "left")
                   .select("window_start", "word", before.alias("published_n"), (before + F.col("added")).alias("n")))
        changed.write.mode("overwrite").parquet(f"{self.folder}/changes/run={run}")
        counts = spark.read.schema("window_start timestamp, word string, n long").parquet(f"{self.folder}/changes/run={run}")
        as_count_messages(counts).write.mode("overwrite").parquet(f"{self.folder}/corrections/run={run}")
        waiting.select("message_id").write.mode("overwrite").parquet(f"{self.folder}/recovered/run={run}")
