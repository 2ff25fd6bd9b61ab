"""The word count as a live stream sees it: late messages are set aside, windows close once.

Spark's own windowed aggregate drops late rows without a trace and does not say
when a window closed. This job keeps both. Each micro-batch writes, under its own
number,

* the counts of the windows that it closed, as messages of the output topic;
* those windows with the arrival that closed them;
* the late messages with the watermark they met;
* the words of all windows open until then; the next batch goes on with those still open;
* its figures, last, as the commit.

A batch that is repeated after a crash starts from what the one before it left,
and replaces whatever it wrote itself.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from busflow.functions.text import decode_utf8, word_count_of, words_of
from busflow.functions.timefmt import window_end, window_start
from busflow.operators.deliveries import first_deliveries
from busflow.operators.lateness import window_closes, with_watermark
from busflow.session import materialize, run_together
from busflow.sources.files import read_text, write_text
from busflow.sources.topics import FileTopic
from busflow.streaming.landed import LandedIds
from busflow.streaming.wordcount import as_count_messages

COUNTS = "window_start timestamp, word string, n long"
CLOSED = "window_start timestamp, closed_at timestamp, words long"
LATE = ("message_id string, publish_time timestamp, arrived_at timestamp, window_start timestamp, "
        "watermark timestamp, words long")
FIGURES = ("batch long, newest_us long, first_receipt_us long, messages long, late_messages long, late_words long, "
           "emitted_windows long, emitted_words long, open_windows long")


class LiveWordCount:
    """One live word count with all its results and its state in ``folder``.

    ``within_batches`` says how late messages are told. With it, a message is
    late if its window had closed when it arrived, by the order of arrival, however the
    input is cut into batches; a new batch should begin with a new arrival time.
    Without it, only earlier batches close windows, as with Spark's watermark.
    """

    def __init__(self, folder: str, within_batches: bool = True):
        self.folder, self.within_batches = folder, within_batches
        self.output = FileTopic(f"{folder}/counts")
        self.seen = LandedIds(f"{folder}/checkpoint")

    def start(self, deliveries: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Count a stream of deliveries; by default what there is, then stop."""
        return (deliveries.select("message_id", "data", "publish_time", "received_at").writeStream.foreachBatch(self._count)
                .option("checkpointLocation", f"{self.folder}/checkpoint").trigger(**(trigger or {"availableNow": True})).start())

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.folder}/{name}/batch={batch_id}")

    def _sums(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return spark.read.schema(COUNTS).parquet(f"{self.folder}/sums/batch={batch_id}")

    def _count(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = json.loads(read_text(spark, self._figures(batch_id - 1)) or "{}").get("newest_us")
        fresh = self.seen.unseen(first_deliveries(batch, ("data", "publish_time")), batch_id)
        text = decode_utf8(F.col("data"))
        # Small batches become small files; a cached plan would keep one task for every shuffle partition.
        messages = materialize(fresh.select("message_id", text.alias("text"), "publish_time", "arrived_at", word_count_of(text).alias("words"),
                                window_start(F.col("publish_time")).alias("window_start")), "messages")
        earlier = F.timestamp_micros(F.lit(before).cast("long"))
        judged = (materialize(with_watermark(messages).drop("late"), "judged") if self.within_batches
                  else messages.withColumn("watermark", F.lit(None).cast("timestamp")))
        judged = (judged.withColumn("watermark", F.greatest("watermark", earlier))
                  .withColumn("late", F.coalesce(window_end() <= F.col("watermark"), F.lit(False))))
        figures = judged.agg(
            F.unix_micros(F.greatest(F.max("publish_time"), earlier)).alias("newest_us"),
            F.unix_micros(F.min("arrived_at")).alias("first_receipt_us"), F.count("*").alias("messages"),
            F.count_if("late").alias("late_messages"),
            F.coalesce(F.sum(F.when(F.col("late"), F.col("words"))), F.lit(0)).cast("long").alias("late_words")).first().asDict()
        new = (judged.where(~F.col("late")).select("window_start", F.explode(words_of(F.col("text"))).alias("word"))
               .groupBy("window_start", "word").agg(F.count("*").alias("n")))
        if before is not None:
            kept = self._sums(spark, batch_id - 1).where(window_end() > earlier)
            new = kept.union(new).groupBy("window_start", "word").agg(F.sum("n").alias("n"))
        self._write(new, "sums", batch_id)
        # Read back, so that what follows can run at the same time over the same finished rows.
        counts = self._sums(spark, batch_id)
        over = F.coalesce(window_end() <= F.timestamp_micros(F.lit(figures["newest_us"]).cast("long")), F.lit(False))
        windows = counts.groupBy("window_start").agg(F.sum("n").alias("words")).withColumn("over", over)
        arrivals = messages.select("window_start", "arrived_at").union(
            windows.select("window_start", F.lit(None).cast("timestamp")))
        late = judged.where("late").select(*[f.split(" ")[0] for f in LATE.split(", ")])
        totals = windows.agg(F.count_if("over").alias("emitted_windows"), F.count_if(~F.col("over")).alias("open_windows"),
                             F.coalesce(F.sum(F.when(F.col("over"), F.col("words"))), F.lit(0)).cast("long").alias("emitted_words"))
        closed = (windows.where("over").join(window_closes(arrivals), "window_start")
                  .select("window_start", "closed_at", "words"))
        found, *_ = run_together(
            spark,
            lambda: totals.first().asDict(),
            lambda: self._write(as_count_messages(counts.where(over)), "counts", batch_id),
            lambda: self._write(closed, "closed", batch_id),
            lambda: self._write(late, "late", batch_id),
            lambda: self.seen.record(messages, batch_id))
        write_text(spark, self._figures(batch_id), json.dumps({"batch": batch_id, **figures, **found}))

    def _figures(self, batch_id: int) -> str:
        return f"{self.folder}/figures/{batch_id:012d}.json"

    def late(self, spark: SparkSession) -> DataFrame:
        """Messages dropped as late: ``message_id, publish_time, arrived_at, window_start, watermark, words``."""
        return spark.read.schema(LATE).parquet(f"{self.folder}/late/batch=*")

    def closed(self, spark: SparkSession) -> DataFrame:
        """Every window with words that was emitted: ``window_start, closed_at, words``."""
        return spark.read.schema(CLOSED).parquet(f"{self.folder}/closed/batch=*")

    def progress(self, spark: SparkSession) -> DataFrame:
        """What each micro-batch read, dropped, emitted and kept open."""
        rows = spark.read.schema(FIGURES).json(f"{self.folder}/figures")
        return rows.select("batch", F.timestamp_micros("first_receipt_us").alias("first_receipt"), "messages", "late_messages",
                           "late_words", "emitted_windows", "emitted_words", "open_windows")
