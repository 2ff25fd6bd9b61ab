"""Word-count queries over the landed text topic.

Every message counts once (first delivery); bodies that are not valid UTF-8
count nothing. Event time is the publish time; windows are 15-second
tumbling intervals aligned to the epoch.

The "live" queries describe what a streaming word count with zero allowed
lateness sees: a message's watermark is the largest publish time among the
messages that arrived strictly before it, and a message whose window has
ended by then is dropped (``busflow.operators.lateness``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from busflow.functions.text import decode_utf8, encode_utf8, format_count, word_count_of, words_of
from busflow.functions.timefmt import hour_start, utc_day, window_start
from busflow.operators.lateness import with_late_flag
from busflow.operators.windows import sum_per_key
from busflow.plans.common import messages
from busflow.session import materialize, run_dir
from busflow.sources.tables import load_table
from busflow.sources.topics import FileTopic, LandedTopic
from busflow.streaming.livecount import LiveWordCount
from busflow.streaming.recovery import TextRecovery
from busflow.streaming.wordcount import as_count_messages, count_backlog, published_counts

WINDOW_SECONDS = 15


def text_messages(spark: SparkSession, data_dir: str, table: str = "text_messages") -> DataFrame:
    """One row per text message: id, decoded ``text`` (NULL if not UTF-8),
    ``publish_time``, ``arrived_at``, ``bytes`` and ``window_start``."""
    msgs = messages(spark, data_dir, table=table, columns=("data", "publish_time"))
    return msgs.select("message_id", decode_utf8(F.col("data")).alias("text"),
                       F.octet_length("data").cast("long").alias("bytes"),
                       "publish_time", "arrived_at",
                       window_start(F.col("publish_time"), WINDOW_SECONDS).alias("window_start"))


def word_occurrences(msgs: DataFrame, keep: tuple[str, ...] = ("message_id", "window_start")) -> DataFrame:
    """One row per word occurrence of the valid messages."""
    return msgs.where(F.col("text").isNotNull()).select(*keep, F.explode(words_of(F.col("text"))).alias("word"))


def window_counts(msgs: DataFrame) -> DataFrame:
    """``window_start, word, n`` from one row per message."""
    occ = word_occurrences(msgs).withColumn("one", F.lit(1).cast("long"))
    return sum_per_key(occ, ["window_start", "word"], "one", "n")


def windowed_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landed text topic with the streaming job; the ``word: n`` messages it published, read back."""
    job = count_backlog(spark, LandedTopic(data_dir, "text_messages", text_only=True), run_dir(spark, "word-count"))
    return published_counts(spark, job.output)


def word_count_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the partners' text topic; the messages that the job set aside because they are not UTF-8."""
    job = count_backlog(spark, LandedTopic(data_dir, "partner_messages", text_only=True),
                        run_dir(spark, "partner-word-count"))
    bad = spark.read.schema("message_id string, data binary, publish_time timestamp").parquet(job.quarantine_path)
    return bad.select("message_id", "publish_time",
                      window_start(F.col("publish_time"), WINDOW_SECONDS).alias("window_start"), "data")


def recover_partner_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the partners' text topic, then read what was not UTF-8 in its older encoding; the counts this changes."""
    folder = run_dir(spark, "partner-recovery")
    job = count_backlog(spark, LandedTopic(data_dir, "partner_messages", text_only=True), f"{folder}/count")
    recovery = TextRecovery(job, f"{folder}/recovery")
    recovery.recover(spark)
    return recovery.changes(spark).drop("run")


def format_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published ``word: n`` bodies of the windowed word count."""
    counts = window_counts(text_messages(spark, data_dir))
    return counts.select("window_start", "word", encode_utf8(format_count(F.col("word"), F.col("n"))).alias("body"))


def extract_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word occurrence with its 1-based position in its message."""
    msgs = text_messages(spark, data_dir).where(F.col("text").isNotNull())
    return (msgs.select("message_id", F.posexplode(words_of(F.col("text"))).alias("p", "word"))
            .select("message_id", (F.col("p") + 1).cast("int").alias("position"), "word"))


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and containing messages of each word over the whole topic.

    A message is one row, so its distinct words are found in that row; only one
    sum for each word and task is shuffled, not every pair of word and message.
    """
    words = text_messages(spark, data_dir).where(F.col("text").isNotNull()).select(words_of(F.col("text")).alias("all"))
    both = F.array(F.struct(F.col("all").alias("words"), F.lit(1).alias("n"), F.lit(0).alias("messages")),
                   F.struct(F.array_distinct("all").alias("words"), F.lit(0).alias("n"), F.lit(1).alias("messages")))
    return (words.select(F.inline(both)).select(F.explode("words").alias("word"), "n", "messages")
            .groupBy("word").agg(F.sum("n").alias("n"), F.sum("messages").alias("messages")))


def top_words_per_window(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Words ranked at most ``k`` in their window (rank = 1 + words with a larger n).

    The window partition holds one row per distinct word of a 15-second
    window, bounded by the vocabulary rather than by the data volume.
    """
    counts = window_counts(text_messages(spark, data_dir))
    w = Window.partitionBy("window_start").orderBy(F.col("n").desc())
    return counts.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= k)


def distinct_words_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct and total words per window."""
    counts = window_counts(text_messages(spark, data_dir))
    return counts.groupBy("window_start").agg(F.count(F.lit(1)).alias("distinct_words"),
                                              F.sum("n").cast("long").alias("words"))


# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_distinct_words_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact occurrences and a HyperLogLog++ estimate of distinct words per hour."""
    occ = word_occurrences(text_messages(spark, data_dir), keep=("publish_time",))
    return (occ.groupBy(hour_start(F.col("publish_time")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("words"),
                 F.approx_count_distinct("word", DISTINCT_RSD).alias("distinct_estimate")))


def daily_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences per UTC day and word."""
    occ = word_occurrences(text_messages(spark, data_dir), keep=("publish_time",))
    return (occ.groupBy(utc_day(F.col("publish_time")).alias("day"), "word")
            .agg(F.count(F.lit(1)).alias("n")))


def messages_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window: messages, heartbeats (empty bodies), undecodable bodies, words, bytes."""
    msgs = text_messages(spark, data_dir)
    return (msgs.groupBy("window_start")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count(F.when(F.col("bytes") == 0, 1)).alias("heartbeats"),
                 F.count(F.when(F.col("text").isNull(), 1)).alias("invalid"),
                 F.sum(word_count_of(F.col("text"))).cast("long").alias("words"),
                 F.sum("bytes").cast("long").alias("bytes")))


# ---------------------------------------------------------------- live view

def _live_job(spark: SparkSession, data_dir: str) -> LiveWordCount:
    """Count the landed text topic with zero allowed lateness, as a live stream sees it."""
    job = LiveWordCount(run_dir(spark, "live-word-count"))
    job.start(LandedTopic(data_dir, "text_messages", text_only=True).read_stream(spark)).awaitTermination()
    return job


def drop_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that the live word count drops, with the watermark they met."""
    return _live_job(spark, data_dir).late(spark).drop("words")


def windowed_word_count_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``word: n`` messages that the live word count publishes, read back."""
    return published_counts(spark, _live_job(spark, data_dir).output)


def word_count_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the final count of every window and word that late messages changed after the live count."""
    job = _live_job(spark, data_dir)
    live = published_counts(spark, job.output).withColumnRenamed("n", "live_n")
    final = window_counts(text_messages(spark, data_dir))
    changed = materialize(final.join(live, ["window_start", "word"], "left")
                          .select("window_start", "word", F.coalesce("live_n", F.lit(0)).cast("long").alias("live_n"), "n")
                          .where("n != live_n"), "word-count-corrections")
    FileTopic(f"{job.folder}/corrections").publish(as_count_messages(changed))
    return changed


def late_deliveries_by_attempt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries per attempt number, how many came after their window had closed, and how many of
    those were their message's first: slow producers lose messages, redelivery storms don't."""
    deliveries = (load_table(spark, data_dir, "text_messages")
                  .select("message_id", "publish_time", F.col("received_at").alias("arrived_at"), "delivery_attempt",
                          window_start(F.col("publish_time"), WINDOW_SECONDS).alias("window_start"))
                  .dropDuplicates(["message_id", "arrived_at"]))
    first = F.col("arrived_at") == F.min("arrived_at").over(Window.partitionBy("message_id"))
    return (with_late_flag(deliveries.withColumn("first", first)).groupBy("delivery_attempt")
            .agg(F.count("*").alias("deliveries"), F.count_if("late").alias("late_deliveries"),
                 F.count_if(F.col("late") & F.col("first")).alias("lost_messages")))


def late_messages_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late messages and their words per window."""
    late = with_late_flag(text_messages(spark, data_dir)).where("late")
    return (late.groupBy("window_start")
            .agg(F.count(F.lit(1)).alias("late_messages"),
                 F.sum(word_count_of(F.col("text"))).cast("long").alias("late_words")))


def emit_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each window that the live word count emits: when it closed, and its word total."""
    return _live_job(spark, data_dir).closed(spark)


# Items that the frequent-items sketch tracks at once; more make its estimates closer.
HEAVY_HITTER_CAPACITY = 10_000


def heavy_hitter_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words of the topic, estimated in one pass with
    Spark's mergeable sketch of frequent items."""
    occ = word_occurrences(text_messages(spark, data_dir), keep=())
    return (occ.agg(F.expr(f"approx_top_k(word, {k}, {HEAVY_HITTER_CAPACITY})").alias("top"))
            .select(F.explode("top").alias("t"))
            .select(F.col("t.item").alias("word"), F.col("t.count").alias("n_estimate")))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each statement reads the tables as views under their own names; times come
# out as naive UTC.

_TEXT = """first AS (
    SELECT * FROM text_messages
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at) = 1),
msgs AS (
    SELECT message_id, try(decode(data)) AS text, octet_length(data) AS bytes, publish_time,
           received_at AS arrived_at,
           make_timestamp(epoch_us(publish_time) // 15000000 * 15000000) AS window_start
    FROM first),
occ AS (
    SELECT message_id, publish_time, window_start,
           unnest(regexp_extract_all(text, '[A-Za-z0-9_'']+')) AS word
    FROM msgs WHERE text IS NOT NULL)"""

WINDOWED_WORD_COUNT_SQL = f"""
WITH {_TEXT}
SELECT window_start, word, count(*) AS n FROM occ GROUP BY 1, 2
"""

FORMAT_COUNTS_SQL = f"""
WITH {_TEXT}
SELECT window_start, word, encode(word || ': ' || CAST(count(*) AS VARCHAR)) AS body FROM occ GROUP BY 1, 2
"""

EXTRACT_WORDS_SQL = f"""
WITH {_TEXT},
lists AS (SELECT message_id, regexp_extract_all(text, '[A-Za-z0-9_'']+') AS w FROM msgs WHERE text IS NOT NULL)
SELECT message_id, CAST(generate_subscripts(w, 1) AS INTEGER) AS position, unnest(w) AS word FROM lists
"""

WORD_FREQUENCIES_SQL = f"""
WITH {_TEXT}
SELECT word, count(*) AS n, count(DISTINCT message_id) AS messages FROM occ GROUP BY word
"""

TOP_WORDS_PER_WINDOW_SQL = f"""
WITH {_TEXT},
counts AS (SELECT window_start, word, count(*) AS n FROM occ GROUP BY 1, 2),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY window_start ORDER BY n DESC) AS INTEGER) AS rank FROM counts)
SELECT * FROM ranked WHERE rank <= 3
"""

DISTINCT_WORDS_PER_WINDOW_SQL = f"""
WITH {_TEXT}
SELECT window_start, count(DISTINCT word) AS distinct_words, count(*) AS words FROM occ GROUP BY 1
"""

DAILY_WORD_COUNTS_SQL = f"""
WITH {_TEXT}
SELECT CAST(make_timestamp(epoch_us(publish_time)) AS DATE) AS day, word, count(*) AS n FROM occ GROUP BY 1, 2
"""

MESSAGES_PER_WINDOW_SQL = f"""
WITH {_TEXT}
SELECT window_start, count(*) AS messages,
       count(*) FILTER (WHERE bytes = 0) AS heartbeats,
       count(*) FILTER (WHERE text IS NULL) AS invalid,
       CAST(coalesce(sum(len(regexp_extract_all(text, '[A-Za-z0-9_'']+'))), 0) AS BIGINT) AS words,
       CAST(sum(bytes) AS BIGINT) AS bytes
FROM msgs GROUP BY 1
"""

_LATE = f"""{_TEXT},
per_arrival AS (SELECT arrived_at, max(publish_time) AS mx FROM msgs GROUP BY 1),
marks AS (SELECT arrived_at, max(mx) OVER (ORDER BY arrived_at
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
          FROM per_arrival),
judged AS (SELECT m.*, k.watermark,
                  coalesce(make_timestamp(epoch_us(m.window_start) + 15000000)
                           <= make_timestamp(epoch_us(k.watermark)), false) AS late
           FROM msgs m JOIN marks k USING (arrived_at))"""

DROP_LATE_EVENTS_SQL = f"""
WITH {_LATE}
SELECT message_id, make_timestamp(epoch_us(publish_time)) AS publish_time,
       make_timestamp(epoch_us(arrived_at)) AS arrived_at, window_start,
       make_timestamp(epoch_us(watermark)) AS watermark
FROM judged WHERE late
"""

LATE_DELIVERIES_BY_ATTEMPT_SQL = """
WITH deliveries AS (SELECT DISTINCT message_id, received_at, publish_time, delivery_attempt FROM text_messages),
judged AS (
    SELECT delivery_attempt, received_at = min(received_at) OVER (PARTITION BY message_id) AS first,
           coalesce(epoch_us(publish_time) // 15000000 * 15000000 + 15000000 <= epoch_us(max(publish_time) OVER (
               ORDER BY received_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)),
               false) AS late
    FROM deliveries)
SELECT delivery_attempt, count(*) AS deliveries, count(*) FILTER (late) AS late_deliveries,
       count(*) FILTER (late AND first) AS lost_messages
FROM judged GROUP BY 1
"""

WORD_COUNT_QUARANTINE_SQL = """
SELECT message_id, make_timestamp(epoch_us(any_value(publish_time))) AS publish_time,
       make_timestamp(epoch_us(any_value(publish_time)) // 15000000 * 15000000) AS window_start, any_value(data) AS data
FROM partner_messages WHERE try(decode(data)) IS NULL GROUP BY message_id
"""

WINDOWED_WORD_COUNT_LIVE_SQL = f"""
WITH {_LATE},
live AS (SELECT window_start, unnest(regexp_extract_all(text, '[A-Za-z0-9_'']+')) AS word
         FROM judged WHERE NOT late AND text IS NOT NULL)
SELECT window_start, word, count(*) AS n FROM live GROUP BY 1, 2
"""

WORD_COUNT_CORRECTIONS_SQL = f"""
WITH {_LATE},
words AS (SELECT window_start, late, unnest(regexp_extract_all(text, '[A-Za-z0-9_'']+')) AS word
          FROM judged WHERE text IS NOT NULL)
SELECT window_start, word, count(*) FILTER (NOT late) AS live_n, count(*) AS n
FROM words GROUP BY 1, 2 HAVING count(*) FILTER (late) > 0
"""

LATE_MESSAGES_PER_WINDOW_SQL = f"""
WITH {_LATE}
SELECT window_start, count(*) AS late_messages,
       CAST(coalesce(sum(coalesce(len(regexp_extract_all(text, '[A-Za-z0-9_'']+')), 0)), 0) AS BIGINT)
           AS late_words
FROM judged WHERE late GROUP BY 1
"""

EMIT_CLOSED_WINDOWS_SQL = f"""
WITH {_LATE},
live AS (SELECT window_start, unnest(regexp_extract_all(text, '[A-Za-z0-9_'']+')) AS word
         FROM judged WHERE NOT late AND text IS NOT NULL),
words AS (SELECT window_start, count(*) AS words FROM live GROUP BY 1)
SELECT w.window_start,
       (SELECT make_timestamp(epoch_us(min(m.arrived_at))) FROM msgs m
         WHERE m.publish_time >= w.window_start + INTERVAL 15 SECOND) AS closed_at,
       w.words
FROM words w
"""
