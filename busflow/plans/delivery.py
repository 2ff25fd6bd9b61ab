"""Delivery, acknowledgement and ordering reports over the landed envelope topic.

Every message counts once, with the values of its first delivery. Exact
percentiles and arrival-order checks use the range-partitioned scans of
``busflow.operators.scan``, so a hot hour or ordering key never lands in a
single task; approximate variants use Spark's bounded-memory sketches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busflow.functions.text import decode_utf8
from busflow.functions.timefmt import hour_start, millis_between, window_start
from busflow.operators.deliveries import dedupe_deliveries as collapse_deliveries
from busflow.operators.deliveries import first_deliveries
from busflow.operators.scan import nearest_rank, prefix_before
from busflow.operators.windows import group_by_key as gather
from busflow.plans.common import messages
from busflow.sources.tables import load_table

TOPIC_START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def read_topic(spark: SparkSession, data_dir: str, start: dt.datetime = TOPIC_START) -> DataFrame:
    """Messages published at or after ``start``, with their first delivery's values."""
    deliveries = load_table(spark, data_dir, "bus_messages").where(F.col("publish_time") >= F.lit(start))
    first = first_deliveries(deliveries, ("data", "attributes", "ordering_key", "publish_time"))
    return first.where(F.col("publish_time") >= F.lit(start)).drop("arrived_at")


def dedupe_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per message: first/last receipt, distinct deliveries, highest attempt."""
    return collapse_deliveries(load_table(spark, data_dir, "bus_messages"))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body decoded as UTF-8 per message, NULL and ``valid = false`` when it is not."""
    msgs = messages(spark, data_dir, columns=("data",))
    text = decode_utf8(F.col("data"))
    return msgs.select("message_id", text.alias("text"), text.isNotNull().alias("valid"))


def _latencies(spark, data_dir) -> DataFrame:
    msgs = messages(spark, data_dir, columns=("publish_time",))
    return msgs.select("message_id", hour_start(F.col("publish_time")).alias("hour_start"),
                       millis_between(F.col("arrived_at"), F.col("publish_time")).alias("latency_ms"))


def delivery_latency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publish hour: messages and exact nearest-rank p50/p95/p99 and max latency."""
    lat = _latencies(spark, data_dir)
    counts = lat.groupBy("hour_start").agg(F.count(F.lit(1)).alias("messages"),
                                           F.max("latency_ms").alias("max_ms"))
    pct = nearest_rank(lat, ("hour_start",), "latency_ms", {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99})
    return counts.join(pct, "hour_start").select("hour_start", "messages", "p50_ms", "p95_ms",
                                                 "p99_ms", "max_ms")


# Relative rank error of the approximate percentiles: 1 / accuracy.
APPROX_ACCURACY = 10_000


def approx_delivery_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publish hour: exact count, bounded-memory p50/p95/p99 latency estimates."""
    lat = _latencies(spark, data_dir)
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], APPROX_ACCURACY)
    return (lat.groupBy("hour_start")
            .agg(F.count(F.lit(1)).alias("messages"), q.alias("q"))
            .select("hour_start", "messages", F.col("q")[0].alias("p50_ms"),
                    F.col("q")[1].alias("p95_ms"), F.col("q")[2].alias("p99_ms")))


def redelivery_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publish hour: messages, redelivered ones, extra deliveries, landed duplicates."""
    per_msg = (load_table(spark, data_dir, "bus_messages")
               .select("message_id", "received_at", "publish_time")
               .repartition("message_id")
               .groupBy("message_id", "received_at")
               .agg(F.count(F.lit(1)).alias("rows"), F.min("publish_time").alias("publish_time"))
               .groupBy("message_id")
               .agg(F.min_by("publish_time", "received_at").alias("publish_time"),
                    F.count(F.lit(1)).alias("deliveries"), F.sum("rows").alias("rows")))
    return (per_msg.groupBy(hour_start(F.col("publish_time")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count(F.when(F.col("deliveries") > 1, 1)).alias("redelivered"),
                 (F.sum("deliveries") - F.count(F.lit(1))).cast("long").alias("extra_deliveries"),
                 (F.sum("rows") - F.sum("deliveries")).cast("long").alias("repeated_rows")))


def message_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publish hour: messages and total, average and largest body size in bytes."""
    msgs = messages(spark, data_dir, columns=("data", "publish_time"))
    size = F.octet_length("data").cast("long")
    return (msgs.groupBy(hour_start(F.col("publish_time")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("messages"), F.sum(size).cast("long").alias("total_bytes"),
                 F.max(size).alias("max_bytes"))
            .withColumn("avg_bytes", F.col("total_bytes") / F.col("messages"))
            .select("hour_start", "messages", "total_bytes", "avg_bytes", "max_bytes"))


def attribute_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per publisher ``source`` and ``schema`` attribute (NULL when absent)."""
    msgs = messages(spark, data_dir, columns=("attributes",))
    return (msgs.groupBy(F.try_element_at("attributes", F.lit("source")).alias("source"),
                         F.try_element_at("attributes", F.lit("schema")).alias("schema"))
            .agg(F.count(F.lit(1)).alias("messages")))


def duplicate_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bodies published under two or more message ids (producer retries)."""
    msgs = messages(spark, data_dir, columns=("data", "publish_time"))
    return (msgs.groupBy(F.col("data").alias("body"))
            .agg(F.count(F.lit(1)).alias("messages"), F.min("publish_time").alias("first_publish"),
                 F.max("publish_time").alias("last_publish"))
            .where(F.col("messages") >= 2))


# ---------------------------------------------------------------- ordering keys

def _keyed(spark, data_dir) -> DataFrame:
    return messages(spark, data_dir, columns=("ordering_key", "publish_time"))


# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_distinct_ordering_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publish hour: exact messages and a HyperLogLog++ estimate of active keys."""
    msgs = _keyed(spark, data_dir)
    key = F.when(F.col("ordering_key") != "", F.col("ordering_key"))
    return (msgs.groupBy(hour_start(F.col("publish_time")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.approx_count_distinct(key, DISTINCT_RSD).alias("keys_estimate")))


def ordering_key_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per ordering key with their share and rank (1 + keys with more)."""
    msgs = _keyed(spark, data_dir)
    per_key = msgs.groupBy("ordering_key").agg(F.count(F.lit(1)).alias("messages"))
    total = msgs.select(F.count(F.lit(1))).scalar()
    # Rank from a histogram of the counts: at most O(sqrt(messages)) distinct counts.
    hist = per_key.groupBy("messages").agg(F.count(F.lit(1)).alias("keys"))
    above = prefix_before(hist.withColumn("neg", -F.col("messages")), "neg", "keys", fn="sum",
                          out="keys_above")
    ranks = above.select((-F.col("neg")).alias("messages"),
                         (F.col("keys_above") + 1).cast("int").alias("rank"))
    return (per_key.join(ranks, "messages")
            .select("ordering_key", "messages", (F.col("messages") / total).alias("share"), "rank"))


def ordering_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ordering key: messages, and those received before an earlier-published one."""
    msgs = (_keyed(spark, data_dir)
            .where(F.col("ordering_key").isNotNull() & (F.col("ordering_key") != "")))
    # Largest publish time among strictly earlier arrivals of the same key.
    before = prefix_before(msgs, "arrived_at", "publish_time", fn="max",
                           group_cols=("ordering_key",), out="max_pt_before")
    # Out of order: a message of the same key arrived strictly earlier although
    # it was published strictly later.
    flagged = msgs.join(before.select("ordering_key", "arrived_at", "max_pt_before"),
                        ["ordering_key", "arrived_at"])
    return (flagged.groupBy("ordering_key")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count(F.when(F.col("max_pt_before") > F.col("publish_time"), 1)).alias("out_of_order")))


def group_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message ids of each ordering key in each 15-second window, ordered by publish time."""
    msgs = _keyed(spark, data_dir).where(F.col("ordering_key").isNotNull() & (F.col("ordering_key") != ""))
    keyed = msgs.withColumn("window_start", window_start(F.col("publish_time")))
    out = gather(keyed, ["window_start", "ordering_key"], "message_id",
                 order_by=["publish_time", "message_id"], out="message_ids")
    return out.withColumn("n", F.size("message_ids").cast("long"))


# ---------------------------------------------------------------- subscriptions

def _acks(spark, data_dir) -> DataFrame:
    return load_table(spark, data_dir, "sub_acks")


def pending_messages(msgs: DataFrame, acks: DataFrame, subscription: str) -> DataFrame:
    """Messages the subscription has not acknowledged (anti join on message_id)."""
    acked = acks.where(F.col("subscription") == F.lit(subscription)).select("message_id")
    return msgs.join(acked, "message_id", "left_anti")


def drain_subscription(spark: SparkSession, data_dir: str, subscription: str = "router-main") -> DataFrame:
    """Every message pending on the subscription, from its first delivery."""
    msgs = messages(spark, data_dir, columns=("data", "attributes", "publish_time"))
    return pending_messages(msgs, _acks(spark, data_dir), subscription).drop("arrived_at")


def read_subscription(spark: SparkSession, data_dir: str, subscription: str = "audit-replay") -> DataFrame:
    """Unacknowledged messages of the subscription with their number of deliveries."""
    deliveries = load_table(spark, data_dir, "bus_messages")
    # One exchange on message_id serves both levels: receipts, then messages.
    per_receipt = (deliveries.select("message_id", "received_at", "data", "publish_time")
                   .repartition("message_id")
                   .groupBy("message_id", "received_at")
                   .agg(F.min_by(F.struct("data", "publish_time"), "received_at").alias("_r")))
    per_msg = (per_receipt.groupBy("message_id")
               .agg(F.min_by("_r", "received_at").alias("_f"), F.count(F.lit(1)).alias("deliveries")))
    out = per_msg.select("message_id", "_f.data", "_f.publish_time", "deliveries")
    return pending_messages(out, _acks(spark, data_dir), subscription)


DRAIN_CUTS = (dt.datetime(2026, 3, 4, tzinfo=dt.timezone.utc),
              dt.datetime(2026, 3, 7, tzinfo=dt.timezone.utc))


def incremental_drain_plan(spark: SparkSession, data_dir: str, subscription: str = "router-main",
                           cuts: tuple[dt.datetime, ...] = DRAIN_CUTS) -> DataFrame:
    """Which of several drains (separated by arrival cut times) lands each pending message."""
    msgs = messages(spark, data_dir, columns=("publish_time",))
    pending = pending_messages(msgs, _acks(spark, data_dir), subscription)
    run = F.lit(len(cuts) + 1)
    for i, cut in reversed(list(enumerate(cuts, start=1))):
        run = F.when(F.col("arrived_at") < F.lit(cut), F.lit(i)).otherwise(run)
    return pending.select("message_id", run.cast("int").alias("run"))


def ack_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subscription: pending messages, oldest pending publish time, known and
    unknown acknowledged ids.

    Pending counts come from grouping messages by the set of subscriptions
    that acknowledged them, so no subscription x message product is built.
    """
    msgs = messages(spark, data_dir, columns=("publish_time",)).select("message_id", "publish_time")
    acks = _acks(spark, data_dir).select("subscription", "message_id").distinct()
    known = acks.join(msgs.select("message_id"), "message_id", "left_semi")
    unknown = acks.join(msgs.select("message_id"), "message_id", "left_anti")
    acked_by = known.groupBy("message_id").agg(F.array_sort(F.collect_set("subscription")).alias("acked_by"))
    per_set = (msgs.join(acked_by, "message_id", "left")
               .withColumn("acked_by", F.coalesce("acked_by", F.array().cast("array<string>")))
               .groupBy("acked_by")
               .agg(F.count(F.lit(1)).alias("n"), F.min("publish_time").alias("oldest")))
    subs = acks.select("subscription").distinct()
    # Subscription names are few (one per consumer of the topic); a scalar subquery.
    all_subs = subs.agg(F.collect_set("subscription")).scalar()
    pending = (per_set
               .select(F.explode(F.array_except(all_subs, "acked_by")).alias("subscription"), "n", "oldest")
               .groupBy("subscription").agg(F.sum("n").cast("long").alias("pending"),
                                            F.min("oldest").alias("oldest_pending")))
    acked_n = known.groupBy("subscription").agg(F.count(F.lit(1)).alias("acked"))
    unknown_n = unknown.groupBy("subscription").agg(F.count(F.lit(1)).alias("unknown_acked"))
    return (subs.join(pending, "subscription", "left").join(acked_n, "subscription", "left")
            .join(unknown_n, "subscription", "left")
            .select("subscription", F.coalesce("pending", F.lit(0)).cast("long").alias("pending"),
                    "oldest_pending", F.coalesce("acked", F.lit(0)).cast("long").alias("acked"),
                    F.coalesce("unknown_acked", F.lit(0)).cast("long").alias("unknown_acked")))


def ack_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subscription and publish hour: acknowledged messages, median and max delay
    from first receipt to the earliest acknowledgement."""
    msgs = messages(spark, data_dir, columns=("publish_time",))
    first_ack = _acks(spark, data_dir).groupBy("subscription", "message_id") \
                                      .agg(F.min("ack_time").alias("ack_time"))
    delays = (first_ack.join(msgs, "message_id")
              .select("subscription", hour_start(F.col("publish_time")).alias("hour_start"),
                      millis_between(F.col("ack_time"), F.col("arrived_at")).alias("delay_ms")))
    stats = delays.groupBy("subscription", "hour_start").agg(F.count(F.lit(1)).alias("acked"),
                                                             F.max("delay_ms").alias("max_ms"))
    med = nearest_rank(delays, ("subscription", "hour_start"), "delay_ms", {"median_ms": 50})
    return stats.join(med, ["subscription", "hour_start"]).select(
        "subscription", "hour_start", "acked", "median_ms", "max_ms")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each statement reads the tables as views under their own names and returns
# what the query of the same name returns; times come out as naive UTC.

_FIRST_BUS = """first AS (
    SELECT * FROM bus_messages
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at) = 1)"""

READ_TOPIC_SQL = f"""
WITH {_FIRST_BUS}
SELECT message_id, data, attributes, ordering_key, make_timestamp(epoch_us(publish_time)) AS publish_time
FROM first WHERE publish_time >= TIMESTAMPTZ '2026-03-02 00:00:00+00'
"""

DEDUPE_DELIVERIES_SQL = """
SELECT message_id,
       make_timestamp(epoch_us(arg_min(publish_time, received_at))) AS publish_time,
       make_timestamp(epoch_us(min(received_at))) AS first_received_at,
       make_timestamp(epoch_us(max(received_at))) AS last_received_at,
       count(DISTINCT received_at) AS deliveries,
       max(delivery_attempt) AS max_attempt
FROM bus_messages GROUP BY message_id
"""

DECODE_MESSAGES_SQL = f"""
WITH {_FIRST_BUS}
SELECT message_id, try(decode(data)) AS text, try(decode(data)) IS NOT NULL AS valid FROM first
"""

DELIVERY_LATENCY_STATS_SQL = f"""
WITH {_FIRST_BUS},
lat AS (SELECT make_timestamp(epoch_us(publish_time) // 3600000000 * 3600000000) AS hour_start,
               (epoch_us(received_at) - epoch_us(publish_time)) / 1000.0::DOUBLE AS latency_ms
        FROM first),
ranked AS (SELECT hour_start, latency_ms,
                  row_number() OVER (PARTITION BY hour_start ORDER BY latency_ms) AS rn,
                  count(*) OVER (PARTITION BY hour_start) AS n
           FROM lat)
SELECT hour_start, any_value(n) AS messages,
       min(latency_ms) FILTER (WHERE rn * 100 >= 50 * n) AS p50_ms,
       min(latency_ms) FILTER (WHERE rn * 100 >= 95 * n) AS p95_ms,
       min(latency_ms) FILTER (WHERE rn * 100 >= 99 * n) AS p99_ms,
       max(latency_ms) AS max_ms
FROM ranked GROUP BY hour_start
"""

REDELIVERY_STATS_SQL = """
WITH per AS (SELECT message_id, count(DISTINCT received_at) AS deliveries, count(*) AS landed,
                    arg_min(publish_time, received_at) AS publish_time
             FROM bus_messages GROUP BY message_id)
SELECT make_timestamp(epoch_us(publish_time) // 3600000000 * 3600000000) AS hour_start,
       count(*) AS messages,
       count(*) FILTER (WHERE deliveries > 1) AS redelivered,
       CAST(sum(deliveries) - count(*) AS BIGINT) AS extra_deliveries,
       CAST(sum(landed) - sum(deliveries) AS BIGINT) AS repeated_rows
FROM per GROUP BY 1
"""

MESSAGE_SIZE_STATS_SQL = f"""
WITH {_FIRST_BUS}
SELECT make_timestamp(epoch_us(publish_time) // 3600000000 * 3600000000) AS hour_start,
       count(*) AS messages, CAST(sum(octet_length(data)) AS BIGINT) AS total_bytes,
       sum(octet_length(data)) / count(*)::DOUBLE AS avg_bytes, max(octet_length(data)) AS max_bytes
FROM first GROUP BY 1
"""

ATTRIBUTE_SOURCE_COUNTS_SQL = f"""
WITH {_FIRST_BUS}
SELECT map_extract_value(attributes, 'source') AS source,
       map_extract_value(attributes, 'schema') AS schema, count(*) AS messages
FROM first GROUP BY 1, 2
"""

DUPLICATE_BODIES_SQL = f"""
WITH {_FIRST_BUS}
SELECT data AS body, count(*) AS messages,
       make_timestamp(epoch_us(min(publish_time))) AS first_publish,
       make_timestamp(epoch_us(max(publish_time))) AS last_publish
FROM first GROUP BY data HAVING count(*) >= 2
"""

ORDERING_KEY_LOAD_SQL = f"""
WITH {_FIRST_BUS},
per AS (SELECT ordering_key, count(*) AS messages FROM first GROUP BY ordering_key)
SELECT ordering_key, messages, messages / (SELECT count(*) FROM first)::DOUBLE AS share,
       CAST(rank() OVER (ORDER BY messages DESC) AS INTEGER) AS rank
FROM per
"""

ORDERING_VIOLATIONS_SQL = f"""
WITH {_FIRST_BUS},
keyed AS (SELECT * FROM first WHERE ordering_key IS NOT NULL AND ordering_key <> ''),
per_arrival AS (SELECT ordering_key, received_at, max(publish_time) AS mx FROM keyed GROUP BY 1, 2),
running AS (SELECT ordering_key, received_at,
                   max(mx) OVER (PARTITION BY ordering_key ORDER BY received_at
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
            FROM per_arrival)
SELECT k.ordering_key, count(*) AS messages, count(*) FILTER (WHERE r.before > k.publish_time) AS out_of_order
FROM keyed k JOIN running r USING (ordering_key, received_at)
GROUP BY k.ordering_key
"""

GROUP_BY_KEY_SQL = f"""
WITH {_FIRST_BUS}
SELECT make_timestamp(epoch_us(publish_time) // 15000000 * 15000000) AS window_start, ordering_key,
       list(message_id ORDER BY publish_time, message_id) AS message_ids, count(*) AS n
FROM first WHERE ordering_key IS NOT NULL AND ordering_key <> ''
GROUP BY 1, 2
"""

READ_SUBSCRIPTION_SQL = """
WITH per AS (SELECT message_id, arg_min(data, received_at) AS data,
                    make_timestamp(epoch_us(arg_min(publish_time, received_at))) AS publish_time,
                    count(DISTINCT received_at) AS deliveries
             FROM bus_messages GROUP BY message_id)
SELECT * FROM per
WHERE message_id NOT IN (SELECT message_id FROM sub_acks WHERE subscription = 'audit-replay')
"""

ACK_BACKLOG_SQL = """
WITH msgs AS (SELECT message_id, arg_min(publish_time, received_at) AS publish_time
              FROM bus_messages GROUP BY message_id),
acks AS (SELECT DISTINCT subscription, message_id FROM sub_acks),
subs AS (SELECT DISTINCT subscription FROM sub_acks)
SELECT s.subscription,
       (SELECT count(*) FROM msgs m WHERE NOT EXISTS (
            SELECT 1 FROM acks a WHERE a.subscription = s.subscription AND a.message_id = m.message_id)) AS pending,
       (SELECT make_timestamp(epoch_us(min(m.publish_time))) FROM msgs m WHERE NOT EXISTS (
            SELECT 1 FROM acks a WHERE a.subscription = s.subscription AND a.message_id = m.message_id))
           AS oldest_pending,
       (SELECT count(*) FROM acks a WHERE a.subscription = s.subscription
            AND a.message_id IN (SELECT message_id FROM msgs)) AS acked,
       (SELECT count(*) FROM acks a WHERE a.subscription = s.subscription
            AND a.message_id NOT IN (SELECT message_id FROM msgs)) AS unknown_acked
FROM subs s
"""

ACK_LATENCY_SQL = """
WITH msgs AS (SELECT message_id, min(received_at) AS arrived_at, arg_min(publish_time, received_at) AS publish_time
              FROM bus_messages GROUP BY message_id),
first_ack AS (SELECT subscription, message_id, min(ack_time) AS ack_time FROM sub_acks GROUP BY 1, 2),
d AS (SELECT a.subscription, make_timestamp(epoch_us(m.publish_time) // 3600000000 * 3600000000) AS hour_start,
             (epoch_us(a.ack_time) - epoch_us(m.arrived_at)) / 1000.0::DOUBLE AS delay_ms
      FROM first_ack a JOIN msgs m USING (message_id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY subscription, hour_start ORDER BY delay_ms) AS rn,
                  count(*) OVER (PARTITION BY subscription, hour_start) AS n FROM d)
SELECT subscription, hour_start, any_value(n) AS acked,
       min(delay_ms) FILTER (WHERE rn * 100 >= 50 * n) AS median_ms, max(delay_ms) AS max_ms
FROM ranked GROUP BY 1, 2
"""
