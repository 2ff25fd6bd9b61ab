"""Drain a subscription: land every pending message in a table, then acknowledge it.

A subscription's position is its acknowledgement log: a message is pending
when no acknowledgement for (subscription, message_id) exists. A drain run

1. takes the deliveries that have arrived (optionally up to a cut time),
   one row per message from its first delivery;
2. removes the messages acknowledged in the existing log or in the job's own
   log (an anti join on message_id);
3. writes the rest into the destination table, partition ``_batch = run``;
4. appends their acknowledgements to the job's log, partition ``_batch = run``.

Both writes use dynamic partition overwrite keyed by the run number, and the
run number only advances once step 4 has committed. A run that fails at any
point is simply repeated: it recomputes the same pending set and replaces its
own partitions, so every message is landed exactly once and a rerun with
nothing new lands nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from busflow.operators.deliveries import first_deliveries
from busflow.session import ensure_checkpoint_dir
from busflow.sources.sinks import BATCH_COL, WRITER_COL, create_table, require_table, write_unit
from busflow.streaming.landed import LandedIds

ACK_LOG_SCHEMA = T.StructType([
    T.StructField("subscription", T.StringType()),
    T.StructField("message_id", T.StringType()),
    T.StructField("ack_time", T.TimestampType()),
])


@dataclass(frozen=True)
class DrainJob:
    subscription: str
    table: str
    ack_log: str
    writer: str = "drain"


def create_ack_log(spark: SparkSession, name: str, location: str) -> None:
    create_table(spark, name, ACK_LOG_SCHEMA, location)


def next_run(spark: SparkSession, job: DrainJob) -> int:
    """1 + the last committed run of this job (its acknowledgements are the commit)."""
    last = (spark.table(job.ack_log).where(F.col(WRITER_COL) == F.lit(job.writer))
            .agg(F.max(BATCH_COL)).first()[0])
    return 1 if last is None else int(last) + 1


def pending(deliveries: DataFrame, acks: DataFrame | None, own_acks: DataFrame,
            subscription: str, columns: tuple[str, ...], received_before=None) -> DataFrame:
    """Messages that have arrived and that the subscription has not acknowledged."""
    if received_before is not None:
        deliveries = deliveries.where(F.col("received_at") < F.lit(received_before))
    msgs = first_deliveries(deliveries, columns)
    acked = own_acks.where(F.col("subscription") == F.lit(subscription)).select("message_id")
    if acks is not None:
        acked = acked.unionByName(acks.where(F.col("subscription") == F.lit(subscription))
                                  .select("message_id"))
    return msgs.join(acked, "message_id", "left_anti")


def drain(spark: SparkSession, job: DrainJob, deliveries: DataFrame, acks: DataFrame | None = None,
          received_before: dt.datetime | None = None, now: dt.datetime | None = None) -> int:
    """Run one drain; returns the run number it committed.

    ``acks`` is an acknowledgement log kept elsewhere (read only); the job
    records its own acknowledgements in ``job.ack_log``.
    """
    require_table(spark, job.table)
    require_table(spark, job.ack_log)
    ensure_checkpoint_dir(spark)
    run = next_run(spark, job)
    columns = tuple(c for c in spark.table(job.table).columns
                    if c not in ("message_id", WRITER_COL, BATCH_COL))
    todo = pending(deliveries, acks, spark.table(job.ack_log), job.subscription, columns,
                   received_before)
    # Cut lineage (reliable checkpoint on shared storage): the landed set must
    # not be recomputed between landing and acknowledging.
    landed = todo.select("message_id", *columns).checkpoint(eager=True)
    write_unit(landed, job.table, job.writer, run)
    ack_time = F.lit(now) if now is not None else F.current_timestamp()
    write_unit(landed.select(F.lit(job.subscription).alias("subscription"), "message_id",
                             ack_time.cast("timestamp").alias("ack_time")),
               job.ack_log, job.writer, run)
    return run


def start_drain(subscription, table: str, trigger: dict | None = None):
    """Drain a subscription with a streaming query into an existing table.

    Each micro-batch lands in its own ``(_writer, _batch)`` partition, and the
    checkpoint commit of the batch is its acknowledgement: a restart continues
    after the last committed batch, and a replayed batch replaces its own rows.
    A message lands once however late it or its redeliveries arrive.
    """
    import hashlib

    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    require_table(spark, table)
    writer = hashlib.sha256(subscription.checkpoint.encode("utf-8")).hexdigest()[:16]
    columns = [c for c in spark.table(table).columns if c not in (WRITER_COL, BATCH_COL)]
    source = subscription.read_stream(spark)
    landed = LandedIds(subscription.checkpoint)

    def land(batch: DataFrame, batch_id: int) -> None:
        new = landed.unseen(batch, batch_id).persist()
        try:
            write_unit(new.select(*columns), table, writer, batch_id)
            landed.record(new, batch_id)
        finally:
            new.unpersist()

    return (source.writeStream.foreachBatch(land)
            .option("checkpointLocation", subscription.checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start())
