"""Consume a topic in repeated runs: a message comes again until it is acknowledged.

A consumer's position is the set of ids that it has acknowledged, not a point in
the topic. An older message that failed therefore stays pending while newer
ones are done with, and a run that stops before it acknowledges loses nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busflow.operators.deliveries import first_deliveries
from busflow.sources.files import list_names
from busflow.streaming.landed import LandedIds


class Consumer:
    """The runs and acknowledgements of one subscription, kept in ``folder``."""

    def __init__(self, folder: str):
        self.folder = folder
        self.acknowledged = LandedIds(f"{folder}/acknowledged")

    def receive(self, deliveries: DataFrame, earlier: DataFrame | None = None,
                columns: tuple[str, ...] = ("data", "publish_time")) -> tuple[int, DataFrame]:
        """Start a run: its number, and every message that is not acknowledged yet, once.

        ``earlier`` holds message ids acknowledged before this consumer kept its
        own account. What a run receives is written down, so that handling and
        acknowledging see the same messages.
        """
        spark = deliveries.sparkSession
        run = 1 + max((int(n.partition("=")[2]) for n in list_names(spark, f"{self.folder}/received") if n.startswith("run=")),
                      default=0)
        pending = self.acknowledged.unseen(first_deliveries(deliveries, columns), run)
        if earlier is not None:
            pending = pending.join(earlier.select("message_id"), "message_id", "left_anti")
        path = f"{self.folder}/received/run={run}"
        pending.write.parquet(path)
        return run, spark.read.schema(pending.schema).parquet(path)

    def acknowledge(self, messages: DataFrame, run: int) -> None:
        """Note that these messages of a run are done with; they never come again."""
        self.acknowledged.record(messages, run)

    def consume(self, deliveries: DataFrame, handle: Callable[[DataFrame], DataFrame], earlier: DataFrame | None = None,
                columns: tuple[str, ...] = ("data", "publish_time")) -> int:
        """One whole run: ``handle`` takes what was received and returns the messages that it has dealt with."""
        run, received = self.receive(deliveries, earlier, columns)
        self.acknowledge(handle(received), run)
        return run

    def history(self, spark: SparkSession) -> DataFrame:
        """``run, message_id, acknowledged`` for every message that any run received."""
        received = (spark.read.schema("message_id string, run int").option("basePath", f"{self.folder}/received")
                    .parquet(f"{self.folder}/received/run=*"))
        done = self.acknowledged.noted(spark).select("message_id", F.col("batch").cast("int").alias("run"), F.lit(True).alias("done"))
        return received.join(done, ["message_id", "run"], "left").select(
            "run", "message_id", F.col("done").isNotNull().alias("acknowledged"))
