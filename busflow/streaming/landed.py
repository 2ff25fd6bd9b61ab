"""Which messages a job has already dealt with, across batches and restarts.

Delivery is at least once, and a redelivery may come at any time. Streaming
state would have to forget ids after some horizon and then drop late messages
or repeat them. Here the ids lie in a folder beside the checkpoint, by publish
day: all deliveries of a message share their publish time, so a batch looks only
at the days it touches. Within a day, the ids of many batches are merged into one
table from time to time, so a batch opens few files however many came before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from busflow.sources.files import file_status, list_names

#: Batches of one day that are read one by one before they are merged.
LOOSE_BATCHES = 24


def _day() -> Column:
    return F.coalesce(F.to_date("publish_time"), F.lit("1970-01-01").cast("date")).cast("string")


class LandedIds:
    """Message ids by day and batch.

    ``<day>/batch=N`` holds the ids of one batch, ``<day>/upto=N`` those of all
    batches up to N. Merging adds a table and removes none, so a batch that is
    repeated still finds the ids as they were before it.
    """

    def __init__(self, checkpoint: str):
        self.path = f"{checkpoint.rstrip('/')}-landed-ids"

    def _parts(self, spark: SparkSession, day: str, before: int) -> list[str]:
        """The fewest tables that hold the ids of ``day`` from batches before ``before``."""
        found: dict[str, list[int]] = {"batch": [], "upto": []}
        for name in list_names(spark, f"{self.path}/day={day}"):
            kind, _, number = name.partition("=")
            if kind in found and int(number) < before:
                found[kind].append(int(number))
        merged = next((n for n in sorted(found["upto"], reverse=True)
                       if file_status(spark, f"{self.path}/day={day}/upto={n}/_SUCCESS")), -1)
        return [f"{self.path}/day={day}/{name}" for name in
                [f"upto={merged}"] * (merged >= 0) + [f"batch={n}" for n in sorted(found["batch"]) if n > merged]]

    def ids(self, spark: SparkSession, days: list[str], before: int) -> DataFrame:
        """Ids of messages published on ``days`` that batches before ``before`` have noted."""
        parts = [p for day in days for p in self._parts(spark, day, before)]
        return spark.read.schema("message_id string").parquet(*parts) if parts else spark.createDataFrame([], "message_id string")

    def noted(self, spark: SparkSession) -> DataFrame:
        """Every ``message_id`` with the ``batch`` that noted it."""
        if not list_names(spark, self.path):
            return spark.createDataFrame([], "message_id string, batch long")
        return (spark.read.schema("message_id string, day string, batch long").option("basePath", self.path)
                .parquet(f"{self.path}/day=*/batch=*").select("message_id", "batch"))

    def unseen(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """One row per message of ``batch`` that no earlier batch has noted.

        Ids noted by this batch before a crash don't count, so a replay lands
        the same rows again.
        """
        fresh = batch.dropDuplicates(["message_id"])
        days = [r[0] for r in batch.select(_day()).distinct().collect()]
        return fresh.join(self.ids(batch.sparkSession, days, batch_id), "message_id", "left_anti")

    def record(self, landed: DataFrame, batch_id: int) -> None:
        """Note the ids of a batch, replacing what an earlier attempt at it noted."""
        spark = landed.sparkSession
        (landed.select("message_id", _day().alias("day"), F.lit(batch_id).alias("batch"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(self.path))
        for name in list_names(spark, self.path):
            day = name.removeprefix("day=")
            if day != name and file_status(spark, f"{self.path}/{name}/batch={batch_id}"):
                if len(self._parts(spark, day, batch_id + 1)) > LOOSE_BATCHES:
                    (self.ids(spark, [day], batch_id + 1).distinct()
                     .write.mode("overwrite").parquet(f"{self.path}/{name}/upto={batch_id}"))
