"""A table with the newest row of every key, kept up to date by a stream.

The table is cut into slices by a hash of the key. A batch first reduces its own
rows to one per key, then writes anew only the slices in which these keys lie, and
points the table's partitions to the new files. Each batch notes where its slices
lie. A batch that is repeated after a crash starts from the notes of the one before
it, so no row is counted twice, and readers always find one row per key.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from busflow.operators.router import delivered_rows, route_outcomes
from busflow.operators.routing import RouteSet
from busflow.session import materialize
from busflow.sources.files import list_names, read_text, write_text
from busflow.sources.sinks import point_partition, require_table
from busflow.streaming.landed import LandedIds

SLICE_COL = "_slice"


@dataclass(frozen=True)
class LatestRows:
    """``table`` holds for each ``key`` the row that is largest by ``order``, and in ``count`` how many rows it had.

    ``folder`` keeps the slices and notes. ``slices`` must not change in the life of a table.
    """

    table: str
    folder: str
    key: str
    order: tuple[str, ...]
    count: str
    slices: int = 64

    def create(self, spark: SparkSession, schema: T.StructType) -> None:
        """Create the empty table for rows of ``schema``."""
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE {self.table} ({columns}, `{self.count}` bigint, `{SLICE_COL}` int) USING parquet "
                  f"PARTITIONED BY (`{SLICE_COL}`) LOCATION '{self.folder}/table'")

    def _slices_before(self, spark: SparkSession, batch_id: int) -> dict[str, str]:
        """Slice -> folder, as the batches before ``batch_id`` left them."""
        earlier = [n for n in list_names(spark, f"{self.folder}/notes") if int(n.removesuffix(".json")) < batch_id]
        return json.loads(read_text(spark, f"{self.folder}/notes/{max(earlier)}")) if earlier else {}

    def update(self, rows: DataFrame, batch_id: int) -> None:
        """Add the rows of one batch; a batch that is repeated replaces what it did before."""
        spark = rows.sparkSession
        stored = T.StructType([f for f in spark.table(self.table).schema if f.name != SLICE_COL])
        names = [n for n in stored.names if n != self.count]

        def newest(df: DataFrame) -> DataFrame:
            best = df.groupBy(F.col(self.key).alias("_key")).agg(
                F.max_by(F.struct(*names), F.struct(*self.order)).alias("_row"), F.sum(self.count).alias(self.count))
            return best.select(*[F.col("_row")[n].alias(n) for n in names], self.count)

        own = materialize(newest(rows.withColumn(self.count, F.lit(1).cast("long")))
                          .withColumn(SLICE_COL, F.pmod(F.xxhash64(self.key), F.lit(self.slices)).cast("int")), "latest")
        touched = [str(s) for (s,) in own.select(SLICE_COL).distinct().collect()]
        if not touched:
            return
        before = self._slices_before(spark, batch_id)
        known = [before[s] for s in touched if s in before]
        merged = own.drop(SLICE_COL)
        if known:
            merged = newest(merged.unionByName(spark.read.schema(stored).parquet(*known)))
        folder = f"{self.folder}/slices/{batch_id}-{uuid.uuid4().hex}"
        (merged.withColumn(SLICE_COL, F.pmod(F.xxhash64(self.key), F.lit(self.slices)).cast("int"))
         .repartition(SLICE_COL).write.partitionBy(SLICE_COL).parquet(folder))
        now = before | {s: f"{folder}/{SLICE_COL}={s}" for s in touched}
        write_text(spark, f"{self.folder}/notes/{batch_id:012d}.json", json.dumps(now))
        for s in touched:
            point_partition(spark, self.table, {SLICE_COL: int(s)}, now[s])

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.table).drop(SLICE_COL)


def start_latest(deliveries: DataFrame, routes: RouteSet, tag: str, latest: LatestRows, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Keep ``latest`` up to date with the rows that ``routes`` gives ``tag``, from a stream of deliveries.

    A message counts once, however often and late it is delivered. The rows
    have the route's fields, ``message_id`` and ``publish_time``.
    """
    spark = deliveries.sparkSession
    routes.validate()
    require_table(spark, latest.table)
    landed = LandedIds(checkpoint)

    def run(batch: DataFrame, batch_id: int) -> None:
        new = landed.unseen(batch, batch_id).persist()
        try:
            rows = delivered_rows(route_outcomes(new, routes, only_tags=[tag]), keep=("message_id", "publish_time"))
            latest.update(rows.where(F.col("tag") == F.lit(tag)), batch_id)
            landed.record(new, batch_id)
        finally:
            new.unpersist()

    return (deliveries.select("message_id", "data", "publish_time").writeStream.foreachBatch(run)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())
