"""File topics: append-only parquet folders holding messages.

A topic is a folder of parquet files with the fixed message schema
(``message_id, data, attributes, ordering_key, publish_time``). Readers scan
it as a batch DataFrame or as a ``readStream`` source; a subscription is the
topic plus a checkpoint folder that holds the reader's position.

A folder has one kind of writer: either one streaming file sink (which owns
the folder through its ``_spark_metadata`` log) or sequential batch
publishers. Mixing them makes rows silently invisible, so it is refused.
Concurrent independent publishers need a broker such as Kafka.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from busflow.sources.files import file_status, list_names
from busflow.sources.tables import DELIVERY_SCHEMA, MESSAGE_SCHEMA, TEXT_DELIVERY_SCHEMA

STREAM_SINK_LOG = "_spark_metadata"


def as_messages(df: DataFrame, data: Column | str = "data") -> DataFrame:
    """Project rows to the message schema, keeping ids and publish times when present.

    Missing ids become random UUIDs and missing publish times the current
    time, as a broker would assign them.
    """
    cols = set(df.columns)
    data_col = F.col(data) if isinstance(data, str) else data
    return df.select(
        (F.col("message_id").cast("string") if "message_id" in cols else F.expr("uuid()")).alias("message_id"),
        data_col.cast("binary").alias("data"),
        (F.col("attributes") if "attributes" in cols
         else F.lit(None).cast("map<string,string>")).alias("attributes"),
        (F.col("ordering_key") if "ordering_key" in cols else F.lit(None).cast("string")).alias("ordering_key"),
        (F.col("publish_time").cast("timestamp") if "publish_time" in cols
         else F.current_timestamp()).alias("publish_time"),
    )


@dataclass(frozen=True)
class FileTopic:
    """A topic stored as parquet files under ``path``.

    ``schema`` is the message schema, or a delivery schema for a
    subscriber's landing folder (deliveries with ``received_at``).
    """

    path: str
    schema: T.StructType = MESSAGE_SCHEMA

    def owned_by_stream(self, spark: SparkSession) -> bool:
        return file_status(spark, f"{self.path}/{STREAM_SINK_LOG}") is not None

    def publish(self, df: DataFrame) -> None:
        """Append messages with a batch write (one sequential publisher at a time)."""
        spark = df.sparkSession
        if self.owned_by_stream(spark):
            raise ValueError(f"topic {self.path} is owned by a streaming writer; "
                             "a batch publisher would be invisible to its readers")
        rows = as_messages(df) if self.schema == MESSAGE_SCHEMA else df.select(*self.schema.names)
        rows.write.mode("append").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """All retained messages, as a batch DataFrame."""
        return spark.read.schema(self.schema).parquet(self.path)

    def read_stream(self, spark: SparkSession, max_files_per_trigger: int | None = None) -> DataFrame:
        """The topic as a streaming source, oldest files first."""
        reader = spark.readStream.schema(self.schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(self.path)

    def stream_writer(self, df: DataFrame, checkpoint: str):
        """A ``DataStreamWriter`` publishing each micro-batch to this topic (exactly once)."""
        spark = df.sparkSession
        if any(not name.startswith(("_", ".")) for name in list_names(spark, self.path)) and not self.owned_by_stream(spark):
            raise ValueError(f"topic {self.path} already has batch publishers; "
                             "a streaming writer would hide their messages")
        return (as_messages(df).writeStream.format("parquet").option("path", self.path)
                .option("checkpointLocation", checkpoint).outputMode("append"))


@dataclass(frozen=True)
class LandedTopic:
    """A subscriber's landing table read as a topic: one file or folder of deliveries
    inside ``data_dir``, e.g. ``bus_messages.parquet``."""

    data_dir: str
    table: str
    text_only: bool = False

    @property
    def schema(self):
        return TEXT_DELIVERY_SCHEMA if self.text_only else DELIVERY_SCHEMA

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(f"{self.data_dir.rstrip('/')}/{self.table}.parquet")

    def read_stream(self, spark: SparkSession, max_files_per_trigger: int | None = None) -> DataFrame:
        """The table as a stream: a folder's part files, or the one file of that name.

        A streaming file source needs a folder, so a table in one file is picked
        from its parent by name. A missing table is refused: the stream would end
        without a row and without an error.
        """
        path = f"{self.data_dir.rstrip('/')}/{self.table}.parquet"
        status = file_status(spark, path)
        if status is None:
            raise FileNotFoundError(f"there is no table to read at {path}")
        reader = spark.readStream.schema(self.schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if status.isDirectory():
            return reader.parquet(path)
        return reader.option("pathGlobFilter", f"{self.table}.parquet").parquet(self.data_dir)


@dataclass(frozen=True)
class Subscription:
    """A named reader position on a topic, kept in a checkpoint folder.

    A restart with the same checkpoint continues with the messages it has not
    consumed; the checkpoint commit of a micro-batch is its acknowledgement.
    """

    name: str
    topic: FileTopic | LandedTopic
    checkpoint: str

    def read_stream(self, spark: SparkSession, max_files_per_trigger: int | None = None) -> DataFrame:
        return self.topic.read_stream(spark, max_files_per_trigger)


def read_topic(spark: SparkSession, topic: FileTopic | LandedTopic, start=None,
               streaming: bool = False) -> DataFrame:
    """Scan a topic from ``start`` (publish time, inclusive) as a stream or a batch."""
    df = topic.read_stream(spark) if streaming else topic.read(spark)
    if start is not None:
        df = df.where(F.col("publish_time") >= F.lit(start))
    return df


def write_topic(df: DataFrame, topic: FileTopic) -> None:
    """Publish one message per row (batch). Streams use ``topic.stream_writer``."""
    topic.publish(df)


def read_subscription(spark: SparkSession, subscription: Subscription) -> DataFrame:
    """The subscription's stream: a restart with its checkpoint continues after
    the last committed micro-batch."""
    return subscription.read_stream(spark)
