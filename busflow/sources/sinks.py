"""Table sinks that are safe to replay.

Destination tables must already exist (they are created by their owners,
not by a job that happens to write to them). Jobs write each unit of work
(a micro-batch, a drain run) into its own partition ``(_writer, _batch)``
with dynamic partition overwrite, so re-running a unit after a failure
replaces exactly its own rows and never touches rows written by others.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WRITER_COL = "_writer"
BATCH_COL = "_batch"
MESSAGE_ID_COL = "_message_id"
BOOKKEEPING = (MESSAGE_ID_COL, WRITER_COL, BATCH_COL)


def require_table(spark: SparkSession, name: str) -> None:
    if not spark.catalog.tableExists(name):
        raise ValueError(f"destination table {name} does not exist")


def create_table(spark: SparkSession, name: str, schema: T.StructType, location: str,
                 replay_safe: bool = True, message_ids: bool = False) -> None:
    """Create an external parquet table (for owners setting up destinations).

    ``message_ids`` adds the ``_message_id`` bookkeeping column, so rows can
    be traced back to the message that produced them.
    """
    cols = [T.StructField(f.name, f.dataType) for f in schema.fields]
    if message_ids:
        cols.append(T.StructField(MESSAGE_ID_COL, T.StringType()))
    if replay_safe:
        cols += [T.StructField(WRITER_COL, T.StringType()), T.StructField(BATCH_COL, T.LongType())]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cols)
    part = f" PARTITIONED BY (`{WRITER_COL}`, `{BATCH_COL}`)" if replay_safe else ""
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet{part} LOCATION '{location}'")


def write_table(df: DataFrame, name: str) -> None:
    """Append rows to an existing table (no replay protection)."""
    require_table(df.sparkSession, name)
    columns = [c for c in df.sparkSession.table(name).columns]
    df.select(*columns).write.insertInto(name)


def fitted(df: DataFrame, name: str) -> DataFrame:
    """``df`` with the columns of a table, bookkeeping of its partitions left out.

    Columns that the table has gained since ``df`` was planned are NULL.
    """
    fields = [f for f in df.sparkSession.table(name).schema if f.name not in (WRITER_COL, BATCH_COL)]
    return df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in fields])


def point_partition(spark: SparkSession, name: str, values: dict[str, str | int], folder: str | None) -> None:
    """Let a partition of an external table, new or not, show the files in ``folder``; without a folder it goes."""
    spec = ", ".join(f"`{column}` = " + (str(v) if isinstance(v, int) else f"'{v}'") for column, v in values.items())
    if folder is None:
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({spec})")
        return
    spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION ({spec}) LOCATION '{folder}'")
    spark.sql(f"ALTER TABLE {name} PARTITION ({spec}) SET LOCATION '{folder}'")


def write_unit(df: DataFrame, name: str, writer: str, batch: int) -> None:
    """Write one unit of work into its own partition, replacing any earlier attempt.

    ``INSERT OVERWRITE`` with a fully static partition spec replaces exactly
    that partition whatever the session's overwrite mode, so concurrent jobs
    in one session cannot disturb each other's partitions.
    """
    spark = df.sparkSession
    require_table(spark, name)
    rows = fitted(df, name)
    view = f"_unit_{uuid.uuid4().hex}"
    rows.createOrReplaceTempView(view)
    try:
        writer_literal = writer.replace("\\", "\\\\").replace("'", "\\'")
        cols = ", ".join(f"`{c}`" for c in rows.columns)
        spark.sql(f"INSERT OVERWRITE TABLE {name} "
                  f"PARTITION (`{WRITER_COL}` = '{writer_literal}', `{BATCH_COL}` = {int(batch)}) "
                  f"SELECT {cols} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def read_rows(spark: SparkSession, name: str) -> DataFrame:
    """A table's rows without the bookkeeping columns."""
    df = spark.table(name)
    return df.drop(*[c for c in BOOKKEEPING if c in df.columns])
