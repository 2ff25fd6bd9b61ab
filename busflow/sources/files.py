"""Small files and folder listings in any store that Spark reads."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _store(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def file_status(spark: SparkSession, path: str):
    """Hadoop's file status of ``path``, or None if nothing is there."""
    store, hadoop_path = _store(spark, path)
    return store.getFileStatus(hadoop_path) if store.exists(hadoop_path) else None


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none if it does not exist."""
    store, hadoop_path = _store(spark, folder)
    return sorted(s.getPath().getName() for s in store.listStatus(hadoop_path)) if store.exists(hadoop_path) else []


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file, replacing one of the same name."""
    store, hadoop_path = _store(spark, path)
    stream = store.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or None if there is none."""
    status = file_status(spark, path)
    if status is None:
        return None
    store, hadoop_path = _store(spark, path)
    stream = store.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(status.getLen())).decode("utf-8")
    finally:
        stream.close()
