"""Publishing and counting jobs run again: nothing is published twice."""

from __future__ import annotations
from busflow.plans.publishing import relay_outbox
from busflow.session import run_dir
from busflow.sources.tables import OUTBOX_SCHEMA, load_table
from pyspark.sql import functions as F
from tests.conftest import sf_dir


def test_a_repeated_relay_publishes_nothing(spark):
    folder = run_dir(spark, "relay-test")
    outbox = load_table(spark, sf_dir("sf0.001"), "outbox_rows")
    for run in (1, 2):
        relay_outbox(outbox, folder, run)
    for part, named in (("topic", True), ("quarantine", False)):
        rows = spark.read.parquet(f"{folder}/{part}")
        want = outbox.where(F.col("event_name").isNotNull() == F.lit(named)).count()
        assert rows.count() == rows.where("run = 1").count() == want
    relay_outbox(spark.createDataFrame([], OUTBOX_SCHEMA), folder, 3)
    assert spark.read.parquet(f"{folder}/topic").where("run = 3").count() == 0
