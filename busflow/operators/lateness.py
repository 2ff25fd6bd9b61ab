"""Which messages come too late for their window, and when each window closes.

A window closes once a message published at or after its end has arrived. A
message is late if its window had closed before it arrived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from busflow.functions.timefmt import utc_day, window_end
from busflow.operators.scan import attach_prefix, prefix_before


def with_watermark(msgs: DataFrame) -> DataFrame:
    """Add ``watermark`` (largest publish time of strictly earlier arrivals) and ``late``."""
    before = prefix_before(msgs, "arrived_at", "publish_time", fn="max", out="watermark")
    out = attach_prefix(msgs, before, ["arrived_at"], "watermark")
    return out.withColumn("late", F.coalesce(window_end() <= F.col("watermark"), F.lit(False)))


def window_closes(msgs: DataFrame) -> DataFrame:
    """``window_start, closed_at`` for every window holding a message.

    A window closes at the earliest arrival of any message published at or
    after its end, i.e. of any message in a later window: a suffix minimum over
    one row per window. It is taken inside each day, which has 5,760 windows of 15
    seconds, and over one row per day.
    """
    first_arrival = (msgs.groupBy("window_start").agg(F.min("arrived_at").alias("first_arrival"))
                     .withColumn("_day", utc_day(F.col("window_start"))))

    def from_later(*group: str, by: str) -> Column:
        later = Window.partitionBy(*group).orderBy(F.desc_nulls_first(by)).rowsBetween(Window.unboundedPreceding, -1)
        return F.min("first_arrival").over(later)

    days = first_arrival.groupBy("_day").agg(F.min("first_arrival").alias("first_arrival"))
    days = days.select(F.col("_day").alias("_that_day"), from_later(by="_day").alias("_later_days"))
    same_day = first_arrival.withColumn("_same_day", from_later("_day", by="window_start"))
    return (same_day.join(F.broadcast(days), F.col("_day").eqNullSafe(F.col("_that_day")))
            .select("window_start", F.least("_same_day", "_later_days").alias("closed_at")))


def with_late_flag(msgs: DataFrame, closes: DataFrame | None = None) -> DataFrame:
    """Add ``closed_at`` and ``late``: the message arrived after its window had closed.

    Equivalent to comparing the window end with the message's watermark (some
    strictly earlier arrival was published at or after the window end), but
    needs only one row per window instead of a scan over all arrivals.
    """
    closes = window_closes(msgs) if closes is None else closes
    out = msgs.join(closes, "window_start", "left")
    return out.withColumn("late", F.coalesce(F.col("closed_at") < F.col("arrived_at"), F.lit(False)))
