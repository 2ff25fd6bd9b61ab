"""Scale-safe prefix scans and exact nearest-rank percentiles.

Running aggregates over a global order ("the largest publish time of every
message that arrived earlier") are usually written as a window without a
partition, which pulls the whole table into one task. Here the scan is split:

1. ties of the order column are collapsed with a hash aggregate;
2. the rows are range-partitioned on (group, order), so a hot group or a
   burst is spread over many tasks by sampled bounds;
3. each range partition computes its local running aggregate;
4. one summary row per (range partition, group) is scanned across partitions
   (at most one row per partition for a group, so this is small);
5. the carry of the earlier partitions is combined with the local value.

Every step is a JVM-side aggregate, window or join; no group and no table
ever has to fit in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from busflow.session import materialize

_AGGS = {"max": F.max, "min": F.min, "sum": F.sum}


def _combine(fn: str, a: Column, b: Column) -> Column:
    if fn == "max":
        return F.greatest(a, b)
    if fn == "min":
        return F.least(a, b)
    return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))


def prefix_before(df: DataFrame, order_col: str, value_col: str | Column, fn: str = "max",
                  group_cols: tuple[str, ...] = (), out: str = "prefix",
                  partitions: int | None = None) -> DataFrame:
    """For every distinct ``(group, order)`` of ``df``: ``fn`` of the values of
    the same group whose order value is strictly smaller (NULL when none; 0 for sum).

    Returns ``group_cols..., order_col, out, _here`` where ``_here`` is ``fn``
    over the rows sharing that exact order value.
    """
    spark = df.sparkSession
    agg = _AGGS[fn]
    groups = list(group_cols)
    keys = groups + [order_col]
    value = F.col(value_col) if isinstance(value_col, str) else value_col
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))

    ties = df.groupBy(*keys).agg(agg(value).alias("_here"))
    # Written once: both uses below must see the same rows under the same partition number.
    ranged = materialize(ties.repartitionByRange(n, *keys).withColumn("_pid", F.spark_partition_id()), "scan")

    local_w = (Window.partitionBy("_pid", *groups).orderBy(order_col)
               .rowsBetween(Window.unboundedPreceding, -1))
    local = ranged.withColumn("_local", agg("_here").over(local_w))

    summary = ranged.groupBy("_pid", *groups).agg(agg("_here").alias("_part"))
    carry_w = (Window.partitionBy(*groups).orderBy("_pid")
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = summary.withColumn("_carry", agg("_part").over(carry_w)).drop("_part")
    carry = carry.select(*[F.col(c).alias(f"_c_{c}") for c in ["_pid", *groups]], "_carry")

    on = [local["_pid"] == carry["_c__pid"]] + [local[g].eqNullSafe(carry[f"_c_{g}"]) for g in groups]
    joined = local.join(F.broadcast(carry) if not groups else carry,
                        reduce(lambda x, y: x & y, on), "left")
    result = _combine(fn, F.col("_local"), F.col("_carry"))
    if fn == "sum":
        result = result.cast("long")
    return joined.select(*keys, result.alias(out), "_here")


def attach_prefix(df: DataFrame, prefix: DataFrame, keys: list[str], out: str) -> DataFrame:
    """Join a ``prefix_before`` result back to the rows it was computed from."""
    renamed = prefix.select(*[F.col(k).alias(f"_p_{k}") for k in keys], F.col(out))
    cond = reduce(lambda x, y: x & y, [df[k].eqNullSafe(renamed[f"_p_{k}"]) for k in keys])
    return df.join(renamed, cond, "left").drop(*[f"_p_{k}" for k in keys])


def nearest_rank(df: DataFrame, group_cols: tuple[str, ...], value_col: str,
                 percentiles: dict[str, float]) -> DataFrame:
    """Exact nearest-rank percentiles per group.

    For percentile p over a group of n values: the smallest value v with at
    least p/100 * n values at or below it. Computed from cumulative counts of
    the distinct values (``prefix_before`` with ``sum``), so a group of any
    size is spread over many tasks.
    """
    groups = list(group_cols) or ["_all"]
    if not group_cols:
        df = df.withColumn("_all", F.lit(0))
    counted = df.select(*groups, value_col).where(F.col(value_col).isNotNull())
    cum = prefix_before(counted, value_col, F.lit(1), fn="sum", group_cols=tuple(groups),
                        out="_below")
    # _here is the number of values equal to the current one.
    cum = cum.withColumn("_at_or_below", F.col("_below") + F.col("_here"))
    totals = counted.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"))
    t = totals.select(*[F.col(g).alias(f"_t_{g}") for g in groups], "_n")
    cond = reduce(lambda x, y: x & y, [cum[g].eqNullSafe(t[f"_t_{g}"]) for g in groups])
    joined = cum.join(t, cond).drop(*[f"_t_{g}" for g in groups])
    # Integer arithmetic: at_or_below / n >= p / 100, with p in thousandths of a percent.
    aggs = [F.min(F.when(F.col("_at_or_below") * F.lit(100_000)
                         >= F.lit(int(round(p * 1000))) * F.col("_n"),
                         F.col(value_col))).alias(name)
            for name, p in percentiles.items()]
    out = joined.groupBy(*groups).agg(*aggs)
    return out if group_cols else out.drop("_all")
