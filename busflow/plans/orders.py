"""Orders with their line items as nested envelopes, and their way back into two tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from busflow.functions.render import envelope_body, py_string_literal, render_payload, timestamp_text
from busflow.functions.timefmt import ntz_as_utc
from busflow.operators.routing import routes_from_specs
from busflow.session import scratch_database
from busflow.sources.sinks import create_table
from busflow.sources.tables import load_table
from busflow.sources.topics import FileTopic
from busflow.streaming.nested import NestedTables, start_nested_router

EVENT = "order placed"

# Quantities and prices travel as text: a literal has no NaN, and text keeps every digit.
ORDER_ROUTE = {"event_name": EVENT, "tag": "orders", "table": "orders", "fields": [
    ("order_key", "bigint", True), ("customer", "bigint", False), ("priority", "string", False),
    ("ordered_at", "timestamp", False),
    ("items", "array<struct<line:int,part:bigint,quantity:string,price:string>>", True)]}


def order_envelopes(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """One message per order; its payload lists the line items, an empty list if there are none."""
    item = render_payload([("line", F.col("l_linenumber").cast("string")), ("part", F.col("l_partkey").cast("string")),
                           ("quantity", F.col("l_quantity").cast("string")), ("price", F.col("l_extendedprice").cast("string"))])
    items = lineitem.groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(F.array_join(F.collect_list(item), ", ").alias("items"))
    key = F.col("o_orderkey").cast("string")
    payload = F.concat(
        F.lit("{'order_key': "), py_string_literal(key), F.lit(", 'customer': "), py_string_literal(F.col("o_custkey").cast("string")),
        F.lit(", 'priority': "), py_string_literal(F.col("o_orderpriority")),
        F.lit(", 'ordered_at': "), py_string_literal(timestamp_text(ntz_as_utc(F.col("o_orderdate")))),
        F.lit(", 'items': ["), F.coalesce("items", F.lit("")), F.lit("]}"))
    return orders.join(items, "o_orderkey", "left").select(key.alias("message_id"), envelope_body(F.lit(EVENT), payload).alias("data"))


def orders_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every order with its line items, then route each message into an orders row and one row per item."""
    database, folder = scratch_database(spark, "orders_fan_out")
    topic = FileTopic(f"{folder}/topic")
    topic.publish(order_envelopes(load_table(spark, data_dir, "orders"), load_table(spark, data_dir, "lineitem")))
    parent = {"order_key": "order_key", "customer": "customer", "priority": "priority", "ordered_at": "ordered_at",
              "items": "cast(size(items) as bigint)"}
    child = {"order_key": "order_key", "line": "item.line", "part": "item.part", "quantity": "cast(item.quantity as double)",
             "price": "cast(item.price as double)"}
    tables = NestedTables(f"{database}.orders", parent, f"{database}.items", child, f"{database}.quarantine", "items", "item")
    schemas = {"orders": "order_key bigint, customer bigint, priority string, ordered_at timestamp, items bigint",
               "items": "order_key bigint, line int, part bigint, quantity double, price double",
               "quarantine": "message_id string, error string, tag string, publish_time timestamp, data binary"}
    for name, ddl in schemas.items():
        create_table(spark, f"{database}.{name}", T.StructType.fromDDL(ddl), f"{folder}/tables/{name}", message_ids=name != "quarantine")
    start_nested_router(topic.read_stream(spark), routes_from_specs([ORDER_ROUTE]), tables, f"{folder}/checkpoint").awaitTermination()
    rows = [spark.table(f"{database}.{tag}").select(F.lit(tag).alias("tag"), *T.StructType.fromDDL(schemas[tag]).names)
            for tag in ("orders", "items")]
    return rows[0].unionByName(rows[1], allowMissingColumns=True).select(
        "tag", "order_key", "customer", "priority", "ordered_at", "items", "line", "part", "quantity", "price")


ORDERS_FAN_OUT_SQL = """
SELECT 'orders' AS tag, o_orderkey AS order_key, o_custkey AS customer, o_orderpriority AS priority,
       date_trunc('second', o_orderdate) AS ordered_at,
       (SELECT count(*) FROM lineitem WHERE l_orderkey = o_orderkey) AS items,
       NULL AS line, NULL AS part, NULL AS quantity, NULL AS price
FROM orders
UNION ALL
SELECT 'items', l_orderkey, NULL, NULL, NULL, NULL, l_linenumber, l_partkey, l_quantity, l_extendedprice
FROM lineitem WHERE l_orderkey IN (SELECT o_orderkey FROM orders)
"""
