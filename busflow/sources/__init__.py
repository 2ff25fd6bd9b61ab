"""Sources and sinks: landed tables, file topics, subscriptions, table writers."""

from busflow.sources.tables import (
    DELIVERY_SCHEMA,
    MESSAGE_SCHEMA,
    TEXT_DELIVERY_SCHEMA,
    load_table,
    table_path,
)

__all__ = ["DELIVERY_SCHEMA", "MESSAGE_SCHEMA", "TEXT_DELIVERY_SCHEMA", "load_table", "table_path"]
