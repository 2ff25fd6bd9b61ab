"""busflow: route and aggregate message-bus event streams on Spark.

The library reads messages from topics (append-only parquet folders or the
landed tables of a subscriber), decodes JSON envelopes and their Python-literal
payloads, routes each event to typed per-tag tables, counts words in
event-time tumbling windows, and publishes rows or results back as messages.
Every transform is a plain ``DataFrame -> DataFrame`` function, so the same
code serves a live ``readStream`` query and a batch backfill.

Subpackages:

* ``sources``   - message schema, table loading, file topics, subscriptions, sinks
* ``functions`` - column-level codecs: UTF-8, JSON envelopes, Python literals, words
* ``operators`` - dedupe of deliveries, routing, windows, scale-safe prefix scans
* ``plans``     - ready-made analytic queries over the message tables
* ``streaming`` - the long-running jobs: router, windowed word count, drains
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
