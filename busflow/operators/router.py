"""The router as DataFrame transforms: messages -> (routed rows, quarantine).

These transforms are shared by the batch backfill and the streaming job; the
streaming job only adds the source, the deduplication state and the sinks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busflow.functions.envelopes import parse_envelopes
from busflow.operators.routing import RouteSet, conform_matches, matches_of, routed_rows

QUARANTINE_COLUMNS = ("message_id", "error", "tag", "publish_time", "data")


def route_outcomes(messages: DataFrame, routes: RouteSet, fan_out: bool = False,
                   only_tags: list[str] | None = None) -> DataFrame:
    """Parse, match and convert one row per message, in a single pass.

    Returns the messages that are either envelope failures or matched a
    route, with ``error`` (envelope), ``conform_error``, ``error_tag`` and
    ``conformed`` (one struct per matching route). Unmatched valid envelopes
    vanish here, whatever their payload.

    ``only_tags`` keeps just the messages that have a matching route with one
    of those tags (and drops envelope failures) before any payload is
    converted; a message keeps all its matches, since one failing route
    fails the message for every route.
    """
    envelopes = parse_envelopes(messages)
    m = matches_of(routes, F.col("event_name"))
    if not fan_out:
        m = F.slice(m, 1, 1)
    kept = (envelopes.withColumn("matches", F.when(F.col("error").isNull(), m))
            .where(F.col("error").isNotNull() | F.col("matches").isNotNull()))
    if only_tags:
        wanted = F.array(*[F.lit(t) for t in only_tags])
        kept = kept.where(F.exists("matches", lambda x: F.array_contains(wanted, x["tag"])))
    return conform_matches(kept, routes)


def delivered_rows(outcomes: DataFrame, keep: tuple[str, ...] = ("message_id",)) -> DataFrame:
    """Rows for the destination tables: ``tag``, kept columns, all union fields."""
    return routed_rows(outcomes.where(F.col("error").isNull()), keep=keep)


def quarantined(outcomes: DataFrame) -> DataFrame:
    """Messages the router cannot deliver: id, error kind, failing tag, time, raw body."""
    return (outcomes.where(F.col("error").isNotNull() | F.col("conform_error").isNotNull())
            .select("message_id",
                    F.coalesce("error", "conform_error").alias("error"),
                    F.when(F.col("error").isNull(), F.col("error_tag")).alias("tag"),
                    "publish_time", "data"))
