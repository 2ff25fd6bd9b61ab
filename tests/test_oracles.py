"""Each query equals its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from busflow.plans import delivery, publishing, routing, words
from tests.conftest import assert_same_rows, sf_dir

CASES = [
    (delivery.read_topic, delivery.READ_TOPIC_SQL),
    (delivery.dedupe_deliveries, delivery.DEDUPE_DELIVERIES_SQL),
    (delivery.decode_messages, delivery.DECODE_MESSAGES_SQL),
    (delivery.delivery_latency_stats, delivery.DELIVERY_LATENCY_STATS_SQL),
    (delivery.redelivery_stats, delivery.REDELIVERY_STATS_SQL),
    (delivery.message_size_stats, delivery.MESSAGE_SIZE_STATS_SQL),
    (delivery.attribute_source_counts, delivery.ATTRIBUTE_SOURCE_COUNTS_SQL),
    (delivery.duplicate_bodies, delivery.DUPLICATE_BODIES_SQL),
    (delivery.ordering_key_load, delivery.ORDERING_KEY_LOAD_SQL),
    (delivery.ordering_violations, delivery.ORDERING_VIOLATIONS_SQL),
    (delivery.group_by_key, delivery.GROUP_BY_KEY_SQL),
    (delivery.read_subscription, delivery.READ_SUBSCRIPTION_SQL),
    (delivery.drain_subscription, publishing.DRAIN_SUBSCRIPTION_SQL),
    (delivery.ack_backlog, delivery.ACK_BACKLOG_SQL),
    (delivery.ack_latency, delivery.ACK_LATENCY_SQL),
    (publishing.drain_subscription_job, publishing.DRAIN_SUBSCRIPTION_SQL),
    (publishing.incremental_drain, publishing.INCREMENTAL_DRAIN_SQL),
    (delivery.incremental_drain_plan, publishing.INCREMENTAL_DRAIN_SQL),
    (routing.validate_route_specs, routing.VALIDATE_ROUTE_SPECS_SQL),
    (words.windowed_word_count, words.WINDOWED_WORD_COUNT_SQL),
    (words.word_count_quarantine, words.WORD_COUNT_QUARANTINE_SQL),
    (words.late_deliveries_by_attempt, words.LATE_DELIVERIES_BY_ATTEMPT_SQL),
    (publishing.published_notes_word_count, publishing.PUBLISHED_NOTES_WORD_COUNT_SQL),
    (words.format_counts, words.FORMAT_COUNTS_SQL),
    (words.extract_words, words.EXTRACT_WORDS_SQL),
    (words.word_frequencies, words.WORD_FREQUENCIES_SQL),
    (words.top_words_per_window, words.TOP_WORDS_PER_WINDOW_SQL),
    (words.distinct_words_per_window, words.DISTINCT_WORDS_PER_WINDOW_SQL),
    (words.daily_word_counts, words.DAILY_WORD_COUNTS_SQL),
    (words.messages_per_window, words.MESSAGES_PER_WINDOW_SQL),
    (words.drop_late_events, words.DROP_LATE_EVENTS_SQL),
    (words.word_count_corrections, words.WORD_COUNT_CORRECTIONS_SQL),
    (words.windowed_word_count_live, words.WINDOWED_WORD_COUNT_LIVE_SQL),
    (words.late_messages_per_window, words.LATE_MESSAGES_PER_WINDOW_SQL),
    (words.emit_closed_windows, words.EMIT_CLOSED_WINDOWS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, folder, query, sql):
    data_dir = sf_dir(folder)
    assert_same_rows(query(spark, data_dir), data_dir, sql)
