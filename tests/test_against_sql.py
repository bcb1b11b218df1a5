"""Every report with an exact SQL statement equals DuckDB running it over the
same tables, on the smallest scale and on the table copy with odd rows."""

from __future__ import annotations

import pytest

from accesslens import catalog
from accesslens.operators import quality, ranking, sessions, similarity, timeline, traffic, words
from accesslens.sources import access_log, pairs
from conftest import duck, rows_of, sort_rows, tables

CASES = {
    "provider_traffic_summary": (catalog.provider_traffic_summary, traffic.PROVIDER_TRAFFIC_SUMMARY_SQL),
    "user_traffic_summary": (catalog.user_traffic_summary, traffic.USER_TRAFFIC_SUMMARY_SQL),
    "provider_traffic_rollup": (catalog.provider_traffic_rollup, traffic.PROVIDER_TRAFFIC_ROLLUP_SQL),
    "parse_access_lines_tab": (catalog.parse_access_lines_tab, access_log.PARSE_ACCESS_LINES_TAB_SQL),
    "parse_access_lines_whitespace": (
        catalog.parse_access_lines_whitespace,
        access_log.PARSE_ACCESS_LINES_WHITESPACE_SQL,
    ),
    "malformed_access_lines": (catalog.malformed_access_lines, access_log.MALFORMED_ACCESS_LINES_SQL),
    "layout_disagreements": (catalog.layout_disagreements, access_log.LAYOUT_DISAGREEMENTS_SQL),
    "access_count_job": (catalog.access_count_job, traffic.ACCESS_COUNT_SQL),
    "pair_count_job": (catalog.pair_count_job, traffic.PAIR_COUNT_SQL),
    "stripe_profile_job": (catalog.stripe_profile_job, traffic.STRIPE_PROFILE_SQL),
    "distinct_counting_job": (catalog.distinct_counting_job, traffic.DISTINCT_USERS_WHITESPACE_SQL),
    "distinct_user_provider_pairs": (catalog.distinct_user_provider_pairs, traffic.DISTINCT_PAIRS_SQL),
    "dedup_access_lines": (catalog.dedup_access_lines, traffic.DEDUP_ACCESS_LINES_SQL),
    "provider_buckets": (catalog.provider_buckets, traffic.PROVIDER_BUCKETS_SQL),
    "provider_binning_job": (catalog.provider_binning_job, traffic.PROVIDER_BINNING_SQL),
    "provider_server_footprint": (catalog.provider_server_footprint, traffic.PROVIDER_SERVER_FOOTPRINT_SQL),
    "server_ip_providers": (catalog.server_ip_providers, traffic.SERVER_IP_PROVIDERS_SQL),
    "top_providers_by_users": (catalog.top_providers_by_users, ranking.TOP_PROVIDERS_BY_USERS_SQL),
    "top_users_per_provider": (catalog.top_users_per_provider, ranking.TOP_USERS_PER_PROVIDER_SQL),
    "user_provider_rank": (catalog.user_provider_rank, ranking.USER_PROVIDER_RANK_SQL),
    "heavy_users": (catalog.heavy_users, ranking.HEAVY_USERS_SQL),
    "user_traffic_sort_job": (catalog.user_traffic_sort_job, ranking.USER_TRAFFIC_SORT_SQL),
    "hourly_provider_traffic": (catalog.hourly_provider_traffic, timeline.HOURLY_PROVIDER_TRAFFIC_SQL),
    "daily_active_users": (catalog.daily_active_users, timeline.DAILY_ACTIVE_USERS_SQL),
    "user_provider_first_last_seen": (
        catalog.user_provider_first_last_seen,
        timeline.USER_PROVIDER_FIRST_LAST_SEEN_SQL,
    ),
    "user_daily_traffic": (catalog.user_daily_traffic, timeline.USER_DAILY_TRAFFIC_SQL),
    "user_sessions": (catalog.user_sessions, sessions.USER_SESSIONS_SQL),
    "peak_concurrent_sessions": (catalog.peak_concurrent_sessions, sessions.PEAK_CONCURRENT_SESSIONS_SQL),
    "provider_transitions": (catalog.provider_transitions, sessions.PROVIDER_TRANSITIONS_SQL),
    "provider_billing_job": (catalog.provider_billing_job, timeline.PROVIDER_BILL_SQL),
    "log_tag_enrichment_job": (catalog.log_tag_enrichment_job, pairs.LOG_WITH_TAGS_SQL),
    "pair_store_repair_job": (catalog.pair_store_repair_job, pairs.PAIR_STORE_REPAIR_SQL),
    "user_traffic_anomalies": (catalog.user_traffic_anomalies, timeline.USER_TRAFFIC_ANOMALIES_SQL),
    "late_lines_report": (catalog.late_lines_report, timeline.LATE_LINES_REPORT_SQL),
    "duplicate_lines_report": (catalog.duplicate_lines_report, quality.DUPLICATE_LINES_REPORT_SQL),
    "file_quality_report": (catalog.file_quality_report, quality.FILE_QUALITY_REPORT_SQL),
    "access_log_ingest": (catalog.access_log_ingest, access_log.ACCESS_LOG_INGEST_SQL),
    "provider_cooccurrence": (catalog.provider_cooccurrence, similarity.PROVIDER_COOCCURRENCE_SQL),
    "provider_similarity": (catalog.provider_similarity, similarity.PROVIDER_SIMILARITY_SQL),
    "pair_lines_parse": (catalog.pair_lines_parse, pairs.PAIR_LINES_PARSE_SQL),
    "pair_file_count_job": (catalog.pair_file_count_job, pairs.PAIR_FILE_COUNT_SQL),
    "pair_file_distinct_users": (catalog.pair_file_distinct_users, pairs.PAIR_FILE_DISTINCT_USERS_SQL),
    "current_user_tags": (catalog.current_user_tags, pairs.CURRENT_USER_TAGS_SQL),
    "word_count_job": (catalog.word_count_job, words.WORD_COUNT_SQL),
    "word_tokens": (catalog.word_tokens, words.WORD_TOKENS_SQL),
    "word_count_by_file": (catalog.word_count_by_file, words.WORD_COUNT_BY_FILE_SQL),
    "word_file_index": (catalog.word_file_index, words.WORD_FILE_INDEX_SQL),
    "word_cooccurrence": (catalog.word_cooccurrence, words.WORD_COOCCURRENCE_SQL),
    "top_words": (catalog.top_words, words.TOP_WORDS_SQL),
    "repeated_text_lines": (catalog.repeated_text_lines, words.REPEATED_TEXT_LINES_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, scale, name):
    query, sql = CASES[name]
    tables_dir = tables(data_root, scale)
    df = query(spark, tables_dir)
    con = duck(tables_dir)
    expected = con.execute(sql).fetchall()
    assert df.columns == [d[0] for d in con.description]
    assert rows_of(df) == sort_rows(expected)
