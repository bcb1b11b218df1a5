"""Named reports over a folder of landed tables.

Each function takes a session and the folder holding the tables
(``access_lines``, ``text_lines``, ``pair_lines``, ``user_tags``, each a
Parquet dataset named ``<table>.parquet``) and returns a DataFrame. The line
tables have the columns (file_name, byte_offset, line) of
``accesslens.sources.lines``. Jobs that write files put their output under
the session's work folder (``accesslens.session.fresh_path``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accesslens.operators import addresses, approx, graph, level_shifts, patterns, quality, ranking, recommendations, segments, sessions, similarity, timeline, traffic, words
from accesslens.plans import jobs
from accesslens.plans.ingest import access_log_ingest as _ingest
from accesslens.session import fresh_path
from accesslens.sources.access_log import layout_disagreements as _layout_disagreements
from accesslens.sources.access_log import malformed_access_lines as _malformed
from accesslens.sources.access_log import parse_access_lines
from accesslens.sources.lines import read_line_table
from accesslens.sources.pairs import current_user_tags as _current_tags
from accesslens.sources.pairs import parse_pair_lines


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw access-log line table."""
    return read_line_table(spark, table_path(tables_dir, "access_lines"))


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw free-text line table."""
    return read_line_table(spark, table_path(tables_dir, "text_lines"))


def pair_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw stored-pair line table."""
    return read_line_table(spark, table_path(tables_dir, "pair_lines"))


def user_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer tag history (user_id, tag, tagged_at)."""
    return spark.read.schema("user_id string, tag string, tagged_at timestamp_ntz").parquet(
        table_path(tables_dir, "user_tags")
    )


def tab_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records of the access log, tab layout."""
    return parse_access_lines(access_lines(spark, tables_dir), "tab")


def whitespace_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records of the access log, whitespace layout."""
    return parse_access_lines(access_lines(spark, tables_dir), "whitespace")


# Parsing and line quality


def parse_access_lines_tab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid tab-layout records, one per line, repeats kept; headers and malformed lines left out."""
    return tab_log(spark, tables_dir)


def parse_access_lines_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid whitespace-layout records, one per line, repeats kept."""
    return whitespace_log(spark, tables_dir)


def malformed_access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line that is neither a header nor a valid tab-layout record, with its location and reason."""
    return _malformed(access_lines(spark, tables_dir), "tab")


def layout_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose tab-layout and whitespace-layout verdicts or fields differ."""
    return _layout_disagreements(access_lines(spark, tables_dir))


def pair_lines_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed (user_id, sp_name) pairs from stored pair files; lines with fewer than two tokens left out."""
    return parse_pair_lines(pair_lines(spark, tables_dir))


def current_user_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's current segment tag; withdrawn tags dropped."""
    return _current_tags(user_tags(spark, tables_dir))


def duplicate_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid line texts seen more than once: copies, files and first location."""
    return quality.duplicate_lines_report(tab_log(spark, tables_dir))


def file_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log file: header, valid, malformed and repeated lines, and its time range."""
    return quality.file_quality_report(access_lines(spark, tables_dir))


def late_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records stamped over an hour before an earlier-arrived record of the same file."""
    return timeline.late_lines_report(tab_log(spark, tables_dir))


def dedup_access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitespace-layout records collapsed per identical line, with the number of copies."""
    return traffic.dedup_lines(whitespace_log(spark, tables_dir))


# Traffic summaries


def provider_traffic_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider: visits, distinct users, upload and download bytes."""
    return traffic.provider_traffic_summary(tab_log(spark, tables_dir))


def user_traffic_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: visits, distinct providers, upload, download and total bytes."""
    return traffic.user_traffic_summary(tab_log(spark, tables_dir))


def provider_traffic_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic per provider, per provider bucket and overall, with a level column."""
    return traffic.provider_traffic_rollup(tab_log(spark, tables_dir))


def user_stripes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: a map from each provider visited to that pair's profile."""
    return traffic.user_stripes(tab_log(spark, tables_dir))


def distinct_user_provider_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each (user, provider) pair with a whitespace-layout record, once."""
    return traffic.distinct_pairs(whitespace_log(spark, tables_dir))


def provider_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per output bucket: the provider names mapped to it and its record count."""
    return traffic.provider_buckets(whitespace_log(spark, tables_dir))


def provider_server_footprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider: distinct server addresses (sorted) and host names."""
    return traffic.provider_server_footprint(tab_log(spark, tables_dir))


def server_ip_providers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server address: the providers it served, its users and records."""
    return traffic.server_ip_providers(tab_log(spark, tables_dir))


def pair_file_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users per provider in stored pair files, each pair once."""
    return traffic.distinct_users(parse_pair_lines(pair_lines(spark, tables_dir)))


# Rankings


def top_providers_by_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty providers with the most distinct users."""
    return ranking.top_providers_by_users(tab_log(spark, tables_dir), 20)


def top_users_per_provider(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every provider, the ten users with the most traffic to it."""
    return ranking.top_users_per_provider(tab_log(spark, tables_dir), 10)


def user_provider_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's providers ranked by traffic, with their share of the user's traffic."""
    return ranking.user_provider_rank(tab_log(spark, tables_dir))


def heavy_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top one percent of users by traffic, with their share of all traffic."""
    return ranking.heavy_users(tab_log(spark, tables_dir), 0.01)


# Event time


def hourly_provider_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider and hour of event time: visits, distinct users, traffic."""
    return timeline.hourly_provider_traffic(tab_log(spark, tables_dir))


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of event time: active users, newly seen users and records."""
    return timeline.daily_active_users(tab_log(spark, tables_dir))


def user_provider_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (user, provider): first and last visit, active days, records."""
    return timeline.user_provider_first_last_seen(tab_log(spark, tables_dir))


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User sessions split at gaps of more than thirty minutes, summarised."""
    return sessions.user_sessions(tab_log(spark, tables_dir))


def peak_concurrent_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hour, the most user sessions open at once, for capacity planning."""
    return sessions.peak_concurrent_sessions(tab_log(spark, tables_dir))


def provider_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which provider users turn to next within a session: moves, users and shares per pair."""
    return sessions.provider_transitions(tab_log(spark, tables_dir))


def user_daily_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and day: visits, providers and traffic."""
    return timeline.user_daily_traffic(tab_log(spark, tables_dir))


def user_traffic_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User-hours whose traffic exceeds the user's hourly mean by over three standard deviations."""
    return timeline.user_traffic_anomalies(tab_log(spark, tables_dir))


def provider_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours at which a provider's traffic moved to a lasting new level."""
    return level_shifts.provider_level_shifts(tab_log(spark, tables_dir))


def heavy_address_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Server address ranges with at least one percent of all traffic outside the heavy ranges within them."""
    return addresses.heavy_address_ranges(tab_log(spark, tables_dir))


# Provider overlap and graphs


def provider_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider pair: users who visited both."""
    return similarity.provider_cooccurrence(tab_log(spark, tables_dir))


def provider_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each provider, the five most similar providers by Jaccard similarity of users."""
    return similarity.provider_similarity(tab_log(spark, tables_dir), 5)


def approx_provider_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider pairs with strongly overlapping users, found through MinHash and checked exactly."""
    return similarity.approx_provider_similarity(tab_log(spark, tables_dir))


def shared_server_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Providers grouped into components linked by shared server addresses."""
    return graph.shared_server_components(tab_log(spark, tables_dir))


def provider_covisit_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of providers over the graph of shared users."""
    return graph.provider_covisit_rank(tab_log(spark, tables_dir))


def provider_cores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How densely each provider is tied to others by shared server addresses."""
    return graph.provider_cores(tab_log(spark, tables_dir))


# Approximate answers


def approx_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users per provider (HLL sketch)."""
    return approx.approx_distinct_users(tab_log(spark, tables_dir))


def provider_users_from_daily_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users per provider estimated by merging daily HLL sketches."""
    sketches = approx.daily_user_sketches(tab_log(spark, tables_dir))
    return approx.distinct_users_from_sketches(sketches)


def returning_users_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who returned, stayed away or joined since the day before, from stored daily summaries."""
    stored = fresh_path(spark, "daily-user-summaries")
    approx.daily_user_summaries(tab_log(spark, tables_dir)).write.parquet(stored)
    return approx.returning_users_by_day(spark.read.parquet(stored))


def approx_traffic_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider: record count and approximate median and 95th percentile traffic."""
    return approx.approx_traffic_quantiles(tab_log(spark, tables_dir))


def approx_heavy_hitter_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with about one percent or more of all records, with estimated counts."""
    return approx.approx_heavy_hitter_users(tab_log(spark, tables_dir))


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens with about a tenth of a percent or more of all tokens, with estimated counts."""
    return approx.approx_top_words(text_lines(spark, tables_dir))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct tokens in the text corpus."""
    return approx.approx_distinct_words(text_lines(spark, tables_dir))


def sampled_access_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible one-percent Bernoulli sample of valid records."""
    return approx.sample_records(tab_log(spark, tables_dir), 0.01, seed=42)


# Segments and tags


def user_segments_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users clustered into behaviour segments with k-means."""
    return segments.user_segments_kmeans(tab_log(spark, tables_dir))


def user_tag_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A predicted segment tag for every untagged user seen in the log."""
    result = segments.train_tag_classifier(tab_log(spark, tables_dir), current_user_tags(spark, tables_dir))
    return result.predictions


def user_tag_classifier_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: tagged users held out, correct predictions and accuracy."""
    result = segments.train_tag_classifier(tab_log(spark, tables_dir), current_user_tags(spark, tables_dir))
    return spark.createDataFrame(
        [(result.held_out, result.correct, result.accuracy)],
        "held_out bigint, correct bigint, accuracy double",
    )


def provider_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten unvisited providers for every user; logs how often hidden visits are found again."""
    found, _ = recommendations.checked_recommendations(tab_log(spark, tables_dir))
    return found


def provider_recommendation_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: users with a hidden provider, and the shares for whom the recommendations and the popular list name it."""
    found = recommendations.hidden_provider_hits(tab_log(spark, tables_dir))
    return spark.createDataFrame([(found.users, found.learned, found.popular)], "users bigint, learned double, popular double")


def provider_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of providers that at least a tenth of all users have visited."""
    return patterns.provider_sets(tab_log(spark, tables_dir))


def provider_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths through providers that at least two in a thousand sessions take."""
    return patterns.provider_paths(tab_log(spark, tables_dir))


# Words


def word_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token occurrence with its line's location and position."""
    return words.word_tokens(text_lines(spark, tables_dir))


def word_count_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each token within each text file."""
    return words.word_count_by_file(text_lines(spark, tables_dir))


def word_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inverted index: each non-empty token and the files holding it."""
    return words.word_file_index(text_lines(spark, tables_dir))


def word_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of word pairs within two positions of each other in a line."""
    return words.word_cooccurrence(text_lines(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred most frequent non-empty tokens."""
    return words.top_words(text_lines(spark, tables_dir), 100)


def word_count_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts after Unicode normalisation, lower-casing and punctuation stripping."""
    return words.word_count_normalized(text_lines(spark, tables_dir))


def text_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbouring words that follow each other more often than by chance."""
    return words.text_phrases(text_lines(spark, tables_dir))


def text_file_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that set each text file apart from the others."""
    return words.text_file_keywords(text_lines(spark, tables_dir))


def repeated_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank line texts found verbatim in two or more files."""
    return words.repeated_text_lines(text_lines(spark, tables_dir))


# Path-to-path jobs over the landed line tables; outputs go to the work folder.


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts written as one word-ordered file; returns the written rows."""
    return jobs.word_count_job(
        spark, table_path(tables_dir, "text_lines"), fresh_path(spark, "word-count"), input_format="parquet"
    )


def pair_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per (user, provider) written as text; returns the written rows."""
    return jobs.pair_count_job(
        spark, table_path(tables_dir, "access_lines"), fresh_path(spark, "pair-count"), input_format="parquet"
    )


def access_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits and traffic per (user, provider) written as one key-ordered file; returns the written rows."""
    return jobs.access_count_job(
        spark, table_path(tables_dir, "access_lines"), fresh_path(spark, "access-count"), input_format="parquet"
    )


def stripe_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-(user, provider) profiles written as seven tab-separated fields; returns the written rows."""
    return jobs.stripe_profile_job(
        spark, table_path(tables_dir, "access_lines"), fresh_path(spark, "stripe-profile"), input_format="parquet"
    )


def distinct_counting_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users per provider through a stored pair dataset; returns the written rows."""
    pairs = fresh_path(spark, "distinct-pairs")
    return jobs.distinct_counting_job(
        spark,
        table_path(tables_dir, "access_lines"),
        pairs,
        pairs,
        fresh_path(spark, "distinct-users"),
        input_format="parquet",
    )


def pair_file_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored lines per provider in pair files written as text; returns the written rows."""
    return jobs.pair_file_count_job(
        spark, table_path(tables_dir, "pair_lines"), fresh_path(spark, "pair-file-count"), input_format="parquet"
    )


def user_traffic_sort_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's distinct lines in ascending traffic, written with totals; returns the ordered rows."""
    return jobs.user_traffic_sort_job(
        spark, table_path(tables_dir, "access_lines"), fresh_path(spark, "traffic-sort"), input_format="parquet"
    )


def provider_binning_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines routed to one folder per provider bucket; returns the routed rows."""
    return jobs.provider_binning_job(
        spark, table_path(tables_dir, "access_lines"), fresh_path(spark, "provider-bins"), input_format="parquet"
    )


def provider_billing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billable traffic per provider and day, free of short bursts and resent lines; returns the stored bill."""
    return jobs.provider_billing_job(
        spark, table_path(tables_dir, "access_lines"), fresh_path(spark, "provider-bill"), input_format="parquet"
    )


def log_tag_enrichment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with the segment tag their user had at the time, stored by day; returns the stored rows."""
    return jobs.log_tag_enrichment_job(
        spark,
        table_path(tables_dir, "access_lines"),
        user_tags(spark, tables_dir),
        fresh_path(spark, "tagged-log"),
        input_format="parquet",
    )


def pair_store_repair_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs to add to and remove from the stored pair files so that they match the log."""
    return jobs.pair_store_repair_job(
        spark,
        table_path(tables_dir, "pair_lines"),
        table_path(tables_dir, "access_lines"),
        fresh_path(spark, "pair-repair"),
        input_format="parquet",
    )


def access_log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed log table after validating and quarantining; returns the committed typed rows."""
    root = fresh_path(spark, "ingest")
    result = _ingest(
        spark, table_path(tables_dir, "access_lines"), f"{root}/log", f"{root}/quarantine", input_format="parquet"
    )
    return result.table
