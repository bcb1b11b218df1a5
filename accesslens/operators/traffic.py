"""Traffic aggregates over the typed access log.

All inputs are DataFrames with the parsed log columns (``user_id``,
``sp_name``, ``upload``, ``download`` and friends). Every aggregate is exact
and 64-bit; Spark adds the map-side partial aggregation, so a hot user or
provider is combined before the shuffle instead of landing whole on one
task. Strings are compared exactly: case, punctuation, spaces and leading
zeros all matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.sources.access_log import TAB_JUDGED_CTE, WS_JUDGED_CTE

PAIR_KEYS = ["user_id", "sp_name"]


def _traffic_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("access_count"),
        F.sum("upload").cast("bigint").alias("upload"),
        F.sum("download").cast("bigint").alias("download"),
    ]


def project_traffic(log: DataFrame) -> DataFrame:
    """Narrow the log to who, where and how much."""
    return log.select("user_id", "sp_name", "upload", "download")


def with_total_traffic(log: DataFrame) -> DataFrame:
    """Add ``total`` = upload + download (64-bit)."""
    return log.withColumn("total", (F.col("upload") + F.col("download")).cast("bigint"))


def provider_bucket(sp_name: Column) -> Column:
    """The output bucket of a provider: ':' and '.' become '_', nothing else changes."""
    return F.translate(sp_name, ":.", "__")


def with_provider_bucket(log: DataFrame) -> DataFrame:
    """Add ``bucket``, so that e.g. ``a.example`` and ``a:example`` share one."""
    return log.withColumn("bucket", provider_bucket(F.col("sp_name")))


def pair_count(log: DataFrame) -> DataFrame:
    """Visits per (user, provider)."""
    return log.groupBy(*PAIR_KEYS).agg(F.count(F.lit(1)).alias("access_count"))


def access_summary(log: DataFrame) -> DataFrame:
    """Visits and upload/download sums per (user, provider)."""
    return log.groupBy(*PAIR_KEYS).agg(*_traffic_measures())


def user_provider_profile(log: DataFrame) -> DataFrame:
    """``access_summary`` plus the server IP and host of the first record.

    "First" is the least (time, server_ip, host_name) compared as strings,
    so both values come from the same record and the answer does not depend
    on arrival order.
    """
    agg = log.groupBy(*PAIR_KEYS).agg(
        *_traffic_measures(),
        F.min(F.struct("time", "server_ip", "host_name")).alias("_first"),
    )
    return agg.select(
        "access_count",
        "user_id",
        F.col("_first.server_ip").alias("server_ip"),
        F.col("_first.host_name").alias("host_name"),
        "sp_name",
        "upload",
        "download",
    )


STRIPE_VALUE = ["access_count", "server_ip", "host_name", "upload", "download"]


def user_stripes(log: DataFrame) -> DataFrame:
    """One row per user: a map from provider to that pair's profile.

    The profile is aggregated per (user, provider) first, so a user's map is
    built from at most one entry per provider it visited, never from its raw
    records.
    """
    profile = user_provider_profile(log)
    entries = profile.select(
        "user_id",
        F.struct(F.col("sp_name"), F.struct(*STRIPE_VALUE)).alias("entry"),
    )
    # Entries are sorted by provider so that a user's map has a fixed order.
    return entries.groupBy("user_id").agg(
        F.map_from_entries(F.sort_array(F.collect_list("entry"))).alias("stripe")
    )


def explode_stripes(stripes: DataFrame) -> DataFrame:
    """Flatten stripes back to one profile row per (user, provider)."""
    flat = stripes.select("user_id", F.explode("stripe").alias("sp_name", "v"))
    return flat.select(
        F.col("v.access_count").alias("access_count"),
        "user_id",
        F.col("v.server_ip").alias("server_ip"),
        F.col("v.host_name").alias("host_name"),
        "sp_name",
        F.col("v.upload").alias("upload"),
        F.col("v.download").alias("download"),
    )


def distinct_pairs(log: DataFrame) -> DataFrame:
    """Each (user, provider) pair once."""
    return log.select(*PAIR_KEYS).distinct()


def count_by_provider(pairs: DataFrame) -> DataFrame:
    """Rows per provider in a pair table, without deduplicating."""
    return pairs.groupBy("sp_name").agg(F.count(F.lit(1)).alias("row_count"))


def distinct_users(log: DataFrame) -> DataFrame:
    """Distinct users per provider."""
    return log.groupBy("sp_name").agg(F.count_distinct("user_id").alias("user_count"))


def provider_traffic_summary(log: DataFrame) -> DataFrame:
    """Per provider: visits, distinct users and traffic sums."""
    return log.groupBy("sp_name").agg(
        F.count(F.lit(1)).alias("access_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.sum("upload").cast("bigint").alias("upload"),
        F.sum("download").cast("bigint").alias("download"),
    )


def user_traffic_summary(log: DataFrame) -> DataFrame:
    """Per user: visits, distinct providers and traffic sums."""
    agg = log.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("access_count"),
        F.count_distinct("sp_name").alias("provider_count"),
        F.sum("upload").cast("bigint").alias("upload"),
        F.sum("download").cast("bigint").alias("download"),
    )
    return agg.withColumn("total", (F.col("upload") + F.col("download")).cast("bigint"))


def dedup_lines(log: DataFrame) -> DataFrame:
    """Byte-identical lines collapsed into one row with the number of copies.

    Every parsed field is a function of the line, so grouping by the line
    alone is enough; the fields ride along through ``first``.
    """
    return log.groupBy("line").agg(
        F.first("user_id").alias("user_id"),
        F.first("sp_name").alias("sp_name"),
        F.first("upload").alias("upload"),
        F.first("download").alias("download"),
        F.count(F.lit(1)).alias("copies"),
    )


def provider_buckets(log: DataFrame) -> DataFrame:
    """Per bucket: the provider names mapped to it and its record count."""
    per_provider = log.groupBy("sp_name").agg(F.count(F.lit(1)).alias("n"))
    return (
        with_provider_bucket(per_provider)
        .groupBy("bucket")
        .agg(
            F.sort_array(F.collect_list("sp_name")).alias("providers"),
            F.sum("n").cast("bigint").alias("line_count"),
        )
    )


def provider_traffic_rollup(log: DataFrame) -> DataFrame:
    """Traffic per provider, per provider bucket and overall, in one pass.

    A rollup over (bucket, sp_name): rows with both set are providers, rows
    with only ``bucket`` set are bucket subtotals (providers that share an
    output folder), and the row with neither is the grand total. ``level``
    says which (2, 1, 0). Distinct users are counted at every level.
    """
    bucketed = with_provider_bucket(log)
    rolled = bucketed.rollup("bucket", "sp_name").agg(
        F.count(F.lit(1)).alias("access_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.sum("upload").cast("bigint").alias("upload"),
        F.sum("download").cast("bigint").alias("download"),
        (F.lit(2) - F.grouping("bucket") - F.grouping("sp_name")).cast("int").alias("level"),
    )
    return rolled.select("level", "bucket", "sp_name", "access_count", "user_count", "upload", "download")


def provider_server_footprint(log: DataFrame) -> DataFrame:
    """Per provider: distinct server addresses (sorted) and host names."""
    ips = log.select("sp_name", "server_ip").distinct().groupBy("sp_name").agg(
        F.count(F.lit(1)).alias("ip_count"),
        F.sort_array(F.collect_list("server_ip")).alias("server_ips"),
    )
    hosts = log.groupBy("sp_name").agg(F.count_distinct("host_name").alias("host_count"))
    return ips.join(hosts, "sp_name").select("sp_name", "ip_count", "host_count", "server_ips")


def server_ip_providers(log: DataFrame) -> DataFrame:
    """Per server address: the providers it served, its users and records."""
    providers = log.select("server_ip", "sp_name").distinct().groupBy("server_ip").agg(
        F.count(F.lit(1)).alias("provider_count"),
        F.sort_array(F.collect_list("sp_name")).alias("providers"),
    )
    users = log.groupBy("server_ip").agg(
        F.count_distinct("user_id").alias("user_count"),
        F.count(F.lit(1)).alias("access_count"),
    )
    return providers.join(users, "server_ip").select(
        "server_ip", "provider_count", "providers", "user_count", "access_count"
    )


# The same results as DuckDB SQL over the raw ``access_lines`` view, for the tests.
PROVIDER_TRAFFIC_SUMMARY_SQL = f"""WITH {TAB_JUDGED_CTE}
SELECT sp_name, count(*) AS access_count, count(DISTINCT user_id) AS user_count,
       CAST(sum(upload) AS BIGINT) AS upload, CAST(sum(download) AS BIGINT) AS download
FROM tab_log GROUP BY sp_name"""

USER_TRAFFIC_SUMMARY_SQL = f"""WITH {TAB_JUDGED_CTE}
SELECT user_id, count(*) AS access_count, count(DISTINCT sp_name) AS provider_count,
       CAST(sum(upload) AS BIGINT) AS upload, CAST(sum(download) AS BIGINT) AS download,
       CAST(sum(upload) + sum(download) AS BIGINT) AS total
FROM tab_log GROUP BY user_id"""

ACCESS_COUNT_SQL = f"""WITH {WS_JUDGED_CTE}
SELECT user_id, sp_name, count(*) AS access_count,
       CAST(sum(upload) AS BIGINT) AS upload, CAST(sum(download) AS BIGINT) AS download
FROM ws_log GROUP BY user_id, sp_name"""

PAIR_COUNT_SQL = f"""WITH {WS_JUDGED_CTE}
SELECT user_id, sp_name, count(*) AS access_count FROM ws_log GROUP BY user_id, sp_name"""

STRIPE_PROFILE_SQL = f"""WITH {TAB_JUDGED_CTE}
SELECT count(*) AS access_count, user_id,
       arg_min(server_ip, (time, server_ip, host_name)) AS server_ip,
       arg_min(host_name, (time, server_ip, host_name)) AS host_name, sp_name,
       CAST(sum(upload) AS BIGINT) AS upload, CAST(sum(download) AS BIGINT) AS download
FROM tab_log GROUP BY user_id, sp_name"""

DISTINCT_USERS_WHITESPACE_SQL = f"""WITH {WS_JUDGED_CTE}
SELECT sp_name, count(DISTINCT user_id) AS user_count FROM ws_log GROUP BY sp_name"""

DISTINCT_PAIRS_SQL = f"""WITH {WS_JUDGED_CTE}
SELECT DISTINCT user_id, sp_name FROM ws_log"""

DEDUP_ACCESS_LINES_SQL = f"""WITH {WS_JUDGED_CTE}
SELECT line, any_value(user_id) AS user_id, any_value(sp_name) AS sp_name,
       any_value(upload) AS upload, any_value(download) AS download, count(*) AS copies
FROM ws_log GROUP BY line"""

PROVIDER_BUCKETS_SQL = f"""WITH {WS_JUDGED_CTE}
SELECT translate(sp_name, ':.', '__') AS bucket,
       list_sort(list(DISTINCT sp_name)) AS providers, count(*) AS line_count
FROM ws_log GROUP BY bucket"""

PROVIDER_BINNING_SQL = f"""WITH {WS_JUDGED_CTE}
SELECT translate(sp_name, ':.', '__') AS bucket, line, file_name, byte_offset FROM ws_log"""

PROVIDER_SERVER_FOOTPRINT_SQL = f"""WITH {TAB_JUDGED_CTE}
SELECT sp_name, count(DISTINCT server_ip) AS ip_count, count(DISTINCT host_name) AS host_count,
       list_sort(list(DISTINCT server_ip)) AS server_ips
FROM tab_log GROUP BY sp_name"""

SERVER_IP_PROVIDERS_SQL = f"""WITH {TAB_JUDGED_CTE}
SELECT server_ip, count(DISTINCT sp_name) AS provider_count, list_sort(list(DISTINCT sp_name)) AS providers,
       count(DISTINCT user_id) AS user_count, count(*) AS access_count
FROM tab_log GROUP BY server_ip"""

ACCESS_SUMMARY_SQL = f"""WITH {TAB_JUDGED_CTE}
SELECT user_id, sp_name, count(*) AS access_count,
       CAST(sum(upload) AS BIGINT) AS upload, CAST(sum(download) AS BIGINT) AS download
FROM tab_log GROUP BY user_id, sp_name"""

DISTINCT_USERS_SQL = f"""WITH {TAB_JUDGED_CTE}
SELECT sp_name, count(DISTINCT user_id) AS user_count FROM tab_log GROUP BY sp_name"""

PROVIDER_TRAFFIC_ROLLUP_SQL = f"""WITH {TAB_JUDGED_CTE}
SELECT CAST(2 - grouping(sp_name) - grouping(translate(sp_name, ':.', '__')) AS INTEGER) AS level,
       translate(sp_name, ':.', '__') AS bucket, sp_name, count(*) AS access_count,
       count(DISTINCT user_id) AS user_count,
       CAST(sum(upload) AS BIGINT) AS upload, CAST(sum(download) AS BIGINT) AS download
FROM tab_log GROUP BY ROLLUP (translate(sp_name, ':.', '__'), sp_name)"""
