"""Golden results and invariants of the traffic aggregates."""

from __future__ import annotations

from pyspark.sql import functions as F

from accesslens.operators.traffic import (
    access_summary,
    count_by_provider,
    distinct_pairs,
    distinct_users,
    explode_stripes,
    pair_count,
    provider_buckets,
    user_provider_profile,
    user_stripes,
)
from accesslens.sources.access_log import parse_access_lines
from conftest import lines_df, rows_of
from test_parsing import LOG


def test_profile_golden(spark):
    log = parse_access_lines(lines_df(spark, LOG), "tab")
    got = sorted(tuple(r) for r in user_provider_profile(log).collect())
    assert got == sorted(
        [
            (3, "u1", "10.0.0.2", "h2", "a.com", 20, 200),
            (1, "u1", "10.0.0.3", "h1", "b.net:80", 50, 5),
            (1, "u10", "10.0.0.4", "h4", "a:com", 0, 0),
            (1, "u2", "10.0.0.1", "h3", "a.com", 1, 2),
        ]
    )


def test_first_seen_ties_take_one_record(spark):
    lines = [
        "2024-01-01 10:00:00\tu\t10.0.0.9\thz\tsp\t1\t1",
        "2024-01-01 10:00:00\tu\t10.0.0.1\thy\tsp\t1\t1",
        "2024-01-01 09:00:00\tu\t10.0.0.5\thx\tother\t1\t1",
    ]
    log = parse_access_lines(lines_df(spark, lines), "tab")
    row = user_provider_profile(log).filter(F.col("sp_name") == "sp").first()
    assert (row.server_ip, row.host_name) == ("10.0.0.1", "hy")


def test_sums_are_64_bit(spark):
    lines = [
        "2024-01-01 10:00:00\tu\tip\th\tsp\t2000000000\t1",
        "2024-01-01 10:00:01\tu\tip\th\tsp\t2000000000\t1",
    ]
    row = access_summary(parse_access_lines(lines_df(spark, lines), "tab")).first()
    assert row.upload == 4000000000


def test_invariants_on_sample_tables(spark, data_root):
    from accesslens.catalog import tab_log

    log = tab_log(spark, f"{data_root}/sf0.001")
    pc, summary, profile = pair_count(log), access_summary(log), user_provider_profile(log)
    assert pc.agg(F.sum("access_count")).first()[0] == log.count()
    assert rows_of(pc) == rows_of(summary.select("user_id", "sp_name", "access_count"))
    assert rows_of(explode_stripes(user_stripes(log))) == rows_of(profile)
    assert rows_of(distinct_users(log)) == rows_of(
        count_by_provider(distinct_pairs(log)).withColumnRenamed("row_count", "user_count")
    )
    assert rows_of(access_summary(log.repartition(7))) == rows_of(summary)


def test_buckets_merge_dot_and_colon(spark):
    log = parse_access_lines(lines_df(spark, LOG), "whitespace")
    got = {r.bucket: (list(r.providers), r.line_count) for r in provider_buckets(log).collect()}
    assert got == {"a_com": (["a.com", "a:com"], 5), "b_net_80": (["b.net:80"], 1)}


def test_cooccurrence_salting_keeps_counts(spark):
    from accesslens.operators.similarity import provider_cooccurrence

    # One account visits 40 providers; small users visit a few.
    rows = [("2024-01-01 10:00:00", "gw", f"p{i:02d}") for i in range(40)]
    rows += [("2024-01-01 10:00:00", f"u{i}", f"p{i % 7:02d}") for i in range(30)]
    rows += [("2024-01-01 10:00:00", f"u{i}", f"p{(i + 3) % 11:02d}") for i in range(30)]
    log = spark.createDataFrame(rows, "time string, user_id string, sp_name string")
    assert rows_of(provider_cooccurrence(log, chunk=6)) == rows_of(provider_cooccurrence(log, chunk=1000))
