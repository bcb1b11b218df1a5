"""Graph results against brute force, estimates against their error bounds."""

from __future__ import annotations

import bisect
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from accesslens import catalog
from accesslens.operators.graph import connected_components, provider_covisit_rank, shared_server_components
from conftest import tables


@pytest.fixture(scope="module")
def small(data_root):
    return tables(data_root, "sf0.001")


@pytest.fixture(scope="module")
def medium(data_root):
    return tables(data_root, "sf0.01")


def test_components_match_union_find(spark, small):
    log = catalog.tab_log(spark, small)
    edges = {(r.sp_name, r.server_ip) for r in log.select("sp_name", "server_ip").distinct().collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_ip = defaultdict(list)
    for sp, ip in edges:
        by_ip[ip].append(sp)
        find(sp)
    for sps in by_ip.values():
        for sp in sps[1:]:
            parent[find(sp)] = find(sps[0])
    groups = defaultdict(list)
    for sp in parent:
        groups[find(sp)].append(sp)
    expected = {sp: (min(g), len(g)) for g in groups.values() for sp in g}
    got = {r.sp_name: (r.component, r.component_size) for r in shared_server_components(log).collect()}
    assert got == expected


def test_pagerank_matches_dense_solution(spark, small):
    log = catalog.tab_log(spark, small)
    pairs = {(r.user_id, r.sp_name) for r in log.select("user_id", "sp_name").distinct().collect()}
    nodes = sorted({sp for _, sp in pairs})
    index = {sp: i for i, sp in enumerate(nodes)}
    users = defaultdict(set)
    for u, sp in pairs:
        users[u].add(sp)
    n = len(nodes)
    w = np.zeros((n, n))
    for sps in users.values():
        for a in sps:
            for b in sps:
                if a != b:
                    w[index[a], index[b]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        flow = (r[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(axis=0)
        r = 0.15 / n + 0.85 * (flow + dangling / n)
    got = {row.sp_name: row for row in provider_covisit_rank(log).collect()}
    for sp, i in index.items():
        assert abs(got[sp].score - r[i]) <= 1e-3 * r[i]
        assert got[sp].degree == int((w[i] > 0).sum())


def test_distinct_and_quantile_estimates(spark, medium):
    exact = {r.sp_name: r.user_count for r in catalog.provider_traffic_summary(spark, medium).collect()}
    est = {r.sp_name: r.approx_user_count for r in catalog.approx_distinct_users(spark, medium).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - u) <= (2 if u < 20 else 0.1 * u) for k, u in exact.items())
    assert sum(abs(est[k] - u) <= 0.05 * u for k, u in exact.items()) >= 0.95 * len(exact)

    log = catalog.tab_log(spark, medium)
    values = {
        r.sp_name: r.v
        for r in log.groupBy("sp_name")
        .agg(F.sort_array(F.collect_list(F.col("upload") + F.col("download"))).alias("v"))
        .collect()
    }
    for r in catalog.approx_traffic_quantiles(spark, medium).collect():
        v = values[r.sp_name]
        assert r.record_count == len(v)
        for q, got in ((0.5, r.p50), (0.95, r.p95)):
            assert bisect.bisect_left(v, got) <= (q + 0.01) * len(v)
            assert bisect.bisect_right(v, got) >= (q - 0.01) * len(v)


def test_heavy_hitters_and_top_words(spark, medium):
    log = catalog.tab_log(spark, medium)
    n = log.count()
    counts = {r.user_id: r["count"] for r in log.groupBy("user_id").count().collect()}
    got = {r.user_id: r.approx_count for r in catalog.approx_heavy_hitter_users(spark, medium).collect()}
    assert all(u in got for u, c in counts.items() if c >= 0.01 * n)
    assert all(counts[u] >= 0.005 * n and abs(c - counts[u]) <= 0.005 * n for u, c in got.items())

    words = {r.word: r.word_count for r in catalog.word_count_job(spark, medium).collect()}
    total = sum(words.values())
    top = {r.word: r.approx_count for r in catalog.approx_top_words(spark, medium).collect()}
    assert all(w in top for w, c in words.items() if c >= 0.001 * total)
    assert all(words[w] >= 0.0005 * total and abs(c - words[w]) <= 0.0005 * total for w, c in top.items())
    d = catalog.approx_distinct_words(spark, medium).first()[0]
    assert abs(d - len(words)) <= 0.05 * len(words)


def test_sample_is_reproducible_and_sized(spark, medium):
    a = catalog.sampled_access_records(spark, medium)
    b = catalog.sampled_access_records(spark, medium).repartition(5)
    keys_a = {(r.file_name, r.byte_offset) for r in a.collect()}
    assert keys_a == {(r.file_name, r.byte_offset) for r in b.collect()}
    n = catalog.tab_log(spark, medium).count()
    assert abs(len(keys_a) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)


def test_approx_similarity_bounds(spark, medium):
    sizes = {r.sp_name: r.user_count for r in catalog.provider_traffic_summary(spark, medium).collect()}
    exact = {
        (r.sp_a, r.sp_b): r.users_both / (sizes[r.sp_a] + sizes[r.sp_b] - r.users_both)
        for r in catalog.provider_cooccurrence(spark, medium).collect()
    }
    got = {(r.sp_a, r.sp_b): r.est_jaccard for r in catalog.approx_provider_similarity(spark, medium).collect()}
    assert all(k in got for k, j in exact.items() if j >= 0.5)
    assert all(exact.get(k, 0) >= 0.3 and abs(v - exact[k]) <= 0.2 * exact[k] for k, v in got.items())


def test_frequent_items_bound(spark):
    from accesslens.operators.approx import frequent_items

    # A skewed key column over many partitions: one key holds a third.
    rows = [("hot",)] * 3000 + [(f"k{i % 700}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "k string").repartition(12)
    truth = {r.k: r["count"] for r in df.groupBy("k").count().collect()}
    got = {r.k: r.approx_count for r in frequent_items(df, "k", 0.0008, 0.0004).collect()}
    assert set(got) == set(truth)
    assert all(0 <= got[k] - truth[k] <= 0.0004 * len(rows) for k in truth)
    assert [r.k for r in frequent_items(df, "k", 0.05, 0.02).collect()] == ["hot"]
    assert frequent_items(df.limit(0), "k", 0.05, 0.02).count() == 0


def test_daily_sketches_merge_to_distinct_users(spark, medium):
    from accesslens.operators.approx import daily_user_sketches, distinct_users_from_sketches

    exact = {r.sp_name: r.user_count for r in catalog.provider_traffic_summary(spark, medium).collect()}
    got = {r.sp_name: r.approx_user_count for r in catalog.provider_users_from_daily_sketches(spark, medium).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - u) <= (2 if u < 20 else 0.1 * u) for k, u in exact.items())
    log = catalog.tab_log(spark, medium)
    one_day = distinct_users_from_sketches(daily_user_sketches(log), "2026-03-03", "2026-03-03")
    day_exact = {
        r.sp_name: r.n
        for r in log.filter(F.substring("time", 1, 10) == "2026-03-03")
        .groupBy("sp_name")
        .agg(F.count_distinct("user_id").alias("n"))
        .collect()
    }
    est = {r.sp_name: r.approx_user_count for r in one_day.collect()}
    assert set(est) == set(day_exact)
    assert all(abs(est[k] - u) <= (2 if u < 20 else 0.1 * u) for k, u in day_exact.items())


def test_long_provider_chain_is_one_component(spark):
    """250 providers, each sharing one address with the next."""
    rows = [(f"p{i:03d}", f"10.0.0.{j}") for i in range(250) for j in (i, i + 1)]
    log = spark.createDataFrame([*rows, ("apart", "10.1.0.0")], "sp_name string, server_ip string")
    got = {r.sp_name: (r.component, r.component_size) for r in shared_server_components(log).collect()}
    assert got.pop("apart") == ("apart", 1)
    assert set(got.values()) == {("p000", 250)}


def test_components_ignore_self_loops_and_null_ends(spark):
    edges = spark.createDataFrame([(3, 2), (2, 1), (5, 5), (None, 4), (7, 8), (8, 7)], "x long, y long")
    got = {(r.node, r.component) for r in connected_components(edges, "x", "y").collect()}
    assert got == {(1, 1), (2, 1), (3, 1), (7, 7), (8, 7)}


def test_rank_that_does_not_converge_is_an_error(spark, small):
    with pytest.raises(RuntimeError, match="no convergence"):
        provider_covisit_rank(catalog.tab_log(spark, small), max_iterations=1)
