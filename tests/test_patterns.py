import os
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from accesslens import catalog
from accesslens.operators.patterns import _next_visits, provider_paths, provider_sets
from accesslens.operators.sessions import session_steps, user_sessions
from accesslens.operators.timeline import with_event_time


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sets_equal_a_count_of_all_combinations(spark, data_root, scale):
    log = catalog.tab_log(spark, os.path.join(data_root, scale))
    baskets = [set(r.s) for r in log.groupBy("user_id").agg(F.collect_set("sp_name").alias("s")).collect()]
    enough = max(3, 0.1 * len(baskets))
    common = {(p,) for p, n in Counter(p for b in baskets for p in b).items() if n >= enough}
    expected, level = {}, common
    while level:
        larger = {tuple(sorted({*a, *b}, key=str.encode)) for a, b in combinations(level, 2) if len({*a, *b}) == len(a) + 1}
        level = {s: n for s in larger if (n := sum(b.issuperset(s) for b in baskets)) >= enough}
        expected |= level
    found = provider_sets(log).collect()
    assert {(tuple(r.providers), r.user_count) for r in found} == set(expected.items()) and len(found) == len(expected)
    assert all(r.share == r.user_count / len(baskets) for r in found)


def _takes(session: list[str], path: tuple[str, ...]) -> bool:
    steps = iter(session)
    return all(p in steps for p in path)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_paths_equal_a_search_of_all_sessions(spark, data_root, scale):
    log = catalog.tab_log(spark, os.path.join(data_root, scale))
    visits = defaultdict(list)
    for r in with_event_time(log).select("user_id", "event_time", "sp_name").collect():
        visits[r.user_id].append((r.event_time, r.sp_name.encode()))
    sessions = []
    for user, own in visits.items():
        last = None
        for time, sp in sorted(own):
            if last is None or (time - last).total_seconds() > 1800:
                sessions.append((user, []))
            if sessions[-1][1][-1:] != [sp.decode()]:
                sessions[-1][1].append(sp.decode())
            last = time
    enough = max(3, 0.002 * len(sessions))
    names = {p for _, s in sessions for p in s}
    expected, level = {}, {(p,): [s for s in sessions if p in s[1]] for p in names}
    while level := {path: taking for path, taking in level.items() if len(taking) >= enough}:
        expected |= {path: (len(t), len({u for u, _ in t})) for path, t in level.items() if len(path) > 1}
        level = {(*path, p): [s for s in taking if _takes(s[1], (*path, p))] for path, taking in level.items() for p in names}
    found = {tuple(r.path): (r.session_count, r.user_count) for r in provider_paths(log).collect()}
    assert found == expected


def test_a_session_open_for_days_is_one_session(spark):
    # Records made up for this test: one user is active all the time, the other stops for a night.
    visits = [("always", 600 * i, "ab"[i // 300 % 2]) for i in range(600)]
    visits += [("day", t, "a") for t in (80000, 81000, 86500, 86500 + 86400)]
    stamp = lambda t: f"2026-03-{2 + t // 86400:02d} {t // 3600 % 24:02d}:{t // 60 % 60:02d}:{t % 60:02d}"
    log = spark.createDataFrame([(u, stamp(t), p, 1, 1) for u, t, p in visits], "user_id string, time string, sp_name string, upload long, download long")
    steps = session_steps(log)
    began = steps.filter("begins").select("user_id", F.timestamp_seconds("session_start").cast("string")).collect()
    starts = user_sessions(log).select("user_id", F.col("session_start").cast("string")).collect()
    assert sorted(map(tuple, began)) == sorted(map(tuple, starts)) and len(began) == 4
    assert steps.filter("user_id = 'always'").groupBy("session_start").count().collect()[0]["count"] == 2
    assert {tuple(r.path): r.session_count for r in provider_paths(log, 0.0, 1).collect()} == {("a", "b"): 1}


def test_the_next_visit_is_strictly_later(spark):
    steps = spark.createDataFrame([("u", 0, "a", at) for at in (1, 5, 9)], "user_id string, session_start long, sp_name string, at long")
    ends = spark.createDataFrame(
        [("u", 0, "a", 1, ["a"]), ("u", 0, "a", 5, ["b"]), ("u", 0, "a", 4, ["c"])],
        "user_id string, session_start long, sp_name string, at long, path array<string>",
    )
    assert {r.path[0]: r["at"] for r in _next_visits(ends, steps).collect()} == {"a": 5, "b": 9, "c": 5}


def test_no_records_have_no_patterns(spark, data_root):
    log = catalog.tab_log(spark, os.path.join(data_root, "odd")).limit(0)
    assert provider_sets(log).count() == 0 and provider_paths(log).count() == 0
