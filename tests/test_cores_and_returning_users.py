import os
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from accesslens import catalog
from accesslens.operators.approx import compare_user_periods, daily_user_summaries, returning_users_by_day
from accesslens.operators.graph import provider_cores
from accesslens.operators.timeline import with_event_time


def _peeled(served):
    """Degrees and core numbers, by taking away the provider with the fewest neighbours again and again."""
    by_address, near = defaultdict(set), {sp: set() for sp, _ in served}
    for sp, address in served:
        by_address[address].add(sp)
    for group in by_address.values():
        for sp in group:
            near[sp] |= group - {sp}
    degrees, cores, k = {sp: len(n) for sp, n in near.items()}, {}, 0
    while near:
        sp = min(near, key=lambda s: len(near[s]))
        k = max(k, len(near[sp]))
        cores[sp] = k
        for other in near.pop(sp):
            near[other].discard(sp)
    return {sp: (degrees[sp], cores[sp]) for sp in degrees}


def _cores(log):
    return {r.sp_name: (r.degree, r.core) for r in provider_cores(log).collect()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_cores_equal_peeling(spark, data_root, scale):
    log = catalog.tab_log(spark, os.path.join(data_root, scale))
    assert _cores(log) == _peeled({(r.sp_name, r.server_ip) for r in log.collect()})


def test_cores_of_chains_and_crowded_addresses(spark):
    served = {(f"chain{i}", f"link{j}") for i in range(9) for j in (i, i + 1)}
    served |= {(f"crowd{i}", "one") for i in range(300)} | {("crowd0", "link0"), ("crowd1", "two"), ("crowd2", "two"), ("", "two"), ("alone", "own")}
    served |= {(f"ring{i}", f"r{j % 6}") for i in range(6) for j in (i, i + 1)}
    log = spark.createDataFrame([*served, ("alone", "own")], "sp_name string, server_ip string")
    found = _cores(log)
    assert found == _peeled(served)
    assert found["crowd5"] == (299, 299) and found["chain4"] == (2, 1) and found["ring0"] == (2, 2) and found["alone"] == (0, 0)
    assert _cores(log.limit(0)) == {}


def _users(log):
    users = defaultdict(set)
    for r in with_event_time(log).select("sp_name", "user_id", F.to_date("event_time").alias("day")).distinct().collect():
        users[r.sp_name, r.day].add(r.user_id)
    return users


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_small_groups_of_returning_users_are_exact(spark, data_root, scale):
    log = catalog.tab_log(spark, os.path.join(data_root, scale))
    users = _users(log)
    days = sorted({day for _, day in users})
    expected = {}
    for sp in {sp for sp, _ in users}:
        for day in (days[0] + timedelta(n) for n in range(1, (days[-1] - days[0]).days + 1)):
            before, now = users.get((sp, day - timedelta(1)), set()), users.get((sp, day), set())
            if before | now:
                expected[sp, day] = (len(before & now), len(before - now), len(now - before))
    rows = returning_users_by_day(daily_user_summaries(log)).collect()
    assert {(r.sp_name, r.day): (r.returning_users, r.lost_users, r.gained_users) for r in rows} == expected and len(rows) == len(expected)


def test_large_groups_and_longer_periods_stay_within_the_error(spark):
    """60,000 users a day, of whom a third move on each day; one user has an empty name."""
    day = lambda n: f"2026-03-0{n + 1}"
    log = spark.range(240_000).select(
        F.concat(F.lit(day(0)[:-1]), (F.col("id") % 4 + 1).cast("string"), F.lit(" 10:00:00")).alias("time"), F.lit("sp").alias("sp_name"),
        F.when(F.col("id") == 0, "").otherwise((F.floor(F.col("id") / 4) + F.col("id") % 4 * 20_000).cast("string")).alias("user_id"),
    )
    summaries = daily_user_summaries(log)
    for r in returning_users_by_day(summaries).collect():
        assert [r.returning_users, r.lost_users, r.gained_users] == pytest.approx([40_000, 20_000, 20_000], abs=0.05 * 80_000)
    (r,) = compare_user_periods(summaries, (day(0), day(1)), (day(2), day(3))).collect()
    assert [r.returning_users, r.lost_users, r.gained_users] == pytest.approx([40_000, 40_000, 40_000], abs=0.05 * 120_000)
    assert returning_users_by_day(summaries.filter(F.col("day") == date(2026, 3, 1))).count() == 0
    assert returning_users_by_day(summaries.limit(0)).count() == 0
