import math
import os
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from accesslens import catalog
from accesslens.operators.level_shifts import level_cuts, provider_level_shifts
from accesslens.operators.timeline import with_event_time


def _all_cuts(x, least):
    """The least cost over all ways to cut, and the cuts of the way with the fewest, from every beginning."""
    n, price = len(x), 2 * np.var(x) * math.log(len(x))
    best = {0: (-price, ())}
    for end in range(1, n + 1):
        ways = [
            (cost + price + float(((x[at:end] - x[at:end].mean()) ** 2).sum()), (*cuts, at))
            for at, (cost, cuts) in best.items() if end - at >= least
        ]
        if ways:
            best[end] = min(ways, key=lambda w: (round(w[0], 9), len(w[1])))
    return list(best[n][1][1:]) if n in best else []


@pytest.mark.parametrize("seed", range(12))
def test_cuts_equal_a_search_without_shortcuts(seed):
    draw = np.random.default_rng(seed)
    levels = np.repeat(draw.integers(0, 4, 12), draw.integers(1, 20, 12)).astype(float)
    x = levels + draw.normal(0, [0.1, 0.5, 1.0][seed % 3], len(levels))
    assert level_cuts(6)(x) == _all_cuts(x, 6)


def test_constant_and_short_series_have_no_cuts():
    assert level_cuts(24)(np.full(200, np.log1p(5.0))) == []
    assert level_cuts(24)(np.repeat([0.0, 9.0], [24, 23])) == [] and level_cuts(24)(np.repeat([0.0, 9.0], 24)) == [24]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_shifts_of_the_log_equal_the_search(spark, data_root, scale):
    log = catalog.tab_log(spark, os.path.join(data_root, scale))
    series, hours = defaultdict(lambda: defaultdict(int)), set()
    for r in with_event_time(log).select("event_time", "sp_name", "upload", "download").collect():
        hour = r.event_time.replace(minute=0, second=0)
        hours.add(hour)
        series[r.sp_name][hour] += r.upload + r.download
    hours, expected = sorted(hours), {}
    busy = sorted(series, key=lambda sp: -len(series[sp]))[:25]
    for sp in busy:
        t = np.array([max(0, series[sp][h]) for h in hours], float)
        runs = [0, *_all_cuts(np.log1p(t), 24), len(hours)]
        for a, b, c in zip(runs, runs[1:], runs[2:]):
            expected[sp, hours[b]] = (pytest.approx(t[a:b].mean()), pytest.approx(t[b:c].mean()))
    found = {(r.sp_name, r.shift_at): (r.mean_before, r.mean_after) for r in provider_level_shifts(log).collect()}
    assert {k: v for k, v in found.items() if k[0] in busy} == expected


def test_planted_shifts_are_found_and_steady_providers_left_alone(spark):
    start, rows = datetime(2026, 3, 1), []
    for h in range(240):
        time = str(start + timedelta(hours=h))
        rows += [(time, "steady", 1000 + h % 7, 0), (time, "moved", (100 if h < 100 else 5000) + h % 5, 0), (time, "", -5, 0)]
    log = spark.createDataFrame(rows + [("no time", "moved", 10**9, 0)], "time string, sp_name string, upload long, download long")
    (shift,) = provider_level_shifts(log).collect()
    assert (shift.sp_name, shift.shift_at, shift.mean_before, shift.mean_after) == ("moved", start + timedelta(hours=100), 102.0, 5002.0)
    assert provider_level_shifts(log.limit(0)).count() == 0
