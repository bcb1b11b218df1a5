"""Lasting changes in the level of a provider's hourly traffic."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.functions.values import instant_wall_clock, wall_clock_seconds
from accesslens.operators.timeline import with_event_time
from accesslens.session import work_dir

#: A level lasts at least this many hours.
LEAST_HOURS = 24


def level_cuts(least: int) -> Callable[[np.ndarray], list[int]]:
    """A function that cuts a series into runs of steady level and returns where runs after the first begin.

    The cuts minimise the squared deviations from each run's mean plus a price
    per cut, twice the variance times the logarithm of the length. Starts of
    runs that a cut at a later hour always beats are dropped on the way, so
    long series with many shifts take little more than linear time.
    """

    def cuts(x: np.ndarray) -> list[int]:
        n = len(x)
        if n < 2 * least or x.min() == x.max():
            return []
        x = x - x.mean()
        sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (x, x * x))
        price = 2 * squares[-1] / n * np.log(n) + 1e-12 * squares[-1]  # a little more, so that ties go to fewer cuts
        cost, begun, beaten = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n + 1)
        cost[0] = -price
        starts = np.array([0])
        for end in range(least, n + 1):
            if end >= 2 * least:
                starts = np.append(starts[beaten[starts] > end], end - least)
            spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
            through = cost[starts] + spread
            best = through.argmin()
            cost[end], begun[end] = through[best] + price, starts[best]
            worse = starts[through > cost[end]]
            beaten[worse] = np.minimum(beaten[worse], end + least)
        found, at = [], begun[n]
        while at:
            found.append(int(at))
            at = begun[at]
        return found[::-1]

    return cuts


def provider_level_shifts(log: DataFrame, least_hours: int = LEAST_HOURS) -> DataFrame:
    """(sp_name, shift_at, mean_before, mean_after): the hours at which a provider's traffic moved to a new level.

    Levels are judged on the logarithm of hourly traffic, so that small and
    large providers count alike; the means are of the traffic itself. Hours
    without any record of any provider are no part of the series. The log is
    summed per provider and hour before a provider's series meets in one task,
    which then holds one number per hour of the log.
    """
    work_dir(log.sparkSession)
    hour = F.floor(wall_clock_seconds(F.col("event_time")) / 3600).cast("bigint")
    hourly = (
        with_event_time(log).groupBy("sp_name", hour.alias("hour"))
        .agg(F.sum(F.col("upload") + F.col("download")).alias("traffic"))
        .checkpoint()
    )
    # One number per hour of the calendar, whatever the size of the log.
    hours = np.array(sorted(r.hour for r in hourly.select("hour").distinct().collect()), np.int64)
    cuts = level_cuts(least_hours)

    def shifts(rows: pd.DataFrame) -> pd.DataFrame:
        series = np.zeros(len(hours))
        series[np.searchsorted(hours, rows["hour"])] = np.maximum(rows["traffic"], 0)
        at = cuts(np.log1p(series))
        means = [float(run.mean()) for run in np.split(series, at)]
        return pd.DataFrame({"sp_name": rows["sp_name"].iloc[0], "hour": hours[at], "mean_before": means[:-1], "mean_after": means[1:]})

    found = hourly.groupBy("sp_name").applyInPandas(shifts, "sp_name string, hour bigint, mean_before double, mean_after double")
    return found.select("sp_name", instant_wall_clock(F.timestamp_seconds(F.col("hour") * 3600)).alias("shift_at"), "mean_before", "mean_after")
