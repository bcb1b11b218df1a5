"""Providers that a user has not visited yet but may like, learned from all visits.

Visits are implicit feedback: a matrix factorisation gives every user and
provider a few numbers whose product is high where a visit is likely. Each
user's best unvisited providers are then found exactly, a slice of the
providers at a time, so what is sent to the tasks has a fixed bound.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.operators.ordering import ordered_positions, top_k_per_group
from accesslens.session import work_dir

log_ = logging.getLogger(__name__)

#: Few factors generalise best: most users have visited some ten providers.
FACTORS = 4
REGULARISATION = 0.1
#: Providers compared at once; their factors take a few megabytes.
SLICE = 200_000
#: Scores that a task holds at once, and users that it ranks providers for.
SCORES_AT_ONCE = 1 << 20
USERS_PER_TASK = 20_000


def _checkpoint(df: DataFrame) -> DataFrame:
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _numbered_visits(log: DataFrame) -> DataFrame:
    """(user, provider, user_id, sp_name) per distinct visit; users and providers are numbered from 1."""
    visits = _checkpoint(log.select("user_id", "sp_name").distinct())
    users = ordered_positions(visits.select("user_id").distinct(), ["user_id"], name="user")
    providers = ordered_positions(visits.select("sp_name").distinct(), ["sp_name"], name="provider")
    # The visits are many more than their size estimate says, so they must not be broadcast.
    numbered = visits.hint("merge").join(users, "user_id").hint("merge").join(providers, "sp_name")
    return _checkpoint(numbered.select(F.col("user").cast("int"), F.col("provider").cast("int"), "user_id", "sp_name"))


def _factors(visits: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """(id, features) of the users and of the providers."""
    als = ALS(
        rank=FACTORS, regParam=REGULARISATION, implicitPrefs=True, alpha=1.0, maxIter=12, seed=seed,
        userCol="user", itemCol="provider", ratingCol="visited", checkpointInterval=4,
    )
    model = als.fit(visits.select("user", "provider", F.lit(1.0).alias("visited")))
    return model.userFactors, model.itemFactors


def _best_of_slice(ids: np.ndarray, factors: np.ndarray, count: int):
    """Frames of users to their ``count`` best unvisited providers among ``ids``, which are in order."""
    users_at_once = max(1, SCORES_AT_ONCE // len(ids))

    def best(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for k in range(0, len(pdf), users_at_once):
                part = pdf.iloc[k : k + users_at_once]
                scores = np.stack(part["features"].to_numpy()).astype(np.float64) @ factors.T
                visited = np.concatenate(part["visited"].to_numpy())
                rows = np.repeat(np.arange(len(part)), part["visited"].map(len))
                places = np.minimum(np.searchsorted(ids, visited), len(ids) - 1)
                here = ids[places] == visited
                scores[rows[here], places[here]] = -np.inf
                # Only scores that reach the last place are put in order.
                least = np.partition(scores, -count, axis=1)[:, -count, None] if count < len(ids) else -np.inf
                rows, places = np.nonzero((scores >= least) & (scores > -np.inf))
                found = scores[rows, places]
                # Equal scores go to the smaller number.
                order = np.lexsort((places, -found, rows))
                rows, places, found = rows[order], places[order], found[order]
                kept = np.arange(len(rows)) - np.searchsorted(rows, rows) < count
                users = part["user"].to_numpy()[rows[kept]]
                yield pd.DataFrame({"user": users, "provider": ids[places[kept]], "score": found[kept]})

    return best


def _best_unvisited(visits: DataFrame, users: DataFrame, providers: DataFrame, count: int) -> DataFrame:
    """(user, provider, rank): the ``count`` unvisited providers with the highest products of factors."""
    visited = visits.groupBy("user").agg(F.collect_list("provider").alias("visited"))
    # The rows are small but ranking is work, so tasks are cut by the number of users and not by size.
    tasks = max(visits.sparkSession.sparkContext.defaultParallelism, math.ceil(users.count() / USERS_PER_TASK))
    asked = _checkpoint(users.select(F.col("id").alias("user"), "features").join(visited, "user").repartition(tasks, "user"))
    last = providers.agg(F.max("id")).first()[0] or 0
    found = None
    for start in range(0, last + 1, SLICE):
        rows = providers.filter((F.col("id") >= start) & (F.col("id") < start + SLICE)).collect()
        if rows:
            rows.sort(key=lambda r: r.id)
            ids, factors = np.array([r.id for r in rows], np.int32), np.array([r.features for r in rows])
            part = asked.mapInPandas(_best_of_slice(ids, factors, count), "user int, provider int, score double")
            found = part if found is None else found.unionByName(part)
    if found is None:
        return visits.select("user", "provider", F.lit(0).cast("long").alias("rank")).limit(0)
    return top_k_per_group(found, count, ["user"], [F.col("score").desc(), "provider"]).drop("score")


def recommended_providers(log: DataFrame, count: int = 10, seed: int = 11) -> DataFrame:
    """(user_id, rank, sp_name): ``count`` providers that each user has not visited, best first.

    A user with fewer unvisited providers gets all of them.
    """
    return _recommended(_numbered_visits(log), count, seed)


def _recommended(visits: DataFrame, count: int, seed: int) -> DataFrame:
    if visits.isEmpty():
        return visits.select("user_id", F.lit(0).cast("long").alias("rank"), "sp_name")
    best = _best_unvisited(visits, *_factors(visits, seed), count)
    users, providers = visits.select("user", "user_id").distinct(), visits.select("provider", "sp_name").distinct()
    return best.join(users, "user").join(providers, "provider").select("user_id", "rank", "sp_name")


@dataclass
class HitRates:
    """Of ``users`` with one provider hidden, the shares for whom it was recommended, and among the most popular."""

    users: int
    learned: float | None
    popular: float | None


def hidden_provider_hits(log: DataFrame, count: int = 10, least_providers: int = 5, seed: int = 11) -> HitRates:
    """Hide one provider of every user with ``least_providers`` or more, learn from the rest, and see who gets it back.

    The hidden one is chosen by a hash, so it is the same in every run.
    """
    return _hits(_numbered_visits(log), count, least_providers, seed)


def checked_recommendations(
    log: DataFrame, count: int = 10, least_providers: int = 5, seed: int = 11
) -> tuple[DataFrame, HitRates]:
    """``recommended_providers`` and ``hidden_provider_hits`` from one reading of the log."""
    visits = _numbered_visits(log)
    return _recommended(visits, count, seed), _hits(visits, count, least_providers, seed)


def _hits(visits: DataFrame, count: int, least_providers: int, seed: int) -> HitRates:
    drawn = visits.groupBy("user").agg(
        F.count(F.lit(1)).alias("n"), F.min_by("provider", F.xxhash64("user_id", "sp_name", F.lit(seed))).alias("provider")
    )
    hidden = _checkpoint(drawn.filter(F.col("n") >= least_providers).select("user", "provider"))
    rest = _checkpoint(visits.select("user", "provider").join(hidden, ["user", "provider"], "left_anti"))
    users = hidden.count()
    if not users:
        return HitRates(0, None, None)
    # The popular list is the same search with one factor: 1 for users, the number of users for providers.
    one = rest.select(F.col("user").alias("id"), F.array(F.lit(1.0)).alias("features")).distinct()
    popularity = rest.groupBy(F.col("provider").alias("id")).agg(F.array(F.count(F.lit(1)).cast("double")).alias("features"))
    rates = [
        _best_unvisited(rest, *factors, count).join(hidden, ["user", "provider"]).count() / users
        for factors in (_factors(rest, seed), (one, popularity))
    ]
    log_.info("of %d hidden providers, %.3f were recommended and %.3f among the most popular", users, *rates)
    return HitRates(users, *rates)
