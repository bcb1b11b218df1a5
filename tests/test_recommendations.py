import os
import random

from pyspark.sql import functions as F

from accesslens import catalog
from accesslens.operators import recommendations
from accesslens.operators.recommendations import hidden_provider_hits, recommended_providers


def test_every_user_gets_the_best_providers_not_visited(spark):
    # Two circles of users with providers of their own, one user who knows nearly all, and one who knows all.
    names = [f"a{k}" for k in range(8)] + [f"b{k}" for k in range(8)]
    visits = [(f"{c}-user{u}", f"{c}{k}") for c in "ab" for u in range(30) for k in range(8) if (u + k) % 4]
    visits += [("most", n) for n in names[:-3]] + [("all", n) for n in names]
    log = spark.createDataFrame(visits * 2, "user_id string, sp_name string")
    found = {}
    for r in recommended_providers(log, count=5).orderBy("user_id", "rank").collect():
        found.setdefault(r.user_id, []).append((r.rank, r.sp_name))
    known = {u: {n for v, n in visits if v == u} for u, _ in visits}
    assert set(found) == set(known) - {"all"}
    for user, best in found.items():
        assert [rank for rank, _ in best] == list(range(1, 1 + min(5, 16 - len(known[user]))))
        assert len({n for _, n in best} - known[user]) == len(best)
        if user != "most":
            assert {n[0] for _, n in best[:2]} == {user[0]}
    assert recommended_providers(log.limit(0)).count() == 0


def test_learned_recommendations_beat_the_popular_list(spark, data_root):
    found = hidden_provider_hits(catalog.tab_log(spark, os.path.join(data_root, "sf0.1")))
    assert found.users >= 1000
    assert found.learned >= 1.05 * found.popular > 0
    few = catalog.tab_log(spark, os.path.join(data_root, "sf0.001")).filter(F.col("user_id") == "nobody")
    assert hidden_provider_hits(few).users == 0


def test_ranking_is_spread_by_users_and_keeps_ties_in_order(spark, monkeypatch):
    # Whole-number factors made up for this test, so that many scores are equal.
    monkeypatch.setattr(recommendations, "USERS_PER_TASK", 2)
    written, checkpoint = [], recommendations._checkpoint
    monkeypatch.setattr(recommendations, "_checkpoint", lambda df: written.append(checkpoint(df)) or written[-1])
    number = random.Random(3)
    factors = lambda ids: {i: [float(number.randrange(3)), float(number.randrange(3))] for i in ids}
    users, providers = factors(range(1, 61)), factors(range(1, 41, 2))
    visited = {u: number.sample(sorted(providers), number.choice([1, 5, 18, 20])) for u in users}
    frame = lambda of: spark.createDataFrame(list(of.items()), "id int, features array<double>")
    visits = spark.createDataFrame([(u, p) for u, seen in visited.items() for p in seen], "user int, provider int")
    got = recommendations._best_unvisited(visits, frame(users), frame(providers), 4).collect()
    score = lambda u, p: sum(a * b for a, b in zip(users[u], providers[p]))
    expected = {
        (u, p, k + 1)
        for u in users
        for k, p in enumerate(sorted(set(providers) - set(visited[u]), key=lambda p: (-score(u, p), p))[:4])
    }
    assert {(r.user, r.provider, r["rank"]) for r in got} == expected and len(got) == len(expected)
    assert written[0].rdd.getNumPartitions() >= 30
