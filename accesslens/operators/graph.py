"""Graph analytics over providers: shared-server components, core numbers and PageRank.

All run as iterated DataFrame joins and aggregates. The driver only loops
over iterations and reads one number per iteration (how much changed);
lineage is cut with ``checkpoint()`` into the session's checkpoint folder,
so a lost executor recomputes from the last checkpoint, not from the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.operators.similarity import provider_cooccurrence
from accesslens.session import work_dir


def _checkpoint(df: DataFrame) -> DataFrame:
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _oriented_min(edges: DataFrame) -> DataFrame:
    """(node, low): the least neighbour of each node on the left of an edge."""
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every node's larger neighbours to its least neighbour."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = _oriented_min(both).select("a", F.least("low", "a").alias("low"))
    return both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the least of them.
    Expects a > b in every edge."""
    moved = edges.join(_oriented_min(edges), "a").select(
        F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e")
    )
    return moved.select("e.a", "e.b").filter("a > b").distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node with an edge to another node.

    ``component`` is the least node reachable. Edges are undirected; self
    loops and edges with a null end are ignored. Alternating large-star and
    small-star steps turn each component into a star around its least node.
    They run until an edge set repeats, so chains of any length are followed;
    the number of steps grows with the logarithm of the longest chain. Only
    an edge count and checksum reach the driver.
    """
    current = _checkpoint(
        edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .filter("a > b")
        .distinct()
    )
    seen = None
    while True:
        signature = tuple(current.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first())
        if signature == seen or signature[0] == 0:
            break
        seen = signature
        current = _checkpoint(_small_star(_large_star(current)))
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def shared_server_components(log: DataFrame) -> DataFrame:
    """Connected components of providers linked by a shared server address.

    Each provider is linked to the least provider of each of its addresses,
    so an address used by many providers adds one edge per provider instead
    of one per provider pair.
    """
    served = log.select("sp_name", "server_ip").distinct()
    first = served.groupBy("server_ip").agg(F.min("sp_name").alias("first_name"))
    found = connected_components(served.join(first, "server_ip"), "sp_name", "first_name")
    labels = (
        served.select("sp_name").distinct()
        .join(found.withColumnRenamed("node", "sp_name"), "sp_name", "left")
        .select("sp_name", F.coalesce("component", "sp_name").alias("component"))
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("sp_name", "component", "component_size")


def provider_cores(log: DataFrame) -> DataFrame:
    """(sp_name, degree, core): how densely a provider is tied to others by shared server addresses.

    ``degree`` counts the providers it shares an address with. ``core`` is the
    greatest k for which it belongs to a group whose members each share
    addresses with k others of the group.

    Providers with the same shared addresses (by a 128-bit hash of them) act
    as one node with a weight, so an address that many of them have in common
    makes few edges. Core numbers start at the degrees. A node then lowers its
    number to the greatest k that k of its neighbours reach, until no number
    changes. Dense groups settle in a few steps; a chain takes steps in
    proportion to its length.
    """
    served = log.select("sp_name", "server_ip").distinct()
    shared = served.groupBy("server_ip").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("server_ip")
    linked = _checkpoint(served.join(shared, "server_ip"))
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "server_ip")).alias(f"h{seed}") for seed in (1, 2)]
    alike = ["h1", "h2", "addresses"]
    marked = _checkpoint(linked.groupBy("sp_name").agg(*hashes, F.count(F.lit(1)).alias("addresses")))
    nodes = marked.groupBy(*alike).agg(F.min("sp_name").alias("node"), F.count(F.lit(1)).alias("weight"))
    members = marked.join(nodes, alike).select("sp_name", "node", "weight")
    ends = linked.join(members.filter("sp_name = node"), "sp_name").select("server_ip", "node", "weight")
    others = ends.select("server_ip", F.col("node").alias("other"), F.col("weight").alias("links"))
    pairs = ends.select("server_ip", "node").join(others, "server_ip").select("node", "other", "links").distinct()
    # Members of one node are neighbours of each other, but none is its own.
    edges = _checkpoint(pairs.withColumn("links", F.col("links") - (F.col("node") == F.col("other")).cast("int")).filter("links > 0"))
    degrees = edges.groupBy("node").agg(F.sum("links").alias("degree"))
    cores = _checkpoint(degrees.select("node", F.col("degree").alias("core")))
    down = Window.partitionBy("node").orderBy(F.desc("reached")).rowsBetween(Window.unboundedPreceding, 0)
    total, before = cores.agg(F.sum("core")).first()[0], None
    while total != before:
        around = edges.join(cores.select(F.col("node").alias("other"), F.col("core").alias("theirs")), "other").join(cores, "node")
        levels = around.groupBy("node", F.least("theirs", "core").alias("reached")).agg(F.sum("links").alias("links"))
        supported = levels.select("node", F.least("reached", F.sum("links").over(down)).alias("core"))
        cores = _checkpoint(supported.groupBy("node").agg(F.max("core").alias("core")))
        total, before = cores.agg(F.sum("core")).first()[0], total
    found = members.join(degrees, "node").join(cores, "node").select("sp_name", "degree", "core")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return served.select("sp_name").distinct().join(found, "sp_name", "left").select("sp_name", count("degree"), count("core"))


def provider_covisit_rank(
    log: DataFrame,
    damping: float = 0.85,
    tolerance: float | None = None,
    max_iterations: int = 500,
) -> DataFrame:
    """PageRank over providers, edges weighted by shared users.

    Dangling providers (no co-visitor) spread their score evenly. Iterates
    until the summed absolute change falls below ``tolerance``. By default
    that is 1e-5 / N: the remaining error is at most the last change times
    damping / (1 - damping), which keeps every score, never below
    (1 - damping) / N, within about 0.04% of the exact solution. Raises if
    ``max_iterations`` pass without reaching it.
    """
    covisit = provider_cooccurrence(log)
    edges = (
        covisit.select(F.col("sp_a").alias("src"), F.col("sp_b").alias("dst"), F.col("users_both").alias("w"))
        .unionByName(covisit.select(F.col("sp_b").alias("src"), F.col("sp_a").alias("dst"), F.col("users_both").alias("w")))
    )
    nodes = log.select("sp_name").distinct()
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("out_w"), F.count(F.lit(1)).alias("degree"))
    transitions = _checkpoint(
        edges.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
    )
    node_info = _checkpoint(
        nodes.join(out_weight.withColumnRenamed("src", "sp_name"), "sp_name", "left").select(
            "sp_name",
            F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree"),
            F.col("out_w").isNull().alias("dangling"),
        )
    )
    n = node_info.count()
    if tolerance is None:
        tolerance = 1e-5 / n
    ranks = node_info.select("sp_name", "dangling", F.lit(1.0 / n).alias("score"))
    dangling_mass = node_info.filter("dangling").count() / n
    previous = None
    for i in range(max_iterations):
        base = (1.0 - damping) / n + damping * dangling_mass / n
        flow = (
            transitions.join(ranks.select(F.col("sp_name").alias("src"), "score"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("score") * F.col("p")).alias("inflow"))
            .withColumnRenamed("dst", "sp_name")
        )
        updated = ranks.select("sp_name", "dangling", F.col("score").alias("old")).join(
            flow, "sp_name", "left"
        ).select(
            "sp_name",
            "dangling",
            "old",
            (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("score"),
        )
        updated = _checkpoint(updated) if i % 4 == 0 else updated.cache()
        # One small job per iteration: the change and the next dangling mass.
        delta, dangling_mass = updated.agg(
            F.sum(F.abs(F.col("score") - F.col("old"))),
            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("score"))), F.lit(0.0)),
        ).first()
        if previous is not None:
            previous.unpersist()
        previous = updated
        ranks = updated.drop("old")
        if delta < tolerance:
            break
    else:
        raise RuntimeError(f"no convergence within {max_iterations} iterations: last change {delta}, tolerance {tolerance}")
    return ranks.join(node_info, ["sp_name", "dangling"]).select("sp_name", "score", "degree")
