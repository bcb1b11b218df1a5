"""Provider overlap: co-visit counts, Jaccard similarity and its estimate.

Exact co-visit counts need one increment per provider pair per shared user.
They are produced by joining the distinct (user, provider) table with itself
on the user (salted for users with many providers, so a busy account's pairs
are spread over tasks), keeping ``sp_a < sp_b``, and are combined map-side
before the shuffle on the pair.

``approx_provider_similarity`` avoids that per-user expansion altogether:
it compares MinHash signatures, whose size is fixed per provider, and
checks the candidate pairs exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.operators.ordering import top_k_per_group
from accesslens.operators.traffic import distinct_pairs
from accesslens.sources.access_log import TAB_JUDGED_CTE


def provider_cooccurrence(log: DataFrame, chunk: int = 256) -> DataFrame:
    """Per unordered provider pair (sp_a < sp_b): users who visited both.

    Each user's providers are joined with themselves. A user with more than
    ``chunk`` providers is salted: its left-side rows are split over
    ceil(degree / chunk) salts and its right-side rows repeated once per
    salt, so no join key emits more than ``chunk`` times degree pairs and a
    busy account's pairs are produced by many tasks. Pair counts are then
    combined map-side before the shuffle on the pair.
    """
    pairs = distinct_pairs(log)
    degrees = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("_deg"))
    salted = pairs.join(degrees, "user_id").withColumn(
        "_salts", F.ceil(F.col("_deg") / F.lit(chunk)).cast("int")
    )
    a = salted.select(
        "user_id",
        F.col("sp_name").alias("sp_a"),
        F.pmod(F.xxhash64("sp_name"), F.col("_salts")).cast("int").alias("_salt"),
    )
    b = salted.select(
        "user_id",
        F.col("sp_name").alias("sp_b"),
        F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)).alias("_salt"),
    )
    both = a.join(b, ["user_id", "_salt"]).filter(F.col("sp_a") < F.col("sp_b"))
    return both.groupBy("sp_a", "sp_b").agg(F.count(F.lit(1)).alias("users_both"))


def _with_jaccard(overlap: DataFrame, sizes: DataFrame) -> DataFrame:
    size_a = sizes.select(F.col("sp_name").alias("sp_a"), F.col("n").alias("n_a"))
    size_b = sizes.select(F.col("sp_name").alias("sp_b"), F.col("n").alias("n_b"))
    joined = overlap.join(size_a, "sp_a").join(size_b, "sp_b")
    union = F.col("n_a") + F.col("n_b") - F.col("users_both")
    return joined.withColumn("jaccard", F.col("users_both") / union)


def _provider_sizes(log: DataFrame) -> DataFrame:
    return distinct_pairs(log).groupBy("sp_name").agg(F.count(F.lit(1)).alias("n"))


def provider_similarity(log: DataFrame, k: int = 5) -> DataFrame:
    """For each provider, the ``k`` others with the most similar user sets."""
    scored = _with_jaccard(provider_cooccurrence(log), _provider_sizes(log))
    both_ways = scored.select(
        F.col("sp_a").alias("sp_name"), F.col("sp_b").alias("other"), "users_both", "jaccard"
    ).unionByName(
        scored.select(F.col("sp_b").alias("sp_name"), F.col("sp_a").alias("other"), "users_both", "jaccard")
    )
    ranked = top_k_per_group(
        both_ways, k, ["sp_name"], [F.col("jaccard").desc(), F.col("other").asc()]
    )
    return ranked.select(
        "sp_name", "rank", "other", F.col("users_both").alias("shared_users"), "jaccard"
    )


def minhash_signatures(pairs: DataFrame, num_hashes: int, seed: int = 7) -> DataFrame:
    """Per provider and hash index, the least hash of its users.

    The per-(provider, index) minimum is combined map-side, so the shuffle
    carries at most providers * num_hashes rows per task.
    """
    hashed = pairs.select(
        "sp_name",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.lit(num_hashes - 1)),
                lambda i: F.xxhash64(F.lit(seed), i, F.col("user_id")),
            )
        ).alias("h", "value"),
    )
    return hashed.groupBy("sp_name", "h").agg(F.min("value").alias("value"))


def approx_provider_similarity(
    log: DataFrame,
    num_hashes: int = 256,
    candidate_similarity: float = 0.25,
    report_similarity: float = 0.4,
    seed: int = 7,
) -> DataFrame:
    """Provider pairs with strongly overlapping user sets.

    MinHash values are compared two at a time: a pair of similarity s agrees
    on a band of two with probability s * s, so weakly similar providers
    rarely meet. Candidates agree on as many bands as a pair of
    ``candidate_similarity`` does on average: 8 of 128, where a pair of
    similarity 0.5 agrees on 32 with a standard deviation of 5. Candidates are
    then verified exactly by joining their user sets, and pairs at or above
    ``report_similarity`` are reported with that exact value.
    """
    pairs = distinct_pairs(log)
    both = F.sort_array(F.collect_list(F.struct("h", "value")))
    sig = minhash_signatures(pairs, num_hashes, seed).groupBy("sp_name", F.floor(F.col("h") / 2).alias("band")).agg(
        F.xxhash64(both).alias("value")
    )
    left = sig.select(F.col("sp_name").alias("sp_a"), "band", "value")
    right = sig.select(F.col("sp_name").alias("sp_b"), "band", "value")
    agree = (
        left.join(right, ["band", "value"])
        .filter(F.col("sp_a") < F.col("sp_b"))
        .groupBy("sp_a", "sp_b")
        .agg(F.count(F.lit(1)).alias("agree"))
        .filter(F.col("agree") >= F.lit(candidate_similarity**2 * (num_hashes // 2)))
    )
    users_a = pairs.select(F.col("sp_name").alias("sp_a"), "user_id")
    users_b = pairs.select(F.col("sp_name").alias("sp_b"), "user_id")
    overlap = (
        agree.select("sp_a", "sp_b")
        .join(users_a, "sp_a")
        .join(users_b, ["sp_b", "user_id"])
        .groupBy("sp_a", "sp_b")
        .agg(F.count(F.lit(1)).alias("users_both"))
    )
    scored = _with_jaccard(overlap, pairs.groupBy("sp_name").agg(F.count(F.lit(1)).alias("n")))
    return scored.filter(F.col("jaccard") >= report_similarity).select(
        "sp_a", "sp_b", F.col("jaccard").alias("est_jaccard")
    )


# The same results as DuckDB SQL over the raw ``access_lines`` view, for the tests.
_PAIRS = f"""WITH {TAB_JUDGED_CTE}, p AS (SELECT DISTINCT user_id, sp_name FROM tab_log)"""

PROVIDER_COOCCURRENCE_SQL = f"""{_PAIRS}
SELECT a.sp_name AS sp_a, b.sp_name AS sp_b, count(*) AS users_both
FROM p a JOIN p b ON a.user_id = b.user_id AND a.sp_name < b.sp_name GROUP BY ALL"""

PROVIDER_SIMILARITY_SQL = f"""{_PAIRS}, sizes AS (SELECT sp_name, count(*) AS n FROM p GROUP BY sp_name),
both_ways AS (
  SELECT a.sp_name, b.sp_name AS other, count(*) AS shared_users
  FROM p a JOIN p b ON a.user_id = b.user_id AND a.sp_name <> b.sp_name GROUP BY ALL
), scored AS (
  SELECT w.*, shared_users / (sa.n + sb.n - shared_users) AS jaccard
  FROM both_ways w JOIN sizes sa ON sa.sp_name = w.sp_name JOIN sizes sb ON sb.sp_name = w.other
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY sp_name ORDER BY jaccard DESC, other) AS BIGINT) AS rank FROM scored
)
SELECT sp_name, rank, other, shared_users, jaccard FROM ranked WHERE rank <= 5"""
