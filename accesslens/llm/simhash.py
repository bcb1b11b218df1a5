"""Near-duplicate documents by SimHash and multi-index hashing.

A document's fingerprint has a bit for each of 64 majority votes among the
hashes of its word shingles. Two fingerprints that differ in at most three
bits differ in at most one bit of one of their two 32-bit halves. So each
half is looked up with every value one bit away from it, and only documents
that meet there are compared in full.
"""

from __future__ import annotations

from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.llm.grouping import named_groups
from accesslens.llm.staging import stored

HALF_BITS = 32
SHINGLES_AT_ONCE = 1 << 16


def _fingerprint(text: bytes | None, words_per_shingle: int) -> int:
    # bytes.lower() and bytes.split() touch ASCII letters and ASCII white space only.
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) <= words_per_shingle:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(words_per_shingle))))
    ones, total = np.zeros(64, np.int64), 0
    while True:
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in islice(shingles, SHINGLES_AT_ONCE)), ">u8")
        if not len(hashes):
            break
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * ones > total).view(">i8")[0])


def fingerprint(text: Column, words_per_shingle: int = 3) -> Column:
    """The 64-bit SimHash of a text column, as a long.

    A-Z are lower-cased; words are runs without ASCII white space; shingles
    are hashed with XXH64, seed 42, and count as often as they occur. A text
    shorter than a shingle is hashed whole; a null or blank one gives 0.
    """

    @F.arrow_udf("long")
    def votes(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(t.as_py(), words_per_shingle) for t in texts], pa.int64())

    return votes(text.cast("binary"))


def close_pairs(fingerprints: DataFrame) -> DataFrame:
    """Pairs (a, b) of the distinct values of ``item`` that differ in 1 to 3 bits.

    One value of a pair that is a bit apart in a half has an even number of
    ones there, so only even halves enumerate their neighbours.
    """
    item, half = F.col("item"), F.col("half")
    halves = fingerprints.select("item").distinct().select(
        "item", F.explode(F.array(F.struct(F.lit(0).alias("side"), F.shiftrightunsigned(item, HALF_BITS).alias("half")),
                                  F.struct(F.lit(1).alias("side"), item.bitwiseAND((1 << HALF_BITS) - 1).alias("half")))).alias("h")
    ).select("item", "h.side", "h.half")
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << i).cast("long") for i in range(HALF_BITS)])
    ball = F.when(F.bit_count(half) % 2 == 0, flips).otherwise(F.array(F.lit(0).cast("long")))
    probes = halves.select(F.col("item").alias("a"), "side", half, F.explode(ball).alias("flip")).select(
        "a", "side", half.bitwiseXOR(F.col("flip")).alias("half"), (F.col("flip") == 0).alias("same")
    )
    # Size estimates leave out the rows that explode adds, so without the hint millions of probes may be broadcast.
    met = probes.hint("merge").join(halves.withColumnRenamed("item", "b"), ["side", "half"])
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return met.filter((apart >= 1) & (apart <= 3) & (~F.col("same") | (F.col("a") < F.col("b")))).select("a", "b")


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """(doc_id, text_key, item, component_id) for every row of ``docs``.

    ``item`` is the fingerprint, ``text_key`` a hash of the text, and
    ``component_id`` the smallest doc_id reachable through fingerprints that
    differ in at most three bits. Copies share a fingerprint and are never
    paired. Repeated rows each get a row. A null doc_id never names a group
    that has another id. Columns other than doc_id and text are not read.
    """
    marked = stored(
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), fingerprint(F.col("text"), words_per_shingle).alias("item")),
        "fingerprints",
    )
    groups = named_groups(marked.select("item", F.col("doc_id").alias("id")), close_pairs(marked))
    return marked.join(groups, "item")


def one_of_each_group(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: the one with the smallest
    doc_id stays of each group, and of rows that repeat it, one.

    A group without any doc_id keeps the row whose text hash is smallest.
    """
    groups = near_duplicates(docs, words_per_shingle)
    group = F.coalesce("component_id", "item")
    first = F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key")))
    kept = groups.groupBy(F.col("component_id").isNull().alias("unnamed"), group.alias("group")).agg(first.alias("first")).select("first.*")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_key"), F.col("doc_id").alias("id"))
    same = F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("text_key") == F.col("kept_key"))
    return rows.join(kept.select("kept_id", "kept_key"), same, "left_semi").dropDuplicates(["id", "text_key"]).select("row.*")
