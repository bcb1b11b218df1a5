"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

Rotations learned from a sample turn vectors into balanced binary codes whose
bits differ in proportion to the angle. Codes are cut into segments; vectors
that agree in a segment of any code up to one bit meet there, and are compared
by cosine on the original components.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from accesslens.llm.grouping import named_groups
from accesslens.llm.staging import stored
from accesslens.llm.top_scores import _matrix

CODE_BITS = 64
SEGMENTS = 4
#: Codes of each vector, by rotations of their own. One code misses about 6% of the pairs at 18 degrees.
ROTATIONS = 3
#: Codes further apart than this on average are not compared; 18 degrees flip 6 or 7 of 64 bits on average.
MOST_BITS = 20
FIT_VECTORS = 4000
FIT_STEPS = 30


def learn_rotation(sample: np.ndarray, seed: int = 5) -> np.ndarray:
    """Directions (components x bits) whose signs are the code of a vector.

    Principal directions of the unit vectors are rotated so that the signs lie
    close to the projections, which balances the variance over the bits.
    """
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    _, _, axes = np.linalg.svd(unit, full_matrices=False)
    axes = axes[:CODE_BITS].T
    rotation, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(axes.shape[1],) * 2))
    projected = unit @ axes
    for _ in range(FIT_STEPS):
        u, _, v = np.linalg.svd(np.where(projected @ rotation >= 0, 1.0, -1.0).T @ projected)
        rotation = (u @ v).T
    return axes @ rotation


def _coder(directions: np.ndarray) -> Callable[[Column], Column]:
    @F.arrow_udf("long")
    def code(vectors: pa.Array) -> pa.Array:
        m = _matrix(vectors)
        width = min(m.shape[1], len(directions))
        bits = np.zeros((len(m), CODE_BITS), np.uint8)
        bits[:, : directions.shape[1]] = m[:, :width] @ directions[:width] >= 0
        return pa.array(np.packbits(bits, axis=1).view(">i8")[:, 0].astype(np.int64))

    return code


@F.arrow_udf(DoubleType())
def cosine(a: pa.Array, b: pa.Array) -> pa.Array:
    x, y = _matrix(a), _matrix(b)
    width = min(x.shape[1], y.shape[1])
    dot = np.einsum("ij,ij->i", x[:, :width], y[:, :width])
    return pa.array(dot / (np.sqrt(np.einsum("ij,ij->i", x, x)) * np.sqrt(np.einsum("ij,ij->i", y, y))))


def _candidates(codes: DataFrame, bits: int) -> DataFrame:
    """Pairs (a, b) of keys of which some code agrees in some segment up to one bit.

    A pair is made in the first such segment only. Of two values one bit apart
    one has an even number of ones, so only those look at their neighbours.
    """
    width = -(-bits // SEGMENTS)
    masks = [((1 << width) - 1) << (CODE_BITS - width * (s + 1)) if width * (s + 1) <= CODE_BITS else 0 for s in range(SEGMENTS)]
    masks = [F.lit(m - (1 << 64) if m >= 1 << 63 else m).cast("long") for m in masks]
    places = [(r, m) for r in range(ROTATIONS) for m in masks]
    cells = codes.select(
        "item", "codes",
        F.posexplode(F.array(*[F.get("codes", F.lit(r)).bitwiseAND(m) for r, m in places])).alias("segment", "value"),
    )
    one_bit = [F.lit(b - (1 << 64) if (b := 1 << (CODE_BITS - 1 - i)) >= 1 << 63 else b).cast("long") for i in range(width * SEGMENTS)]
    none = F.array(F.lit(0).cast("long"))
    ball = F.array(*[F.array(F.lit(0).cast("long"), *one_bit[s * width : (s + 1) * width]) for s in range(SEGMENTS)])
    flips = F.when(F.bit_count("value") % 2 == 0, F.get(ball, F.col("segment") % SEGMENTS)).otherwise(none)
    probes = cells.select(
        F.col("item").alias("a"), F.col("codes").alias("codes_a"), "segment", "value", F.explode(flips).alias("flip")
    ).select("a", "codes_a", "segment", F.col("value").bitwiseXOR(F.col("flip")).alias("value"), (F.col("flip") == 0).alias("same"))
    # Size estimates leave out the rows that explode adds, so without the hint millions of probes may be broadcast.
    met = probes.hint("merge").join(cells.select(F.col("item").alias("b"), F.col("codes").alias("codes_b"), "segment", "value"), ["segment", "value"])
    apart = [F.get("codes_a", F.lit(r)).bitwiseXOR(F.get("codes_b", F.lit(r))) for r in range(ROTATIONS)]
    seen = F.lit(False)
    for s, (r, m) in enumerate(places[:-1]):
        seen = seen | ((F.col("segment") > s) & (F.bit_count(apart[r].bitwiseAND(m)) <= 1))
    return met.filter((sum(map(F.bit_count, apart), F.lit(0)) <= MOST_BITS * ROTATIONS) & ~seen & (~F.col("same") | (F.col("a") < F.col("b")))).select("a", "b")


def linked_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``.

    Vectors link at a cosine of ``threshold`` or more, in double precision.
    ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest vec_id reachable by links, and ``kept`` marks the row that bears
    it. Null, empty and zero vectors, and those with a null or non-finite
    component, link with nothing. Copies of a vector are compared once and
    counted. Shorter vectors count as filled with zeros. Every link reported
    is exact; a link near the threshold is missed if its codes differ by two
    bits or more in every segment of every rotation, by chance about one in 5,000.

    At most ``FIT_VECTORS`` distinct vectors are used to learn the codes.
    """
    x = F.col("embedding")
    number = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    usable = F.coalesce(F.forall(x, number) & F.exists(x, lambda v: v != 0), F.lit(False))
    keyed = vectors.select("vec_id", F.when(usable, F.xxhash64("embedding")).alias("item"), "embedding")
    distinct = keyed.filter("item is not null").groupBy("item", "embedding").agg(F.count(F.lit(1)).alias("n"))
    held = stored(distinct, "distinct-vectors")
    sample = held.orderBy("item").limit(FIT_VECTORS).select("embedding").toArrow()["embedding"].combine_chunks()
    if not len(sample):
        links = held.select(F.col("item").alias("a"), F.col("item").alias("b"), F.lit(0).alias("n_a"), F.lit(0).alias("n_b"))
    else:
        rotations = [learn_rotation(_matrix(sample), seed) for seed in range(5, 5 + ROTATIONS)]
        codes = held.select("item", F.array(*[_coder(r)("embedding") for r in rotations]).alias("codes"))
        pairs = _candidates(stored(codes, "vector-codes"), rotations[0].shape[1])
        for side in "ab":
            pairs = pairs.join(held.select(F.col("item").alias(side), F.col("embedding").alias(f"v_{side}"), F.col("n").alias(f"n_{side}")), side)
        links = stored(pairs.filter(cosine("v_a", "v_b") >= threshold).select("a", "b", "n_a", "n_b"), "vector-links")
    both = links.select(F.col("a").alias("item"), F.col("n_b").alias("n")).unionByName(links.select(F.col("b").alias("item"), F.col("n_a").alias("n")))
    others = both.groupBy("item").agg(F.sum("n").alias("linked"))
    groups = named_groups(keyed.filter("item is not null").select("item", F.col("vec_id").alias("id")), links)
    facts = held.select("item", "n").join(others, "item", "left").join(groups, "item")
    facts = facts.select("item", (F.col("n") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"), "component_id")
    component = F.coalesce("component_id", "vec_id")
    return keyed.select("vec_id", "item").join(stored(facts, "vector-groups"), "item", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )
