"""Exact top-k search by inner product in three phases with a uniform threshold.

A score is the sum of a few partial scores, one per slice of the vector's
components, and each slice ranks the vectors in a list of its own. First, the
best entries of each list are gathered, and the k-th best of their scores is
a safe cutoff for a query. Then an entry can only belong to the result if some
list gives it at least an even share of the cutoff; those entries are
collected. Last, the scores of collected entries are resolved over all slices,
and the best k are kept. Only gathered and collected entries are scored in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.llm.staging import stored
from accesslens.operators.ordering import top_k_per_group

SLICES = 2
VECTORS_PER_BLOCK = 2048
QUERIES_PER_BLOCK = 512
EXACT = float(1 << 53)


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of a list array, shorter ones filled with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), int(lengths.max(initial=0))), np.float64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
    """Rows of (vec_id, cutoff, values) packed into blocks, one row each."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, size):
                part = batch.slice(k, size)
                m = _matrix(part["values"])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([part["vec_id"].to_numpy(zero_copy_only=False).astype("<i8").tobytes()]),
                        pa.array([part["cutoff"].to_numpy(zero_copy_only=False).astype("<f8").tobytes()]),
                        pa.array([m.astype("<f8").tobytes()]),
                        pa.array([m.shape[1]], pa.int32()),
                    ],
                    [f"{name}_ids", f"{name}_cutoffs", f"{name}_values", f"{name}_width"],
                )

    return rows.select("vec_id", "cutoff", "values").mapInArrow(
        pack, f"{name}_ids binary, {name}_cutoffs binary, {name}_values binary, {name}_width int"
    )


def _numbers(queries: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both cut to their common width, as a type in which every score is exact."""
    width = min(queries.shape[1], vectors.shape[1])
    bound = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * max(1, width)
    kind = np.float64 if bound < EXACT else np.int64  # whole numbers: doubles are exact below 2 ** 53
    return queries[:, :width].astype(kind), vectors[:, :width].astype(kind)


def _lists(queries: np.ndarray, vectors: np.ndarray) -> Iterator[np.ndarray]:
    """The partial scores of every query and vector, one slice after the other."""
    cuts = [round(queries.shape[1] * i / SLICES) for i in range(SLICES + 1)]
    for a, b in zip(cuts, cuts[1:]):
        yield queries[:, a:b] @ vectors[:, a:b].T


def gather_best(queries: np.ndarray, vectors: np.ndarray, cutoffs: np.ndarray, k: int) -> np.ndarray:
    """Marks the best entries of each list for every query."""
    marked = np.zeros((len(queries), len(vectors)), bool)
    keep = min(k + 1, len(vectors))  # one more, since the query itself does not count
    for scores in _lists(queries, vectors):
        np.put_along_axis(marked, np.argpartition(-scores, keep - 1, axis=1)[:, :keep], True, axis=1)
    return marked


def collect_sufficient(queries: np.ndarray, vectors: np.ndarray, cutoffs: np.ndarray, k: int) -> np.ndarray:
    """Marks the entries to which some list gives an even share of the query's cutoff."""
    marked = np.zeros((len(queries), len(vectors)), bool)
    for scores in _lists(queries, vectors):
        marked |= scores >= cutoffs[:, None] / SLICES
    return marked


def _resolved(pairs: DataFrame, mark: Callable[..., np.ndarray], k: int) -> DataFrame:
    """(query_id, vec_id, score): of the entries that ``mark`` names, each query's best k in a block, scored in full."""

    def resolve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                row = {c: batch[c][r].as_py() for c in batch.schema.names}
                ids, own = np.frombuffer(row["v_ids"], "<i8"), np.frombuffer(row["q_ids"], "<i8")
                order = np.argsort(ids, kind="stable")
                v = np.frombuffer(row["v_values"], "<f8").reshape(len(ids), row["v_width"])[order]
                q, v = _numbers(np.frombuffer(row["q_values"], "<f8").reshape(len(own), row["q_width"]), v)
                ids = ids[order]
                marked = mark(q, v, np.frombuffer(row["q_cutoffs"], "<f8"), k) & (ids != own[:, None])
                found = []
                for i in np.flatnonzero(marked.any(1)):
                    at = np.flatnonzero(marked[i])
                    scores = v[at] @ q[i]
                    best = np.argsort(-scores, kind="stable")[:k]  # ids ascend, so ties go to the smaller
                    found.append((np.full(len(best), own[i]), ids[at[best]], scores[best].astype(np.int64)))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "vec_id", "score"])

    return pairs.mapInArrow(resolve, "query_id long, vec_id long, score long")


def top_scores(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest inner products of every query.

    ``vectors`` has vec_id and embedding; rows where ``is_query`` holds are
    compared with all rows of another vec_id. Components count as
    floor(``scale`` * x). Ties go to the smaller vec_id. A query with fewer
    than ``k`` others gets all of them. Rows with a null id, a null vector, or
    a null or non-finite component take no part; shorter vectors count as
    filled with zeros. A repeated (vec_id, vector) is one row. Scores must fit
    into a long. Other columns are not read.
    """
    x = F.col("embedding")
    number = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    usable = F.col("vec_id").isNotNull() & F.coalesce(F.forall(x, number), F.lit(False))
    values = F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("double"))
    rows = stored(
        vectors.filter(usable).select("vec_id", values.alias("values"), F.coalesce(is_query, F.lit(False)).alias("is_query")).distinct(),
        "scored-vectors",
    )
    listed = stored(_blocks(rows.withColumn("cutoff", F.lit(0.0)), VECTORS_PER_BLOCK, "v"), "vector-blocks").drop("v_cutoffs")
    queries = rows.filter("is_query").select("vec_id", "values")

    # The queries are a stated set and are compared block by block with all vectors.
    def best_of(bounded: DataFrame, mark: Callable[..., np.ndarray]) -> DataFrame:
        blocks = stored(_blocks(bounded, QUERIES_PER_BLOCK, "q"), "query-blocks")
        return top_k_per_group(_resolved(listed.crossJoin(blocks), mark, k), k, ["query_id"], [F.desc("score"), "vec_id"])

    gathered = best_of(queries.withColumn("cutoff", F.lit(0.0)), gather_best)
    cutoffs = gathered.filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("found"))
    bounded = queries.join(cutoffs, "vec_id", "left").withColumn("cutoff", F.coalesce("found", F.lit(float("-inf"))))
    best = best_of(bounded, collect_sufficient)
    return best.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
