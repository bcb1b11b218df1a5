"""Shards of nearly equal bytes in which equal texts stay together.

Groups of equal texts are atomic and lie in the order of their hash. The
smallest shard capacity that suffices is found by binary search with a greedy
check, and the shards are cut there. Group sizes are summed by ranges of the
hash, and only ranges in which a cut can fall are looked at more closely, so
the driver holds a bounded number of sums at any corpus size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.llm.staging import stored
from accesslens.operators.ordering import ordered_positions

#: Each closer look splits a hash range into 2 ** STEP_BITS.
STEP_BITS = 10


def _greedy_cuts(ends: np.ndarray, capacity: int, shards: int, divisible: np.ndarray | None = None) -> np.ndarray:
    """Running totals at which ``shards`` greedy shards of ``capacity`` end.
    Ranges marked ``divisible`` may be cut at any byte."""
    cuts, at = [], 0
    for _ in range(shards):
        to = at + capacity
        k = int(np.searchsorted(ends, to, "right"))
        if k == len(ends):
            at = int(ends[-1])
        elif divisible is not None and divisible[k]:
            at = to
        else:
            at = int(ends[k - 1]) if k else 0
        cuts.append(at)
    return np.array(cuts)


def _least_capacity(ends: np.ndarray, shards: int, divisible: np.ndarray | None = None) -> int:
    low, high = 0, int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        if _greedy_cuts(ends, middle, shards, divisible)[-1] >= ends[-1]:
            high = middle
        else:
            low = middle + 1
    return low


def _sums(groups: DataFrame, bits: int) -> list[tuple[int, int, int, int]]:
    """(first key, last key, size, bits) of each range of the top ``bits`` key bits."""
    rows = groups.groupBy(F.shiftright("key", 64 - bits)).agg(F.min("key"), F.max("key"), F.sum("size")).collect()
    return [(r[1], r[2], r[3], bits) for r in rows]


def balanced_ranges(groups: DataFrame, shards: int) -> tuple[list[int], list[int]]:
    """Keys that get a shard of their own, and the last keys of the other shards.

    ``groups`` has (key long, size long), many rows per key. A key larger than
    an even share of what remains fills a shard alone; the others are cut in
    key order so that the largest shard is as small as it can be.
    """
    ranges = sorted(_sums(groups, STEP_BITS))
    alone: list[int] = []
    while ranges:
        left = shards - len(alone)
        sizes = np.array([r[2] for r in ranges], np.int64)
        single = np.array([r[0] == r[1] for r in ranges])
        large = sizes * left > sizes.sum()
        if left > 1 and (large & single).any():
            alone.append(ranges.pop(int(np.argmax(np.where(single, sizes, 0))))[0])
            continue
        ends = np.cumsum(sizes)
        high = _least_capacity(ends, left)
        low = _least_capacity(ends, left, ~single)
        earliest, latest = _greedy_cuts(ends, low, left), _greedy_cuts(ends, high, left, ~single)
        unsure = large & (left > 1)
        for a, b in zip(earliest, latest):
            unsure[np.searchsorted(ends, a, "right") : np.searchsorted(ends, b, "right") + 1] = True
        unsure &= ~single
        if not unsure.any():
            last = np.searchsorted(ends, _greedy_cuts(ends, high, left)[:-1], "right") - 1
            return alone, [ranges[k][1] if k >= 0 else ranges[0][0] - 1 for k in last]
        looked = [r for r, u in zip(ranges, unsure) if u]
        ranges = [r for r, u in zip(ranges, unsure) if not u]
        for bits in {r[3] for r in looked}:
            tops = [(r[0] >> (64 - bits),) for r in looked if r[3] == bits]
            chosen = F.broadcast(groups.sparkSession.createDataFrame(tops, "top long"))
            inside = groups.join(chosen, F.shiftright("key", 64 - bits) == F.col("top"), "left_semi")
            ranges += _sums(inside, min(64, bits + STEP_BITS))
        ranges.sort()
    return alone, []


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus one (its end mark). Equal texts
    share a shard; null texts are equal to each other and count no bytes.
    ``slot`` numbers a shard's rows from 0 without gaps. A text whose copies
    outweigh an even share fills a shard alone. With fewer distinct texts
    than shards some shards stay empty. Columns other than doc_id and text
    are not read.
    """
    rows = stored(
        docs.select(
            "doc_id",
            (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
            F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
            F.xxhash64("text").alias("key"),
        ),
        "document-sizes",
    )
    alone, last_keys = balanced_ranges(rows.select("key", "size"), shards)
    shard = F.lit(len(alone)) + sum((F.when(F.col("key") > k, 1).otherwise(0) for k in last_keys), F.lit(0))
    for n, key in enumerate(alone):
        shard = F.when(F.col("key") == key, n).otherwise(shard)
    placed = ordered_positions(rows.withColumn("shard", shard.cast("int")), ["key", "doc_id"], ["shard"], "slot")
    return placed.select("doc_id", "size", "text_crc32", "shard", (F.col("slot") - 1).alias("slot"))
