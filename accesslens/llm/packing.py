"""Packing of tokenised documents into training sequences of fixed length.

Documents longer than a sequence are cut into pieces. The histogram of piece
lengths (at most one entry per length) is packed longest first, each length
going to the sequences that are filled least so far. That gives packing
patterns with counts; the pieces find their place in a pattern by their rank
among the pieces of their length.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.llm.staging import stored
from accesslens.llm.word_coder import WordCoder, binary_pieces, even_slices
from accesslens.operators.ordering import ordered_positions

SEQUENCE_TOKENS = 4096


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """(doc_id, start, length, doc_tokens, ids) with the token ids of every
    document, cut into pieces of at most ``length`` ids.

    Each document ends with ``end_id``; a null or empty text is that id alone.
    ``ids`` is binary, four bytes per id, little-endian. The tokenizer file is
    read on the driver and sent to the tasks.
    """
    spec = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = WordCoder(spec.value)
        for batch in batches:
            for part in even_slices(batch):
                ids, sizes = coder.documents(part["text"], end_id)
                cuts = -(-sizes // length)
                doc = np.repeat(np.arange(len(sizes)), cuts)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(cuts) - cuts, cuts)) * length
                size = np.minimum(length, sizes[doc] - start)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(doc)), *map(pa.array, (start, size, sizes[doc])), binary_pieces(ids, size)], names
                )

    names = ["doc_id", "start", "length", "doc_tokens", "ids"]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pieces, "doc_id long, start long, length long, doc_tokens long, ids binary"
    )


Run = tuple[int, int, int, int, int]


def _place(counts: dict[int, int], capacity: int, sequences: int) -> list[Run] | None:
    """Runs that place every piece in the given number of sequences, or None
    if the least filled sequence cannot take a piece."""
    patterns = [(0, 0, sequences)]  # (filled, first sequence, sequences)
    runs = []
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            filled, first, n = patterns[0]
            if filled + length > capacity:
                return None
            used = min(n, left)
            runs.append((length, rank, used, first, filled))
            heapq.heapreplace(patterns, (filled + length, first, used))
            if used < n:
                heapq.heappush(patterns, (filled, first + used, n - used))
            rank, left = rank + used, left - used
    return runs


def pack_histogram(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[Run]:
    """(length, first rank, pieces, first sequence, offset) runs that place every piece.

    A pattern is a stretch of consecutive sequences filled alike. Each length,
    longest first, goes to the least filled pattern; one with more sequences
    than pieces are left is split. The number of sequences is searched for:
    the fewest, to a thousandth, in which everything finds a place.
    """
    if not counts:
        return []
    fewest = -(-sum(n * c for n, c in counts.items()) // capacity)
    enough = fewest
    while (runs := _place(counts, capacity, enough)) is None:
        fewest, enough = enough + 1, enough + max(1, enough // 20)
    while enough - fewest > enough // 1000:
        middle = (fewest + enough) // 2
        if (fewer := _place(counts, capacity, middle)) is None:
            fewest = middle + 1
        else:
            runs, enough = fewer, middle
    return runs


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in a sequence of
    at most ``capacity`` tokens.

    ``pieces`` has doc_id, start and length (1 to ``capacity``), and any other
    columns. Pieces fill a sequence from offset 0 without gaps. An empty table
    gives an empty table.
    """
    spark = pieces.sparkSession
    held = stored(pieces.withColumn("piece", F.monotonically_increasing_id()), "pieces")
    counts = {r["length"]: r["count"] for r in held.groupBy("length").count().collect()}
    runs = spark.createDataFrame(
        pack_histogram(counts, capacity), "run_length long, first_rank long, n long, first_sequence long, offset long"
    )
    ranked = ordered_positions(held.select("piece", "length"), ["piece"], ["length"], "rank")
    rank = F.col("rank") - 1
    inside = (F.col("length") == F.col("run_length")) & (rank >= F.col("first_rank")) & (rank < F.col("first_rank") + F.col("n"))
    # At most a few runs per length, whatever the corpus size.
    places = ranked.join(F.broadcast(runs), inside).select(
        "piece", (F.col("first_sequence") + rank - F.col("first_rank")).alias("sequence_id"), "offset"
    )
    return held.join(places, "piece").drop("piece")
