"""Corpora as files of compressed token ids, in the order of their documents.

A file is Parquet with one row per frame. A frame holds whole documents, some
sixteen megabytes of text: their ids in coded blocks (see ``id_coder``), with
the document ids and lengths beside them. Frames are sorted by document over
all files, each is coded on its own, and each block checks itself when read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from accesslens.llm.id_coder import decode_ids, encode_ids
from accesslens.llm.word_coder import WordCoder, binary_pieces, even_slices

FRAMES = "part int, frame int, vocabulary int, doc_ids array<bigint>, sizes array<bigint>, blocks array<binary>"


def write_tokens(docs: DataFrame, tokenizer_path: str, end_id: int, path: str) -> None:
    """Write the ids of every ``text``, each followed by ``end_id``, to ``path`` in ascending ``doc_id`` order.

    A null or empty text is ``end_id`` alone. Documents without an id come
    first, repeated ids stay side by side, and an empty table gives files
    without frames. Other columns are not read. ``path`` must not exist yet.
    """
    spec = Path(tokenizer_path).read_text(encoding="utf-8")
    vocabulary = max(Tokenizer.from_str(spec).get_vocab_size(), end_id + 1)
    sent = docs.sparkSession.sparkContext.broadcast(spec)

    def frames(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        coder, part, frame = WordCoder(sent.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for docs in even_slices(batch):
                ids, sizes = coder.documents(docs["text"], end_id)
                row = [part, frame, vocabulary, docs["doc_id"].to_pylist(), sizes.tolist(), encode_ids(ids, vocabulary)]
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)
                frame += 1

    names = [c.split()[0] for c in FRAMES.split(", ")]
    types = [pa.int32()] * 3 + [pa.list_(pa.int64())] * 2 + [pa.list_(pa.binary())]
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(frames, FRAMES).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(part, doc_id, n_tokens, ids) of every document in the files at ``path``.

    ``part`` numbers the files in document order. ``ids`` is binary, four bytes
    per id, little-endian. A damaged block makes the read fail.
    """

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                part, _, vocabulary, doc_ids, sizes, blocks = (c[k].as_py() for c in batch.columns)
                ids, ends = decode_ids(blocks, vocabulary), np.cumsum(sizes)
                for a in range(0, len(sizes), 1000):
                    some = np.array(sizes[a : a + 1000])
                    piece = ids[ends[a] - sizes[a] : ends[a + len(some) - 1]]
                    columns = [np.full(len(some), part, np.int32), pa.array(doc_ids[a : a + 1000], pa.int64()), some]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, columns), binary_pieces(piece, some)], names)

    names = ["part", "doc_id", "n_tokens", "ids"]
    stored = spark.read.schema(FRAMES).parquet(path)
    return stored.mapInArrow(documents, "part int, doc_id long, n_tokens long, ids binary")
