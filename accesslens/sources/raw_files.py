"""Raw files as collectors write them, as lines with exact byte positions.

Spark finds the files and reads each as a whole, from any storage it knows, in a
batch or as they arrive. Every line's position then follows from the file's own
bytes: nothing has to be joined or summed up over parts of a file, and it makes
no difference in which batch a file comes. Files must be smaller than 2 GB.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from accesslens.sources.lines import LINE_SCHEMA

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
LINES_AT_ONCE = 100_000


def _line_splitter(any_end: bool):
    """Arrow batches of (file_name, content) to batches of lines. (A closure, so that it ships by value.)"""

    def lines_of(content: bytes) -> tuple[np.ndarray, pa.Array]:
        data = np.frombuffer(content, np.uint8)
        feeds = np.flatnonzero(data == 10)
        text = np.ones(len(data), bool)
        text[feeds] = False
        ends = feeds
        if any_end:
            returns = np.flatnonzero(data == 13)
            text[returns] = False
            before_feed = np.append(data[1:], 0)[returns] == 10
            ends = np.sort(np.concatenate([feeds, returns[~before_feed]]))
        mark = 3 if content[:3] == b"\xef\xbb\xbf" else 0
        text[:mark] = False
        offsets = np.append(0, ends + 1)
        if offsets[-1] == len(data) or mark == len(data):
            offsets = offsets[:-1]  # nothing follows the last line's end
        through = np.append(0, np.cumsum(text))
        bounds = np.append(through[offsets], through[-1]).astype(np.int32)
        joined = pa.py_buffer(data[text].tobytes())
        return offsets, pa.StringArray.from_buffers(len(offsets), pa.py_buffer(bounds), joined)

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["file_name"], batch["content"]):
                offsets, lines = lines_of(content.as_py())
                for k in range(0, len(offsets), LINES_AT_ONCE):
                    some = offsets[k : k + LINES_AT_ONCE]
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(name, len(some)), pa.array(some, pa.int64()), lines[k : k + LINES_AT_ONCE]],
                        ["file_name", "byte_offset", "line"],
                    )

    return split


def file_lines(files: DataFrame, file_name: Column, any_end: bool = True) -> DataFrame:
    """(file_name, byte_offset, line) of every line in ``files``, rows of Spark's ``binaryFile`` source.

    A line ends at LF, CRLF or CR, or with ``any_end=False`` at LF only. The end
    of the last line may be missing, and starts no further line. A byte-order
    mark that opens a file belongs to no line but counts in the positions after
    the first line, which is always at 0.
    """
    named = files.select(file_name.alias("file_name"), "content")
    return named.mapInArrow(_line_splitter(any_end), LINE_SCHEMA)


def _below(spark: SparkSession, root: str) -> Column:
    """The part of a file's path below ``root``."""
    place = spark._jvm.org.apache.hadoop.fs.Path(root)
    full = place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toString()
    return F.substring("path", len(full.rstrip("/")) + 2, 1 << 30)


def read_raw_files(spark: SparkSession, path: str, any_end: bool = True) -> DataFrame:
    """The lines of every file under ``path``, named by its path below it."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return file_lines(files, _below(spark, path), any_end)


def arriving_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Files under ``path`` as a stream, each once."""
    reader = spark.readStream.format("binaryFile").schema(FILE_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def read_raw_file_stream(
    spark: SparkSession, path: str, any_end: bool = True, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The rows of ``read_raw_files`` as a stream."""
    return file_lines(arriving_files(spark, path, max_files_per_trigger), _below(spark, path), any_end)


def land_raw_files(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append the lines of every file that arrives in ``source`` to the table at ``table_path``, each file once."""
    lines = read_raw_file_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    writer = lines.writeStream.format("parquet").option("path", table_path).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()
