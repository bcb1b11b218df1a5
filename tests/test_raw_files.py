import re

import pytest

from accesslens.sources.lines import read_text_lines
from accesslens.sources.raw_files import land_raw_files, read_raw_files
from accesslens.streaming.jobs import read_line_stream

BOM = "﻿"
FILES = {
    "a.log": "one\ntwo\r\nthree\rfour\r\r\n\nfive",
    "sub/b.log": f"{BOM}é\r\n\r\n{BOM}zwei \x85\x0b\x0cstill\n",
    "sub/c d%20.log": f"{BOM}\nx",
    "empty.log": "",
    "mark.log": BOM,
    "sub/deep/long.log": BOM + "".join(f"line {k} {'ü' * (k % 90)}\n" for k in range(3000)),
    "end.log": "\r",
}


def _expected(text: str, ends: str) -> list[tuple[int, str]]:
    rows, at, marked = [], 0, text.startswith(BOM)
    parts = re.split(f"({ends})", text[marked:])
    at = 3 if marked else 0
    for line, end in zip(parts[::2], [*parts[1::2], None]):
        if end is not None or line:
            rows.append((at if rows else 0, line))
        at += len((line + (end or "")).encode())
    return rows


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    root = tmp_path_factory.mktemp("raw")
    for name, text in FILES.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())
    return str(root)


def _rows(df) -> list[tuple]:
    return sorted((r.file_name, r.byte_offset, r.line) for r in df.collect())


@pytest.mark.parametrize("any_end, ends", [(True, "\r\n|\n|\r"), (False, "\n")])
def test_lines_have_their_exact_positions(spark, folder, any_end, ends):
    expected = sorted((name, *row) for name, text in FILES.items() for row in _expected(text, ends))
    assert _rows(read_raw_files(spark, folder, any_end)) == expected


def test_files_land_once_across_restarts(spark, folder, tmp_path):
    landing, table = tmp_path / "landing", str(tmp_path / "table")
    for name in FILES:
        (landing / name).parent.mkdir(parents=True, exist_ok=True)
        (landing / name).write_bytes(FILES[name].encode())
        if name in ("sub/b.log", "mark.log", "end.log"):
            for _ in range(2):
                land_raw_files(spark, str(landing), table, str(tmp_path / "ck"), {"availableNow": True}, 1).awaitTermination()
    assert _rows(spark.read.parquet(table)) == _rows(read_raw_files(spark, folder))


def test_text_readers_count_a_byte_order_mark_over_many_splits(spark, folder, tmp_path):
    by_name = lambda rows: sorted((name.rsplit("/", 1)[-1][0], *row) for name, *row in rows)
    expected = by_name((name, *row) for name, text in FILES.items() for row in _expected(text, "\n"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert by_name(_rows(read_text_lines(spark, folder))) == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    out = str(tmp_path / "out")
    stream = read_line_stream(spark, folder, "text").writeStream.format("parquet").option("path", out)
    stream.option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start().awaitTermination()
    assert by_name(_rows(spark.read.parquet(out))) == expected
