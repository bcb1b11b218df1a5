"""Round trips through the text sinks and the raw text reader."""

from __future__ import annotations

import os

import pytest

from accesslens.plans import jobs
from accesslens.sources.lines import read_text_lines
from accesslens.sources.writers import read_by_provider, write_by_provider, write_key_value, write_records


def test_key_value_keeps_null_positions(spark, tmp_path):
    df = spark.createDataFrame([("u1", None, 3, 4), ("u2", "b", None, 1)], "a string, b string, c long, d long")
    out = str(tmp_path / "kv")
    write_key_value(df, out, ["a", "b"], ["c", "d"], order_by_key=True, single_file=True)
    text = spark.read.text(out).collect()
    assert [r.value for r in text] == ["u1 \t3 4", "u2 b\t 1"]
    assert len([f for f in os.listdir(out) if f.startswith("part-")]) == 1


def test_records_and_existing_output(spark, tmp_path):
    df = spark.createDataFrame([(1, "x")], "n long, s string")
    out = str(tmp_path / "rec")
    write_records(df, out, ["n", "s"], "\t")
    with pytest.raises(Exception):
        write_records(df, out, ["n", "s"], "\t")
    write_records(df, out, ["s", "n"], "\t", mode="overwrite")
    assert spark.read.text(out).first().value == "x\t1"


def test_refuses_to_overwrite_its_input(spark, tmp_path):
    src = str(tmp_path / "src")
    spark.createDataFrame([("a",)], "value string").write.text(src)
    df = spark.read.text(src)
    with pytest.raises(ValueError):
        write_records(df, src, ["value"], mode="overwrite")
    assert spark.read.text(src).count() == 1


def test_binning_round_trip_keeps_odd_bucket_names(spark, tmp_path):
    rows = [("007", "l1"), ("x/y", "l2"), ("a.b", "l3"), ("a:b", "l4\r"), ("", "l5"), ("Ä.b", "l6")]
    df = spark.createDataFrame(rows, "sp_name string, line string")
    out = str(tmp_path / "bins")
    write_by_provider(df, out)
    got = sorted((r.bucket, r.line) for r in read_by_provider(spark, out).collect())
    assert got == sorted([("007", "l1"), ("x/y", "l2"), ("a_b", "l3"), ("a_b", "l4\r"), ("", "l5"), ("Ä_b", "l6")])
    raw = b"".join(
        open(os.path.join(root, f), "rb").read()
        for root, _, files in os.walk(out)
        for f in files
        if f.startswith("part-")
    )
    assert raw.count(b"\r\n") == 6


def test_text_reader_offsets_span_splits(spark, tmp_path):
    # Invented lines of varied byte length, multi-byte characters included.
    folder = tmp_path / "logs"
    folder.mkdir()
    expected = []
    for f in range(3):
        path = folder / f"part-{f}.log"
        data, offset = [], 0
        for i in range(4000):
            line = f"{f}-{i}-" + ("ü" * (i % 7)) + ("x" * (i % 13)) + ("\r" if i % 17 == 0 else "")
            data.append(line)
            expected.append((path.name, offset, line))
            offset += len(line.encode("utf-8")) + 1
        path.write_bytes(("\n".join(data) + "\n").encode("utf-8"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        df = read_text_lines(spark, str(folder))
        got = sorted((os.path.basename(r.file_name), r.byte_offset, r.line) for r in df.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == sorted(expected)


def test_word_count_job_from_text_files(spark, tmp_path):
    folder = tmp_path / "docs"
    folder.mkdir()
    (folder / "a.txt").write_text("a b a\nA  b,\n a\n", encoding="utf-8")
    (folder / "b.txt").write_text("b  \n\n  \ntime a\n", encoding="utf-8")
    out = str(tmp_path / "wc")
    got = {r.word: r.word_count for r in jobs.word_count_job(spark, str(folder), out).collect()}
    assert got == {"": 3, "A": 1, "a": 4, "b": 2, "b,": 1, "time": 1}
    lines = [r.value for r in spark.read.text(out).collect()]
    assert lines == sorted(lines, key=lambda s: s.split("\t")[0].encode("utf-8"))


def test_access_jobs_from_text_files(spark, tmp_path):
    from test_parsing import LOG

    folder = tmp_path / "log"
    folder.mkdir()
    (folder / "access_1.log").write_text("\n".join(LOG + ["bad line"]) + "\n", encoding="utf-8")
    out = str(tmp_path / "ac")
    rows = {(r.user_id, r.sp_name): tuple(r)[2:] for r in jobs.access_count_job(spark, str(folder), out).collect()}
    assert rows[("u1", "a.com")] == (3, 20, 200)
    assert spark.read.text(out).first().value == "u1 a.com\t3 20 200"
    rejects = spark.read.parquet(f"{out}/_malformed").collect()
    assert [(r.line, r.reason) for r in rejects] == [("bad line", "too_few_fields")]
    pairs, result = str(tmp_path / "pairs"), str(tmp_path / "counts")
    counts = jobs.distinct_counting_job(spark, str(folder), pairs, pairs, result)
    assert {r.sp_name: r.user_count for r in counts.collect()} == {"a.com": 2, "a:com": 1, "b.net:80": 1}
    with pytest.raises(Exception):
        jobs.distinct_counting_job(spark, str(folder), pairs, pairs, str(tmp_path / "other"))
    assert not os.path.exists(tmp_path / "other")


def test_sort_job_orders_each_user(spark, tmp_path):
    lines = [
        "2024-01-01 10:00:00\tu\tip\th\tsp\t1\t0",
        "2024-01-01 10:00:01\tu\tip\th\tsp\t3000000000\t0",
        "2024-01-01 10:00:02\tu\tip\th\tsp\t2\t0\textra\t9",
        "2024-01-01 10:00:02\tu\tip\th\tsp\t2\t0\textra\t9",
    ]
    folder = tmp_path / "log"
    folder.mkdir()
    (folder / "x.log").write_text("\n".join(lines) + "\n", encoding="utf-8")
    out = str(tmp_path / "sorted")
    result = jobs.user_traffic_sort_job(spark, str(folder), out)
    assert [(r.total, r.pos) for r in result.orderBy("pos").collect()] == [(1, 1), (2, 2), (3000000000, 3)]
    written = []
    for name in sorted(f for f in os.listdir(out) if f.startswith("part-")):
        with open(os.path.join(out, name), encoding="utf-8") as handle:
            written += handle.read().splitlines()
    assert [w.rsplit(" ", 1)[1] for w in written] == ["1", "2", "3000000000"]


def test_sort_job_files_in_name_order_are_globally_ordered(spark, tmp_path):
    # Made-up lines: a busy user and several small ones, totals with ties.
    rows = [f"2024-01-01 10:00:{i % 60:02d}\tbusy\tip\th\tsp{i % 5}\t{i % 17}\t{i % 3}" for i in range(600)]
    rows += [f"2024-01-01 11:00:{i % 60:02d}\tu{i % 9}\tip\th\tsp\t{i % 11}\t1" for i in range(300)]
    folder = tmp_path / "log"
    folder.mkdir()
    (folder / "x.log").write_text("\n".join(rows) + "\n", encoding="utf-8")
    out = str(tmp_path / "sorted")
    jobs.user_traffic_sort_job(spark, str(folder), out)
    parts = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    assert len(parts) > 1
    written = []
    for name in parts:
        with open(os.path.join(out, name), encoding="utf-8") as handle:
            written += handle.read().splitlines()
    keys = []
    for text in written:
        line, total = text.rsplit(" ", 1)
        keys.append((line.split("\t")[1], int(total), line))
    assert keys == sorted(keys, key=lambda k: (k[0].encode(), k[1], k[2].encode()))
    assert len(keys) == len(set(rows))


@pytest.mark.parametrize("spelling", ["{here}/in/../logs", "logs", "./logs/", "my logs", "journée", "."])
def test_overwriting_never_removes_the_input(spark, tmp_path, spelling):
    """Relative, encoded and indirect spellings of the input folder are all refused."""
    here = os.path.relpath(tmp_path, os.getcwd())
    name = spelling if "{" not in spelling else "logs"
    source = tmp_path / name.strip("./") if name.strip("./") else tmp_path / "logs"
    source.mkdir()
    (source / "a.log").write_text("2026-03-02 00:00:00\tu\t10.0.0.1\th\tp\t1\t2\n")
    output = spelling.format(here=here) if "{" in spelling else f"{here}/{spelling}"
    (tmp_path / "in").mkdir()
    with pytest.raises(ValueError, match="refusing"):
        jobs.pair_count_job(spark, str(source), output)
    assert (source / "a.log").exists()


def test_single_ordered_file_from_many_partitions(spark, tmp_path):
    rows = [(f"k{i * 7919 % 5000:04d}", i) for i in range(5000)]
    df = spark.createDataFrame(rows, "k string, v long").repartition(23)
    write_key_value(df, str(tmp_path / "out"), ["k"], ["v"], order_by_key=True, single_file=True)
    files = list((tmp_path / "out").glob("part-*"))
    assert len(files) == 1 and files[0].read_text() == "".join(f"{k}\t{v}\n" for k, v in sorted(rows))


def test_counting_raw_text_needs_no_offsets(spark, tmp_path):
    (tmp_path / "a.log").write_text("2026-03-02 00:00:00\tu\t10.0.0.1\th\tp\t1\t2\nshort\n")
    log, malformed = jobs._read_log(spark, str(tmp_path), "tab", "text")
    plan = log._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan and "Join" not in plan and log.count() == 1
    assert [(r.byte_offset, r.line) for r in malformed.collect()] == [(39, "short")]
