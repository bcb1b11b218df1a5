"""Ingest runs commit through a ledger; summary merges are idempotent."""

from __future__ import annotations

from pyspark.sql import functions as F

from accesslens.operators.traffic import access_summary
from accesslens.plans.ingest import SummaryTable, access_log_ingest, read_ingested
from accesslens.sources.access_log import parse_access_lines
from conftest import lines_df, rows_of
from test_parsing import LOG


def test_ingest_reruns_add_nothing_and_ignore_uncommitted_runs(spark, tmp_path):
    src = str(tmp_path / "landed")
    lines = lines_df(spark, LOG + ["broken"], "a.log")
    lines.write.parquet(src)
    table, quarantine = str(tmp_path / "log"), str(tmp_path / "quarantine")
    first = access_log_ingest(spark, src, table, quarantine, input_format="parquet")
    assert first.counts == {"header": 1, "valid": 6, "malformed": 1}
    again = access_log_ingest(spark, src, table, quarantine, input_format="parquet")
    assert again.counts == {"header": 0, "valid": 0, "malformed": 0}
    assert again.table.count() == 6 and again.quarantine.count() == 1
    # A run that wrote rows but never reached its ledger commit stays invisible.
    again.table.limit(2).write.parquet(f"{table}/run=unfinished")
    typed, bad = read_ingested(spark, table, quarantine)
    assert typed.count() == 6 and bad.count() == 1


def test_summary_merges_equal_one_pass(spark, tmp_path):
    a = lines_df(spark, LOG[:4], "a.log")
    b = lines_df(spark, LOG[4:], "b.log")
    table = SummaryTable(spark, str(tmp_path / "summary"))
    assert table.merge(a)["files"] == 1
    assert table.merge(b)["files"] == 1
    assert table.merge(b)["files"] == 0
    both = a.unionByName(b)
    assert rows_of(table.read()) == rows_of(access_summary(parse_access_lines(both, "tab")))
    assert table.read().agg(F.sum("access_count")).first()[0] == 6
    table.compact()
    assert len(table.versions()) == 1
    assert table.merge(b)["files"] == 0
    assert rows_of(table.read()) == rows_of(access_summary(parse_access_lines(both, "tab")))
    assert table.merge(lines_df(spark, LOG[:4], "c.log"))["records"] == parse_access_lines(a, "tab").count()
    again = both.unionByName(lines_df(spark, LOG[:4], "c.log"))
    assert rows_of(table.read()) == rows_of(access_summary(parse_access_lines(again, "tab")))
