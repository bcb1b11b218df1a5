"""Segments, tag prediction, and streaming jobs across restarts."""

from __future__ import annotations

from pyspark.sql import functions as F

from accesslens import catalog
from accesslens.operators.segments import train_tag_classifier, user_segments_kmeans
from accesslens.operators.traffic import access_summary, provider_bucket
from accesslens.sources.access_log import parse_access_lines
from accesslens.streaming import jobs
from conftest import lines_df, rows_of, tables


def test_tag_classifier_held_out_accuracy(spark, data_root):
    tables_dir = tables(data_root, "sf0.1")
    log = catalog.tab_log(spark, tables_dir)
    tags = catalog.current_user_tags(spark, tables_dir)
    result = train_tag_classifier(log, tags)
    assert result.held_out >= 100
    assert result.accuracy >= 0.70
    predicted = result.predictions
    untagged = log.select("user_id").distinct().join(tags, "user_id", "left_anti")
    assert rows_of(predicted.select("user_id")) == rows_of(untagged)
    assert {r.tag for r in predicted.select("tag").distinct().collect()} <= {"home", "business", "iot", "roaming"}


def test_kmeans_covers_every_user(spark, data_root):
    log = catalog.tab_log(spark, tables(data_root, "sf0.001"))
    seg = user_segments_kmeans(log, k=4)
    assert seg.count() == log.select("user_id").distinct().count()
    assert seg.agg(F.max("segment")).first()[0] < 4


def _land(spark, rows, folder):
    lines_df(spark, rows["lines"], rows["file"]).coalesce(1).write.mode("append").parquet(folder)


def test_streams_survive_restarts_without_double_counting(spark, tmp_path):
    from test_parsing import LOG

    landing, root = str(tmp_path / "landing"), str(tmp_path / "out")
    once = {"availableNow": True}
    batches = [
        {"file": "a.log", "lines": LOG[:4]},
        {"file": "b.log", "lines": LOG[4:] + ["broken"]},
        {"file": "c.log", "lines": LOG[1:3]},
    ]
    for i, batch in enumerate(batches):
        _land(spark, batch, landing)
        for q in jobs.access_summary_stream(
            spark, landing, f"{root}/summary", f"{root}/quarantine", f"{root}/ck-summary", once
        ):
            q.awaitTermination()
        for q in jobs.provider_binning_stream(
            spark, landing, f"{root}/bins", f"{root}/bin-quarantine", f"{root}/ck-bins", once
        ):
            q.awaitTermination()
        if i == 1:
            # Restarting with nothing new must change nothing.
            for q in jobs.access_summary_stream(
                spark, landing, f"{root}/summary", f"{root}/quarantine", f"{root}/ck-summary", once
            ):
                q.awaitTermination()
    all_lines = (
        lines_df(spark, batches[0]["lines"], "a.log")
        .unionByName(lines_df(spark, batches[1]["lines"], "b.log"))
        .unionByName(lines_df(spark, batches[2]["lines"], "c.log"))
    )
    schema = "user_id string, sp_name string, access_count bigint, upload bigint, download bigint"
    got = jobs.read_latest(spark, f"{root}/summary", schema, ["user_id", "sp_name"])
    assert rows_of(got) == rows_of(access_summary(parse_access_lines(all_lines, "tab")))
    jobs.compact_latest(spark, f"{root}/summary", schema, ["user_id", "sp_name"])
    assert rows_of(jobs.read_latest(spark, f"{root}/summary", schema, ["user_id", "sp_name"])) == rows_of(got)
    assert spark.read.parquet(f"{root}/quarantine").count() == 1
    ws = parse_access_lines(all_lines, "whitespace")
    expected = ws.select(provider_bucket(F.col("sp_name")).alias("bucket"), "line", "file_name", "byte_offset")
    assert rows_of(jobs.read_bins(spark, f"{root}/bins")) == rows_of(expected)


def test_watermarked_streams_match_batch_once_closed(spark, tmp_path):
    from accesslens.operators.sessions import user_sessions
    from accesslens.operators.timeline import hourly_provider_traffic
    from test_parsing import LOG

    more = [
        "2024-01-01 10:20:00\tu1\t10.0.0.2\th2\ta.com\t1\t1",  # within 30 minutes: same session
        "2024-01-01 11:05:00\tu1\t10.0.0.2\th2\tb.net:80\t2\t2",  # a new session and hour
    ]
    flush = ["2024-01-03 00:00:00\tzz\t10.0.0.9\th9\tflush.test\t0\t0"]
    landing, root = str(tmp_path / "landing"), str(tmp_path / "out")
    once = {"availableNow": True}
    for name, lines in [("a.log", LOG), ("b.log", more), ("c.log", flush)]:
        lines_df(spark, lines, name).coalesce(1).write.mode("append").parquet(landing)
        jobs.hourly_traffic_watermarked(spark, landing, f"{root}/hourly", f"{root}/ck-h", trigger=once).awaitTermination()
        jobs.user_sessions_stream(spark, landing, f"{root}/sessions", f"{root}/ck-s", trigger=once).awaitTermination()

    batch_log = parse_access_lines(lines_df(spark, LOG + more, "all.log"), "tab")
    hourly = spark.read.parquet(f"{root}/hourly").select("sp_name", "hour", "access_count", "upload", "download")
    expected_hourly = hourly_provider_traffic(batch_log).select("sp_name", "hour", "access_count", "upload", "download")
    assert rows_of(hourly) == rows_of(expected_hourly)
    sessions = spark.read.parquet(f"{root}/sessions")
    assert rows_of(sessions) == rows_of(user_sessions(batch_log))


def test_reports_in_time_do_not_depend_on_batches(spark, tmp_path):
    """Raw text files in subfolders, one record too late, one just in time; all made up."""
    from datetime import datetime

    from accesslens.streaming import exact

    def line(time, user, sp, day="2024-01-01"):
        return f"{day} {time}\t{user}\t10.0.0.1\th\t{sp}\t1\t2\n"

    files = {
        "x/1.log": line("23:50:00", "w", "c", "2023-12-31") + line("00:10:00", "w", "c") + line("10:00:00", "u", "a") + line("10:50:00", "u", "a"),
        "y/2.log": line("12:00:00", "u", "b") + line("09:50:00", "u", "a") + "broken\n",
        "x/3.log": line("10:59:59", "v", "late") + line("11:00:00", "v", "b") + line("11:30:00", "u", "b"),
    }
    at = lambda h, m=0: datetime(2024, 1, 1, h, m)
    eve = datetime(2023, 12, 31, 23)
    hours = {("c", eve, 1, 1, 1, 2), ("c", at(0), 1, 1, 1, 2), ("a", at(9), 1, 1, 1, 2), ("a", at(10), 2, 1, 2, 4), ("b", at(11), 2, 2, 2, 4), ("b", at(12), 1, 1, 1, 2)}
    sessions = {
        ("w", eve.replace(minute=50), at(0, 10), 2, 1, 2, 4),
        ("u", at(9, 50), at(10), 2, 1, 2, 4),
        ("u", at(10, 50), at(10, 50), 1, 1, 1, 2),
        ("u", at(11, 30), at(12), 2, 1, 2, 4),
        ("v", at(11), at(11), 1, 1, 1, 2),
    }
    for report, expected in ((exact.HOURLY, hours), (exact.SESSIONS, sessions)):
        for restarts in (True, False):
            landing, root = tmp_path / f"in-{len(expected)}-{id(report)}-{restarts}", str(tmp_path / f"out-{id(report)}-{restarts}")
            for name, text in files.items():
                (landing / name).parent.mkdir(parents=True, exist_ok=True)
                (landing / name).write_text(text)
                if restarts or name == "x/3.log":
                    for query in exact.start_report(spark, report, str(landing), root, trigger={"availableNow": True}):
                        query.awaitTermination()
            assert {tuple(r) for r in exact.read_all(spark, report, root).collect()} == expected
            assert spark.read.parquet(f"{root}/malformed").count() == 1
            closed = {tuple(r) for r in exact.read_closed(spark, root).collect()}
            assert closed < expected and len(closed) > 0
