"""Golden and edge-case tests of line parsing and tokenizing."""

from __future__ import annotations

from pyspark.sql import functions as F

from accesslens.functions.text import whitespace_tokens
from accesslens.sources.access_log import (
    classify_access_lines,
    layout_disagreements,
    malformed_access_lines,
    parse_access_lines,
)
from accesslens.sources.pairs import current_user_tags, parse_pair_lines
from conftest import lines_df

# Made-up access-log lines for the tests (private addresses, invented names).
T = "\t"
HEADER = T.join(["time", "userId", "serverIP", "hostName", "spName", "up", "down"])
LOG = [
    HEADER,
    "2024-01-01 10:00:00\tu1\t10.0.0.2\th2\ta.com\t10\t100",
    "2024-01-01 10:00:01\tu1\t10.0.0.1\th3\ta.com\t5\t50",
    "2024-01-01 10:00:01\tu1\t10.0.0.1\th3\ta.com\t5\t50",
    "2024-01-01 10:00:02\tu1\t10.0.0.3\th1\tb.net:80\t50\t5",
    "2024-01-01 10:00:03\tu2\t10.0.0.1\th3\ta.com\t1\t2",
    "2024-01-01 10:00:04\tu10\t10.0.0.4\th4\ta:com\t0\t0",
]


def test_tab_layout_golden(spark):
    log = parse_access_lines(lines_df(spark, LOG), "tab")
    rows = log.select("user_id", "sp_name", "upload", "download").collect()
    assert len(rows) == 6
    assert rows[0].asDict() == {"user_id": "u1", "sp_name": "a.com", "upload": 10, "download": 100}


def test_whitespace_layout_rejoins_time(spark):
    log = parse_access_lines(lines_df(spark, LOG), "whitespace")
    assert log.select("time").first()[0] == "2024-01-01 10:00:00"
    assert log.count() == 6


def test_statuses_and_reasons(spark):
    lines = [
        HEADER,
        "Time\tuserId\tserverIP\thostName\tspName\tup\tdown",  # a variant is not a header
        HEADER + "\r",  # still a header: field 1 is exactly 'time'
        "",
        "   ",
        "2024-01-01 10:00:00\tu1\tip",
        "2024-01-01 10:00:00\tu1\tip\th\tsp\t12k\t5",
        "2024-01-01 10:00:00\tu1\tip\th\tsp\t5\t5\r",
        "2024-01-01 10:00:00\tu1\tip\th\tsp\t 17\t5",
        "2024-01-01 10:00:00\tu1\tip\th\tsp\t1.5e3\t5",
        "2024-01-01 10:00:00\tu1\tip\th\tsp\t+5\t-7",
        "2024-01-01 10:00:00\tu1\tip\th\tsp\t99999999999999999999\t5",
        "2024-01-01 10:00:00\tu1\tip\th\tmy sp\t3000000000\t5\textra\t",
        "2024-01-01 10:00:00\tu1\tip\th\tsp\t5\t",
    ]
    judged = classify_access_lines(lines_df(spark, lines), "tab").orderBy("byte_offset").collect()
    got = [(r.status, r.reason) for r in judged]
    assert got == [
        ("header", None),
        ("malformed", "bad_number"),
        ("header", None),
        ("malformed", "too_few_fields"),
        ("malformed", "too_few_fields"),
        ("malformed", "too_few_fields"),
        ("malformed", "bad_number"),
        ("malformed", "bad_number"),
        ("malformed", "bad_number"),
        ("malformed", "bad_number"),
        ("valid", None),
        ("malformed", "bad_number"),
        ("valid", None),
        ("malformed", "too_few_fields"),
    ]
    signed = [r for r in judged if r.status == "valid"]
    assert (signed[0].upload, signed[0].download) == (5, -7)
    assert (signed[1].sp_name, signed[1].upload) == ("my sp", 3000000000)


def test_layouts_disagree_on_spaces_and_cr(spark):
    lines = [
        "2024-01-01 10:00:00 u1 ip h sp 5 6",  # spaces instead of tabs
        "2024-01-01 10:00:00\tu1\tip\th\tmy sp\t5\t6",  # provider with a space
        "2024-01-01 10:00:00\tu1\tip\th\tsp\t5\t6\r",  # trailing CR
        "2024-01-01 10:00:00\tu1\tip\th\tsp\t5\t6",  # both agree
    ]
    got = {
        (r.byte_offset, r.tab_status, r.ws_status)
        for r in layout_disagreements(lines_df(spark, lines)).collect()
    }
    assert {(s, w) for _, s, w in got} == {("malformed", "valid"), ("valid", "malformed")}
    assert len(got) == 3


def test_malformed_report_partitions_input(spark):
    df = lines_df(spark, LOG + ["x", "a\tb\tc\td\te\tf\tg"])
    headers = classify_access_lines(df, "tab").filter(F.col("status") == "header").count()
    assert headers + parse_access_lines(df).count() + malformed_access_lines(df).count() == df.count()


def test_exact_tokens_follow_single_separator_rules(spark):
    texts = ["a b a", "A  b,", " a", "b  ", "", "  ", "time a", "x y　z", "p\x0bq\x0cr"]
    df = spark.createDataFrame([(t,) for t in texts], "line string")
    got = [r[0] for r in df.select(whitespace_tokens(F.col("line"))).collect()]
    assert got == [
        ["a", "b", "a"],
        ["A", "", "b,"],
        ["", "a"],
        ["b"],
        [""],
        [],
        ["time", "a"],
        ["x y　z"],
        ["p", "q", "r"],
    ]


def test_pair_lines(spark):
    lines = ["u1 a.com", "u1\ta.com", "u2 a.com ", "u1 my portal", "single", "", "   "]
    got = sorted((r.user_id, r.sp_name) for r in parse_pair_lines(lines_df(spark, lines)).collect())
    assert got == [("u1", "a.com"), ("u1", "a.com"), ("u1", "my"), ("u2", "a.com")]


def test_current_user_tags(spark):
    rows = [
        ("u1", "home", "2026-03-01 00:00:00"),
        ("u1", "iot", "2026-03-02 00:00:00"),
        ("u2", "home", "2026-03-02 00:00:00"),
        ("u2", None, "2026-03-02 00:00:00"),  # withdrawn at the same time: wins
        ("u3", "roaming", "2026-03-02 00:00:00"),
        ("u3", "business", "2026-03-02 00:00:00"),  # tie: least tag
        ("u3", "business", "2026-03-02 00:00:00"),
        ("u4", None, "2026-03-01 00:00:00"),
        ("u4", "home", "2026-03-03 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "user_id string, tag string, tagged_at string").withColumn(
        "tagged_at", F.col("tagged_at").cast("timestamp_ntz")
    )
    got = {r.user_id: r.tag for r in current_user_tags(df).collect()}
    assert got == {"u1": "iot", "u3": "business", "u4": "home"}


def test_hours_do_not_depend_on_the_session_time_zone(spark):
    from accesslens.functions.values import hour_of, instant_wall_clock, parse_event_time, wall_clock_instant

    df = spark.createDataFrame([("2026-03-08 02:30:00",), ("2026-11-01 01:30:15",)], "t string")
    ts = parse_event_time(F.col("t"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = df.select(
            hour_of(ts).cast("string").alias("h"),
            instant_wall_clock(wall_clock_instant(ts)).cast("string").alias("back"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [(r.h, r.back) for r in got] == [
        ("2026-03-08 02:00:00", "2026-03-08 02:30:00"),
        ("2026-11-01 01:00:00", "2026-11-01 01:30:15"),
    ]


def test_wall_clock_micros_orders_like_the_timestamps(spark):
    from accesslens.functions.values import wall_clock_micros

    values = ["2026-03-08 02:30:00.000001", "2026-03-08 02:30:00", "1969-12-31 23:59:59.5", "2026-11-01 01:30:00.25"]
    df = spark.createDataFrame([(v,) for v in values], "t string").select(F.col("t").cast("timestamp_ntz").alias("ts"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = {str(r.ts): r.m for r in df.select("ts", wall_clock_micros(F.col("ts")).alias("m")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got["2026-03-08 02:30:00.000001"] - got["2026-03-08 02:30:00"] == 1
    assert got["1969-12-31 23:59:59.500000"] == -500000


def test_fail_mode_raises_on_a_malformed_line(spark):
    import pytest

    good = lines_df(spark, LOG)
    assert parse_access_lines(good, "tab", on_malformed="fail").count() == 6
    bad = lines_df(spark, LOG + ["2024-01-01 10:00:00\tu1\tip\th\tsp\tNaN\t1"])
    with pytest.raises(Exception, match="malformed access-log line"):
        parse_access_lines(bad, "tab", on_malformed="fail").collect()
