from datetime import datetime

import pytest

from accesslens.streaming import exact, tagging

NOW = {"availableNow": True}


def _log(*records: tuple[str, str]) -> str:
    return "".join(f"{time}\t{user}\t10.0.0.1\th\tsp\t1\t2\n" for time, user in records)


def _run(queries) -> None:
    for query in queries:
        query.awaitTermination()


@pytest.mark.parametrize("at_once", [False, True])
def test_late_tags_correct_stored_records(spark, tmp_path, at_once):
    """Invented visits of invented users; tags come before, with and long after them."""
    at = lambda h: datetime(2024, 1, 1, h)
    logs = [_log(("2024-01-01 10:00:00", "u"), ("2024-01-01 12:00:00", "u"), ("never", "u")) + "broken\n", _log(("2024-01-01 11:00:00", "v"), ("2024-01-01 09:00:00", "u"), ("2024-01-01 11:00:00", "v")), ""]
    tags = [[("v", "iot", at(3)), ("u", "home", at(10))], [("u", "home", at(10)), ("v", "iot", at(12))], [("u", "business", at(11)), ("v", None, at(11)), ("u", "roaming", at(8))]]
    expected = {("u", 9): "roaming", ("u", 10): "home", ("u", 12): "business", ("v", 11): None}
    (tmp_path / "logs/sub").mkdir(parents=True)
    for k, (text, rows) in enumerate(zip(logs, tags)):
        (tmp_path / f"logs/sub/{k}.log").write_text(text)
        spark.createDataFrame(rows, tagging.TAG_SCHEMA).write.mode("append").parquet(str(tmp_path / "tags"))
        if not at_once or k == 2:
            _run(tagging.start_tagging(spark, str(tmp_path / "logs"), str(tmp_path / "tags"), str(tmp_path / "out"), trigger=NOW))
            if k == 1:
                tagging.compact_tagged(spark, str(tmp_path / "out"))
    found = tagging.read_tagged(spark, str(tmp_path / "out")).collect()
    assert len(found) == 5
    assert {(r.user_id, r.time.hour): r.tag for r in found} == expected
    aside = spark.read.parquet(str(tmp_path / "out/set_aside")).collect()
    assert {(r.byte_offset, r.reason) for r in aside} == {(2 * len(_log(("2024-01-01 10:00:00", "u"))), "bad_time"), (len(logs[0]) - 7, "too_few_fields")}


@pytest.mark.parametrize("at_once", [False, True])
def test_each_silence_is_reported_once(spark, tmp_path, at_once):
    """Invented visits. The last one of 'a' comes exactly a day after the one before, that of 'b' a second later.

    The last file only adds a record that is too late.
    """
    logs = [
        _log(("2024-01-01 10:00:00", "a"), ("2024-01-01 10:00:00", "b"), ("2024-01-01 10:00:00", "gone")),
        _log(("2024-01-02 10:00:01", "b"), ("2024-01-02 10:00:00", "a"), ("2024-01-02 10:00:00", "a")),
        _log(("2024-01-03 10:00:01", "c")),
        _log(("2024-01-03 08:00:00", "late")),
    ]
    (tmp_path / "logs").mkdir()
    for k, text in enumerate(logs):
        (tmp_path / f"logs/{k}.log").write_text(text)
        if not at_once or k == 3:
            _run(exact.start_report(spark, exact.SILENCES, str(tmp_path / "logs"), str(tmp_path / "out"), trigger=NOW))
    if not at_once:
        assert {r.user_id for r in exact.read_closed(spark, str(tmp_path / "out")).collect()} == {"b", "gone"}
    found = [(r.user_id, r.silent_since) for r in exact.read_all(spark, exact.SILENCES, str(tmp_path / "out")).collect()]
    assert sorted(found) == [("a", datetime(2024, 1, 2, 10)), ("b", datetime(2024, 1, 1, 10)), ("gone", datetime(2024, 1, 1, 10))]
