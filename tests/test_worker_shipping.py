"""Functions that run in Python workers must not need the package installed
there: a session started from another directory, with the package only on
the driver's path, runs every Python-worker path."""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = textwrap.dedent(
    """
    import sys
    sys.path.insert(0, {repo!r})
    from pyspark.sql import SparkSession, functions as F
    spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
             .config("spark.sql.shuffle.partitions", "2").getOrCreate())
    spark.sparkContext.setCheckpointDir({ck!r})
    from accesslens.sources.lines import read_text_lines
    from accesslens.operators.ordering import ordered_positions
    from accesslens.operators.words import word_count_normalized
    import os
    os.makedirs({txt!r}, exist_ok=True)
    with open(os.path.join({txt!r}, "a.txt"), "w") as f:
        f.write("b a\\nCafé x\\n")
    lines = read_text_lines(spark, {txt!r})
    assert sorted(r.byte_offset for r in lines.collect()) == [0, 4]
    df = spark.createDataFrame([("u", i) for i in range(5)], "g string, v long")
    assert sorted(r.pos for r in ordered_positions(df, ["v"], ["g"]).collect()) == [1, 2, 3, 4, 5]
    assert word_count_normalized(lines).count() == 4
    print("ok")
    """
)


def test_worker_functions_ship_by_value(tmp_path):
    script = SCRIPT.format(repo=REPO, ck=str(tmp_path / "ck"), txt=str(tmp_path / "txt"))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    result = subprocess.run(
        [sys.executable, "-c", script], cwd=str(tmp_path), env=env, capture_output=True, text=True, timeout=600
    )
    assert result.returncode == 0, result.stderr[-2000:]
    assert result.stdout.strip().endswith("ok")
