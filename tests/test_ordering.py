"""Distributed positions and running values equal their window versions,
also when one group is far larger than a partition."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from accesslens.operators.ordering import ordered_positions, running_aggregate, top_k, top_k_per_group
from conftest import rows_of


def _skewed(spark):
    # One hot group holds most rows; totals repeat so ties are broken by line.
    rows = [("hot", i % 50, f"line-{i:05d}") for i in range(3000)]
    rows += [(f"u{i % 40}", (i * 7) % 13, f"l{i}") for i in range(400)]
    return spark.createDataFrame(rows, "user_id string, total bigint, line string")


def test_positions_match_row_number(spark):
    df = _skewed(spark)
    got = ordered_positions(df, ["total", "line"], group=["user_id"], name="pos", num_partitions=6)
    w = Window.partitionBy("user_id").orderBy("total", "line")
    expected = df.withColumn("pos", F.row_number().over(w).cast("bigint"))
    assert rows_of(got) == rows_of(expected)


def test_global_positions(spark):
    df = _skewed(spark)
    got = ordered_positions(df, [F.col("total").desc(), "line"], name="pos", num_partitions=5)
    expected = df.withColumn("pos", F.row_number().over(Window.orderBy(F.col("total").desc(), "line")))
    assert rows_of(got) == rows_of(expected)


def test_running_max_matches_window(spark):
    df = _skewed(spark).withColumn("seq", F.monotonically_increasing_id())
    got = running_aggregate(df, "total", "max", ["seq"], group=["user_id"], name="r", num_partitions=6)
    w = Window.partitionBy("user_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    expected = df.withColumn("r", F.max("total").over(w))
    assert rows_of(got) == rows_of(expected)


def test_running_sum_inclusive(spark):
    df = _skewed(spark).withColumn("seq", F.monotonically_increasing_id())
    got = running_aggregate(df, "total", "sum", ["seq"], group=["user_id"], name="r", inclusive=True, num_partitions=4)
    w = Window.partitionBy("user_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    expected = df.withColumn("r", F.sum("total").over(w))
    assert rows_of(got) == rows_of(expected)


def test_top_k_and_per_group(spark):
    df = _skewed(spark)
    top = top_k(df, 3, [F.col("total").desc(), "line"]).orderBy("rank").collect()
    assert [r.rank for r in top] == [1, 2, 3] and top[0].total == 49
    per = top_k_per_group(df, 2, ["user_id"], [F.col("total").desc(), "line"])
    assert per.groupBy("user_id").count().filter("count > 2").count() == 0
    assert per.select("user_id").distinct().count() == df.select("user_id").distinct().count()


def test_running_max_with_blocks(spark):
    df = _skewed(spark).withColumn("seq", F.monotonically_increasing_id())
    block = F.floor(F.col("seq") / F.lit(97)).cast("bigint")
    got = running_aggregate(df, "total", "max", ["seq"], group=["user_id"], name="r", block=block)
    w = Window.partitionBy("user_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    expected = df.withColumn("r", F.max("total").over(w))
    assert rows_of(got) == rows_of(expected)


def test_positions_carry_across_arrow_batches(spark):
    df = _skewed(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = rows_of(ordered_positions(df, ["total", "line"], group=["user_id"], name="pos", num_partitions=3))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    w = Window.partitionBy("user_id").orderBy("total", "line")
    assert got == rows_of(df.withColumn("pos", F.row_number().over(w).cast("bigint")))


def test_rows_without_a_group_are_a_group(spark):
    df = spark.createDataFrame([(None, i) for i in range(6)] + [("a", i) for i in range(3)], "g string, v long")
    placed = ordered_positions(df, ["v"], ["g"], "pos", num_partitions=3).collect()
    assert sorted(r.pos for r in placed if r.g is None) == [1, 2, 3, 4, 5, 6]
    summed = running_aggregate(df, "v", "max", ["v"], ["g"], num_partitions=3).collect()
    assert len(summed) == 9 and all(r.running == (r.v - 1 if r.v else None) for r in summed)
