"""Ordered results and positions that do not put a whole group in one task.

A window partitioned by user puts every row of a user into one task; with a
gateway account holding a large share of the log that task would hold a
large share of the data. ``ordered_positions`` instead range-partitions the
rows on the full sort key, so a hot group is spread over many partitions,
numbers rows inside each sorted partition, and adds the count of the
group's rows in earlier partitions from a table of at most one row per
partition.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from accesslens.session import work_dir

def _materialize(df: DataFrame) -> DataFrame:
    """Write rows tagged with partition ids to the checkpoint folder.

    The tags are read by two branches (the rows and their per-partition
    summary); a reliable checkpoint makes both see the same assignment,
    however adaptive execution would coalesce each branch's partitions.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _range_partitions(df: DataFrame, requested: int | None) -> int:
    """Partitions for a range sort: as many as the session's shuffles use,
    and at least one per core."""
    if requested:
        return requested
    spark = df.sparkSession
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(shuffle, spark.sparkContext.defaultParallelism)


def _as_columns(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _number_within_partition(group: list[str]):
    """Per partition: 1-based rank of each row within its run of equal group
    values. Rows arrive sorted by (group, order), so each group is one
    contiguous run; ranks continue across Arrow batches."""

    def number(batches):
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        last_key, last_rank = None, 0
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                continue
            if group:
                keys = pd.MultiIndex.from_frame(pdf[group].astype(object).where(pdf[group].notna(), None))
                codes = pd.Series(pd.factorize(keys)[0])
                starts = codes.ne(codes.shift())
                first_key = keys[0]
                starts.iloc[0] = not (last_key is not None and first_key == last_key)
                run = starts.cumsum()
                rank = run.groupby(run).cumcount() + 1
                # Rows before the first start continue the previous batch's group.
                carried = run == 0
                rank = rank.where(~carried, rank + last_rank)
                last_key, last_rank = keys[n - 1], int(rank.iloc[-1])
            else:
                rank = pd.Series(range(last_rank + 1, last_rank + n + 1))
                last_rank += n
            out = pdf.copy()
            out["_part"] = part
            out["_rank"] = rank.to_numpy().astype("int64")
            yield out

    return number


def ordered_positions(
    df: DataFrame,
    order: Sequence[str | Column],
    group: Sequence[str] = (),
    name: str = "pos",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group.

    ``order`` must make rows unique within a group, so positions are exact
    and gap-free. Without ``group`` the position is global.

    Rows are range-partitioned on (group, order) and sorted, so a large
    group is spread over many partitions. Each partition numbers its rows
    within their group in one pass (no shuffle). A group continues from an
    earlier partition only as a partition's first group, so the counts to
    carry form a table of at most one row per partition, which is broadcast.
    """
    group = list(group)
    keys = _as_columns([*group, *order])
    parts = _range_partitions(df, num_partitions)
    ranged = df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    schema = StructType([*ranged.schema.fields, StructField("_part", IntegerType()), StructField("_rank", LongType())])
    numbered = _materialize(ranged.mapInPandas(_number_within_partition(group), schema))
    counts = numbered.groupBy("_part", *group).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = counts.select("_part", *group, F.sum("_n").over(earlier).alias("_before")).filter(
        F.col("_before") > 0
    )
    joined = _join_groups(numbered, F.broadcast(carry), ["_part", *group], "left")
    pos = F.col("_rank") + F.coalesce(F.col("_before"), F.lit(0))
    return joined.withColumn(name, pos.cast("bigint")).drop("_part", "_rank", "_before")


def _join_groups(rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join a per-group summary to its rows; rows whose group is null form a group too."""
    renamed = summary.withColumnsRenamed({k: f"_of_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
    return rows.join(renamed, same, how).drop(*[f"_of_{k}" for k in keys])


_COMBINE = {"max": F.greatest, "min": F.least}


def running_aggregate(
    df: DataFrame,
    column: str | Column,
    fn: str,
    order: Sequence[str | Column],
    group: Sequence[str] = (),
    name: str = "running",
    inclusive: bool = False,
    num_partitions: int | None = None,
    block: Column | None = None,
) -> DataFrame:
    """Add ``name``: ``fn`` (max, min or sum) of ``column`` over the earlier
    rows of the group in ``order`` (and the row itself with ``inclusive``).

    A group is cut into pieces: each piece computes its running value, and
    the value carried in from the group's earlier pieces comes from a
    per-(piece, group) summary, so a group larger than one task is handled
    in pieces. Null when no earlier row has a value.

    ``block`` gives the pieces directly: an integer expression that does not
    decrease along ``order`` within a group (for example a byte offset
    divided by a fixed span). It is deterministic and needs no extra write.
    Without it, rows are range-partitioned on (group, order) and the
    partition-tagged rows are checkpointed.
    """
    if fn not in ("max", "min", "sum"):
        raise ValueError("fn must be max, min or sum")
    group = list(group)
    keys = _as_columns([*group, *order])
    agg = getattr(F, fn)
    parts = _range_partitions(df, num_partitions)
    value = F.col(column) if isinstance(column, str) else column
    if block is not None:
        tagged = df.withColumn("_value", value).withColumn("_part", block)
    else:
        tagged = _materialize(
            df.withColumn("_value", value)
            .repartitionByRange(parts, *keys)
            .withColumn("_part", F.spark_partition_id())
        )
    end = Window.currentRow if inclusive else -1
    inside = Window.partitionBy("_part", *group).orderBy(*_as_columns(order)).rowsBetween(
        Window.unboundedPreceding, end
    )
    within = tagged.withColumn("_within", agg("_value").over(inside))
    summary = tagged.groupBy("_part", *group).agg(agg("_value").alias("_part_value"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select("_part", *group, agg("_part_value").over(earlier).alias("_carry"))
    joined = _join_groups(within, carry, ["_part", *group], "inner")
    if fn == "sum":
        both = F.when(
            F.col("_within").isNull() & F.col("_carry").isNull(), F.lit(None)
        ).otherwise(F.coalesce("_within", F.lit(0)) + F.coalesce("_carry", F.lit(0)))
    else:
        both = _COMBINE[fn](F.col("_within"), F.col("_carry"))
    return joined.withColumn(name, both).drop("_value", "_part", "_within", "_carry")


def top_k(df: DataFrame, k: int, order: Sequence[str | Column], rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k.

    Each partition keeps its own best ``k`` before anything moves, so only
    ``k`` rows per partition reach the final single-partition merge.
    """
    cols = _as_columns(order)
    best = df.orderBy(*cols).limit(k)
    return best.withColumn(rank_name, F.row_number().over(Window.orderBy(*cols)).cast("bigint"))


def top_k_per_group(
    df: DataFrame, k: int, group: Sequence[str], order: Sequence[str | Column], rank_name: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of every group, numbered 1..k within it.

    A ``row_number() <= k`` filter lets Spark insert a per-partition group
    limit below the shuffle, so a large group ships at most ``k`` rows from
    each map task.
    """
    w = Window.partitionBy(*group).orderBy(*_as_columns(order))
    ranked = df.withColumn(rank_name, F.row_number().over(w).cast("bigint"))
    return ranked.filter(F.col(rank_name) <= k)


def _blocks_of_lines():
    """One row per batch of sorted lines: the lines joined, and where they belong."""

    def join(batches):
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        for n, pdf in enumerate(b for b in batches if len(b)):
            yield pd.DataFrame({"part": [part], "batch": [n], "value": ["\n".join(pdf["value"])]})

    return join


def order_by_key(lines: DataFrame, keys: Sequence[str | Column], single_file: bool = False) -> DataFrame:
    """Text lines (column ``value``) ordered by the bytes of ``keys``.

    The sort is spread over range partitions. With ``single_file`` the result
    has one partition that can be written as one file: sorted lines travel
    there in blocks, each a row of many lines, and only the blocks are put in
    order, by partition and batch.
    """
    ordered = lines.orderBy(*_as_columns(keys))
    if not single_file:
        return ordered
    blocks = ordered.select("value").mapInPandas(_blocks_of_lines(), "part int, batch long, value string")
    return blocks.repartition(1).sortWithinPartitions("part", "batch").select("value")
