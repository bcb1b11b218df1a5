"""Removal of passages that repeat across documents, by three-line windows.

Every run of three consecutive lines is hashed, and a text of fewer lines as
one run. A run that occurs more than
once stays where it comes first, and its later occurrences are removed.
Overlapping occurrences are merged, so a longer passage goes as a whole.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.llm.staging import stored

WINDOW = 3


def _windows(docs: DataFrame) -> DataFrame:
    """(h1, h2, at) for every run of lines; ``at`` is (doc_id, text_key, pos).

    The hash includes the number of lines, so a short text equals only whole texts.
    """
    lines = docs.filter("text is not null").select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.split("text", "\n").alias("lines")
    )
    length = F.least(F.size("lines"), F.lit(WINDOW))
    run = lambda i: [F.get("lines", i + k) for k in range(WINDOW)]
    hashed = F.transform(
        F.sequence(F.lit(0), F.size("lines") - length),
        lambda i: F.struct(
            F.xxhash64(*run(i)).alias("h1"),
            F.xxhash64(length, *run(i)).alias("h2"),
            F.concat_ws("", *run(i)).rlike(r"(?U)\S").alias("has_text"),
        ),
    )
    return lines.select("doc_id", "text_key", F.posexplode(hashed).alias("pos", "run")).filter("run.has_text").select(
        "run.h1", "run.h2", F.struct("doc_id", "text_key", "pos").alias("at")
    )


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with later occurrences of repeated three-line runs cut from ``text``,
    and ``lines_removed``, the number of lines cut (replacing a column of that name).

    The first occurrence is the one in the smallest doc_id (null first), then
    at the smallest line. An occurrence that overlaps the first one in the
    same document is part of it and stays. Runs of lines that hold nothing but
    white space of any kind do not count.
    A text of one or two lines is cut if an earlier text equals it. Null texts
    stay as they are; a text of which every line repeats becomes empty. Rows equal in doc_id and text
    are the same document and get the same result. Other columns pass through.
    """
    windows = stored(_windows(docs), "line-windows")
    repeated = stored(
        windows.groupBy("h1", "h2")
        .agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
        .filter("n > 1")
        .drop("n"),
        "repeated-windows",
    )
    part_of_first = (
        F.col("at.doc_id").eqNullSafe(F.col("first.doc_id"))
        & (F.col("at.text_key") == F.col("first.text_key"))
        & (F.col("at.pos") < F.col("first.pos") + WINDOW)
    )
    later = windows.join(repeated, ["h1", "h2"]).filter(~part_of_first)
    cuts = later.groupBy("at.doc_id", "at.text_key").agg(F.sort_array(F.collect_set("at.pos")).alias("starts"))

    # A run of starts at most WINDOW apart covers one unbroken stretch of lines.
    starts = F.col("starts")
    begins = F.filter(starts, lambda x, i: (i == 0) | (x > F.get(starts, i - 1) + WINDOW))
    ends = F.filter(starts, lambda x, i: (i == F.size(starts) - 1) | (F.get(starts, i + 1) > x + WINDOW))
    cuts = cuts.select(
        F.col("doc_id").alias("cut_id"),
        F.col("text_key").alias("cut_key"),
        F.arrays_zip(
            F.concat(F.array(F.lit(0)), F.transform(ends, lambda x: x + WINDOW)).alias("a"),
            F.concat(begins, F.array(F.lit(None).cast("int"))).alias("b"),
        ).alias("kept"),
    )

    names = [c for c in docs.columns if c not in ("text", "lines_removed")]
    rows = docs.select(
        F.struct(*names).alias("row"), F.xxhash64("text").alias("text_key"), F.split("text", "\n").alias("lines")
    )
    joined = rows.join(
        cuts, F.col("row.doc_id").eqNullSafe(F.col("cut_id")) & (F.col("text_key") == F.col("cut_key")), "left"
    )
    left = F.flatten(
        F.transform(
            "kept",
            lambda k: F.slice("lines", k["a"] + 1, F.greatest(F.lit(0), F.coalesce(k["b"], F.size("lines")) - k["a"])),
        )
    )
    after = joined.select("row", "lines", F.coalesce(left, "lines").alias("left"))
    fields = {
        "text": F.array_join(F.col("left"), "\n"),
        "lines_removed": F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines") - F.size("left")).cast("long"),
    }
    columns = [F.col(f"row.`{c}`") if c in names else fields[c].alias(c) for c in docs.columns]
    if "lines_removed" not in docs.columns:
        columns.append(fields["lines_removed"].alias("lines_removed"))
    return after.select(*columns)
