"""Loading log files into tables, and keeping a summary table current.

``access_log_ingest`` validates every line and writes typed records and a
quarantine of malformed lines, committing each run through a ledger of
loaded files; a file already loaded is skipped, so a rerun over the same
files adds nothing.

``SummaryTable`` keeps the per-(user, provider) traffic summary. Merging a
batch writes that batch's own summary as the next version, so its cost does
not grow with the table, and then records the batch's files in a ledger; the
ledger row is the commit. Readers add up the committed versions, and
``compact`` folds them into one. A batch interrupted before its commit leaves
an unreferenced version that the next merge replaces, and files in the ledger
are never applied again.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from accesslens.operators.traffic import access_summary
from accesslens.session import work_dir
from accesslens.sources.access_log import QUARANTINE_COLUMNS, RECORD_COLUMNS, classify_access_lines
from accesslens.sources.lines import read_lines, read_or_empty

TYPED_SCHEMA = (
    "file_name string, byte_offset bigint, time string, user_id string, server_ip string, "
    "host_name string, sp_name string, upload bigint, download bigint"
)
QUARANTINE_SCHEMA = "file_name string, byte_offset bigint, line string, reason string"
SUMMARY_SCHEMA = "user_id string, sp_name string, access_count bigint, upload bigint, download bigint"
LEDGER_SCHEMA = "file_name string, version bigint"
#: At about 200 bytes a name, this many file names take some 20 MB.
BROADCAST_FILES = 100_000
VERSIONS_BEFORE_COMPACTION = 20


def _new_files(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """The names of files that the ledger does not hold, fixed for this run."""
    work_dir(lines.sparkSession)
    names = lines.select("file_name").distinct()
    return names.join(ledger.select("file_name").distinct(), "file_name", "left_anti").checkpoint()


def _lines_of(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of the named files. Up to ``BROADCAST_FILES`` names go to the lines;
    with more, both are shuffled by name."""
    few = files.count() <= BROADCAST_FILES
    return lines.join(F.broadcast(files) if few else files, "file_name", "left_semi").select(*lines.columns)


@dataclass
class IngestResult:
    """The typed table, the quarantine and this run's line counts by status."""

    table: DataFrame
    quarantine: DataFrame
    counts: dict[str, int]


INGEST_LEDGER_SCHEMA = "file_name string, run string"


def _committed(spark: SparkSession, path: str, schema: str, ledger: DataFrame) -> DataFrame:
    """Rows of a run-partitioned table whose run is in the ledger."""
    runs = ledger.select("run").distinct()
    rows = read_or_empty(spark, path, f"{schema}, run string")
    return rows.join(runs, "run", "left_semi").drop("run")


def read_ingested(spark: SparkSession, table_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """The committed typed rows and quarantined lines of ``access_log_ingest``."""
    ledger = read_or_empty(spark, f"{table_path.rstrip('/')}/_ledger", INGEST_LEDGER_SCHEMA)
    return (
        _committed(spark, table_path, TYPED_SCHEMA, ledger),
        _committed(spark, quarantine_path, QUARANTINE_SCHEMA, ledger),
    )


def access_log_ingest(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    quarantine_path: str,
    input_format: str = "text",
    layout: str = "tab",
) -> IngestResult:
    """Load new files' valid records into ``table_path`` and their malformed
    lines, with reasons, into ``quarantine_path``; headers go to neither.

    Each run writes its rows under ``run=<id>`` folders of both tables and
    then appends its file names to the ledger ``<table_path>/_ledger``; that
    append is the commit. Readers (``read_ingested``) see committed runs
    only, so a run that died half-way leaves nothing visible, and its files
    are loaded again by the next run. Files already in the ledger are
    skipped, so rerunning over the same files adds nothing.
    """
    ledger_path = f"{table_path.rstrip('/')}/_ledger"
    landed = read_lines(spark, input_path, input_format, with_offsets=False)
    files = _new_files(landed, read_or_empty(spark, ledger_path, INGEST_LEDGER_SCHEMA))
    counts = {"header": 0, "valid": 0, "malformed": 0}
    if not files.isEmpty():
        run = uuid.uuid4().hex
        seen = Observation()
        judged = classify_access_lines(_lines_of(read_lines(spark, input_path, input_format), files), layout)
        judged.filter(F.col("status") == "valid").select(*RECORD_COLUMNS).write.mode("errorifexists").parquet(
            f"{table_path.rstrip('/')}/run={run}"
        )
        counted = judged.observe(seen, *[F.count_if(F.col("status") == s).alias(s) for s in counts])
        counted.filter(F.col("status") == "malformed").select(*QUARANTINE_COLUMNS).write.mode(
            "errorifexists"
        ).parquet(f"{quarantine_path.rstrip('/')}/run={run}")
        counts = {s: seen.get[s] for s in counts}
        files.withColumn("run", F.lit(run)).repartition(1).write.mode("append").parquet(ledger_path)
    table, quarantine = read_ingested(spark, table_path, quarantine_path)
    return IngestResult(table=table, quarantine=quarantine, counts=counts)


class SummaryTable:
    """A per-(user, provider) traffic summary kept current by merges."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.ledger_path = f"{self.path}/_ledger"

    def _ledger(self) -> DataFrame:
        return read_or_empty(self.spark, self.ledger_path, LEDGER_SCHEMA)

    def _bases(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.path}/_bases", "version bigint")

    def versions(self) -> list[int]:
        """The committed versions that make up the table: the last compacted one and those after it."""
        base = self._bases().agg(F.max("version")).first()[0]
        later = self._ledger().filter(F.col("version") > (-1 if base is None else base)).select("version").distinct()
        return ([] if base is None else [base]) + sorted(r["version"] for r in later.collect())

    def read(self) -> DataFrame:
        """The current summary: one row per user and provider."""
        versions = self.versions()
        if not versions:
            return self.spark.createDataFrame([], SUMMARY_SCHEMA)
        parts = self.spark.read.schema(SUMMARY_SCHEMA).parquet(*[f"{self.path}/v={v}" for v in versions])
        totals = [F.sum(c).cast("bigint").alias(c) for c in ("access_count", "upload", "download")]
        return parts.groupBy("user_id", "sp_name").agg(*totals)

    def compact(self) -> None:
        """Fold all versions into one, which later reads start from."""
        versions = self.versions()
        if len(versions) > 1:
            target = versions[-1] + 1
            self.read().write.mode("overwrite").parquet(f"{self.path}/v={target}")
            self.spark.range(target, target + 1).toDF("version").coalesce(1).write.mode("append").parquet(f"{self.path}/_bases")

    def merge(self, lines: DataFrame, layout: str = "tab") -> dict[str, int]:
        """Merge a batch of raw lines (file_name, byte_offset, line).

        Files already in the ledger are skipped; malformed lines are set
        aside under ``_malformed``. Returns counts of applied files and lines.
        """
        files = _new_files(lines, self._ledger())
        applied = files.count()
        if not applied:
            return {"files": 0, "records": 0}
        versions = self.versions()
        target = versions[-1] + 1 if versions else 0
        judged = classify_access_lines(_lines_of(lines, files), layout, statuses=["valid", "malformed"])
        judged.filter(F.col("status") == "malformed").select(*QUARANTINE_COLUMNS).write.mode(
            "overwrite"
        ).parquet(f"{self.path}/_malformed/v={target}")
        seen = Observation()
        log = judged.filter(F.col("status") == "valid").observe(seen, F.count(F.lit(1)).alias("records"))
        access_summary(log).select("user_id", "sp_name", "access_count", "upload", "download").write.mode(
            "overwrite"
        ).parquet(f"{self.path}/v={target}")
        # The commit: record the applied files with the new version.
        files.withColumn("version", F.lit(target).cast("bigint")).repartition(1).write.mode("append").parquet(self.ledger_path)
        if len(versions) >= VERSIONS_BEFORE_COMPACTION:
            self.compact()
        return {"files": applied, "records": seen.get["records"]}
