"""Incremental jobs over yearly record files as they land in a folder.

Records arrive as files in any order, late rows included; nothing is dropped as
too late, so there is no watermark.  Three shapes are offered:

* :func:`ingest_stays` cleans each new file into an append-only stays table.
  The file sink and its checkpoint make the output exactly-once: after a stop,
  a restart neither loses nor repeats rows.
* :func:`maintain_summary` keeps the one-pass cohort summary up to date.  The
  summary's counts are additive, so each micro-batch summarises only its new
  rows and adds them to the previous snapshot.  Snapshots are written per batch
  id and a batch always builds on the newest snapshot *before* it, so a replayed
  batch rewrites the same snapshot instead of counting twice.  The per-batch
  work is the new rows plus the summary, which is bounded by months x keys +
  keys x cap; the state never grows with the number of records.

* :func:`maintain_current_records` keeps each person's current row.  A batch adds one row
  for each of its people to a log, so a file costs the same however many are known.

Admission counts, population and the three model tables are all read off the
newest snapshot (:func:`latest_summary`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.config import DEFAULT, ModelConfig
from cohortflow.operators import summary
from cohortflow.operators.cleaning import clean_stays
from cohortflow.operators.merging import current_records
from cohortflow.schemas import RECORDS_SCHEMA

SNAPSHOT_PREFIX = "batch="
SNAPSHOT_SCHEMA = (
    "grain string, time_step bigint, crime_type string, duration bigint, n bigint, n_custody bigint, "
    "funnel1 bigint, funnel2 bigint, funnel3 bigint, funnel4 bigint"
)

# Files folded into one micro-batch when a backlog is caught up.
BACKLOG_FILES_PER_BATCH = 8


def record_stream(spark: SparkSession, landing: str, files_per_batch: int = BACKLOG_FILES_PER_BATCH) -> DataFrame:
    """Stream of record rows from Parquet files landing under ``landing`` (a path or glob).

    Spark skips files dated a week before the newest one it has seen.  Copied files often
    keep an old date, so the limit is set to a century.
    """
    return (
        spark.readStream.schema(RECORDS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", "36500d")
        .parquet(landing)
    )


def ingest_stays(
    spark: SparkSession,
    landing: str,
    stays_path: str,
    checkpoint: str,
    cfg: ModelConfig = DEFAULT,
    files_per_batch: int = BACKLOG_FILES_PER_BATCH,
) -> DataFrame:
    """Clean every file that has landed into the stays table at ``stays_path``.

    Runs until all available files are processed, then returns the stays table.
    """
    stays = clean_stays(record_stream(spark, landing, files_per_batch), cfg)
    query = (
        stays.writeStream.format("parquet")
        .option("path", stays_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(stays_path)


def maintain_current_records(
    spark: SparkSession,
    landing: str,
    changes_path: str,
    checkpoint: str,
    files_per_batch: int = BACKLOG_FILES_PER_BATCH,
) -> DataFrame:
    """Take in every landed file and return one current row per person.

    Each batch writes one row for each of its people to a folder of its own, which a
    replayed batch replaces.  A person's current row is the greatest ever written, so the log
    of changes gives the table at any time, and no person has to be held in memory.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        current_records(batch).write.mode("overwrite").parquet(_snapshot_path(changes_path, batch_id))

    query = (
        record_stream(spark, landing, files_per_batch)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_records(spark.read.schema(RECORDS_SCHEMA).parquet(f"{changes_path}/{SNAPSHOT_PREFIX}*"))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def snapshot_ids(spark: SparkSession, root: str) -> list[int]:
    """Batch ids of the complete snapshots under ``root`` (a folder listing, not data)."""
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    ids = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(SNAPSHOT_PREFIX):
            success = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(success):
                ids.append(int(name[len(SNAPSHOT_PREFIX):]))
    return sorted(ids)


def _snapshot_path(root: str, batch_id: int) -> str:
    return f"{root}/{SNAPSHOT_PREFIX}{batch_id:012d}"


def _snapshot(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(path)


def latest_summary(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The newest complete summary snapshot (older than batch ``before`` when given)."""
    ids = [i for i in snapshot_ids(spark, root) if before is None or i < before]
    if not ids:
        return spark.createDataFrame([], SNAPSHOT_SCHEMA)
    return _snapshot(spark, _snapshot_path(root, ids[-1]))


def maintain_summary(
    spark: SparkSession,
    landing: str,
    summary_root: str,
    checkpoint: str,
    cfg: ModelConfig = DEFAULT,
    files_per_batch: int = BACKLOG_FILES_PER_BATCH,
    on_update: Callable[[DataFrame, int], None] | None = None,
    years: list[int] | None = None,
) -> DataFrame:
    """Fold every landed file into the summary snapshots; returns the newest snapshot.

    ``years`` limits the rows to those file years (all rows when None).
    ``on_update(snapshot, batch_id)`` runs after each batch's snapshot is written,
    e.g. to publish refreshed model tables.  Of the snapshots made here the last two stay,
    which is what a replayed batch needs.
    """
    made: list[str] = []

    def fold(batch: DataFrame, batch_id: int) -> None:
        rows = batch if years is None else batch.where(F.col("source_year").isin(years))
        merged = summary.merge_summaries(
            latest_summary(spark, summary_root, before=batch_id), summary.cohort_summary(rows, cfg)
        )
        path = _snapshot_path(summary_root, batch_id)
        merged.write.mode("overwrite").parquet(path)
        if on_update is not None:
            on_update(_snapshot(spark, path), batch_id)
        made.append(path)
        if len(made) > 2:
            fs, old = _fs(spark, made.pop(0))
            fs.delete(old, True)

    query = (
        record_stream(spark, landing, files_per_batch)
        .writeStream.foreachBatch(fold)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return latest_summary(spark, summary_root)
