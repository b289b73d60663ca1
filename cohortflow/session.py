"""Session helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest lookup (rows) that joins broadcast; bigger ones take a shuffled join.
BROADCAST_MAX_ROWS = 100_000

OUTPUT_DIR_CONF = "cohortflow.output.dir"

WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
# Files that a task keeps open; rows of further partitions are sorted first.
OPEN_FILES = 40


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``, or is the folder given to
    ``SparkContext.setCheckpointDir``.  A session with neither gets an error: a folder of
    this library's choice might not be visible to the executors.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Root for job outputs: ``cohortflow.output.dir`` when set, else under the shared folder."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{shared_dir(spark)}/cohortflow-output"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, for one run of ``job``."""
    return f"{output_root(spark)}/{job}/{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    A lost executor then costs a re-read of the checkpoint, not a re-run of the scan.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Within it, tasks write all partitions of a table at once instead of sorting their rows by partition.

    Whole rows take much more memory than their files, so such sorts spill.
    """
    before = spark.conf.get(WRITERS_CONF, None)
    spark.conf.set(WRITERS_CONF, str(OPEN_FILES))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(WRITERS_CONF)
        else:
            spark.conf.set(WRITERS_CONF, before)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows; a larger side is returned
    unchanged, and the planner then picks a shuffled join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
