"""Readers of custody records: yearly CSV files and the stacked Parquet table.

Every reader returns the same shape: ``record_id``, ``source_year`` and the
text columns of :data:`cohortflow.schemas.RECORD_TEXT_COLUMNS`, with null text
read as ``''`` and nothing else changed (no trimming, case kept).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.text import blank
from cohortflow.schemas import RECORD_TEXT_COLUMNS, RECORDS_SCHEMA, STAY_COLUMNS


def normalise_blanks(df: DataFrame, columns: Sequence[str] = RECORD_TEXT_COLUMNS) -> DataFrame:
    """Replace null text by ``''`` in ``columns``; the other columns pass through."""
    wanted = set(columns)
    return df.select(*[blank(F.col(c)).alias(c) if c in wanted else F.col(c) for c in df.columns])


def read_record_table(spark: SparkSession, path: str, years: Iterable[int] | None = None) -> DataFrame:
    """Read the stacked records table (Parquet) with the declared schema.

    Columns bind by name.  ``years`` filters on ``source_year``; on a table
    partitioned by that column the filter prunes whole folders, otherwise it is
    pushed into the Parquet row-group statistics.
    """
    df = spark.read.schema(RECORDS_SCHEMA).parquet(path)
    if years is not None:
        df = df.where(F.col("source_year").isin([int(y) for y in years]))
    return df


def _header_bound_csv(spark: SparkSession, path: str) -> DataFrame:
    """One headered CSV file with every column read as text under its header name.

    Spark binds a multi-file CSV scan by position, so each file is read on its own
    and its columns are picked by the names in its own header.  The first column
    is the row label whatever its header says (often blank).  A row with too few or
    too many values fails the job, and so does a file without a column that cleaning
    needs; other known columns come back blank, and unknown ones are ignored.
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .option("columnPruning", False)  # rows are checked whole, whichever columns are read
        .csv(path)
    )
    first = raw.columns[0]
    present = set(raw.columns[1:])
    if absent := sorted({*STAY_COLUMNS, "dateReceivedCurrent"} - present):
        raise ValueError(f"{path} lacks the columns {', '.join(absent)}")
    return raw.select(
        F.col(f"`{first}`").cast("string").alias("record_id"),
        *[
            (F.col(f"`{c}`") if c in present else F.lit(None)).cast("string").alias(c)
            for c in RECORD_TEXT_COLUMNS
        ],
    )


def read_records(spark: SparkSession, path: str, year: int) -> DataFrame:
    """Read one yearly records file, binding columns by header name.

    ``year`` becomes ``source_year``; null text becomes ``''``.
    """
    df = _header_bound_csv(spark, path).select(
        "record_id", F.lit(int(year)).cast("int").alias("source_year"), *RECORD_TEXT_COLUMNS
    )
    return normalise_blanks(df)


def union_by_name(*frames: DataFrame, allow_missing: bool = False) -> DataFrame:
    """Stack tables by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=allow_missing), frames)


def read_years(spark: SparkSession, paths_by_year: dict[int, str]) -> DataFrame:
    """Read and stack yearly files, each bound by its own header, keeping every row."""
    if not paths_by_year:
        return spark.createDataFrame([], RECORDS_SCHEMA)
    return union_by_name(*[read_records(spark, p, y) for y, p in sorted(paths_by_year.items())])


def yearly_paths(template: str, years: Iterable[int]) -> dict[int, str]:
    """Map each year to its file, e.g. ``template='/data/inmates{year}.csv'``."""
    return {int(y): template.format(year=int(y)) for y in years}
