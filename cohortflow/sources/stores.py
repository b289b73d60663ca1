"""Partitioned Parquet stores: published model runs and records by file year.

A write that names its partition (one tag, one year) replaces that folder, with no rows
too.  Other writes replace exactly the partitions present in the written data.  All other
partitions stay as they were.
"""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Mapping
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.filters import may_be_in
from cohortflow.operators.checks import check_schemas
from cohortflow.operators.history import record_versions, yearly_rows
from cohortflow.operators.merging import current_records
from cohortflow.schemas import (
    OUTFLOWS_SCHEMA,
    POPULATION_SCHEMA,
    RECORDS_SCHEMA,
    TRANSITIONS_SCHEMA,
)
from cohortflow.session import checkpointed, unsorted_writes

STORE_SCHEMAS = {
    "outflows": OUTFLOWS_SCHEMA,
    "transitions": TRANSITIONS_SCHEMA,
    "total_population": POPULATION_SCHEMA,
}


def _replace_partitions(df: DataFrame, path: str, column: str) -> None:
    with unsorted_writes(df.sparkSession):
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(column)
            .parquet(path)
        )


# Characters that Spark writes as a percent code in partition folder names.
_CODED = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def _replace_partition(df: DataFrame, path: str, column: str, value: str | int) -> None:
    """Put the rows of ``df`` in place of one partition, which may leave it empty."""
    folder = _CODED.sub(lambda c: f"%{ord(c[0]):02X}", str(value))
    df.drop(column).write.mode("overwrite").parquet(f"{path}/{column}={folder}")


def store_schema(table: str) -> T.StructType:
    """Schema of one store table: the model schema, ``simulation_tag`` and ``published_at``."""
    fields = [T.StructField("simulation_tag", T.StringType())] + list(STORE_SCHEMAS[table].fields)
    return T.StructType(fields + [T.StructField("published_at", T.TimestampType())])


def seed_store(store_root: str, table: str, rows: DataFrame) -> None:
    """Put existing published rows into a store table (used to start a store from an export)."""
    _replace_partitions(rows.select(*store_schema(table).fieldNames()), f"{store_root}/{table}", "simulation_tag")


def publish_model_inputs(
    tables: Mapping[str, DataFrame], store_root: str, tag: str, published_at: _dt.datetime | None = None
) -> _dt.datetime:
    """Publish the three model tables under ``tag``, replacing only that tag.

    The schemas are checked and all three tables are computed before anything is
    replaced, so a run that fails halfway leaves the old tables.  Every new row gets
    the same ``published_at``.  Republishing a run gives the same store apart from
    that time.  The tables are small, so their jobs run side by side.
    """
    check_schemas(tables["outflows"], tables["transitions"], tables["total_population"])
    when = published_at or _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)
    spark = tables["outflows"].sparkSession

    def compute(name: str) -> DataFrame:
        return checkpointed(tables[name].select(*STORE_SCHEMAS[name].fieldNames()))

    def replace(name: str, df: DataFrame) -> None:
        df = df.withColumn("published_at", F.lit(when).cast("timestamp"))
        _replace_partition(df, f"{store_root}/{name}", "simulation_tag", tag)

    with ThreadPool(len(STORE_SCHEMAS)) as pool:
        ready = pool.map(inheritable_thread_target(spark)(compute), STORE_SCHEMAS)
        pool.starmap(inheritable_thread_target(spark)(replace), zip(STORE_SCHEMAS, ready))
    return when


def read_store(spark: SparkSession, store_root: str, table: str) -> DataFrame:
    """A store table with its declared schema, in the model's column order."""
    schema = store_schema(table)
    return spark.read.schema(schema).parquet(f"{store_root}/{table}").select(*schema.fieldNames())


def write_records_by_year(records: DataFrame, path: str, year: int | None = None) -> None:
    """Write records into one partition per ``source_year``.

    Only the years present in ``records`` are replaced, so rewriting one year's
    file leaves all other years unchanged.  Name the ``year`` to replace exactly
    that one, even by nothing.  No shuffle and no sort: each task writes its own
    rows with one open file for each year, so a large year is spread over many tasks.
    """
    rows = records.select(*RECORDS_SCHEMA.fieldNames())
    if year is None:
        _replace_partitions(rows, path, "source_year")
    else:
        _replace_partition(rows.where(F.col("source_year") == year), path, "source_year", year)


def read_records_by_year(spark: SparkSession, path: str, years: list[int] | None = None) -> DataFrame:
    """Read the year-partitioned records; a year filter prunes whole folders."""
    df = spark.read.schema(RECORDS_SCHEMA).parquet(path).select(*RECORDS_SCHEMA.fieldNames())
    if years is not None:
        df = df.where(F.col("source_year").isin(years))
    return df


def merge_into(records: DataFrame, stored: DataFrame | None, path: str) -> DataFrame:
    """Merge ``records`` into a ``stored`` table of current rows; returns the new one.

    It is written to ``path``, a new folder, so a run that fails leaves the stored table whole.
    """
    rows = records.select(*RECORDS_SCHEMA.fieldNames())
    current_records(rows if stored is None else stored.unionByName(rows)).write.parquet(path)
    return records.sparkSession.read.schema(RECORDS_SCHEMA).parquet(path)


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def start_history(records: DataFrame, rows_path: str, path: str) -> DataFrame:
    """Start a stored history: one row per record and year in ``rows_path``, their versions in ``path``."""
    write_records_by_year(yearly_rows(records), rows_path)
    return _written(record_versions(read_records_by_year(records.sparkSession, rows_path)), path)


def add_to_history(records: DataFrame, year: int, rows_path: str, versions: DataFrame, path: str) -> DataFrame:
    """Add one yearly file to a stored history; returns the new versions, written to ``path``.

    The file may be older than those already stored, or one of them.  Only records that stand
    in it get new versions; the others' are copied.  ``path`` is a new folder, so a run that
    fails leaves the old versions whole.
    """
    spark = records.sparkSession
    known = read_records_by_year(spark, rows_path, [year])
    year_rows = checkpointed(yearly_rows(known.unionByName(records.select(*known.columns))))
    write_records_by_year(year_rows, rows_path, year)
    touched = year_rows.select("record_id")
    # Rows that the filter rules out are copied without a join.
    may_be_touched = may_be_in(touched.select(F.xxhash64("record_id").alias("value")))(F.xxhash64("record_id"))
    rows = read_records_by_year(spark, rows_path).where(may_be_touched)
    renewed = record_versions(rows.join(touched, "record_id", "left_semi"))
    kept = versions.where(~may_be_touched).unionByName(versions.where(may_be_touched).join(touched, "record_id", "left_anti"))
    return _written(kept.unionByName(renewed), path)
