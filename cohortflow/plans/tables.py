"""Loading the input tables of a data folder.

A data folder holds one Parquet table per name: ``custody_records``,
``offense_minimums`` and ``published_population``.  Jobs that need records only also take
the yearly CSV files, named by a path with ``{year}`` in it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from cohortflow.config import DEFAULT, ModelConfig
from cohortflow.operators.cleaning import clean_stays
from cohortflow.schemas import MINIMUMS_SCHEMA, PUBLISHED_POPULATION_SCHEMA
from cohortflow.sources.records import read_record_table, read_years, yearly_paths


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def records(spark: SparkSession, data_dir: str, years: Iterable[int] | None = None) -> DataFrame:
    if "{year}" in data_dir:
        return read_years(spark, yearly_paths(data_dir, years or range(DEFAULT.first_year, DEFAULT.last_year + 1)))
    return read_record_table(spark, table_path(data_dir, "custody_records"), years)


def model_records(spark: SparkSession, data_dir: str, cfg: ModelConfig = DEFAULT) -> DataFrame:
    """The yearly files a model run reads: ``cfg.first_year`` to ``cfg.last_year``."""
    return records(spark, data_dir, range(cfg.first_year, cfg.last_year + 1))


def stays(spark: SparkSession, data_dir: str, cfg: ModelConfig = DEFAULT) -> DataFrame:
    return clean_stays(records(spark, data_dir), cfg)


def unlabelled_stays(spark: SparkSession, data_dir: str, cfg: ModelConfig = DEFAULT) -> DataFrame:
    """The stays without ``record_id``, for jobs that only count them."""
    return clean_stays(records(spark, data_dir), cfg, labels=False)


def minimums(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(MINIMUMS_SCHEMA).parquet(table_path(data_dir, "offense_minimums"))


def published_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(PUBLISHED_POPULATION_SCHEMA).parquet(table_path(data_dir, "published_population"))
