"""People who appear in several yearly files: their current rows, and how projections turned out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.config import DEFAULT, ModelConfig
from cohortflow.filters import may_repeat
from cohortflow.functions.dates import date_literal, parse_date
from cohortflow.functions.text import blank
from cohortflow.operators.cleaning import clean_stays
from cohortflow.schemas import RECORD_COLUMNS


def _release_date() -> Column:
    return parse_date(F.col("latestReleaseDate"))


def greatest_rows(records: DataFrame, *keys: str) -> DataFrame:
    """One whole row for each value of ``keys``: the latest file year's, then the latest release
    date's, then the greatest by the text of its columns.

    Rows are compared as structs, so values of different rows never mix.  Only rows that may
    share their keys are compared and shuffled, and tasks combine copies before that.
    """
    rows = records.select(*[c if c == "source_year" else blank(F.col(c)).alias(c) for c in RECORD_COLUMNS])
    several = may_repeat(rows, *keys)
    row = F.struct("source_year", _release_date().alias("released"), *[c for c in RECORD_COLUMNS if c != "source_year"])
    compared = rows.where(several).groupBy(*[F.col(k).alias(f"key{i}") for i, k in enumerate(keys)]).agg(F.max(row).alias("row"))
    return rows.where(~several).unionByName(compared.select(*[f"row.{c}" for c in RECORD_COLUMNS]))


def current_records(records: DataFrame) -> DataFrame:
    """The current row of each ``record_id``.  Merging merged rows again changes nothing."""
    return greatest_rows(records, "record_id")


def projected_release_error(records: DataFrame, cfg: ModelConfig = DEFAULT) -> DataFrame:
    """Per offense key, the days between projected releases and the actual ones in later files.

    Only people in custody without a release date count, and no life sentences.
    ``error_days`` is negative for a release before its projection.
    """
    waiting = records.where((F.col("custodyStatus") == cfg.in_custody_status) & _release_date().isNull())
    projected = clean_stays(waiting, cfg).where(F.col("end_date") != date_literal(cfg.far_future)).select(
        blank(F.col("record_id")).alias("record_id"), F.col("source_year").alias("file_year"), "end_date", "crime_type"
    )
    # The current row's year and release date don't need the rest of the row.
    newest = F.max(F.struct("source_year", _release_date().alias("released")))
    current = records.groupBy(blank(F.col("record_id")).alias("record_id")).agg(newest.alias("newest")).select("record_id", "newest.*")
    released = projected.join(current.where("released is not null"), "record_id").where("source_year > file_year")
    return (
        released.select("crime_type", F.datediff("released", "end_date").alias("error_days"))
        .groupBy("crime_type")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("error_days") < 0).alias("n_early"),
            F.count_if(F.col("error_days") > 0).alias("n_late"),
            F.avg("error_days").alias("mean_error_days"),
        )
    )
