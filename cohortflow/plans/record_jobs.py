"""Record-level jobs: each cleaning rule applied to every record of a data folder.

Every job takes ``(spark, data_dir)`` and returns a DataFrame; the constant
named ``<JOB>_SQL`` beside it states the same result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.config import DEFAULT
from cohortflow.functions.dates import month_index as month_index_of
from cohortflow.functions.dates import month_label as month_label_of
from cohortflow.functions.dates import stay_months as months_of
from cohortflow.functions.text import blank
from cohortflow.operators import cleaning, merging
from cohortflow.functions.charges import most_serious as most_serious_charge
from cohortflow.plans import tables
from cohortflow.plans.duckdb_sql import RECORDS_CTE, STAYS_CTE, date_sql
from cohortflow.schemas import CRIME_SLOTS, DATE_COLUMNS, RECORD_TEXT_COLUMNS, STAY_COLUMNS
from cohortflow.session import new_run_dir, unsorted_writes
from cohortflow.sources import stores


def first_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose two admission dates name the same day, with that day as start_date."""
    return cleaning.first_admissions(tables.records(spark, data_dir)).select("record_id", "source_year", "start_date")


FIRST_ADMISSIONS_SQL = f"WITH {RECORDS_CTE} SELECT record_id, source_year, d_orig AS start_date FROM rec WHERE d_orig = d_cur"


def drop_placeholder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose first charge is not the no-record placeholder."""
    kept = cleaning.drop_placeholder(tables.records(spark, data_dir))
    return kept.select("record_id", "source_year", blank(F.col("crime1")).alias("crime1"))


DROP_PLACEHOLDER_SQL = (
    "SELECT record_id, source_year, coalesce(crime1, '') AS crime1 FROM custody_records "
    "WHERE coalesce(crime1, '') <> 'NO CRIME RECORD AVAIL'"
)


def fallback_on_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conditional release text with NONE replaced by the earliest release value."""
    return cleaning.fallback_on_sentinel(tables.records(spark, data_dir)).select(
        "record_id", "source_year", "conditional_release"
    )


FALLBACK_ON_SENTINEL_SQL = f"WITH {RECORDS_CTE} SELECT record_id, source_year, cond AS conditional_release FROM rec"


def replace_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected release as a date, LIFE becoming the far-future date."""
    return cleaning.replace_sentinel(tables.records(spark, data_dir)).select("record_id", "source_year", "projected_release")


REPLACE_SENTINEL_SQL = (
    f"WITH {RECORDS_CTE} SELECT record_id, source_year, "
    f"CASE WHEN cond = 'LIFE' THEN DATE '2222-02-22' ELSE {date_sql('cond')} END AS projected_release FROM rec"
)


def resolve_end_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """End of stay: actual release date if it parses, else the projected date."""
    return cleaning.resolve_end_date(tables.records(spark, data_dir)).select("record_id", "source_year", "end_date")


RESOLVE_END_DATE_SQL = f"WITH {RECORDS_CTE} SELECT record_id, source_year, end_d AS end_date FROM rec_end"


def stay_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole days between admission and end of stay, zero and negative kept."""
    return cleaning.with_stay_days(tables.records(spark, data_dir)).select(
        "record_id", "source_year", "start_date", "end_date", "stay_days"
    )


STAY_DAYS_SQL = (
    f"WITH {RECORDS_CTE} SELECT record_id, source_year, d_orig AS start_date, end_d AS end_date, "
    "CAST(end_d - d_orig AS BIGINT) AS stay_days FROM rec_end"
)


def positive_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose stay lasts at least one day (no other filter)."""
    return cleaning.positive_stays(
        cleaning.with_stay_days(tables.records(spark, data_dir)).select(
            "record_id", "source_year", "start_date", "end_date", "stay_days"
        )
    )


POSITIVE_STAYS_SQL = f"SELECT * FROM ({STAY_DAYS_SQL}) WHERE stay_days >= 1"


def stay_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stay days of positive stays in model months of 365/12 days, rounded up."""
    return positive_stays(spark, data_dir).select(
        "record_id", "source_year", "stay_days", months_of(F.col("stay_days")).alias("stay_months")
    )


STAY_MONTHS_SQL = (
    f"SELECT record_id, source_year, stay_days, CAST(ceil(stay_days * 12 / 365.0) AS BIGINT) AS stay_months "
    f"FROM ({POSITIVE_STAYS_SQL})"
)


def most_serious(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most serious charge of every record: slot number, description and class."""
    chosen = most_serious_charge()
    return tables.records(spark, data_dir).select(
        "record_id",
        "source_year",
        chosen["slot"].cast("int").alias("slot"),
        chosen["crime"].alias("crime"),
        chosen["crime_class"].alias("crime_class"),
    )


MOST_SERIOUS_SQL = (
    f"WITH {RECORDS_CTE} SELECT record_id, source_year, CAST(slot AS INTEGER) AS slot, crime, crime_class FROM charged"
)


def offense_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offense keys of every filled charge slot, one row per record and slot."""
    slots = F.array(
        *[
            F.struct(F.lit(i).cast("int").alias("slot"), blank(F.col(c)).alias("crime"), blank(F.col(k)).alias("cls"))
            for i, c, k in CRIME_SLOTS
        ]
    )
    exploded = tables.records(spark, data_dir).select("record_id", "source_year", F.inline(slots))
    return exploded.where(F.col("crime") != "").select(
        "record_id", "source_year", "slot", F.concat("crime", F.lit(DEFAULT.key_separator), "cls").alias("offense_key")
    )


OFFENSE_KEY_SQL = " UNION ALL ".join(
    f"SELECT record_id, source_year, CAST({i} AS INTEGER) AS slot, coalesce(crime{i}, '') || '|' || coalesce(class{i}, '') "
    f"AS offense_key FROM custody_records WHERE coalesce(crime{i}, '') <> ''"
    for i in range(1, 5)
)


def month_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admission month of every record, January 2000 being 1."""
    return tables.records(spark, data_dir).select(
        "record_id", "source_year", month_index_of(cleaning.start_date(), DEFAULT.base_year).alias("time_step")
    )


MONTH_INDEX_SQL = (
    f"WITH {RECORDS_CTE} SELECT record_id, source_year, "
    "CAST(month(d_orig) + 12 * (year(d_orig) - 2000) AS BIGINT) AS time_step FROM rec"
)


def month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpadded month label such as 3/2018 of every record's admission."""
    return tables.records(spark, data_dir).select(
        "record_id", "source_year", month_label_of(cleaning.start_date()).alias("month_label")
    )


MONTH_LABEL_SQL = (
    f"WITH {RECORDS_CTE} SELECT record_id, source_year, "
    "CAST(month(d_orig) AS VARCHAR) || '/' || lpad(CAST(year(d_orig) AS VARCHAR), 4, '0') AS month_label FROM rec"
)


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight declared date columns of every record typed as dates."""
    return cleaning.parse_dates(tables.records(spark, data_dir), DATE_COLUMNS)


PARSE_DATES_SQL = "SELECT record_id, source_year, " + ", ".join(f"{date_sql(c)} AS {c}" for c in DATE_COLUMNS) + " FROM custody_records"


def select_stay_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record trimmed to the label, the file year and the fifteen working columns."""
    return cleaning.select_stay_columns(tables.records(spark, data_dir), STAY_COLUMNS)


SELECT_STAY_COLUMNS_SQL = (
    "SELECT record_id, source_year, " + ", ".join(f"coalesce({c}, '') AS {c}" for c in STAY_COLUMNS) + " FROM custody_records"
)


def clean_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per valid first admission with its end date, stay length and offense key."""
    return tables.stays(spark, data_dir)


CLEAN_STAYS_SQL = (
    f"WITH {STAYS_CTE} SELECT record_id, source_year, custody_status, start_date, end_date, stay_days, stay_months, "
    "crime_type FROM stays"
)


def filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after each cleaning stage, from raw rows to positive stays."""
    return cleaning.filter_funnel(tables.records(spark, data_dir))


_FUNNEL_FLAGS = (
    "CAST(count(*) AS BIGINT) AS n1, CAST(count(*) FILTER (WHERE d_orig = d_cur) AS BIGINT) AS n2, "
    "CAST(count(*) FILTER (WHERE d_orig = d_cur AND c1 <> 'NO CRIME RECORD AVAIL') AS BIGINT) AS n3, "
    "CAST(count(*) FILTER (WHERE d_orig = d_cur AND c1 <> 'NO CRIME RECORD AVAIL' AND end_d - d_orig >= 1) AS BIGINT) AS n4"
)

FILTER_FUNNEL_SQL = (
    f"WITH {RECORDS_CTE}, f AS (SELECT {_FUNNEL_FLAGS} FROM rec_end) "
    "SELECT 1::BIGINT AS step, 'raw' AS stage, n1 AS n FROM f UNION ALL "
    "SELECT 2::BIGINT, 'first_admission', n2 FROM f UNION ALL "
    "SELECT 3::BIGINT, 'crime_record', n3 FROM f UNION ALL "
    "SELECT 4::BIGINT, 'positive_stay', n4 FROM f"
)


def funnel_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning funnel for each yearly file."""
    return cleaning.funnel_by_year(tables.records(spark, data_dir))


FUNNEL_BY_YEAR_SQL = (
    f"WITH {RECORDS_CTE}, f AS (SELECT source_year, {_FUNNEL_FLAGS} FROM rec_end GROUP BY source_year) "
    "SELECT source_year, 1::BIGINT AS step, 'raw' AS stage, n1 AS n FROM f UNION ALL "
    "SELECT source_year, 2::BIGINT, 'first_admission', n2 FROM f UNION ALL "
    "SELECT source_year, 3::BIGINT, 'crime_record', n3 FROM f UNION ALL "
    "SELECT source_year, 4::BIGINT, 'positive_stay', n4 FROM f"
)


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record labels found in more than one row, with row, file and version counts."""
    return cleaning.duplicate_records(tables.records(spark, data_dir))


DUPLICATE_RECORDS_SQL = """
WITH v AS (SELECT *, count(*) AS copies FROM custody_records GROUP BY ALL)
SELECT record_id, CAST(sum(copies) AS BIGINT) AS n_rows, CAST(count(DISTINCT source_year) AS BIGINT) AS n_files,
       CAST(count(*) AS BIGINT) AS n_versions
FROM v GROUP BY record_id HAVING sum(copies) >= 2
"""


def quarantine_bad_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date fields that are neither blank, a date nor an allowed sentinel.

    The records are written once, partitioned by file year, with those fields blanked and
    listed beside them: later jobs can read the rest, and every loss stays visible.
    """
    path = f"{new_run_dir(spark, 'quarantine_bad_dates')}/validated_records"
    checked = cleaning.with_bad_dates(tables.records(spark, data_dir))
    with unsorted_writes(spark):
        checked.write.partitionBy("source_year").parquet(path)
    return spark.read.schema(checked.schema).parquet(path).select("record_id", "source_year", F.inline("bad_dates"))


QUARANTINE_BAD_DATES_SQL = " UNION ALL ".join(
    f"SELECT record_id, source_year, '{c}' AS column_name, {c} AS value FROM custody_records "
    f"WHERE coalesce({c}, '') <> '' AND {date_sql(c)} IS NULL"
    + (f" AND {c} NOT IN ('NONE', 'LIFE')" if c in ("earliestReleaseDate", "conditionalReleaseDate") else "")
    for c in cleaning.QUARANTINE_COLUMNS
)


def reentry_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of re-entry records per file year, to check the assumed recidivism rate."""
    return cleaning.reentry_rates(tables.records(spark, data_dir))


REENTRY_RATE_SQL = f"""
WITH {RECORDS_CTE}
SELECT source_year, CAST(count(*) AS BIGINT) AS n_records,
       CAST(count(*) FILTER (WHERE d_orig <> d_cur) AS BIGINT) AS n_reentries,
       CAST(count(*) FILTER (WHERE d_orig IS NULL OR d_cur IS NULL) AS BIGINT) AS n_undated,
       CASE WHEN count(*) FILTER (WHERE d_orig IS NOT NULL AND d_cur IS NOT NULL) > 0
            THEN CAST(count(*) FILTER (WHERE d_orig <> d_cur) AS DOUBLE)
                 / count(*) FILTER (WHERE d_orig IS NOT NULL AND d_cur IS NOT NULL) END AS reentry_share
FROM rec GROUP BY source_year
"""


def merge_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per person out of all yearly files, kept as a stored table.

    The files before the newest are merged and stored, then the newest one is merged into them.
    """
    folder, records = new_run_dir(spark, "merge_records"), tables.records(spark, data_dir)
    newest = records.agg(F.max("source_year")).first()[0]
    stored = stores.merge_into(records.where(F.col("source_year") < F.lit(newest)), None, f"{folder}/before")
    return stores.merge_into(records.where(F.col("source_year") == F.lit(newest)), stored, f"{folder}/current")


_CURRENT_TEXTS = ", ".join(f"coalesce({c}, '') AS {c}" for c in RECORD_TEXT_COLUMNS)

MERGE_RECORDS_SQL = f"""
SELECT record_id, source_year, {_CURRENT_TEXTS} FROM custody_records
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY source_year DESC, {date_sql('latestReleaseDate')} DESC NULLS LAST,
  {', '.join(f"coalesce({c}, '') DESC" for c in RECORD_TEXT_COLUMNS)}) = 1
"""


def projected_release_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far projected release dates lie from the actual ones in later files, per offense key."""
    return merging.projected_release_error(tables.records(spark, data_dir))


PROJECTED_RELEASE_ERROR_SQL = f"""
WITH {STAYS_CTE.replace("source_year, status AS", "source_year, d_latest, status AS")},
merged AS ({MERGE_RECORDS_SQL}),
errors AS (
  SELECT s.crime_type, {date_sql('m.latestReleaseDate')} - s.end_date AS days
  FROM stays s JOIN merged m ON s.record_id = m.record_id AND m.source_year > s.source_year
  WHERE s.custody_status = 'IN CUSTODY' AND s.d_latest IS NULL AND s.end_date <> DATE '2222-02-22'
)
SELECT crime_type, count(*) AS n, count(*) FILTER (days < 0) AS n_early, count(*) FILTER (days > 0) AS n_late,
       avg(days) AS mean_error_days
FROM errors WHERE days IS NOT NULL GROUP BY crime_type
"""
