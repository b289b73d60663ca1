"""Admission-flow jobs over the stays of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortflow.operators import flows
from cohortflow.plans import tables
from cohortflow.plans.duckdb_sql import COUNTS_CTE, STAYS_CTE
from cohortflow.session import checkpointed


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts, checkpointed: the gap-filling jobs read them several times
    (rows, bounds, observed months), and the table is bounded by months x keys,
    so materialising it once beats scanning the records once per use."""
    return checkpointed(flows.admissions_by_step(tables.unlabelled_stays(spark, data_dir)))


def admissions_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions per month and offense key, observed pairs only."""
    return _counts(spark, data_dir)


ADMISSIONS_BY_STEP_SQL = f"WITH {COUNTS_CTE} SELECT time_step, crime_type, n FROM counts"


def raw_outflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unfilled, unscaled monthly admissions in the saved raw form."""
    return flows.raw_outflows(_counts(spark, data_dir))


RAW_OUTFLOWS_SQL = f"WITH {COUNTS_CTE} SELECT time_step AS moNo, crime_type AS crime, n AS moBin FROM counts"


def step_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last admission month over all stays."""
    return flows.step_bounds(_counts(spark, data_dir))


STEP_BOUNDS_SQL = f"WITH {COUNTS_CTE} SELECT CAST(lo AS BIGINT) AS min_step, CAST(hi AS BIGINT) AS max_step FROM bounds"


def missing_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in the observed range in which no offense has any admission."""
    return flows.missing_steps(_counts(spark, data_dir))


MISSING_STEPS_SQL = f"WITH {COUNTS_CTE} SELECT time_step FROM gap_steps"


def union_with_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts plus one unlabelled zero row per missing month."""
    return flows.union_with_missing(_counts(spark, data_dir))


UNION_WITH_MISSING_SQL = (
    f"WITH {COUNTS_CTE} SELECT time_step, crime_type, n AS total_population FROM counts "
    "UNION ALL SELECT time_step, CAST(NULL AS VARCHAR), CAST(0 AS BIGINT) FROM gap_steps"
)


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label of each missing month: the greatest key of the latest month."""
    return flows.forward_fill(_counts(spark, data_dir))


FORWARD_FILL_SQL = f"WITH {COUNTS_CTE} SELECT g.time_step, f.crime_type FROM gap_steps g, fill_label f"


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts with one zero row for every month where nobody was admitted."""
    return flows.fill_gaps(_counts(spark, data_dir))


FILL_GAPS_SQL = (
    f"WITH {COUNTS_CTE} SELECT time_step, crime_type, n AS total_population FROM counts "
    "UNION ALL SELECT g.time_step, f.crime_type, CAST(0 AS BIGINT) FROM gap_steps g, fill_label f"
)


def scale_outflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed monthly admissions times 1 - 0.43, unrounded."""
    return flows.scale_outflows(_counts(spark, data_dir))


SCALE_OUTFLOWS_SQL = (
    f"WITH {COUNTS_CTE} SELECT time_step, crime_type, CAST(n AS DOUBLE) * (1.0::DOUBLE - 0.43::DOUBLE) "
    "AS total_population FROM counts"
)


def outflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's monthly admissions, gaps filled, scaled by the recidivism rate."""
    return flows.outflows_from_counts(_counts(spark, data_dir))


OUTFLOWS_SQL = (
    f"WITH {COUNTS_CTE} SELECT 'pre-trial' AS compartment, 'prison' AS outflow_to, "
    "CAST(n AS DOUBLE) * (1.0::DOUBLE - 0.43::DOUBLE) AS total_population, time_step, crime_type FROM counts "
    "UNION ALL SELECT 'pre-trial', 'prison', 0.0::DOUBLE, g.time_step, f.crime_type FROM gap_steps g, fill_label f"
)


def admissions_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions per year and class of the most serious charge, with each class's yearly share."""
    return flows.admissions_by_class(tables.unlabelled_stays(spark, data_dir))


ADMISSIONS_BY_CLASS_SQL = f"""
WITH {STAYS_CTE},
c AS (
  SELECT CAST(year(start_date) AS INTEGER) AS admission_year,
         split_part(crime_type, '|', len(string_split(crime_type, '|'))) AS crime_class,
         CAST(count(*) AS BIGINT) AS n
  FROM stays GROUP BY 1, 2
)
SELECT admission_year, crime_class, n, CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY admission_year) AS share FROM c
"""
