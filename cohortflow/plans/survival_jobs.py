"""Release-hazard jobs over the stays of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.operators import stock, survival, tables as shaping
from cohortflow.plans import tables
from cohortflow.plans.duckdb_sql import HAZARD_CTE, SCHEDULE_CTE, STAYS_CTE
from cohortflow.session import checkpointed


def _hist(spark: SparkSession, data_dir: str) -> DataFrame:
    return survival.duration_histogram(tables.unlabelled_stays(spark, data_dir))


def cap_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stay months clipped at 360; nothing dropped."""
    return survival.cap_duration(tables.stays(spark, data_dir)).select(
        "record_id", "source_year", "crime_type", "compartment_duration"
    )


CAP_DURATION_SQL = (
    f"WITH {STAYS_CTE} SELECT record_id, source_year, crime_type, "
    "CAST(least(stay_months, 360) AS BIGINT) AS compartment_duration FROM stays"
)


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exits per offense key and capped duration."""
    return _hist(spark, data_dir)


DURATION_HISTOGRAM_SQL = f"WITH {HAZARD_CTE} SELECT crime_type, d AS compartment_duration, CAST(n AS BIGINT) AS n FROM hist"


def cumulative_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of exits per key by ascending capped duration."""
    return survival.cumulative_exits(_hist(spark, data_dir))


CUMULATIVE_EXITS_SQL = (
    f"WITH {STAYS_CTE}, c AS (SELECT crime_type, CAST(least(stay_months, 360) AS BIGINT) AS d FROM stays) "
    "SELECT a.crime_type, a.d AS compartment_duration, CAST(count(*) AS BIGINT) AS exits_so_far "
    "FROM (SELECT DISTINCT crime_type, d FROM c) a JOIN c b ON a.crime_type = b.crime_type AND b.d <= a.d "
    "GROUP BY a.crime_type, a.d"
)


def at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """People still inside on reaching each capped duration, per key."""
    return survival.at_risk(_hist(spark, data_dir))


AT_RISK_SQL = f"WITH {HAZARD_CTE} SELECT crime_type, d AS compartment_duration, at_risk FROM haz"


def hazard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly release hazard per key: exits over those still inside."""
    return survival.hazard(_hist(spark, data_dir))


HAZARD_SQL = f"WITH {HAZARD_CTE} SELECT crime_type, d AS compartment_duration, exits, at_risk, hazard FROM haz"


def release_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each key's whole cohort released at each capped duration."""
    return survival.release_share(_hist(spark, data_dir))


RELEASE_SHARE_SQL = (
    f"WITH {HAZARD_CTE} SELECT crime_type, d AS compartment_duration, CAST(exits AS DOUBLE) / cohort AS share FROM haz"
)


def survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraction of each key's cohort still inside after each capped duration."""
    return survival.survival_curve(_hist(spark, data_dir))


SURVIVAL_CURVE_SQL = (
    f"WITH {HAZARD_CTE} SELECT crime_type, d AS compartment_duration, "
    "CAST(cohort - cum AS DOUBLE) / cohort AS remaining FROM haz"
)


def release_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prison to release hazards per key and capped month, in the transition schema."""
    return survival.release_transitions_from_histogram(_hist(spark, data_dir))


RELEASE_TRANSITIONS_SQL = (
    f"WITH {HAZARD_CTE} SELECT 'prison' AS compartment, 'release' AS outflow_to, hazard AS total_population, "
    "d AS compartment_duration, crime_type FROM haz"
)


def expand_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five post-release rows for every offense key of the stays."""
    return survival.expand_per_key(stock.distinct_keys(tables.unlabelled_stays(spark, data_dir)))


EXPAND_PER_KEY_SQL = (
    f"WITH {STAYS_CTE}, {SCHEDULE_CTE} SELECT s.compartment, s.outflow_to, s.total_population, "
    "s.compartment_duration, k.crime_type FROM (SELECT DISTINCT crime_type FROM stays) k, schedule s"
)


def transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly release hazards plus the fixed post-release recidivism rows."""
    return survival.transitions_from_histogram(_hist(spark, data_dir))


TRANSITIONS_SQL = (
    f"WITH {HAZARD_CTE}, {SCHEDULE_CTE} SELECT 'prison' AS compartment, 'release' AS outflow_to, "
    "hazard AS total_population, d AS compartment_duration, crime_type FROM haz UNION ALL "
    "SELECT s.compartment, s.outflow_to, s.total_population, s.compartment_duration, k.crime_type "
    "FROM (SELECT DISTINCT crime_type FROM stays) k, schedule s"
)


def absorbing_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release hazards plus one absorbing release to release row per key."""
    return survival.absorbing_transitions_from_histogram(_hist(spark, data_dir))


ABSORBING_TRANSITIONS_SQL = (
    f"WITH {HAZARD_CTE} SELECT 'prison' AS compartment, 'release' AS outflow_to, hazard AS total_population, "
    "d AS compartment_duration, crime_type FROM haz UNION ALL "
    "SELECT 'release', 'release', 1.0::DOUBLE, 1::BIGINT, crime_type FROM (SELECT DISTINCT crime_type FROM haz)"
)


def daily_hazards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release hazards by day served per key over all yearly files, capped at 10,950 days."""
    return survival.daily_hazards(tables.unlabelled_stays(spark, data_dir))


def daily_hazards_sql(where: str = "TRUE") -> str:
    """Daily hazards of the stays passing ``where``, as cohort minus cumulative exits."""
    return (
        f"WITH {STAYS_CTE}, c AS (SELECT crime_type, CAST(least(stay_days, 10950) AS BIGINT) AS d FROM stays WHERE {where}), "
        "h AS (SELECT crime_type, d, count(*) AS n FROM c GROUP BY crime_type, d), "
        "l AS (SELECT *, sum(n) OVER (PARTITION BY crime_type) AS cohort, sum(n) OVER (PARTITION BY crime_type ORDER BY d "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum FROM h) "
        "SELECT d AS LOS, CAST(n AS DOUBLE) / CAST(cohort - cum + n AS DOUBLE) AS transition, crime_type AS CRIME FROM l"
    )


DAILY_HAZARDS_SQL = daily_hazards_sql()


def to_model_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily hazards renamed into the model's transition schema."""
    return shaping.daily_to_transition_schema(daily_hazards(spark, data_dir))


TO_MODEL_SCHEMA_SQL = (
    f"SELECT 'prison' AS compartment, 'release' AS outflow_to, transition AS total_population, "
    f"LOS AS compartment_duration, CRIME AS crime_type FROM ({DAILY_HAZARDS_SQL})"
)


def order_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hazard rows from the most to the least frequent key, each block by ascending duration."""
    hist = checkpointed(_hist(spark, data_dir))
    cohorts = hist.groupBy("crime_type").agg(F.sum("n").alias("n"))
    return shaping.order_by_frequency(survival.release_transitions_from_histogram(hist), cohorts)


ORDER_BY_FREQUENCY_SQL = (
    f"WITH {HAZARD_CTE} SELECT 'prison' AS compartment, 'release' AS outflow_to, hazard AS total_population, "
    "d AS compartment_duration, crime_type, "
    "CAST(row_number() OVER (ORDER BY cohort DESC, crime_type ASC, d ASC) AS BIGINT) AS position FROM haz"
)


def median_months_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of capped months served per offense key, read off the release life table."""
    return survival.duration_quartiles(_hist(spark, data_dir))


MEDIAN_MONTHS_SERVED_SQL = f"""
WITH {HAZARD_CTE}
SELECT crime_type, CAST(max(cohort) AS BIGINT) AS cohort,
       CAST(min(d) FILTER (WHERE 4 * cum >= cohort) AS BIGINT) AS p25_months,
       CAST(min(d) FILTER (WHERE 2 * cum >= cohort) AS BIGINT) AS median_months,
       CAST(min(d) FILTER (WHERE 4 * cum >= 3 * cohort) AS BIGINT) AS p75_months
FROM haz GROUP BY crime_type
"""
