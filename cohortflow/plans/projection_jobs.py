"""What a repeal of mandatory minimums would change: hazards and ten-year projections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.operators import minimums, projection, survival
from cohortflow.plans import tables
from cohortflow.plans.duckdb_sql import HAZARD_CTE, SCHEDULE_CTE
from cohortflow.session import checkpointed


def repeal_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transitions table if people with a minimum were released like those of their class without one."""
    hist = checkpointed(survival.duration_histogram(tables.unlabelled_stays(spark, data_dir)))
    return survival.transitions_from_histogram(minimums.repeal_histogram(hist, tables.minimums(spark, data_dir)))


REPEAL_TRANSITIONS_SQL = f"""
WITH {HAZARD_CTE}, {SCHEDULE_CTE},
offenses AS (
  SELECT DISTINCT crime_type, string_split(crime_type, '|')[-1] AS class,
         crime_type IN (SELECT CRIME FROM offense_minimums WHERE MM > 0) AS bound
  FROM hist
),
pooled AS (SELECT o.class, h.d, sum(h.n) AS n FROM hist h JOIN offenses o USING (crime_type) WHERE NOT o.bound GROUP BY ALL),
pooled_haz AS (SELECT a.class, a.d, any_value(a.n) / sum(b.n) AS hazard FROM pooled a JOIN pooled b ON a.class = b.class AND b.d >= a.d GROUP BY ALL)
SELECT 'prison' AS compartment, 'release' AS outflow_to, CAST(hazard AS DOUBLE) AS total_population,
       d AS compartment_duration, crime_type
FROM haz JOIN offenses o USING (crime_type) WHERE NOT o.bound OR o.class NOT IN (SELECT class FROM pooled)
UNION ALL SELECT 'prison', 'release', CAST(p.hazard AS DOUBLE), p.d, o.crime_type FROM offenses o JOIN pooled_haz p USING (class) WHERE o.bound
UNION ALL SELECT s.compartment, s.outflow_to, s.total_population, s.compartment_duration, o.crime_type FROM offenses o, schedule s
"""


def project_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each offense's custody population for ten years, from its admissions, hazards and returns."""
    counts = checkpointed(projection.projection_counts(tables.unlabelled_stays(spark, data_dir)))
    return projection.project_population(counts, projection.served_histogram(counts))


def repeal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-year population of each offense with a minimum, with minimums kept and repealed."""
    counts = checkpointed(projection.projection_counts(tables.unlabelled_stays(spark, data_dir)))
    terms = tables.minimums(spark, data_dir)
    hist = projection.served_histogram(counts)
    bound = minimums.keep_with_minimum(counts, terms)

    def projected(served: DataFrame, name: str) -> DataFrame:
        people = projection.project_population(bound, minimums.keep_with_minimum(served, terms))
        return people.select("time_step", "crime_type", F.col("total_population").alias(name))

    kept = projected(hist, "baseline_population")
    return kept.join(projected(minimums.repeal_histogram(hist, terms), "repeal_population"), ["time_step", "crime_type"])
