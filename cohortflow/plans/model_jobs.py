"""End-to-end jobs: the model input tables, their checks, one-year variants and file outputs.

The full job reads the records once.  :func:`cohort_summary` folds cleaning,
classification and all counting into one grouping-sets aggregate whose output
is bounded by months x keys + keys x cap; that summary is written once to the
run folder (cutting the lineage, so a lost executor never re-scans the records)
and every model table, check and funnel row is derived from it.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.config import DEFAULT, ModelConfig
from cohortflow.operators import checks, cleaning, flows, stock, summary, survival
from cohortflow.operators import tables as shaping
from cohortflow.plans import tables
from cohortflow.plans.flow_jobs import FILL_GAPS_SQL, RAW_OUTFLOWS_SQL
from cohortflow.plans.duckdb_sql import HAZARD_CTE, SCHEDULE_CTE, STAYS_CTE
from cohortflow.plans.survival_jobs import daily_hazards_sql
from cohortflow.schemas import DAILY_HAZARDS_SCHEMA, OUTFLOWS_SCHEMA, RAW_OUTFLOWS_SCHEMA
from cohortflow.session import checkpointed, new_run_dir, output_root
from cohortflow.sources import files, stores

log = logging.getLogger(__name__)


@dataclass
class ModelRun:
    """The tables of one model run, all derived from one summary."""

    summary: DataFrame
    outflows: DataFrame
    transitions: DataFrame
    population: DataFrame

    def funnel(self) -> DataFrame:
        return summary.funnel(self.summary)

    def checks(self, cfg: ModelConfig = DEFAULT) -> DataFrame:
        return checks.check_model_inputs(
            self.outflows,
            self.transitions,
            self.population,
            summary.key_counts(self.summary).select("crime_type", "n"),
            summary.stay_total(self.summary),
            cfg,
        )

    def tables(self) -> dict[str, DataFrame]:
        return {"outflows": self.outflows, "transitions": self.transitions, "total_population": self.population}

    def stacked(self) -> DataFrame:
        return shaping.stack_model_inputs(self.outflows, self.transitions, self.population)


def summarise(records: DataFrame, run_dir: str, cfg: ModelConfig = DEFAULT, by_days: bool = False) -> DataFrame:
    """Compute the one-pass summary, write it to ``run_dir`` and read it back."""
    path = f"{run_dir}/summary"
    summary.cohort_summary(records, cfg, by_days).write.mode("errorifexists").parquet(path)
    return records.sparkSession.read.parquet(path)


def model_tables(summ: DataFrame, cfg: ModelConfig = DEFAULT, absorbing: bool = False) -> ModelRun:
    """The three model tables from a summary.

    The standard run fills gaps and scales outflows and adds the post-release
    rows; the absorbing variant keeps plain monthly counts and adds one
    ``release -> release`` row per key instead.
    """
    counts = summary.admission_counts(summ)
    hist = summary.duration_counts(summ)
    if absorbing:
        outflows = flows.plain_outflows(counts)
        transitions = survival.absorbing_transitions_from_histogram(hist)
    else:
        outflows = flows.outflows_from_counts(counts, cfg)
        transitions = survival.transitions_from_histogram(hist, cfg)
    population = stock.population_from_counts(summary.custody_counts(summ), cfg)
    return ModelRun(summ, outflows, transitions, population)


def save_raw_outflows_in_model_schema(counts: DataFrame, run_dir: str) -> DataFrame:
    """Write monthly counts in the raw saved form, read them back with the declared
    schema, and write them again in the model's outflow schema; returns that table."""
    spark = counts.sparkSession
    saved = files.write_csv(flows.raw_outflows(counts), f"{run_dir}/raw_outflows.csv")
    reloaded = files.read_csv(spark, saved, RAW_OUTFLOWS_SCHEMA)
    reshaped = shaping.to_model_schema(
        reloaded,
        {"moBin": "total_population", "moNo": "time_step", "crime": "crime_type"},
        {"compartment": "pre-trial", "outflow_to": "prison"},
        ["compartment", "outflow_to", "total_population", "time_step", "crime_type"],
    ).withColumn("total_population", F.col("total_population").cast("double"))
    out = files.write_csv(reshaped, f"{run_dir}/outflows_model.csv")
    return files.read_csv(spark, out, OUTFLOWS_SCHEMA)


def run_model_inputs(
    records: DataFrame,
    run_dir: str,
    cfg: ModelConfig = DEFAULT,
    absorbing: bool = False,
    save: bool = False,
    run_id: str | None = None,
    publish_root: str | None = None,
) -> ModelRun:
    """The whole batch job over already loaded records.

    Reports the cleaning funnel, validates the tables (refusing to go on when a
    check fails), and publishes under ``cfg.simulation_tag`` when
    ``publish_root`` is given.  With ``save`` the standard run writes unscaled
    filled outflows, transitions and population as files suffixed with
    ``run_id`` (never overwritten); the absorbing run writes the raw monthly
    outflows, reads them back and rewrites them in the model schema.
    """
    run = model_tables(summarise(records, run_dir, cfg), cfg, absorbing)
    # The three tables are bounded by keys x cap and feed the checks, the saved
    # files, the store and the result, so they are written once.
    run = ModelRun(run.summary, *map(checkpointed, (run.outflows, run.transitions, run.population)))
    for row in run.funnel().orderBy("step").collect():  # four rows
        log.info("funnel %s %s: %s", row["step"], row["stage"], row["n"])
    checks.check_schemas(run.outflows, run.transitions, run.population)
    if not absorbing:
        checks.assert_valid(run.checks(cfg))
    if save and absorbing:
        save_raw_outflows_in_model_schema(summary.admission_counts(run.summary), run_dir)
    elif save:
        version = run_id or str(int(time.time()))
        unscaled = flows.outflows_from_counts(summary.admission_counts(run.summary), cfg, scaled=False)
        files.write_versioned(unscaled, run_dir, "outflows", version)
        files.write_versioned(run.transitions, run_dir, "transitions", version)
        files.write_versioned(run.population, run_dir, "total_population", version)
    if publish_root is not None:
        stores.publish_model_inputs(run.tables(), publish_root, cfg.simulation_tag)
    return run


def model_inputs(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Read all yearly files, clean once, build, check and publish the three model tables.

    They replace the run tag in the store ``published`` under the session's output folder.
    With a ``run_id`` they are also saved as files in the run's folder; a second run with
    the same one fails.
    """
    run_dir = f"{output_root(spark)}/model_inputs/{run_id}" if run_id else new_run_dir(spark, "model_inputs")
    records = tables.model_records(spark, data_dir)
    return run_model_inputs(
        records, run_dir, save=run_id is not None, run_id=run_id, publish_root=f"{output_root(spark)}/published"
    ).stacked()


def recalibrated_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model tables with the recidivism rate measured from the records, saved as files."""
    records = tables.model_records(spark, data_dir)
    rate = cleaning.measured_reentry_rate(records)
    cfg = DEFAULT if rate is None else replace(DEFAULT, recidivism_rate=rate)
    return run_model_inputs(records, new_run_dir(spark, "recalibrated_model_inputs"), cfg, save=True).stacked()


_STACK_PARTS_SQL = f"""
WITH {HAZARD_CTE}, {SCHEDULE_CTE},
counts AS (SELECT time_step, crime_type, CAST(count(*) AS BIGINT) AS n FROM stays GROUP BY time_step, crime_type),
bounds AS (SELECT min(time_step) AS lo, max(time_step) AS hi FROM stays),
gap_steps AS (
  SELECT CAST(g.s AS BIGINT) AS time_step FROM bounds, generate_series(bounds.lo, bounds.hi - 1) AS g(s)
  WHERE bounds.lo IS NOT NULL AND g.s NOT IN (SELECT time_step FROM stays)
),
fill_label AS (SELECT max(crime_type) AS crime_type FROM stays WHERE time_step = (SELECT hi FROM bounds)),
pop AS (
  SELECT crime_type, CAST(count(*) AS BIGINT) AS n FROM stays WHERE custody_status = 'IN CUSTODY' GROUP BY crime_type
)"""

_POPULATION_PART_SQL = (
    "SELECT 'total_population', 'prison', NULL, CAST(n AS DOUBLE), CAST(254 AS BIGINT), NULL, crime_type FROM pop"
)

MODEL_INPUTS_SQL = f"""{_STACK_PARTS_SQL}
SELECT 'outflows' AS table_name, 'pre-trial' AS compartment, 'prison' AS outflow_to,
       CAST(n AS DOUBLE) * (1.0::DOUBLE - 0.43::DOUBLE) AS total_population, time_step,
       CAST(NULL AS BIGINT) AS compartment_duration, crime_type FROM counts
UNION ALL SELECT 'outflows', 'pre-trial', 'prison', 0.0, g.time_step, NULL, f.crime_type FROM gap_steps g, fill_label f
UNION ALL SELECT 'transitions', 'prison', 'release', hazard, NULL, d, crime_type FROM haz
UNION ALL SELECT 'transitions', s.compartment, s.outflow_to, s.total_population, NULL, s.compartment_duration, k.crime_type
  FROM (SELECT DISTINCT crime_type FROM stays) k, schedule s
UNION ALL {_POPULATION_PART_SQL}
"""


def absorbing_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variant job: plain monthly counts, hazards with an absorbing release state, population."""
    run_dir = new_run_dir(spark, "absorbing_model_inputs")
    return run_model_inputs(tables.model_records(spark, data_dir), run_dir, absorbing=True).stacked()


ABSORBING_MODEL_INPUTS_SQL = f"""{_STACK_PARTS_SQL}
SELECT 'outflows' AS table_name, 'pre-trial' AS compartment, 'prison' AS outflow_to,
       CAST(n AS DOUBLE) AS total_population, time_step, CAST(NULL AS BIGINT) AS compartment_duration, crime_type FROM counts
UNION ALL SELECT 'transitions', 'prison', 'release', hazard, NULL, d, crime_type FROM haz
UNION ALL SELECT 'transitions', 'release', 'release', 1.0, NULL, 1, crime_type FROM (SELECT DISTINCT crime_type FROM stays)
UNION ALL {_POPULATION_PART_SQL}
"""


def check_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validation checks of the three model tables, violations per check."""
    run_dir = new_run_dir(spark, "check_model_inputs")
    return model_tables(summarise(tables.model_records(spark, data_dir), run_dir)).checks()


CHECK_MODEL_INPUTS_SQL = """
SELECT * FROM (VALUES ('hazard_range', 0::BIGINT), ('last_hazard_one', 0::BIGINT), ('post_release_rows', 0::BIGINT),
  ('outflow_total', 0::BIGINT), ('population_cohort', 0::BIGINT), ('null_fields', 0::BIGINT)) AS t("check", violations)
"""


# ---------------------------------------------------------------- one-year jobs

YEAR = 2018


def year_summary(spark: SparkSession, data_dir: str, run_dir: str, year: int = YEAR) -> DataFrame:
    """One-pass summary of one yearly file with durations in days."""
    return summarise(tables.records(spark, data_dir, [year]), run_dir, by_days=True)


def year_daily_hazards_to(spark: SparkSession, data_dir: str, out_path: str, run_dir: str, year: int = YEAR) -> DataFrame:
    """Daily hazards of one yearly file written to ``out_path`` (replaced), read back."""
    summ = year_summary(spark, data_dir, run_dir, year)
    hazards = survival.daily_hazards_from_histogram(summary.duration_counts(summ, "LOS"))
    files.write_csv(hazards, out_path)
    return files.read_csv(spark, out_path, DAILY_HAZARDS_SCHEMA)


def year_daily_hazards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hazards-only one-year job: daily release hazards of the 2018 file, written to a fixed path."""
    run_dir = new_run_dir(spark, "year_daily_hazards")
    return year_daily_hazards_to(spark, data_dir, f"{output_root(spark)}/year_daily_hazards/daily_hazards.csv", run_dir)


YEAR_DAILY_HAZARDS_SQL = daily_hazards_sql(f"source_year = {YEAR}")


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2018 daily hazards written to a fixed CSV path and read back."""
    run_dir = new_run_dir(spark, "write_csv")
    return year_daily_hazards_to(spark, data_dir, f"{output_root(spark)}/write_csv/daily_hazards.csv", run_dir)


WRITE_CSV_SQL = YEAR_DAILY_HAZARDS_SQL


def _run_id(run_id: str | None) -> str:
    return run_id or str(time.time_ns())


def year_daily_outflows_hazards(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """One-year job: monthly admissions (versioned file) and daily hazards (fixed file) of 2018."""
    root = f"{output_root(spark)}/year_daily_outflows_hazards"
    run_dir = new_run_dir(spark, "year_daily_outflows_hazards")
    summ = year_summary(spark, data_dir, run_dir)
    raw = flows.raw_outflows(summary.admission_counts(summ))
    raw_path = files.write_versioned(raw, root, "raw_outflows", _run_id(run_id))
    hazards = survival.daily_hazards_from_histogram(summary.duration_counts(summ, "LOS"))
    hazards_path = files.write_csv(hazards, f"{root}/daily_hazards.csv")
    raw_back = files.read_csv(spark, raw_path, RAW_OUTFLOWS_SCHEMA)
    hazards_back = files.read_csv(spark, hazards_path, DAILY_HAZARDS_SCHEMA)
    return (
        raw_back.select(F.lit("raw_outflows").alias("table_name"), "moNo", F.col("crime").alias("crime_type"), "moBin")
        .unionByName(
            hazards_back.select(F.lit("daily_hazards").alias("table_name"), F.col("CRIME").alias("crime_type"), "LOS", "transition"),
            allowMissingColumns=True,
        )
        .select("table_name", "moNo", "crime_type", "moBin", "LOS", "transition")
    )


YEAR_DAILY_OUTFLOWS_HAZARDS_SQL = f"""
WITH {STAYS_CTE},
y AS (SELECT * FROM stays WHERE source_year = {YEAR}),
c AS (SELECT crime_type, CAST(least(stay_days, 10950) AS BIGINT) AS d FROM y),
h AS (SELECT crime_type, d, count(*) AS n FROM c GROUP BY crime_type, d),
l AS (
  SELECT *, sum(n) OVER (PARTITION BY crime_type) AS cohort,
         sum(n) OVER (PARTITION BY crime_type ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM h
)
SELECT 'raw_outflows' AS table_name, time_step AS moNo, crime_type, CAST(count(*) AS BIGINT) AS moBin,
       CAST(NULL AS BIGINT) AS LOS, CAST(NULL AS DOUBLE) AS transition
FROM y GROUP BY time_step, crime_type
UNION ALL
SELECT 'daily_hazards', NULL, crime_type, NULL, d, CAST(n AS DOUBLE) / CAST(cohort - cum + n AS DOUBLE) FROM l
"""


# ---------------------------------------------------------------- file round trips


def write_versioned(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Unscaled filled outflows written under a name with ``run_id``, read back.

    A second run with the same ``run_id`` fails and leaves the first file as it is.
    """
    unscaled = flows.outflows(tables.unlabelled_stays(spark, data_dir), scaled=False)
    path = files.write_versioned(unscaled, f"{output_root(spark)}/write_versioned", "outflows", _run_id(run_id))
    return files.read_csv(spark, path, OUTFLOWS_SCHEMA)


WRITE_VERSIONED_SQL = (
    f"SELECT 'pre-trial' AS compartment, 'prison' AS outflow_to, CAST(total_population AS DOUBLE) AS total_population, "
    f"time_step, crime_type FROM ({FILL_GAPS_SQL})"
)


def reshape_saved_outflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw monthly outflows saved, read back with a declared schema and rewritten in the model schema."""
    run_dir = new_run_dir(spark, "reshape_saved_outflows")
    return save_raw_outflows_in_model_schema(flows.admissions_by_step(tables.unlabelled_stays(spark, data_dir)), run_dir)


RESHAPE_SAVED_OUTFLOWS_SQL = (
    f"SELECT 'pre-trial' AS compartment, 'prison' AS outflow_to, CAST(moBin AS DOUBLE) AS total_population, "
    f"moNo AS time_step, crime AS crime_type FROM ({RAW_OUTFLOWS_SQL})"
)


def partition_records_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """All records stored with one partition per file year, read back."""
    path = f"{new_run_dir(spark, 'partition_records_by_year')}/records"
    stores.write_records_by_year(tables.records(spark, data_dir), path)
    return stores.read_records_by_year(spark, path)


PARTITION_RECORDS_BY_YEAR_SQL = "SELECT * FROM custody_records"


def publish_population(spark: SparkSession, data_dir: str, store_root: str) -> DataFrame:
    """Build a run's three model tables and publish them under the run tag into
    ``store_root``, replacing only that tag; returns the population store."""
    run_dir = new_run_dir(spark, "publish_model_inputs")
    run_model_inputs(tables.model_records(spark, data_dir), run_dir, publish_root=store_root)
    return stores.read_store(spark, store_root, "total_population")
