"""Stores, checks and minimum terms on small cases worked out by hand."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cohortflow.operators import checks, minimums
from cohortflow.plans import model_jobs, stock_jobs, survival_jobs, tables
from cohortflow.schemas import OUTFLOWS_SCHEMA, POPULATION_SCHEMA, TRANSITIONS_SCHEMA
from cohortflow.sources import stores
from cohortflow.streaming import jobs


def _model_tables(spark, people):
    return {
        "outflows": spark.createDataFrame([], OUTFLOWS_SCHEMA),
        "transitions": spark.createDataFrame([], TRANSITIONS_SCHEMA),
        "total_population": spark.createDataFrame([("prison", n, 254, k) for k, n in people], POPULATION_SCHEMA),
    }


def test_an_empty_table_replaces_only_its_tag(spark, tmp_path):
    root = str(tmp_path / "store")
    for tag in ("A", "B: 1/2"):
        stores.publish_model_inputs(_model_tables(spark, [("X|A", 3), ("Y|B", 4)]), root, tag)
    stores.publish_model_inputs(_model_tables(spark, []), root, "A")
    rows = stores.read_store(spark, root, "total_population").collect()
    assert sorted((r.simulation_tag, r.crime_type) for r in rows) == [("B: 1/2", "X|A"), ("B: 1/2", "Y|B")]


def test_published_at_is_an_instant(spark, tmp_path):
    root, when = str(tmp_path / "store"), dt.datetime(2024, 7, 1, 12, tzinfo=dt.timezone.utc)
    stores.publish_model_inputs(_model_tables(spark, [("X|A", 3)]), root, "A", when)
    found = stores.read_store(spark, root, "total_population").select(F.unix_timestamp("published_at")).first()[0]
    assert found == when.timestamp()


def test_a_named_year_can_become_empty(spark, small_dir, tmp_path):
    path = str(tmp_path / "records")
    rows = tables.records(spark, small_dir, [2004, 2005])
    stores.write_records_by_year(rows, path)
    stores.write_records_by_year(rows.limit(0), path, year=2004)
    left = stores.read_records_by_year(spark, path)
    assert left.count() == rows.where("source_year = 2005").count() == left.where("source_year = 2005").count()


@pytest.mark.parametrize("missing", [0, 1])
def test_outflow_check_is_exact_for_billions(spark, missing):
    counts = spark.range(4000).select((F.col("id") * 7919 + 700_001).alias("n"))
    outflows = counts.select(
        F.lit("pre-trial").alias("compartment"), F.lit("prison").alias("outflow_to"),
        (F.col("n").cast("double") * (1.0 - 0.43)).alias("total_population"), F.lit(1).cast("long").alias("time_step"),
        F.lit("X|A").alias("crime_type"),
    )
    stays = counts.agg((F.sum("n") + missing).alias("n"))
    assert stays.first().n > 10**9
    none = _model_tables(spark, [])
    cohort = spark.createDataFrame([], "crime_type string, n bigint")
    found = checks.check_model_inputs(outflows, none["transitions"], none["total_population"], cohort, stays)
    assert {r.check: r.violations for r in found.collect()}["outflow_total"] == missing


def test_a_minimum_is_served_after_whole_years(spark):
    day = dt.date(2021, 2, 1)
    rows = [("IN CUSTODY", day - dt.timedelta(days=n), "X|A") for n in (336, 364, 365, 800)]
    stays = spark.createDataFrame([*rows, ("RELEASED", day - dt.timedelta(days=900), "X|A")], "custody_status string, start_date date, crime_type string")
    terms = spark.createDataFrame([("X|A", 1.0)], "CRIME string, MM double")
    found = minimums.custody_against_minimums(stays, terms).first()
    assert (found.people, found.past_minimum) == (4, 2)


def test_versioned_files_are_never_replaced(spark, small_dir):
    first = model_jobs.write_versioned(spark, small_dir, "one").collect()
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        model_jobs.write_versioned(spark, small_dir, "one")
    assert sorted(model_jobs.write_versioned(spark, small_dir, "two").collect()) == sorted(first)


def test_counting_jobs_do_not_read_record_labels(spark, small_dir):
    for job in (survival_jobs.hazard, stock_jobs.distinct_keys, stock_jobs.total_population):
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert "record_id" not in plan


def test_a_late_file_with_an_old_date_counts(spark, small_dir, tmp_path):
    landing, out, state = (str(tmp_path / x) for x in ("landing", "stays", "state"))
    rows = tables.records(spark, small_dir)
    for year in (2012, 2003):
        rows.where(F.col("source_year") == year).write.parquet(f"{landing}/{year}")
        if year == 2003:
            for folder, _, files in os.walk(f"{landing}/{year}"):
                for name in files:
                    old = os.path.getmtime(os.path.join(folder, name)) - 30 * 86400
                    os.utime(os.path.join(folder, name), (old, old))
        found = jobs.ingest_stays(spark, f"{landing}/*", out, state)
    assert {r.source_year for r in found.select("source_year").distinct().collect()} == {2003, 2012}
