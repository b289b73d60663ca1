"""Results stay exact when one label, one offense key or one group of copies holds a third of all rows."""

import pytest
from pyspark.sql import functions as F

from cohortflow.plans import model_jobs, record_jobs, stock_jobs, survival_jobs
from tests.helpers import compare


@pytest.fixture(scope="module")
def skewed_dir(spark, small_dir, tmp_path_factory):
    """A data folder whose records are the sample records plus made-up skewed rows:
    one label repeated across many rows and years, and exact copies of one row."""
    folder = str(tmp_path_factory.mktemp("skewed"))
    records = spark.read.parquet(f"{small_dir}/custody_records.parquet")
    n = records.count()
    hot = records.where(F.col("crime1") == "CTRL ITEM SALE 3RD").limit(1)
    label = hot.select("record_id").first()["record_id"]
    same_label = (
        records.limit(n // 2)
        .withColumn("record_id", F.lit(label))
        .withColumn("crime1", F.lit("CTRL ITEM SALE 3RD"))
        .withColumn("class1", F.lit("B"))
    )
    copies = hot.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(n // 2)))).drop("_copy")
    records.unionByName(same_label).unionByName(copies).write.parquet(f"{folder}/custody_records.parquet")
    for name in ("offense_minimums", "published_population"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize(
    "job,sql",
    [
        (record_jobs.duplicate_records, record_jobs.DUPLICATE_RECORDS_SQL),
        (record_jobs.filter_funnel, record_jobs.FILTER_FUNNEL_SQL),
        (survival_jobs.transitions, survival_jobs.TRANSITIONS_SQL),
        (stock_jobs.total_population, stock_jobs.TOTAL_POPULATION_SQL),
        (model_jobs.model_inputs, model_jobs.MODEL_INPUTS_SQL),
    ],
    ids=["duplicate_records", "filter_funnel", "transitions", "total_population", "model_inputs"],
)
def test_skewed_input_matches_sql(spark, skewed_dir, job, sql):
    assert compare(job(spark, skewed_dir), sql, skewed_dir) == []
