"""Approximate reports against exact counts."""

from pyspark.sql import functions as F

from cohortflow.operators import sketches, stock
from cohortflow.plans import tables


def test_approx_top_keys_bounds(spark, data_root):
    stays = tables.stays(spark, f"{data_root}/sf0.01")
    exact = {r.crime_type: r.n for r in stock.key_frequencies(stays).collect()}
    total = sum(exact.values())
    top = {r.crime_type: r.est_n for r in sketches.approx_top_keys(stays).collect()}
    assert len(top) <= 50
    for key, n in exact.items():
        if n >= 0.02 * total:
            assert key in top
    for key, est in top.items():
        assert abs(est - exact[key]) <= 0.005 * total
        assert exact[key] >= 0.005 * total


def test_approx_distinct_keys_within_five_percent(spark, data_root):
    stays = tables.stays(spark, f"{data_root}/sf0.01")
    per_year = stays.groupBy("source_year").agg(F.count_distinct("crime_type").alias("n"))
    exact = {r.source_year: r.n for r in per_year.collect()}
    for r in sketches.approx_distinct_keys(stays).collect():
        assert abs(r.est_keys - exact[r.source_year]) <= 0.05 * exact[r.source_year]
