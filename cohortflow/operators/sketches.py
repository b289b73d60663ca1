"""Approximate reports for record sets too large to count exactly per key.

Both use mergeable sketches that Spark builds per task and merges in the final
aggregate, so one pass reads the data and only fixed-size sketches shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_top_keys(
    stays: DataFrame,
    k: int = 50,
    min_share: float = 0.0125,
    max_items_tracked: int = 10_000,
    key: str = "crime_type",
) -> DataFrame:
    """At most ``k`` heavy keys with estimated counts, from a frequent-items sketch.

    Keys whose estimate is below ``min_share`` of all stays are left out, so the
    report holds every key above about twice that share and none far below it.
    """
    summary = stays.agg(
        F.count(F.lit(1)).alias("total"),
        F.expr(f"approx_top_k(`{key}`, {int(k)}, {int(max_items_tracked)})").alias("top"),
    )
    items = summary.select("total", F.explode("top").alias("item"))
    return items.where(F.col("item.count") >= F.col("total") * F.lit(min_share)).select(
        F.col("item.item").alias(key), F.col("item.count").cast("bigint").alias("est_n")
    )


def approx_distinct_keys(stays: DataFrame, group: str = "source_year", key: str = "crime_type", rsd: float = 0.01) -> DataFrame:
    """Estimated distinct keys per group (HyperLogLog++, relative error about ``rsd``)."""
    return stays.groupBy(group).agg(F.approx_count_distinct(key, rsd=rsd).cast("bigint").alias("est_keys"))
