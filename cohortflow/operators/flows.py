"""Admission flows: monthly counts, gap filling and the model's outflow table.

Counting runs as a partial (map-side) plus final hash aggregate, so the hot
offense key is combined inside each task before anything moves.  Everything
after the count works on the count table, whose size is bounded by months times
offense keys and does not grow with the number of records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.config import DEFAULT, ModelConfig
from cohortflow.functions.dates import month_index


def with_time_step(stays: DataFrame, cfg: ModelConfig = DEFAULT) -> DataFrame:
    """Add ``time_step``, the admission month with January of the base year as 1."""
    return stays.withColumn("time_step", month_index(F.col("start_date"), cfg.base_year))


def admissions_by_step(stays: DataFrame, cfg: ModelConfig = DEFAULT) -> DataFrame:
    """Admissions per (time_step, crime_type), observed pairs only."""
    return (
        stays.select(month_index(F.col("start_date"), cfg.base_year).alias("time_step"), "crime_type")
        .groupBy("time_step", "crime_type")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    )


def raw_outflows(counts: DataFrame) -> DataFrame:
    """Monthly counts in the saved raw form ``moNo, crime, moBin``."""
    return counts.select(
        F.col("time_step").cast("bigint").alias("moNo"),
        F.col("crime_type").alias("crime"),
        F.col("n").cast("bigint").alias("moBin"),
    )


def step_bounds(counts: DataFrame) -> DataFrame:
    """One row: the first and last observed month (both null without admissions)."""
    return counts.agg(F.min("time_step").cast("bigint").alias("min_step"), F.max("time_step").cast("bigint").alias("max_step"))


def _gap_summary(counts: DataFrame) -> DataFrame:
    """One row: bounds and the label of gap rows, the greatest key of the latest month.

    ``max(struct(time_step, crime_type))`` picks the latest month first and the
    greatest key in it second, in one pass over the count table.
    """
    return counts.agg(
        F.min("time_step").alias("min_step"),
        F.max("time_step").alias("max_step"),
        F.max(F.struct("time_step", "crime_type"))["crime_type"].alias("fill_key"),
    )


def _gap_rows(counts: DataFrame) -> DataFrame:
    """Months ``min_step <= s < max_step`` with no admission, each with the fill label.

    The candidate months come from ``sequence`` over the bounds, so their number
    is the width of the calendar range; the anti join runs against the distinct
    observed months, which is of the same size.  The label rides along with the
    exploded months, so no join against the one-row summary is needed.
    """
    candidates = (
        _gap_summary(counts)
        .where(F.col("max_step").isNotNull())
        .select(
            F.explode(F.sequence(F.col("min_step").cast("bigint"), F.col("max_step").cast("bigint"))).alias("time_step"),
            F.col("max_step"),
            F.col("fill_key"),
        )
        .where(F.col("time_step") < F.col("max_step"))
    )
    observed = counts.select(F.col("time_step").cast("bigint").alias("time_step")).distinct()
    return candidates.join(observed, "time_step", "left_anti")


def missing_steps(counts: DataFrame) -> DataFrame:
    """Months in the observed range in which no offense has any admission."""
    return _gap_rows(counts).select("time_step")


def forward_fill(counts: DataFrame) -> DataFrame:
    """The label carried into each missing month: the greatest key of the latest month.

    The gap rows follow the last observed row, so a forward fill gives all of them
    that one label; it is computed directly instead of with an ordered window,
    which would need a single partition.
    """
    return _gap_rows(counts).select("time_step", F.col("fill_key").alias("crime_type"))


def union_with_missing(counts: DataFrame) -> DataFrame:
    """Monthly counts plus one unlabelled zero row per missing month."""
    observed = counts.select(F.col("time_step").cast("bigint"), "crime_type", F.col("n").cast("bigint").alias("total_population"))
    gaps = missing_steps(counts).select("time_step", F.lit(0).cast("bigint").alias("total_population"))
    return observed.unionByName(gaps, allowMissingColumns=True).select("time_step", "crime_type", "total_population")


def fill_gaps(counts: DataFrame) -> DataFrame:
    """Monthly counts with one zero row for every month where nobody was admitted.

    Gap filling is global, never per offense, and the zero rows carry the label of
    :func:`forward_fill`.
    """
    observed = counts.select(F.col("time_step").cast("bigint"), "crime_type", F.col("n").cast("bigint").alias("total_population"))
    gaps = forward_fill(counts).select("time_step", "crime_type", F.lit(0).cast("bigint").alias("total_population"))
    return observed.unionByName(gaps)


def scale_outflows(counts: DataFrame, cfg: ModelConfig = DEFAULT, value: str = "n") -> DataFrame:
    """Admissions times ``1 - rate``, unrounded, so recidivists are not counted twice."""
    return counts.select(
        F.col("time_step").cast("bigint"),
        "crime_type",
        (F.col(value).cast("double") * F.lit(cfg.scale)).alias("total_population"),
    )


def outflows_from_counts(counts: DataFrame, cfg: ModelConfig = DEFAULT, scaled: bool = True) -> DataFrame:
    """The model's ``pre-trial -> prison`` table from monthly counts, gaps filled."""
    filled = fill_gaps(counts)
    factor = F.lit(cfg.scale if scaled else 1.0)
    return filled.select(
        F.lit("pre-trial").alias("compartment"),
        F.lit("prison").alias("outflow_to"),
        (F.col("total_population").cast("double") * factor).alias("total_population"),
        "time_step",
        "crime_type",
    )


def outflows(stays: DataFrame, cfg: ModelConfig = DEFAULT, scaled: bool = True) -> DataFrame:
    """Monthly admissions per offense with zero rows for empty months, scaled by ``1 - rate``.

    ``scaled=False`` gives the values of the saved CSV form.
    """
    return outflows_from_counts(admissions_by_step(stays, cfg), cfg, scaled)


def plain_outflows(counts: DataFrame) -> DataFrame:
    """Observed monthly counts in the model schema, no zero rows and no scaling."""
    return counts.select(
        F.lit("pre-trial").alias("compartment"),
        F.lit("prison").alias("outflow_to"),
        F.col("n").cast("double").alias("total_population"),
        F.col("time_step").cast("bigint"),
        "crime_type",
    )


def admissions_by_class(stays: DataFrame) -> DataFrame:
    """Admissions per admission year and class of the most serious charge, with the
    class's share of that year's admissions.

    The class is the text after the last bar of the offense key, which is exactly
    the class because classes never hold a bar.
    """
    counts = (
        stays.select(
            F.year("start_date").alias("admission_year"),
            F.substring_index(F.col("crime_type"), "|", -1).alias("crime_class"),
        )
        .groupBy("admission_year", "crime_class")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    )
    year_total = F.sum("n").over(Window.partitionBy("admission_year"))
    return counts.withColumn("share", F.col("n").cast("double") / year_total.cast("double"))
