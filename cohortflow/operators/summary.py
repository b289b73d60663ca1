"""One-pass summary of the records behind all three model tables.

The model needs monthly admission counts, a duration histogram, per-key cohort
and custody counts, and the cleaning funnel.  Computed one by one that is four
scans of the records.  Here a single grouping-sets aggregate reads the records
once: Spark expands each row into one copy per grouping set (two sets suffice)
inside the scan's code-generated stage, combines them per task (the partial
aggregate absorbs the hot offense key), and shuffles only the combined rows.  The result is bounded
by months x keys + keys x cap + keys, whatever the number of records, so it is
cheap to checkpoint and to re-read for every downstream table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.config import DEFAULT, ModelConfig
from cohortflow.functions.dates import cap, month_index, stay_months
from cohortflow.operators.cleaning import resolved_stays

ADMISSIONS = "admissions"
DURATIONS = "durations"
REJECTED = "rejected"


def _flagged(records: DataFrame, cfg: ModelConfig, by_days: bool) -> DataFrame:
    rows = resolved_stays(records, cfg)
    duration = cap(F.col("stay_days"), cfg.day_cap) if by_days else cap(stay_months(F.col("stay_days")), cfg.month_cap)
    positive = F.col("positive")
    return rows.select(
        F.col("first_admission").alias("first"),
        (F.col("first_admission") & F.col("crime_record")).alias("crime"),
        positive,
        F.when(positive, month_index(F.col("start_date"), cfg.base_year)).alias("time_step"),
        F.when(positive, F.col("crime_type")).alias("crime_type"),
        F.when(positive, duration).alias("duration"),
        (positive & (F.col("custody_status") == cfg.in_custody_status)).alias("custody"),
    )


def cohort_summary(records: DataFrame, cfg: ModelConfig = DEFAULT, by_days: bool = False) -> DataFrame:
    """Summary rows ``(grain, time_step, crime_type, duration, n, n_custody, funnel1..4)``.

    Two grouping sets cover everything:
    grain ``admissions``: ``n`` stays per (time_step, crime_type);
    grain ``durations``: ``n`` stays and ``n_custody`` in custody per (crime_type,
    capped duration), from which cohort and custody counts per key follow;
    grain ``rejected``: one row holding the records that fail cleaning (their keys
    are null), so that the funnel counts are the sums of ``funnel1..4`` over the
    ``durations`` and ``rejected`` rows.
    Durations are months capped at ``cfg.month_cap``, or days capped at
    ``cfg.day_cap`` when ``by_days``.
    """
    flagged = _flagged(records, cfg, by_days)
    grouped = flagged.groupingSets(
        [["time_step", "crime_type"], ["crime_type", "duration"]],
        "time_step",
        "crime_type",
        "duration",
    ).agg(
        F.grouping_id().alias("gid"),
        F.count_if("positive").cast("bigint").alias("n"),
        F.count_if("custody").cast("bigint").alias("n_custody"),
        F.count(F.lit(1)).cast("bigint").alias("funnel1"),
        F.count_if("first").cast("bigint").alias("funnel2"),
        F.count_if("crime").cast("bigint").alias("funnel3"),
        F.count_if("positive").cast("bigint").alias("funnel4"),
    )
    # grouping_id bits follow (time_step, crime_type, duration); a set bit is a column left out.
    grain = (
        F.when(F.col("gid") == 1, F.lit(ADMISSIONS))
        .when(F.col("crime_type").isNotNull(), F.lit(DURATIONS))
        .otherwise(F.lit(REJECTED))
    )
    return grouped.select(
        grain.alias("grain"), "time_step", "crime_type", "duration", "n", "n_custody", "funnel1", "funnel2", "funnel3", "funnel4"
    ).where((F.col("n") > 0) | ((F.col("gid") == 4) & F.col("crime_type").isNull()))


def admission_counts(summary: DataFrame) -> DataFrame:
    """``(time_step, crime_type, n)`` as :func:`cohortflow.operators.flows.admissions_by_step` gives."""
    return summary.where(F.col("grain") == ADMISSIONS).select(F.col("time_step").cast("bigint"), "crime_type", "n")


def duration_counts(summary: DataFrame, name: str = "compartment_duration") -> DataFrame:
    """``(crime_type, name, n)`` as :func:`cohortflow.operators.survival.duration_histogram` gives."""
    return summary.where(F.col("grain") == DURATIONS).select("crime_type", F.col("duration").cast("bigint").alias(name), "n")


def key_counts(summary: DataFrame) -> DataFrame:
    """``(crime_type, n, n_custody)``: cohort size and head count in custody per key."""
    return (
        summary.where(F.col("grain") == DURATIONS)
        .groupBy("crime_type")
        .agg(F.sum("n").cast("bigint").alias("n"), F.sum("n_custody").cast("bigint").alias("n_custody"))
    )


def custody_counts(summary: DataFrame) -> DataFrame:
    return key_counts(summary).select("crime_type", F.col("n_custody").alias("n"))


def _funnel_row(summary: DataFrame) -> DataFrame:
    rows = summary.where(F.col("grain").isin(DURATIONS, REJECTED))
    return rows.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("funnel1", "funnel2", "funnel3", "funnel4")])


def stay_total(summary: DataFrame) -> DataFrame:
    """One row ``(n)``: the number of stays."""
    return _funnel_row(summary).select(F.col("funnel4").alias("n"))


def funnel(summary: DataFrame) -> DataFrame:
    """The four funnel rows ``(step, stage, n)`` of :func:`cohortflow.operators.cleaning.filter_funnel`."""
    return _funnel_row(summary).selectExpr(
        "stack(4, 1L, 'raw', funnel1, 2L, 'first_admission', funnel2, 3L, 'crime_record', funnel3, "
        "4L, 'positive_stay', funnel4) as (step, stage, n)"
    )


def merge_summaries(current: DataFrame, increment: DataFrame) -> DataFrame:
    """Add two summaries cell by cell: counts are additive, so a summary of all
    files equals the sum of per-file summaries.  Used by the streaming jobs."""
    keys = ["grain", "time_step", "crime_type", "duration"]
    measures = ["n", "n_custody", "funnel1", "funnel2", "funnel3", "funnel4"]
    return (
        current.unionByName(increment)
        .groupBy(*keys)
        .agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])
    )
