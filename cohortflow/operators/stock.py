"""Stock: head counts in custody, cohort sizes and published population snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.config import DEFAULT, ModelConfig
from cohortflow.functions.dates import month_index


def in_custody(stays: DataFrame, cfg: ModelConfig = DEFAULT) -> DataFrame:
    """Stays whose status is exactly the in-custody text (case and spaces matter)."""
    return stays.where(F.col("custody_status") == cfg.in_custody_status)


def key_frequencies(stays: DataFrame, key: str = "crime_type") -> DataFrame:
    """Stays per key, which is also each key's cohort size; keys compare as exact text."""
    return stays.groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def distinct_keys(stays: DataFrame, key: str = "crime_type") -> DataFrame:
    return stays.select(key).distinct()


def population_by_key(stays: DataFrame, cfg: ModelConfig = DEFAULT) -> DataFrame:
    """In-custody stays per key; no zero rows."""
    return key_frequencies(in_custody(stays, cfg))


def population_from_counts(counts: DataFrame, cfg: ModelConfig = DEFAULT) -> DataFrame:
    """The model's population table from per-key head counts ``(crime_type, n)``."""
    return counts.where(F.col("n") > 0).select(
        F.lit("prison").alias("compartment"),
        F.col("n").cast("bigint").alias("total_population"),
        F.lit(cfg.snapshot_step).cast("bigint").alias("time_step"),
        "crime_type",
    )


def total_population(stays: DataFrame, cfg: ModelConfig = DEFAULT) -> DataFrame:
    """Head count in custody per key, labelled with the snapshot month.

    The step is a label only: no as-of test on dates is made.
    """
    return population_from_counts(population_by_key(stays, cfg), cfg)


def custody_by_month(stays: DataFrame, cfg: ModelConfig = DEFAULT) -> DataFrame:
    """People inside on the first day of each month, per key, up to the snapshot month.

    A stay counts from its first day up to the day before its end, whatever its status.
    Arrivals and departures are counted per month first; their running sum, over a few
    hundred rows a key, is the number inside.
    """

    def first_step_from(day: str) -> Column:
        return month_index(F.col(day), cfg.base_year) + (F.dayofmonth(day) > 1).cast("bigint")

    spans = stays.select(
        "crime_type",
        F.greatest(first_step_from("start_date"), F.lit(1)).alias("arrives"),
        F.least(first_step_from("end_date"), F.lit(cfg.snapshot_step + 1)).alias("leaves"),
    ).where("arrives < leaves")
    moves = F.array(*[F.struct(F.col(c).alias("time_step"), F.lit(n).alias("change")) for c, n in (("arrives", 1), ("leaves", -1))])
    changes = spans.select("crime_type", F.inline(moves)).groupBy("crime_type", "time_step").agg(F.sum("change").alias("change"))
    ordered = Window.partitionBy("crime_type").orderBy("time_step")
    return (
        changes.select(
            "crime_type",
            F.sum("change").over(ordered).alias("people"),
            F.col("time_step").alias("since"),
            F.lead("time_step").over(ordered).alias("until"),
        )
        .where("people > 0")
        .select(F.explode(F.sequence("since", F.col("until") - 1)).alias("time_step"), "crime_type", "people")
    )


def restamp_snapshot(published: DataFrame, tag: str, step: int) -> DataFrame:
    """Rows of one tag relabelled to ``step``, counts and every other column unchanged."""
    return published.where(F.col("simulation_tag") == tag).withColumn("time_step", F.lit(step).cast("bigint"))


def latest_upload(published: DataFrame, tag: str) -> DataFrame:
    """The newest upload of ``tag``, one row per key even if it was written twice.

    The newest upload time is a one-row aggregate (combined per task), and the
    rows of that upload are kept with a semi join against it, so no task ever
    holds all rows of one tag; exact copies collapse in the final aggregate.
    """
    rows = published.where(F.col("simulation_tag") == tag)
    newest = rows.agg(F.max("published_at").alias("published_at")).where(F.col("published_at").isNotNull())
    return (
        rows.join(F.broadcast(newest), "published_at", "left_semi")
        .groupBy("crime_type")
        .agg(F.max("total_population").cast("bigint").alias("total_population"))
    )


def compare_population(computed: DataFrame, published: DataFrame, tag: str) -> DataFrame:
    """Per key: published and recomputed head counts (0 when absent) and their difference."""
    pub = latest_upload(published, tag).select("crime_type", F.col("total_population").alias("published_n"))
    comp = computed.select("crime_type", F.col("total_population").cast("bigint").alias("computed_n"))
    joined = pub.join(comp, "crime_type", "full_outer")
    return joined.select(
        "crime_type",
        F.coalesce("published_n", F.lit(0)).cast("bigint").alias("published_n"),
        F.coalesce("computed_n", F.lit(0)).cast("bigint").alias("computed_n"),
    ).withColumn("diff", (F.col("computed_n") - F.col("published_n")).cast("bigint"))
