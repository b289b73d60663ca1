"""Release hazards: life tables of time served, per offense key.

The plan always aggregates before it windows.  Stays are first counted per
(key, capped duration) with a partial and final hash aggregate, which absorbs
any hot key inside each task; the windows then run over that histogram, so a
window partition holds at most ``cap`` rows (360 months or 10,950 days) however
many records feed it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.config import DEFAULT, ModelConfig, PostReleaseRow
from cohortflow.functions.dates import cap


def cap_duration(stays: DataFrame, cfg: ModelConfig = DEFAULT, source: str = "stay_months") -> DataFrame:
    """Add ``compartment_duration``: ``source`` clipped at the cap; nothing is dropped."""
    return stays.withColumn("compartment_duration", cap(F.col(source), cfg.month_cap))


def duration_histogram(
    stays: DataFrame,
    key: str = "crime_type",
    duration: Column | None = None,
    name: str = "compartment_duration",
    cfg: ModelConfig = DEFAULT,
) -> DataFrame:
    """Exits per key and capped duration: ``(key, name, n)``, observed durations only."""
    d = duration if duration is not None else cap(F.col("stay_months"), cfg.month_cap)
    return (
        stays.select(F.col(key), d.alias(name))
        .groupBy(key, name)
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    )


def _running(key: str, name: str, descending: bool) -> Window:
    order = F.col(name).desc() if descending else F.col(name).asc()
    return Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def cumulative_exits(hist: DataFrame, key: str = "crime_type", name: str = "compartment_duration") -> DataFrame:
    """Running total of exits by ascending duration: ``exits_so_far``."""
    return hist.select(key, name, F.sum("n").over(_running(key, name, False)).cast("bigint").alias("exits_so_far"))


def with_at_risk(hist: DataFrame, key: str = "crime_type", name: str = "compartment_duration") -> DataFrame:
    """Add ``at_risk``: people still inside on reaching the duration (exits at or after it)."""
    return hist.withColumn("at_risk", F.sum("n").over(_running(key, name, True)).cast("bigint"))


def at_risk(hist: DataFrame, key: str = "crime_type", name: str = "compartment_duration") -> DataFrame:
    return with_at_risk(hist, key, name).select(key, name, "at_risk")


def hazard(hist: DataFrame, key: str = "crime_type", name: str = "compartment_duration") -> DataFrame:
    """Exits over those at risk per key and duration.

    Values lie in (0, 1]; the last duration of a key is 1.  There is no censoring:
    people still inside exit at their projected date.
    """
    return with_at_risk(hist, key, name).select(
        key,
        name,
        F.col("n").alias("exits"),
        "at_risk",
        (F.col("n").cast("double") / F.col("at_risk").cast("double")).alias("hazard"),
    )


def release_share(hist: DataFrame, key: str = "crime_type", name: str = "compartment_duration") -> DataFrame:
    """Share of the whole cohort released at each duration; shares sum to 1 per key."""
    cohort = F.sum("n").over(Window.partitionBy(key))
    return hist.select(key, name, (F.col("n").cast("double") / cohort.cast("double")).alias("share"))


def survival_curve(hist: DataFrame, key: str = "crime_type", name: str = "compartment_duration") -> DataFrame:
    """Fraction of the cohort still inside after each duration; 0 at the last one."""
    cohort = F.sum("n").over(Window.partitionBy(key))
    return with_at_risk(hist, key, name).select(
        key, name, ((F.col("at_risk") - F.col("n")).cast("double") / cohort.cast("double")).alias("remaining")
    )


def duration_quartiles(hist: DataFrame, key: str = "crime_type", name: str = "compartment_duration") -> DataFrame:
    """Quartiles of time served per key, read off the histogram.

    A quartile q is the smallest duration by which at least a share q of the
    cohort has left (the inverse of the empirical distribution), compared in
    exact integers.  Runs over the bounded histogram, not the stays.
    """
    running = hist.select(
        key,
        name,
        F.sum("n").over(_running(key, name, False)).alias("cum"),
        F.sum("n").over(Window.partitionBy(key)).alias("cohort"),
    )

    def first_reaching(num: int, den: int) -> Column:
        return F.min(F.when(F.col("cum") * den >= F.col("cohort") * num, F.col(name))).cast("bigint")

    return running.groupBy(key).agg(
        F.max("cohort").cast("bigint").alias("cohort"),
        first_reaching(1, 4).alias("p25_months"),
        first_reaching(1, 2).alias("median_months"),
        first_reaching(3, 4).alias("p75_months"),
    )


def release_transitions_from_histogram(hist: DataFrame) -> DataFrame:
    """``prison -> release`` hazards in the model's transition schema."""
    return hazard(hist).select(
        F.lit("prison").alias("compartment"),
        F.lit("release").alias("outflow_to"),
        F.col("hazard").alias("total_population"),
        F.col("compartment_duration").cast("bigint"),
        "crime_type",
    )


def release_transitions(stays: DataFrame, cfg: ModelConfig = DEFAULT) -> DataFrame:
    """Monthly ``prison -> release`` hazards per offense key, capped at ``cfg.month_cap``."""
    return release_transitions_from_histogram(duration_histogram(stays, cfg=cfg))


def recidivism_schedule(rows: Sequence[PostReleaseRow] = DEFAULT.post_release) -> Column:
    """The post-release rows (five by default) as an array, for a generator to repeat."""
    return F.array(
        *[
            F.struct(
                F.lit(r.compartment).alias("compartment"),
                F.lit(r.outflow_to).alias("outflow_to"),
                F.lit(float(r.total_population)).alias("total_population"),
                F.lit(int(r.compartment_duration)).cast("bigint").alias("compartment_duration"),
            )
            for r in rows
        ]
    )


def expand_per_key(keys: DataFrame, cfg: ModelConfig = DEFAULT, key: str = "crime_type") -> DataFrame:
    """Repeat the post-release rows for every key.

    A generator over a literal array, evaluated per key row: no join and no
    shuffle, so it scales with the number of keys alone.
    """
    return keys.select(F.col(key), F.inline(recidivism_schedule(cfg.post_release))).select(
        "compartment", "outflow_to", "total_population", "compartment_duration", key
    )


def _with_rows_after_last(hist: DataFrame, extra: Column) -> DataFrame:
    """Release hazards plus ``extra`` (an array of transition structs) emitted once per key.

    The last duration of a key is the row whose at-risk count equals its exits;
    the extra rows are generated from that row, so the histogram is read once and
    no join or distinct pass over the keys is needed.
    """
    release = F.struct(
        F.lit("prison").alias("compartment"),
        F.lit("release").alias("outflow_to"),
        (F.col("n").cast("double") / F.col("at_risk").cast("double")).alias("total_population"),
        F.col("compartment_duration").cast("bigint").alias("compartment_duration"),
    )
    last = F.col("at_risk") == F.col("n")
    rows = F.concat(F.array(release), F.filter(extra, lambda _: last))
    return with_at_risk(hist).select(F.col("crime_type"), F.inline(rows)).select(
        "compartment", "outflow_to", "total_population", "compartment_duration", "crime_type"
    )


def transitions_from_histogram(hist: DataFrame, cfg: ModelConfig = DEFAULT) -> DataFrame:
    """Release hazards plus the post-release rows for every key of the histogram."""
    return _with_rows_after_last(hist, recidivism_schedule(cfg.post_release))


def transitions(stays: DataFrame, cfg: ModelConfig = DEFAULT) -> DataFrame:
    """Monthly release hazards plus the fixed post-release recidivism rows."""
    return transitions_from_histogram(duration_histogram(stays, cfg=cfg), cfg)


def absorbing_transitions_from_histogram(hist: DataFrame) -> DataFrame:
    """Release hazards plus one absorbing ``release -> release`` row per key."""
    loop = F.array(
        F.struct(
            F.lit("release").alias("compartment"),
            F.lit("release").alias("outflow_to"),
            F.lit(1.0).alias("total_population"),
            F.lit(1).cast("bigint").alias("compartment_duration"),
        )
    )
    return _with_rows_after_last(hist, loop)


def absorbing_transitions(stays: DataFrame, cfg: ModelConfig = DEFAULT) -> DataFrame:
    """Release hazards plus one absorbing ``release -> release`` row per key."""
    return absorbing_transitions_from_histogram(duration_histogram(stays, cfg=cfg))


def daily_histogram(stays: DataFrame, cfg: ModelConfig = DEFAULT) -> DataFrame:
    """Exits per key and day served, capped at ``cfg.day_cap``."""
    return duration_histogram(stays, duration=cap(F.col("stay_days"), cfg.day_cap), name="LOS", cfg=cfg)


def daily_hazards_from_histogram(hist: DataFrame) -> DataFrame:
    return hazard(hist, name="LOS").select(
        F.col("LOS").cast("bigint"), F.col("hazard").alias("transition"), F.col("crime_type").alias("CRIME")
    )


def daily_hazards(stays: DataFrame, cfg: ModelConfig = DEFAULT) -> DataFrame:
    """Release hazards by day served: ``LOS, transition, CRIME``."""
    return daily_hazards_from_histogram(daily_histogram(stays, cfg))
