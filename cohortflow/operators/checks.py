"""Validation of the model input tables before they are published."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.config import DEFAULT, ModelConfig
from cohortflow.schemas import OUTFLOWS_SCHEMA, POPULATION_SCHEMA, TRANSITIONS_SCHEMA


class InvalidModelInputs(ValueError):
    """Raised instead of publishing tables that fail a check."""


CHECKS = ("hazard_range", "last_hazard_one", "post_release_rows", "outflow_total", "population_cohort", "null_fields")


def _any_null(df: DataFrame) -> Column:
    return F.count_if(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in df.columns]))


def _part(**values: Column) -> list[Column]:
    return [values.get(name, F.lit(0)).cast("bigint").alias(name) for name in CHECKS]


def check_model_inputs(
    outflows: DataFrame,
    transitions: DataFrame,
    population: DataFrame,
    cohort: DataFrame,
    stay_count: DataFrame,
    cfg: ModelConfig = DEFAULT,
) -> DataFrame:
    """One row per named check with the number of offending rows or keys (0 when valid).

    ``cohort`` is ``(crime_type, n)`` per key and ``stay_count`` a one-row ``(n)``.
    The transition checks come from one per-key aggregate; every part is reduced
    to one row and the parts are summed, so the whole check is a single small job.
    """
    is_release = (F.col("compartment") == "prison") & (F.col("outflow_to") == "release")
    value = F.col("total_population")
    per_key = transitions.groupBy("crime_type").agg(
        F.count_if(is_release & ~((value > 0) & (value <= 1))).alias("bad_range"),
        F.count_if(is_release).alias("n_release"),
        F.max_by(value, F.when(is_release, F.col("compartment_duration"))).alias("last_value"),
        F.count_if(F.col("compartment").isin("release", "release_full")).alias("n_post"),
    )
    transition_part = per_key.agg(
        *_part(
            hazard_range=F.sum("bad_range"),
            last_hazard_one=F.count_if((F.col("n_release") > 0) & (F.col("last_value") != 1.0)),
            post_release_rows=F.count_if(F.col("n_post") != len(cfg.post_release)),
        )
    )
    # Each outflow is a scaled count; whole counts add up exactly, however many there are.
    unscaled = F.round(F.col("total_population") / F.lit(cfg.scale)).cast("bigint")
    outflow_part = outflows.agg(*_part(outflow_total=F.coalesce(F.sum(unscaled), F.lit(0)), null_fields=_any_null(outflows)))
    stays_part = stay_count.agg(*_part(outflow_total=-F.sum("n")))
    population_part = population.join(cohort.select("crime_type", F.col("n").alias("cohort")), "crime_type", "left").agg(
        *_part(
            population_cohort=F.count_if(F.col("total_population") > F.coalesce(F.col("cohort"), F.lit(0))),
            null_fields=_any_null(population),
        )
    )
    null_part = transitions.agg(*_part(null_fields=_any_null(transitions)))
    totals = reduce(DataFrame.unionByName, [transition_part, outflow_part, stays_part, population_part, null_part]).agg(
        *[F.sum(c).alias(c) for c in CHECKS]
    )
    totals = totals.withColumn("outflow_total", (F.col("outflow_total") != 0).cast("bigint"))
    pairs = ", ".join(f"'{c}', CAST({c} AS BIGINT)" for c in CHECKS)
    return totals.selectExpr(f"stack({len(CHECKS)}, {pairs}) as (check, violations)")


def assert_valid(checks: DataFrame) -> None:
    """Raise :class:`InvalidModelInputs` when any check has violations.

    The check table has six rows, so reading it on the driver is bounded.
    """
    failed = [(r["check"], r["violations"]) for r in checks.where(F.col("violations") > 0).collect()]
    if failed:
        raise InvalidModelInputs(f"model inputs fail checks: {failed}")


def _same_fields(actual: T.StructType, expected: T.StructType) -> bool:
    return [(f.name, f.dataType) for f in actual.fields] == [(f.name, f.dataType) for f in expected.fields]


def check_schemas(outflows: DataFrame, transitions: DataFrame, population: DataFrame) -> None:
    """Raise :class:`InvalidModelInputs` unless the three tables have the model's schemas."""
    for name, df, expected in (
        ("outflows", outflows, OUTFLOWS_SCHEMA),
        ("transitions", transitions, TRANSITIONS_SCHEMA),
        ("total_population", population, POPULATION_SCHEMA),
    ):
        if not _same_fields(df.schema, expected):
            raise InvalidModelInputs(f"{name} has schema {df.schema.simpleString()}, expected {expected.simpleString()}")
