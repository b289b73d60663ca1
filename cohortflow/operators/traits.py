"""How each trait of a person changes the monthly odds of release, the others held equal.

Every month served is an observation, but none is ever written out: people with equal traits
are counted together, and a year served adds its months to one cell.  The regression runs over
these cells, whose number depends on the traits' levels and not on the people.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.text import offense_class
from cohortflow.operators.minimums import keys_with_minimum
from cohortflow.session import checkpointed

TRAITS = ("served", "admitted", "age", "class", "minimum")
ODDS = "trait string, level string, observations long, released long, odds_factor double"
MAX_STEPS = 100


def observation_cells(people: DataFrame, minimums: DataFrame) -> DataFrame:
    """The ``TRAITS`` as text with ``observations`` (months served) and ``released``.

    ``served`` counts full years before the month, ``age`` is that at admission in tens.
    """
    age = F.floor((F.year("start_date") - F.year("born")) / 10) * 10
    groups = (
        people.groupBy("crime_type", F.year("start_date").alias("admitted"), age.alias("age"), "months", "released").agg(F.count("*").alias("n"))
        .join(keys_with_minimum(minimums).withColumn("minimum", F.lit("yes")), "crime_type", "left")
    )
    years = groups.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("months") - 1) / 12))).alias("served"))
    left = F.col("months") - 12 * F.col("served")  # months from the start of this year on
    return (
        years.select(
            F.col("served").cast("string"), F.col("admitted").cast("string"),
            F.coalesce(F.col("age").cast("string"), F.lit("unknown")).alias("age"),
            offense_class(F.col("crime_type")).alias("class"), F.coalesce("minimum", F.lit("no")).alias("minimum"),
            (F.col("n") * F.least(left, F.lit(12))).alias("observations"),
            F.when(F.col("released") & (left <= 12), F.col("n")).otherwise(0).alias("released"),
        )
        .groupBy(*TRAITS).agg(F.sum("observations").alias("observations"), F.sum("released").alias("released"))
    )


def _sums(coefficients: np.ndarray):
    """Gradient and curvature of the log-likelihood over the cells of a task, as one row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(coefficients)
        slope, curve = np.zeros(size), np.zeros((size, size))
        for batch in batches:
            places = np.stack([c.to_numpy() for c in batch.columns[:-2]], axis=1)
            n, released = (c.to_numpy() for c in batch.columns[-2:])
            # Column 0 is the constant; levels that others are measured against have none (-1).
            rows = np.zeros((len(n), size + 1))
            rows[:, 0] = 1
            rows[np.arange(len(n))[:, None], places] = 1
            rows = rows[:, :-1]
            p = 1 / (1 + np.exp(-(rows @ coefficients)))
            slope += rows.T @ (released - n * p)
            curve += rows.T @ ((n * p * (1 - p))[:, None] * rows)
        yield pa.record_batch([pa.array([slope.tolist()]), pa.array([curve.reshape(-1).tolist()])], names=["slope", "curve"])

    return run


def hazard_by_traits(people: DataFrame, minimums: DataFrame) -> DataFrame:
    """Observations, releases and ``odds_factor`` of every level of every trait.

    Logistic regression by Newton's method, with half the squared coefficients as penalty.
    The level with most observations has the factor 1.  Without a release, or if every month
    ends in one, there is nothing to compare and no row.
    """
    spark = people.sparkSession
    cells = checkpointed(observation_cells(people, minimums))
    stacked = F.inline(F.array(*[F.struct(F.lit(t).alias("trait"), F.col(t).alias("level")) for t in TRAITS]))
    levels = (
        cells.select(stacked, "observations", "released").groupBy("trait", "level")
        .agg(F.sum("observations").alias("observations"), F.sum("released").alias("released"))
        .orderBy("trait", F.desc("observations"), "level").collect()  # years, ages and classes: a few hundred rows at most
    )
    of_one_trait = [r for r in levels if r.trait == TRAITS[0]]
    n, released = sum(r.observations for r in of_one_trait), sum(r.released for r in of_one_trait)
    if not 0 < released < n:
        return spark.createDataFrame([], ODDS)
    usual = {r.trait: r.level for r in reversed(levels)}
    compared = [(r.trait, r.level) for r in levels if usual[r.trait] != r.level]
    place = {key: i for i, key in enumerate(compared, 1)} | {key: -1 for key in usual.items()}
    known = spark.createDataFrame([(*key, i) for key, i in place.items()], "trait string, level string, place int")
    placed = cells
    for trait in TRAITS:
        of_trait = known.where(F.col("trait") == trait).select(F.col("level").alias(trait), F.col("place").alias(f"{trait}_place"))
        placed = placed.join(F.broadcast(of_trait), trait)
    placed = checkpointed(placed.select(*[f"{t}_place" for t in TRAITS], "observations", "released"))
    coefficients = np.zeros(len(compared) + 1)
    coefficients[0] = np.log(released / (n - released))
    penalty = np.ones(len(coefficients))
    penalty[0] = 0
    for _ in range(MAX_STEPS):
        parts = placed.mapInArrow(_sums(coefficients), "slope array<double>, curve array<double>").collect()  # a row for each task
        slope = np.sum([r.slope for r in parts], axis=0) - penalty * coefficients
        curve = np.sum([r.curve for r in parts], axis=0).reshape(len(coefficients), -1) + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        coefficients += step
        if np.abs(step).max() < 1e-10:
            break
    factors = {key: float(np.exp(coefficients[i])) for key, i in place.items() if i > 0}
    return spark.createDataFrame([(*r, factors.get((r.trait, r.level), 1.0)) for r in levels], ODDS)
