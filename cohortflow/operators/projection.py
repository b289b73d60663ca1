"""Custody population of each offense projected month by month.

The stays are counted once, by offense and month.  An offense then holds a few hundred
numbers, whatever the number of records, and each is projected on its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.config import DEFAULT, ModelConfig
from cohortflow.functions.dates import cap, month_index
from cohortflow.operators.survival import hazard

MONTHS = 120
PROJECTION = "time_step bigint, crime_type string, entries double, releases double, total_population double"


def projection_counts(stays: DataFrame, cfg: ModelConfig = DEFAULT) -> DataFrame:
    """Stays per ``crime_type``, ``kind`` and ``at``.

    Kinds: ``served`` by capped months of the whole stay; ``inside`` by months served up to
    the snapshot; ``released`` by month, as far back as returns reach; ``admitted`` in the
    last file year.
    """

    def event(kind: str, at):
        return F.struct(F.lit(kind).alias("kind"), at.cast("bigint").alias("at"))

    snapshot, left = F.lit(cfg.snapshot_step), month_index(F.col("end_date"), cfg.base_year)
    served = F.greatest(F.lit(0), snapshot - month_index(F.col("start_date"), cfg.base_year))
    inside = F.col("custody_status") == cfg.in_custody_status
    recent = left.between(cfg.snapshot_step - cfg.return_shares[-1][0] + 1, cfg.snapshot_step)
    events = F.array(
        event("served", cap(F.col("stay_months"), cfg.month_cap)),
        F.when(inside, event("inside", cap(served, cfg.month_cap))).when(recent, event("released", left)),
        F.when(F.year("start_date") == cfg.last_year, event("admitted", F.lit(0))),
    )
    return (
        stays.select("crime_type", F.inline(F.array_compact(events)))
        .groupBy("crime_type", "kind", "at").agg(F.count("*").alias("n"))
    )


def served_histogram(counts: DataFrame) -> DataFrame:
    """The histogram of months served, as release hazards are computed from it."""
    return counts.where("kind = 'served'").select("crime_type", F.col("at").alias("compartment_duration"), "n")


def project_months(
    hazards: dict[int, float], inside: dict[int, float], released: dict[int, float], newcomers: float,
    cfg: ModelConfig = DEFAULT, months: int = MONTHS,
) -> list[tuple[int, float, float, float]]:
    """``(step, entries, releases, population)`` of one offense for each month after the snapshot.

    The share ``hazards[k + 1]`` of those who served k months leaves, all of them at the
    last duration.  Then newcomers enter, with the part of earlier releases that returns.
    """
    last = max(hazards)
    leaving = np.array([hazards.get(k, 0.0) for k in range(1, last)] + [1.0])
    people = np.zeros(last)
    for served, n in inside.items():
        people[min(served, last - 1)] += n
    gone, total, found = dict(released), people.sum(), []
    returns = [(r.compartment_duration, r.total_population) for r in cfg.post_release if r.outflow_to == "prison"]
    for step in range(cfg.snapshot_step + 1, cfg.snapshot_step + months + 1):
        left = people * leaving
        people = np.roll(people - left, 1)  # nobody is left at the last duration
        gone[step] = left.sum()
        people[0] = newcomers + sum(share * gone.get(step - month, 0.0) for month, share in returns)
        total += people[0] - gone[step]
        found.append((step, people[0], gone[step], total))
    return found


def project_population(counts: DataFrame, hist: DataFrame, cfg: ModelConfig = DEFAULT) -> DataFrame:
    """``entries``, ``releases`` and ``total_population`` per ``crime_type`` and ``time_step``.

    ``counts`` comes from :func:`projection_counts`; ``hist`` gives the months that people
    serve from now on.
    """
    hazards = hazard(hist).select("crime_type", F.lit("hazard").alias("kind"), F.col("compartment_duration").alias("at"), F.col("hazard").alias("value"))
    state = counts.where("kind != 'served'").select("crime_type", "kind", "at", F.col("n").cast("double").alias("value"))

    def run(key: tuple[str], rows: pd.DataFrame) -> pd.DataFrame:
        by_kind = {kind: dict(zip(part["at"], part["value"])) for kind, part in rows.groupby("kind")}
        newcomers = by_kind.get("admitted", {}).get(0, 0.0) * cfg.scale / 12
        months = project_months(by_kind["hazard"], by_kind.get("inside", {}), by_kind.get("released", {}), newcomers, cfg)
        found = pd.DataFrame(months, columns=["time_step", "entries", "releases", "total_population"])
        found.insert(1, "crime_type", key[0])
        return found

    return hazards.unionByName(state).groupBy("crime_type").applyInPandas(run, PROJECTION)
