"""Months in which an offense's admissions change to a new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What a further break must gain in fit (twice the log-likelihood of Poisson counts).
BREAK_COST = 20.0

BREAKS = "crime_type string, time_step long, before double, after double"


def level_breaks(counts: np.ndarray, break_cost: float = BREAK_COST) -> list[int]:
    """Where the cheapest division of ``counts`` into runs of a constant level starts a new run.

    A run of m counts with sum S costs -2 S ln(S / m).  The cheapest division of every tail
    follows from those of shorter tails, so all divisions are weighed in n * n steps.  Of
    equally cheap ones the first break comes as early as possible.
    """
    n = len(counts)
    sums = np.concatenate(([0.0], np.cumsum(counts)))
    best, following = np.zeros(n + 1), np.full(n + 1, n)
    best[n] = -break_cost  # the last run has no break after it
    for start in range(n - 1, -1, -1):
        total, months = sums[start + 1 :] - sums[start], np.arange(1, n - start + 1)
        costs = best[start + 1 :] + break_cost - 2 * total * np.log(np.where(total > 0, total, 1) / np.where(total > 0, months, 1))
        least = costs.min()
        # Sums in another order differ in the last digits.
        following[start] = start + 1 + np.flatnonzero(costs <= least + 1e-9 * (1 + abs(least)))[0]
        best[start] = least
    found, at = [], following[0]
    while at < n:
        found.append(int(at))
        at = following[at]
    return found


def admission_breaks(counts: DataFrame, break_cost: float = BREAK_COST) -> DataFrame:
    """Breaks in the monthly ``counts`` of each offense key, with the mean level on either side.

    A month in which nobody was admitted for anything is missing in the records, not empty,
    and belongs to no series.  A series is as long as the calendar, whatever the number of stays.
    """
    steps = np.array([r.time_step for r in counts.select("time_step").distinct().orderBy("time_step").collect()])  # the months

    def run(key: tuple[str], rows: pd.DataFrame) -> pd.DataFrame:
        series = np.zeros(len(steps))
        series[np.searchsorted(steps, rows["time_step"])] = rows["n"]
        edges = level_breaks(series, break_cost)
        levels = [part.mean() for part in np.split(series, edges)]
        return pd.DataFrame({"crime_type": key[0], "time_step": steps[edges], "before": levels[:-1], "after": levels[1:]})

    return counts.where(F.col("time_step").isNotNull()).groupBy("crime_type").applyInPandas(run, BREAKS)
