"""Defaults of the cohort-flow model inputs.

Every operator takes its constants from a :class:`ModelConfig`, so the same
code serves other interval data (subscriptions, hospital stays) by passing a
different config.  The defaults describe the prison-records model: January
2000 is month 1, stays are capped at thirty years, 43% of releases return.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass


@dataclass(frozen=True)
class PostReleaseRow:
    """One fixed row of the post-release (recidivism) schedule."""

    compartment: str
    outflow_to: str
    compartment_duration: int
    total_population: float


# Of the people who return to prison, the share who do so at each month after release.
# The shares add up to 1.01 on purpose and are never normalised.
RETURN_SHARES = ((12, 0.5), (24, 0.34), (36, 0.17))


@dataclass(frozen=True)
class ModelConfig:
    """Constants of one model run."""

    base_year: int = 2000
    month_cap: int = 360
    day_cap: int = 10950
    recidivism_rate: float = 0.43
    snapshot_step: int = 254
    far_future: _dt.date = _dt.date(2222, 2, 22)
    placeholder_crime: str = "NO CRIME RECORD AVAIL"
    in_custody_status: str = "IN CUSTODY"
    none_sentinel: str = "NONE"
    life_sentinel: str = "LIFE"
    key_separator: str = "|"
    first_year: int = 2000
    last_year: int = 2020
    simulation_tag: str = "NY_CTC"
    return_shares: tuple[tuple[int, float], ...] = RETURN_SHARES

    @property
    def snapshot_date(self) -> _dt.date:
        """First day of the snapshot month (step 254 is February 2021)."""
        months = self.snapshot_step - 1
        return _dt.date(self.base_year + months // 12, months % 12 + 1, 1)

    @property
    def post_release(self) -> tuple[PostReleaseRow, ...]:
        """The post-release rows of every offense key, which follow from the recidivism rate."""
        returns = [PostReleaseRow("release", "prison", m, round(s * self.recidivism_rate, 12)) for m, s in self.return_shares]
        last = self.return_shares[-1][0]
        return (
            *returns,
            PostReleaseRow("release", "release_full", last, round(self.scale, 12)),
            PostReleaseRow("release_full", "release_full", last, 1.0),
        )

    @property
    def scale(self) -> float:
        """Factor applied to admissions so that recidivists are not counted twice."""
        return 1.0 - self.recidivism_rate


DEFAULT = ModelConfig()
