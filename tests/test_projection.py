"""Projections against a plain month-by-month count of people, and a case worked out by hand."""

from pytest import approx

from cohortflow.config import ModelConfig
from cohortflow.operators.projection import project_months
from cohortflow.plans import projection_jobs, tables


def test_project_months_by_hand():
    # Half leave in their first month and all the others in their third.
    months = project_months({1: 0.5, 3: 1.0}, {0: 8, 2: 1, 50: 1}, {243: 100}, 2.0, months=3)
    assert months == [
        (255, approx(2 + 21.5), approx(4 + 2), approx(10 - 6 + 23.5)),
        (256, approx(2), approx(23.5 / 2), approx(27.5 - 11.75 + 2)),
        (257, approx(2), approx(4 + 1), approx(17.75 - 5 + 2)),
    ]


def test_post_release_rows_follow_the_rate():
    rows = {(r.outflow_to, r.compartment_duration): r.total_population for r in ModelConfig(recidivism_rate=0.2).post_release[:4]}
    assert rows == {("prison", 12): 0.1, ("prison", 24): 0.068, ("prison", 36): 0.034, ("release_full", 36): 0.8}
    assert [r.total_population for r in ModelConfig().post_release] == [0.215, 0.1462, 0.0731, 0.57, 1.0]


def _month(day):
    return day.month + 12 * (day.year - 2000)


def _projected(stays, lengths):
    """Population by step of one offense: each group of people carries the months it has served."""
    served = [min(s.stay_months, 360) for s in lengths]
    groups = {}
    gone = {}
    for s in stays:
        if s.custody_status == "IN CUSTODY":
            k = max(0, 254 - _month(s.start_date))
            groups[k] = groups.get(k, 0) + 1
        elif _month(s.end_date) <= 254:
            gone[_month(s.end_date)] = gone.get(_month(s.end_date), 0) + 1
    fresh = 0.57 / 12 * sum(s.start_date.year == 2020 for s in stays)
    found = {}
    for step in range(255, 375):
        after, gone[step] = {}, 0.0
        for k, n in groups.items():
            at, longer = served.count(k + 1), sum(d >= k + 1 for d in served)
            share = at / longer if k + 1 < max(served) else 1
            gone[step] += n * share
            after[k + 1] = n * (1 - share)
        after[0] = fresh + 0.215 * gone.get(step - 12, 0) + 0.1462 * gone.get(step - 24, 0) + 0.0731 * gone.get(step - 36, 0)
        groups = after
        found[step] = sum(groups.values())
    return found


def test_projections_match_plain_count(spark, small_dir):
    stays = tables.stays(spark, small_dir).collect()
    terms = {r.CRIME: r.MM for r in tables.minimums(spark, small_dir).collect()}
    by_key = {}
    for s in stays:
        by_key.setdefault(s.crime_type, []).append(s)
    projected = {}
    for r in projection_jobs.project_population(spark, small_dir).collect():
        projected.setdefault(r.crime_type, {})[r.time_step] = r.total_population
    impact = {}
    for r in projection_jobs.repeal_impact(spark, small_dir).collect():
        impact.setdefault(r.crime_type, {})[r.time_step] = (r.baseline_population, r.repeal_population)
    assert projected.keys() == by_key.keys()
    bound = {k for k in by_key if terms.get(k, 0) > 0}
    assert impact.keys() == bound and bound
    for key in sorted(by_key, key=lambda k: -len(by_key[k]))[:5]:
        assert projected[key] == approx(_projected(by_key[key], by_key[key]))
    for key in sorted(bound, key=lambda k: -len(by_key[k]))[:5]:
        group = [s for k, own in by_key.items() if k not in bound and k.split("|")[-1] == key.split("|")[-1] for s in own]
        assert {t: p[0] for t, p in impact[key].items()} == approx(projected[key])
        assert {t: p[1] for t, p in impact[key].items()} == approx(_projected(by_key[key], group or by_key[key]))
