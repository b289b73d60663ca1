"""Properties of the life tables and flows, on generated stays and on the sample tables."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortflow.operators import cleaning, flows, stock, survival
from cohortflow.plans import tables

KEYS = ["A|B", "A  |B", "a|B", "Z|U", "|", "X |C"]

stay_rows = st.lists(
    st.tuples(
        st.sampled_from(KEYS),
        st.integers(min_value=1, max_value=15000),
        st.integers(min_value=-400, max_value=400),
        st.booleans(),
    ),
    min_size=1,
    max_size=60,
)


def _stays(spark, rows):
    base = dt.date(2000, 1, 1)
    data = [
        (str(i), 2000, "IN CUSTODY" if inside else "RELEASED", base + dt.timedelta(days=start),
         base + dt.timedelta(days=start + days), days, (days * 12 + 364) // 365, key)
        for i, (key, days, start, inside) in enumerate(rows)
    ]
    return spark.createDataFrame(
        data,
        "record_id string, source_year int, custody_status string, start_date date, end_date date, "
        "stay_days bigint, stay_months bigint, crime_type string",
    )


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=stay_rows)
def test_life_table_properties(spark, rows):
    stays = _stays(spark, rows)
    hist = survival.duration_histogram(stays)
    haz = {(r.crime_type, r.compartment_duration): r.hazard for r in survival.hazard(hist).collect()}
    share = {(r.crime_type, r.compartment_duration): r.share for r in survival.release_share(hist).collect()}
    remaining = {(r.crime_type, r.compartment_duration): r.remaining for r in survival.survival_curve(hist).collect()}
    for key in {k for k, _ in haz}:
        durations = sorted(d for k, d in haz if k == key)
        assert all(0 < haz[(key, d)] <= 1 for d in durations)
        assert haz[(key, durations[-1])] == 1.0
        alive = 1.0
        for d in durations:
            assert abs(haz[(key, d)] * alive - share[(key, d)]) < 1e-9
            alive *= 1 - haz[(key, d)]
            assert abs(alive - remaining[(key, d)]) < 1e-9
        assert abs(sum(share[(key, d)] for d in durations) - 1.0) < 1e-9
        assert max(durations) <= 360


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=stay_rows)
def test_flow_and_stock_properties(spark, rows):
    stays = _stays(spark, rows)
    counts = flows.admissions_by_step(stays)
    filled = flows.fill_gaps(counts).collect()
    assert sum(r.total_population for r in filled) == len(rows)
    steps = sorted({r.time_step for r in filled})
    assert steps == list(range(steps[0], steps[-1] + 1))
    cohort = {r.crime_type: r.n for r in stock.key_frequencies(stays).collect()}
    for r in stock.total_population(stays).collect():
        assert r.total_population <= cohort[r.crime_type]
    per_key = {}
    for r in survival.transitions(stays).collect():
        per_key.setdefault(r.crime_type, []).append(r.compartment)
    for key, comps in per_key.items():
        assert sum(c != "prison" for c in comps) == 5


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    records = tables.records(spark, small_dir)
    a = survival.transitions(cleaning.clean_stays(records)).collect()
    b = survival.transitions(cleaning.clean_stays(records.repartition(17, F.rand(3)))).collect()
    assert sorted(a) == sorted(b)
