from pytest import approx

from cohortflow.operators import cleaning, flows, minimums, stock, summary, survival
from tests.example import example_records

BURGLARY, MURDER, ROBBERY, BARE = "BURGLARY 3RD|D", "MURDER 2ND|A1", "ROBBERY 1ST|B", "|"


def test_funnel(spark):
    rows = cleaning.filter_funnel(example_records(spark)).orderBy("step").collect()
    assert [(r.stage, r.n) for r in rows] == [("raw", 14), ("first_admission", 12), ("crime_record", 11), ("positive_stay", 8)]


def test_stays(spark):
    stays = {r.record_id: r for r in cleaning.clean_stays(example_records(spark)).collect()}
    assert sorted(stays, key=int) == ["1", "2", "3", "4", "5", "6", "7", "8"]
    expected = {
        "1": (30, 1, BURGLARY),
        "2": (31, 2, BURGLARY),
        "3": (60, 2, BURGLARY),
        "4": (366, 13, BURGLARY),
        "5": (81015, 2664, MURDER),
        "6": (81014, 2664, MURDER),
        "7": (365, 12, ROBBERY),
        "8": (1, 1, BARE),
    }
    for rid, (days, months, key) in expected.items():
        assert (stays[rid].stay_days, stays[rid].stay_months, stays[rid].crime_type) == (days, months, key)


def test_filled_and_scaled_outflows(spark):
    stays = cleaning.clean_stays(example_records(spark))
    counts = flows.admissions_by_step(stays)
    filled = sorted((r.time_step, r.crime_type, r.total_population) for r in flows.fill_gaps(counts).collect())
    assert filled == sorted([
        (1, BARE, 1), (1, BURGLARY, 2), (2, BURGLARY, 2), (3, ROBBERY, 0), (4, ROBBERY, 0), (5, MURDER, 2), (5, ROBBERY, 1)
    ])
    scaled = {(r.time_step, r.crime_type): r.total_population for r in flows.outflows(stays).collect()}
    assert scaled[(1, BURGLARY)] == approx(1.14)
    assert scaled[(3, ROBBERY)] == 0.0
    assert sum(scaled.values()) == approx(0.57 * 8)


def test_hazards_and_shares(spark):
    hist = survival.duration_histogram(cleaning.clean_stays(example_records(spark)))
    haz = {(r.crime_type, r.compartment_duration): (r.exits, r.at_risk, r.hazard) for r in survival.hazard(hist).collect()}
    assert haz == {
        (BURGLARY, 1): (1, 4, approx(0.25)),
        (BURGLARY, 2): (2, 3, approx(2 / 3)),
        (BURGLARY, 13): (1, 1, 1.0),
        (MURDER, 360): (2, 2, 1.0),
        (ROBBERY, 12): (1, 1, 1.0),
        (BARE, 1): (1, 1, 1.0),
    }
    share = {(r.crime_type, r.compartment_duration): r.share for r in survival.release_share(hist).collect()}
    assert share[(BURGLARY, 2)] == approx(0.5)
    assert share[(BURGLARY, 13)] == approx(0.25)


def test_transition_variants_and_population(spark):
    stays = cleaning.clean_stays(example_records(spark))
    assert survival.transitions(stays).count() == 26
    assert survival.absorbing_transitions(stays).count() == 10
    daily = {(r.CRIME, r.LOS): r.transition for r in survival.daily_hazards(stays).collect()}
    assert len(daily) == 7
    assert [daily[(BURGLARY, d)] for d in (30, 31, 60, 366)] == [approx(0.25), approx(1 / 3), approx(0.5), 1.0]
    assert daily[(MURDER, 10950)] == 1.0
    pop = {r.crime_type: (r.total_population, r.time_step) for r in stock.total_population(stays).collect()}
    assert pop == {BURGLARY: (1, 254), MURDER: (2, 254), ROBBERY: (1, 254)}


def test_minimums_leave_unmatched_null(spark):
    stays = cleaning.clean_stays(example_records(spark))
    lookup = spark.createDataFrame([(BURGLARY, 1.0), (MURDER, 15.0), (ROBBERY, 5.0)], "CRIME string, MM double")
    mm = {r.record_id: r.mm for r in minimums.attach_minimums(stays, lookup).collect()}
    assert mm["8"] is None and mm["5"] == 15.0 and mm["1"] == 1.0


def test_summary_matches_separate_aggregates(spark):
    records = example_records(spark)
    stays = cleaning.clean_stays(records)
    summ = summary.cohort_summary(records)
    assert sorted(summary.admission_counts(summ).collect()) == sorted(flows.admissions_by_step(stays).collect())
    assert sorted(summary.duration_counts(summ).collect()) == sorted(survival.duration_histogram(stays).collect())
    assert sorted(summary.funnel(summ).collect()) == sorted(cleaning.filter_funnel(records).collect())


def test_empty_input_gives_no_gap_rows(spark):
    stays = cleaning.clean_stays(example_records(spark).limit(0))
    assert flows.outflows(stays).count() == 0
    assert flows.missing_steps(flows.admissions_by_step(stays)).count() == 0
