"""Physical plans: built-in expressions only, pushdown and pruning reach the scan,
and windows run over aggregated rows only."""

from cohortflow.operators import cleaning, survival
from cohortflow.plans import model_jobs, survival_jobs, tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_the_hot_path(spark, small_dir):
    for df in (survival_jobs.transitions(spark, small_dir), survival_jobs.daily_hazards(spark, small_dir)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def _scanned_columns(df) -> list[str]:
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    columns = []
    for i in range(leaves.size()):
        columns.extend(leaves.apply(i).requiredSchema().fieldNames())
    return columns


def test_clean_stays_reads_only_working_columns(spark, small_dir):
    columns = _scanned_columns(cleaning.clean_stays(tables.records(spark, small_dir)))
    assert "crime4" in columns and "dateReceivedCurrent" in columns
    assert not {"DOB", "maxSentence", "minSentence", "paroleHearingDate"} & set(columns)


def test_year_filter_is_pushed_to_the_scan(spark, small_dir):
    plan = _plan(tables.records(spark, small_dir, [2018]))
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "EqualTo(source_year,2018)" in pushed or "In(source_year, [2018" in pushed


def test_window_runs_over_the_histogram(spark, small_dir):
    plan = _plan(survival_jobs.hazard(spark, small_dir))
    window_at = plan.index("Window")
    below = plan[window_at:]
    assert "HashAggregate" in below, "the window must sit above the aggregate"


def test_summary_is_one_scan(spark, small_dir):
    from cohortflow.operators.summary import cohort_summary

    plan = _plan(cohort_summary(tables.records(spark, small_dir)))
    assert plan.count("FileScan parquet") == 1
    assert "Expand" in plan


def test_expand_per_key_has_no_join(spark, small_dir):
    stays = cleaning.clean_stays(tables.records(spark, small_dir))
    plan = _plan(survival.expand_per_key(stays.select("crime_type").distinct()))
    assert "Join" not in plan and "CartesianProduct" not in plan


def test_model_inputs_checks_pass(spark, small_dir):
    assert {r.violations for r in model_jobs.check_model_inputs(spark, small_dir).collect()} == {0}


def test_copies_are_found_by_digests(spark, small_dir):
    plan = _plan(cleaning.duplicate_records(tables.records(spark, small_dir)))
    keys = plan.split("HashAggregate(keys=[")[-1].split("]")[0]  # the first aggregate stands last
    assert "record_id" in keys and "crime1" not in keys
