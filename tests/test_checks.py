"""The model-input checks pass on correct tables and count each kind of fault."""

import pytest

from cohortflow.operators import checks, cleaning, flows, stock, survival
from tests.example import example_records


def _tables(spark):
    stays = cleaning.clean_stays(example_records(spark))
    cohort = stock.key_frequencies(stays)
    count = stays.agg({"*": "count"}).withColumnRenamed("count(1)", "n")
    return flows.outflows(stays), survival.transitions(stays), stock.total_population(stays), cohort, count


def _violations(df):
    return {r.check: r.violations for r in df.collect()}


def test_correct_tables_pass(spark):
    result = _violations(checks.check_model_inputs(*_tables(spark)))
    assert result == {c: 0 for c in checks.CHECKS}
    checks.assert_valid(checks.check_model_inputs(*_tables(spark)))


def test_faults_are_counted(spark):
    outflows, transitions, population, cohort, count = _tables(spark)
    # Made-up faults: a hazard above 1 as the last value of a new key with no
    # post-release rows, an extra person in custody, one outflow row dropped.
    bad_row = spark.createDataFrame(
        [("prison", "release", 1.5, 7, "NEW KEY|C")], transitions.schema
    )
    bad_pop = population.unionByName(spark.createDataFrame([("prison", 5, 254, "MURDER 2ND|A1")], population.schema))
    result = _violations(
        checks.check_model_inputs(outflows.limit(2), transitions.unionByName(bad_row), bad_pop, cohort, count)
    )
    assert result["hazard_range"] == 1
    assert result["last_hazard_one"] == 1
    assert result["post_release_rows"] == 1
    assert result["outflow_total"] == 1
    assert result["population_cohort"] == 1
    assert result["null_fields"] == 0
    with pytest.raises(checks.InvalidModelInputs):
        checks.assert_valid(
            checks.check_model_inputs(outflows.limit(2), transitions.unionByName(bad_row), bad_pop, cohort, count)
        )
