"""Rows that stand alone are told from those that may share their keys."""

from cohortflow.filters import may_be_in, may_repeat
from cohortflow.operators import merging
from cohortflow.schemas import RECORDS_SCHEMA


def test_rows_that_stand_alone_are_found(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("a", 2), ("b", 1), ("c", 1)], "id string, year int")
    assert {r.id for r in rows.where(~may_repeat(rows, "id")).collect()} == {"b", "c"}
    assert rows.where(~may_repeat(rows, "id", "year")).count() == 3


def test_no_given_value_is_missed(spark):
    values = spark.range(0, 3000, 3).toDF("value")
    found = spark.range(3000).where(may_be_in(values)("id"))
    assert values.join(found, values.value == found.id, "left_anti").isEmpty()
    assert found.count() < 1100


def test_a_blank_label_is_one_record(spark):
    # Rows made up for this test: a missing label and an empty one are the same.
    schema = RECORDS_SCHEMA.fieldNames()
    rows = [(label, year, *[""] * (len(schema) - 2)) for label, year in ((None, 2001), ("", 2003), ("x", 2002))]
    records = spark.createDataFrame(rows, ", ".join(f"{c} {'int' if c == 'source_year' else 'string'}" for c in schema))
    assert sorted((r.record_id, r.source_year) for r in merging.current_records(records).collect()) == [("", 2003), ("x", 2002)]
