"""Round trips through the CSV readers and writers and the partitioned stores."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cohortflow.operators import cleaning
from cohortflow.operators.checks import InvalidModelInputs
from cohortflow.plans import model_jobs, tables
from cohortflow.schemas import RECORD_TEXT_COLUMNS
from cohortflow.session import WRITERS_CONF, unsorted_writes
from cohortflow.sources import records, stores


def _write_text(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_headers_bind_by_name_and_text_is_kept(spark, tmp_path):
    cols = list(RECORD_TEXT_COLUMNS)
    reordered = list(reversed(cols))
    # Invented rows: a key with double spaces, one with a trailing no-break space, blanks.
    first = {c: "" for c in cols} | {"crime1": "ROBBERY  1ST ", "class1": "B", "custodyStatus": "IN CUSTODY "}
    second = {c: "" for c in cols} | {"crime1": "a|b", "class1": "C"}
    _write_text(tmp_path / "y1.csv", "," + ",".join(cols) + "\n" + "r1," + ",".join(first[c] for c in cols) + "\n")
    _write_text(tmp_path / "y2.csv", "," + ",".join(reordered) + "\n" + "r2," + ",".join(second[c] for c in reordered) + "\n")
    df = records.read_years(spark, {2001: str(tmp_path / "y1.csv"), 2002: str(tmp_path / "y2.csv")})
    rows = {r.record_id: r for r in df.collect()}
    assert rows["r1"].crime1 == "ROBBERY  1ST " and rows["r1"].custodyStatus == "IN CUSTODY "
    assert rows["r2"].crime1 == "a|b" and rows["r2"].class1 == "C" and rows["r2"].source_year == 2002
    assert rows["r2"].DOB == ""


def test_a_missing_column_reads_as_blank(spark, tmp_path):
    cols = [c for c in RECORD_TEXT_COLUMNS if c != "DOB"] + ["extraColumn"]
    # Invented row of a file without a DOB column and with an unknown extra column.
    values = {c: "" for c in cols} | {"crime1": "THEFT 2ND", "class1": "D", "extraColumn": "x"}
    _write_text(tmp_path / "old.csv", "," + ",".join(cols) + "\n" + "r9," + ",".join(values[c] for c in cols) + "\n")
    row = records.read_records(spark, str(tmp_path / "old.csv"), 2000).collect()[0]
    assert row.DOB == "" and row.crime1 == "THEFT 2ND" and "extraColumn" not in row.asDict()


def test_damaged_files_are_refused(spark, tmp_path):
    # Invented files: one without a needed column, one with a row cut off halfway.
    cols = [c for c in RECORD_TEXT_COLUMNS if c != "crime1"] + ["Crime1"]
    _write_text(tmp_path / "renamed.csv", "," + ",".join(cols) + "\n" + "r1" + "," * len(cols) + "\n")
    with pytest.raises(ValueError, match="crime1"):
        records.read_records(spark, str(tmp_path / "renamed.csv"), 2000)
    whole = "r1" + "," * len(RECORD_TEXT_COLUMNS)
    _write_text(tmp_path / "cut.csv", "," + ",".join(RECORD_TEXT_COLUMNS) + "\n" + whole + "\nr2,IN CUSTODY\n")
    df = records.read_records(spark, str(tmp_path / "cut.csv"), 2000)
    for read in (df, df.select("custodyStatus")):
        with pytest.raises(Exception, match="(?i)malformed"):
            read.collect()


def test_publish_replaces_only_its_tag(spark, small_dir, tmp_path):
    store = str(tmp_path / "store")
    published = tables.published_population(spark, small_dir)
    stores.seed_store(store, "total_population", published)
    before_other = published.where(F.col("simulation_tag") != "NY_CTC")
    model_jobs.publish_population(spark, small_dir, store)
    first = stores.read_store(spark, store, "total_population").collect()
    assert sorted(r for r in first if r.simulation_tag != "NY_CTC") == sorted(before_other.collect())
    assert len({r.published_at for r in first if r.simulation_tag == "NY_CTC"}) == 1
    model_jobs.publish_population(spark, small_dir, store)
    second = stores.read_store(spark, store, "total_population").collect()
    assert _without_time(first) == _without_time(second)


def _without_time(rows):
    return sorted(tuple(v for k, v in r.asDict().items() if k != "published_at") for r in rows)


def test_publish_checks_schemas_first(spark, tmp_path):
    bad = spark.createDataFrame([("prison", 1.5, 254, "k")], "compartment string, total_population double, time_step bigint, crime_type string")
    ok = spark.createDataFrame([], "compartment string, outflow_to string, total_population double, time_step bigint, crime_type string")
    tr = spark.createDataFrame([], "compartment string, outflow_to string, total_population double, compartment_duration bigint, crime_type string")
    with pytest.raises(InvalidModelInputs):
        stores.publish_model_inputs({"outflows": ok, "transitions": tr, "total_population": bad}, str(tmp_path), "T", dt.datetime(2021, 1, 1))


def test_rewriting_one_year_leaves_others(spark, small_dir, tmp_path):
    path = str(tmp_path / "by_year")
    recs = tables.records(spark, small_dir)
    stores.write_records_by_year(recs, path)
    year_2005 = recs.where(F.col("source_year") == 2005)
    stores.write_records_by_year(year_2005.limit(3), path)
    back = stores.read_records_by_year(spark, path)
    assert back.where(F.col("source_year") == 2005).count() == 3
    others = back.where(F.col("source_year") != 2005)
    assert sorted(others.collect()) == sorted(recs.where(F.col("source_year") != 2005).collect())
    assert sorted(d for d in os.listdir(path) if d.startswith("source_year="))[0] == "source_year=2000"


def test_quarantine_keeps_good_rows_with_bad_fields_blanked(spark, small_dir):
    recs = tables.records(spark, small_dir)
    masked = cleaning.mask_bad_dates(recs)
    bad = cleaning.quarantine_bad_dates(recs)
    assert masked.count() == recs.count()
    assert cleaning.quarantine_bad_dates(masked).count() == 0
    assert bad.count() > 0
    assert sorted(cleaning.clean_stays(masked).collect()) == sorted(cleaning.clean_stays(recs).collect())


def test_partitions_are_written_without_a_sort(spark):
    before = spark.conf.get(WRITERS_CONF)
    with unsorted_writes(spark):
        assert int(spark.conf.get(WRITERS_CONF)) > 21
    assert spark.conf.get(WRITERS_CONF) == before
