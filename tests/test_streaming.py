"""Streaming jobs: files landing in any order, a stop and a restart, same result as batch."""

from pyspark.sql import functions as F

from cohortflow.operators import cleaning, flows, merging, stock, summary
from cohortflow.plans import model_jobs, tables
from cohortflow.streaming import jobs, model

FIRST = [2012, 2003, 2019]
LATER = [2020, 2007, 2015]


def _land(spark, small_dir, landing, years):
    recs = tables.records(spark, small_dir)
    for y in years:
        recs.where(F.col("source_year") == y).coalesce(1).write.parquet(f"{landing}/year_{y}")


def test_ingest_survives_a_restart(spark, small_dir, tmp_path):
    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "stays"), str(tmp_path / "ck")
    _land(spark, small_dir, landing, FIRST)
    jobs.ingest_stays(spark, f"{landing}/*", out, ck)
    _land(spark, small_dir, landing, LATER)
    jobs.ingest_stays(spark, f"{landing}/*", out, ck)
    again = jobs.ingest_stays(spark, f"{landing}/*", out, ck)
    expected = cleaning.clean_stays(tables.records(spark, small_dir, FIRST + LATER))
    assert sorted(again.collect()) == sorted(expected.collect())


def test_current_rows_follow_files_in_any_order(spark, small_dir, tmp_path):
    landing, log, ck = (str(tmp_path / name) for name in ("landing", "changes", "ck"))
    _land(spark, small_dir, landing, FIRST)
    jobs.maintain_current_records(spark, f"{landing}/*", log, ck, files_per_batch=1)
    _land(spark, small_dir, landing, [2007])
    found = jobs.maintain_current_records(spark, f"{landing}/*", log, ck)
    records = tables.records(spark, small_dir)
    expected = merging.current_records(records.where(F.col("source_year").isin(FIRST + [2007])))
    assert sorted(found.collect()) == sorted(expected.collect())
    # The late file wrote rows of its own people only.
    last = spark.read.parquet(f"{log}/batch={len(FIRST):012d}")
    assert last.count() == records.where("source_year = 2007").select("record_id").distinct().count()


def test_summary_stream_equals_batch_after_restart(spark, small_dir, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "run")
    _land(spark, small_dir, landing, FIRST)
    model.stream_admissions(spark, f"{landing}/*", root)
    _land(spark, small_dir, landing, LATER)
    counts = model.stream_admissions(spark, f"{landing}/*", root)
    counts_again = model.stream_admissions(spark, f"{landing}/*", root)
    stays = cleaning.clean_stays(tables.records(spark, small_dir, FIRST + LATER))
    assert sorted(counts.collect()) == sorted(flows.admissions_by_step(stays).collect())
    assert sorted(counts_again.collect()) == sorted(counts.collect())
    pop = model.stream_population(spark, f"{landing}/*", root)
    assert sorted(pop.collect()) == sorted(stock.total_population(stays).collect())


def test_replayed_batch_rebuilds_the_same_snapshot(spark, small_dir, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "run")
    _land(spark, small_dir, landing, [2004, 2008])
    jobs.maintain_summary(spark, f"{landing}/*", f"{root}/summary", f"{root}/checkpoint", files_per_batch=1)
    ids = jobs.snapshot_ids(spark, f"{root}/summary")
    assert len(ids) == 2
    last = jobs.latest_summary(spark, f"{root}/summary")
    expected = sorted(last.collect())
    assert expected == sorted(summary.cohort_summary(tables.records(spark, small_dir, [2004, 2008])).collect())
    # Without its commit the last batch counts as unfinished, and the next run repeats it.
    commits = tmp_path / "run" / "checkpoint" / "commits"
    for name in ("1", ".1.crc"):
        (commits / name).unlink()
    again = jobs.maintain_summary(spark, f"{landing}/*", f"{root}/summary", f"{root}/checkpoint", files_per_batch=1)
    assert (commits / "1").exists()
    assert jobs.snapshot_ids(spark, f"{root}/summary") == ids
    assert sorted(again.collect()) == expected


def test_old_snapshots_of_a_run_go(spark, small_dir, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "run")
    _land(spark, small_dir, landing, FIRST + LATER)
    jobs.maintain_summary(spark, f"{landing}/*", f"{root}/summary", f"{root}/checkpoint", files_per_batch=2)
    assert jobs.snapshot_ids(spark, f"{root}/summary") == [1, 2]


def test_model_stream_publishes_batch_tables(spark, small_dir, tmp_path):
    landing, root, store = str(tmp_path / "landing"), str(tmp_path / "run"), str(tmp_path / "store")
    _land(spark, small_dir, landing, FIRST + LATER)
    streamed = model.stream_model_inputs(spark, f"{landing}/*", root, store)
    batch = model_jobs.model_tables(summary.cohort_summary(tables.records(spark, small_dir, FIRST + LATER))).stacked()
    assert sorted(streamed.collect()) == sorted(batch.collect())
    published = spark.read.parquet(f"{store}/total_population").where(F.col("simulation_tag") == "NY_CTC")
    assert published.count() == batch.where(F.col("table_name") == "total_population").count()


def test_model_stream_computes_each_table_once(spark, small_dir, tmp_path, monkeypatch):
    landing, published = str(tmp_path / "landing"), []
    _land(spark, small_dir, landing, FIRST[:1])
    # The store keeps the tables itself; a cache before it would compute and hold them twice.
    monkeypatch.setattr(model.stores, "publish_model_inputs", lambda tables, *_: published.extend(df.is_cached for df in tables.values()))
    model.stream_model_inputs(spark, f"{landing}/*", str(tmp_path / "run"), str(tmp_path / "store"))
    assert published == [False] * 3
