from cohortflow.__main__ import available_jobs, main


def test_every_job_is_available():
    jobs = available_jobs()
    assert {"model_inputs", "clean_stays", "transitions", "total_population", "custody_by_minimum_years"} <= set(jobs)
    assert "run_model_inputs" not in jobs and "daily_hazards_sql" not in jobs


def test_a_job_writes_its_result(spark, small_dir, tmp_path):
    out = str(tmp_path / "population")
    main(["total_population", small_dir, "--out", out])
    assert spark.read.parquet(out).count() > 0
