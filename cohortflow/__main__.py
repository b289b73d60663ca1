"""Run one job from the command line.

    python -m cohortflow model_inputs /data/custody --out /data/model_inputs
    spark-submit --py-files cohortflow.zip cohortflow/__main__.py model_inputs /data/custody --out /data/model_inputs

The job reads the tables in DATA_DIR and its result is written as Parquet to
--out (replaced if it exists), or shown when --out is not given.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from cohortflow.plans import flow_jobs, model_jobs, person_jobs, projection_jobs, record_jobs, stock_jobs, survival_jobs

_MODULES = (record_jobs, flow_jobs, survival_jobs, stock_jobs, person_jobs, projection_jobs, model_jobs)


def available_jobs() -> dict:
    """Every ``(spark, data_dir)`` job of the plans modules, by name."""
    jobs = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"] and params[2:] in ([], ["run_id"]):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="cohortflow", description="Run one cohortflow job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("data_dir", help="folder with custody_records.parquet and the lookup tables")
    parser.add_argument("--out", help="Parquet path for the result; shown on the console when absent")
    parser.add_argument("--run-id", help="suffix of the versioned files of jobs that write them")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"cohortflow-{args.job}").getOrCreate()
    options = {"run_id": args.run_id} if args.run_id else {}
    result = jobs[args.job](spark, args.data_dir, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
