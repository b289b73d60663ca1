"""Every job with a DuckDB statement gives the same rows as DuckDB running that SQL."""

import inspect

import pytest

from cohortflow.plans import flow_jobs, model_jobs, person_jobs, projection_jobs, record_jobs, stock_jobs, survival_jobs
from tests.helpers import compare

MODULES = (record_jobs, flow_jobs, survival_jobs, stock_jobs, person_jobs, projection_jobs, model_jobs)


def _jobs():
    found = []
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if fn.__module__ == module.__name__ and isinstance(sql, str):
                found.append(pytest.param(fn, sql, id=name))
    return found


JOBS = _jobs()


def test_jobs_have_duckdb_statements():
    assert len(JOBS) >= 60


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS)
def test_job_matches_duckdb_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert compare(job(spark, data_dir), sql, data_dir) == []
