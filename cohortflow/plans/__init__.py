"""Jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

Beside each job sits a constant ``<JOB>_SQL`` stating the same result in DuckDB
SQL, used by the tests as an independent statement of the result.
"""
