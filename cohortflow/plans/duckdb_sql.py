"""Shared pieces of the DuckDB SQL that restates each job for the tests.

The SQL restates each result independently of the Spark code, over views named
like the tables: ``custody_records``, ``offense_minimums`` and
``published_population``.
"""

from __future__ import annotations


def date_sql(expr: str) -> str:
    """A date from record text: M/d/yyyy or yyyy-MM-dd naming a real day, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match(coalesce({expr}, ''), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"AND NOT suffix({expr}, '/0000') THEN try_strptime({expr}, '%m/%d/%Y')::DATE "
        f"WHEN regexp_full_match(coalesce({expr}, ''), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"AND NOT prefix({expr}, '0000-') THEN try_strptime({expr}, '%Y-%m-%d')::DATE END)"
    )


# Records with blanks as '', the conditional text resolved and the parsed dates.
RECORDS_CTE = f"""
rec AS (
  SELECT record_id, source_year,
         coalesce(custodyStatus, '') AS status,
         {date_sql('dateReceivedOriginal')} AS d_orig,
         {date_sql('dateReceivedCurrent')} AS d_cur,
         {date_sql('latestReleaseDate')} AS d_latest,
         CASE WHEN coalesce(conditionalReleaseDate, '') = 'NONE' THEN coalesce(earliestReleaseDate, '')
              ELSE coalesce(conditionalReleaseDate, '') END AS cond,
         coalesce(crime1, '') AS c1, coalesce(class1, '') AS k1,
         coalesce(crime2, '') AS c2, coalesce(class2, '') AS k2,
         coalesce(crime3, '') AS c3, coalesce(class3, '') AS k3,
         coalesce(crime4, '') AS c4, coalesce(class4, '') AS k4
  FROM custody_records
),
rec_end AS (
  SELECT *, coalesce(d_latest, CASE WHEN cond = 'LIFE' THEN DATE '2222-02-22' ELSE {date_sql('cond')} END) AS end_d
  FROM rec
),
scan2 AS (
  SELECT *, k2 <> '' AS open2,
         CASE WHEN k2 <> '' AND k2 < k1 THEN 2 ELSE 1 END AS pick2,
         CASE WHEN k2 <> '' AND k2 < k1 THEN k2 ELSE k1 END AS best2
  FROM rec_end
),
scan3 AS (
  SELECT *, open2 AND k3 <> '' AS open3,
         CASE WHEN open2 AND k3 <> '' AND k3 < best2 THEN 3 ELSE pick2 END AS pick3,
         CASE WHEN open2 AND k3 <> '' AND k3 < best2 THEN k3 ELSE best2 END AS best3
  FROM scan2
),
scan4 AS (
  SELECT *,
         CASE WHEN open3 AND k4 <> '' AND k4 < best3 THEN 4 ELSE pick3 END AS slot
  FROM scan3
),
charged AS (
  SELECT *,
         CASE slot WHEN 1 THEN c1 WHEN 2 THEN c2 WHEN 3 THEN c3 ELSE c4 END AS crime,
         CASE slot WHEN 1 THEN k1 WHEN 2 THEN k2 WHEN 3 THEN k3 ELSE k4 END AS crime_class
  FROM scan4
)"""

# clean_stays restated: first admissions with a crime record and a stay of at least one day.
STAYS_CTE = f"""{RECORDS_CTE},
stays AS (
  SELECT record_id, source_year, status AS custody_status, d_orig AS start_date, end_d AS end_date,
         CAST(end_d - d_orig AS BIGINT) AS stay_days,
         CAST((CAST(end_d - d_orig AS BIGINT) * 12 + 364) // 365 AS BIGINT) AS stay_months,
         crime || '|' || crime_class AS crime_type,
         CAST(month(d_orig) + 12 * (year(d_orig) - 2000) AS BIGINT) AS time_step
  FROM charged
  WHERE d_orig = d_cur AND c1 <> 'NO CRIME RECORD AVAIL' AND end_d - d_orig >= 1
)"""

# Histogram of capped months and the hazard pieces, counted as cohort minus cumulative exits.
HAZARD_CTE = f"""{STAYS_CTE},
capped AS (SELECT crime_type, CAST(CASE WHEN stay_months > 360 THEN 360 ELSE stay_months END AS BIGINT) AS d FROM stays),
hist AS (SELECT crime_type, d, count(*) AS n FROM capped GROUP BY crime_type, d),
life AS (
  SELECT crime_type, d, n,
         sum(n) OVER (PARTITION BY crime_type) AS cohort,
         sum(n) OVER (PARTITION BY crime_type ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM hist
),
haz AS (
  SELECT crime_type, d, CAST(n AS BIGINT) AS exits, CAST(cohort - cum + n AS BIGINT) AS at_risk,
         CAST(n AS DOUBLE) / CAST(cohort - cum + n AS DOUBLE) AS hazard, CAST(cohort AS BIGINT) AS cohort,
         CAST(cum AS BIGINT) AS cum
  FROM life
)"""

# Monthly admission counts and the global gap rows.
COUNTS_CTE = f"""{STAYS_CTE},
counts AS (SELECT time_step, crime_type, CAST(count(*) AS BIGINT) AS n FROM stays GROUP BY time_step, crime_type),
bounds AS (SELECT min(time_step) AS lo, max(time_step) AS hi FROM stays),
gap_steps AS (
  SELECT CAST(g.s AS BIGINT) AS time_step
  FROM bounds, generate_series(bounds.lo, bounds.hi - 1) AS g(s)
  WHERE bounds.lo IS NOT NULL AND g.s NOT IN (SELECT time_step FROM stays)
),
fill_label AS (SELECT max(crime_type) AS crime_type FROM stays WHERE time_step = (SELECT hi FROM bounds))"""

# Per-key head counts in custody.
POPULATION_CTE = f"""{STAYS_CTE},
pop AS (
  SELECT 'prison' AS compartment, CAST(count(*) AS BIGINT) AS total_population, CAST(254 AS BIGINT) AS time_step, crime_type
  FROM stays WHERE custody_status = 'IN CUSTODY' GROUP BY crime_type
)"""

# The five post-release rows.
SCHEDULE_CTE = """
schedule AS (
  SELECT * FROM (VALUES
    ('release', 'prison', 0.215::DOUBLE, 12::BIGINT),
    ('release', 'prison', 0.1462::DOUBLE, 24::BIGINT),
    ('release', 'prison', 0.0731::DOUBLE, 36::BIGINT),
    ('release', 'release_full', 0.57::DOUBLE, 36::BIGINT),
    ('release_full', 'release_full', 1.0::DOUBLE, 36::BIGINT)
  ) AS t(compartment, outflow_to, total_population, compartment_duration)
)"""
