"""Jobs about people over all yearly files: how long they serve, what changes, who returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.config import DEFAULT
from cohortflow.functions.dates import cap
from cohortflow.operators import breaks, charges, flows, history, people, profile, traits
from cohortflow.plans import tables
from cohortflow.plans.duckdb_sql import HAZARD_CTE, RECORDS_CTE, date_sql
from cohortflow.plans.record_jobs import MERGE_RECORDS_SQL
from cohortflow.schemas import RECORD_TEXT_COLUMNS
from cohortflow.session import checkpointed, new_run_dir
from cohortflow.sources import stores

_MERGED_CTE = f"merged AS ({MERGE_RECORDS_SQL}), {RECORDS_CTE.replace('FROM custody_records', 'FROM merged')}"

# People with a known release or still inside on 1 February 2021, with the months served until then.
_PEOPLE_CTE = f"""{_MERGED_CTE},
seen AS (
  SELECT crime || '|' || crime_class AS crime_type, crime_class, coalesce(d_latest <= DATE '2021-02-01', FALSE) AS released,
         least(coalesce(d_latest, DATE '2021-02-01'), DATE '2021-02-01') - d_orig AS days
  FROM charged
  WHERE d_orig = d_cur AND c1 <> 'NO CRIME RECORD AVAIL' AND (d_latest IS NOT NULL OR status = 'IN CUSTODY')
),
people AS (SELECT *, CAST((days * 12 + 364) // 365 AS BIGINT) AS months FROM seen WHERE days >= 1)"""


def censored_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each offense's people still inside after each month, current inmates counted as such."""
    return people.censored_survival(people.observed_people(tables.records(spark, data_dir)))


CENSORED_SURVIVAL_SQL = f"""
WITH {_PEOPLE_CTE},
exits AS (SELECT crime_type, months, count(*) AS released FROM people WHERE released GROUP BY ALL),
risk AS (
  SELECT e.crime_type, e.months, e.released, count(*) AS at_risk
  FROM exits e JOIN people p ON e.crime_type = p.crime_type AND p.months >= e.months GROUP BY ALL
),
curve AS (
  SELECT *, released / at_risk AS hazard, product(1 - released / at_risk) OVER w AS remaining,
         sum(released / at_risk / nullif(at_risk - released, 0)) OVER w AS spread
  FROM risk WINDOW w AS (PARTITION BY crime_type ORDER BY months)
)
SELECT crime_type, months, released, at_risk, hazard, remaining,
       CASE WHEN remaining > 0 THEN greatest(remaining - 1.96::DOUBLE * remaining * sqrt(spread), 0) ELSE 0 END AS low,
       CASE WHEN remaining > 0 THEN least(remaining + 1.96::DOUBLE * remaining * sqrt(spread), 1) ELSE 0 END AS high
FROM curve
"""


def compare_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether people whose offense carries a minimum serve longer than others of their class."""
    return people.compare_survival(people.observed_people(tables.records(spark, data_dir)), tables.minimums(spark, data_dir))


COMPARE_SURVIVAL_SQL = f"""
WITH {_PEOPLE_CTE},
marked AS (SELECT p.*, coalesce(m.MM > 0, FALSE) AS bound FROM people p LEFT JOIN offense_minimums m ON p.crime_type = m.CRIME),
exits AS (SELECT crime_class, months, count(*) AS d FROM marked WHERE released GROUP BY ALL),
risk AS (
  SELECT e.crime_class, e.months, any_value(e.d) AS d, count(*) AS n, count(*) FILTER (bound) / count(*) AS p
  FROM exits e JOIN marked m ON e.crime_class = m.crime_class AND m.months >= e.months GROUP BY ALL
),
expected AS (
  SELECT crime_class, sum(d * p) AS expected_with, sum(d * p * (1 - p) * (n - d) / (n - 1)) FILTER (n > 1) AS v
  FROM risk GROUP BY crime_class
),
groups AS (
  SELECT crime_class, count(*) FILTER (bound) AS people_with, count(*) FILTER (NOT bound) AS people_without,
         count(*) FILTER (bound AND released) AS released_with
  FROM marked GROUP BY crime_class
)
SELECT crime_class, people_with, people_without, released_with, coalesce(expected_with, 0) AS expected_with,
       CASE WHEN v > 0 THEN (released_with - expected_with) / sqrt(v) END AS z
FROM groups LEFT JOIN expected USING (crime_class) WHERE people_with > 0 AND people_without > 0
"""


def hazard_by_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a minimum, class, age and admission year change the monthly odds of release."""
    return traits.hazard_by_traits(people.observed_people(tables.records(spark, data_dir)), tables.minimums(spark, data_dir))


def admission_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which an offense's admissions change to a new level, to choose where a model run starts."""
    return breaks.admission_breaks(checkpointed(flows.admissions_by_step(tables.unlabelled_stays(spark, data_dir))))


def custody_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's unbroken times in prison out of all files, with the days outside before them."""
    return history.custody_spells(tables.records(spark, data_dir))


_SPELLS_CTE = f"""
dated AS (
  SELECT record_id, source_year, {date_sql('dateReceivedOriginal')} AS o, {date_sql('dateReceivedCurrent')} AS c,
         {date_sql('latestReleaseDate')} AS r FROM custody_records
),
told AS (
  SELECT record_id, source_year, c AS s, r AS e FROM dated WHERE o <= c AND (r > c OR r IS NULL)
  UNION ALL SELECT record_id, source_year, o, r FROM dated WHERE o < r AND r <= c
  UNION ALL SELECT record_id, source_year, c, NULL FROM dated WHERE o < r AND r <= c
),
single AS (
  SELECT record_id, s, e FROM told
  QUALIFY row_number() OVER (PARTITION BY record_id, s ORDER BY source_year DESC, e DESC NULLS LAST) = 1
),
held AS (
  SELECT record_id, s, coalesce(e, DATE '9999-12-31') AS e FROM single a
  WHERE e IS NOT NULL OR NOT EXISTS (SELECT 1 FROM single b WHERE b.record_id = a.record_id AND b.s > a.s)
),
starts AS (
  SELECT record_id, s FROM held a
  WHERE NOT EXISTS (SELECT 1 FROM held b WHERE b.record_id = a.record_id AND b.s < a.s AND b.e >= a.s)
),
spans AS (
  SELECT h.record_id, max(t.s) AS s, any_value(h.e) AS e
  FROM held h JOIN starts t ON h.record_id = t.record_id AND t.s <= h.s GROUP BY h.record_id, h.s
),
spells AS (
  SELECT record_id, s AS start_date, nullif(max(e), DATE '9999-12-31') AS end_date,
         CAST(s - lag(max(e)) OVER (PARTITION BY record_id ORDER BY s) AS BIGINT) AS days_outside
  FROM spans GROUP BY record_id, s
)"""

CUSTODY_SPELLS_SQL = f"WITH {_SPELLS_CTE} SELECT record_id, start_date, end_date, days_outside FROM spells"


def return_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of each offense's releases that ends in a return within one, two and three years."""
    return history.return_schedule(tables.records(spark, data_dir))


RETURN_SCHEDULE_SQL = f"""
WITH {_SPELLS_CTE}, {_MERGED_CTE},
releases AS (
  SELECT a.record_id, ceil(b.days_outside * 12 / 365.0::DOUBLE) AS months
  FROM spells a LEFT JOIN spells b ON a.record_id = b.record_id AND b.start_date - CAST(b.days_outside AS INTEGER) = a.end_date
  WHERE a.end_date <= DATE '2018-02-02'
),
shares AS (
  SELECT crime || '|' || crime_class AS crime_type, avg(coalesce(months <= 12, FALSE)::INT) AS a,
         avg(coalesce(months BETWEEN 13 AND 24, FALSE)::INT) AS b, avg(coalesce(months BETWEEN 25 AND 36, FALSE)::INT) AS c,
         avg(coalesce(months > 36, TRUE)::INT) AS d
  FROM releases JOIN charged USING (record_id) WHERE c1 <> 'NO CRIME RECORD AVAIL' GROUP BY ALL
)
SELECT 'release' AS compartment, 'prison' AS outflow_to, a AS total_population, 12::BIGINT AS compartment_duration, crime_type FROM shares
UNION ALL SELECT 'release', 'prison', b, 24, crime_type FROM shares
UNION ALL SELECT 'release', 'prison', c, 36, crime_type FROM shares
UNION ALL SELECT 'release', 'release_full', d, 36, crime_type FROM shares
UNION ALL SELECT 'release_full', 'release_full', 1, 36, crime_type FROM shares
"""


def record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each record with the years it was valid, kept as a stored table.

    All files but the oldest start the store, and the oldest is added to it like any late file.
    """
    folder, records = new_run_dir(spark, "record_history"), tables.records(spark, data_dir)
    oldest = records.agg(F.min("source_year")).first()[0]
    if oldest is None:
        return history.record_versions(history.yearly_rows(records))
    stored = stores.start_history(records.where(F.col("source_year") > oldest), f"{folder}/rows", f"{folder}/first_versions")
    return stores.add_to_history(records.where(F.col("source_year") == oldest), oldest, f"{folder}/rows", stored, f"{folder}/versions")


def _changed_sql(column: str) -> str:
    return (
        f"CASE WHEN {column} <> lag({column}) OVER y AND coalesce({date_sql(column)} <> lag({date_sql(column)}) OVER y, TRUE) "
        f"THEN '{column}' END"
    )


RECORD_HISTORY_SQL = f"""
WITH yearly AS ({MERGE_RECORDS_SQL.replace('PARTITION BY record_id', 'PARTITION BY record_id, source_year')}),
compared AS (
  SELECT *, row_number() OVER y AS place, concat_ws(',', {', '.join(_changed_sql(c) for c in RECORD_TEXT_COLUMNS)}) AS changed
  FROM yearly WINDOW y AS (PARTITION BY record_id ORDER BY source_year)
)
SELECT record_id, source_year AS valid_from, lead(source_year) OVER (PARTITION BY record_id ORDER BY source_year) AS valid_to,
       changed, {', '.join(RECORD_TEXT_COLUMNS)}
FROM compared WHERE place = 1 OR changed <> ''
"""


def hazard_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's monthly release hazards with error bands, as one record can stand in several files."""
    return people.hazard_bands(tables.stays(spark, data_dir), cap(F.col("stay_months"), DEFAULT.month_cap))


HAZARD_BANDS_SQL = f"""
WITH {HAZARD_CTE},
mine AS (SELECT record_id, crime_type, least(stay_months, 360) AS d, count(*) AS n FROM stays GROUP BY ALL),
pairs AS (
  SELECT h.crime_type, h.d, any_value(h.hazard) AS hazard, any_value(h.at_risk) AS at_risk, m.record_id,
         coalesce(sum(m.n) FILTER (m.d = h.d), 0) AS e, sum(m.n) AS a
  FROM haz h JOIN mine m ON h.crime_type = m.crime_type AND m.d >= h.d GROUP BY h.crime_type, h.d, m.record_id
),
errors AS (
  SELECT crime_type, d, any_value(hazard) AS hazard, count(*) AS n_records,
         sqrt(sum((e - hazard * a) ** 2)) / any_value(at_risk) AS std_error
  FROM pairs GROUP BY crime_type, d
)
SELECT crime_type, d AS compartment_duration, hazard, n_records, std_error,
       greatest(hazard - 1.96::DOUBLE * std_error, 0) AS low, least(hazard + 1.96::DOUBLE * std_error, 1) AS high
FROM errors
"""


def charge_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charges found together in a record, and how much more often than chance."""
    return charges.charge_combinations(tables.records(spark, data_dir))


CHARGE_COMBINATIONS_SQL = f"""
WITH merged AS ({MERGE_RECORDS_SQL}),
kept AS (SELECT * FROM merged WHERE crime1 <> 'NO CRIME RECORD AVAIL'),
held AS ({' UNION '.join(f"SELECT record_id, crime{i} || '|' || class{i} AS charge FROM kept WHERE crime{i} <> ''" for i in range(1, 5))}),
total AS (SELECT count(*) AS n FROM kept),
own AS (SELECT charge, count(*) / any_value(total.n) AS share FROM held, total GROUP BY charge),
pairs AS (SELECT a.record_id, [a.charge, b.charge] AS s FROM held a JOIN held b ON a.record_id = b.record_id AND a.charge < b.charge),
triples AS (SELECT p.record_id, list_append(s, charge) AS s FROM pairs p JOIN held h ON p.record_id = h.record_id AND s[2] < charge),
fours AS (SELECT t.record_id, list_append(s, charge) AS s FROM triples t JOIN held h ON t.record_id = h.record_id AND s[3] < charge),
sets AS (SELECT s, count(*) AS n FROM (FROM pairs UNION ALL FROM triples UNION ALL FROM fours) GROUP BY s)
SELECT s[1] AS charge1, s[2] AS charge2, coalesce(s[3], '') AS charge3, coalesce(s[4], '') AS charge4, sets.n,
       sets.n / total.n / (a.share * b.share * coalesce(c.share, 1) * coalesce(d.share, 1)) AS lift
FROM sets CROSS JOIN total JOIN own a ON s[1] = a.charge JOIN own b ON s[2] = b.charge
LEFT JOIN own c ON s[3] = c.charge LEFT JOIN own d ON s[4] = d.charge
WHERE sets.n * 5000 >= total.n
"""


def profile_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blanks, values, new values and the commonest value of every column in every yearly file."""
    return profile.profile_files(tables.records(spark, data_dir))


_CELLS_SQL = " UNION ALL ".join(
    f"SELECT source_year, '{c}' AS column_name, coalesce({c}, '') AS v FROM custody_records" for c in RECORD_TEXT_COLUMNS
)

PROFILE_FILES_SQL = f"""
WITH counted AS (SELECT source_year, column_name, v, count(*) AS n FROM ({_CELLS_SQL}) GROUP BY ALL),
first_seen AS (SELECT column_name, v, min(source_year) AS since FROM counted GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source_year, column_name ORDER BY v = '', n DESC, v) AS place
  FROM counted JOIN first_seen USING (column_name, v)
)
SELECT source_year, column_name, CAST(sum(n) AS BIGINT) AS n_rows, CAST(coalesce(sum(n) FILTER (v = ''), 0) AS BIGINT) AS n_blank,
       count(*) FILTER (v <> '') AS n_values, count(*) FILTER (v <> '' AND since = source_year) AS n_new,
       max(v) FILTER (place = 1 AND v <> '') AS top_value, coalesce(max(n) FILTER (place = 1 AND v <> ''), 0) AS top_n
FROM ranked GROUP BY source_year, column_name
"""
