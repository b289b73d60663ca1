"""Stock, frequency, minimum-term and snapshot jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.config import DEFAULT
from cohortflow.operators import flows, minimums, sketches, stock, tables as shaping
from cohortflow.operators.cleaning import clean_stays
from cohortflow.plans import tables
from cohortflow.plans.duckdb_sql import POPULATION_CTE, STAYS_CTE
from cohortflow.session import checkpointed


def in_custody(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays whose status is exactly IN CUSTODY."""
    return stock.in_custody(tables.stays(spark, data_dir)).select("record_id", "source_year", "crime_type")


IN_CUSTODY_SQL = f"WITH {STAYS_CTE} SELECT record_id, source_year, crime_type FROM stays WHERE custody_status = 'IN CUSTODY'"


def population_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-custody stays per offense key."""
    return stock.population_by_key(tables.unlabelled_stays(spark, data_dir))


POPULATION_BY_KEY_SQL = f"WITH {POPULATION_CTE} SELECT crime_type, total_population AS n FROM pop"


def total_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head count in custody per key, labelled with the snapshot month 254."""
    return stock.total_population(tables.unlabelled_stays(spark, data_dir))


TOTAL_POPULATION_SQL = f"WITH {POPULATION_CTE} SELECT compartment, total_population, time_step, crime_type FROM pop"


def key_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays per offense key: each key's cohort size."""
    return stock.key_frequencies(tables.unlabelled_stays(spark, data_dir))


KEY_FREQUENCIES_SQL = f"WITH {STAYS_CTE} SELECT crime_type, CAST(count(*) AS BIGINT) AS n FROM stays GROUP BY crime_type"


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct offense keys of all stays."""
    return stock.distinct_keys(tables.unlabelled_stays(spark, data_dir))


DISTINCT_KEYS_SQL = f"WITH {STAYS_CTE} SELECT DISTINCT crime_type FROM stays"


def order_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The population table numbered in ascending key order."""
    return shaping.order_by_keys(total_population(spark, data_dir))


ORDER_BY_KEYS_SQL = (
    f"WITH {POPULATION_CTE} SELECT compartment, total_population, time_step, crime_type, "
    "CAST(row_number() OVER (ORDER BY crime_type) AS BIGINT) AS position FROM pop"
)


def top_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked offense frequency report of the 500 most frequent keys."""
    return shaping.top_keys(key_frequencies(spark, data_dir), 500)


TOP_KEYS_SQL = (
    f"SELECT * FROM (SELECT crime_type, n, CAST(row_number() OVER (ORDER BY n DESC, crime_type) AS BIGINT) AS rank "
    f"FROM ({KEY_FREQUENCIES_SQL})) WHERE rank <= 500"
)


def restamp_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published NY_CTC rows relabelled to month 252."""
    return stock.restamp_snapshot(tables.published_population(spark, data_dir), DEFAULT.simulation_tag, 252)


RESTAMP_SNAPSHOT_SQL = (
    "SELECT simulation_tag, compartment, total_population, CAST(252 AS BIGINT) AS time_step, crime_type, published_at "
    "FROM published_population WHERE simulation_tag = 'NY_CTC'"
)


def compare_published_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recomputed population against the latest NY_CTC upload, per key."""
    return stock.compare_population(
        total_population(spark, data_dir), tables.published_population(spark, data_dir), DEFAULT.simulation_tag
    )


COMPARE_PUBLISHED_POPULATION_SQL = f"""
WITH {POPULATION_CTE},
pub AS (
  SELECT DISTINCT crime_type, total_population FROM published_population
  WHERE simulation_tag = 'NY_CTC'
    AND published_at = (SELECT max(published_at) FROM published_population WHERE simulation_tag = 'NY_CTC')
)
SELECT coalesce(p.crime_type, c.crime_type) AS crime_type,
       CAST(coalesce(p.total_population, 0) AS BIGINT) AS published_n,
       CAST(coalesce(c.total_population, 0) AS BIGINT) AS computed_n,
       CAST(coalesce(c.total_population, 0) - coalesce(p.total_population, 0) AS BIGINT) AS diff
FROM pub p FULL OUTER JOIN pop c ON p.crime_type = c.crime_type
"""


def attach_minimums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stay with the mandatory minimum of its offense key (null when none)."""
    joined = minimums.attach_minimums(tables.stays(spark, data_dir), tables.minimums(spark, data_dir))
    return joined.select("record_id", "source_year", "crime_type", "stay_months", "mm")


ATTACH_MINIMUMS_SQL = (
    f"WITH {STAYS_CTE} SELECT s.record_id, s.source_year, s.crime_type, s.stay_months, m.MM AS mm "
    "FROM stays s LEFT JOIN offense_minimums m ON s.crime_type = m.CRIME"
)


def minimum_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """People in custody grouped by the mandatory minimum of their offense."""
    return minimums.minimum_population(total_population(spark, data_dir), tables.minimums(spark, data_dir))


MINIMUM_POPULATION_SQL = (
    f"WITH {POPULATION_CTE} SELECT m.MM AS mm, CAST(count(*) AS BIGINT) AS n_keys, "
    "CAST(sum(p.total_population) AS BIGINT) AS people "
    "FROM pop p LEFT JOIN offense_minimums m ON p.crime_type = m.CRIME GROUP BY m.MM"
)


def minimum_outflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly admissions split by whether the offense carries a minimum, with minimum years."""
    stays = flows.with_time_step(tables.unlabelled_stays(spark, data_dir))
    return minimums.minimum_outflows(stays, tables.minimums(spark, data_dir))


MINIMUM_OUTFLOWS_SQL = (
    f"WITH {STAYS_CTE} SELECT s.time_step, CAST(count(*) AS BIGINT) AS n_stays, "
    "CAST(count(*) FILTER (WHERE m.MM > 0) AS BIGINT) AS n_minimum, "
    "CAST(coalesce(sum(m.MM), 0.0) AS DOUBLE) AS minimum_years "
    "FROM stays s LEFT JOIN offense_minimums m ON s.crime_type = m.CRIME GROUP BY s.time_step"
)


def unmatched_minimum_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stay keys without a minimum-term row, and lookup rows no stay uses."""
    frequencies = checkpointed(key_frequencies(spark, data_dir))
    return minimums.unmatched_minimum_keys(frequencies, tables.minimums(spark, data_dir))


UNMATCHED_MINIMUM_KEYS_SQL = (
    f"WITH {STAYS_CTE}, f AS (SELECT crime_type, count(*) AS n FROM stays GROUP BY crime_type) "
    "SELECT 'stays' AS side, crime_type, CAST(n AS BIGINT) AS n FROM f "
    "WHERE crime_type NOT IN (SELECT CRIME FROM offense_minimums) UNION ALL "
    "SELECT 'lookup', CRIME, CAST(0 AS BIGINT) FROM offense_minimums WHERE CRIME NOT IN (SELECT crime_type FROM f)"
)


def suggest_minimum_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most similar lookup key for every offense without a minimum, to complete the lookup by hand."""
    frequencies = checkpointed(key_frequencies(spark, data_dir))
    return minimums.suggest_minimum_keys(frequencies, tables.minimums(spark, data_dir))


_TRIPLES_SQL = """
SELECT key, n, mm, regexp_extract(key, '[^|]*$') AS crime_class, list_distinct(list_transform(range(1, length(t) - 1), lambda i: t[i:i + 2])) AS triples
FROM (SELECT *, ' ' || trim(regexp_replace(translate(regexp_replace(key, '[|][^|]*$', ''), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
  '[ \\t\\r\\n\\x{A0}]+', ' ', 'g'), ' ') || ' ' AS t FROM """

SUGGEST_MINIMUM_KEYS_SQL = f"""
WITH missing AS (FROM ({UNMATCHED_MINIMUM_KEYS_SQL}) WHERE side = 'stays'),
asked AS ({_TRIPLES_SQL} (SELECT crime_type AS key, n, NULL AS mm FROM missing))),
known AS ({_TRIPLES_SQL} (SELECT CRIME AS key, 0 AS n, MM AS mm FROM offense_minimums WHERE contains(CRIME, '|')))),
pairs AS (
  SELECT a.key, k.key AS suggested, k.mm, len(list_intersect(a.triples, k.triples)) AS shared, len(a.triples) + len(k.triples) AS sizes
  FROM asked a JOIN known k USING (crime_class)
),
best AS (
  SELECT *, shared / (sizes - shared) AS similarity FROM pairs WHERE shared > 0
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY shared / (sizes - shared) DESC, suggested) = 1
)
SELECT a.key AS crime_type, a.n, suggested, coalesce(similarity, 0) AS similarity, b.mm AS minimum_years
FROM asked a LEFT JOIN best b USING (key)
"""


def approx_top_offenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate most frequent offense keys, from a mergeable frequent-items sketch."""
    return sketches.approx_top_keys(tables.unlabelled_stays(spark, data_dir), k=50)


def approx_distinct_offenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct offense keys among each yearly file's stays."""
    return sketches.approx_distinct_keys(tables.unlabelled_stays(spark, data_dir)).select(
        F.col("source_year").cast("int"), "est_keys"
    )


def custody_by_minimum_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """People in custody per key against its minimum term, to size releases under a repeal."""
    return minimums.custody_against_minimums(tables.unlabelled_stays(spark, data_dir), tables.minimums(spark, data_dir))


CUSTODY_BY_MINIMUM_YEARS_SQL = f"""
WITH {STAYS_CTE},
inside AS (
  SELECT crime_type, greatest(DATE '2021-02-01' - start_date, 0) AS served_days,
         CAST((greatest(DATE '2021-02-01' - start_date, 0) * 12 + 364) // 365 AS BIGINT) AS served_months
  FROM stays WHERE custody_status = 'IN CUSTODY'
)
SELECT i.crime_type, m.MM AS mm, CAST(count(*) AS BIGINT) AS people,
       CAST(count(*) FILTER (WHERE i.served_days >= m.MM * 365) AS BIGINT) AS past_minimum,
       avg(i.served_months) AS mean_months_served
FROM inside i LEFT JOIN offense_minimums m ON i.crime_type = m.CRIME
GROUP BY i.crime_type, m.MM
"""


def custody_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly history of people inside per key, to check projections against."""
    return stock.custody_by_month(tables.unlabelled_stays(spark, data_dir))


CUSTODY_BY_MONTH_SQL = f"""
WITH {STAYS_CTE},
months AS (SELECT g.s AS time_step, CAST(DATE '2000-01-01' + to_months(CAST(g.s - 1 AS INTEGER)) AS DATE) AS day
           FROM generate_series(1, 254) AS g(s))
SELECT m.time_step, s.crime_type, CAST(count(*) AS BIGINT) AS people
FROM months m JOIN stays s ON s.start_date <= m.day AND m.day < s.end_date
GROUP BY m.time_step, s.crime_type
"""


def sentences_at_minimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum sentences against the mandatory minimum per key, to see where it sets the sentence."""
    stays = clean_stays(tables.records(spark, data_dir), labels=False, carry=["minSentence"])
    return minimums.sentences_at_minimum(stays, tables.minimums(spark, data_dir))


_SENTENCES_CTE = STAYS_CTE.replace("SELECT record_id, source_year,", "SELECT record_id, source_year, minSentence,")

SENTENCES_AT_MINIMUM_SQL = f"""
WITH {_SENTENCES_CTE},
read AS (
  SELECT s.crime_type, m.MM, CASE WHEN minSentence = 'LIFE' THEN 100 * 4380
    WHEN regexp_full_match(minSentence, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{2}}')
    THEN 4380 * minSentence[1:2]::INT + 365 * minSentence[4:5]::INT + 12 * minSentence[7:8]::INT END AS length
  FROM stays s JOIN offense_minimums m ON s.crime_type = m.CRIME WHERE m.MM > 0
)
SELECT crime_type, MM AS minimum_years, count(*) AS n_stays, count(*) FILTER (length < 4380 * MM) AS n_below,
       count(*) FILTER (length = 4380 * MM) AS n_at, count(*) FILTER (length > 4380 * MM) AS n_above,
       count(*) FILTER (length IS NULL) AS n_unread
FROM read GROUP BY crime_type, MM
"""
