"""Cleaning of raw custody records into stays.

Each stage is a narrow transformation (no shuffle): Catalyst fuses the whole
chain from the Parquet scan to the stay rows into one code-generated stage, and
pushes the column pruning into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.config import DEFAULT, ModelConfig
from cohortflow.functions.charges import most_serious
from cohortflow.functions.dates import date_literal, is_bad_date_text, parse_date, stay_days, stay_months
from cohortflow.functions.text import blank
from cohortflow.schemas import DATE_COLUMNS, RECORD_COLUMNS, STAY_COLUMNS

# ---------------------------------------------------------------- column rules


def start_date() -> Column:
    """Start of the stay: the first admission date."""
    return parse_date(F.col("dateReceivedOriginal"))


def is_first_admission() -> Column:
    """Both admission dates parse and name the same day; two missing dates differ."""
    return F.coalesce(parse_date(F.col("dateReceivedOriginal")) == parse_date(F.col("dateReceivedCurrent")), F.lit(False))


def has_crime_record(cfg: ModelConfig = DEFAULT) -> Column:
    """``crime1`` is not exactly the no-record placeholder (null reads as ``''``)."""
    return blank(F.col("crime1")) != cfg.placeholder_crime


def conditional_release(cfg: ModelConfig = DEFAULT) -> Column:
    """Conditional release text, taking the earliest release value where it says ``NONE``.

    A blank conditional date does not fall back.
    """
    cond = blank(F.col("conditionalReleaseDate"))
    return F.when(cond == cfg.none_sentinel, blank(F.col("earliestReleaseDate"))).otherwise(cond)


def projected_release(cfg: ModelConfig = DEFAULT) -> Column:
    """Projected release date: ``LIFE`` is the far-future date, other text is parsed.

    ``NONE`` is resolved first, so ``NONE`` with an earliest release of ``LIFE``
    reaches the far-future date.
    """
    text = conditional_release(cfg)
    return F.when(text == cfg.life_sentinel, date_literal(cfg.far_future)).otherwise(parse_date(text))


def end_date(cfg: ModelConfig = DEFAULT) -> Column:
    """Actual release date when it parses, else the projected one; the actual date
    wins even for someone still in custody."""
    return F.coalesce(parse_date(F.col("latestReleaseDate")), projected_release(cfg))


# ---------------------------------------------------------------- stage operators


def parse_dates(records: DataFrame, columns: Sequence[str] = DATE_COLUMNS) -> DataFrame:
    """Type ``columns`` as dates; blank and junk text becomes null."""
    return records.select("record_id", "source_year", *[parse_date(F.col(c)).alias(c) for c in columns])


def first_admissions(records: DataFrame) -> DataFrame:
    """Keep rows whose two admission dates name the same day, with ``start_date``.

    Re-entry rows are dropped whole, so they reach none of the model tables.
    """
    return records.where(is_first_admission()).withColumn("start_date", start_date())


def drop_placeholder(records: DataFrame, cfg: ModelConfig = DEFAULT) -> DataFrame:
    """Drop rows whose first charge is the no-record placeholder; other slots are not tested."""
    return records.where(has_crime_record(cfg))


def fallback_on_sentinel(records: DataFrame, cfg: ModelConfig = DEFAULT) -> DataFrame:
    """Add ``conditional_release``: the conditional release text with ``NONE`` resolved."""
    return records.withColumn("conditional_release", conditional_release(cfg))


def replace_sentinel(records: DataFrame, cfg: ModelConfig = DEFAULT) -> DataFrame:
    """Add ``projected_release`` as a date, ``LIFE`` becoming the far-future date."""
    return records.withColumn("projected_release", projected_release(cfg))


def resolve_end_date(records: DataFrame, cfg: ModelConfig = DEFAULT) -> DataFrame:
    """Add ``end_date``: the actual release date if known, else the projected one."""
    return records.withColumn("end_date", end_date(cfg))


def with_stay_days(records: DataFrame, cfg: ModelConfig = DEFAULT) -> DataFrame:
    """Add ``start_date``, ``end_date`` and ``stay_days`` (null when either date is)."""
    return (
        records.withColumn("start_date", start_date())
        .withColumn("end_date", end_date(cfg))
        .withColumn("stay_days", stay_days(F.col("start_date"), F.col("end_date")))
    )


def positive_stays(df: DataFrame, days: str = "stay_days") -> DataFrame:
    """Keep stays of one day or more; zero, negative and missing lengths are dropped."""
    return df.where(F.col(days) >= 1)


def with_stay_months(df: DataFrame, days: str = "stay_days") -> DataFrame:
    """Add ``stay_months``: days in model months of 365/12 days, rounded up."""
    return df.withColumn("stay_months", stay_months(F.col(days)))


def select_stay_columns(records: DataFrame, columns: Sequence[str] = STAY_COLUMNS) -> DataFrame:
    """Trim records to the label, the file year and the working columns, null text as ``''``."""
    return records.select("record_id", "source_year", *[blank(F.col(c)).alias(c) for c in columns])


def with_offense(records: DataFrame, cfg: ModelConfig = DEFAULT) -> DataFrame:
    """Add ``crime_type``, the ``description|class`` key of the most serious charge."""
    chosen = most_serious()
    return records.withColumn(
        "crime_type", F.concat(chosen["crime"], F.lit(cfg.key_separator), chosen["crime_class"])
    )


def resolved_stays(records: DataFrame, cfg: ModelConfig = DEFAULT, carry: Sequence[str] = ()) -> DataFrame:
    """Every record with its parsed dates, stay length, offense key and stage flags.

    Built as staged projections so that each date is parsed once per row: Spark
    shares repeated expressions only where they are always evaluated (not on the
    right of ``AND`` or inside ``CASE`` branches), and it does not merge a
    projection back into the next one when that would evaluate a costly value
    twice.  Columns: ``record_id, source_year, custody_status, start_date,
    end_date, stay_days, crime_type, first_admission, crime_record, positive``, and
    the record columns named in ``carry``.
    """
    chosen = most_serious()
    parsed = records.select(
        "record_id",
        "source_year",
        blank(F.col("custodyStatus")).alias("custody_status"),
        parse_date(F.col("dateReceivedOriginal")).alias("start_date"),
        parse_date(F.col("dateReceivedCurrent")).alias("current_date"),
        end_date(cfg).alias("end_date"),
        has_crime_record(cfg).alias("crime_record"),
        F.concat(chosen["crime"], F.lit(cfg.key_separator), chosen["crime_class"]).alias("crime_type"),
        *carry,
    )
    flagged = parsed.select(
        "record_id",
        "source_year",
        "custody_status",
        "start_date",
        "end_date",
        stay_days(F.col("start_date"), F.col("end_date")).alias("stay_days"),
        "crime_type",
        F.coalesce(F.col("start_date") == F.col("current_date"), F.lit(False)).alias("first_admission"),
        "crime_record",
        *carry,
    )
    return flagged.withColumn(
        "positive",
        F.col("first_admission") & F.col("crime_record") & F.coalesce(F.col("stay_days") >= 1, F.lit(False)),
    )


def clean_stays(
    records: DataFrame, cfg: ModelConfig = DEFAULT, labels: bool = True, carry: Sequence[str] = ()
) -> DataFrame:
    """One row per valid first admission: dates, stay length and offense key.

    Tests, in order: first admission, a crime record, a stay of at least one day.
    Repeated rows are kept and counted each time.  Nothing here shuffles.
    Without ``labels`` the result has no ``record_id``, the largest column, and
    the scan doesn't read it; counts don't need it.  Record columns named in
    ``carry`` come along unchanged.

    A row that fails yields no output through a generator rather than a filter:
    Catalyst pushes filters below projections by substituting their expressions,
    which would parse every date a second time; a generator over the resolved
    columns keeps one parse per date and about halves the cost of the step.
    """
    row = F.struct(
        *["record_id"] * labels,
        "source_year",
        "custody_status",
        "start_date",
        "end_date",
        "stay_days",
        stay_months(F.col("stay_days")).alias("stay_months"),
        "crime_type",
        *carry,
    )
    return resolved_stays(records, cfg, carry).select(F.inline(F.when(F.col("positive"), F.array(row))))


# ---------------------------------------------------------------- funnel and quality


def measured_reentry_rate(records: DataFrame) -> float | None:
    """Share of records that are re-entries, among those whose two admission dates both parse."""
    original, current = parse_date(F.col("dateReceivedOriginal")), parse_date(F.col("dateReceivedCurrent"))
    return records.agg(F.avg((original != current).cast("int"))).first()[0]

FUNNEL_STAGES = ("raw", "first_admission", "crime_record", "positive_stay")


def _stage_counts(cfg: ModelConfig) -> list[Column]:
    flags = [F.lit(True), F.col("first_admission"), F.col("first_admission") & F.col("crime_record"), F.col("positive")]
    return [F.count_if(flag).cast("bigint").alias(f"n{i + 1}") for i, flag in enumerate(flags)]


def _unpivot_stages(wide: DataFrame, ids: Sequence[str]) -> DataFrame:
    stacked = ", ".join(f"{i + 1}L, '{name}', n{i + 1}" for i, name in enumerate(FUNNEL_STAGES))
    return wide.selectExpr(*ids, f"stack({len(FUNNEL_STAGES)}, {stacked}) as (step, stage, n)")


def filter_funnel(records: DataFrame, cfg: ModelConfig = DEFAULT) -> DataFrame:
    """Rows passing each cleaning stage and all earlier ones: one global aggregate
    (partial counts per task, a single tiny final merge) unpivoted to four rows."""
    return _unpivot_stages(resolved_stays(records, cfg).agg(*_stage_counts(cfg)), [])


def funnel_by_year(records: DataFrame, cfg: ModelConfig = DEFAULT) -> DataFrame:
    """The funnel per file year; stages without rows give 0."""
    return _unpivot_stages(resolved_stays(records, cfg).groupBy("source_year").agg(*_stage_counts(cfg)), ["source_year"])


QUARANTINE_COLUMNS = (
    "dateReceivedOriginal",
    "dateReceivedCurrent",
    "latestReleaseDate",
    "earliestReleaseDate",
    "conditionalReleaseDate",
)


def _sentinels_for(column: str, cfg: ModelConfig) -> tuple[str, ...]:
    if column in ("earliestReleaseDate", "conditionalReleaseDate"):
        return (cfg.none_sentinel, cfg.life_sentinel)
    return ()


def with_bad_dates(
    records: DataFrame, columns: Sequence[str] = QUARANTINE_COLUMNS, cfg: ModelConfig = DEFAULT
) -> DataFrame:
    """The records with bad date fields blanked and listed in ``bad_dates``.

    A field is bad if its text is neither blank, a date nor an allowed sentinel.  The list
    comes out of a generator, so each field is checked once however often it is used.
    """
    entries = [
        F.when(
            is_bad_date_text(F.col(c), _sentinels_for(c, cfg)),
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")),
        )
        for c in columns
    ]
    listed = records.select("*", F.explode(F.array(F.array_compact(F.array(*entries)))).alias("bad_dates"))

    def kept(column: str) -> Column:
        return F.when(F.exists("bad_dates", lambda bad: bad["column_name"] == column), F.lit("")).otherwise(F.col(column))

    return listed.withColumns({c: kept(c) for c in columns})


def quarantine_bad_dates(
    records: DataFrame, columns: Sequence[str] = QUARANTINE_COLUMNS, cfg: ModelConfig = DEFAULT
) -> DataFrame:
    """One row per record and bad date field, with its text; no shuffle."""
    return with_bad_dates(records, columns, cfg).select("record_id", "source_year", F.inline("bad_dates"))


def mask_bad_dates(
    records: DataFrame, columns: Sequence[str] = QUARANTINE_COLUMNS, cfg: ModelConfig = DEFAULT
) -> DataFrame:
    """The records with every quarantined field blanked, so they continue as missing."""
    return with_bad_dates(records, columns, cfg).drop("bad_dates")


def reentry_rates(records: DataFrame) -> DataFrame:
    """Re-entries per file year: records whose two admission dates both parse and
    differ, against those where both parse, plus the rows with a missing date.

    Lets the recidivism rate the model assumes be checked against the records.
    """
    first = parse_date(F.col("dateReceivedOriginal"))
    current = parse_date(F.col("dateReceivedCurrent"))
    dated = records.select("source_year", first.alias("first"), current.alias("current"))
    both = F.col("first").isNotNull() & F.col("current").isNotNull()
    counts = dated.groupBy("source_year").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_records"),
        F.count_if(both & (F.col("first") != F.col("current"))).cast("bigint").alias("n_reentries"),
        F.count_if(~both).cast("bigint").alias("n_undated"),
    )
    dated_rows = F.col("n_records") - F.col("n_undated")
    return counts.withColumn(
        "reentry_share", F.when(dated_rows > 0, F.col("n_reentries").cast("double") / dated_rows.cast("double"))
    )


def duplicate_records(records: DataFrame, columns: Sequence[str] = RECORD_COLUMNS) -> DataFrame:
    """Record labels found in two or more rows, with their row, file and version counts.

    Rows are compared by a SHA-256 of their texts, each with its length, and null kept apart
    from ``''``.  Copies are counted first, then versions per label, both combined per task
    before they shuffle, so neither a hot label nor a large group of copies lands on one task.
    """
    texts = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in columns if c not in ("record_id", "source_year")]
    versions = records.groupBy("record_id", "source_year", F.unhex(F.sha2(F.concat(*texts), 256)).alias("version")).agg(
        F.count(F.lit(1)).alias("copies")
    )
    return (
        versions.groupBy("record_id")
        .agg(
            F.sum("copies").cast("bigint").alias("n_rows"),
            # The file years of one label are few (one per yearly file), so the set
            # stays small and merges map-side like any other partial aggregate.
            F.size(F.collect_set("source_year")).cast("bigint").alias("n_files"),
            F.count(F.lit(1)).cast("bigint").alias("n_versions"),
        )
        .where(F.col("n_rows") >= 2)
    )
