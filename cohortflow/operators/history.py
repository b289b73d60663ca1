"""What happened to each record over the yearly files: its versions, its spells in prison, its returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.config import DEFAULT, ModelConfig
from cohortflow.filters import may_repeat
from cohortflow.functions.charges import most_serious
from cohortflow.functions.dates import date_literal, parse_date, stay_days, stay_months
from cohortflow.functions.text import blank
from cohortflow.operators.cleaning import has_crime_record
from cohortflow.operators.merging import current_records, greatest_rows
from cohortflow.schemas import RECORD_TEXT_COLUMNS


def yearly_rows(records: DataFrame) -> DataFrame:
    """One row per record and file year, chosen as :func:`current_records` chooses among a year's rows."""
    return greatest_rows(records, "record_id", "source_year")


def _same(a: Column, b: Column) -> Column:
    """Equal text, or the same date in another format; dates are parsed only where texts differ."""
    return (a == b) | F.coalesce(parse_date(a) == parse_date(b), F.lit(False))


def record_versions(rows: DataFrame) -> DataFrame:
    """A row for each version of a record: ``valid_from``, ``valid_to``, ``changed`` and the texts.

    ``rows`` has one row per record and year.  A version lasts while nothing changes;
    ``changed`` names the columns in which it differs from the one before.  The only row of
    a record is its only version and isn't shuffled.
    """
    several = may_repeat(rows, "record_id")
    single = rows.where(~several).select(
        "record_id", F.col("source_year").alias("valid_from"), F.lit(None).cast("int").alias("valid_to"), F.lit("").alias("changed"),
        *RECORD_TEXT_COLUMNS,
    )
    years = Window.partitionBy("record_id").orderBy("source_year")
    before = F.lag(F.struct(*RECORD_TEXT_COLUMNS)).over(years)
    changed = F.concat_ws(",", *[F.when(~_same(F.col(c), F.col(f"before.{c}")), F.lit(c)) for c in RECORD_TEXT_COLUMNS])
    starts = rows.where(several).withColumn("before", before).withColumn("changed", changed).where("before is null or changed != ''")
    versions = starts.select(
        "record_id",
        F.col("source_year").alias("valid_from"),
        F.lead("source_year").over(years).alias("valid_to"),
        "changed",
        *RECORD_TEXT_COLUMNS,
    )
    return single.unionByName(versions)


def _stays_of_row() -> Column:
    """The stays that a row with the dates ``o``, ``c`` and ``r`` tells of.

    A release between the two admissions ended the first stay, and the second is open.
    """
    o, c, r = F.col("o"), F.col("c"), F.col("r")
    stay = lambda start, end: F.struct(start.alias("start"), end.alias("end"))
    unknown = F.lit(None).cast("date")
    known = F.when(r > c, F.array(stay(c, r))).when(r.isNull(), F.array(stay(c, unknown)))
    return F.when(o <= c, known.when(r > o, F.array(stay(o, r), stay(c, unknown))))


def custody_spells(records: DataFrame) -> DataFrame:
    """Unbroken times in prison of each record: ``start_date``, ``end_date`` and ``days_outside`` before them.

    Of stays with the same start, the latest file's counts.  Stays that overlap or touch are
    one spell.  ``end_date`` is null for a spell that is still open.
    """
    dates = {"o": "dateReceivedOriginal", "c": "dateReceivedCurrent", "r": "latestReleaseDate"}
    parsed = records.select(
        blank(F.col("record_id")).alias("record_id"), "source_year", *[parse_date(F.col(c)).alias(k) for k, c in dates.items()]
    )
    stays = (
        parsed.select("record_id", "source_year", F.inline(_stays_of_row()))
        .groupBy("record_id", "start").agg(F.max(F.struct("source_year", "end")).alias("last"))
        .select("record_id", "start", "last.end")
    )
    ordered = Window.partitionBy("record_id").orderBy("start")
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    # A later stay shows that an open one has ended, but not when.
    kept = stays.withColumn("next", F.lead("start").over(ordered)).where("end is not null or next is null")
    return (
        kept.withColumn("left_on", F.max("end").over(earlier))
        .withColumn("spell", F.count_if(F.col("left_on").isNull() | (F.col("start") > F.col("left_on"))).over(ordered))
        .groupBy("record_id", "spell")
        .agg(
            F.min("start").alias("start_date"),
            F.when(F.count_if(F.col("end").isNull()) == 0, F.max("end")).alias("end_date"),
            F.min(F.struct("start", "left_on")).alias("first"),
        )
        .select("record_id", "start_date", "end_date", stay_days(F.col("first.left_on"), F.col("start_date")).alias("days_outside"))
    )


def return_schedule(records: DataFrame, cfg: ModelConfig = DEFAULT) -> DataFrame:
    """The model's post-release rows per offense key, measured: shares of releases with a return in each year.

    Only releases that can be followed to the end of the schedule before the snapshot count.
    """
    limits = [months for months, _ in cfg.return_shares]
    last = limits[-1]
    followed = F.date_sub(date_literal(cfg.snapshot_date), last * 365 // 12)
    chosen = most_serious()
    keys = current_records(records).where(has_crime_record(cfg)).select(
        "record_id", F.concat(chosen["crime"], F.lit(cfg.key_separator), chosen["crime_class"]).alias("crime_type")
    )
    back_after = F.lead("days_outside").over(Window.partitionBy("record_id").orderBy("start_date"))
    releases = (
        custody_spells(records).withColumn("months", stay_months(back_after)).where(F.col("end_date") <= followed)
        .join(keys, "record_id").groupBy("crime_type")
    )
    within = lambda low, high: F.count_if((F.col("months") > low) & (F.col("months") <= high)) / F.count("*")
    shares = [("release", "prison", high, within(low, high)) for low, high in zip([0, *limits], limits)]
    stayed_out = F.count_if(F.col("months").isNull() | (F.col("months") > last)) / F.count("*")
    shares += [("release", "release_full", last, stayed_out), ("release_full", "release_full", last, F.max(F.lit(1.0)))]
    measured = releases.agg(*[share.alias(f"share{i}") for i, (*_, share) in enumerate(shares)])
    rows = [
        F.struct(
            F.lit(a).alias("compartment"), F.lit(b).alias("outflow_to"),
            F.col(f"share{i}").alias("total_population"), F.lit(months).cast("long").alias("compartment_duration"),
        )
        for i, (a, b, months, _) in enumerate(shares)
    ]
    return measured.select(F.inline(F.array(*rows)), "crime_type")
