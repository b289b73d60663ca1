"""Time served by people, of whom some are still inside.

A person counts once, with the current row of all yearly files.  Whoever is still inside has
served at least until the snapshot date; their release isn't known yet, so it is never
assumed.  Everything is counted per key and month first, so windows run over short tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.config import DEFAULT, ModelConfig
from cohortflow.functions.charges import most_serious
from cohortflow.functions.dates import date_literal, parse_date, stay_days, stay_months
from cohortflow.functions.text import blank, offense_class
from cohortflow.operators.cleaning import has_crime_record
from cohortflow.operators.merging import current_records
from cohortflow.operators.minimums import keys_with_minimum

# Width of a 95% band in standard errors.
BAND = 1.96


def observed_people(records: DataFrame, cfg: ModelConfig = DEFAULT) -> DataFrame:
    """``crime_type``, ``months``, ``released``, ``start_date`` and ``born`` of each person.

    ``months`` runs to the release, or to the snapshot date for people still inside then.
    Re-entries and records without a crime are left out, as are people of whom neither a
    release nor custody is known.
    """
    chosen = most_serious()
    snapshot = date_literal(cfg.snapshot_date)
    parsed = current_records(records).select(
        parse_date(F.col("dateReceivedOriginal")).alias("start_date"),
        parse_date(F.col("dateReceivedCurrent")).alias("current_date"),
        parse_date(F.col("latestReleaseDate")).alias("left_on"),
        parse_date(F.col("DOB")).alias("born"),
        (blank(F.col("custodyStatus")) == cfg.in_custody_status).alias("in_custody"),
        has_crime_record(cfg).alias("crime_record"),
        F.concat(chosen["crime"], F.lit(cfg.key_separator), chosen["crime_class"]).alias("crime_type"),
    )
    released = F.coalesce(F.col("left_on") <= snapshot, F.lit(False))
    days = stay_days(F.col("start_date"), F.when(released, F.col("left_on")).otherwise(snapshot))
    counts = (F.col("start_date") == F.col("current_date")) & F.col("crime_record") & (days >= 1)
    seen = F.col("left_on").isNotNull() | F.col("in_custody")
    row = F.struct("crime_type", stay_months(days).alias("months"), released.alias("released"), "start_date", "born")
    # A generator instead of a filter, so that Spark parses each date once.
    return parsed.select(F.inline(F.when(counts & seen, F.array(row))))


def people_by_month(people: DataFrame) -> DataFrame:
    """``released`` and all ``people`` per key and number of months."""
    return people.groupBy("crime_type", "months").agg(
        F.count_if("released").alias("released"), F.count("*").alias("people")
    )


def censored_survival(people: DataFrame) -> DataFrame:
    """Share still inside after each month with a release, per key, with a 95% band (Kaplan-Meier, Greenwood)."""
    from_here_on = Window.partitionBy("crime_type").orderBy(F.desc("months"))
    so_far = Window.partitionBy("crime_type").orderBy("months")
    left = F.col("at_risk") - F.col("released")
    known = (
        people_by_month(people)
        .withColumn("at_risk", F.sum("people").over(from_here_on))
        .where("released > 0")
        .withColumn("hazard", F.col("released") / F.col("at_risk"))
        .withColumn("remaining", F.product(left / F.col("at_risk")).over(so_far))
        .withColumn("spread", F.sum(F.when(left > 0, F.col("released") / F.col("at_risk") / left)).over(so_far))
    )
    # After a month in which all left, nobody remains and the band closes.
    error = F.when(F.col("remaining") > 0, BAND * F.col("remaining") * F.sqrt("spread")).otherwise(0.0)
    return known.select(
        "crime_type", "months", "released", "at_risk", "hazard", "remaining",
        F.greatest(F.col("remaining") - error, F.lit(0.0)).alias("low"),
        F.least(F.col("remaining") + error, F.lit(1.0)).alias("high"),
    )


def compare_survival(people: DataFrame, minimums: DataFrame) -> DataFrame:
    """Log-rank test per class: do people whose offense has a minimum serve longer than others?

    A negative ``z`` says that they are released later than if both served alike.
    """
    with_minimum = keys_with_minimum(minimums).withColumn("bound", F.lit(1))
    bound = F.coalesce("bound", F.lit(0))
    months = (
        people_by_month(people).join(with_minimum, "crime_type", "left")
        .groupBy(offense_class(F.col("crime_type")).alias("crime_class"), "months")
        .agg(
            F.sum("released").alias("d"), F.sum(F.col("released") * bound).alias("d_with"),
            F.sum("people").alias("people"), F.sum(F.col("people") * bound).alias("people_with"),
        )
    )
    from_here_on = Window.partitionBy("crime_class").orderBy(F.desc("months"))
    n, share = F.col("n"), F.col("n_with") / F.col("n")
    at_risk = months.withColumns({"n": F.sum("people").over(from_here_on), "n_with": F.sum("people_with").over(from_here_on)})
    sums = at_risk.groupBy("crime_class").agg(
        F.sum("people_with").alias("people_with"),
        F.sum(F.col("people") - F.col("people_with")).alias("people_without"),
        F.sum("d_with").alias("released_with"),
        F.sum(F.col("d") * share).alias("expected_with"),
        F.sum(F.when(n > 1, F.col("d") * share * (1 - share) * (n - F.col("d")) / (n - 1))).alias("variance"),
    )
    z = (F.col("released_with") - F.col("expected_with")) / F.sqrt("variance")
    return sums.where("people_with > 0 and people_without > 0").withColumn("z", F.when(F.col("variance") > 0, z)).drop("variance")


def hazard_bands(stays: DataFrame, duration) -> DataFrame:
    """Release hazards per key and ``duration`` with a 95% band.

    One record can stand in several files, so the error is taken between records.  For e exits
    and a stays at risk of each record it needs the sums of e*e, e*a and a*a.  The last one
    changes only where a record has an exit, so it is a running sum like the number at risk.
    """
    exits = stays.select("record_id", "crime_type", duration.alias("compartment_duration")).groupBy(
        "record_id", "crime_type", "compartment_duration"
    ).agg(F.count("*").alias("e"))
    of_record = Window.partitionBy("record_id", "crime_type").orderBy(F.desc("compartment_duration"))
    e, a = F.col("e"), F.col("a")
    sums = (
        exits.withColumn("a", F.sum("e").over(of_record))
        .groupBy("crime_type", "compartment_duration")
        .agg(
            F.sum("e").alias("exits"), F.sum(e * e).alias("ee"), F.sum(e * a).alias("ea"),
            F.sum(a * a - (a - e) * (a - e)).alias("more_aa"), F.count_if(a == e).alias("more_records"),
        )
    )
    from_here_on = Window.partitionBy("crime_type").orderBy(F.desc("compartment_duration"))
    known = sums.select(
        "crime_type", "compartment_duration", "exits", "ee", "ea",
        F.sum("exits").over(from_here_on).alias("at_risk"),
        F.sum("more_aa").over(from_here_on).alias("aa"),
        F.sum("more_records").over(from_here_on).alias("n_records"),
    ).withColumn("hazard", F.col("exits") / F.col("at_risk"))
    h = F.col("hazard")
    squares = F.greatest(F.col("ee") - 2 * h * F.col("ea") + h * h * F.col("aa"), F.lit(0.0))
    error = F.when(F.col("exits") == F.col("at_risk"), 0.0).otherwise(F.sqrt(squares) / F.col("at_risk"))
    return known.withColumn("std_error", error).select(
        "crime_type", F.col("compartment_duration").cast("long"), "hazard", "n_records", "std_error",
        F.greatest(h - BAND * F.col("std_error"), F.lit(0.0)).alias("low"),
        F.least(h + BAND * F.col("std_error"), F.lit(1.0)).alias("high"),
    )
