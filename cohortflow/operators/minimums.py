"""Mandatory minimum terms joined onto stays and population.

The lookup holds one row per offense key and does not grow with the records;
it is broadcast only after its size is checked (see
:func:`cohortflow.session.broadcast_if_small`), otherwise the join shuffles.
Matching is exact text: case, spaces and no-break spaces all count.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.config import DEFAULT, ModelConfig
from cohortflow.functions.dates import date_literal, stay_months
from cohortflow.functions.text import offense_class
from cohortflow.session import broadcast_if_small

# A year in twelfths of a day.
SENTENCE_YEAR = 12 * 365


def _lookup(minimums: DataFrame) -> DataFrame:
    return broadcast_if_small(minimums.select(F.col("CRIME").alias("crime_type"), F.col("MM").cast("double").alias("mm")))


def attach_minimums(stays: DataFrame, minimums: DataFrame) -> DataFrame:
    """Add ``mm``; unmatched keys stay null because 0 is a real minimum."""
    return stays.join(_lookup(minimums), "crime_type", "left")


def minimum_population(population: DataFrame, minimums: DataFrame) -> DataFrame:
    """People in custody per minimum term; keys without a lookup row form the null group."""
    return (
        population.join(_lookup(minimums), "crime_type", "left")
        .groupBy("mm")
        .agg(
            F.count_distinct("crime_type").cast("bigint").alias("n_keys"),
            F.sum("total_population").cast("bigint").alias("people"),
        )
    )


def minimum_outflows(stays_with_steps: DataFrame, minimums: DataFrame) -> DataFrame:
    """Per admission month: stays, stays whose offense carries a minimum above 0, and the
    total minimum years admitted (unmatched stays add nothing).

    Stays are counted per month and offense first, so the join sees counts only.
    """
    counts = stays_with_steps.groupBy("time_step", "crime_type").agg(F.count(F.lit(1)).alias("n"))
    joined = counts.join(_lookup(minimums), "crime_type", "left")
    return joined.groupBy("time_step").agg(
        F.sum("n").cast("bigint").alias("n_stays"),
        F.sum(F.when(F.col("mm") > 0, F.col("n")).otherwise(0)).cast("bigint").alias("n_minimum"),
        F.coalesce(F.sum(F.col("mm") * F.col("n")), F.lit(0.0)).cast("double").alias("minimum_years"),
    )


def unmatched_minimum_keys(frequencies: DataFrame, minimums: DataFrame) -> DataFrame:
    """Keys of stays with no lookup row (with their stay counts), and lookup rows no stay uses."""
    lookup = _lookup(minimums)
    stays_side = frequencies.join(lookup, "crime_type", "left_anti").select(
        F.lit("stays").alias("side"), "crime_type", F.col("n").cast("bigint")
    )
    lookup_side = lookup.join(frequencies.select("crime_type"), "crime_type", "left_anti").select(
        F.lit("lookup").alias("side"), "crime_type", F.lit(0).cast("bigint").alias("n")
    )
    return stays_side.unionByName(lookup_side)


def custody_against_minimums(stays: DataFrame, minimums: DataFrame, cfg: ModelConfig = DEFAULT) -> DataFrame:
    """People in custody per offense key with the key's minimum term, how many have
    served at least that minimum by the snapshot date, and the mean months served.

    Months served are model months (365/12 days, rounded up) from admission to the
    first day of the snapshot month, never below 0.  A minimum is served after 365 days
    for each of its years.  Keys without a lookup row keep
    a null minimum and count nobody as past it.
    """
    served_days = F.greatest(F.datediff(date_literal(cfg.snapshot_date), F.col("start_date")), F.lit(0))
    inside = stays.where(F.col("custody_status") == cfg.in_custody_status).select(
        "crime_type", served_days.alias("served_days")
    )
    # People who have served equally long are counted before the join.
    counts = inside.groupBy("crime_type", "served_days").agg(F.count("*").alias("n"))
    past = F.when(F.col("served_days") >= F.col("mm") * 365, F.col("n")).otherwise(0)
    return (
        counts.join(_lookup(minimums), "crime_type", "left")
        .groupBy("crime_type", "mm")
        .agg(
            F.sum("n").alias("people"),
            F.sum(past).alias("past_minimum"),
            (F.sum(F.col("n") * stay_months(F.col("served_days"))) / F.sum("n")).alias("mean_months_served"),
        )
    )


def keys_with_minimum(minimums: DataFrame) -> DataFrame:
    """Offense keys whose minimum is above 0; a minimum of 0 means none."""
    return minimums.where("MM > 0").select(F.col("CRIME").alias("crime_type")).distinct()


def keep_with_minimum(rows: DataFrame, minimums: DataFrame) -> DataFrame:
    """Rows of offense keys with a minimum above 0."""
    return rows.join(keys_with_minimum(minimums), "crime_type", "left_semi")


def repeal_histogram(hist: DataFrame, minimums: DataFrame) -> DataFrame:
    """Months served per key if minimums were repealed.

    A key with a minimum takes the histogram of all keys of its class without one, taken
    together; it keeps its own if there are none.  Other keys stay as they are.
    """
    classes = hist.withColumn("crime_class", offense_class(F.col("crime_type")))
    free = classes.join(keys_with_minimum(minimums), "crime_type", "left_anti")
    bound = keep_with_minimum(classes, minimums)
    group = free.groupBy("crime_class", "compartment_duration").agg(F.sum("n").alias("n"))
    swapped = bound.select("crime_type", "crime_class").distinct().join(group, "crime_class")
    kept = bound.join(group.select("crime_class").distinct(), "crime_class", "left_anti")
    columns = ["crime_type", "compartment_duration", "n"]
    return free.select(columns).unionByName(swapped.select(columns)).unionByName(kept.select(columns))


def sentence_length(text: Column) -> Column:
    """A minimum sentence in twelfths of a day, in which months and days are whole numbers.

    ``LIFE`` counts as 100 years; text other than ``yy-mm-dd`` gives null.
    """
    part = lambda i: F.substring(text, i, 2).cast("bigint")
    length = part(1) * SENTENCE_YEAR + part(4) * 365 + part(7) * 12
    return F.when(text == "LIFE", F.lit(100 * SENTENCE_YEAR)).when(text.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{2}\z"), length)


def sentences_at_minimum(stays: DataFrame, minimums: DataFrame) -> DataFrame:
    """Per key with a minimum above 0: how many minimum sentences lie below, at or above it.

    ``stays`` carries ``minSentence``.  Equal sentences are counted before the join.
    """
    counts = stays.groupBy("crime_type", "minSentence").agg(F.count("*").alias("n"))
    rows = counts.join(_lookup(minimums).where("mm > 0"), "crime_type").withColumn("sentence", sentence_length(F.col("minSentence")))
    least = F.col("mm") * SENTENCE_YEAR
    total = lambda test: F.coalesce(F.sum(F.when(test, F.col("n"))), F.lit(0))
    return rows.groupBy("crime_type", F.col("mm").alias("minimum_years")).agg(
        F.sum("n").alias("n_stays"),
        total(F.col("sentence") < least).alias("n_below"),
        total(F.col("sentence") == least).alias("n_at"),
        total(F.col("sentence") > least).alias("n_above"),
        total(F.col("sentence").isNull()).alias("n_unread"),
    )


def letter_triples(key: Column) -> Column:
    """The different runs of three characters in an offense key's description.

    Case and the kind and number of spaces don't matter; a space stands at either end.
    """
    description = F.regexp_replace(key, r"(?s)\|[^|]*\z", "")
    plain = F.regexp_replace(F.translate(description, string.ascii_lowercase, string.ascii_uppercase), r"[ \t\r\n\x{A0}]+", " ")
    text = F.concat(F.lit(" "), F.btrim(plain, F.lit(" ")), F.lit(" "))
    starts = F.when(F.length(text) > 2, F.sequence(F.lit(1), F.length(text) - 2)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, F.lit(3))))


def suggest_minimum_keys(frequencies: DataFrame, minimums: DataFrame) -> DataFrame:
    """For each offense key without a lookup row, the most similar lookup key of its class.

    Descriptions are compared by their letter triples, and only keys that share one meet.
    ``similarity`` is the part of both keys' triples that they have in common.
    """
    with_triples = lambda keys: keys.withColumn("crime_class", offense_class(F.col("key"))).withColumn("triples", letter_triples(F.col("key")))
    missing = frequencies.join(minimums, F.col("crime_type") == F.col("CRIME"), "left_anti")
    asked = with_triples(missing.select(F.col("crime_type").alias("key"), "n"))
    known = with_triples(minimums.where(F.col("CRIME").contains("|")).select(F.col("CRIME").alias("key"), F.col("MM").alias("minimum_years")))
    by_triple = lambda rows, *names: rows.select(*names, "crime_class", F.size("triples").alias("size"), F.explode("triples").alias("triple"))
    shared = (
        by_triple(asked, "key").withColumnRenamed("size", "own_size")
        .join(by_triple(known, F.col("key").alias("suggested"), "minimum_years"), ["crime_class", "triple"])
        .groupBy("key", "own_size", "suggested", "size", "minimum_years").agg(F.count("*").alias("both"))
    )
    similarity = F.col("both") / (F.col("own_size") + F.col("size") - F.col("both"))
    best = shared.groupBy("key").agg(F.min(F.struct((-similarity).alias("distance"), "suggested", "minimum_years")).alias("best"))
    return asked.join(best, "key", "left").select(
        F.col("key").alias("crime_type"), "n", "best.suggested",
        F.coalesce(-F.col("best.distance"), F.lit(0.0)).alias("similarity"), "best.minimum_years",
    )
