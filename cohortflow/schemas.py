"""Declared schemas of the record files and of every table the model reads."""

from __future__ import annotations

from pyspark.sql import types as T

# Text columns of one yearly records file, in the order of the stacked table.
RECORD_TEXT_COLUMNS = (
    "custodyStatus",
    "DOB",
    "dateReceivedOriginal",
    "dateReceivedCurrent",
    "latestReleaseDate",
    "earliestReleaseDate",
    "conditionalReleaseDate",
    "paroleHearingDate",
    "paroleEligibilityDate",
    "maxExpirationDate",
    "maxExpirationDateParole",
    "postReleaseMaxExpiration",
    "paroleBoardDischargeDate",
    "minSentence",
    "maxSentence",
    "crime1",
    "class1",
    "crime2",
    "class2",
    "crime3",
    "class3",
    "crime4",
    "class4",
)

RECORD_COLUMNS = ("record_id", "source_year") + RECORD_TEXT_COLUMNS

RECORDS_SCHEMA = T.StructType(
    [T.StructField("record_id", T.StringType(), False), T.StructField("source_year", T.IntegerType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in RECORD_TEXT_COLUMNS]
)

# The eight columns the model types as dates.
DATE_COLUMNS = (
    "DOB",
    "dateReceivedOriginal",
    "dateReceivedCurrent",
    "latestReleaseDate",
    "paroleHearingDate",
    "maxExpirationDateParole",
    "postReleaseMaxExpiration",
    "paroleBoardDischargeDate",
)

# The fifteen working columns kept after loading.
STAY_COLUMNS = (
    "custodyStatus",
    "dateReceivedOriginal",
    "latestReleaseDate",
    "earliestReleaseDate",
    "conditionalReleaseDate",
    "minSentence",
    "maxSentence",
    "crime1",
    "class1",
    "crime2",
    "class2",
    "crime3",
    "class3",
    "crime4",
    "class4",
)

CRIME_SLOTS = ((1, "crime1", "class1"), (2, "crime2", "class2"), (3, "crime3", "class3"), (4, "crime4", "class4"))

OUTFLOWS_SCHEMA = T.StructType(
    [
        T.StructField("compartment", T.StringType()),
        T.StructField("outflow_to", T.StringType()),
        T.StructField("total_population", T.DoubleType()),
        T.StructField("time_step", T.LongType()),
        T.StructField("crime_type", T.StringType()),
    ]
)

TRANSITIONS_SCHEMA = T.StructType(
    [
        T.StructField("compartment", T.StringType()),
        T.StructField("outflow_to", T.StringType()),
        T.StructField("total_population", T.DoubleType()),
        T.StructField("compartment_duration", T.LongType()),
        T.StructField("crime_type", T.StringType()),
    ]
)

POPULATION_SCHEMA = T.StructType(
    [
        T.StructField("compartment", T.StringType()),
        T.StructField("total_population", T.LongType()),
        T.StructField("time_step", T.LongType()),
        T.StructField("crime_type", T.StringType()),
    ]
)

RAW_OUTFLOWS_SCHEMA = T.StructType(
    [
        T.StructField("moNo", T.LongType()),
        T.StructField("crime", T.StringType()),
        T.StructField("moBin", T.LongType()),
    ]
)

DAILY_HAZARDS_SCHEMA = T.StructType(
    [
        T.StructField("LOS", T.LongType()),
        T.StructField("transition", T.DoubleType()),
        T.StructField("CRIME", T.StringType()),
    ]
)

MODEL_INPUTS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("compartment", T.StringType()),
        T.StructField("outflow_to", T.StringType()),
        T.StructField("total_population", T.DoubleType()),
        T.StructField("time_step", T.LongType()),
        T.StructField("compartment_duration", T.LongType()),
        T.StructField("crime_type", T.StringType()),
    ]
)

PUBLISHED_POPULATION_SCHEMA = T.StructType(
    [
        T.StructField("simulation_tag", T.StringType()),
        T.StructField("compartment", T.StringType()),
        T.StructField("total_population", T.LongType()),
        T.StructField("time_step", T.LongType()),
        T.StructField("crime_type", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)

MINIMUMS_SCHEMA = T.StructType([T.StructField("CRIME", T.StringType()), T.StructField("MM", T.DoubleType())])
