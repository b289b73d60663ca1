"""A small hand-made set of custody records (all invented) covering every cleaning rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortflow.schemas import RECORD_TEXT_COLUMNS, RECORDS_SCHEMA

_HEADER = (
    "id,custodyStatus,dateReceivedOriginal,dateReceivedCurrent,latestReleaseDate,earliestReleaseDate,"
    "conditionalReleaseDate,crime1,class1,crime2,class2,crime3,class3,crime4,class4"
)

# Invented records.  Row 8 has a blank first class, row 9 is a re-entry, row 10 the
# placeholder, rows 11-13 have zero, negative and missing stays, row 14 no dates.
_ROWS = """
1,RELEASED,1/10/2000,1/10/2000,2/9/2000,,,BURGLARY 3RD,D,,,,,,
2,RELEASED,1/20/2000,1/20/2000,2/20/2000,,,BURGLARY 3RD,D,ASSAULT 2ND,D,,,,
3,RELEASED,2/1/2000,2/1/2000,4/1/2000,,,BURGLARY 3RD,D,,,ROBBERY 1ST,B,,
4,IN CUSTODY,2/15/2000,2/15/2000,,2/15/2001,NONE,BURGLARY 3RD,D,,,,,,
5,IN CUSTODY,5/1/2000,5/1/2000,,5/1/2025,LIFE,ROBBERY 1ST,B,MURDER 2ND,A1,,,,
6,IN CUSTODY,5/2/2000,5/2/2000,,LIFE,NONE,MURDER 2ND,A1,,,,,,
7,IN CUSTODY,5/3/2000,5/3/2000,5/3/2001,,1/1/2030,ASSAULT 2ND,D,BURGLARY 2ND,C,ARSON 3RD,C,ROBBERY 1ST,B
8,RELEASED,1/5/2000,1/5/2000,1/6/2000,,,,,MURDER 2ND,A1,,,,
9,IN CUSTODY,3/1/2000,6/1/2003,,,1/1/2030,BURGLARY 3RD,D,,,,,,
10,RELEASED,3/2/2000,3/2/2000,3/2/2002,,,NO CRIME RECORD AVAIL,,,,,,,
11,RELEASED,3/3/2000,3/3/2000,3/3/2000,,,BURGLARY 3RD,D,,,,,,
12,RELEASED,4/4/2000,4/4/2000,4/1/2000,,,BURGLARY 3RD,D,,,,,,
13,IN CUSTODY,4/5/2000,4/5/2000,,,,BURGLARY 3RD,D,,,,,,
14,RELEASED,,,4/6/2001,,,BURGLARY 3RD,D,,,,,,
"""


def example_records(spark: SparkSession) -> DataFrame:
    names = _HEADER.split(",")
    rows = []
    for line in _ROWS.strip().splitlines():
        values = dict(zip(names, line.split(",")))
        row = [values["id"], 2000] + [values.get(c, "") for c in RECORD_TEXT_COLUMNS]
        rows.append(tuple(row))
    return spark.createDataFrame(rows, RECORDS_SCHEMA)
