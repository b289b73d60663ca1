"""A profile of every column of every yearly file, to notice odd files before the model reads them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.text import blank
from cohortflow.schemas import RECORD_TEXT_COLUMNS


def profile_files(records: DataFrame, columns: Sequence[str] = RECORD_TEXT_COLUMNS) -> DataFrame:
    """Rows, blanks, different values, new values and the most frequent value per file year and column.

    A value is new if no earlier year's file has it in that column.  Equal values are counted
    first; what follows sees each value once a year.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), blank(F.col(c)).alias("value")) for c in columns])
    counts = records.select("source_year", F.inline(cells)).groupBy("column_name", "value", "source_year").agg(F.count("*").alias("n"))
    since = F.min("source_year").over(Window.partitionBy("column_name", "value"))
    filled = F.col("value") != ""
    top = F.min(F.when(filled, F.struct((-F.col("n")).alias("minus_n"), "value")))
    return (
        counts.withColumn("since", since).groupBy("source_year", "column_name")
        .agg(
            F.sum("n").alias("n_rows"),
            F.coalesce(F.sum(F.when(~filled, F.col("n"))), F.lit(0)).alias("n_blank"),
            F.count_if(filled).alias("n_values"),
            F.count_if(filled & (F.col("since") == F.col("source_year"))).alias("n_new"),
            top.alias("top"),
        )
        .select(
            "source_year", "column_name", "n_rows", "n_blank", "n_values", "n_new",
            F.col("top.value").alias("top_value"), F.coalesce(-F.col("top.minus_n"), F.lit(0)).alias("top_n"),
        )
    )
