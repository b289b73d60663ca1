"""Charges that stand together in one record."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.config import DEFAULT, ModelConfig
from cohortflow.functions.text import blank, offense_key
from cohortflow.operators.cleaning import has_crime_record
from cohortflow.operators.merging import current_records
from cohortflow.schemas import CRIME_SLOTS
from cohortflow.session import checkpointed


def charge_combinations(records: DataFrame, least_share: int = 5000, cfg: ModelConfig = DEFAULT) -> DataFrame:
    """Sets of two to four charges in at least one of ``least_share`` records, with their ``lift``.

    ``lift`` is how often the set occurs against how often it would by chance.  A record has
    at most four charges, so it names all its sets, fifteen with the single ones, and tasks
    combine equal sets before anything is shuffled.
    """
    slots = [F.when(blank(F.col(crime)) != "", offense_key(F.col(crime), F.col(cls), cfg.key_separator)) for _, crime, cls in CRIME_SLOTS]
    held = F.array_sort(F.array_distinct(F.array_compact(F.array(*slots))))
    places = [p for size in range(len(slots) + 1) for p in combinations(range(len(slots)), size)]
    sets = [F.when(F.size("held") > max(p, default=-1), F.array(*[F.get("held", F.lit(i)) for i in p]).cast("array<string>")) for p in places]
    people = current_records(records).where(has_crime_record(cfg)).select(held.alias("held"))
    counts = checkpointed(
        people.select(F.explode(F.array_compact(F.array(*sets))).alias("charges")).groupBy("charges").agg(F.count("*").alias("n"))
    )
    # The empty set is in every record.
    total = next((r.n for r in counts.where(F.size("charges") == 0).collect()), 0)
    single = counts.where(F.size("charges") == 1).select(F.col("charges")[0].alias("charge"), (F.col("n") / F.lit(total)).alias("share"))
    frequent = counts.where((F.size("charges") > 1) & (F.col("n") * least_share >= total))
    return (
        frequent.select("charges", "n", F.explode("charges").alias("charge")).join(single, "charge")
        .groupBy("charges", "n").agg(F.product("share").alias("by_chance"))
        .select(
            *[F.coalesce(F.get("charges", F.lit(i)), F.lit("")).alias(f"charge{i + 1}") for i in range(len(slots))],
            "n", (F.col("n") / F.lit(total) / F.col("by_chance")).alias("lift"),
        )
    )
