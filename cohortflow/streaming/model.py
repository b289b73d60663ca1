"""Streaming refresh of admissions, population and the three model tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortflow.config import DEFAULT, ModelConfig
from cohortflow.operators import stock, summary
from cohortflow.plans.model_jobs import model_tables
from cohortflow.sources import stores
from cohortflow.streaming.jobs import maintain_summary


def stream_admissions(spark: SparkSession, landing: str, root: str, cfg: ModelConfig = DEFAULT) -> DataFrame:
    """Monthly admission counts per key, up to date with every landed file."""
    snap = maintain_summary(spark, landing, f"{root}/summary", f"{root}/checkpoint", cfg)
    return summary.admission_counts(snap)


def stream_population(spark: SparkSession, landing: str, root: str, cfg: ModelConfig = DEFAULT) -> DataFrame:
    """In-custody head count per key, up to date with every landed file."""
    snap = maintain_summary(spark, landing, f"{root}/summary", f"{root}/checkpoint", cfg)
    return stock.population_from_counts(summary.custody_counts(snap), cfg)


def stream_model_inputs(
    spark: SparkSession, landing: str, root: str, store_root: str, cfg: ModelConfig = DEFAULT
) -> DataFrame:
    """Refresh and publish the three model tables after each landed batch.

    Each micro-batch takes one file, so the store is refreshed after every file.
    Gap rows and hazards are recomputed from the whole summary seen so far, not
    from the newest file alone.  Returns the tables after the last batch.
    """

    def publish(snapshot: DataFrame, batch_id: int) -> None:
        stores.publish_model_inputs(model_tables(snapshot, cfg).tables(), store_root, cfg.simulation_tag)

    years = list(range(cfg.first_year, cfg.last_year + 1))
    snap = maintain_summary(
        spark, landing, f"{root}/summary", f"{root}/checkpoint", cfg, files_per_batch=1, on_update=publish, years=years
    )
    return model_tables(snap, cfg).stacked()
