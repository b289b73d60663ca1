"""From raw documents to token files, in five stages.

Each stage gets the documents that the one before it kept, written as Parquet and read
again, so a lost executor never sends the work back past the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.decontamination import with_benchmark_hits
from cohortflow.llm.jobs import LANGUAGE_MIX, table, tokenizer_file
from cohortflow.llm.mixing import mix_documents
from cohortflow.llm.quality_classifier import fit_quality_model, score_quality
from cohortflow.llm.simhash import MAX_BITS, SHINGLE_WORDS, simhash_components
from cohortflow.llm.token_files import tokenized_documents
from cohortflow.session import new_run_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    model = fit_quality_model(docs, table(spark, data_dir, "labels"))
    return score_quality(docs, model).where("accepted").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near copies, keeps the document with the smallest id."""
    copies = simhash_components(docs, SHINGLE_WORDS, MAX_BITS).where("doc_id > component_id")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark."""
    found = with_benchmark_hits(docs, table(spark, data_dir, "benchmark"))
    return found.where(F.size("benchmark_hits") == 0).select(docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats documents of languages below their target share; no document is lost."""
    return mix_documents(docs, table(spark, data_dir, "labels"), LANGUAGE_MIX)


def write_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Writes the token files and returns each document's place in them."""
    return tokenized_documents(docs, tokenizer_file("byte_bpe_50k.json").decode())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("language mix", mix_languages),
    ("token files", write_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs all stages over ``documents``; returns what the last one wrote."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
