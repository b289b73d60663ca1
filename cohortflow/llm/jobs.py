"""Jobs over the text tables of a data folder: one function for each operator.

A data folder holds ``documents``, ``pages``, ``labels`` and ``benchmark`` as Parquet
tables.  Every job reads its whole tables.
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.collocations import mine_phrases
from cohortflow.llm.decontamination import with_benchmark_hits
from cohortflow.llm.html_extraction import with_main_text
from cohortflow.llm.lexical_search import rank_documents
from cohortflow.llm.line_dedup import repeated_lines
from cohortflow.llm.mixing import Mixing, document_rates
from cohortflow.llm.quality_classifier import fit_quality_model, score_quality
from cohortflow.llm.quality_rules import apply_quality_rules
from cohortflow.llm.simhash import simhash_components
from cohortflow.llm.substring_dedup import remove_repeated_passages
from cohortflow.llm.token_counts import with_token_counts
from cohortflow.llm.token_files import tokenized_documents
from cohortflow.llm.url_filters import UrlRule, judge_urls

# Shares of all tokens by language.
LANGUAGE_MIX = Mixing({"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14})

URL_RULES = (
    UrlRule("net/", "block"),
    UrlRule("example.net/en/", "allow"),
    UrlRule("example.com/de/", "block"),
    UrlRule("org/fr/", "allow"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file, read where the job starts; ``TOKENIZER_DIR`` names the usual folder."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of each document that repeat an earlier line, exactly or but for a few words."""
    return repeated_lines(table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = with_main_text(table(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality measures and whether the rules keep it."""
    return apply_quality_rules(table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat earlier documents, and a digest of the rest."""
    found = remove_repeated_passages(table(spark, data_dir, "documents"))
    return found.withColumn("kept_sha256", F.sha2("kept_text", 256)).drop("kept_text")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies it belongs to."""
    return simhash_components(table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """A row for each benchmark item found in a document, with the edits of its best occurrence."""
    found = with_benchmark_hits(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.explode("benchmark_hits").alias("hit")).select("doc_id", "hit.*")


def document_token_counts(spark: SparkSession, data_dir: str, max_tokens: int = 4096) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds a model's context."""
    counts = with_token_counts(table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > max_tokens)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score and whether the classifier accepts it."""
    docs = table(spark, data_dir, "documents")
    model = fit_quality_model(docs, table(spark, data_dir, "labels"))
    return score_quality(docs, model).select("doc_id", "quality_score", "accepted")


def language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document is to be read so that languages reach their target shares of the same total."""
    how = replace(LANGUAGE_MIX, min_rate=0.0)
    return document_rates(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"), how)


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token files; returns each one's place, length and checksum in them."""
    tokenizer = tokenizer_file("byte_bpe_50k.json").decode()
    return tokenized_documents(table(spark, data_dir, "documents"), tokenizer)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed: by the longest rule that fits, else by its host's links."""
    return judge_urls(table(spark, data_dir, "pages"), URL_RULES)


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents most like each benchmark item, by the terms they share."""
    return rank_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words most belong together."""
    return mine_phrases(table(spark, data_dir, "documents"))
