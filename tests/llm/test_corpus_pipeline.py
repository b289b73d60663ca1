"""The stages of the corpus pipeline, on made-up documents with odd rows among them."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def tables(spark, folder, docs, labels, benchmark):
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(11)
    letters = {"en": "thaeoyn", "de": "kzwüäet", "fr": "éèqulea", "es": "óñzares"}

    def text(lang, n=60, mark=""):
        return " ".join("".join(rng.choices(letters[lang], k=5)) + mark for _ in range(n))

    item = text("en", 20)
    docs = [(i, text(lang, mark="%%%" if i % 5 == 0 else ""), lang, "web", 360) for i in range(400) for lang in [list(letters)[i % 4]]]
    docs += [(1000, docs[1][1], "de", "web", 360), (1001, f"{text('en')}\n{item}", "en", "web", 480)]
    docs += [docs[2], (2000, None, None, None, None), (2001, "", "en", "web", 0)]
    labels = [(i, int(i % 5 != 0), 0) for i in range(0, 400, 3)] + [(None, 1, None)]
    return tables(spark, tmp_path_factory.mktemp("corpus"), docs, labels, [(1, item), (2, None)])


def test_each_stage_keeps_what_it_should(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}
    good = corpus_pipeline.keep_good_documents(spark, docs, corpus)
    poor = {i for i in range(0, 400, 5)}
    assert len(ids(good) & poor) <= 4 and len({*range(400)} - poor - ids(good)) <= 8
    single = corpus_pipeline.keep_one_of_each_group(spark, docs, corpus)
    assert ids(docs) - ids(single) == {1000, 2001}  # an exact copy, and one of two without words
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, corpus)
    assert ids(docs) - ids(clean) == {1001} and clean.count() == docs.count() - 1
    mixed = corpus_pipeline.mix_languages(spark, docs, corpus)
    assert ids(mixed) == ids(docs)
    words = mixed.groupBy("lang").agg(F.count("*").alias("n")).collect()
    shares = {r.lang: r.n / sum(x.n for x in words) for r in words}
    assert shares["en"] == pytest.approx(0.5, abs=0.05) and shares["es"] == pytest.approx(0.14, abs=0.04)
    for stage in (good, single, clean, mixed):
        assert stage.columns == docs.columns
    tokens = corpus_pipeline.write_token_ids(spark, docs, corpus)
    assert tokens.count() == docs.count() and tokens.where("n_tokens = 1").count() == 2


def test_whole_pipeline_and_empty_tables(spark, corpus, tmp_path):
    found = corpus_pipeline.run(spark, corpus)
    assert 300 < found.select("doc_id").distinct().count() < 340
    assert corpus_pipeline.run(spark, tables(spark, tmp_path, [], [], [])).isEmpty()
