import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortflow.llm.mixing import Mixing, document_rates, mix_documents
from cohortflow.llm.quality_classifier import fit_quality_model, score_quality

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rate int"
ODD = [(9001, None, None, None, None, 0), (9002, "", "en", "a", 0, 0), (9003, "word " * 20000, "en", "a", 100000, 0)]


def documents(spark, n=400):
    """Made-up texts: every fourth is full of symbols, every third is German."""
    rng, rows = random.Random(1), []
    for i in range(n):
        letters, lang = ("kzwüäet", "de") if i % 3 == 0 else ("thaeoyn", "en")
        words = ["".join(rng.choices(letters, k=5)) + "%%%" * (i % 4 == 0) for _ in range(60)]
        rows.append((i, " ".join(words), lang, "a", 360, 0))
    labels = spark.createDataFrame([(i, int(i % 4 != 0), 0) for i in range(0, n, 2)] + [(None, 1, 0)], "doc_id long, quality int, toxic int")
    return spark.createDataFrame(rows + ODD, SCHEMA), labels


def test_held_out_quality_and_odd_rows(spark):
    docs, labels = documents(spark)
    # Documents 200 to 399 keep their labels out of the fit.
    found = score_quality(docs, fit_quality_model(docs, labels.where("doc_id < 200 or doc_id is null")))
    right = found.where("doc_id between 200 and 399").select(F.avg((F.col("accepted") == (F.col("doc_id") % 4 != 0)).cast("int")))
    assert right.first()[0] > 0.95
    assert found.where("quality_score between 0 and 1").count() == docs.count()
    assert fit_quality_model(docs.limit(0), labels) is None
    assert score_quality(docs, None).where("accepted").count() == docs.count()


def test_rates_meet_the_targets_and_lose_nothing(spark):
    docs, labels = documents(spark)
    how = Mixing({"de": 0.5, "en": 0.5})
    rates = document_rates(docs, labels, how)
    share = rates.agg(*[F.sum(F.col("tokens") * F.col("rate") * F.col("memberships")[d]) for d in ("de", "en")]).first()
    assert abs(share[0] / sum(share) - 0.5) < 0.05
    mixed = mix_documents(docs, labels, how)
    assert mixed.columns == docs.columns
    assert mixed.select("doc_id").distinct().count() == docs.count()


def test_a_rare_language_reaches_its_target(spark):
    docs, labels = documents(spark)
    # One German document for twenty English ones.
    docs = docs.where("doc_id < 9000 and (lang = 'en' or doc_id % 30 = 18)")
    rates = document_rates(docs, labels, Mixing({"de": 0.5, "en": 0.5}))
    share = rates.agg(*[F.sum(F.col("tokens") * F.col("rate") * F.col("memberships")[d]) for d in ("de", "en")]).first()
    assert abs(share[0] / sum(share) - 0.5) < 0.001
    with pytest.raises(ValueError, match="miss the target shares"):
        document_rates(docs, labels, Mixing({"de": 0.5, "en": 0.5}, max_rate=10.0))
    # Nothing is known of French: the others share what is left.
    without = document_rates(docs, labels, Mixing({"de": 0.45, "en": 0.45, "fr": 0.1}))
    assert [tuple(r) for r in without.select("unknown_domains").distinct().collect()] == [(["fr"],)]
    assert without.agg(F.sum("rate")).first()[0] == pytest.approx(rates.agg(F.sum("rate")).first()[0])


def test_five_languages_are_learned_from_labelled_documents(spark):
    """Made-up languages that differ in a few letters; a plain projected gradient finds the same rates."""
    rng, rows = random.Random(5), []
    common, own = "aeinorst", {"aa": "bcd", "bb": "fgh", "cc": "jkl", "dd": "ßöä", "ee": "жшю"}
    for i in range(500):
        lang = list(own)[i % 5] if i % 25 else "aa"
        rows.append((i, " ".join("".join(rng.choices(common + own[lang] * 2, k=5)) for _ in range(rng.randrange(40, 80))), lang))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(0, 500, 3)], "doc_id long, quality int")
    how = Mixing({"aa": 0.1, "bb": 0.2, "cc": 0.2, "dd": 0.2, "ee": 0.3}, min_rate=0.0)
    found = document_rates(docs, labels, how).orderBy("doc_id").collect()
    assert all(max(r.memberships, key=r.memberships.get) == lang for r, (_, _, lang) in zip(found, rows))
    members = np.array([[r.memberships[d] for d in own] for r in found])
    tokens = np.array([r.tokens for r in found])
    rate, target = np.ones(len(rows)), tokens.sum() * np.array(list(how.weights.values()))
    for _ in range(3000):
        rate = np.maximum(rate - members @ ((members.T @ (tokens * rate) - target) / (members.T @ tokens)) * 0.5, 0)
    assert [r.rate for r in found] == pytest.approx(rate, rel=0.01)
    assert min(rate) < 1 < max(rate)


def test_mixing_without_documents_or_labels(spark):
    docs, labels = documents(spark)
    how = Mixing({"de": 0.5, "en": 0.5})
    assert document_rates(docs.limit(0), labels, how).isEmpty() and mix_documents(docs.limit(0), labels, how).isEmpty()
    assert {r.rate for r in document_rates(docs, labels.limit(0), how).collect()} == {1.0}
    assert mix_documents(docs, labels.limit(0), how).count() == docs.count()
