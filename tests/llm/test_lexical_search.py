import math
import random
import re
from collections import Counter

import numpy as np

from cohortflow.llm import lexical_search
from cohortflow.llm.lexical_search import best_in_part, rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
CAPITALS = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(CAPITALS))


def plain_ranks(docs, items, k):
    """Every document scored for every item."""
    counts = [(i, Counter(terms(t))) for i, t in docs]
    sizes = [(i, c, sum(c.values())) for i, c in counts if c]
    n_docs, n_terms = len(sizes), sum(n for *_, n in sizes)
    held_by = Counter(t for _, c, _ in sizes for t in c)
    rows = set()
    for item, text in items:
        scores = []
        for i, c, n in sizes:
            m = 25 + 75 * n * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held_by[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in terms(text) if t in c
            )
            scores.append((-score, i))
        rows |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0])[:k], 1)}
    return rows


def test_ranks_match_a_plain_search(spark, monkeypatch):
    rng = random.Random(3)
    words = [f"{a}{b}" for a in ("x", "É", "ß1", "Q") for b in "abcdefghij"]
    text = lambda n: "".join(rng.choice(words[: rng.choice((5, 40))]) + rng.choice((" ", "\x7f", "-", "\n")) for _ in range(n))
    docs = [(i, text(rng.randrange(60))) for i in range(400)]
    docs += [(400 + i, docs[7][1]) for i in range(30)]  # copies tie
    docs += [(900, None), (901, ""), (902, " .,"), (903, "xa " * 30_000)]
    items = [(i, text(12)) for i in range(20)] + [(50, None), (51, "unheard"), (52, ""), (53, docs[7][1])]
    table = spark.createDataFrame([(*d, "en", 1) for d in docs] + [(None, "xa", "en", 1)], "doc_id long, text string, rank string, score int")
    asked = spark.createDataFrame([*items, items[3], (None, "xa")], "item_id long, text string")
    monkeypatch.setattr(lexical_search, "FIRST_DEPTH", 4)
    expected = plain_ranks(docs, items, 10)
    assert {tuple(r) for r in rank_documents(table, asked).collect()} == expected
    # Many small blocks of items give the same.
    assert {tuple(r) for r in rank_documents(table, asked, block_chars=300).collect()} == expected
    assert rank_documents(table.limit(0), asked).isEmpty()
    assert rank_documents(table, asked.limit(0)).isEmpty()


def test_reading_stops_early_only_when_scores_are_settled(monkeypatch):
    monkeypatch.setattr(lexical_search, "FIRST_DEPTH", 2)
    rng = np.random.default_rng(5)
    for _ in range(200):
        n, lists, whole = 50, [], np.zeros(50, np.int64)
        for _ in range(4):
            docs = rng.permutation(n)[: rng.integers(1, n)]
            gains = -np.sort(-rng.integers(1, rng.choice([3, 1000]), len(docs)))
            lists.append((docs, gains))
            whole[docs] += gains
        best, score = best_in_part(lists, n, 5)
        assert (whole[best] == score).all()
        least = max(np.sort(whole)[-5], 1)
        assert set(np.flatnonzero(whole >= least)) == set(best)
