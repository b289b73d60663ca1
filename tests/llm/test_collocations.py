import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from cohortflow.llm import collocations
from cohortflow.llm.collocations import PhraseLimits, _different, mine_phrases

CAPITALS = {c: c + 32 for c in range(65, 91)}


def plain_phrases(docs, min_count, best):
    counts, totals, rows = defaultdict(Counter), Counter(), set()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(CAPITALS)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, f in counts.items():
        found = []
        frequent = {p: n for p, n in f.items() if len(p) > 1 and n >= min_count}
        for phrase, a in frequent.items():
            longer = (p for p in frequent if len(p) > len(phrase) and f" {' '.join(phrase)} " in f" {' '.join(p)} ")
            if any(100 * frequent[p] >= 80 * a for p in longer):
                continue
            score, _, l, r = min((2_000_000 * a // (f[phrase[:k]] + f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), l, r))
        rows |= {(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:best], 1)}
    return rows


def test_phrases_match_a_plain_count(spark, monkeypatch):
    rng = random.Random(8)
    words = ["New", "york", "É", "é", "\x00x", "a", "b", "c|d", "the", "\xa0"]
    phrases = ["new york", "New\t york  the", "a b c|d é", "é. a", "b\x0bthe"]
    text = lambda: " ".join(rng.choice(phrases if rng.random() < 0.4 else words) + rng.choice(["", "", "", ",", "\n"]) for _ in range(40))
    docs = [(text(), rng.choice(["en", "en", "fr", None, "und", ""])) for _ in range(150)]
    docs += [(None, "en"), ("", None), (" ,.", "de"), ("long text " * 20_000, "en"), docs[0], docs[0]]
    table = spark.createDataFrame([(i % 100 if i % 7 else None, t, lang, 1, "x") for i, (t, lang) in enumerate(docs)], "doc_id long, text string, lang string, n int, phrase string")
    monkeypatch.setattr(collocations, "CHUNK_WORDS", 500)
    expected = plain_phrases(docs, 5, 40)
    assert len({r[0] for r in expected}) == 4
    found = mine_phrases(table, PhraseLimits(min_count=5, best=40), filter_bits=20)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {tuple(r) for r in found.collect()} == expected
    # A filter that lets nearly everything through changes nothing.
    assert {tuple(r) for r in mine_phrases(table, PhraseLimits(min_count=5, best=40), filter_bits=7).collect()} == expected
    assert mine_phrases(table.limit(0)).isEmpty()


def test_runs_with_one_fingerprint_are_told_apart():
    groups = [dict(zip(first.tolist(), n.tolist())) for first, n in _different(np.zeros(5, np.uint64), np.array([12, 12, 34, 12, 34]))]
    assert groups == [{0: 3}, {2: 2}]


def test_splitting_takes_little_memory():
    # Made up for this test: four megabytes of text, as a task gets them.
    texts = pa.array([" ".join(f"word{i % 700}" for i in range(k, k + 1000)) for k in range(500)])
    batch = pa.record_batch([pa.array(range(500)), texts, pa.array(["en"] * 500)], names=["doc_id", "text", "lang"])
    tracemalloc.start()
    n = sum(len(chunk.hashes) for chunk in collocations._chunks(iter([batch]), {}))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n == 500_000 and peak < 80_000_000
