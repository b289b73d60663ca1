import random

import pytest
import xxhash

from cohortflow.llm import simhash
from cohortflow.llm.simhash import fingerprint, simhash_components


def plain_fingerprint(text):
    """Bit by bit, as the definition reads."""
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """Smallest reachable id by comparing every pair."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


TEXTS = [
    None,
    "",
    " \n\t",
    "One",
    "ONE",
    "one two",
    "Ünï cödé joined words here",
    "a b c a b c a b c a b c",
    "word " * 5000,
]


def test_fingerprint_follows_the_definition():
    for text in [*TEXTS, " ".join(f"w{i * i % 97}" for i in range(400))]:
        assert fingerprint(text) == plain_fingerprint(text)


def test_components_match_all_pairs(spark):
    rng = random.Random(5)
    base = [f"w{rng.randrange(500)}" for _ in range(300)]
    texts = list(TEXTS)
    for _ in range(60):  # near copies of one text, some far from it
        copy = list(base)
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(300)] = "changed"
        texts.append(" ".join(copy))
    texts += ["Exact copy"] * 5
    ids = rng.sample(range(10_000), len(texts))
    docs = spark.createDataFrame(
        [(i, t, "x", "y") for i, t in zip(ids, texts)], "doc_id long, text string, component string, bits string"
    )
    found = {r.doc_id: r for r in simhash_components(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in zip(ids, texts)}
    assert {i: r.fingerprint for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in found.items()} == plain_components(prints)


@pytest.mark.parametrize("max_bits", [1, 2])
@pytest.mark.parametrize("compare_max", [2, 1000])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, compare_max, max_bits):
    """Dense clusters, once compared in pairs and once linked through neighbours."""
    monkeypatch.setattr(simhash, "COMPARE_MAX", compare_max)
    rng = random.Random(7)
    prints = set()
    for _ in range(4):
        centre = rng.getrandbits(64)
        prints |= {centre ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(5))}) for _ in range(60)}
    rows = [(i, p - (p >> 63 << 64)) for i, p in enumerate(sorted(prints))]
    links = simhash.fingerprint_links(spark.createDataFrame(rows, "doc_id long, bits long"), max_bits).collect()
    by_id = dict(enumerate(sorted(prints)))
    assert all((by_id[a] ^ by_id[b]).bit_count() <= max_bits for a, b in links)

    def groups(pairs):
        root = {i: i for i in by_id}
        for _ in by_id:
            for a, b in pairs:
                root[a] = root[b] = min(root[a], root[b])
        return root

    near = [(a, b) for a in by_id for b in by_id if a < b and (by_id[a] ^ by_id[b]).bit_count() <= max_bits]
    assert groups(links) == groups(near)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash_components(docs).count() == 0
