import random

from cohortflow.llm import substring_dedup
from cohortflow.llm.substring_dedup import remove_repeated_passages


def plain_result(rows, size):
    """Every window looked up in a table of the smallest id that holds it."""
    first = {}
    split = {i: (t or "").encode().split() for i, t in rows}
    for i, words in sorted(split.items()):
        for k in range(len(words) - size + 1):
            first.setdefault(tuple(words[k : k + size]), i)
    found = []
    for i, _ in rows:
        words, gone = split[i], set()
        for k in range(len(words) - size + 1):
            if first[tuple(words[k : k + size])] < i:
                gone |= set(range(k, k + size))
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        found.append((i, len(words), len(gone), kept))
    return sorted(found)


def test_matches_a_plain_window_table(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "BUCKET_BYTES", 5000)  # several buckets and parts
    rng = random.Random(8)
    passages = [" ".join(rng.choices("abcdefghij", k=rng.randrange(10, 40))) for _ in range(6)]
    texts = [None, "", " \n", "one", "x\xa0y z " * 20, "word " * 4000]
    for _ in range(80):
        parts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(20))) for _ in range(3)]
        texts.append(f"{parts[0]}\n{rng.choice(passages)}\t{parts[1]} {rng.choice(passages)} {parts[2]}")
    texts += [texts[-1]] * 5
    rows = list(zip(rng.sample(range(-500, 5000), len(texts)), texts))
    rows.append(rows[7])  # one row twice
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, part int").repartition(4)
    assert sorted(map(tuple, remove_repeated_passages(docs).collect())) == plain_result(rows, 13)


def test_no_rows_and_no_words(spark):
    docs = spark.createDataFrame([(1, None), (None, "a b"), (2, " ")], "doc_id long, text string")
    assert sorted(map(tuple, remove_repeated_passages(docs).collect())) == [(1, 0, 0, ""), (2, 0, 0, "")]
    assert remove_repeated_passages(docs.limit(0)).isEmpty()
