import random

import pyarrow as pa

from cohortflow.llm import line_dedup
from cohortflow.llm.line_dedup import LENGTH_BITS, _shared_keys, allowed_edits, repeated_lines, within_edits, words_apart


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[j - 1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def plain_result(rows):
    """Every line against every earlier one."""
    lines = [(i, k, w) for i, t in sorted(rows) for k, x in enumerate((t or "").split("\n")) if (w := x.encode().split())]
    found = {i: (0, []) for i, _ in rows}
    for n, (i, k, words) in enumerate(lines):
        gone = any(
            words == other or (min(len(words), len(other)) >= 8 and plain_distance(words, other) <= max(1, max(len(words), len(other)) // 10))
            for _, _, other in lines[:n]
        )
        found[i] = found[i][0] + 1, found[i][1] + [k] * gone
    return sorted((i, n, len(gone), gone) for i, (n, gone) in found.items())


def test_within_edits():
    rng = random.Random(1)
    for _ in range(3000):
        a, b = (rng.choices("ab", k=rng.randrange(9)) for _ in range(2))
        assert [within_edits(a, b, k) for k in range(9)] == [plain_distance(a, b) <= k for k in range(9)]


def test_words_apart_is_never_above_the_distance():
    rng = random.Random(3)
    a, b = ([rng.choices(range(4), k=rng.randrange(9)) for _ in range(500)] for _ in range(2))
    apart = words_apart(*(pa.array(x, pa.list_(pa.int64())) for x in (a, b)))
    assert apart.tolist() == [max(sum(max(x.count(w) - y.count(w), 0) for w in range(4)) for x, y in ((p, q), (q, p))) for p, q in zip(a, b)]
    assert all(n <= plain_distance(x, y) for n, x, y in zip(apart, a, b))


def test_matches_all_pairs_of_lines(spark):
    rng = random.Random(2)
    bases = [rng.choices(["a", "b", "c", *(f"w{k}" for k in range(20))], k=n) for n in (7, 8, 9, 12, 20, 30, 33, 66)]
    texts = [None, "", "\n \n", "short line", "short  line\n\nother", "many " * 3000]
    for _ in range(50):
        lines = []
        for _ in range(rng.randrange(1, 5)):
            words = list(rng.choice(bases))
            for _ in range(rng.randrange(3 + len(words) // 15)):
                at = rng.randrange(len(words))
                words[at : at + 1] = rng.choice([[], ["new"], [words[at], "x"], [f"y{rng.randrange(99)}"]])
            lines.append(" ".join(words))
        texts.append("\n".join(lines))
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    docs = spark.createDataFrame([(i, t, 0) for i, t in [*rows, (None, "short line")]], "doc_id long, text string, line int")
    assert sorted(map(tuple, repeated_lines(docs).collect())) == plain_result(rows)
    assert repeated_lines(docs.limit(0)).isEmpty()


def test_a_long_line_may_differ_in_several_words(spark):
    words = [f"w{k}" for k in range(66)]
    # Six evenly spread changes leave the shortest common runs; a seventh is too many.
    six, seven = ([f"x{k}" if k % 10 == 9 or k == extra else w for k, w in enumerate(words)] for extra in (-1, 4))
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(six))], "doc_id long, text string")
    assert [r.removed_lines for r in repeated_lines(docs).orderBy("doc_id").collect()] == [[], [0]]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(seven))], "doc_id long, text string")
    assert [r.removed_lines for r in repeated_lines(docs).orderBy("doc_id").collect()] == [[], []]


def test_keys_are_shared_by_lines_of_like_length_only():
    rng = random.Random(4)
    rows = set()
    for content in range(400):
        length = rng.choice([8, 9, 10, 30, 33, 34, 100, 111, 112])
        rows |= {(rng.randrange(-60, 60), length, content) for _ in range(3)}
    near = lambda a, b: a[0] == b[0] and a[2] != b[2] and abs(a[1] - b[1]) <= allowed_edits(max(a[1], b[1]))
    expected = {(a[0], a[2]) for a in rows if any(near(a, b) for b in rows)}
    assert len(expected) < len(rows)
    # Copies, and contents in no order within a key.
    listed = sorted([*rows, *rng.sample(sorted(rows), 200)], key=lambda r: (r[0], r[1], rng.random()))
    keys, contents = pa.array([(k << LENGTH_BITS) + n for k, n, _ in listed]), pa.array([c for _, _, c in listed])
    for size in (1, 2, 7, 5000):
        batches = pa.table({"key": keys, "content": contents}).to_batches(max_chunksize=size)
        found = [tuple(r.values()) for b in _shared_keys(iter(batches)) for r in b.to_pylist()]
        assert {(k, c) for k, c, _ in found} == expected
        assert all(many or len({c for j, _, c in rows if j == k}) == 2 for k, _, many in found)


def test_long_lines_with_evenly_spread_changes_meet(spark):
    # From 81 words on, the longest run that so many changes must leave has nine words.
    for n in (80, 81, 99, 100):
        words = [f"w{k}" for k in range(n)]
        step = -(-n // (n // 10 + 1))
        changed = ["x" if k % step == step - 1 and k // step < n // 10 else w for k, w in enumerate(words)]
        docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed))], "doc_id long, text string")
        assert [r.removed_lines for r in repeated_lines(docs).orderBy("doc_id").collect()] == [[], [0]]


def test_few_lines_of_a_large_group_are_paired(spark, monkeypatch):
    # All lines share a passage of 50 words; the other 450 differ, and short sketches can't tell such long lines apart.
    rng = random.Random(5)
    passage = [f"p{k}" for k in range(50)]
    texts = [" ".join(passage + [f"w{rng.randrange(10**6)}" for _ in range(450)]) for _ in range(60)]
    # One line near the last, which isn't near the group's first.
    texts.append(texts[-1].replace("p7 ", "new "))
    paired = []
    near = line_dedup._near
    monkeypatch.setattr(line_dedup, "_near", lambda pairs, *rest: paired.append(pairs.distinct().count()) or near(pairs, *rest))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.doc_id for r in repeated_lines(docs).where("n_removed > 0").collect()] == [60]
    assert sum(paired) <= 2 * len(texts)
