import random

from cohortflow.llm.decontamination import Item, ItemSearch, best_occurrence, normalised, with_benchmark_hits


def plain_distance(pattern, text):
    """Least edit distance to any part of ``text``, from the full matrix."""
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        above, row = row, [i]
        for j, c in enumerate(text, 1):
            row.append(min(above[j] + 1, row[j - 1] + 1, above[j - 1] + (p != c)))
    return min(row)


def edited(rng, text, edits):
    text = list(text)
    for _ in range(edits):
        at = rng.randrange(len(text))
        text[at : at + 1] = rng.choice([[], ["x"], [text[at], "y"]])
    return "".join(text)


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(2, 8))) for _ in range(n))


def test_distance_matches_the_full_matrix():
    rng = random.Random(1)
    for _ in range(80):
        pattern, text = ("".join(rng.choices("abc", k=rng.randrange(1, n))) for n in (90, 120))
        assert best_occurrence(pattern, text)[0] == plain_distance(pattern, text)


def test_every_item_within_its_edits_is_found():
    rng = random.Random(2)
    items = [Item(i, words(rng, 20), 5) for i in range(5)]
    search = ItemSearch(items)
    for _ in range(15):
        item, edits = rng.choice(items), rng.randrange(9)
        text = f"{words(rng, 40)} {edited(rng, item.text, edits)} {words(rng, 40)}"
        expected = {i.item_id: d for i in items if (d := plain_distance(i.text, normalised(text))) <= i.edits}
        assert {i: d for i, d, _ in search.hits(text)} == expected


def test_odd_rows_and_blocks(spark):
    rng = random.Random(3)
    first, second, short = words(rng, 20), words(rng, 25), "too short"
    docs = spark.createDataFrame(
        [
            (1, f"Before.\n{first.upper()}\nafter", 7),
            (2, None, 7),
            (3, "", 7),
            (4, short, 7),
            (5, f"{second} {first}", 7),
            (5, f"{second} {first}", 7),
            (None, words(rng, 3000) + second, 7),
        ],
        "doc_id long, text string, item_id int",
    )
    benchmark = spark.createDataFrame(
        [(10, first), (10, first), (11, second), (12, short), (13, None), (None, first)], "item_id long, text string"
    )
    for block_chars in (60, 10_000):  # several passes, one pass
        found = with_benchmark_hits(docs, benchmark, block_chars)
        assert found.columns == [*docs.columns, "benchmark_hits"]
        hits = sorted((r.doc_id or 0, sorted((h.item_id, h.edits) for h in r.benchmark_hits)) for r in found.collect())
        assert hits == [(0, [(11, 0)]), (1, [(10, 0)]), (2, []), (3, []), (4, []), *[(5, [(10, 0), (11, 0)])] * 2]
    brief = spark.createDataFrame([(20, "What is it?"), (21, "is it")], "item_id long, text string")
    asked = ["so what  IS it? yes", "what is it?", "somewhat is it?", "what is it?no", "is it"]
    texts = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    short_hits = {r.doc_id: [(h.item_id, h.at) for h in r.benchmark_hits] for r in with_benchmark_hits(texts, brief).collect()}
    assert short_hits == {0: [(20, 14)], 1: [(20, 11)], 2: [], 3: [], 4: []}
    assert with_benchmark_hits(docs, benchmark.limit(0)).where("size(benchmark_hits) > 0").isEmpty()
    assert with_benchmark_hits(docs.limit(0), benchmark).isEmpty()
