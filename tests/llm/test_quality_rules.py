import random
import re
from collections import Counter

from cohortflow.llm.quality_rules import LineLimits, apply_quality_rules, with_base_measures


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_measures_match_a_plain_count(spark):
    rng = random.Random(6)
    texts = [None, "", " \n ", "a b", "a b c", "a a a a", "é\xa0ü ß# *\n|é\n\n|é", "x\x1cy z\x0bw", "word " * 9000]
    texts += [" ".join(rng.choices("abcd\n", k=rng.randrange(60))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, None, 3) for i, t in enumerate(texts)], "doc_id long, text string, source string, words int")
    found = {r.doc_id: tuple(r[c] for c in COLUMNS) for r in apply_quality_rules(docs).collect()}
    expected = {i: plain_measures(t) for i, t in enumerate(texts)}
    assert found == expected
    apart = with_base_measures(docs.select("doc_id", "text"), packed_words=5)  # nearly all count as long
    assert {r.doc_id: tuple(r[c] for c in COLUMNS) for r in apart.collect()} == expected


def test_common_lines_deplete_documents_of_one_host(spark):
    body = lambda i, n: " ".join(f"w{i}x{k}" for k in range(n))
    menu = "\n".join(" ".join(f"menu{k}word{j}" for j in range(8)) for k in range(9))
    rows = [(i, f"{menu}\n{body(i, 20)}", "a") for i in range(12)]  # mostly menu
    rows += [(i, f"{menu.upper()}\n{body(i, 200)}", "a") for i in range(12, 24)]  # enough of their own
    rows += [(i, f"{menu}\n{body(i, 20)}", "b") for i in range(24, 28)]  # rare on its host
    rows += [(i, body(0, 80), "c") for i in range(30, 60)]  # copies of one text
    rows += [(70, body(70, 60), None), (71, "short", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = apply_quality_rules(docs, LineLimits(min_texts=10))
    assert {r.doc_id for r in found.where("kept").collect()} == {*range(12, 28), *range(30, 60), 70}
    assert {r.doc_id for r in found.where("base_failed").collect()} == {71}
    assert apply_quality_rules(docs.limit(0)).isEmpty()


def test_repeated_rows_and_large_hosts(spark):
    body = lambda i, n: " ".join(f"w{i}x{k}" for k in range(n))
    menu = " ".join(f"menu{k}" for k in range(30))
    rows = [(i, f"{menu}\n{body(i, 70)}", "a") for i in range(12)] * 2  # 30 of 100 words are menu, in either row
    rows += [(20 + i, f"{menu} too\n{body(i, 20)}\nshort line", "b") for i in range(12)]
    rows += [(100 + i, f"{body(i, 60)}\nshort line", "b") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r for r in apply_quality_rules(docs, LineLimits(min_texts=10, min_share=0.99)).collect()}
    assert all(found[i].kept and found[i].removed_words == 30 for i in range(12))
    # A long line in a small part of a large host is furniture; a short one must be nearly everywhere.
    assert all(not found[20 + i].kept and found[20 + i].removed_words == 33 for i in range(12))
    assert found[100].removed_words == 2
    rarer = apply_quality_rules(docs.where("doc_id < 100 or doc_id > 450"), LineLimits(min_texts=10, min_share=1.1))
    assert rarer.agg({"removed_words": "max"}).first()[0] == 31
