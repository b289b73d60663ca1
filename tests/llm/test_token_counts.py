import os
import random

import pytest
import sentencepiece

from cohortflow.llm.token_counts import WordCounts, count_tokens, merge_ranks, with_token_counts

TEXTS = [
    "", " ", "\n", "a\n", "\nb", "a\n b", "a\n\nb  c ", "<s> </s>", "<unk><0x0A>", "▁a▁▁b ▁", "日本語 x", "\x00\t\r\n",
    "👩‍👩‍👧 éa ﬁ Å", "x" * 5000, "ab " * 3000, "\xa0 　",
]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def test_counts_equal_the_library(model):
    rng = random.Random(4)
    parts = ["the", "tion", "er", "  ", " ", "\n", "é", "日", "ing", "12", "!", "▁", "S", "un", "qu", "\t", "ß"]
    texts = TEXTS + ["".join(rng.choices(parts, k=rng.randrange(1, 60))) for _ in range(3000)]
    library, counts = sentencepiece.SentencePieceProcessor(model_proto=model), WordCounts(merge_ranks(model))
    for text in texts:
        assert count_tokens(text, counts) == len(library.encode(text)), repr(text)


def test_odd_rows(spark, model):
    rows = [(1, None, 5), (2, "", 5), (3, "é b", 5), (3, "é b", 5), (None, "a", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    found = with_token_counts(docs, model)
    assert sorted(map(tuple, found.where("doc_id is not null").collect())) == [(1, 0, 0), (2, 0, 0), (3, 4, 2), (3, 4, 2)]
    assert found.count() == 5
    assert with_token_counts(docs.limit(0), model).isEmpty()
