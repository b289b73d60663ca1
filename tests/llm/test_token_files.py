import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cohortflow.llm.token_files import TokenFile, UnitEncoder, tokenized_documents, wavelet_file


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


TEXTS = [
    "",
    " ",
    "Plain words, it's don't we'll 's x's.",
    "a  b\n\n c \t d  e  f 　g",
    "x² 3²4 ½a _under_score__ a_b1_2",
    "…!“quoted”—dash… ünïcödé éè!é",
    "end<|endoftext|> of text <|endoftext|>",
    "\x1c!\x1c\x1f a\x1cb \x85\x85 c",
    "日本語 テキスト。العربية 👩‍👩‍👧 éa",
    "!!!'sub *** a*** b%%% 'S",
    "long" * 3000,
]


def test_units_give_the_ids_of_the_whole_text(tokenizer_json):
    rng = random.Random(1)
    signs = "aébZ1²_.'!%-s \n\t \u2003\xa0\u2028\x1c…ñ日é<|"
    texts = TEXTS + ["".join(rng.choices(signs, k=rng.randrange(1, 40))) for _ in range(3000)]
    whole = Tokenizer.from_str(tokenizer_json)
    encoder = UnitEncoder(tokenizer_json)
    found, sizes = encoder.encode(pa.array(texts))
    for again in (found, encoder.encode(pa.array(texts))[0]):  # new units, then known ones
        assert len(again) == sum(sizes)
    for text, ids in zip(texts, np.split(found, np.cumsum(sizes)[:-1])):
        assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("n, top", [(0, 1), (1, 1), (511, 3), (512, 70_000), (3000, 50), (5000, 50_257)])
def test_file_answers_like_a_list(n, top):
    rng = np.random.default_rng(n)
    ids = rng.integers(0, top, n)
    file = TokenFile(wavelet_file(np.array([7, 9]), np.array([n // 3, n]), ids))
    assert file.ids().tolist() == ids.tolist()
    assert (file.doc_ids.tolist(), file.ends.tolist()) == ([7, 9], [n // 3, n])
    for at in rng.integers(0, n, 20) if n else []:
        token = int(ids[at])
        assert file.access(int(at)) == token
        places = np.flatnonzero(ids == token)
        k = int(rng.integers(len(places)))
        assert file.occurrence(token, k) == places[k]
        assert file.occurrence(token, len(places)) is None
        assert file.count(token, n // 4, n - n // 5) == (ids[n // 4 : n - n // 5] == token).sum()
    assert file.count(10**6) == 0


def test_documents_come_back_from_the_files(spark, tokenizer_json):
    ids = random.Random(2).sample(range(1000), len(TEXTS))
    rows = [*zip(ids, TEXTS), (2000, None), (2001, "twice"), (2001, "twice"), (None, "no id")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, start int").repartition(3)
    found = sorted(tokenized_documents(docs, tokenizer_json).collect())
    whole, start, expected = Tokenizer.from_str(tokenizer_json), 0, []
    for doc, text in sorted((i, t or "") for i, t in rows if i is not None):
        tokens = np.array([*whole.encode(text, add_special_tokens=False).ids, 0], "<u4")
        expected.append((doc, start, len(tokens), zlib.crc32(tokens.tobytes())))
        start += len(tokens)
    assert [tuple(r) for r in found] == expected
    assert tokenized_documents(docs.limit(0), tokenizer_json).isEmpty()
