"""Token counts of documents by byte-pair merging, without producing any ids.

A text starts as one symbol per character.  The adjacent pair whose joined form ranks
lowest in the vocabulary merges first, the leftmost of equals; every merge leaves one
symbol less.  Symbols hang in a linked list and candidate pairs in a heap, so a word of n
characters takes n log n steps.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a space inside pieces


def merge_ranks(model: bytes) -> dict[str, int]:
    """Each piece of a sentencepiece BPE model with its rank; merges of low rank come first."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    skipped = (pieces.is_control, pieces.is_unknown, pieces.is_byte, pieces.is_unused)
    return {
        pieces.id_to_piece(i): -int(pieces.get_score(i))
        for i in range(pieces.get_piece_size())
        if not any(kind(i) for kind in skipped)
    }


def count_symbols(word: str, ranks: Mapping[str, int]) -> int:
    """Tokens left of ``word`` once no adjacent pair is in the vocabulary.

    A character that the vocabulary lacks becomes one token for each of its UTF-8 bytes.
    """
    size = len(word)
    symbols: list[str] = list(word)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    heap = [(ranks[pair], i, pair) for i in range(size - 1) if (pair := word[i : i + 2]) in ranks]
    heapify(heap)
    merges = 0
    while heap:
        _, left, joined = heappop(heap)
        right = after[left]
        # Pairs that changed since they were queued are out of date.
        if not symbols[left] or right >= size or symbols[left] + symbols[right] != joined:
            continue
        symbols[left], symbols[right] = joined, ""
        after[left] = beyond = after[right]
        merges += 1
        if beyond < size:
            before[beyond] = left
            if (pair := joined + symbols[beyond]) in ranks:
                heappush(heap, (ranks[pair], left, pair))
        if (first := before[left]) >= 0 and (pair := symbols[first] + joined) in ranks:
            heappush(heap, (ranks[pair], first, pair))
    unknown = sum(len(c.encode()) - 1 for c in word if c not in ranks)
    return size - merges + unknown


class WordCounts(dict):
    """Tokens of each word met so far; a new word is counted once and remembered."""

    MAX_WORDS = 500_000
    MAX_CHARS = 64

    def __init__(self, ranks: Mapping[str, int]):
        if any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in ranks):
            raise ValueError("a piece of this vocabulary reaches over the end of a word")
        self.ranks = ranks

    def __missing__(self, word: str) -> int:
        found = count_symbols(word, self.ranks)
        if len(word) <= self.MAX_CHARS:
            if len(self) >= self.MAX_WORDS:
                self.clear()
            self[word] = found
        return found


# Spaces belong to the word that follows; line breaks stand alone.
WORDS = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+")


def count_tokens(text: str | None, counts: WordCounts) -> int:
    """Tokens of ``text`` with the space that the library puts in front; null and '' have none."""
    if not text:
        return 0
    words = WORDS.findall(SPACE + text.replace(" ", SPACE))
    return sum(map(counts.__getitem__, words)) + text.count("\n")


def with_token_counts(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every row; a null text counts as empty.

    ``model`` holds a sentencepiece BPE model that leaves texts as they are and falls back to
    bytes.  Repeated rows come back as often as they came in; other columns are ignored.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(merge_ranks(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = WordCounts(ranks.value)
        for batch in batches:
            tokens = [count_tokens(text.as_py(), counts) for text in batch.column("text")]
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(tokens, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        F.col("doc_id").cast("long"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes")
    ).mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
