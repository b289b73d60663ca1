"""Mines phrases of two to four words that stand together more often than their parts explain.

Every run of words gets a Rabin-Karp fingerprint from prefix sums.  What is shuffled and added
up are fingerprints, each with a pointer to a document that holds the run.  Runs of three and
four words count only where all their pairs are frequent.  A last pass over the texts writes
out the frequent phrases, and only where their pointers lead.  Beside the fingerprint stands a
check of the run's letters and lengths, which tells runs apart that share a fingerprint.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.filters import FILTER_BITS, filter_of, passes
from cohortflow.llm.words import WORD_BASE, mixed, range_hashes, run_hashes, split_runs, text_bytes, text_slices
from cohortflow.session import checkpointed

PIECE_ENDS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
IN_WORD = (~(PIECE_ENDS | np.isin(np.arange(256), list(b" \t")))).view(np.uint8)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

LONGEST = 4
CHECK_BASE = 0xC2B2AE3D27D4EB4F
UNKNOWN_LANGUAGE = "und"
# Words whose runs a task counts together before they are shuffled.
CHUNK_WORDS = 1_000_000
# Bytes of text split at a time; the arrays made for it take some fifty times as much.
SPLIT_BYTES = 500_000
# Parts in which each language's best phrases are found before they are ranked together.
RANK_PARTS = 64


@dataclass(frozen=True)
class PhraseLimits:
    """A phrase occurs ``min_count`` times.  One inside a longer phrase goes if that has
    ``covered`` percent of its occurrences.  Each language keeps its ``best`` phrases."""

    min_count: int = 30
    covered: int = 80
    best: int = 2000


class Chunk(NamedTuple):
    """Words of many texts in a row."""

    hashes: np.ndarray  # of a word and its language
    marks: np.ndarray  # a word's length, first, middle and last byte
    document: np.ndarray  # doc_id, or -1
    joined: np.ndarray  # whether the next word belongs to the same piece
    language: np.ndarray  # number of the language
    words: pa.Array | None


def _split(part: pa.RecordBatch, languages: dict[str, int], with_words: bool) -> Chunk | None:
    data, bounds = text_bytes(part.column("text"))
    data = LOWER[data]
    starts, ends, first = split_runs(IN_WORD[data], bounds) if len(data) else (bounds[:0],) * 3
    if not len(starts):
        return None
    text = np.repeat(np.arange(part.num_rows), np.diff(first))
    piece = np.cumsum(PIECE_ENDS[data])[starts] + text  # both only rise, so the sum changes with either
    named = pc.fill_null(part.column("lang"), UNKNOWN_LANGUAGE).dictionary_encode()
    letters, edges = text_bytes(named.dictionary)
    salt = run_hashes(letters, edges[:-1], edges[1:])
    numbers = np.array([languages.setdefault(name, len(languages)) for name in named.dictionary.to_pylist()])
    of_text = named.indices.to_numpy()
    sizes = (ends - starts).astype(np.uint64)
    seen = [data[at].astype(np.uint64) << np.uint64(shift) for at, shift in ((starts, 0), ((starts + ends) // 2, 8), (ends - 1, 16))]
    words = None
    if with_words:
        # Words and the gaps between them take turns.
        edges = np.stack([starts, ends], axis=1).reshape(-1)
        buffers = [None, pa.py_buffer(edges), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, buffers).take(pa.array(np.arange(0, len(edges) - 1, 2)))
    return Chunk(
        mixed(run_hashes(data, starts, ends) + salt[of_text][text]),
        sum(seen, sizes << np.uint64(24)),
        pc.fill_null(part.column("doc_id"), -1).to_numpy()[text],
        np.append(piece[1:] == piece[:-1], False),
        numbers[of_text][text],
        words,
    )


def _chunks(batches: Iterator[pa.RecordBatch], languages: dict[str, int], with_words: bool = False) -> Iterator[Chunk]:
    held, n = [], 0

    def together() -> Chunk:
        words = pa.concat_arrays([c.words for c in held]) if with_words else None
        return Chunk(*[np.concatenate(arrays) for arrays in zip(*[c[:-1] for c in held])], words)

    for batch in batches:
        for part in text_slices(batch, most=SPLIT_BYTES):
            if chunk := _split(part, languages, with_words):
                held, n = [*held, chunk], n + len(chunk.hashes)
            if n >= CHUNK_WORDS:
                whole, held, n = together(), [], 0
                yield whole
                del whole
    if held:
        yield together()


def _runs(hashes: np.ndarray, joined: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and fingerprints of all runs of ``size`` words that are ``joined``."""
    fits = np.ones(max(len(hashes) - size + 1, 0), bool)
    for i in range(size - 1):
        fits &= joined[i : i + len(fits)]
    at = np.flatnonzero(fits)
    return at, mixed(range_hashes(hashes, at, at + size, WORD_BASE) + np.uint64(size))


def _checks(chunk: Chunk, at: np.ndarray, size: int) -> np.ndarray:
    return range_hashes(chunk.marks, at, at + size, CHECK_BASE).astype(np.uint32).view(np.int32)


def _joined_by_frequent_pairs(chunk: Chunk, bits: np.ndarray) -> np.ndarray:
    at, prints = _runs(chunk.hashes, chunk.joined, 2)
    joined = np.zeros(len(chunk.hashes), bool)
    joined[at[passes(bits, prints)]] = True
    return joined


def _different(prints: np.ndarray, checks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The first place of each different run and how often it occurs."""
    at = np.arange(len(prints))
    while len(at):
        _, first, group = np.unique(prints[at], return_index=True, return_inverse=True)
        first = at[first]
        same = checks[at] == checks[first][group]
        yield first, np.bincount(group[same], minlength=len(first))
        at = at[~same]


def _frequent_runs(texts: DataFrame, runs_of: Callable[[Chunk], Iterator[tuple[int, np.ndarray, np.ndarray]]], min_count: int) -> DataFrame:
    """``print`` and ``check`` of the runs that occur ``min_count`` times, with ``n`` and the first ``document``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches, {}):
            for size, at, prints in runs_of(chunk):
                checks = _checks(chunk, at, size)
                for first, n in _different(prints, checks):
                    columns = [prints[first].view(np.int64), checks[first], n.astype(np.int32), chunk.document[at[first]]]
                    yield pa.record_batch([pa.array(c) for c in columns], names=["print", "check", "n", "document"])

    # The tasks have combined what they can, so rows go straight to their sums.
    counted = texts.mapInArrow(run, "print long, check int, n int, document long").repartition("print").groupBy("print", "check")
    sums = counted.agg(F.sum("n").alias("n"), F.min("document").alias("document"))
    return checkpointed(sums.where(F.col("n") >= min_count))


def _phrases(pairs, places):
    """Writes out frequent phrases in the documents their pointers name, and counts all words.

    Rows of ``size`` 0 hold the number of words of a language in ``words``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages: dict[str, int] = {}
        for chunk in _chunks(batches, languages, with_words=True):
            names = pa.array(list(languages), pa.string())

            def rows(prints, checks, language, phrase, size, words) -> pa.RecordBatch:
                n = len(language)
                columns = [pa.array(prints), pa.array(checks), names.take(pa.array(language)), phrase, pa.array(np.full(n, size, np.int32)), pa.array(words)]
                return pa.record_batch(columns, names=["print", "check", "lang", "phrase", "size", "words"])

            language, n = np.unique(chunk.language, return_counts=True)
            none = np.zeros(len(n), np.int64)
            yield rows(none, none.astype(np.int32), language, pa.array([""] * len(n), pa.string()), 0, n.astype(np.int64))
            joined = _joined_by_frequent_pairs(chunk, pairs.value)
            spot = (chunk.document ^ (chunk.document << 32)).view(np.uint64)
            for size in range(1, LONGEST + 1):
                at, prints = _runs(chunk.hashes, joined, size)
                here = passes(places.value, prints ^ spot[at])
                at, prints = at[here], prints[here]
                checks = _checks(chunk, at, size)
                for first, _ in _different(prints, checks):
                    words = [chunk.words.take(pa.array(at[first] + i)) for i in range(size)]
                    phrase = pc.binary_join_element_wise(*words, pa.scalar(b" ", pa.large_binary())).cast(pa.large_string()).cast(pa.string())
                    yield rows(prints[first].view(np.int64), checks[first], chunk.language[at[first]], phrase, size, np.zeros(len(first), np.int64))

    return run


def phrase_counts(docs: DataFrame, min_count: int, filter_bits: int = FILTER_BITS) -> DataFrame:
    """``lang``, ``phrase``, ``size`` and ``n`` of all runs of one to four words that occur ``min_count`` times.

    A row of ``size`` 0 counts all words of a language.
    """
    share = docs.sparkSession.sparkContext.broadcast
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string"))
    pairs = _frequent_runs(texts, lambda chunk: [(2, *_runs(chunk.hashes, chunk.joined, 2))], min_count)
    known = share(filter_of(pairs.select(F.col("print").alias("value")), filter_bits))

    def others(chunk: Chunk) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        joined = _joined_by_frequent_pairs(chunk, known.value)
        for size in (1, *range(3, LONGEST + 1)):
            yield size, *_runs(chunk.hashes, joined, size)

    frequent = pairs.union(_frequent_runs(texts, others, min_count))
    # A bit for each pair of a run and the document that its pointer names.
    spot = F.col("document").bitwiseXOR(F.call_function("shiftleft", F.col("document"), F.lit(32)))
    places = share(filter_of(frequent.select(F.col("print").bitwiseXOR(spot).alias("value")), filter_bits))
    found = checkpointed(
        texts.mapInArrow(_phrases(known, places), "print long, check int, lang string, phrase string, size int, words long")
    )
    written = found.where("size > 0").groupBy("print", "check").agg(F.min(F.struct("lang", "phrase", "size")).alias("run"))
    totals = found.where("size = 0").groupBy("lang", "phrase", "size").agg(F.sum("words").alias("n"))
    return checkpointed(written.join(frequent, ["print", "check"]).select("run.*", "n").union(totals))


def _words_between(start, end):
    return F.array_join(F.slice("words", start + 1, end - start), " ")


def mine_phrases(docs: DataFrame, limits: PhraseLimits = PhraseLimits(), filter_bits: int = FILTER_BITS) -> DataFrame:
    """The best phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Texts are split at punctuation and line ends into pieces, and these into words; only A-Z
    become small letters.  ``a`` counts the phrase.  Of the ways to cut it in two, the one with
    the lowest score counts (the first of equal ones); ``l`` and ``r`` count its parts.  The
    score is 2,000,000 * a / (l + r), rounded down: a million if the parts never occur apart.
    Equal scores rank by ``a``, then by the phrase's bytes.  ``n`` counts all words of the language.

    A null text is empty, and a null language is ``und``.  Each row counts, repeated ones too;
    other columns are ignored.
    """
    counts = phrase_counts(docs, limits.min_count, filter_bits)
    known = counts.where("size > 0").select("lang", "phrase", "n")
    candidates = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut",
        _words_between(F.lit(0), F.col("cut")).alias("left"), _words_between(F.col("cut"), F.col("size")).alias("right"),
    )
    score = F.expr("cast((2000000 * cast(a as decimal(20, 0))) div (cast(l as decimal(20, 0)) + r) as bigint)")
    scored = (
        cuts.join(known.toDF("lang", "left", "l"), ["lang", "left"])
        .join(known.toDF("lang", "right", "r"), ["lang", "right"])
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest"))
        .select("lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.score")
    )
    # Each longer phrase names the shorter ones inside it.
    inner = [
        F.when(F.col("size") >= start + size, _words_between(F.lit(start), F.lit(start + size)))
        for size in range(2, LONGEST) for start in range(LONGEST - size + 1)
    ]
    inside = (
        candidates.where("size > 2").select("lang", "phrase", "a", F.explode(F.array_distinct(F.array(*inner))).alias("part"))
        .where("part is not null and part != phrase")
        .groupBy("lang", F.col("part").alias("phrase")).agg(F.max("a").alias("longer"))
    )
    kept = scored.join(inside, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < limits.covered * F.col("a"))
    )
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    in_part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))).orderBy(*order)
    best = kept.withColumn("rank", F.row_number().over(in_part)).where(F.col("rank") <= limits.best)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    totals = counts.where("size = 0").select("lang", F.col("n"))
    return ranked.where(F.col("rank") <= limits.best).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
