"""Ranks documents for search texts by their shared terms, with exact integer scores.

Documents are split into parts.  In each part every term has a list of documents, sorted by
how much the term adds to their scores.  A search reads its lists from the top, all to the
same depth, and never looks a document up (the NRA method).  What has been read bounds every
document's score from both sides; reading ends when no document with an open score can
still reach the best ones.  The best of all parts are then ranked together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.llm.words import run_hashes, split_runs, text_bytes, text_slices
from cohortflow.session import checkpointed

# Letters and digits, and every byte of a character beyond ASCII.
IN_TERM = np.array([b > 127 or chr(b).isalnum() for b in range(256)], np.uint8)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Percentage of a document's length that counts in its score.
LENGTH_PART = 75
# Characters of search texts served by one pass over the documents.
BLOCK_CHARS = 8_000_000
# Bounds of one part: postings, and documents times terms of the longest search text.
PART_POSTINGS = 2_000_000
PART_CELLS = 50_000_000
FIRST_DEPTH = 128

INDEX = "doc_id long, n_terms long, terms array<int>, counts array<int>"


class Search(NamedTuple):
    """A search text: its different terms, by number, and how often each occurs in it."""

    item_id: int
    terms: np.ndarray
    repeats: np.ndarray


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all terms in small letters (A-Z only), and each text's first term."""
    data, bounds = text_bytes(texts)
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    data = LOWER[data]
    starts, ends, first = split_runs(IN_TERM[data], bounds)
    return run_hashes(data, starts, ends), first


def _search_blocks(items: DataFrame, block_chars: int) -> Iterator[tuple[np.ndarray, list[Search]]]:
    """The search texts in blocks of bounded size: the terms of a block, ascending, and its searches."""
    texts = (
        items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("item_id is not null")
        .groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_set("text")), "\n").alias("text"))
    )
    total = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // block_chars)
    for block in range(blocks):
        rows = texts.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        hashes, first = term_hashes(pa.array(rows.column("text").to_pylist(), pa.string()))
        known, numbers = np.unique(hashes, return_inverse=True)
        ids = rows.column("item_id").to_pylist()
        yield known, [Search(i, *np.unique(numbers[a:b], return_counts=True)) for i, a, b in zip(ids, first, first[1:]) if b > a]


def _indexed(known):
    """Turns documents into index rows: length in terms, and the counts of the ``known`` ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = known.value
        for batch in batches:
            for part in text_slices(batch):
                hashes, first = term_hashes(part.column("text"))
                doc = np.repeat(np.arange(part.num_rows), np.diff(first))
                at = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
                hit = wanted[at] == hashes
                pairs, counts = np.unique(doc[hit] * len(wanted) + at[hit], return_counts=True)
                ends = np.searchsorted(pairs, np.arange(part.num_rows + 1) * len(wanted)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (pairs % len(wanted), counts)]
                columns = [part.column("doc_id"), pa.array(np.diff(first).astype(np.int64)), *lists]
                yield pa.record_batch(columns, names=["doc_id", "n_terms", "terms", "counts"])

    return run


def best_in_part(lists: list[tuple[np.ndarray, np.ndarray]], n_docs: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that may be among the best ``k`` with their exact scores, ties included.

    Each list holds documents and what they gain, largest gain first.
    """
    lower, seen = np.zeros(n_docs, np.int64), np.zeros((len(lists), n_docs), bool)
    start, depth = 0, FIRST_DEPTH
    while True:
        next_gains = np.zeros(len(lists))
        for t, (docs, gains) in enumerate(lists):
            read = docs[start:depth]
            lower[read] += gains[start:depth]
            seen[t, read] = True
            if depth < len(gains):
                next_gains[t] = gains[depth]
        least = max(np.partition(lower, n_docs - k)[n_docs - k] if n_docs > k else 0, 1)
        # A document may still gain from each list in which it hasn't been met.
        near = np.flatnonzero(lower + next_gains.sum() >= least)
        may_gain = next_gains @ ~seen[:, near]
        if not ((may_gain > 0) & (lower[near] + may_gain >= least)).any():
            best = near[lower[near] >= least]
            return best, lower[best]
        start, depth = depth, 4 * depth


def _best_rows(rows: pa.Table, searches: list[Search], weights: np.ndarray, total: tuple[int, int], k: int) -> pa.RecordBatch:
    """The best documents of one part for every search."""
    n_docs, n_terms = total
    ids, length = rows.column("doc_id").to_numpy(), rows.column("n_terms").to_numpy()
    sizes = rows.column("terms").combine_chunks().value_lengths().to_numpy()
    term, count = (rows.column(c).combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
    doc = np.repeat(np.arange(len(ids)), sizes)
    m = 100 - LENGTH_PART + LENGTH_PART * length * n_docs // n_terms
    gain = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * m[doc]))
    order = np.lexsort((-gain, term))
    doc, gain, starts = doc[order], gain[order], np.searchsorted(term[order], np.arange(len(weights) + 1))
    found = []
    for search in searches:
        parts = [(slice(starts[t], starts[t + 1]), r) for t, r in zip(search.terms, search.repeats) if weights[t] and starts[t] < starts[t + 1]]
        if parts:
            best, score = best_in_part([(doc[at], r * gain[at]) for at, r in parts], len(ids), k)
            order = np.lexsort((ids[best], -score))[:k]
            found.append((np.full(len(order), search.item_id), ids[best][order], score[order]))
    columns = [np.concatenate([np.empty(0, np.int64), *x]) for x in zip(*found)] or [np.empty(0, np.int64)] * 3
    return pa.record_batch([pa.array(c) for c in columns], names=["item_id", "doc_id", "score"])


def _searched(shared, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches, weights, total = shared.value
        most = max(PART_CELLS // max(len(s.terms) for s in searches), 1)
        held, docs, postings = [], 0, 0
        for batch in batches:
            for start in range(0, batch.num_rows, most):
                part = batch.slice(start, most)
                size = len(part.column("terms").flatten())
                if held and (docs + part.num_rows > most or postings + size > PART_POSTINGS):
                    yield _best_rows(pa.Table.from_batches(held), searches, weights, total, k)
                    held, docs, postings = [], 0, 0
                held, docs, postings = [*held, part], docs + part.num_rows, postings + size
        if held:
            yield _best_rows(pa.Table.from_batches(held), searches, weights, total, k)

    return run


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``: the ``k`` best documents of each item.

    Equal scores rank by ``doc_id``; documents that share no term with an item, or only terms
    too common to weigh anything, are not ranked.  Null and empty texts have no terms.  Rows
    without ``doc_id`` or ``item_id`` are left out.  A repeated document row is a document of
    its own.  Different texts of one ``item_id`` are searched as one, equal ones once.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for known, searches in _search_blocks(items, block_chars):
        if not searches:
            continue
        index = checkpointed(texts.mapInArrow(_indexed(spark.sparkContext.broadcast(known)), INDEX)).where("n_terms > 0")
        total = index.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        holding = index.where(F.size("terms") > 0)
        held_by = holding.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).toArrow()
        weights = np.zeros(len(known), np.int64)
        for term, n in zip(held_by.column("term").to_pylist(), held_by.column("n").to_pylist()):
            weights[term] = math.floor(1000 * math.log((2 * total[0] + 2) / (2 * n + 1)))
        shared = spark.sparkContext.broadcast((searches, weights, tuple(total)))
        found = found.union(holding.mapInArrow(_searched(shared, k), "item_id long, doc_id long, score long"))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
