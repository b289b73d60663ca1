"""Removes passages that an earlier document already holds.

Every window of consecutive words gets a Rabin-Karp hash.  Windows meet by hash, and all
but those of the smallest ``doc_id`` are repeats.  Overlapping repeats merge into the
longest possible intervals, and the words inside are removed.

Hashes travel in packed blocks of a few thousand, without the bits that their bucket
already tells, so the shuffle stays near the size of the text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.words import WORD_BASE, mixed, range_hashes, split_words, text_slices, word_hashes

WINDOW_WORDS = 13
# Text whose windows are compared in one task; the number of buckets grows with the input.
BUCKET_BYTES = 12_000_000

BLOCKS = "bucket int, docs binary, counts binary, hashes binary"
REPEATS = "part long, docs binary, hashes binary"
RESULT = "doc_id long, n_words long, n_removed long, kept_text string"


def window_hashes(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` words, in order, and each text's first one's index."""
    words = split_words(texts)
    counts = np.maximum(np.diff(words.first) - size + 1, 0)
    first = np.concatenate(([0], np.cumsum(counts)))
    starts = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], counts)
    return mixed(range_hashes(word_hashes(words), starts, starts + size, WORD_BASE)), first


def _blocks(bits: int, size: int):
    """Packs each slice's window hashes by bucket, the top ``bits`` of a hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                hashes, first = window_hashes(part.column("text"), size)
                ids = part.column("doc_id").to_numpy()
                docs = zlib.compress(np.diff(ids, prepend=0).tobytes(), 1)
                rows = np.repeat(np.arange(len(ids)), np.diff(first))
                buckets = (hashes >> np.uint64(64 - bits)).astype(np.int64)
                order = np.argsort(buckets, kind="stable")
                cuts = np.searchsorted(buckets[order], np.arange((1 << bits) + 1))
                packed = hashes[order].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :7]
                found = []
                for bucket, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                    if b > a:
                        counts = np.bincount(rows[order[a:b]], minlength=len(ids)).astype("<u4")
                        found.append((bucket, docs, zlib.compress(counts.tobytes(), 1), packed[a:b].tobytes()))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=["bucket", "docs", "counts", "hashes"]).cast(
                        pa.schema([("bucket", pa.int32()), ("docs", pa.binary()), ("counts", pa.binary()), ("hashes", pa.binary())])
                    )

    return run


def _repeats(parts: int):
    """Windows of a bucket that also start in a smaller ``doc_id``, packed for the documents' tasks."""

    def run(table: pa.Table) -> pa.Table:
        hashes, docs = [], []
        for block in table.to_pylist():
            ids = np.cumsum(np.frombuffer(zlib.decompress(block["docs"]), "<i8"))
            docs.append(np.repeat(ids, np.frombuffer(zlib.decompress(block["counts"]), "<u4")))
            hashes.append(np.frombuffer(block["hashes"], np.uint8).reshape(-1, 7))
        packed, docs = np.concatenate(hashes), np.concatenate(docs)
        del hashes
        values = np.zeros((len(packed), 8), np.uint8)
        values[:, :7] = packed
        values = values.reshape(-1).view("<u8")
        order = np.argsort(values, kind="stable")
        values, docs = values[order], docs[order]
        heads = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))
        earliest = np.repeat(np.minimum.reduceat(docs, heads), np.diff(np.append(heads, len(docs))))
        again = docs > earliest
        values, docs = values[again], docs[again]
        part = docs % parts
        order = np.argsort(part, kind="stable")
        values, docs, part = values[order], docs[order], part[order]
        cuts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1]))) if len(part) else np.empty(0, int)
        ends = np.append(cuts[1:], len(part)) if len(cuts) else cuts
        return pa.table(
            {
                "part": pa.array(part[cuts], pa.int64()),
                "docs": pa.array([docs[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
                "hashes": pa.array([values[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
            }
        )

    return run


def _joined(docs: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """One number for a document and the stored bits of a window's hash."""
    return mixed(docs.astype(np.uint64)) ^ (hashes & np.uint64((1 << 56) - 1))


def _without_repeats(size: int):
    def run(docs: pa.Table, repeats: pa.Table) -> pa.Table:
        packed = [b"".join(repeats.column(c).to_pylist()) for c in ("docs", "hashes")]
        repeated = np.unique(_joined(np.frombuffer(packed[0], "<i8"), np.frombuffer(packed[1], "<u8")))
        ids, words, removed, kept = [], [], [], []
        for batch in docs.to_batches():
            for part in text_slices(batch):
                hashes, first = window_hashes(part.column("text"), size)
                numbers = part.column("doc_id").to_numpy()
                hit = np.isin(_joined(np.repeat(numbers, np.diff(first)), hashes), repeated)
                for row, text in enumerate(part.column("text").to_pylist()):
                    own = (text or "").encode().split()
                    starts = np.flatnonzero(hit[first[row] : first[row + 1]])
                    if len(starts):
                        # Each window opens at its first word and closes after its last.
                        edges = np.zeros(len(own) + 1, np.int64)
                        edges[starts] += 1
                        edges[starts + size] -= 1
                        stays = np.cumsum(edges[:-1]) == 0
                        left = list(compress(own, stays.tolist()))
                    else:
                        left = own
                    words.append(len(own))
                    removed.append(len(own) - len(left))
                    kept.append(b" ".join(left).decode())
                ids.extend(numbers.tolist())
        return pa.table(
            {
                "doc_id": pa.array(ids, pa.int64()),
                "n_words": pa.array(words, pa.int64()),
                "n_removed": pa.array(removed, pa.int64()),
                "kept_text": pa.array(kept, pa.string()),
            }
        )

    return run


def remove_repeated_passages(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` of every row of ``docs``.

    A word is removed when a window over it also starts in a document with a smaller
    ``doc_id``; windows are judged on the input, not on what is left.  Kept words are joined
    by one space.  A null text has no words, rows without ``doc_id`` are left out, and rows
    that share a ``doc_id`` don't count as earlier than each other.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = total // BUCKET_BYTES + 1
    bits = int(groups).bit_length()
    parts = groups | 1  # odd, so that ids in steps of two don't pile up
    blocks = rows.mapInArrow(_blocks(bits, window_words), BLOCKS)
    repeats = blocks.groupBy("bucket").applyInArrow(_repeats(parts), REPEATS)
    return (
        rows.withColumn("part", F.pmod("doc_id", F.lit(parts))).groupBy("part")
        .cogroup(repeats.groupBy("part"))
        .applyInArrow(_without_repeats(window_words), RESULT)
    )
