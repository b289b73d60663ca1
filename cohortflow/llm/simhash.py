"""Near-duplicate documents by SimHash fingerprints and a byte-position index.

Every text gets a 64-bit fingerprint of its word shingles.  Two fingerprints that
differ in at most two bits differ in at most two of their eight bytes.  Index keys
join the bytes of two out of four byte pairs, so such fingerprints share at least one
key.  Fingerprints under one key are compared by the number of positional bytes they
share (six at least) and then by their bits.  Links join into components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.components import component_ids
from cohortflow.session import checkpointed

SHINGLE_WORDS = 3
MAX_BITS = 2
# Up to so many fingerprints of one key are compared with each other; longer lists are
# linked through shared neighbours, which finds the same links without forming pairs.
COMPARE_MAX = 48
SEED = 42

# Entry b holds, in its eight bytes, the eight bits of b, highest bit first.
SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).reshape(-1).view(np.uint64)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The majority bits of the XXH64 hashes of a text's word shingles; 0 without words.

    ASCII capitals count as small letters.  A shorter text is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_digest
    hashes = b"".join(
        [digest(joined[a:b], SEED) for a, b in zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())]
    )
    spread = SPREAD[np.frombuffer(hashes, np.uint8)].reshape(-1, 8)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(spread), 255):  # a byte holds sums up to 255
        counts += spread[at : at + 255].sum(axis=0).view(np.uint8)
    return int.from_bytes(np.packbits(2 * counts > len(spread)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(bits.view(np.int64))], names=["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, bits long"
    )


def _index_keys() -> F.Column:
    """One key for each two of the four byte pairs, holding these four bytes in place."""
    keys = []
    for pairs in combinations(range(4), 2):
        mask = sum(0xFFFF << 16 * p for p in pairs)
        mask -= (mask >> 63) << 64
        keys.append(F.struct(F.lit(pairs[0] * 4 + pairs[1]).alias("positions"), F.col("bits").bitwiseAND(F.lit(mask)).alias("bytes")))
    return F.array(*keys)


def _shared_bytes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many of the eight byte positions hold the same byte."""
    return ((a ^ b).view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)


def _links_in_lists(lists: np.ndarray, bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs of the same list whose bits are close; ``lists`` is ascending."""
    left, right = [], []
    for step in range(1, COMPARE_MAX):
        a = np.flatnonzero(lists[step:] == lists[:-step])
        if not len(a):
            break
        a = a[_shared_bytes(bits[a], bits[a + step]) >= 8 - max_bits]
        a = a[np.bitwise_count(bits[a] ^ bits[a + step]) <= max_bits]
        left.append(a)
        right.append(a + step)
    none = np.empty(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def _links_by_neighbours(bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among the rows of one long list, found without comparing each row with all others.

    Two fingerprints two bits apart have a common neighbour one bit from both, and all that
    share such a neighbour are within two bits: each is linked to the first of them.
    """
    flips = np.uint64(1) << np.arange(64, dtype=np.uint64)
    if max_bits == 1:
        order = np.argsort(bits)
        wanted = (bits[:, None] ^ flips).reshape(-1)
        at = np.minimum(np.searchsorted(bits, wanted, sorter=order), len(bits) - 1)
        found = np.flatnonzero(bits[order[at]] == wanted)
        return found // 64, order[at[found]]
    near = (bits[:, None] ^ np.append(flips, np.uint64(0))).reshape(-1)
    order = np.argsort(near, kind="stable")
    near, rows = near[order], order // 65
    heads = np.flatnonzero(np.concatenate(([True], near[1:] != near[:-1])))
    firsts = np.repeat(rows[heads], np.diff(np.append(heads, len(near))))
    other = rows != firsts
    return firsts[other], rows[other]


def _link_batches(max_bits: int):
    """Reads rows sorted by key and returns the links among the rows of each key."""

    def links(keys: np.ndarray, bits: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
        changed = np.concatenate(([True], (keys[1:] != keys[:-1]).any(axis=1)))
        lists = np.cumsum(changed)
        sizes = np.bincount(lists)
        long = sizes[lists] > COMPARE_MAX
        short = np.flatnonzero(~long)
        a, b = _links_in_lists(lists[short], bits[short], max_bits)
        left, right = [short[a]], [short[b]]
        for number in np.flatnonzero(sizes > COMPARE_MAX):
            at = np.flatnonzero(lists == number)
            a, b = _links_by_neighbours(bits[at], max_bits)
            left.append(at[a])
            right.append(at[b])
        a, b = docs[np.concatenate(left)], docs[np.concatenate(right)]
        pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1)
        return pa.record_batch([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns], axis=1)
            rows = rows if kept is None else np.concatenate([kept, rows])
            # The last key may go on in the next batch.
            last = np.flatnonzero((rows[:, :2] != rows[-1, :2]).any(axis=1))
            cut = last[-1] + 1 if len(last) else 0
            kept, done = rows[cut:], rows[:cut]
            if len(done):
                yield links(done[:, :2], done[:, 2].copy().view(np.uint64), done[:, 3])
        if kept is not None and len(kept):
            yield links(kept[:, :2], kept[:, 2].copy().view(np.uint64), kept[:, 3])

    return run


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a`` < ``b`` of documents whose fingerprints differ in 1 to ``max_bits`` bits.

    ``distinct`` has each fingerprint once (``bits``) with one ``doc_id``.  In long lists a
    chain of pairs may stand for a pair.
    """
    if max_bits not in (1, 2):
        raise ValueError("the index finds fingerprints at 1 or 2 differing bits")
    keyed = distinct.select(F.explode(_index_keys()).alias("key"), "bits", "doc_id").select("key.*", "bits", "doc_id")
    return (
        keyed.repartition("positions", "bytes")
        .sortWithinPartitions("positions", "bytes", "bits")
        .mapInArrow(_link_batches(max_bits), "a long, b long")
        .distinct()
    )


def simhash_components(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over fingerprints that differ in at
    most ``max_bits`` bits.  Null and empty texts have fingerprint zero and link like others.
    Rows without a ``doc_id`` are left out; repeated rows come back as often as they came in;
    other columns are ignored.
    """
    prints = checkpointed(fingerprints(docs.where("doc_id is not null"), shingle_words))
    # Copies share a fingerprint: they meet here, in per-task sums, and never as pairs.
    distinct = checkpointed(prints.groupBy("bits").agg(F.min("doc_id").alias("doc_id")))
    linked = component_ids(fingerprint_links(distinct, max_bits))
    groups = distinct.join(linked, distinct.doc_id == linked.node, "left").select(
        "bits", F.coalesce("component", "doc_id").alias("component_id")
    )
    return prints.join(groups, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
