"""Vectorised word splitting and hashing on Arrow text, shared by the text operators.

A word is a run of bytes other than the six ASCII white-space characters, so the
arrays below agree with ``bytes.split()`` on the UTF-8 form of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text turned into arrays at a time; a longer text is a slice of its own.
SLICE_BYTES = 4_000_000

# An odd multiplier has an inverse modulo 2**64, which prefix sums need.
BYTE_BASE = 0x9E3779B97F4A7C13
WORD_BASE = 0xD6E8FEB86659FD93

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


class Words(NamedTuple):
    """Words of several texts: byte ranges in ``data`` and, per text, the first word's index."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # one entry more than texts


def text_slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows holding at most ``most`` bytes of text, or one longer row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for row, size in enumerate(sizes.tolist()):
        if held and held + size > most:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size
    if start < len(sizes):
        yield batch.slice(start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and each text's bounds in it (null: empty)."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def split_runs(kinds: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of runs of equal non-zero kind, none across ``bounds``; runs per text."""
    n = len(kinds)
    edge = np.ones(n + 1, bool)
    edge[1:n] = kinds[1:] != kinds[:-1]
    edge[bounds] = True
    cuts = np.flatnonzero(edge)
    starts, ends = cuts[:-1], cuts[1:]
    filled = kinds[starts] != 0
    starts, ends = starts[filled], ends[filled]
    return starts, ends, np.searchsorted(starts, bounds)


def split_words(texts: pa.Array) -> Words:
    data, bounds = text_bytes(texts)
    if not len(data):
        return Words(data, np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(bounds), np.int64))
    starts, ends, first = split_runs((~IS_SPACE[data]).view(np.uint8), bounds)
    return Words(data, starts, ends, first)


# As many powers of each base are kept, 4 MB.
KEPT_POWERS = 1 << 19


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64, not to be written to."""
    return _kept_powers(base)[:n] if n <= KEPT_POWERS else _new_powers(base, n)


@cache
def _kept_powers(base: int) -> np.ndarray:
    return _new_powers(base, KEPT_POWERS)


def _new_powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out, out=out)


def mixed(h: np.ndarray) -> np.ndarray:
    """A bijective scramble, so that every bit of a hash depends on all others."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial (Rabin-Karp) hashes of ``values[start:end]`` for every range, from prefix sums."""
    n = len(values)
    # Worked out in place, as these arrays take many times the memory of the text.
    sums = np.zeros(n + 1, np.uint64)
    sums[1:] = powers(base, n)
    sums[1:] *= values
    np.cumsum(sums, out=sums)
    hashes = sums[ends]
    hashes -= sums[starts]
    del sums
    hashes *= powers(pow(base, -1, 2**64), n + 1)[starts]
    return hashes


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; equal bytes give equal hashes in every batch."""
    plain = range_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends, BYTE_BASE)
    return mixed(plain + (ends - starts).astype(np.uint64))


def word_hashes(words: Words) -> np.ndarray:
    return run_hashes(words.data, words.starts, words.ends)
