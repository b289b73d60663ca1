"""Token ids of all documents, kept in files that answer questions without being unpacked.

Each shard is one file with a wavelet matrix: one bit-plane for every bit of the ids, each
plane sorting the ids by that bit for the next one.  With counts of set bits along the
planes, a reader looks up the id at a position, counts an id in a range and finds its n-th
occurrence in as many steps as an id has bits.

Layout, little-endian: magic; the numbers of documents, ids and planes; ``doc_id`` and the
end position of each document; then for each plane its zeros, its counts and its bits.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortflow.llm.words import text_bytes, text_slices
from cohortflow.session import checkpointed, new_run_dir

MAGIC = b"TOKWAVE1"
END_ID = 0
# Ids in one file at most, unless a single slice of texts has more.
FILE_IDS = 4_000_000
BLOCK_BITS = 512
# Tasks that read files back, at most; each reads its files one after another.
READ_TASKS = 10_000
FILES_SCHEMA = "partition long, part long, path string, n_ids long"

# Kinds of bytes: the space and the line feed; ASCII letters and marks; bytes that begin another
# character which is not white space; and, as 0, all the rest.
SPACE, LINE, LETTER, MARK, OTHER = range(1, 6)
KINDS = np.zeros(256, np.uint8)
KINDS[33:127], KINDS[32], KINDS[10], KINDS[0xC3:0xE0], KINDS[0xE4:0xF5] = MARK, SPACE, LINE, OTHER, OTHER
KINDS[48:58] = OTHER
KINDS[65:91] = KINDS[97:123] = LETTER
# Kinds between which a byte-level tokenizer with word splitting never joins anything.  A space
# before a word belongs to the word.
CUTS = np.zeros((6, 6), bool)
CUTS[LETTER, [MARK, SPACE, LINE]] = CUTS[[MARK, OTHER], LINE] = CUTS[LINE, [LETTER, MARK, OTHER]] = True
# How byte-level vocabularies write a space.
SPACE_LETTER = "\u0120"


class UnitEncoder:
    """Encodes texts with a tokenizers file, and remembers the ids of the units it met.

    Units are mostly words with the space before them, and the marks that follow.
    """

    CACHE_UNITS = 1_000_000
    JOINED_UNITS = 1_000

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark fills the cores with tasks
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.after_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self.after_space[[i for token, i in vocabulary.items() if token.startswith(SPACE_LETTER)]] = True
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids = [np.empty(0, np.uint32)]  # of all known units, one after another
        self.sizes = [np.empty(0, np.int64)]

    def _encoded(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, units: list[bytes]) -> None:
        """Adds new units.  Those with one space, at their start, are encoded many in a text:
        each of them begins where an id stands for something after a space."""
        alone = lambda u: len(u) > 1 and u[0] == 32 and KINDS[u[1]] >= LETTER and u.count(b" ") == 1
        single, others = [u for u in units if alone(u)], [u for u in units if not alone(u)]
        for at in range(0, len(single), self.JOINED_UNITS):
            some = single[at : at + self.JOINED_UNITS]
            ids = self._encoded([b"".join(some).decode()])[0]
            starts = np.flatnonzero(self.after_space[ids])
            self._keep(some, ids, np.diff(np.append(starts, len(ids))))
        if others:
            found = self._encoded([u.decode() for u in others])
            self._keep(others, np.concatenate(found), np.array([len(x) for x in found]))

    def _keep(self, units: list[bytes], ids: np.ndarray, sizes: np.ndarray) -> None:
        self.known.update(zip(units, range(len(self.known), len(self.known) + len(units))))
        self.ids.append(ids)
        self.sizes.append(sizes)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, as the library gives them for each whole text, and their numbers."""
        if len(self.known) > self.CACHE_UNITS:
            self._forget()
        data, bounds = text_bytes(texts)
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(texts), np.int64)
        kinds = KINDS[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = CUTS.reshape(-1)[kinds[:-1] * np.uint8(6) + kinds[1:]]
        # The last white space before a word, not at a text's end, stands apart from that before it.
        before_word = np.append(kinds[1:] >= LETTER, False)
        before_word[np.maximum(bounds[1:], 1) - 1] = False
        cut[:-1] |= ((data == 32) | (data == 10)) & before_word
        # A text that spells out a special token is encoded in one piece.
        for token in self.special:
            for row in np.flatnonzero(pc.fill_null(pc.match_substring(texts, token), False).to_numpy(zero_copy_only=False)):
                cut[bounds[row] : bounds[row + 1]] = False
        cut[bounds] = True
        edges = np.flatnonzero(cut)
        units = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)]).dictionary_encode()
        different = units.dictionary.to_pylist()
        numbers = [self.known.get(u, -1) for u in different]
        self._learn([u for u, number in zip(different, numbers) if number < 0])
        self.ids, self.sizes = [np.concatenate(self.ids)], [np.concatenate(self.sizes)]
        known, sizes = self.ids[0], self.sizes[0]
        numbers = [self.known[u] if number < 0 else number for u, number in zip(different, numbers)]
        number = np.array(numbers)[units.indices.to_numpy()]
        first = (np.cumsum(sizes) - sizes)[number]
        size = sizes[number]
        ends = np.cumsum(size)
        ids = known[np.repeat(first - ends + size, size) + np.arange(ends[-1])]
        return ids, np.diff(np.append(0, ends)[np.searchsorted(edges, bounds)])


@lru_cache(maxsize=1)
def unit_encoder(tokenizer_json: str) -> UnitEncoder:
    """One encoder for all tasks of a Python worker, so that later tasks find known units."""
    return UnitEncoder(tokenizer_json)


def wavelet_file(doc_ids: np.ndarray, ends: np.ndarray, ids: np.ndarray) -> bytes:
    """The bytes of one file: documents in order, ``ends`` being where each one's ids end."""
    planes = max(1, int(ids.max(initial=0)).bit_length())
    parts = [MAGIC, np.array([len(doc_ids), len(ids), planes], "<i8").tobytes()]
    parts += [doc_ids.astype("<i8").tobytes(), ends.astype("<i8").tobytes()]
    ids = ids.astype(np.uint16 if planes <= 16 else np.uint32)
    for plane in reversed(range(planes)):
        ones = (ids >> plane & 1).astype(bool)
        bits = np.packbits(ones, bitorder="little")
        bits = np.append(bits, np.zeros(-len(bits) % (BLOCK_BITS // 8), np.uint8))
        blocks = np.bitwise_count(bits.view(np.uint64)).reshape(-1, BLOCK_BITS // 64).sum(axis=1, dtype=np.int64)
        ids = np.concatenate([ids[~ones], ids[ones]])
        parts += [np.array([len(ones) - blocks.sum()], "<i8").tobytes()]
        parts += [np.concatenate(([0], np.cumsum(blocks))).astype("<i8").tobytes(), bits.tobytes()]
    return b"".join(parts)


class TokenFile:
    """Reads a wavelet file: ids by position, counts, occurrences, or everything in order."""

    def __init__(self, data: bytes):
        if data[:8] != MAGIC:
            raise ValueError("not a token file")
        self.n_docs, self.n_ids, self.n_planes = np.frombuffer(data, "<i8", 3, 8).tolist()
        at = 32

        def take(kind: str, n: int) -> np.ndarray:
            nonlocal at
            found = np.frombuffer(data, kind, n, at)
            at += found.nbytes
            return found

        self.doc_ids, self.ends = take("<i8", self.n_docs), take("<i8", self.n_docs)
        blocks = -(-self.n_ids // BLOCK_BITS)
        self.planes = [
            (int(take("<i8", 1)[0]), take("<i8", blocks + 1), take("u1", blocks * BLOCK_BITS // 8))
            for _ in range(self.n_planes)
        ]

    def _ones(self, plane: int, end: int) -> int:
        """Set bits among the first ``end`` of a plane."""
        _, counts, bits = self.planes[plane]
        block, rest = divmod(end, BLOCK_BITS)
        first = block * BLOCK_BITS // 8
        tail = int.from_bytes(bits[first : first + (rest + 7) // 8].tobytes(), "little") & ((1 << rest) - 1)
        return int(counts[block]) + tail.bit_count()

    def _place(self, plane: int, n: int, one: bool) -> int:
        """Where the ``n``-th (from 0) set or unset bit of a plane stands."""
        low, high = 0, self.n_ids
        while low < high:
            middle = (low + high) // 2
            ones = self._ones(plane, middle + 1)
            if (ones if one else middle + 1 - ones) > n:
                high = middle
            else:
                low = middle + 1
        return low

    def access(self, position: int) -> int:
        found = 0
        for plane, (zeros, _, _) in enumerate(self.planes):
            ones = self._ones(plane, position)
            one = self._ones(plane, position + 1) > ones
            position = zeros + ones if one else position - ones
            found = found << 1 | one
        return found

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        for plane, (zeros, _, _) in enumerate(self.planes):
            before, upto = self._ones(plane, start), self._ones(plane, end)
            if token >> (self.n_planes - 1 - plane) & 1:
                start, end = zeros + before, zeros + upto
            else:
                start, end = start - before, end - upto
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often ``token`` stands from ``start`` up to ``end``."""
        if token >> self.n_planes:
            return 0
        start, end = self._range(token, start, self.n_ids if end is None else end)
        return end - start

    def occurrence(self, token: int, n: int) -> int | None:
        """The position of the ``n``-th (from 0) occurrence of ``token``, or None."""
        if n >= self.count(token):
            return None
        place = self._range(token, 0, self.n_ids)[0] + n
        for plane in reversed(range(self.n_planes)):
            one = bool(token >> (self.n_planes - 1 - plane) & 1)
            place = self._place(plane, place - self.planes[plane][0] if one else place, one)
        return place

    def ids(self) -> np.ndarray:
        """All ids in order."""
        found = np.zeros(self.n_ids, np.uint16 if self.n_planes <= 16 else np.uint32)
        for plane, (zeros, _, bits) in zip(range(self.n_planes), reversed(self.planes)):
            ones = np.unpackbits(bits, count=self.n_ids, bitorder="little").view(bool)
            above = np.empty_like(found)
            above[~ones] = found[:zeros]
            above[ones] = found[zeros:] | found.dtype.type(1 << plane)
            found = above
        return found.astype("<u4")


def save(folder: str, name: str, data: bytes) -> str:
    """Writes a whole file under ``name``: a task that is tried again replaces its own file."""
    files, root = fs.FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    started = f"{root}/.{name}-{uuid.uuid4().hex}"
    with files.open_output_stream(started) as out:
        out.write(data)
    files.move(started, f"{root}/{name}")
    return f"{folder}/{name}"


def load(path: str) -> TokenFile:
    files, at = fs.FileSystem.from_uri(path)
    with files.open_input_stream(at) as source:
        return TokenFile(source.read())


def _writer(tokenizer, folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = unit_encoder(tokenizer.value)
        partition, part = TaskContext.get().partitionId(), 0
        docs: list[np.ndarray] = []
        held: list[np.ndarray] = []
        sizes: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            nonlocal part
            ids = np.concatenate(held)
            name = f"tokens-{partition:06d}-{part:06d}.wave"
            path = save(folder, name, wavelet_file(np.concatenate(docs), np.cumsum(np.concatenate(sizes)), ids))
            row = pa.RecordBatch.from_pylist([{"partition": partition, "part": part, "path": path, "n_ids": len(ids)}])
            part += 1
            for kept in (docs, held, sizes):
                kept.clear()
            return row

        for batch in batches:
            for rows in text_slices(batch):
                ids, n = encoder.encode(rows.column("text"))
                ids = np.insert(ids, np.cumsum(n), END_ID)
                if held and sum(map(len, held)) + len(ids) > FILE_IDS:
                    yield flush()
                docs.append(rows.column("doc_id").to_numpy())
                held.append(ids)
                sizes.append(n + 1)
        if held:
            yield flush()

    return run


def write_token_files(docs: DataFrame, tokenizer_json: str, folder: str) -> DataFrame:
    """Writes all texts in ascending ``doc_id`` order; returns the files with their first position.

    Each text is followed by id 0.  A null text counts as empty, rows without ``doc_id`` are
    left out, and repeated rows are written as often as they come.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    files = checkpointed(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .where("doc_id is not null")
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .mapInArrow(_writer(shared, folder), FILES_SCHEMA)
    )
    before = Window.orderBy("partition", "part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_document_digests(files: DataFrame) -> DataFrame:
    """Per document of the files: ``doc_id``, ``start``, ``n_tokens`` and the ids' ``ids_crc32``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = load(row["path"])
                ids, starts = file.ids(), np.concatenate(([0], file.ends[:-1]))
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), file.ends.tolist())]
                columns = {"doc_id": file.doc_ids, "start": starts + row["start"], "n_tokens": file.ends - starts, "ids_crc32": np.array(sums, np.int64)}
                yield pa.record_batch([pa.array(c) for c in columns.values()], names=list(columns))

    # The rows are few but the files are large, so the tasks follow the number of files.
    tasks = min(max(files.count(), 1), READ_TASKS)
    return files.select("path", "start").repartition(tasks).mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def tokenized_documents(docs: DataFrame, tokenizer_json: str, folder: str | None = None) -> DataFrame:
    """Writes ``docs`` as token files and returns what :func:`read_document_digests` reads back.

    The files stay in ``folder``, by default a new one under the session's output folder.
    """
    folder = folder or new_run_dir(docs.sparkSession, "token_files")
    return read_document_digests(write_token_files(docs, tokenizer_json, folder))
