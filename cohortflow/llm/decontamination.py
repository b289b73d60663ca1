"""Finds passages of benchmark items in documents, allowing for a few edits.

An item that occurs with at most k edits, cut into k + 1 pieces, leaves one piece
untouched.  One automaton finds all pieces of all items in a single pass over a text; the
text around a hit is then compared with the item by Myers' bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.session import checkpointed

# Edits allowed in an item: one for each so many characters.
CHARS_PER_EDIT = 20
# Shorter items must occur exactly and as whole words.
MIN_EDITED_CHARS = 50
# One or two words are no leak, wherever they stand.
MIN_ITEM_WORDS = 3
# Characters of benchmark text searched in one pass over the documents.
BLOCK_CHARS = 2_000_000

HITS = T.ArrayType(
    T.StructType(
        [
            T.StructField("item_id", T.LongType()),
            T.StructField("edits", T.IntegerType()),
            T.StructField("at", T.LongType()),
        ]
    )
)


def normalised(text: str | None) -> str:
    """Lower case with single spaces, the form in which texts are compared."""
    return " ".join((text or "").lower().split())


def best_occurrence(pattern: str, text: str) -> tuple[int, int]:
    """The least edit distance between ``pattern`` and any part of ``text``, and where it ends.

    The column of the distance matrix is held as two bit vectors of vertical steps.
    """
    size = len(pattern)
    full, top = (1 << size) - 1, 1 << size - 1
    places: dict[str, int] = {}
    for i, c in enumerate(pattern):
        places[c] = places.get(c, 0) | 1 << i
    rises, falls, score = full, 0, size
    best = size, 0
    for end, c in enumerate(text, 1):
        same = places.get(c, 0)
        diagonal = (((same & rises) + rises) ^ rises) | same | falls
        across_up = falls | (full & ~(diagonal | rises))
        across_down = rises & diagonal
        score += bool(across_up & top) - bool(across_down & top)
        # An occurrence may begin anywhere, so the first row stays at zero.
        across_up, across_down = across_up << 1, across_down << 1
        rises = full & (across_down | ~(diagonal | across_up))
        falls = full & across_up & diagonal
        if score < best[0]:
            best = score, end
    return best


@dataclass(frozen=True)
class Item:
    item_id: int
    text: str
    edits: int


def allowed_edits(text: str) -> int:
    return len(text) // CHARS_PER_EDIT if len(text) >= MIN_EDITED_CHARS else 0


class ItemSearch:
    """All pieces of a block of items in one automaton."""

    def __init__(self, items: list[Item]):
        places: dict[str, list[tuple[int, int]]] = {}
        for number, item in enumerate(items):
            pieces = item.edits + 1
            cuts = [len(item.text) * k // pieces for k in range(pieces + 1)]
            for a, b in zip(cuts, cuts[1:]):
                places.setdefault(item.text[a:b], []).append((number, a))
        self.items = items
        self.automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            self.automaton.add_word(piece, (len(piece), found))
        if places:
            self.automaton.make_automaton()

    def hits(self, text: str | None) -> list[tuple[int, int, int]]:
        """Each item that occurs: its id, the edits of its best occurrence and where that ends."""
        text = normalised(text)
        if not self.items or not text:
            return []
        best: dict[int, tuple[int, int]] = {}
        seen: dict[int, int] = {}
        for last, (size, found) in self.automaton.iter(text):
            for number, offset in found:
                item = self.items[number]
                start = last + 1 - size - offset
                if not item.edits:
                    if text[start - 1 : start] in ("", " ") and text[last + 1 : last + 2] in ("", " "):
                        best[number] = 0, last + 1
                    continue
                # One window serves all hits that place the item within its edits of each other.
                if abs(start - seen.get(number, -len(text))) <= item.edits or best.get(number, (1,))[0] == 0:
                    continue
                seen[number] = start
                begin = max(0, start - 2 * item.edits)
                window = text[begin : max(0, start + len(item.text) + 3 * item.edits)]
                edits, end = best_occurrence(item.text, window)
                if edits <= item.edits and edits < best.get(number, (item.edits + 1,))[0]:
                    best[number] = edits, begin + end
        return [(self.items[n].item_id, edits, end) for n, (edits, end) in sorted(best.items())]


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[Item]]:
    """The items in blocks of about ``block_chars`` characters, so that memory stays bounded."""
    texts = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where(
        "item_id is not null and text is not null"
    )
    total = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // block_chars)
    for block in range(blocks):
        rows = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().collect()
        items = [(r.item_id, normalised(r.text)) for r in rows]
        yield [Item(i, t, allowed_edits(t)) for i, t in items if t.count(" ") + 1 >= MIN_ITEM_WORDS]


def with_benchmark_hits(docs: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """All columns of ``docs`` and ``benchmark_hits``: items found in the text.

    A hit holds ``item_id``, ``edits`` (0 for an exact occurrence) and ``at``, the end of the
    best occurrence in the normalised text.  A text without a hit, or null, has an empty
    list.  Short items count only where they stand exactly; those under ``MIN_ITEM_WORDS``
    words, and rows without id or text, are not searched.  A column ``benchmark_hits`` in
    ``docs`` is replaced.
    """
    found = docs.withColumn("benchmark_hits", F.lit([]).cast(HITS))
    for number, items in enumerate(_blocks(benchmark, block_chars)):
        if number:  # the searches of two blocks never share a task's memory
            found = checkpointed(found)
        found = found.mapInArrow(_search(found.sparkSession.sparkContext.broadcast(items)), found.schema)
    return found


def _search(items):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = ItemSearch(items.value)
        for batch in batches:
            hits = [
                [*before, *({"item_id": i, "edits": e, "at": at} for i, e, at in search.hits(text.as_py()))]
                for before, text in zip(batch.column("benchmark_hits").to_pylist(), batch.column("text"))
            ]
            at = batch.schema.get_field_index("benchmark_hits")
            yield batch.set_column(at, batch.schema.field(at), pa.array(hits, batch.schema.field(at).type))

    return run
