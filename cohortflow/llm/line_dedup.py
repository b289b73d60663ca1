"""Finds lines that repeat an earlier line exactly or but for a tenth of their words.

Few edits leave a run of words as it is, and the shortest such run is known from the line's
length.  So each line emits some of its runs of four words as hashed keys, picked by their
hashes alone in a way that two lines with a long enough common run pick a common key.  Lines
that share a key are compared by length and by a sketch of their words, and the edit
distance is checked on the words of those left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.filters import filter_of, passes
from cohortflow.llm.words import IS_SPACE, WORD_BASE, mixed, range_hashes, run_hashes, split_runs, text_bytes, text_slices
from cohortflow.session import checkpointed

# In a shorter line one word is too large a part, and only exact repeats count.
MIN_WORDS = 8
# From twice this length on, a line may differ in one word of so many.
WORDS_PER_EDIT = 10
KEY_WORDS = 4
# Pairs of lines whose words are unpacked at a time.
PAIRS_AT_ONCE = 1000
# The lower bits of a key hold its line's length, so that sorted keys bring lines of like length together.
LENGTH_BITS = 16
# Longs in a wide sketch, which tells lines of up to about 10,000 words apart.
WIDE_SKETCH = 64
# Bytes of text hashed at a time; the arrays for so few stay in a processor's cache.
HASHED_BYTES = 300_000


def _words_by_line(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words; then, per line with words: its first word, text and number in it."""
    data, bounds = text_bytes(texts)
    if not len(data):
        return np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 3
    starts, ends, _ = split_runs((~IS_SPACE[data]).view(np.uint8), bounds)
    if not len(starts):
        return np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 3
    breaks = np.concatenate(([0], np.cumsum(data == 10)))
    text = np.searchsorted(bounds, starts, side="right") - 1
    line = breaks[starts] - breaks[bounds[text]]
    first = np.flatnonzero(np.concatenate(([True], (text[1:] != text[:-1]) | (line[1:] != line[:-1]))))
    return run_hashes(data, starts, ends), first, text[first], line[first]


def _line_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    plain = range_hashes(words, starts, ends, WORD_BASE)
    return mixed(plain + (ends - starts).astype(np.uint64))


def _picked_keys(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys and the line of each: the smallest hash of every few neighbouring runs of words.

    With e edits, n words keep a run of (n - e) / (e + 1) words, rounded up: 4 from 8 words
    on, 6 from 12, 8 from 32 and 9 from 81.  Such a run holds 1, 3, 5 or 6 runs of ``KEY_WORDS``.  A smaller
    choice is part of the larger one, so lines of different lengths meet too.
    """
    sizes = ends - starts
    line = np.repeat(np.arange(len(starts)), sizes)
    left = ends[line] - np.arange(len(words))
    at = np.flatnonzero((left >= KEY_WORDS) & (sizes[line] >= MIN_WORDS))
    hashes = np.full(len(words) + KEY_WORDS, np.iinfo(np.uint64).max, np.uint64)
    hashes[at] = mixed(range_hashes(words, at, at + KEY_WORDS, WORD_BASE))
    picked = np.zeros(len(words), bool)
    for window, low, high in ((1, MIN_WORDS, 12), (3, 12, 32), (5, 32, 81), (6, 81, np.inf)):
        first = at[(sizes[line[at]] >= low) & (sizes[line[at]] < high) & (left[at] >= KEY_WORDS + window - 1)]
        picked[first + np.argmin(np.stack([hashes[first + k] for k in range(window)]), axis=0)] = True
    places = np.flatnonzero(picked)
    most = (1 << LENGTH_BITS) - 1
    lengths = np.minimum(sizes[line[places]], most).astype(np.uint64)
    return hashes[places] & np.uint64(~most & 0xFFFFFFFFFFFFFFFF) | lengths, line[places]


def _sketches(words: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """128 bits a line, each the parity of some words' count; one edit changes two at most."""
    bits = np.uint64(1) << (words & np.uint64(63))
    upper = (words & np.uint64(64)) != 0
    return [np.bitwise_xor.reduceat(np.where(part, bits, np.uint64(0)), starts).view(np.int64) for part in (upper, ~upper)]


def _wide_sketches(words: np.ndarray, line: np.ndarray, n_lines: int) -> np.ndarray:
    """Like ``_sketches``, but so many bits that few words share one, and a word's repeats have bits of their own."""
    keys = mixed(words + line.astype(np.uint64) * np.uint64(WORD_BASE))
    order = np.argsort(keys)
    keys = keys[order]
    repeat = np.arange(len(keys)) - np.searchsorted(keys, keys)
    words, line = words[order], line[order]
    bit = mixed(words + repeat.astype(np.uint64)) % np.uint64(64 * WIDE_SKETCH)
    sketches = np.zeros((n_lines, WIDE_SKETCH), np.uint64)
    np.bitwise_xor.at(sketches, (line, (bit >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (bit & np.uint64(63)))
    return sketches.view(np.int64)


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, most=HASHED_BYTES):
            words, starts, text, line = _words_by_line(part.column("text"))
            if len(starts):
                ends = np.append(starts[1:], len(words))
                content = _line_hashes(words, starts, ends).view(np.int64)
                columns = [content, part.column("doc_id").to_numpy()[text], line.astype(np.int64), ends - starts, *_sketches(words, starts)]
                yield pa.record_batch([pa.array(c) for c in columns], names=["content", "doc_id", "line", "n", "upper", "lower"])


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, most=HASHED_BYTES):
            words, starts, _, _ = _words_by_line(part.column("text"))
            if len(starts):
                ends = np.append(starts[1:], len(words))
                keys, line = _picked_keys(words, starts, ends)
                content = _line_hashes(words, starts, ends)
                once = np.zeros(len(content), bool)
                once[np.unique(content, return_index=True)[1]] = True
                rows = once[line]
                yield pa.record_batch([pa.array(c[rows].view(np.int64)) for c in (keys, content[line])], names=["key", "content"])


def _may_meet(keys: np.ndarray) -> np.ndarray:
    """For each of the sorted keys but the last, whether it and the next have one hash and lengths near enough."""
    lengths = keys & ((1 << LENGTH_BITS) - 1)
    near = lengths[1:] - lengths[:-1] <= np.maximum(1, lengths[1:] // WORDS_PER_EDIT)
    return near & (keys[1:] >> LENGTH_BITS == keys[:-1] >> LENGTH_BITS)


def _shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key, those that share its hash with another content of like length.

    Most copies of a row are left out.  ``many`` is false only where a hash has no more than two contents.
    """
    rows, met = np.empty((2, 0), np.int64), False
    for batch in batches:
        rows = np.concatenate((rows, np.stack([c.to_numpy() for c in batch.columns])), axis=1)
        if not rows.shape[1]:
            continue
        # Most keys stand alone.  The last row may meet its like in the next batch.
        same = rows[0, 1:] >> LENGTH_BITS == rows[0, :-1] >> LENGTH_BITS
        rows = rows[:, np.concatenate(([met], same)) | np.concatenate((same, [True]))]
        rows = rows[:, np.lexsort((rows[1], rows[0]))]
        rows = rows[:, np.concatenate(([True], (rows[:, 1:] != rows[:, :-1]).any(axis=0)))]
        meets = _may_meet(rows[0])
        kept = np.concatenate(([met], meets)) | np.concatenate((meets, [False]))
        keys = rows[0] >> LENGTH_BITS
        sizes = np.searchsorted(keys, keys, side="right") - np.searchsorted(keys, keys)
        many = (sizes > 2) | (keys == keys[0]) | (keys == keys[-1])
        yield pa.record_batch([pa.array(c[:-1][kept[:-1]]) for c in (keys, rows[1], many)], names=["key", "content", "many"])
        rows, met = rows[:, -1:], bool(kept[-1])
    if met:
        yield pa.record_batch([pa.array(c) for c in (rows[0] >> LENGTH_BITS, rows[1], np.ones(1, bool))], names=["key", "content", "many"])


def allowed_edits(n: int) -> int:
    """How many words may differ when the longer line has ``n``."""
    return max(1, n // WORDS_PER_EDIT)


def within_edits(a: list, b: list, most: int) -> bool:
    """Whether at most ``most`` words inserted, deleted or replaced turn ``a`` into ``b``.

    For each shift between the two, keeps how far in ``a`` so many edits lead.
    """
    n, m = len(a), len(b)
    reach: dict[int, int] = {}
    for edits in range(most + 1):
        further = {}
        for shift in range(max(-edits, -n), min(edits, m) + 1):
            i = max(reach.get(shift, -1) + 1, reach.get(shift + 1, -1) + 1, reach.get(shift - 1, 0), -shift)
            i = min(i, n, m - shift)
            while i < n and i + shift < m and a[i] == b[i + shift]:
                i += 1
            if i == n and i + shift == m:
                return True
            further[shift] = i
        reach = further
    return False


def _spots(content: np.ndarray, doc_ids: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """One value for a line's content and the place where it stands."""
    return content ^ (doc_ids ^ (doc_ids << 32) ^ (lines << 16)).view(np.uint64)


def _words_at(places):
    """``content``, word hashes and wide sketch of the lines that stand at the given places."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = passes(places.value, batch.column("doc_id").to_numpy().view(np.uint64))
            for part in text_slices(batch.filter(pa.array(held)), most=HASHED_BYTES):
                words, starts, text, line = _words_by_line(part.column("text"))
                if not len(starts):
                    continue
                ends = np.append(starts[1:], len(words))
                content = _line_hashes(words, starts, ends)
                here = np.flatnonzero(passes(places.value, _spots(content, part.column("doc_id").to_numpy()[text], line.astype(np.int64))))
                sizes = (ends - starts)[here]
                upto = np.cumsum(sizes)
                at = np.repeat(starts[here] - upto + sizes, sizes) + np.arange(upto[-1] if len(upto) else 0)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, upto).astype(np.int32)), pa.array(words[at].view(np.int64)))
                wide = _wide_sketches(words[at], np.repeat(np.arange(len(here)), sizes), len(here))
                sketches = pa.ListArray.from_arrays(pa.array(np.arange(len(here) + 1, dtype=np.int32) * WIDE_SKETCH), pa.array(wide.ravel()))
                yield pa.record_batch([pa.array(content[here].view(np.int64)), lists, sketches], names=["content", "words", "wide"])

    return run


def words_apart(a: pa.ListArray, b: pa.ListArray) -> np.ndarray:
    """For each pair of lines, how many words one has beyond the other's, in any order.

    No fewer edits turn one into the other, and this is much faster to count.
    """
    sides = [(x.flatten().to_numpy().view(np.uint64), np.repeat(np.arange(len(x)), x.value_lengths().to_numpy())) for x in (a, b)]
    words, pair = (np.concatenate(parts) for parts in zip(*sides))
    if not len(words):
        return np.zeros(len(a), np.int64)
    keys = mixed(words + pair.astype(np.uint64) * np.uint64(WORD_BASE))
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    more = np.add.reduceat(np.where(order < len(sides[0][0]), 1, -1), first)
    beyond = [np.bincount(pair[order[first]], np.maximum(x, 0), len(a)) for x in (more, -more)]
    return np.maximum(*beyond).astype(np.int64)


def _checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), PAIRS_AT_ONCE):
            part = batch.slice(at, PAIRS_AT_ONCE)
            a, b = part.column("words"), part.column("earlier_words")
            longer = np.maximum(a.value_lengths().to_numpy(), b.value_lengths().to_numpy())
            part = part.filter(pa.array(words_apart(a, b) <= np.maximum(1, longer // WORDS_PER_EDIT)))
            pairs = ((a.as_py(), b.as_py()) for a, b in zip(part.column("words"), part.column("earlier_words")))
            near = [within_edits(a, b, allowed_edits(max(len(a), len(b)))) for a, b in pairs]
            yield part.select(["content"]).filter(pa.array(near, pa.bool_()))


def _with_words(ids: DataFrame, texts: DataFrame, distinct: DataFrame) -> DataFrame:
    """``content``, ``words`` and ``wide`` sketch of the lines in ``ids``.

    Their words are read where each line stands first; no text is shuffled.
    """
    ids = checkpointed(ids.distinct())
    shifted = lambda column, by: F.call_function("shiftleft", F.col(column), F.lit(by))
    place = F.col("doc_id").bitwiseXOR(shifted("doc_id", 32)).bitwiseXOR(shifted("line", 16))
    # One filter tells both the documents and the places in them.
    values = F.explode(F.array("doc_id", F.col("content").bitwiseXOR(place))).alias("value")
    places = texts.sparkSession.sparkContext.broadcast(filter_of(distinct.join(ids, "content", "left_semi").select(values)))
    words = texts.mapInArrow(_words_at(places), "content long, words array<long>, wide array<long>")
    return checkpointed(words.join(ids, "content", "left_semi").dropDuplicates(["content"]))


def _near(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """``content`` of the lines in ``pairs`` that are near their ``earlier`` line."""
    words = words.select("content", "words")
    both = pairs.distinct().join(words, "content").join(words.toDF("earlier", "earlier_words"), "earlier")
    return checkpointed(both.select("content", "words", "earlier_words").mapInArrow(_checked, "content long").distinct())


def _most_edits() -> Column:
    return F.greatest(F.lit(1), F.floor(F.greatest("line.n", "other.n") / WORDS_PER_EDIT))


def _most_changed() -> Column:
    """How many words ``line`` and ``other`` may hold that the other one lacks, both taken together.

    An edit changes two at most, but only one where it also changes the length.
    """
    return 2 * _most_edits() - F.abs(F.col("line.n") - F.col("other.n"))


def _may_be_near() -> Column:
    """Whether ``other`` is an earlier line with the key of ``line``, and lengths and sketches allow so few edits."""
    changed = sum(F.bit_count(F.col(f"line.{c}").bitwiseXOR(F.col(f"other.{c}"))) for c in ("upper", "lower"))
    earlier = F.struct("other.doc_id", "other.line") < F.struct("line.doc_id", "line.line")
    near = (F.abs(F.col("line.n") - F.col("other.n")) <= _most_edits()) & (changed <= _most_changed())
    return (F.col("line.key") == F.col("other.key")) & earlier & near


def _wide_sketches_allow() -> Column:
    changed = F.zip_with("line.wide", "other.wide", lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    return F.aggregate(changed, F.lit(0), lambda total, bits: total + bits) <= _most_changed()


def _near_repeats(texts: DataFrame, distinct: DataFrame) -> DataFrame:
    """``content`` of lines that are near an earlier one.

    Most lines of a large group are near its first line.  Only the others meet all earlier ones.  Before
    they are paired, those that no short sketch allows to be near another are left out, and the rest get wide
    sketches.  So the pairs are few even where a group's lines differ in slightly too many words.
    """
    keys = texts.mapInArrow(_keys, "key long, content long")
    shared = keys.repartition(F.shiftright("key", LENGTH_BITS)).sortWithinPartitions("key").mapInArrow(_shared_keys, "key long, content long, many boolean")
    # Dealt by key once, for all joins by key below.
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    members = checkpointed(shared.join(distinct, "content").repartition(partitions, "key"))
    whole = F.struct("doc_id", "line", "n", "upper", "lower", "content")
    firsts = members.groupBy("key").agg(F.min(whole).alias("first")).select("key", "first.*")
    pair = [F.col("line.content").alias("content"), F.col("other.content").alias("earlier")]
    pairs = checkpointed(members.alias("line").join(firsts.alias("other"), _may_be_near()).select(*pair).distinct())
    near_first = _near(pairs, _with_words(pairs.select("content").union(pairs.select("earlier")), texts, distinct))
    # Where a key has two lines, they have met.
    members = members.where("many")
    others = members.join(near_first, "content", "left_anti")
    later = checkpointed(others.alias("line").join(members.alias("other"), _may_be_near(), "left_semi"))
    earlier = checkpointed(members.alias("other").join(later.alias("line"), _may_be_near(), "left_semi"))
    words = _with_words(later.select("content").union(earlier.select("content")), texts, distinct)
    later, earlier = (side.join(words.select("content", "wide"), "content") for side in (later, earlier))
    pairs = later.alias("line").join(earlier.alias("other"), _may_be_near() & _wide_sketches_allow()).select(*pair)
    return near_first.union(_near(pairs, words))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_removed`` and ``removed_lines`` of every document.

    A line goes when an earlier one, by ``doc_id`` and then by position, has the same words;
    or, from ``MIN_WORDS`` words on, when an earlier one differs in a tenth of the words or in one.  Lines are
    judged on the input.  ``removed_lines`` holds line numbers from 0, ascending; ``n_lines``
    counts lines with a word, and others never go.  A null text has no lines; rows without
    ``doc_id`` are left out, and rows that share one count as one document.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    lines = checkpointed(texts.mapInArrow(_lines, "content long, doc_id long, line long, n long, upper long, lower long"))
    whole = F.struct("doc_id", "line", "n", "upper", "lower")
    distinct = checkpointed(lines.groupBy("content").agg(F.min(whole).alias("first")).select("content", "first.*"))
    near = _near_repeats(texts, distinct).withColumn("near", F.lit(True))
    judged = distinct.join(near, "content", "left").select(
        "content", F.struct("doc_id", "line").alias("first"), F.coalesce("near", F.lit(False)).alias("near")
    )
    gone = F.col("near") | (F.struct("doc_id", "line") != F.col("first"))
    found = (
        lines.select("content", "doc_id", "line").repartition("content").distinct().join(judged, "content").groupBy("doc_id")
        .agg(F.count("*").alias("n_lines"), F.sort_array(F.collect_list(F.when(gone, F.col("line")))).alias("removed_lines"))
    )
    none = F.array().cast("array<bigint>")
    return texts.select("doc_id").distinct().join(found, "doc_id", "left").select(
        "doc_id",
        F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        F.size(F.coalesce("removed_lines", none)).cast("long").alias("n_removed"),
        F.coalesce("removed_lines", none).alias("removed_lines"),
    )
