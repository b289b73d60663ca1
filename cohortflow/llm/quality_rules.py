"""Quality rules for documents, in DataFrame expressions only.

The base rules look at one text: its length and how much of it repeats.  The method looks
across documents: a line that many different texts of one host carry is page furniture.
Such lines count as removed, and a document that keeps too little is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.session import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
# Up to here at least 47 bits of a window's hash are left beside its position.
PACKED_WORDS = 100_000


@dataclass(frozen=True)
class LineLimits:
    """A line is furniture from ``min_texts`` different texts of a host on.

    Lines under ``chance_words`` words also repeat by chance, so they must stand in
    ``min_share`` of the host's texts as well.  A document is depleted when less than
    ``min_kept`` of its words stay.
    """

    min_texts: int = 10
    chance_words: int = 5
    min_share: float = 0.001
    min_kept: float = 0.5


def _words(text: Column) -> Column:
    inside = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    return F.when(inside != "", F.split(inside, SPACES)).otherwise(F.array_repeat(F.lit(""), 0))


def _computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Adds columns behind a generator, over which Spark doesn't move expressions.

    A plain column may be put back into each place that reads it, and inside a lambda it would
    then be computed for every element.
    """
    made = F.explode(F.array(F.struct(*[c.alias(name) for name, c in columns.items()])))
    return rows.select("*", made.alias("made")).select(*rows.columns, "made.*")


def _window_hash(i: Column) -> Column:
    return F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2))


def _repeated_windows() -> Column:
    """Positions of the windows in ``windows`` whose hash another one shares, in hash order."""
    alike = lambda x, y: x.bitwiseOR(F.col("low_bits")) == y.bitwiseOR(F.col("low_bits"))
    beside = lambda x, i: alike(x, F.get("windows", i + 1)) | alike(x, F.get("windows", i - 1))
    return F.transform(F.filter("windows", beside), lambda x: x.bitwiseAND(F.col("low_bits")).cast("int"))


def _repeated_windows_of_long_text() -> Column:
    """The same for ``long_windows``, which hold hash and position apart."""
    alike = lambda x, y: x["hash"] == y["hash"]
    beside = lambda x, i: alike(x, F.get("long_windows", i + 1)) | alike(x, F.get("long_windows", i - 1))
    return F.transform(F.filter("long_windows", beside), lambda x: x["at"])


def with_base_measures(docs: DataFrame, packed_words: int = PACKED_WORDS) -> DataFrame:
    """Adds the counts of the base rules to rows with ``text``, which they drop.

    ``n_repeat_words`` counts words inside three-word windows that occur twice or more in the
    text.  Windows are sorted by hash, so equal ones stand side by side.  Up to
    ``packed_words`` words, a window's position takes the lowest bits of its hash: plain
    numbers sort several times faster.  Longer texts keep the whole hash beside the position.
    """
    positions = F.sequence(F.lit(0), F.col("n_words").cast("int") - 3)
    low = F.coalesce("low_bits", F.lit(0).cast("long"))  # never null, so that plain numbers are sorted
    packed = lambda i: _window_hash(i).bitwiseOR(low).bitwiseXOR(low).bitwiseOR(i.cast("long"))
    apart = lambda i: F.struct(_window_hash(i).alias("hash"), i.alias("at"))
    short = F.col("n_words") <= packed_words
    windows = F.when(short & (F.col("n_words") > 2), F.sort_array(F.transform(positions, packed)))
    long_windows = F.when(~short & (F.col("n_words") > 2), F.sort_array(F.transform(positions, apart)))
    # A window covers three words, less those that the next repeated window covers too.
    covered = F.aggregate(
        "repeated",
        F.struct(F.lit(0).alias("sum"), F.lit(-3).alias("last")),
        lambda a, at: F.struct((a["sum"] + F.least(F.lit(3), at - a["last"])).alias("sum"), at.alias("last")),
        lambda a: a["sum"].cast("long"),
    )
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    rows = docs.withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    rows = _computed_once(rows, words=_words(F.col("text")), lines=lines)
    rows = _computed_once(
        rows,
        n_words=F.size("words").cast("long"),
        word_chars=F.length(F.array_join("words", "")).cast("long"),
        n_symbols=F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")).cast("long"),
        n_dup_lines=(F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        low_bits=F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(F.size("words").cast("long")))) - 1,
    ).drop("text", "lines")
    rows = _computed_once(rows, windows=windows, long_windows=long_windows).drop("words")
    repeated = F.coalesce(_repeated_windows(), _repeated_windows_of_long_text(), F.array_repeat(F.lit(0), 0))
    rows = _computed_once(rows, repeated=F.sort_array(repeated))
    return rows.withColumn("n_repeat_words", covered).drop("windows", "long_windows", "low_bits", "repeated")


def _line_rows(docs: DataFrame) -> DataFrame:
    """A row for each line of a text: its hash and its number of words.

    Lines are compared in lower case with single spaces.  A repeated document row adds nothing.
    """
    runs = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"  # single spaces are left alone
    lines = docs.select("row_id", "host", "content", F.posexplode(F.split(F.lower("text"), "\n")).alias("at", "raw"))
    return (
        _computed_once(lines, line=F.trim(F.regexp_replace("raw", runs, " ")))
        .where("line != ''")
        .select(
            "row_id", "host", "content", "at",
            F.xxhash64("line").alias("line"),
            (F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1).alias("words"),
        )
        .distinct()
    )


def furniture_words(docs: DataFrame, limits: LineLimits = LineLimits()) -> DataFrame:
    """``row_id``, ``content`` and ``removed_words`` of documents with furniture.

    ``docs`` has ``row_id``, ``host``, ``text`` and ``content``, a hash of the text.  Exact
    copies of a text count once, so a page that was crawled often is not furniture.
    """
    lines = checkpointed(_line_rows(docs))  # hashes only; the texts are read once
    texts = lines.select("host", "content").distinct().groupBy("host").agg(F.count("*").alias("host_texts"))
    common = (
        lines.select("host", "line", "words", "content").distinct().groupBy("host", "line", "words").agg(F.count("*").alias("n"))
        .where(F.col("n") >= limits.min_texts)
        .join(texts, "host")
        .where((F.col("words") >= limits.chance_words) | (F.col("n") >= limits.min_share * F.col("host_texts")))
    )
    return (
        lines.join(common.select("host", "line"), ["host", "line"], "left_semi")
        .groupBy("row_id", "content").agg(F.sum("words").alias("removed_words"))
    )


def apply_quality_rules(docs: DataFrame, limits: LineLimits = LineLimits()) -> DataFrame:
    """The measures of every row of ``docs`` (``doc_id``, ``source``, ``text``) and the verdict.

    ``base_failed`` is true for under 50 words or more than half of them repeating; ``kept``
    is false for these and for documents that lose too many words to furniture.  A null text
    counts as empty and a null source is a host of its own.  Repeated rows are judged alike,
    and different texts that share a ``doc_id`` each on their own.
    """
    host = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    text = F.col("text").cast("string")
    rows = docs.select(F.col("doc_id").cast("long"), host.alias("host"), text, F.xxhash64(text).alias("content"))
    removed = furniture_words(rows.withColumnRenamed("doc_id", "row_id"), limits)
    measured = with_base_measures(rows.drop("host"))
    depleted = F.coalesce("removed_words", F.lit(0)) > (1 - limits.min_kept) * F.col("n_words")
    return (
        measured.join(removed.withColumnRenamed("row_id", "doc_id"), ["doc_id", "content"], "left")
        .withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            (~F.col("base_failed") & ~depleted).alias("kept"),
            F.coalesce("removed_words", F.lit(0)).cast("long").alias("removed_words"),
        )
    )
