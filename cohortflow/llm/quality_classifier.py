"""Document quality by co-training a text view and a metadata view.

Two logistic classifiers see different sides of a document: its words, and what is known
about it without reading it (source, language, length, line layout).  Each round, both judge
all unlabelled documents and label some that they are sure of for the other one.  Their scores are
calibrated on labelled documents kept apart, added up and cut at a threshold that spares
nearly all acceptable documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.llm.words import IS_SPACE, mixed, run_hashes, split_runs, text_bytes, text_slices
from cohortflow.session import checkpointed

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
VIEWS = ("text", "meta")
LEAST_ROWS = 5
RARITY = 0.35  # how much more a rare feature counts: 0 not at all, 0.5 as if all were scaled alike


@dataclass(frozen=True)
class CoTraining:
    """How the classifiers are fitted.

    ``labelled_rows`` bounds the labelled documents that the fit gathers, and
    ``exchanged_rows`` the pseudo-labels of either kind that a view takes over in a round.  Both
    are drawn by a hash of ``doc_id``.  Judging and scoring read all rows.
    """

    labelled_rows: int = 10_000
    rounds: int = 3
    round_steps: int = 60  # of the gradient, in a round and in the last fit
    last_steps: int = 200
    exchanged_rows: int = 300
    sure: float = 0.95  # least probability of a pseudo-label
    spared: float = 0.998  # share of acceptable held-out documents above the threshold
    feature_bits: int = 17


@dataclass(frozen=True)
class View:
    """Weights of one view's features, then the line that calibrates its score."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def score(self, rows: Features) -> np.ndarray:
        return self.slope * (rows.dot(self.weights) + self.bias) + self.shift


@dataclass(frozen=True)
class Features:
    """Binary features of documents: ids of all rows in one array and each row's bounds."""

    ids: np.ndarray
    bounds: np.ndarray

    @cached_property
    def scale(self) -> np.ndarray:
        return 1 / np.sqrt(np.maximum(np.diff(self.bounds), 1))

    @cached_property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.ids], len(self.bounds) - 1) * self.scale

    def take(self, chosen: np.ndarray) -> Features:
        parts = [self.ids[self.bounds[i] : self.bounds[i + 1]] for i in chosen]
        return Features(np.concatenate([*parts, np.empty(0, self.ids.dtype)]), np.cumsum([0, *map(len, parts)]))


def _kinds() -> np.ndarray:
    """Byte classes: white space 0, letters and digits 1, each ASCII symbol its own."""
    kinds = np.ones(256, np.uint8)
    symbols = [b for b in range(128) if not chr(b).isalnum()]
    kinds[symbols] = np.array(symbols) + 2
    kinds[IS_SPACE] = 0
    return kinds


KINDS = _kinds()
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _levels(values: np.ndarray, steps: int) -> np.ndarray:
    """Ratios and sizes as a few ordered levels; a missing value has a level of its own."""
    return np.where(np.isfinite(values), np.clip(np.nan_to_num(values) * steps, -1, 62), 63).astype(np.int64)


def _packed(rows: np.ndarray, ids: np.ndarray, n: int, bits: int) -> Features:
    """Distinct feature ids of each row."""
    keys = np.unique((rows.astype(np.uint64) << np.uint64(bits)) | (ids & np.uint64((1 << bits) - 1)))
    rows = (keys >> np.uint64(bits)).astype(np.int64)
    return Features((keys & np.uint64((1 << bits) - 1)).astype(np.int32), np.searchsorted(rows, np.arange(n + 1)))


def _marks(columns: list[np.ndarray]) -> np.ndarray:
    """One feature id for each column's value, told apart by the column's number."""
    return np.concatenate([mixed(c.astype(np.uint64) * np.uint64(64) + np.uint64(k)) for k, c in enumerate(columns)])


def features(batch: pa.RecordBatch, bits: int) -> tuple[Features, Features]:
    """The text view and the metadata view of documents with ``COLUMNS``; nulls are allowed."""
    n = batch.num_rows
    data, bounds = text_bytes(batch.column("text"))
    starts, ends, first = split_runs(KINDS[data], bounds) if len(data) else (np.empty(0, int),) * 2 + (np.zeros(n + 1, int),)
    rows = np.repeat(np.arange(n), np.diff(first))
    words = run_hashes(LOWER[data], starts, ends) if len(data) else np.empty(0, np.uint64)
    text = _packed(rows, words, n, bits)
    count, size = np.diff(first), np.diff(bounds)
    sums = lambda mask: np.diff(np.concatenate(([0], np.cumsum(mask)))[bounds])
    per = lambda a, b: a / np.maximum(b, 1)
    style = [
        _levels(per(np.diff(text.bounds), count), 10),  # how few words repeat
        _levels(per(sums((data >= 65) & (data <= 90)), size), 20),
        _levels(per(sums(KINDS[data] > 1), size), 40),
        _levels(np.log2(count + 1), 1),
    ]
    ids = _marks(style)
    text = _packed(np.concatenate([text.rows, np.tile(np.arange(n), len(style))]), np.concatenate([text.ids.astype(np.uint64), ids]), n, bits)
    names = [
        run_hashes(*_whole(batch.column(c))) if n else np.empty(0, np.uint64) for c in ("source", "lang")
    ]
    chars = batch.column("n_chars").cast(pa.float64()).to_numpy(zero_copy_only=False)
    lines = sums(data == 10) + 1
    meta = [
        *names,
        _levels(np.log2(np.maximum(chars, 0) + 1), 2),
        _levels(np.log2(chars / lines + 1), 2),
        _levels(per(sums(IS_SPACE[data]), size), 100),
    ]
    return text, _packed(np.tile(np.arange(n), len(meta)), _marks(meta), n, bits)


def _whole(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, bounds = text_bytes(texts)
    return data, bounds[:-1], bounds[1:]


def fit_logistic(rows: Features, target: np.ndarray, size: int, steps: int, decay: float = 1e-4) -> View:
    """Logistic regression by accelerated gradient steps; both classes weigh the same.

    A few telling words are lost among hundreds of common ones, so a feature counts more the
    fewer rows have it.  Features of under ``LEAST_ROWS`` rows say nothing yet.
    """
    share = target.mean()
    weight = np.where(target > 0.5, 0.5 / max(share, 1e-9), 0.5 / max(1 - share, 1e-9)) / len(target)
    at, scale = rows.rows, rows.scale
    held_by = np.bincount(rows.ids, minlength=size)
    rarity = np.where(held_by >= LEAST_ROWS, (len(target) / np.maximum(held_by, 1)) ** RARITY, 0.0)
    norms = np.bincount(at, rarity[rows.ids] ** 2, len(target)) * scale**2
    pace = 4 / max(float(norms.mean()), 1.0)
    w, b = np.zeros(size), 0.0
    ahead_w, ahead_b = w, b
    for step in range(steps):
        p = 1 / (1 + np.exp(-np.clip(rows.dot(ahead_w * rarity) + ahead_b, -30, 30)))
        error = weight * (p - target)
        new_w = ahead_w - pace * (rarity * np.bincount(rows.ids, (error * scale)[at], size) + decay * ahead_w)
        new_b = ahead_b - pace * error.sum()
        pull = step / (step + 3)
        ahead_w, ahead_b = new_w + pull * (new_w - w), new_b + pull * (new_b - b)
        w, b = new_w, new_b
    return View(w * rarity, b)


def calibrated(view: View, rows: Features, target: np.ndarray) -> View:
    """Platt scaling: the line that makes the view's score a log-odds on held-out rows."""
    raw = view.score(rows)
    x = np.stack([raw, np.ones(len(raw))], axis=1)
    line = np.array([1.0, 0.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        curve = x.T @ (x * (p * (1 - p))[:, None]) + 1e-2 * np.eye(2)
        line = line - np.linalg.solve(curve, x.T @ (p - target) + 1e-2 * (line - [1, 0]))
    return replace(view, slope=max(float(line[0]), 0.0), shift=float(line[1]))


@dataclass(frozen=True)
class QualityModel:
    text: View
    meta: View
    prior: float
    threshold: float
    bits: int

    def score(self, text: Features, meta: Features) -> np.ndarray:
        """Log-odds of being acceptable; both views hold the prior, so one is taken off."""
        return self.text.score(text) + self.meta.score(meta) - self.prior


def _odds_to_share(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


class _Rows(NamedTuple):
    """Documents gathered for a fit; ``target`` is 1 for acceptable ones and 0 for others."""

    views: dict[str, Features]
    target: np.ndarray

    def take(self, chosen: np.ndarray) -> _Rows:
        return _Rows({name: view.take(chosen) for name, view in self.views.items()}, self.target[chosen])


def _joined(a: Features, b: Features) -> Features:
    return Features(np.concatenate([a.ids, b.ids]), np.concatenate([a.bounds, b.bounds[1:] + a.bounds[-1]]))


def _model(views: dict[str, View], held: _Rows, how: CoTraining) -> QualityModel:
    """Both calibrated views, with a threshold that spares nearly all acceptable held-out rows."""
    share = np.clip(held.target.mean(), 1e-3, 1 - 1e-3)
    model = QualityModel(views["text"], views["meta"], float(np.log(share / (1 - share))), 0.0, how.feature_bits)
    good = model.score(*held.views.values())[held.target > 0.5]
    return replace(model, threshold=min(0.0, float(np.quantile(good, 1 - how.spared))))


def _documents(docs: DataFrame) -> DataFrame:
    kinds = {"doc_id": "long", "n_chars": "double"}
    return docs.select(*[F.col(c).cast(kinds.get(c, "string")) for c in COLUMNS])


def _known_labels(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``target`` of labelled documents; of several labels the worst counts."""
    target = F.when((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0), 1.0).when(
        F.col("quality").isNotNull(), 0.0
    )
    return (
        labels.select(F.col("doc_id").cast("long"), target.alias("target"))
        .where("doc_id is not null and target is not null")
        .groupBy("doc_id").agg(F.min("target").alias("target"))
    )


def _all_features(docs: DataFrame, bits: int) -> DataFrame:
    """``doc_id`` and both views of every document, written once for all rounds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                lists = [pa.ListArray.from_arrays(pa.array(v.bounds, pa.int32()), pa.array(v.ids)) for v in features(part, bits)]
                yield pa.record_batch([part.column("doc_id"), *lists], names=["doc_id", *VIEWS])

    return checkpointed(_documents(docs).where("doc_id is not null").mapInArrow(run, "doc_id long, text array<int>, meta array<int>"))


def _of_lists(lists: pa.Array) -> Features:
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    return Features(pc.list_flatten(lists).to_numpy(), np.concatenate(([0], np.cumsum(sizes))).astype(np.int64))


def _gathered(rows: DataFrame, chosen: DataFrame) -> tuple[_Rows, pa.Table]:
    """The features of ``chosen`` documents (``doc_id``, ``target`` and more), a bounded number; repeated rows once."""
    once = [c for c in chosen.columns if c != "target"]
    table = rows.join(F.broadcast(chosen), "doc_id").dropDuplicates(once).toArrow().sort_by("doc_id").combine_chunks()
    lists = {name: _of_lists(table.column(name).combine_chunks()) for name in VIEWS}
    return _Rows(lists, table.column("target").to_numpy()), table


def _sure_labels(rows: DataFrame, views: dict[str, View], known: DataFrame, how: CoTraining) -> DataFrame:
    """Pseudo-labels (``doc_id``, ``target``) of each view ``by``, out of all unlabelled documents."""
    shared = rows.sparkSession.sparkContext.broadcast(views)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, view in shared.value.items():
                p = _odds_to_share(view.score(_of_lists(batch.column(name))))
                sure = np.flatnonzero(np.maximum(p, 1 - p) >= how.sure)
                columns = [batch.column("doc_id").take(pa.array(sure)), pa.array(np.round(p[sure])), pa.array([name] * len(sure), pa.string())]
                yield pa.record_batch(columns, names=["doc_id", "target", "by"])

    order = Window.partitionBy("by", "target").orderBy(F.xxhash64("doc_id"), "doc_id")
    found = rows.mapInArrow(run, "doc_id long, target double, by string").join(known, "doc_id", "left_anti")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= how.exchanged_rows).drop("place")


def fit_quality_model(docs: DataFrame, labels: DataFrame, how: CoTraining = CoTraining()) -> QualityModel | None:
    """The co-trained model, or None when the labels don't hold both kinds of documents."""
    known = checkpointed(_known_labels(labels))
    ids = docs.select(F.col("doc_id").cast("long")).where("doc_id is not null").distinct()
    drawn = known.join(ids, "doc_id", "left_semi").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(how.labelled_rows)
    rows = _all_features(docs, how.feature_bits)
    labelled, _ = _gathered(rows, drawn)
    kinds = [np.flatnonzero(labelled.target == kind) for kind in (0, 1)]
    if min(map(len, kinds)) < 8:
        return None
    # A quarter of either kind is held out, whatever the order of the ids.
    out = np.sort(np.concatenate([kind[::4] for kind in kinds]))
    held, taught = labelled.take(out), labelled.take(np.setdiff1d(np.arange(len(labelled.target)), out))
    lessons = {name: (taught.views[name], taught.target) for name in VIEWS}

    def fitted(steps: int) -> dict[str, View]:
        views = {name: fit_logistic(*lesson, 1 << how.feature_bits, steps) for name, lesson in lessons.items()}
        return {name: calibrated(view, held.views[name], held.target) for name, view in views.items()}

    views, seen = fitted(how.round_steps), {name: np.empty(0, np.int64) for name in VIEWS}
    for number in range(how.rounds):
        new, table = _gathered(rows, _sure_labels(rows, views, known, how))
        by, doc = np.array(table.column("by").to_pylist(), object), table.column("doc_id").to_numpy()
        for name, other in (("text", "meta"), ("meta", "text")):
            fresh = np.flatnonzero((by == name) & ~np.isin(doc, seen[other]))
            more, (view, target) = new.take(fresh), lessons[other]
            lessons[other] = _joined(view, more.views[other]), np.concatenate([target, more.target])
            seen[other] = np.concatenate([seen[other], doc[fresh]])
        views = fitted(how.round_steps if number + 1 < how.rounds else how.last_steps)
    return _model(views, held, how)


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """All columns of ``docs``, then ``quality_score`` (0 to 1) and ``accepted``.

    Every row gets a score, those with nulls or an empty text too.  Without a model the score
    is null and every row is accepted.  Columns of these two names in ``docs`` are replaced.
    """
    docs = docs.drop("quality_score", "accepted")
    if model is None:
        return docs.withColumns({"quality_score": F.lit(None).cast("double"), "accepted": F.lit(True)})
    shared = docs.sparkSession.sparkContext.broadcast(model)  # two arrays of 2**feature_bits numbers
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in text_slices(batch):
                odds = model.score(*features(part, model.bits))
                score = pa.array(_odds_to_share(odds))
                columns = {c: part.column(c) for c in names} | {"quality_score": score, "accepted": pa.array(odds >= model.threshold)}
                yield pa.record_batch(list(columns.values()), names=list(columns))

    schema = T.StructType([*docs.schema, T.StructField("quality_score", T.DoubleType()), T.StructField("accepted", T.BooleanType())])
    return docs.mapInArrow(run, schema)
