"""Mixes documents so that each domain reaches a target share of all tokens.

A document may belong to several domains in part.  A naive Bayes classifier gives every
document its domain probabilities.  It learns from the documents of a labelled table, first
which letters tell the domains apart, then how frequent they are in each.
Projected-gradient least squares then finds a rate for each document, so that the expected
tokens of each domain meet their target.  Everything runs as DataFrame expressions; the
driver sees a few sums for each domain.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.session import checkpointed

# A letter is worth less than an independent observation, as letters come in words.
EVIDENCE_PER_LETTER = 0.2


@dataclass(frozen=True)
class Mixing:
    """``weights`` is each domain's share of tokens.  Rates stay in ``min_rate`` to ``max_rate``.

    From a ``min_rate`` of 1 on every document stays, and the other domains grow to match the
    largest.  Below that large domains shrink too, and the number of tokens stays as it is.  A
    range in which the shares cannot be met is an error.

    ``letters`` are learned from up to ``letter_rows`` labelled documents of each domain, drawn
    by a hash of ``doc_id``.
    """

    weights: Mapping[str, float]
    min_rate: float = 1.0
    max_rate: float = math.inf
    letters: int = 16
    letter_rows: int = 500
    tolerance: float = 1e-4
    max_steps: int = 50


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture: what the classifier knows and the corrections that lead to the rates."""

    letters: tuple[str, ...]
    domains: tuple[str, ...]
    log_prior: tuple[float, ...]
    log_letters: tuple[tuple[float, ...], ...]
    corrections: tuple[tuple[float, ...], ...]
    how: Mixing


def _good_documents(docs: DataFrame, labels: DataFrame, how: Mixing) -> DataFrame:
    """The documents (``doc_id``, ``domain``) of target domains whose label says good quality."""
    good = labels.where("quality = 1").select(F.col("doc_id").cast("long")).distinct()
    return docs.where(F.col("domain").isin(*how.weights)).join(good, "doc_id", "left_semi")


def telling_letters(docs: DataFrame, labels: DataFrame, how: Mixing) -> tuple[str, ...]:
    """The letters whose frequency differs most between domains, by the information they carry."""
    order = Window.partitionBy("domain").orderBy(F.xxhash64("doc_id", F.lit("letters")), "doc_id")
    drawn = _good_documents(docs.select("doc_id", "domain"), labels, how).withColumn("place", F.row_number().over(order))
    drawn = drawn.where(F.col("place") <= how.letter_rows).select("doc_id").distinct()
    texts = docs.join(F.broadcast(drawn), "doc_id", "left_semi").where("text is not null")
    letters = texts.select("domain", F.explode(F.split(F.lower("text"), "")).alias("letter")).groupBy("domain", "letter")
    shares = letters.agg(F.count("*").alias("n")).withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("domain")))
    domains = len(how.weights)
    told = F.sum(F.col("share") * F.log(F.col("share"))) - F.sum("share") * F.log(F.sum("share") / domains)
    best = shares.groupBy("letter").agg(told.alias("told")).orderBy(F.desc("told"), "letter").limit(how.letters)
    return tuple(r.letter for r in best.collect())


def with_letters(docs: DataFrame, letters: Sequence[str]) -> DataFrame:
    """Adds ``tokens`` (words) and ``letters``, counts of the given ones and of all the rest."""
    size = F.length("lowered")
    counts = F.array(*[size - F.length(F.replace("lowered", F.lit(c))) for c in letters]).cast("array<int>")
    made = F.struct(F.regexp_count("lowered", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("tokens"), size.alias("size"), counts.alias("counts"))
    # What generators make is computed once, not again for every letter or use.
    lowered = docs.select("*", F.explode(F.array(F.lower(F.coalesce(F.col("text").cast("string"), F.lit(""))))).alias("lowered"))
    counted = lowered.select(*docs.columns, F.explode(F.array(made)).alias("made"))
    rest = F.col("made.size") - F.aggregate("made.counts", F.lit(0), lambda a, b: a + b)
    return counted.select(*docs.columns, "made.tokens", F.concat("made.counts", F.array(rest)).alias("letters"))


def _with_memberships(counted: DataFrame, mixture: Mixture) -> DataFrame:
    """Adds ``memberships``, the probability of each domain, in the order of ``domains``."""
    scores = [
        F.lit(prior) + F.lit(EVIDENCE_PER_LETTER) * sum((F.col("letters")[k] * F.lit(w) for k, w in enumerate(logs)), F.lit(0.0))
        for prior, logs in zip(mixture.log_prior, mixture.log_letters)
    ]
    raised = F.transform("scores", lambda s: F.exp(s - F.array_max("scores")))
    return (
        counted.withColumn("scores", F.array(*scores).cast("array<double>"))
        .withColumn("raised", raised)
        .withColumn("total", F.aggregate("raised", F.lit(0.0), lambda a, b: a + b))
        .withColumn("memberships", F.transform("raised", lambda x: x / F.col("total")).cast("array<double>"))
        .drop("scores", "raised", "total")
    )


def _rate(mixture: Mixture) -> Column:
    """The rate after all corrections, each followed by the projection onto the allowed range."""
    low, high = F.lit(float(mixture.how.min_rate)), F.lit(float(mixture.how.max_rate))
    rate = F.greatest(low, F.lit(1.0))
    for step in mixture.corrections:
        change = sum((F.col("memberships")[d] * F.lit(e) for d, e in enumerate(step)), F.lit(0.0))
        rate = F.greatest(low, F.least(high, rate - change))
    return rate


def _classifier(counted: DataFrame, labels: DataFrame, letters: tuple[str, ...], how: Mixing) -> Mixture:
    """Naive Bayes from the letters of labelled documents of good quality."""
    kinds = range(len(letters) + 1)
    sums = (
        _good_documents(counted, labels, how).groupBy("domain")
        .agg(F.count("*").alias("n"), *[F.sum(F.col("letters")[k]).alias(f"letter_{k}") for k in kinds])
        .orderBy("domain").collect()  # a row for each target domain at most
    )
    logs = []
    for row in sums:
        counts = [row[f"letter_{k}"] + 1 for k in kinds]
        logs.append(tuple(math.log(c / sum(counts)) for c in counts))
    rows = sum(r.n for r in sums)
    return Mixture(letters, tuple(r.domain for r in sums), tuple(math.log(r.n / rows) for r in sums), tuple(logs), (), how)


def _domain_tokens(members: DataFrame, rate: Column, n: int) -> list[float]:
    """Expected tokens of each domain when every document counts ``rate`` times."""
    sums = [F.sum(F.col("tokens") * F.col("memberships")[d] * F.col("rate")) for d in range(n)]
    return [x or 0.0 for x in members.withColumn("rate", rate).agg(*sums).first()]


def _fitted(members: DataFrame, mixture: Mixture) -> Mixture:
    """Least squares over the domains, each residual measured against the domain's own tokens.

    One pass takes the residuals, and each document moves against its share of them.  With
    this weighting a step of one never overshoots.
    """
    how, n = mixture.how, len(mixture.domains)
    weights = [how.weights[d] for d in mixture.domains]
    if not sum(weights):
        return mixture
    share = [w / sum(weights) for w in weights]
    own: list[float] = []
    corrections: list[tuple[float, ...]] = []
    for _ in range(how.max_steps + 1):
        fitted = replace(mixture, corrections=tuple(corrections))
        now = _domain_tokens(members, _rate(fitted), n)
        own = own or now
        # If no document may go, the largest domain, measured by its target, keeps its tokens.  It
        # has a part in the others' documents too, so its tokens are taken anew after each step.
        total = sum(own) if how.min_rate < 1 else max(x / s for x, s in zip(now, share) if s > 0)
        target = [total * s for s in share]
        if max(abs(x - t) for x, t in zip(now, target)) <= how.tolerance * total:
            return fitted
        step = tuple((x - t) / max(o, 1.0) for x, t, o in zip(now, target, own))
        # The allowed range lets nothing move any more.
        if corrections and step == corrections[-1]:
            break
        corrections.append(step)
    reached = {d: round(x / sum(now), 4) for d, x in zip(mixture.domains, now)}
    raise ValueError(f"rates from {how.min_rate} to {how.max_rate} miss the target shares; they reach {reached}")


def fit_mixture(docs: DataFrame, labels: DataFrame, how: Mixing) -> tuple[Mixture, DataFrame]:
    """The mixture, and the table of ``doc_id``, ``tokens`` and ``memberships`` it was fitted on.

    The domain of a labelled document is its ``lang``.  Texts that are null or empty have no
    tokens and the domains' prior probabilities.  A domain without labelled documents can't be
    told from others: it is left out, and the shares of the others are meant among themselves.
    """
    short = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string").alias("domain"), "text")
    letters = telling_letters(short, labels, how)
    counted = checkpointed(with_letters(short, letters).drop("text"))
    mixture = _classifier(counted, labels, letters, how)
    members = checkpointed(_with_memberships(counted, mixture).select("doc_id", "tokens", "memberships"))
    return _fitted(members, mixture), members


def document_rates(docs: DataFrame, labels: DataFrame, how: Mixing) -> DataFrame:
    """``doc_id``, ``tokens``, ``memberships`` by domain name, ``rate`` and ``unknown_domains`` of every row.

    Repeated rows and rows without ``doc_id`` get a rate like any other.  ``unknown_domains``
    names those left out for want of labelled documents; without any labels all rates are 1.
    """
    mixture, members = fit_mixture(docs, labels, how)
    text = lambda names: F.array(*[F.lit(d) for d in names]).cast("array<string>")
    unknown = sorted(set(how.weights) - set(mixture.domains))
    return members.withColumn("rate", _rate(mixture)).withColumns(
        {"memberships": F.map_from_arrays(text(mixture.domains), "memberships"), "unknown_domains": text(unknown)}
    )


def mix_documents(docs: DataFrame, labels: DataFrame, how: Mixing) -> DataFrame:
    """The rows of ``docs`` repeated by their rates.

    A rate of 1.3 gives one copy and, for three documents in ten, a second one; a hash of
    ``doc_id`` decides, so a rerun makes the same choice.  Repeated rows share that choice, and
    rows without ``doc_id`` are mixed too.  Empty tables give no rows.
    """
    mixture, _ = fit_mixture(docs, labels, how)
    part = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("copies")), F.lit(1_000_000)) / 1_000_000
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("doc_id"), F.col("text"))
    rated = _with_memberships(with_letters(whole, mixture.letters), mixture).select("row", "doc_id", _rate(mixture).alias("rate"))
    copies = (F.floor("rate") + F.when(part < F.col("rate") - F.floor("rate"), 1).otherwise(0)).cast("int")
    return rated.select("row", F.explode(F.array_repeat(F.lit(0), copies))).select("row.*")
