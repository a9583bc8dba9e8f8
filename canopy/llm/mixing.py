"""Mixing documents to target weights when no document belongs to one domain alone.

A classifier learnt from a labelled table gives each document a probability for every
domain. Document rates between 0 and 1 are then fitted by projected gradient descent on
the squared gap between the expected tokens of each domain and its target. The sums are
computed by Spark; only one number for each domain reaches the driver in a step, and a
document's rate follows from its own probabilities and those numbers.

The domain with the largest target is used whole and sets the budget. The others give what
their targets ask for, or all they have where that is less.

Defined cases: NULL and empty texts have no tokens and the domains' overall shares as
probabilities; a document without id is always kept whole; without labels every rate is 1.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.llm.hashing import Substrings, in_slices
from canopy.session import checkpoint_root

#: Target share of the tokens for each domain of the labelled table.
TARGETS = {"good": 0.95, "poor": 0.04, "toxic": 0.01}
BINS = 1 << 16
#: Labelled documents that the classifier learns from, at most; all documents are classified.
SAMPLE = 20_000
#: Gradient steps below 2 converge, as the probabilities of a document add up to 1.
STEP, STEPS, CLOSE = 1.9, 40, 0.002


def domain(quality: Column, toxic: Column) -> Column:
    """The domain of a labelled document, or NULL if its labels don't say."""
    return F.when(toxic == 1, "toxic").when(quality == 0, "poor").when(quality == 1, "good")


def word_bins(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash bin of every word of the texts, in order, and the number of words of each."""
    split = [t.lower().split() for t in texts]
    counts = np.array([len(ws) for ws in split], np.int64)
    if not counts.sum():
        return np.zeros(0, np.int64), counts
    data = np.frombuffer(b" ".join(w for ws in split for w in ws), np.uint8)
    gaps = np.flatnonzero(data == 32)
    hashes = Substrings(data).hash(np.r_[0, gaps + 1], np.r_[gaps, len(data)])
    return (hashes % np.uint64(BINS)).astype(np.int64), counts


@dataclass
class DomainModel:
    """Word evidence for each domain: a log-likelihood ratio for each bin, and the shares."""

    names: list[str]
    shares: np.ndarray
    evidence: np.ndarray

    def posteriors(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of each text's domains, and its number of words."""
        at, counts = word_bins(texts)
        owner = np.repeat(np.arange(len(texts)), counts)
        logs = np.stack([np.bincount(owner, weights=e[at], minlength=len(texts))
                         for e in self.evidence], axis=1)
        # Words of a text repeat each other: their joint evidence grows with the square root.
        logs = logs / np.sqrt(np.maximum(counts, 1))[:, None] + np.log(self.shares)
        odds = np.exp(logs - logs.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True), counts


def learn(docs: DataFrame, labels: DataFrame, names: list[str]) -> DomainModel | None:
    """Count the words of each domain in a bounded sample of the labelled documents."""
    known = labels.select("doc_id", domain(F.col("quality"), F.col("toxic")).alias("domain")
                          ).where(F.col("domain").isin(names)).dropDuplicates(["doc_id"])
    total = known.count()
    if not total:
        return None
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
                         < min(1.0, SAMPLE / total) * (1 << 20))

    def count(batches):
        sums, texts_of = np.zeros((len(names), BINS), np.int64), np.zeros(len(names), np.int64)
        for batch in batches:
            owner = np.array([names.index(d) for d in batch.column(0).to_pylist()], np.int64)
            texts_of += np.bincount(owner, minlength=len(names))
            for texts in in_slices(t.as_py() for t in batch.column(1)):
                at, counts = word_bins(texts)
                np.add.at(sums, (np.repeat(owner[:len(texts)], counts), at), 1)
                owner = owner[len(texts):]
        for i in range(len(names)):
            used = np.flatnonzero(sums[i])
            yield pa.RecordBatch.from_pydict({
                "domain": pa.array(np.full(len(used) + 1, i)),
                "bin": pa.array(np.r_[used, -1]), "n": pa.array(np.r_[sums[i][used], texts_of[i]])})

    found = docs.join(chosen, "doc_id").select(
        "domain", F.coalesce("text", F.lit("")).cast("binary").alias("text")).mapInArrow(
        count, "domain long, bin long, n long").groupBy("domain", "bin").agg(
        F.sum("n").alias("n")).toPandas()
    texts_of, sums = np.ones(len(names)), np.full((len(names), BINS), 0.5)
    for i, at, n in found.itertuples(index=False):
        if at < 0:
            texts_of[i] += n
        else:
            sums[i, at] += n
    rates = sums / sums.sum(axis=1, keepdims=True)
    return DomainModel(names, texts_of / texts_of.sum(), np.log(rates / rates.mean(axis=0)))


def _rate(steps: list[list[float]]) -> Column:
    """A document's rate after these gradient steps, each projected to 0..1."""
    if not steps:
        return F.lit(1.0)
    moved = lambda rate, step: rate - STEP * F.aggregate(
        F.zip_with("domains", step, lambda p, gap: p * gap), F.lit(0.0), lambda a, x: a + x)
    return F.aggregate(F.array(*[F.array(*map(F.lit, s)) for s in steps]), F.lit(1.0),
                       lambda rate, step: F.greatest(F.lit(0.0), F.least(F.lit(1.0),
                                                                         moved(rate, step))))


def mix(docs: DataFrame, labels: DataFrame, targets: dict[str, float] = TARGETS) -> DataFrame:
    """(doc_id, n_words, domains, rate, kept): probabilities in the order of `targets`.

    `kept` realises the rate by a hash of the id, so repeated runs keep the same documents.
    """
    checkpoint_root(docs.sparkSession)
    names = list(targets)
    model = learn(docs, labels, names)

    def classify(batches):
        for batch in batches:
            done = 0
            for texts in in_slices(t.as_py() for t in batch.column(1)):
                rows, counts = model.posteriors(texts) if model else (
                    np.full((len(texts), len(names)), 1 / len(names)),
                    np.array([len(t.split()) for t in texts], np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(texts)), pa.array(counts),
                     pa.array(list(rows), pa.list_(pa.float64()))],
                    ["doc_id", "n_words", "domains"])
                done += len(texts)

    members = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast(
        "binary").alias("text")).mapInArrow(
        classify, "doc_id long, n_words long, domains array<double>").checkpoint()
    steps: list[list[float]] = []
    if model:
        totals = lambda: np.array(members.select("*", _rate(steps).alias("rate")).agg(*[
            F.coalesce(F.sum(F.col("rate") * F.col("n_words") * F.col("domains")[i]), F.lit(0.0))
            for i in range(len(names))]).first(), float)
        there = np.maximum(totals(), 1e-9)
        weights = np.array(list(targets.values())) / sum(targets.values())
        main = weights.argmax()
        wanted = np.minimum(there, weights * there[main] / weights[main])
        gap = (there - wanted) / there
        while len(steps) < STEPS and np.abs(gap).max() > CLOSE:
            steps.append([float(g) for g in gap])
            gap = (totals() - wanted) / there
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    return members.withColumn("rate", _rate(steps)).withColumn(
        "kept", F.col("doc_id").isNull() | (chance < F.col("rate")))
