"""Text quality learnt from positive and unlabelled documents.

A few documents are trusted to be good; most web text carries no label and is a mixture of
good and bad. A logistic model is fitted by the non-negative unbiased risk: the loss of the
positives, weighted by the class prior, plus the loss of the unlabelled texts as negatives,
less the share of it that the positives among them account for. Where that last part would
fall below zero the model has begun to overfit, and the step is taken back instead.

Texts are described by which kinds of characters follow each other, so that shouting, symbol
noise and bare lists show in any language, and by how their words and lines repeat.

Defined cases: NULL and empty texts have features of zero and get a score like any other; with
no positives to learn from every text scores the prior.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.languages import held_out

#: Texts of each kind that the model is fitted on, at most; all texts are scored.
SAMPLE = 12_000
GOOD = 0.3
STEPS, RATE, DECAY = 500, 0.04, 1e-4
KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\r",
         ".", ",;:", "!", "?", "|", "$", "&", "%#*", "<>/\\{}[]()=_", "'\"-"]


def _kinds() -> np.ndarray:
    table = np.full(256, len(KINDS), np.uint8)
    for i, characters in enumerate(KINDS):
        table[list(characters.encode())] = i
    return table


def features(texts: list[bytes]) -> np.ndarray:
    """One row for each text: shares of kind pairs, length, and repetition of words and lines."""
    n = len(KINDS) + 1
    kind = _kinds()
    out = np.zeros((len(texts), n * n + 5), np.float32)
    for row, text in zip(out, texts):
        if not text:
            continue
        codes = kind[np.frombuffer(text, np.uint8)].astype(np.int16)
        row[: n * n] = np.sqrt(np.bincount(codes[:-1] * n + codes[1:], minlength=n * n)
                               / len(codes))
        words, lines = text.split(), text.splitlines()
        row[n * n:] = (np.log1p(len(text)) / 10, len(set(words)) / max(len(words), 1),
                       len(set(lines)) / max(len(lines), 1), np.log1p(len(words)) / 10,
                       sum(map(eq, words, words[1:])) / max(len(words), 1))
    return out


@dataclass
class QualityModel:
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        z = (rows - self.centre) / self.spread @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel:
    """Minimise the non-negative unbiased risk of a logistic model by Adam steps."""
    centre, spread = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3
    p, u = (positive - centre) / spread, (unlabelled - centre) / spread
    p, u = (np.c_[x, np.ones(len(x))].astype(np.float32) for x in (p, u))
    w = np.zeros(p.shape[1])
    w[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(w), np.zeros_like(w)
    chance = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    loss = lambda z: np.logaddexp(0, z).mean()
    for step in range(1, STEPS + 1):
        zp, zu = p @ w, u @ w
        as_negative = chance(zu) @ u / len(u) - prior * chance(zp) @ p / len(p)
        if loss(zu) - prior * loss(zp) >= 0:
            slope = as_negative + prior * (chance(zp) - 1) @ p / len(p)
        else:
            slope = -as_negative
        slope = slope + DECAY * np.r_[w[:-1], 0]
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        w -= RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return QualityModel(centre, spread, w[:-1], float(w[-1]))


def _sample(docs: DataFrame, n: int) -> np.ndarray:
    """Features of about `n` documents, chosen by the hash of their text."""
    share = min(1.0, n / max(docs.count(), 1))

    def describe(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(
                [row.tobytes() for row in features(batch.column(0).to_pylist())], pa.binary())],
                ["row"])

    rows = docs.where(F.pmod(F.xxhash64("text", "doc_id"), F.lit(1 << 20)) < share * (1 << 20)
                      ).select(F.coalesce("text", F.lit("")).cast("binary").alias("text")
                               ).mapInArrow(describe, "row binary").toPandas()["row"]
    return np.frombuffer(b"".join(map(bytes, rows)), np.float32).reshape(
        len(rows), features([]).shape[1])


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel | float:
    """A model of `labels.quality`, or the prior alone if no document is trusted.

    The prior is the share of positives among the labelled documents. The unlabelled side is
    drawn from all documents, labelled or not, as the risk assumes.
    """
    counts = dict(labels.where("quality is not null").groupBy("quality").count().collect())
    prior = float(np.clip(counts.get(1, 0) / max(sum(counts.values()), 1), 0.02, 0.98))
    trusted = labels.where("quality = 1").select("doc_id").distinct()
    positive = _sample(docs.join(trusted, "doc_id", "left_semi"), sample)
    return fit(positive, _sample(docs, sample), prior) if len(positive) else prior


def score(docs: DataFrame, model: QualityModel | float) -> DataFrame:
    """(doc_id, score): how likely each text is good."""

    def rate(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                rows = features(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.full(len(rows), model) if isinstance(
                        model, float) else model.score(rows).astype(float))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary")
                       .alias("text")).mapInArrow(rate, "doc_id long, score double")


def score_held_out(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document with what the labels outside one fold of five teach."""
    aside = held_out(5, 0)
    model = learn(docs.where(~aside), labels.where(~aside))
    return score(docs, model).select("doc_id", aside.alias("held_out"), "score",
                                     (F.col("score") >= GOOD).cast("int").alias("predicted"))
