"""Language identification by Bloom filters that answer for all languages at once.

The filter is an array of bit masks with one bit for each language. An n-gram sets its
language's bit in a few slots; a lookup takes the same slots, and the bits set in all of
them name every language that has the n-gram. For each text the answers are counted by
language, corrected for the false positives that the filling of the filter implies, and
the language with the highest count wins.

Defined cases: a NULL text, or one without any letter, is `und` with score 0; a text whose
n-grams are all unknown gets the commonest language with score 0; rows without a language
teach nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from canopy.llm.hashing import constants, in_slices, mix

GRAM = 4
SLOT_BITS, HASHES = 18, 3
#: Texts that teach one language, at most; the statistics of a language settle long before.
TEACHERS = 10_000
#: N-grams kept for each language, and how common they must be beside other languages.
GRAMS, SHARE = 20_000, 0.2
UNKNOWN = "und"
_letters = np.zeros(0, bool)


def _is_letter() -> np.ndarray:
    global _letters
    if not len(_letters):
        _letters = np.array([chr(i).isalpha() for i in range(0x110000)])
    return _letters


def grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all n-grams of lower-case letters and gaps, the text of each, and which texts
    have letters. An n-gram has letters in its middle, and never spans two texts."""
    joined = ("\0" * GRAM).join((t or "").lower() for t in texts) + "\0" * GRAM
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _is_letter()[points]
    lengths = np.array([len((t or "").lower()) + GRAM for t in texts])
    owner = np.repeat(np.arange(len(texts)), lengths)
    lettered = np.bincount(owner[letter], minlength=len(texts)) > 0
    codes = np.where(letter, points & np.uint32(0xFFFF), 0).astype(np.uint64)
    n = len(codes) - GRAM + 1
    keys = np.zeros(n, np.uint64)
    for i in range(GRAM):
        keys = (keys << np.uint64(16)) | codes[i: i + n]
    kept = np.flatnonzero(letter[1: n + 1] & letter[2: n + 2])
    return keys[kept], owner[kept], lettered


@dataclass
class LanguageFilter:
    names: list[str]
    slots: np.ndarray
    expected: np.ndarray
    commonest: int

    @staticmethod
    def places(keys: np.ndarray) -> list[np.ndarray]:
        return [(mix(keys * factor) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
                for factor in constants(HASHES, seed=7)]

    @classmethod
    def build(cls, learnt: pd.DataFrame, commonest: str) -> LanguageFilter:
        """`learnt` holds lang, gram and rate: the share of the language's n-grams it makes up."""
        names = sorted(learnt["lang"].unique())
        slots = np.zeros((-(-len(names) // 64), 1 << SLOT_BITS), np.uint64)
        for i, name in enumerate(names):
            for at in cls.places(learnt.loc[learnt["lang"] == name, "gram"].to_numpy(
                    np.int64).view(np.uint64)):
                slots[i // 64, at] |= np.uint64(1 << i % 64)
        covered = learnt.groupby("lang")["rate"].sum()
        return cls(names, slots, covered[names].to_numpy(), names.index(commonest))

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        keys, owner, lettered = grams(texts)
        found = np.full((len(self.slots), len(keys)), np.uint64(2**64 - 1))
        for at in self.places(keys):
            found &= self.slots[:, at]
        total = np.bincount(owner, minlength=len(texts))
        hits = np.empty((len(texts), len(self.names)))
        for i in range(len(self.names)):
            bit = (found[i // 64] >> np.uint64(i % 64)) & np.uint64(1)
            by_chance = np.mean((self.slots[i // 64] >> np.uint64(i % 64)) & np.uint64(1)) ** HASHES
            counted = np.bincount(owner, weights=bit, minlength=len(texts))
            hits[:, i] = np.maximum(counted - by_chance * total, 0) / (1 - by_chance)
        hits /= np.maximum(self.expected, 1e-9)
        best = np.where(hits.sum(axis=1) > 0, hits.argmax(axis=1), self.commonest)
        score = hits[np.arange(len(texts)), best] / np.maximum(hits.sum(axis=1), 1e-9)
        return ([self.names[b] if ok else UNKNOWN for b, ok in zip(best, lettered)],
                np.where(lettered, np.minimum(score, 1), 0.0))


def learn(labelled: DataFrame, teachers: int = TEACHERS) -> LanguageFilter | None:
    """Learn from rows with text and lang: about `teachers` of each language, by their hash."""
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = dict(known.groupBy("lang").count().collect())
    if not sizes:
        return None
    keep = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, teachers / n)])
    chosen = known.where(F.pmod(F.xxhash64("text", "doc_id"), F.lit(1 << 20))
                         < F.try_element_at(keep, F.col("lang")) * (1 << 20))

    def count(batches):
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist())
            texts = np.array(batch.column(1).to_pylist(), object)
            for lang in np.unique(langs):
                mine = texts[langs == lang]
                for at in range(0, len(mine), 256):
                    found, n = np.unique(grams(list(mine[at: at + 256]))[0], return_counts=True)
                    yield pa.RecordBatch.from_pydict({
                        "lang": pa.array([str(lang)] * len(found), pa.string()),
                        "gram": pa.array(found.view(np.int64)), "n": pa.array(n, pa.int64())})

    counts = chosen.select("lang", "text").mapInArrow(
        count, "lang string, gram long, n long").groupBy("lang", "gram").agg(
        F.sum("n").alias("n")).where("n > 1")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    rates = counts.join(totals, "lang").select("lang", "gram", (F.col("n") / F.col("total"))
                                               .alias("rate"))
    highest = rates.groupBy("gram").agg(F.max("rate").alias("highest"))
    own = rates.join(highest, "gram").where(F.col("rate") >= SHARE * F.col("highest"))
    order = Window.partitionBy("lang").orderBy(F.desc("rate"), "gram")
    learnt = (own.withColumn("place", F.row_number().over(order)).where(F.col("place") <= GRAMS)
              .select("lang", "gram", "rate").toPandas())
    usable = sorted(learnt["lang"].unique())
    return LanguageFilter.build(learnt, max(usable, key=sizes.get)) if usable else None


def identify(docs: DataFrame, languages: LanguageFilter | None,
             added: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """Add the language and its score, from the text alone; `added` names the two columns."""
    at = docs.columns.index("text")

    def predict(batches):
        for whole in batches:
            start = 0
            for texts in in_slices(t.as_py() or "" for t in whole.column(at)):
                batch = whole.slice(start, len(texts))
                start += len(texts)
                names, scores = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
                if languages is not None:
                    names, scores = languages.predict(texts)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(names, pa.string()), pa.array(scores)],
                    [*batch.schema.names, *added])

    return docs.mapInArrow(predict, StructType([
        *docs.schema.fields, StructField(added[0], StringType()),
        StructField(added[1], DoubleType())]))


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept aside for measuring: a fixed fold of its id's checksum."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def identify_held_out(docs: DataFrame) -> DataFrame:
    """Predict every document with what the documents outside one fold of four teach."""
    aside = held_out(4, 2)
    languages = learn(docs.where(~aside).select("doc_id", "text", "lang"))
    return identify(docs.select("doc_id", "text"), languages).select(
        "doc_id", aside.alias("held_out"), "lang_pred", "score")
