"""Near-duplicate documents by min-max hashing.

Each permutation of a document's shingle hashes yields its minimum and its maximum,
so half as many permutations give a signature of the same length and a lower
variance. Bands of the signature propose pairs; every link is then confirmed on the
full shingle sets.

Documents with equal shingle sets are folded to the first of them before anything is
compared, so copies cost one row each. Each document is first compared
only with the leading document of the bands it is in. Afterwards the documents of a leader
meet as shingle sets, cut into blocks of bounded size, and those of different components are
compared in full where they meet. A task returns only links that join two components, so a
large group of near copies makes about as many rows as it has members.

Defined cases: a NULL or empty text has no shingles and is linked with nothing; a text
of fewer than five words is one shingle; extra columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.blocks import pack_text, unpack_text
from canopy.llm.components import connected_components
from canopy.llm.hashing import constants, in_slices, mix, shingle_sets, tidily
from canopy.session import checkpoint_root

LIKENESS = 85
#: At a likeness of 0.85 all bands of a pair differ once in 10^8 pairs.
BANDS, PERMUTATIONS_EACH = 40, 3
ROWS_AT_ONCE = 4096
#: Documents and shingles of one block; two blocks meet in a task.
BLOCK, BLOCK_SHINGLES = 2048, 1 << 20


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Minimum and maximum of each set under each permutation: documents x permutations x 2."""
    factors = constants(BANDS * PERMUTATIONS_EACH, seed=1)
    out = np.empty((len(sets), len(factors), 2), np.uint64)
    for i, hashes in enumerate(sets):
        low, high = out[i, :, 0], out[i, :, 1]
        low[:], high[:] = np.uint64(2**64 - 1), 0
        for at in range(0, len(hashes), ROWS_AT_ONCE):
            shuffled = factors[:, None] * hashes[None, at: at + ROWS_AT_ONCE]
            np.minimum(low, shuffled.min(axis=1), out=low)
            np.maximum(high, shuffled.max(axis=1), out=high)
    return out


def band_keys(full: np.ndarray) -> np.ndarray:
    """One key for each document and band; equal keys propose a pair."""
    weights = constants(2 * PERMUTATIONS_EACH, seed=2)
    rows = full.reshape(len(full), BANDS, 2 * PERMUTATIONS_EACH)
    return mix((rows * weights).sum(axis=2, dtype=np.uint64)
               + constants(BANDS, seed=3)[None, :]).view(np.int64)


def _describe(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, content, bands): content is a hash of the whole shingle set."""

    def describe(batches):
        for batch in batches:
            ids, done = batch.column(0), 0
            for texts in in_slices(t.as_py() for t in batch.column(1)):
                sets = shingle_sets(texts)
                content = [int(mix(s).sum(dtype=np.uint64)) - 2**63 if len(s) else None
                           for s in sets]
                keys = band_keys(signatures(sets))
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(done, len(texts)), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(content, pa.int64()), pa.ListArray.from_arrays(
                         pa.array(np.arange(0, keys.size + 1, BANDS, dtype=np.int32)),
                         pa.array(keys.reshape(-1)))],
                    ["doc_id", "n_shingles", "content", "bands"])
                done += len(texts)

    return docs.select(F.col("doc_id").cast("long"),
                       F.coalesce("text", F.lit("")).cast("binary").alias("text")).mapInArrow(
        describe, "doc_id long, n_shingles long, content long, bands array<long>")


def _confirm(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are alike enough."""

    def compress(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array((pack_text(t.as_py()) for t in batch.column(1)),
                                           pa.binary())], ["id", "text"])

    def compare(batches):
        for batch in batches:
            texts = (unpack_text(t.as_py()) for pair in zip(batch.column(2), batch.column(3))
                     for t in pair)
            sets = (found for run in in_slices(texts) for found in shingle_sets(run))
            alike = []
            for left, right in zip(sets, sets):
                both = len(np.intersect1d(left, right, assume_unique=True))
                alike.append(100 * both >= percent * (len(left) + len(right) - both))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(
                pa.array(alike, pa.bool_()))

    texts = docs.select(F.col("doc_id").cast("long").alias("id"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text")).mapInArrow(
        compress, "id long, text binary")
    return (pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long"))


class Postings:
    """Which of some shingle sets hold a given shingle."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], np.int64)
        shingles = np.concatenate(sets)
        order = np.argsort(shingles, kind="stable")
        self.owner = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.shingles, self.first = np.unique(shingles[order], return_index=True)
        self.last = np.r_[self.first[1:], len(shingles)]

    def shared(self, one: np.ndarray) -> np.ndarray:
        """How many shingles each set has in common with `one`."""
        at = np.minimum(np.searchsorted(self.shingles, one), len(self.shingles) - 1)
        at = at[self.shingles[at] == one]
        length = self.last[at] - self.first[at]
        skip = np.repeat(self.first[at] - np.cumsum(length) + length, length)
        return np.bincount(self.owner[skip + np.arange(length.sum())], minlength=len(self.sizes))


def joining_links(ids: np.ndarray, component: np.ndarray, sets: list[np.ndarray],
                  in_low: np.ndarray, in_high: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between the two blocks that join components: one for each two that are joined.

    Members of the largest component are compared with the others only.
    """
    names, place = np.unique(component, return_inverse=True)
    root = np.arange(len(names))
    minor = place != np.bincount(place).argmax()
    found = []
    for mine, theirs in ((in_low & minor, in_high), (in_high & minor, in_low & ~minor)):
        rows, others = np.flatnonzero(mine), np.flatnonzero(theirs)
        if not len(rows) or not len(others):
            continue
        postings = Postings([sets[j] for j in others])
        for i in rows:
            both = postings.shared(sets[i])
            alike = 100 * both >= percent * (len(sets[i]) + postings.sizes - both)
            for j in others[alike]:
                a, b = root[place[i]], root[place[j]]
                if a != b:
                    root[root == b] = a
                    found.append((int(ids[i]), int(ids[j])))
    return found


def _across(members: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join components, among the documents of each leader.

    `members` holds leader, first, n_shingles and component.
    """
    def condense(batches):
        for batch in batches:
            ids, done = batch.column(0), 0
            for texts in in_slices(t.as_py() for t in batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(done, len(texts)),
                     pa.array([s.tobytes() for s in shingle_sets(texts)], pa.binary())],
                    ["first", "shingles"])
                done += len(texts)

    def meet(table: pa.Table) -> pa.Table:
        ids, component, own = (table[c].to_numpy() for c in ("first", "component", "own"))
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table["shingles"]]
        links = joining_links(ids, component, sets, own == table["low"][0].as_py(),
                              own == table["high"][0].as_py(), percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()),
                         "b": pa.array([b for _, b in links], pa.int64())})

    mixed = members.groupBy("leader").agg(
        F.min("component").alias("least"), F.max("component").alias("most"),
        F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
        .alias("blocks")).where("least < most").select("leader", "blocks")
    rest = members.join(mixed, "leader").select("leader", "first", "component", "blocks").checkpoint()
    wanted = rest.select(F.col("first").alias("doc_id")).distinct()
    sets = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).join(
        wanted, "doc_id").mapInArrow(condense, "first long, shingles binary")
    own = F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int")
    return (rest.join(sets, "first").withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
            .groupBy("leader", "low", "high").applyInArrow(
                lambda table: tidily(meet, table), "a long, b long"))


def near_copies(docs: DataFrame, percent: int = LIKENESS) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): one document of each component is kept."""
    checkpoint_root(docs.sparkSession)
    described = _describe(docs).checkpoint()
    same = described.where("n_shingles > 0").groupBy("content", "n_shingles").agg(
        F.min("doc_id").alias("first"), F.first("bands").alias("bands")).checkpoint()
    banded = same.select("first", "n_shingles", F.explode("bands").alias("band"))

    # The original of a group shares bands with more documents than its copies do with each
    # other: in each band the best-placed document leads, and each document is compared with
    # the leader that it meets most often.
    crowds = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    met = banded.join(crowds, "band")
    standing = met.groupBy("first").agg(F.sum("n").alias("standing"))
    met = met.join(standing, "first").select(
        "band", "first", "n_shingles", "standing").checkpoint()
    leaders = met.groupBy("band").agg(F.max(F.struct(
        "standing", F.col("first").alias("leader"), F.col("n_shingles").alias("leader_size")))
        .alias("led")).select("band", "led.leader", "led.leader_size")
    # A pair that shares a band also shares its leader.
    members = met.join(leaders, "band").groupBy(
        "first", "n_shingles", "leader", "leader_size").count().checkpoint()
    pairs = (members.where("first != leader")
             .where(_sizes_allow("n_shingles", "leader_size", percent))
             .select(F.col("first").alias("b"), F.col("leader").alias("a"), "count")
             .groupBy("b").agg(F.max(F.struct("count", "a")).alias("best")).select("best.a", "b"))
    links = _confirm(pairs.checkpoint(), docs, percent).checkpoint()
    found = connected_components(links)

    placed = members.join(found.withColumnRenamed("id", "first"), "first", "left").select(
        "leader", "first", "n_shingles", F.coalesce("component", "first").alias("component"))
    more = _across(placed, docs, percent).checkpoint()
    if not more.isEmpty():
        found = connected_components(links.unionByName(more))

    firsts = same.select("content", "n_shingles", "first").join(
        found.withColumnRenamed("id", "first"), "first", "left").select(
        "content", "n_shingles", F.coalesce("component", "first").alias("component"))
    result = described.select("doc_id", "n_shingles", "content").join(
        firsts, ["content", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    return result.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def _sizes_allow(a: str, b: str, percent: int):
    """Sets this unequal in size can't reach the likeness."""
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)
