"""Near-duplicate embeddings by an inverted multi-index.

Vectors are cut in halves, each half has a codebook of its own, and the pairs of
codewords form a grid of cells. Every vector lies in one home cell and visits the
nearest cells, by the sum of its distances to both codewords, until the target recall
is reached. Vectors that meet in a cell are compared exactly, in double precision.
How many cells that takes is measured on made neighbours at the cosine limit itself,
the hardest ones to find.

Exact copies are folded to one row with a weight first. Crowded cells are cut into
blocks, so no task holds more than a fixed number of vectors, and pairs never leave a
task: it returns one row for each vector, with its links and the least vector it is
connected with there.

Defined cases: vectors that are NULL, zero, of another length than most, or hold NULL
or non-finite components link with nothing, nor do those without a label; each keeps
its row with no links and itself as component.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.components import connected_components
from canopy.session import checkpoint_root

COSINE = 0.93
CODEWORDS = 8
RECALL = 0.999
#: Codebooks are fitted on at most so many vectors; all vectors are indexed and compared.
SAMPLE = 20_000
BLOCK = 2048


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _distances(rows: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Squared distances up to a term that is the same for all codewords."""
    return (words**2).sum(axis=1) - 2 * rows @ words.T


def _codebook(rows: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    words = rows[rng.choice(len(rows), min(size, len(rows)), replace=False)].copy()
    for _ in range(10):
        home = _distances(rows, words).argmin(axis=1)
        for i in range(len(words)):
            if (home == i).any():
                words[i] = rows[home == i].mean(axis=0)
    return words


def grid_distances(rows: np.ndarray, books: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Distance of each vector to each cell of the product grid."""
    half = books[0].shape[1]
    near, far = _distances(rows[:, :half], books[0]), _distances(rows[:, half:], books[1])
    return (near[:, :, None] + far[:, None, :]).reshape(len(rows), -1)


def fit_index(sample: np.ndarray, cosine: float, recall: float):
    """Two codebooks, and how many of the nearest cells find that share of neighbours."""
    rng = np.random.default_rng(0)
    rows = unit(sample)
    half = max(1, rows.shape[1] // 2)
    books = (_codebook(rows[:, :half], CODEWORDS, rng), _codebook(rows[:, half:], CODEWORDS, rng))
    asks = rows[:4000]
    aside = rng.normal(size=asks.shape)
    aside -= (aside * asks).sum(axis=1, keepdims=True) * asks
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    there = grid_distances(cosine * asks + np.sqrt(1 - cosine**2) * aside, books).argmin(axis=1)
    cells = grid_distances(asks, books)
    rank = (cells < cells[np.arange(len(asks)), there][:, None]).sum(axis=1)
    return books, int(np.quantile(rank, recall, method="higher")) + 1


def _compare(home: pa.Table, guests: pa.Table, cosine: float) -> pa.Table:
    """Links between the vectors of a cell and its visitors, one row for each linked vector."""
    ids, asks = (t["first"].to_numpy() for t in (home, guests))
    weight, ask_weight = home["copies"].to_numpy(), guests["copies"].to_numpy()
    vectors, ask_vectors = (unit(np.stack(t["embedding"].to_numpy()).astype(float))
                            for t in (home, guests))
    linked = ask_vectors @ vectors.T >= cosine
    linked &= asks[:, None] != ids[None, :]
    links = linked @ weight
    # A pair is met again where the other one lives, if that cell is on this vector's way.
    visits = [set(v) for v in home["visits"].to_pylist()]
    a, b = np.nonzero(linked)
    ask_home = guests["home"].to_numpy()
    once = np.array([ask_home[i] not in visits[j] for i, j in zip(a, b)], bool)
    back = np.zeros(len(ids), np.int64)
    np.add.at(back, b[once], ask_weight[a[once]])
    root, ask_root, before = ids.copy(), asks.copy(), None
    while before is None or (before != (root.sum(), ask_root.sum())):
        before = (root.sum(), ask_root.sum())
        np.minimum.at(ask_root, a, root[b])
        np.minimum.at(root, b, ask_root[a])
    out = pa.table({"id": np.r_[ids, asks], "links": np.r_[back, links],
                    "root": np.r_[root, ask_root]})
    return out.filter(pa.array(np.r_[np.isin(np.arange(len(ids)), b), links > 0]))


def vector_copies(table: DataFrame, cosine: float = COSINE, recall: float = RECALL) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row."""
    checkpoint_root(table.sparkSession)
    rows = table.select(F.col("vec_id").cast("long"), "label",
                        F.col("embedding").cast("array<float>").alias("embedding"))
    length = rows.where("embedding is not null").groupBy(F.size("embedding").alias("n")).count(
        ).orderBy(F.desc("count"), "n").first()
    sound = (F.col("label").isNotNull() & (F.size("embedding") == (length["n"] if length else 0))
             & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                        & (F.abs(x) < float("inf")))
             & F.exists("embedding", lambda x: x != 0))
    unlinked = F.lit(0).cast("long").alias("n_links")
    folded = rows.where(sound).groupBy("label", "embedding").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies")).checkpoint()
    sample = folded.orderBy(F.xxhash64("first")).select("embedding").limit(SAMPLE).toPandas()
    if sample.empty:
        return rows.select("vec_id", unlinked, F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    books, steps = fit_index(np.stack(sample["embedding"]).astype(float), cosine, recall)

    def place(batches):
        for batch in batches:
            vectors = np.stack(batch.column(1).to_numpy(zero_copy_only=False)).astype(float)
            cells = grid_distances(unit(vectors), books)
            visits = np.argsort(cells, axis=1, kind="stable")[:, :steps].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(visits[:, 0]), pa.array(list(visits))],
                [*batch.schema.names, "home", "visits"])

    placed = folded.mapInArrow(place, "label int, embedding array<float>, first long, copies long,"
                                      " home int, visits array<int>").checkpoint()
    homes = placed.groupBy("label", F.col("home").alias("cell")).agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    guests = placed.withColumn("cell", F.explode("visits")).join(homes, ["label", "cell"])
    crowds = guests.groupBy("label", "cell").agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("crowds"))
    own = F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int")
    ask = F.pmod(F.xxhash64("first"), F.col("crowds")).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    keys, facts = ["label", "cell", "block", "crowd"], ["first", "copies", "embedding", "home",
                                                        "visits"]
    residents = (placed.withColumn("cell", F.col("home")).join(homes, ["label", "cell"])
                 .join(crowds, ["label", "cell"]).withColumn("block", own)
                 .withColumn("crowd", each("crowds")).select(*keys, *facts))
    visitors = (guests.join(crowds, ["label", "cell"]).withColumn("crowd", ask)
                .withColumn("block", each("blocks"))
                .select(*[F.col(c).alias(c) for c in (*keys, *facts)]))

    def compare(home: pa.Table, guests: pa.Table) -> pa.Table:
        if not home.num_rows or not guests.num_rows:
            return pa.table({c: pa.array([], pa.int64()) for c in ("id", "links", "root")})
        return _compare(home, guests, cosine)

    met = residents.groupBy(*keys).cogroup(visitors.groupBy(*keys)).applyInArrow(
        compare, "id long, links long, root long").checkpoint()
    groups = connected_components(met.select(F.col("id").alias("a"), F.col("root").alias("b")))
    known = (folded.select("label", "embedding", "first", "copies")
             .join(met.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links")),
                   "first", "left")
             .join(groups.withColumnRenamed("id", "first"), "first", "left"))
    linked = rows.where(sound).join(known, ["label", "embedding"]).select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"))
    alone = rows.where(~F.coalesce(sound, F.lit(False))).select(
        "vec_id", unlinked, F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
