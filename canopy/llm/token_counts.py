"""Token counts of documents of any size under a BPE vocabulary with byte fallback.

Short texts are encoded whole. A huge text is cut into parts that overlap, the parts are
encoded by different tasks, and neighbours are spliced at a token that both have at the
same place in the overlap. Such a token proves the splice: BPE merges the best pair first,
so a row of tokens is the encoding of its text exactly if every two neighbouring tokens
encode to themselves, and each pair left and right of the common token already stands in
the encoding of one part. Texts whose parts have no common token are done again with parts
and overlaps eight times as long, at last as a single part.

Defined cases: NULL and empty texts have no bytes and no tokens; repeated rows are counted
each; names of special tokens are ordinary text; extra columns are ignored.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.llm.hashing import in_slices
from canopy.session import checkpoint_root

#: Code points of a part, and how far it reaches into each neighbour.
PART, OVERLAP, WIDEN = 1 << 14, 256, 8
TOKEN_LIMIT = 4096
BLANK = "▁"


class Coder:
    """The vocabulary and the length in bytes of each piece, blanks written as U+2581."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.encode = (coder := SentencePieceProcessor(model_proto=model)).encode
        self.lengths = np.array([1 if coder.is_byte(i) else len(coder.id_to_piece(i).encode())
                                 for i in range(coder.get_piece_size())], np.int64)

    def places(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a text and the place where each token ends, counted in bytes."""
        ids = np.array(self.encode(text), np.int64)
        ends = np.cumsum(self.lengths[ids]) - len(BLANK.encode())
        if ends[-1] != stored_length(text):
            raise ValueError("the vocabulary changes the text, so its tokens have no place in it")
        return ids, ends


def stored_length(text: str) -> int:
    return len(text.replace(" ", BLANK).encode())


def _count_whole(docs: DataFrame, model) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of texts that are encoded in one piece."""

    def count(batches):
        encode = Coder(model.value).encode
        for batch in batches:
            counts = [len(ids) for texts in in_slices(batch.column(2).to_pylist())
                      for ids in encode([t.decode() for t in texts], num_threads=1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(counts, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    return docs.select("doc_id", "n_bytes", F.col("text").cast("binary")).mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long")


def _cut(docs: DataFrame, size: int, overlap: int) -> DataFrame:
    """One row for each part of each text: `part`, `reach` and `piece`.

    `reach` is the number of code points that the part shares with the next one, 0 for the last.
    """
    def piece(part: Column) -> Column:
        start = F.greatest(part * size - overlap, F.lit(0))
        end = F.least((part + 1) * size + overlap, F.col("n_chars"))
        more = (part + 1) * size < F.col("n_chars")
        return F.struct(part.alias("part"),
                        F.when(more, end - (part + 1) * size + overlap).otherwise(0).alias("reach"),
                        F.substring("text", start + 1, end - start).alias("piece"))

    last = F.floor((F.col("n_chars") - 1) / size).cast("int")
    return (docs.withColumn("row", F.monotonically_increasing_id())
            .select("row", "doc_id", "n_bytes", "digest",
                    F.inline(F.transform(F.sequence(F.lit(0), last), piece))))


def _encode_parts(parts: DataFrame, model, overlap: int) -> DataFrame:
    """Count the tokens of each part and list those of its two overlaps as (place, id) keys."""

    def encode(batches):
        coder = Coder(model.value)
        for batch in batches:
            counts, heads, tails = [], [], []
            for part, reach, text in zip(*(batch.column(i).to_pylist() for i in (4, 5, 6))):
                ids, ends = coder.places(text)
                keys = ends * len(coder.lengths) + ids
                shared = stored_length(text[:2 * overlap]) if part else 0
                heads.append(keys[:np.searchsorted(ends, shared, "right")])
                before = stored_length(text[:len(text) - reach])
                tails.append(keys[np.searchsorted(ends, before, "right"):]
                             - before * len(coder.lengths))
                counts.append(len(ids))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(counts, pa.int64()),
                 pa.array(heads, pa.list_(pa.int64())), pa.array(tails, pa.list_(pa.int64()))],
                ["row", "doc_id", "n_bytes", "digest", "part", "n", "head", "tail"])

    return parts.mapInArrow(encode, "row long, doc_id long, n_bytes long, digest long, part int, "
                                    "n long, head array<long>, tail array<long>")


def _splice(encoded: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, digest, n_tokens); n_tokens is NULL if two parts share no token."""
    following = Window.partitionBy("row").orderBy("part")
    common = F.get(F.array_intersect("tail", "next"), F.lit(0))
    beyond = F.size("tail") - F.array_position("tail", common)
    repeated = F.array_position("next", common)
    seams = encoded.withColumn("next", F.lead("head").over(following)).select(
        "row", "doc_id", "n_bytes", "digest",
        F.when(F.col("next").isNull(), F.col("n")).otherwise(
            F.col("n") - beyond - repeated).alias("n"))
    return seams.groupBy("row", "doc_id", "n_bytes", "digest").agg(
        F.when(F.count("n") == F.count("*"), F.sum("n")).alias("n_tokens")).drop("row")


def _count_in_parts(docs: DataFrame, model, size: int, overlap: int) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of texts longer than a part."""
    checkpoint_root(docs.sparkSession)
    docs = docs.withColumn("digest", F.xxhash64("text"))
    done, waiting = [], docs
    while True:
        parts = _cut(waiting, size, overlap).repartition("row", "part")
        found = _splice(_encode_parts(parts, model, overlap)).checkpoint()
        done.append(found.where("n_tokens is not null").drop("digest"))
        failed = found.where("n_tokens is null").select(
            F.col("doc_id").alias("id"), F.col("digest").alias("same")).distinct()
        if failed.isEmpty():
            return reduce(DataFrame.unionByName, done)
        waiting = docs.join(failed, F.col("doc_id").eqNullSafe(F.col("id"))
                            & (F.col("digest") == F.col("same")), "left_semi")
        size, overlap = size * WIDEN, overlap * WIDEN


def count_tokens(docs: DataFrame, model_path: str, limit: int = TOKEN_LIMIT, size: int = PART,
                 overlap: int = OVERLAP) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of each text.

    `size` must be at least twice `overlap`, both in code points.
    """
    if size < 2 * overlap:
        raise ValueError("parts must be at least twice as long as their overlap")
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "text",
                         F.length("text").alias("n_chars"))
    counted = _count_whole(texts.where(F.col("n_chars") <= size), model).unionByName(
        _count_in_parts(texts.where(F.col("n_chars") > size), model, size, overlap))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
