"""Token-id files: tokenised documents as Parquet lists, in document order.

Each file holds one range of document ids, sorted, with a list column of ids and
small metadata columns. Ids are dictionary-encoded where that is smaller and
delta-encoded otherwise, row groups and pages are kept small, and each column has a
page index, so a reader fetches the counts alone, or the ids of few documents,
without reading the rest.

Defined cases: NULL and empty texts hold the end id only; rows with equal ids stay
next to each other; an empty table gives no rows.
"""

from __future__ import annotations

import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm.words import BARE_WORD, WHOLE_WORD
from canopy.session import checkpoint_root

END_ID = 2
#: Words that a worker process remembers before it starts afresh.
KNOWN_WORDS = 1_000_000
LAYOUT = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
}


class WordIds(dict):
    """Ids of each word as little-endian 32-bit bytes, encoded when the word is first met."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.coder = Tokenizer.from_str(vocabulary)

    def __missing__(self, word: str) -> bytes:
        found = self[word] = np.array(
            self.coder.encode(word, add_special_tokens=False).ids, "<i4").tobytes()
        return found


def write_tokens(docs: DataFrame, vocabulary_path: str, folder: str, parts: int,
                 end_id: int = END_ID) -> None:
    """Write (part, doc_id, start_in_part, n_tokens, ids) in ascending order of doc_id."""
    with open(vocabulary_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast({"vocabulary": file.read()})
    end = np.array([end_id], "<i4").tobytes()

    def tokenise(batches):
        # Broadcast values outlive a task, so a worker process encodes a word for all its tasks.
        if "known" not in shared.value:
            shared.value["known"] = WordIds(shared.value["vocabulary"])
        known, start = shared.value["known"], 0
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                words = [(WHOLE_WORD if "<|" in t else BARE_WORD).findall(t)
                         for t in batch.column(2).to_pylist()]
                if len(known) > KNOWN_WORDS:
                    known.clear()
                found = [b"".join(map(known.__getitem__, ws)) + end for ws in words]
                counts = np.array([len(f) // 4 for f in found], np.int64)
                ends = np.cumsum(counts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(start + ends - counts),
                     pa.array(counts), pa.ListArray.from_arrays(
                         pa.array(np.concatenate([[0], ends]).astype(np.int32)),
                         pa.array(np.frombuffer(b"".join(found), "<i4")))],
                    ["part", "doc_id", "start_in_part", "n_tokens", "ids"])
                start += int(ends[-1])

    (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
     .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
     .select(F.spark_partition_id().alias("part"), F.col("doc_id").cast("long"), "text")
     .mapInArrow(tokenise, "part int, doc_id long, start_in_part long, n_tokens long, "
                           "ids array<int>")
     .write.options(**LAYOUT).parquet(folder))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids); `start` counts the ids of all documents before.

    Only one count per file reaches the driver.
    """
    stored = spark.read.parquet(folder)
    sizes = dict(stored.groupBy("part").agg(F.sum("n_tokens")).collect())
    before = np.cumsum([0] + [sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)]).tolist()
    return stored.select(
        "doc_id", (F.get(F.array(*map(F.lit, before)), F.col("part")) + F.col("start_in_part"))
        .cast("long").alias("start"), "n_tokens", "ids")


def add_crc32(tokens: DataFrame) -> DataFrame:
    """Replace `ids` by `ids_crc32`, the checksum of the ids as little-endian 32-bit integers."""

    def sums(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([zlib.crc32(np.ascontiguousarray(
                    ids.values.to_numpy(), "<i4")) for ids in batch.column(3)], pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "n_tokens", "ids").mapInArrow(
        sums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def store_and_check(docs: DataFrame, vocabulary_path: str, parts: int) -> DataFrame:
    """Write the token files into the shared folder and describe each document from them."""
    spark = docs.sparkSession
    folder = f"{checkpoint_root(spark)}/tokens-{uuid.uuid4().hex}"
    write_tokens(docs, vocabulary_path, folder, parts)
    return add_crc32(read_tokens(spark, folder))
