"""Blocks of documents that ask for facts about the whole corpus and get answers back.

Several text operators follow one course: each block of documents condenses its
texts into distinct items, the items of all blocks meet by hash, and the answers
return to the blocks that asked. Items cross the network as compressed arrays, one
row for each block and part, rather than one row for each occurrence, and the texts
themselves are moved to their block once.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Documents of a block, and bytes of their texts, on average at most.
DOCS_PER_BLOCK, BYTES_PER_BLOCK = 4096, 32 << 20
LEVEL = 6
BLOCK_SCHEMA = "block int, doc_id long, text binary"


def pack(**columns) -> bytes:
    """Arrays of equal length as one compressed Arrow stream."""
    batch = pa.RecordBatch.from_pydict(columns)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema,
                           options=pa.ipc.IpcWriteOptions(
                               compression=pa.Codec("zstd", compression_level=LEVEL))) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack(blob: bytes) -> pa.Table:
    return pa.ipc.open_stream(blob).read_all()


def block_count(docs: DataFrame) -> int:
    """How many blocks the table needs."""
    rows, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    return max(1, math.ceil(rows / DOCS_PER_BLOCK), math.ceil(size / BYTES_PER_BLOCK))


def into_blocks(docs: DataFrame, blocks: int) -> DataFrame:
    """(block, doc_id, text): the UTF-8 texts, compressed, with NULL as the empty text."""

    def compress(batches):
        for batch in batches:
            packed = [pack_text(t.as_py()) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(packed, pa.binary())],
                ["block", "doc_id", "text"])

    return docs.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    ).mapInArrow(compress, BLOCK_SCHEMA)


def pack_text(text: bytes) -> bytes:
    return len(text).to_bytes(4, "little") + pa.Codec("zstd", compression_level=LEVEL).compress(
        text, asbytes=True)


def unpack_text(blob: bytes) -> bytes:
    return pa.decompress(blob[4:], int.from_bytes(blob[:4], "little"), codec="zstd", asbytes=True)


def texts_of(table: pa.Table) -> tuple[list[int | None], list[bytes]]:
    """Ids and texts of a block in ascending order, so that each visit sees the same order."""
    rows = sorted((i is not None, i or 0, unpack_text(t))
                  for i, t in zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    return [i if known else None for known, i, _ in rows], [t for *_, t in rows]
