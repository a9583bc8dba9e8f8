"""Byte-level BPE over a corpus: every distinct word is encoded once.

Texts are cut into words with their leading white space. Each block of documents
sends its distinct words to the parts of a global shuffle; a part encodes each word
it receives once, however many blocks ask for it, and sends the ids back; the block
puts them together by position. Decoding looks up the bytes of each id in the
vocabulary. A frequent word costs one row element per block, so no key is hot.

Defined cases: NULL and empty texts have no ids and decode to no bytes; rows that
repeat are encoded as often as they occur; special tokens are ordinary text.
"""

from __future__ import annotations

import base64
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from canopy.llm.blocks import block_count, into_blocks, pack, texts_of, unpack
from canopy.llm.hashing import give_back, tidily
from canopy.llm.words import SPACED_WORD

#: The published split pattern of the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Documents that are decoded together.
ROWS_AT_ONCE = 1024


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary file: base64 token and rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _words_by_part(texts: list[bytes], parts: int) -> list[list[str]]:
    """The distinct words of all texts, dealt to parts and sorted there."""
    dealt: list[list[str]] = [[] for _ in range(parts)]
    for word in dict.fromkeys(w for t in texts for w in SPACED_WORD.findall(t.decode())):
        dealt[zlib.crc32(word.encode()) % parts].append(word)
    return [sorted(words) for words in dealt]


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """(doc_id, ids): the token ids of each text."""
    parts = block_count(docs)
    blocks = into_blocks(docs, parts)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def ask(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        dealt = _words_by_part(texts_of(table)[1], parts)
        asked = [(i, pack(word=pa.array(ws, pa.string()))) for i, ws in enumerate(dealt) if ws]
        return pa.table({"block": pa.array([key[0].as_py()] * len(asked), pa.int32()),
                         "part": pa.array([i for i, _ in asked], pa.int32()),
                         "words": pa.array([blob for _, blob in asked], pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        import tiktoken

        coder = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=shared.value,
                                  special_tokens={})
        known: dict[str, list[int]] = {}
        small = np.uint16 if max(shared.value.values()) < 1 << 16 else np.int32
        sizes, replies = [], []
        for blob in table["words"]:
            words = unpack(blob.as_py())["word"].to_pylist()
            for word in words:
                if word not in known:
                    known[word] = coder.encode_ordinary(word)
            sizes.append(pack(n=np.array([len(known[w]) for w in words], np.int32)))
            replies.append(pack(ids=np.array([i for w in words for i in known[w]], small)))
        return pa.table({"block": table["block"], "part": table["part"],
                         "sizes": pa.array(sizes, pa.binary()),
                         "ids": pa.array(replies, pa.binary())})

    def assemble(docs_of: pa.Table, replies: pa.Table) -> pa.Table:
        doc_ids, texts = texts_of(docs_of)
        dealt = _words_by_part(texts, parts)
        known: dict[str, bytes] = {}
        for part, sizes, ids in zip(*(replies[c].to_pylist() for c in ("part", "sizes", "ids"))):
            ends = np.r_[0, np.cumsum(unpack(sizes)["n"].to_numpy()) * 4].tolist()
            raw = unpack(ids)["ids"].to_numpy().astype(np.int32).tobytes()
            known.update(zip(dealt[part], (raw[a:b] for a, b in zip(ends, ends[1:]))))
        found = [b"".join(map(known.__getitem__, SPACED_WORD.findall(t.decode()))) for t in texts]
        offsets = np.cumsum([0] + [len(f) // 4 for f in found]).astype(np.int32)
        return pa.table({"doc_id": pa.array(doc_ids, pa.int64()),
                         "ids": pa.ListArray.from_arrays(
                             pa.array(offsets), pa.array(np.frombuffer(b"".join(found), np.int32)))})

    replies = (blocks.groupBy("block").applyInArrow(
        lambda key, table: tidily(ask, key, table), "block int, part int, words binary")
               .groupBy("part").applyInArrow(
        lambda table: tidily(answer, table), "block int, part int, sizes binary, ids binary"))
    return blocks.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(
        lambda docs_of, answers: tidily(assemble, docs_of, answers), "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add `decoded`, the bytes that the ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast({i: token for token, i in ranks.items()})
    at = encoded.columns.index("ids")

    def look_up(batches):
        token = shared.value.__getitem__
        for batch in (whole.slice(row, ROWS_AT_ONCE) for whole in batches
                      for row in range(0, whole.num_rows, ROWS_AT_ONCE)):
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([b"".join(map(token, ids.values.to_numpy().tolist()))
                                           for ids in batch.column(at)], pa.binary())],
                [*batch.schema.names, "decoded"])
        give_back()

    schema = StructType([*encoded.schema.fields, StructField("decoded", BinaryType())])
    return encoded.mapInArrow(look_up, schema)


def encode_and_decode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Round trip of every document, condensed to counts and digests."""
    ranks = read_ranks(ranks_path)
    both = decode(encode(docs, ranks), ranks)
    return both.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
