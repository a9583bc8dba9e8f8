"""Removal of passages that occur earlier in the corpus, exact to the byte.

A byte goes if a string of 100 bytes around it also starts earlier: in a document with a
smaller id, or further ahead in the same one. The work has two steps.

First, each string of 100 bytes is led by the smallest hash among its 64-byte pieces, its
anchor. Equal strings have equal anchors, so neighbouring strings under one anchor travel
as a single record with a hash of all their bytes. A record seen before is removed whole,
and one whose anchor is met nowhere else stays; most text is settled so.

What is left are records that share an anchor but not all bytes, such as the edges of a
copied passage. Their texts are gathered by anchor, with a short mark in place of the anchor
itself; where an anchor has more of them than one task should hold, its strings are dealt out
one by one, so that only equal ones must meet. The texts are sorted in shards and turned into
Burrows-Wheeler transforms. These are merged by interleave refinement: each pass orders all
suffixes by two bytes more, moving only shard numbers, and marks where neighbours begin to
differ. After the passes that a whole string takes, each run without such a mark is a repeated
string.

Defined cases: NULL and empty texts, and those under 100 bytes, lose nothing; a removal may
cut a character in two, so the rest is returned as bytes; of equal ids either may count as
the earlier one.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.llm.blocks import block_count, into_blocks, pack, texts_of, unpack
from canopy.llm.hashing import Substrings, in_slices, mix, tidily

LENGTH, PIECE = 100, 64
PLACE = np.uint64((1 << 30) - 1)
SHARD = 4096
#: Bytes that UTF-8 never uses: the end of a text, and the digits of the marks of anchors.
END, DIGITS, MARK = b"\xff", bytes([0xC0, 0xC1, *range(0xF5, 0xFF)]), 6
KEEP, REMOVE, COMPARE, SPREAD = 0, 1, 2, 3
#: Records that a block sends for one anchor, and that one task compares under one, at most.
#: Beyond the first one record speaks for all, beyond the second their strings are dealt out.
FEW, CROWD = 64, 1 << 15


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value in each window."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[: len(values) - width + done], values[width - done:])


def records(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Runs of string starts under one anchor: text, start, count, anchor and content hash."""
    lengths = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(lengths)
    data = np.frombuffer(b"".join(texts), np.uint8)
    n = len(data) - LENGTH + 1
    if n < 1:
        return {k: np.zeros(0, t) for k, t in (("text", np.int64), ("start", np.int64), (
            "count", np.int64), ("lead", np.int64), ("anchor", np.uint64), ("content", np.uint64))}
    substrings = Substrings(data)
    pieces = substrings.all_of(PIECE)
    at = np.arange(len(pieces), dtype=np.uint64)
    lead = (_smallest((pieces & ~PLACE) | at, LENGTH - PIECE + 1)
            & PLACE).astype(np.int64)
    inside = np.ones(n, bool)
    for end in ends[:-1]:
        inside[max(0, end - LENGTH + 1): end] = False
    first = np.r_[0, np.flatnonzero((lead[1:] != lead[:-1]) | (inside[1:] != inside[:-1])) + 1]
    count = np.diff(np.r_[first, n])
    first, count = first[inside[first]], count[inside[first]]
    text = np.searchsorted(ends, first, side="right")
    return {"text": text, "start": first - (ends - lengths)[text], "count": count,
            "lead": lead[first] - first, "anchor": mix(pieces[lead[first]]),
            "content": substrings.hash(first, first + count + LENGTH - 1)}


def one_by_one(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each single string of the records: its record, and its place there."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


@dataclass
class Pieces:
    """Parts of records whose strings are compared: the record, the first string's place in it
    and the number of strings. `dealt` tells which go to which part, `again` which are single
    strings that the block has earlier."""

    record: np.ndarray
    offset: np.ndarray
    count: np.ndarray
    dealt: list[np.ndarray]
    again: np.ndarray


class Block:
    """The records of a block of documents, in the order of their ids."""

    def __init__(self, table: pa.Table, parts: int, few: int):
        self.parts = parts
        self.ids, self.texts = texts_of(table)
        found, before = [], 0
        for texts in in_slices(self.texts):
            found.append(records(texts))
            found[-1]["text"] = found[-1]["text"] + before
            before += len(texts)
        found = found or [records([])]
        for name in found[0]:
            setattr(self, name, np.concatenate([f[name] for f in found]))
        # Later copies inside the block are settled here; the others ask the corpus.
        asking = np.sort(np.unique(self.content, return_index=True)[1])
        _, first, group, size = np.unique(self.anchor[asking], return_index=True,
                                          return_inverse=True, return_counts=True)
        speaker = first[group]
        silent = (size[group] > few) & (speaker != np.arange(len(asking)))
        self.silent, self.speaker = asking[silent], asking[speaker[silent]]
        self.stands_for = np.ones(len(self.text), np.int32)
        self.stands_for[asking] = np.where(size[group] > few, size[group], 1)
        self.asking = self._deal(asking[~silent], self.anchor[asking[~silent]])
        self.doc = np.array([-2**63 if i is None else i for i in self.ids], np.int64)

    def verdicts(self, replies: dict[int, bytes]) -> np.ndarray:
        out = np.full(len(self.text), REMOVE, np.uint8)
        for part, blob in replies.items():
            out[self.asking[part]] = unpack(blob)["verdict"].to_numpy()
        out[self.silent] = out[self.speaker]
        return out

    def _deal(self, rows: np.ndarray, keys: np.ndarray) -> list[np.ndarray]:
        part = (keys % np.uint64(self.parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        return np.split(rows[order], np.searchsorted(part[order], np.arange(1, self.parts)))

    def pieces(self, verdicts: np.ndarray) -> Pieces:
        whole, crowd = (np.flatnonzero(verdicts == v) for v in (COMPARE, SPREAD))
        owner, offset = one_by_one(self.count[crowd])
        single = crowd[owner]
        first: dict[bytes, int] = {}
        strings = (self.texts[t][s: s + LENGTH] for t, s in zip(
            self.text[single].tolist(), (self.start[single] + offset).tolist()))
        earliest = np.array([first.setdefault(s, i) for i, s in enumerate(strings)], np.int64)
        new = earliest == np.arange(len(single))
        keys = np.r_[self.anchor[whole], np.array([zlib.crc32(s) for s in first], np.uint64)]
        sent = np.r_[np.arange(len(whole)), len(whole) + np.flatnonzero(new)]
        return Pieces(np.r_[whole, single], np.r_[np.zeros(len(whole), np.int64), offset],
                      np.r_[self.count[whole], np.ones(len(single), np.int64)],
                      self._deal(sent, keys), len(whole) + np.flatnonzero(~new))


def judge(table: pa.Table, crowd: int) -> list[np.ndarray]:
    """Verdicts on the records that all blocks sent to one part."""
    sent = [unpack(blob.as_py()) for blob in table["sent"]]
    anchor, content, doc, start, stands_for = (
        np.concatenate([s[c].to_numpy() for s in sent])
        for c in ("anchor", "content", "doc", "start", "stands_for"))
    order = np.lexsort((start, doc, content))
    later = np.r_[False, content[order][1:] == content[order][:-1]]
    verdict = np.full(len(order), REMOVE, np.uint8)
    unsettled = order[~later | (stands_for[order] > 1)]
    _, group = np.unique(anchor[unsettled], return_inverse=True)
    size = np.bincount(group, weights=stands_for[unsettled])[group]
    verdict[unsettled] = np.where(size > crowd, SPREAD, np.where(size > 1, COMPARE, KEEP))
    return np.split(verdict, np.cumsum([s.num_rows for s in sent])[:-1])


def _sorted_rotations(codes: np.ndarray, length: int) -> np.ndarray:
    """Order of all rotations of a shard by at least their first `length` bytes."""
    rank, step = codes.astype(np.int64), 1
    while step < 4:
        rank, step = (rank << 8 * step) | np.roll(rank, -step), 2 * step
    order = np.argsort(rank, kind="stable")
    while step < length:
        number = np.empty(len(codes), np.int64)
        number[order] = np.r_[0, np.cumsum(rank[order][1:] != rank[order][:-1])]
        if number[order[-1]] == len(codes) - 1:
            break
        rank, step = (number << 32) | np.roll(number, -step), 2 * step
        order = np.argsort(rank, kind="stable")
    return order


def equal_strings(pieces: list[bytes], length: int) -> np.ndarray:
    """A number for each position of the pieces, one end mark after each piece included:
    equal where the next `length` bytes, an even number, are equal."""
    transforms, places, before = [], [], 0
    for at in range(0, len(pieces), SHARD):
        codes = np.frombuffer(END.join(pieces[at: at + SHARD]) + END, np.uint8)
        order = _sorted_rotations(codes, length)
        transforms.append(codes[order - 2].astype(np.uint16) << 8 | codes[order - 1])
        places.append(order + before)
        before += len(codes)
    shard = np.repeat(np.arange(len(places), dtype=np.uint8 if len(places) < 256 else np.uint16),
                      [len(p) for p in places])
    transform, place = np.concatenate(transforms), np.concatenate(places)
    group = np.zeros(len(shard), np.int32)
    before_two = np.empty_like(transform)
    for _ in range(length // 2):
        before_two[np.argsort(shard, kind="stable")] = transform
        order = np.argsort(before_two, kind="stable")
        two, group, shard = before_two[order], group[order], shard[order]
        new = np.empty(len(order), np.int32)
        new[0] = 0
        np.cumsum((two[1:] != two[:-1]) | (group[1:] != group[:-1]), out=new[1:])
        group = new
    out = np.empty(len(shard), np.int32)
    out[place] = group[np.argsort(shard, kind="stable")]
    return out


def compare(table: pa.Table) -> list[np.ndarray]:
    """For each block's pieces in turn, whether the string at each start occurred earlier."""
    sent = pa.concat_tables([unpack(blob.as_py()) for blob in table["sent"]])
    anchor, doc, start, count = (sent[c].to_numpy() for c in ("anchor", "doc", "start", "count"))
    marks, mark = np.unique(anchor, return_inverse=True)
    digits = np.frombuffer(DIGITS, np.uint8)[
        np.arange(len(marks))[:, None] // len(DIGITS) ** np.arange(MARK) % len(DIGITS)].tobytes()
    pieces = [left + digits[m * MARK: (m + 1) * MARK] + right for left, m, right in zip(
        sent["left"].to_pylist(), mark.tolist(), sent["right"].to_pylist())]
    group = equal_strings(pieces, LENGTH - PIECE + MARK)
    sizes = np.array([len(p) + 1 for p in pieces])
    owner, offset = one_by_one(count)
    group = group[(np.cumsum(sizes) - sizes)[owner] + offset]
    order = np.lexsort((start[owner] + offset, doc[owner], group))
    later = np.zeros(len(order), bool)
    later[order[1:]] = group[order][1:] == group[order][:-1]
    rows = np.cumsum([unpack(blob.as_py()).num_rows for blob in table["sent"]])
    return np.split(later, np.cumsum(count)[rows - 1][:-1])


def remove_repeats(docs: DataFrame, few: int = FEW, crowd: int = CROWD) -> DataFrame:
    """(doc_id, n_bytes, kept, removed): the bytes left, and the spans taken out of each text."""
    parts = block_count(docs)
    blocks = into_blocks(docs, parts)
    sent, replied = "block int, part int, sent binary", "block int, part int, kind int, reply binary"

    def letters(key: tuple[pa.Scalar, ...], rows: list[np.ndarray], write) -> pa.Table:
        used = [p for p, r in enumerate(rows) if len(r)]
        return pa.table({"block": pa.array([key[0].as_py()] * len(used), pa.int32()),
                         "part": pa.array(used, pa.int32()),
                         "sent": pa.array([write(rows[p]) for p in used], pa.binary())})

    def replies(table: pa.Table, kind: int, found: list[np.ndarray]) -> pa.Table:
        return pa.table({"block": table["block"], "part": table["part"],
                         "kind": pa.array([kind] * table.num_rows, pa.int32()),
                         "reply": pa.array([pack(verdict=pa.array(f)) for f in found],
                                           pa.binary())})

    def received(table: pa.Table, kind: int) -> dict[int, bytes]:
        return {p: r for p, k, r in zip(*(table[c].to_pylist() for c in ("part", "kind", "reply")))
                if k == kind}

    def ask(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        b = Block(table, parts, few)
        return letters(key, b.asking, lambda rows: pack(
            anchor=pa.array((b.anchor[rows] >> np.uint64(32)).astype(np.uint32)),
            content=pa.array(b.content[rows]), doc=pa.array(b.doc[b.text[rows]]),
            start=pa.array(b.start[rows].astype(np.int32)),
            stands_for=pa.array(b.stands_for[rows])))

    def ask_again(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        b = Block(table, parts, few)
        pieces = b.pieces(b.verdicts(received(answers, 1)))

        def write(chosen: np.ndarray) -> bytes:
            record, count = pieces.record[chosen], pieces.count[chosen]
            start = b.start[record] + pieces.offset[chosen]
            lead = b.start[record] + b.lead[record]
            texts = [b.texts[t] for t in b.text[record].tolist()]
            return pack(
                left=pa.array([t[s: m] for t, s, m in zip(texts, start, lead)], pa.binary()),
                right=pa.array([t[m + PIECE: e] for t, m, e in zip(
                    texts, lead, start + count + LENGTH - 1)], pa.binary()),
                anchor=pa.array(b.anchor[record]), doc=pa.array(b.doc[b.text[record]]),
                start=pa.array(start.astype(np.int32)), count=pa.array(count))

        return letters(key, pieces.dealt, write)

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        b = Block(table, parts, few)
        verdicts = b.verdicts(received(answers, 1))
        gone, pieces = np.flatnonzero(verdicts == REMOVE), b.pieces(verdicts)
        text, start, count = ([x[gone]] for x in (b.text, b.start, b.count))

        def remove(piece: np.ndarray, offset: np.ndarray | int = 0) -> None:
            text.append(b.text[pieces.record[piece]])
            start.append(b.start[pieces.record[piece]] + pieces.offset[piece] + offset)
            count.append(np.ones(len(piece), np.int64))

        remove(pieces.again)
        for part, blob in received(answers, 2).items():
            sent = pieces.dealt[part]
            owner, offset = one_by_one(pieces.count[sent])
            later = unpack(blob)["verdict"].to_numpy(zero_copy_only=False)
            remove(sent[owner[later]], offset[later])
        text, start, count = map(np.concatenate, (text, start, count))
        order = np.argsort(text, kind="stable")
        bounds = np.searchsorted(text[order], np.arange(len(b.texts) + 1))
        kept, spans = [], []
        for i, whole in enumerate(b.texts):
            mine = order[bounds[i]: bounds[i + 1]]
            if not len(mine):
                kept.append(whole)
                spans.append([])
                continue
            edges = np.zeros(len(whole) + 1, np.int64)
            np.add.at(edges, start[mine], 1)
            np.add.at(edges, start[mine] + count[mine] + LENGTH - 1, -1)
            covered = np.cumsum(edges)[:-1] > 0
            kept.append(np.frombuffer(whole, np.uint8)[~covered].tobytes())
            turns = np.flatnonzero(np.diff(np.r_[False, covered, False]))
            spans.append([{"start": a, "end": e} for a, e in turns.reshape(-1, 2).tolist()])
        return pa.table({
            "doc_id": pa.array(b.ids, pa.int64()),
            "n_bytes": pa.array([len(t) for t in b.texts], pa.int64()),
            "kept": pa.array(kept, pa.binary()),
            "removed": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()),
                                                           ("end", pa.int64())])))})

    first = (blocks.groupBy("block").applyInArrow(lambda key, table: tidily(ask, key, table), sent)
             .groupBy("part").applyInArrow(
        lambda table: replies(table, 1, tidily(judge, table, crowd)), replied))
    second = (blocks.groupBy("block").cogroup(first.groupBy("block")).applyInArrow(
        lambda key, table, answers: tidily(ask_again, key, table, answers), sent)
              .groupBy("part").applyInArrow(
        lambda table: replies(table, 2, tidily(compare, table)), replied))
    return blocks.groupBy("block").cogroup(first.unionByName(second).groupBy("block")).applyInArrow(
        lambda table, answers: tidily(cut, table, answers),
        "doc_id long, n_bytes long, kept binary, removed array<struct<start:long,end:long>>")


def as_text(kept: str) -> Column:
    """The bytes left as text, without the stray bytes of characters that were cut in two.

    Replacement characters that the text had itself are written differently while the stray
    bytes, which become such characters, are taken out.
    """
    text = F.col(kept).cast("string")
    for old, new in (("\ufdd0", "\ufdd0a"), ("\ufffd", "\ufdd0b")):
        text = F.replace(text, F.lit(old), F.lit(new))
    text = F.make_valid_utf8(text)
    for old, new in (("\ufffd", ""), ("\ufdd0b", "\ufffd"), ("\ufdd0a", "\ufdd0")):
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def measure_repeats(docs: DataFrame) -> DataFrame:
    """What the removal leaves of each document, as sizes and a digest."""
    lengths = F.transform("removed", lambda s: s["end"] - s["start"])
    return remove_repeats(docs).select(
        "doc_id", "n_bytes", F.aggregate(lengths, F.lit(0).cast("long"), lambda a, x: a + x)
        .alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
