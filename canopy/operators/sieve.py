"""Sieving a large frame by the keys of a smaller one before the two are joined.

The keys are hashed into blocks of bits, about two bytes for each key. Rows whose bits are not
all set have none of the keys; they need not be moved for the join. About one row in seventy
passes by chance, so what passes must still be joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 64                   # of 64 bits, in one block
KEYS_PER_BLOCK = 256
#: Limits the blocks to 32 MB. With more keys than fit, more rows pass by chance.
MOST_BLOCKS = 1 << 16
PASSES = "__passes"


def _bits(columns: Sequence[Column], blocks: int) -> tuple[Column, list[Column]]:
    """The block of a key and its two bits, as numbers below 4096."""
    key = F.xxhash64(*columns)
    return (F.pmod(key, F.lit(blocks)).alias("__block"),
            [F.shiftrightunsigned(key, at).bitwiseAND(F.lit(4095)) for at in (40, 52)])


def mark_passing(rows: DataFrame, keys: DataFrame, key: Sequence[str], n_keys: int) -> DataFrame:
    """``rows`` with a column that is false only where none of ``keys`` equals the row's key."""
    blocks = min(MOST_BLOCKS, n_keys // KEYS_PER_BLOCK + 1)
    block, bits = _bits([F.col(k) for k in key], blocks)
    words = (keys.select(block, F.explode(F.array(*[b.cast("int") for b in bits])).alias("bit"))
             .groupBy("__block", F.shiftright("bit", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, bit % 64)")).alias("bits")))
    sieve = words.groupBy("__block").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("set")).select(
        "__block", F.transform(F.sequence(F.lit(0), F.lit(WORDS - 1)), lambda word: F.coalesce(
            F.try_element_at("set", word), F.lit(0).cast("long"))).alias("__words"))
    same_types = [F.col(k).cast(keys.schema[k].dataType) for k in key]
    block, bits = _bits(same_types, blocks)
    is_set = [F.getbit(F.get("__words", F.shiftright(bit, 6).cast("int")),
                       bit.bitwiseAND(F.lit(63)).cast("int")) == 1 for bit in bits]
    return (rows.withColumn("__block", block).join(F.broadcast(sieve), "__block", "left")
            .withColumn(PASSES, F.coalesce(is_set[0] & is_set[1], F.lit(False)))
            .drop("__block", "__words"))
