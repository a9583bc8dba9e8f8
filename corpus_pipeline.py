"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes the session, the documents that the stage before has kept, and the folder
of the source tables. All stages but the last return the columns of `documents`. `run` writes
the documents of each stage to the shared folder and reads them again, so a lost executor
costs no more than the stage it worked on.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm import byte_bpe, languages, mixing, near_copies, passages
from canopy.session import checkpoint_root

#: A column of the stages' own, beside whatever columns the documents have.
ROW = "__row"


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with a unique number in the order of their ids, those without id last."""
    rows, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if rows == ids:
        return docs.withColumn(ROW, F.col("doc_id"))
    checkpoint_root(docs.sparkSession)
    return docs.withColumn(ROW, F.monotonically_increasing_id()).orderBy(
        F.asc_nulls_last("doc_id"), ROW).withColumn(
        ROW, F.monotonically_increasing_id()).checkpoint()


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that have a language: those whose text holds letters."""
    found = languages.identify(docs, languages.learn(docs.select("doc_id", "text", "lang")),
                               ("__language", "__score"))
    return found.where(F.col("__language") != languages.UNKNOWN).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    rows = numbered(docs)
    kept = near_copies.near_copies(rows.select(F.col(ROW).alias("doc_id"), "text")).where(
        "kept").select(F.col("doc_id").alias(ROW))
    return rows.join(kept, ROW, "left_semi").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out of each text the passages that occur earlier; what is left of a character cut
    in two goes as well. No document is dropped."""
    rows = numbered(docs)
    left = passages.remove_repeats(rows.select(F.col(ROW).alias("doc_id"), "text")).select(
        F.col("doc_id").alias(ROW), passages.as_text("kept").alias("text"))
    rest = rows.drop("text", "n_chars").join(left, ROW)
    return rest.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mixed_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents at the rates that bring each domain to its share of the tokens, and all
    without id."""
    rates = mixing.mix(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.join(rates.where("kept").select("doc_id"), "doc_id", "left_semi").select(
        *docs.columns).unionByName(docs.where("doc_id is null"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, n_tokens, ids, text): byte-level token ids, and the text that they decode to."""
    ranks = byte_bpe.read_ranks(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids",
        F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("language", known_language),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("mixing", mixed_to_targets),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
