"""Questions over the text tables: each takes the session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm import (byte_bpe, fingerprints, languages, mixing, near_copies, page_text, passages,
                        quality, resampling, token_counts, token_files, vector_copies, whitening)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _parts(spark: SparkSession) -> int:
    """Ranges of rows to deal out: as many as the session's shuffles have."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint of every document, with its likeness to an edit and to its neighbour."""
    return fingerprints.fingerprint_edits(_table(spark, source_dir, "documents"), _parts(spark))


def byte_bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Byte-level token ids of every document, and the text they decode to."""
    return byte_bpe.encode_and_decode(
        _table(spark, source_dir, "documents"),
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def token_id_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every document's token ids to Parquet lists and describe them as read back."""
    return token_files.store_and_check(
        _table(spark, source_dir, "documents"),
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), _parts(spark))


def near_copy_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents whose word shingles agree to 85 percent, and keep the first of each."""
    return near_copies.near_copies(_table(spark, source_dir, "documents"))


def near_copy_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link embeddings of one label whose cosine is 0.93 or more, and keep one of each group."""
    return vector_copies.vector_copies(_table(spark, source_dir, "embeddings"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the language of every document; a quarter of them teaches nothing."""
    return languages.identify_held_out(_table(spark, source_dir, "documents"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score the quality of every document; a fifth of the labels teaches nothing."""
    return quality.score_held_out(_table(spark, source_dir, "documents"),
                                  _table(spark, source_dir, "labels"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract(_table(spark, source_dir, "pages"))


def mixing_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document to use so that each domain has its share of the tokens."""
    return mixing.mix(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove from every document the passages of 100 bytes or more that occur earlier."""
    return passages.measure_repeats(_table(spark, source_dir, "documents"))


def token_counts_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the tokens of every document and mark those over the context limit."""
    return token_counts.count_tokens(
        _table(spark, source_dir, "documents"),
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def resampled_towards_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Draw a tenth of the documents, those like the benchmark texts with the best chance."""
    drawn = resampling.draw(
        resampling.weigh(_table(spark, source_dir, "documents"),
                         _table(spark, source_dir, "benchmark")), _parts(spark))
    return drawn.select("doc_id", "n_features", "weight", "score", F.col("rank").cast("long"))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding on the eight leading components, scaled to unit variance."""
    return whitening.whiten(_table(spark, source_dir, "embeddings"))
