"""Drawing documents that resemble a target collection, by hashed word features.

Each feature (a run of consecutive words) falls into one of a fixed number of buckets. A
bucket gains the more, the commoner it is in the target than in the corpus; a document's
weight is the sum over its features, and a random term from its id turns the highest scores
into a weighted draw without replacement.

Line breaks separate words, so texts are cut into lines and each distinct line is read for
features once, however often it occurs in the corpus. Features that run across line breaks
are counted separately for each document. Counts cover the whole corpus; one number for
each bucket reaches the driver.

Defined cases: NULL, empty and wordless texts have no features and weight 0, and still get
a score; repeated rows are scored each; rows without id share one random term; an empty
target makes rare features gain; extra columns are ignored.
"""

from __future__ import annotations

import math
import string
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.session import checkpoint_root

BUCKETS = 10_000
SEED, PERCENT, LEAST_WORDS = 2024, 10, 20
#: Words hold digits, a-z and everything beyond ASCII; A-Z are lower-cased first.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LINE_KEY = ["line_a", "line_b"]


def _words(text: Column) -> Column:
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, BETWEEN_WORDS), "")


def _bucket(feature: Column, buckets: int) -> Column:
    return (F.crc32(feature) % buckets).cast("int")


def _starts(words: Column, n: int) -> Column:
    """The places, from 1 on, where a run of `n` words can begin."""
    return F.when(F.size(words) >= n, F.sequence(F.lit(1), F.size(words) - n + 1)).otherwise(
        F.array().cast("array<int>"))


def _run_buckets(words: Column, starts: Column, n: int, buckets: int) -> Column:
    return F.transform(starts, lambda i: _bucket(F.array_join(F.slice(words, i, F.lit(n)), " "),
                                                 buckets))


def _runs(words: Column, longest: int, buckets: int) -> Column:
    """Buckets of all runs of 1 to `longest` words of an array column."""
    return F.concat(F.transform(words, lambda w: _bucket(w, buckets)),
                    *[_run_buckets(words, _starts(words, n), n, buckets)
                      for n in range(2, longest + 1)])


def _runs_across(docs: DataFrame, longest: int, buckets: int) -> DataFrame:
    """Add `across`, the buckets of the runs that hold words of more than one line."""
    def crossing(n: int) -> Column:
        return F.filter(_starts(F.col("words"), n), lambda i: F.get("line_of", i - 1)
                        != F.get("line_of", i + (n - 2)))

    by_line = F.transform("lines", _words)
    return (docs.withColumn("by_line", by_line)
            .withColumn("words", F.flatten("by_line"))
            .withColumn("line_of", F.flatten(F.transform(
                "by_line", lambda words, at: F.transform(words, lambda _: at))))
            .withColumn("across", F.concat(*[
                _run_buckets(F.col("words"), crossing(n), n, buckets)
                for n in range(2, longest + 1)]))
            .drop("by_line", "words", "line_of"))


def _with_key(df: DataFrame) -> DataFrame:
    """Two independent 64-bit hashes stand for a line."""
    return df.withColumns({"line_a": F.xxhash64("line"), "line_b": F.xxhash64(F.lit(1), "line")})


def _by_line(docs: DataFrame) -> DataFrame:
    """The texts as arrays of lines that hold words; a text without any has one empty line."""
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"),
                     lambda line: line.rlike("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]"))
    return docs.withColumn("lines", F.when(F.size(lines) > 0, lines).otherwise(F.array(F.lit(""))))


def _distinct_lines(docs: DataFrame, longest: int, buckets: int) -> DataFrame:
    """Each distinct line's key, number of occurrences, words and feature buckets."""
    lines = docs.select(F.explode("lines").alias("line")).groupBy("line").agg(
        F.count("*").alias("occurrences"))
    lines = _with_key(lines).withColumn("words", _words(F.col("line")))
    return lines.select(*LINE_KEY, "occurrences", F.size("words").alias("n_words"),
                        _runs(F.col("words"), longest, buckets).alias("features"))


def _totals(parts: Sequence[DataFrame], buckets: int) -> list[int]:
    """How often each bucket occurs, from frames with `features` and `occurrences`."""
    totals = [0] * buckets
    for part in parts:
        for bucket, n in part.select("occurrences", F.explode("features").alias("bucket")).groupBy(
                "bucket").agg(F.sum("occurrences")).collect():
            totals[bucket] += n
    return totals


def bucket_gains(corpus: Sequence[int], target: Sequence[int]) -> list[int]:
    """Thousandths of the log ratio of smoothed frequencies, rounded down."""
    s_all, t_all, n = sum(corpus), sum(target), len(corpus)
    return [math.floor(1000 * math.log((t + 1) * (s_all + n) / ((s + 1) * (t_all + n))))
            for s, t in zip(corpus, target)]


def _constant(values: Sequence[int]) -> Column:
    """A long constant array; as text it is one expression, which is evaluated once."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _weight(features: str, gains: Column) -> Column:
    return F.aggregate(F.transform(features, lambda b: F.get(gains, b)),
                       F.lit(0).cast("bigint"), lambda total, gain: total + gain)


def weigh(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of each text of `docs` against those of `target`."""
    folder = f"{checkpoint_root(docs.sparkSession)}/lines-{uuid.uuid4().hex}"
    docs = _by_line(docs.select("doc_id", "text"))
    _distinct_lines(docs, longest, buckets).write.parquet(f"{folder}/corpus")
    lines = docs.sparkSession.read.parquet(f"{folder}/corpus")
    wanted = _by_line(target.select("text"))
    corpus, aims = [lines], [_distinct_lines(wanted, longest, buckets)]
    if longest > 1:
        docs = _runs_across(docs, longest, buckets)
        for frame, found in ((docs, corpus), (_runs_across(wanted, longest, buckets), aims)):
            found.append(frame.select(F.lit(1).alias("occurrences"),
                                      F.col("across").alias("features")))
    gains = _constant(bucket_gains(_totals(corpus, buckets), _totals(aims, buckets)))

    own = [F.size("across"), _weight("across", gains)] if longest > 1 else [F.lit(0), F.lit(0)]
    occurring = _with_key(docs.withColumn("row", F.monotonically_increasing_id()).select(
        "row", "doc_id", own[0].alias("n_across"), own[1].alias("across_weight"), F.explode("lines").alias("line")))
    weights = lines.select(*LINE_KEY, "n_words", F.size("features").alias("n_features"),
                           _weight("features", gains).alias("weight"))
    return (occurring.drop("line").join(weights, LINE_KEY)
            .groupBy("row", "doc_id", "n_across", "across_weight")
            .agg(*[F.sum(c).alias(c) for c in ("n_words", "n_features", "weight")])
            .select("doc_id", "n_words", (F.col("n_features") + F.col("n_across")).alias("n_features"),
                    (F.col("weight") + F.col("across_weight")).alias("weight")))


def draw(weighed: DataFrame, parts: int, percent: int = PERCENT, least_words: int = LEAST_WORDS,
         seed: int = SEED) -> DataFrame:
    """Add `score` and `rank`: the place of each drawn document, NULL for all others.

    Rows are dealt to `parts` ranges of scores and ranked there; only the size of each range
    reaches the driver.
    """
    checkpoint_root(weighed.sparkSession)
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    luck = F.floor(-1000 * F.ln(-F.ln((chance + 0.5) / 4294967296.0)))
    order = [F.desc("eligible"), F.desc("score"), F.asc_nulls_last("doc_id")]
    scored = (weighed.withColumn("score", F.col("weight") + luck)
              .withColumn("eligible", F.col("n_words") >= least_words)
              .repartitionByRange(parts, *order)
              .withColumn("range", F.spark_partition_id()).checkpoint())
    sizes = dict(scored.where("eligible").groupBy("range").count().collect())
    before = [sum(n for r, n in sizes.items() if r < i) for i in range(max(sizes, default=0) + 1)]
    taken = percent * sum(sizes.values()) // 100
    place = F.get(_constant(before), F.col("range")) + F.row_number().over(
        Window.partitionBy("range").orderBy(*order))
    return scored.withColumn("place", place).select(
        *weighed.columns, "score",
        F.when(F.col("eligible") & (F.col("place") <= taken), F.col("place")).alias("rank"))
