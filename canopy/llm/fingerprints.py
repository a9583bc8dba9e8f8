"""Threshold-scaled document fingerprints, built from Spark SQL functions only.

A text becomes the set of 64-bit hashes of its five-word shingles. The
fingerprint keeps every hash below a fixed fraction of the hash range, so its
size follows the size of the text, sketches of parts merge by set union, and a
short text can be tested for containment in a very long one. Texts with few
hashes below the threshold keep their smallest hashes up to a floor, so that a
short text is still comparable (a text with at most `floor` shingles is kept
whole).

Defined cases: a NULL text counts as empty; an empty text has an empty
fingerprint, is fully like another empty text and unlike any other; a text of
one to four words is a single shingle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORDS = 5
FRACTION = 1 / 16
FLOOR = 64
SPACES = r"[\x20\x09-\x0D]+"
LOWEST, HIGHEST = -(2**63), 2**63 - 1


def add_fingerprint(df: DataFrame, text: str, to: str, fraction: float = FRACTION,
                    floor: int = FLOOR) -> DataFrame:
    """Add the struct column `to`: sorted hashes, and the limit up to which they are complete."""
    words, hashes = f"__{to}_words", f"__{to}_hashes"
    cut = F.lit(int(LOWEST + fraction * 2**64))
    shingle_at = lambda i: F.xxhash64(*[F.get(F.col(words), i + k) for k in range(WORDS)])
    below = F.size(F.filter(F.col(hashes), lambda h: h < cut))
    return (
        df.withColumn(words, F.filter(F.split(F.coalesce(F.col(text), F.lit("")), SPACES),
                                      lambda w: w != ""))
        .withColumn(hashes, F.when(F.size(words) == 0, F.array().cast("array<long>")).otherwise(
            F.sort_array(F.array_distinct(F.transform(
                F.sequence(F.lit(0), F.greatest(F.size(words) - WORDS, F.lit(0))), shingle_at)))))
        .withColumn(to, F.slice(F.col(hashes), F.lit(1), F.greatest(below, F.lit(floor))))
        .withColumn(to, F.struct(
            F.col(to).alias("hashes"),
            F.when(F.size(to) == F.size(hashes), F.lit(HIGHEST))
            .otherwise(F.greatest(F.element_at(F.col(to), -1), cut - 1)).alias("limit")))
        .drop(words, hashes)
    )


def _shared(a: Column, b: Column) -> tuple[Column, Column, Column]:
    """Sizes of both fingerprints and of their intersection, up to the limit both know fully."""
    limit = F.least(a["limit"], b["limit"])
    left = F.filter(a["hashes"], lambda h: h <= limit)
    right = F.filter(b["hashes"], lambda h: h <= limit)
    return F.size(left), F.size(right), F.size(F.array_intersect(left, right))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard likeness of two texts from their fingerprints, 0 to 1."""
    n, m, both = _shared(a, b)
    return F.when((n == 0) & (m == 0), F.lit(1.0)).otherwise(both / (n + m - both))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the shingles of `a` that also occur in `b`, 0 to 1."""
    n, _, both = _shared(a, b)
    return F.when(n == 0, F.lit(1.0)).otherwise(both / n)


def as_text(sketch: Column) -> Column:
    """The fingerprint as text: 16 hexadecimal digits for each kept hash."""
    return F.array_join(F.transform(sketch["hashes"], lambda h: F.lpad(F.hex(h), 16, "0")), "")


def with_next(df: DataFrame, key: str, columns: dict[str, str], parts: int) -> DataFrame:
    """Add to each row values of the row with the next key; the first row follows the last.

    `columns` maps a new column to the column it takes. Rows are dealt to `parts` ranges of
    keys, and the first row of each range is also sent to the range before it, so each range
    finds its neighbours alone: the rows move once and no task sees the whole table. Only
    range limits reach the driver. Rows with equal keys follow each other in any order.
    """
    cuts = df.agg(F.percentile_approx(key, [i / parts for i in range(1, parts)] or [0.5], 10_000)
                  ).first()[0] or []
    cuts = sorted(set(cuts))[: parts - 1]
    part = F.lit(0)
    for_each = F.array(*[F.lit(c) for c in cuts]) if cuts else None
    if cuts:
        part = F.size(F.filter(for_each, lambda c: c <= F.col(key)))
    part = F.when(F.col(key).isNull(), F.lit(0)).otherwise(part)
    firsts = sorted((r["part"], r["first"]) for r in df.groupBy(part.alias("part")).agg(
        F.min(key).alias("first")).collect() if r["first"] is not None)
    place = F.array(F.struct(part.alias("part"), F.lit(False).alias("copy")))
    if firsts:
        before = F.create_map(*[F.lit(x) for i, (_, first) in enumerate(firsts)
                                for x in (first, firsts[i - 1][0])])
        place = F.when(F.col(key).isin([first for _, first in firsts]), F.concat(place, F.array(
            F.struct(F.try_element_at(before, F.col(key)).alias("part"),
                     F.lit(True).alias("copy"))))).otherwise(place)
    order = Window.partitionBy("__place.part").orderBy("__place.copy", key)
    return (df.withColumn("__place", F.explode(place))
            .withColumns({new: F.lead(old).over(order) for new, old in columns.items()})
            .where(~F.col("__place.copy")).drop("__place"))


def fingerprint_edits(docs: DataFrame, parts: int) -> DataFrame:
    """Fingerprint each document, and an edited text that ends as its next neighbour begins.

    The last quarter of each text is replaced by as many code points from the start of the
    next document, which shows how far the fingerprint follows a known edit.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    near = with_next(add_fingerprint(texts, "text", "own"), "doc_id",
                     {"next_text": "text", "next": "own"}, parts)
    near = near.withColumn("n_chars", F.length("text").cast("long"))
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    near = near.withColumn("edited_text", F.concat(
        F.substring("text", F.lit(1), F.col("n_chars").cast("int") - quarter),
        F.substring("next_text", F.lit(1), quarter))).drop("text", "next_text")
    near = add_fingerprint(near, "edited_text", "edited")
    return near.select(
        "doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"),
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"))
