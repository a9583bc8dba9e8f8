"""Names that were probably misspelt: countries missing from the alias list, units of corrections."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.functions.names import clean_country
from canopy.plans.facts import UNIT

MOST_EDITS = 2
PLACE = ["subnational1", "subnational2"]


def suggest_aliases(tables: Sequence[DataFrame], aliases: DataFrame) -> DataFrame:
    """Country names most of whose units also belong to a more frequent name, and that name.

    Names meet only where they share a unit, and each table is folded to its distinct units
    before anything is compared.
    """
    units = reduce(DataFrame.unionByName, [
        t.groupBy(*UNIT).agg(F.count(F.lit(1)).alias("rows")) for t in tables])
    units = clean_country(units, aliases).groupBy(*UNIT).agg(F.sum("rows").alias("rows"))
    names = units.groupBy("country").agg(F.count(F.lit(1)).alias("units"), F.sum("rows").alias("rows"))
    other = units.select(*[F.col(c).alias("__" + c) for c in UNIT])
    same_place = [F.col(c).eqNullSafe(F.col("__" + c)) for c in PLACE]
    shared = (units.join(other, [*same_place, F.col("country") != F.col("__country")])
              .groupBy("country", F.col("__country").alias("proposed"))
              .agg(F.count(F.lit(1)).alias("shared_units")))
    found = shared.join(names, "country").join(
        names.select(F.col("country").alias("proposed"), F.col("rows").alias("more_rows")), "proposed")
    found = found.where((2 * F.col("shared_units") > F.col("units")) & (
        (F.col("more_rows") > F.col("rows"))
        | ((F.col("more_rows") == F.col("rows")) & (F.col("proposed") < F.col("country")))))
    best = F.min(F.struct((-F.col("shared_units")).alias("s"), (-F.col("more_rows")).alias("r"),
                          "proposed")).alias("best")
    return found.groupBy("country", "units", "rows").agg(best).select(
        "country", "best.proposed", "units", (-F.col("best.s")).alias("shared_units"), "rows")


SUGGEST_ALIASES_SQL = """
WITH every AS (
  SELECT country, subnational1, subnational2 FROM loss_sheet
  UNION ALL SELECT country, subnational1, subnational2 FROM primary_sheet
  UNION ALL SELECT country, subnational1, subnational2 FROM carbon_sheet
  UNION ALL SELECT country, subnational1, subnational2 FROM loss_revisions),
units AS (SELECT trim(coalesce(a.canonical, e.country), ' ') AS country, subnational1, subnational2,
                 count(*) AS rows
          FROM every e LEFT JOIN name_aliases a ON e.country = a.alias GROUP BY ALL),
names AS (SELECT country, count(*) AS units, CAST(sum(rows) AS BIGINT) AS rows
          FROM units GROUP BY country),
pairs AS (SELECT a.country, b.country AS proposed, count(*) AS shared_units
          FROM units a JOIN units b USING (subnational1, subnational2)
          WHERE a.country <> b.country GROUP BY ALL)
SELECT p.country, p.proposed, n.units, p.shared_units, n.rows
FROM pairs p JOIN names n ON n.country = p.country JOIN names m ON m.country = p.proposed
WHERE 2 * p.shared_units > n.units
  AND (m.rows > n.rows OR (m.rows = n.rows AND p.proposed < p.country))
QUALIFY row_number() OVER (PARTITION BY p.country
                           ORDER BY p.shared_units DESC, m.rows DESC, p.proposed) = 1
"""


def _piece_bounds(length: Column, i: int, pieces: int) -> tuple[Column, Column]:
    """Start (from 0) and length of piece ``i`` of a text cut into ``pieces`` about equal ones."""
    start = F.floor(length * i / pieces)
    return start, F.floor(length * (i + 1) / pieces) - start


def _pieces(label: str, edits: int) -> Column:
    """The pieces of a known label; at most ``edits`` edits leave one of them whole."""
    length = F.length(label)
    found = []
    for i in range(edits + 1):
        start, size = _piece_bounds(length, i, edits + 1)
        found.append(F.struct(length.alias("length"), F.lit(i).alias("piece"),
                              F.substring(label, start.cast("int") + 1, size.cast("int")).alias("text")))
    return F.array(*found)


def _windows(label: str, edits: int) -> Column:
    """Everything in a label that could be a whole piece of a known one, at most ``edits`` away."""
    found = []
    for more in range(-edits, edits + 1):
        length = F.length(label) + more
        for i in range(edits + 1):
            start, size = _piece_bounds(length, i, edits + 1)
            for shift in range(-edits, edits + 1):
                at = start + shift
                fits = (length >= 0) & (at >= 0) & (at + size <= F.length(label))
                found.append(F.when(fits, F.struct(
                    length.alias("length"), F.lit(i).alias("piece"),
                    F.substring(label, at.cast("int") + 1, size.cast("int")).alias("text"))))
    return F.array_distinct(F.array_compact(F.array(*found)))


def recover_rejected(revisions: DataFrame, lf: DataFrame, edits: int = MOST_EDITS) -> DataFrame:
    """For each unit that corrections name but the fact lacks, the unit that was probably meant.

    Province and unit name together may differ by ``edits`` inserted, deleted or replaced
    characters; the country may differ at will. Such names share a piece of the label at
    nearly the same place, so candidates come from a join on pieces and no others are compared.
    """
    known = lf.select(*UNIT).distinct()
    named = revisions.groupBy(*UNIT).agg(F.count_distinct("revision_id").alias("revisions"))
    label = F.concat_ws(", ", *PLACE).alias("label")
    lost = named.join(known, UNIT, "left_anti")
    asked = lost.select(*UNIT, label).withColumn("key", F.explode(_windows("label", edits)))
    offered = known.select(*[F.col(c).alias("found_" + c) for c in UNIT],
                           label.alias("offer")).withColumn(
        "key", F.explode(_pieces("offer", edits)))
    distance = F.levenshtein("label", "offer", edits)
    best = (offered.join(asked, "key").withColumn("edits", distance).where("edits >= 0")
            .groupBy(*UNIT).agg(F.min(F.struct(
                "edits", (F.col("country") != F.col("found_country")).alias("elsewhere"),
                *["found_" + c for c in UNIT])).alias("best")))
    return lost.join(best, UNIT, "left").select(
        *UNIT, "revisions", *[F.col("best.found_" + c) for c in UNIT], "best.edits")
