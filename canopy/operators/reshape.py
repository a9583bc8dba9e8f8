"""Wide-to-long reshaping of yearly columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot_years(df: DataFrame, year_columns: dict[int, str], id_columns: Sequence[str],
                  value_name: str, years: Iterable[int] | None = None) -> DataFrame:
    """One row per input row and year column: ``id_columns``, ``year``, ``value_name``.

    ``year_columns`` maps each year to its column.  The year is taken from the
    column name on the driver (it is schema, not data), so rows carry an
    integer literal instead of a parsed string.  ``years`` restricts the
    output to some years; the other columns are dropped *before* the unpivot,
    since a filter on the year would not be pushed below the expansion.
    NULL cells are kept.  A sheet without any year column is an error; a
    ``years`` choice that the sheet does not cover gives an empty result.
    """
    if not year_columns:
        raise ValueError("no year column to unpivot")
    wanted = dict(year_columns)
    ids = list(id_columns)
    if years is not None:
        keep = set(int(y) for y in years)
        wanted = {y: c for y, c in wanted.items() if y in keep}
        if not wanted:
            template = df.select(*ids, F.lit(None).cast("int").alias("year"),
                                 F.col(min(year_columns.values())).alias(value_name))
            return template.filter(F.lit(False))
    staged = df.select(*ids, *[F.col(c).alias(str(y)) for y, c in sorted(wanted.items())])
    long = staged.unpivot(ids, [str(y) for y in sorted(wanted)], "__year", value_name)
    return long.select(*ids, F.col("__year").cast("int").alias("year"), value_name)
