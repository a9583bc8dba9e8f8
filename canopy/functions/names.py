"""Country-name cleaning.

A delivered spelling equal to an alias (exactly: case, blanks and Unicode form
all count) is replaced by its canonical name; then leading and trailing spaces
(U+0020 only) are removed.  Replacement happens before trimming, so a padded
alias is trimmed but not mapped.  Nothing else is folded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALIAS = "__alias"
CANONICAL = "__canonical"


def alias_lookup(aliases: DataFrame) -> DataFrame:
    """The alias list renamed for a join; small, so Spark broadcasts it by size."""
    return aliases.select(F.col("alias").alias(ALIAS), F.col("canonical").alias(CANONICAL))


def with_alias_match(df: DataFrame, aliases: DataFrame, column: str = "country") -> DataFrame:
    """Add the canonical name of each row's spelling (NULL when it is no alias).

    A left equi-join on the exact string.  The alias list has one row per
    alias, so the join never multiplies rows.
    """
    lookup = alias_lookup(aliases)
    return df.join(lookup, df[column] == lookup[ALIAS], "left").drop(ALIAS)


def cleaned(column: str = "country") -> Column:
    """Cleaned name of a frame that went through ``with_alias_match``."""
    return F.trim(F.coalesce(F.col(CANONICAL), F.col(column)))


def clean_country(df: DataFrame, aliases: DataFrame, column: str = "country") -> DataFrame:
    """Replace ``column`` by its cleaned spelling, keeping every other column."""
    return (with_alias_match(df, aliases, column)
            .withColumn(column, cleaned(column))
            .drop(CANONICAL))
