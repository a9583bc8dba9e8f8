"""One-pass column profiles: NULL counts, completeness, numeric statistics.

Every profile is a single aggregate over the table (one scan, partial
aggregation on every task), reshaped into one row per column afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Rows (table_name, column_name, position, nulls, rows), one per column."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)]
    one = df.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("position"),
                                 F.col(f"__n{i}").alias("nulls")) for i, c in enumerate(cols)])
    return one.select(F.lit(table_name).alias("table_name"), F.col("__rows").alias("rows"),
                      F.inline(entries)).select("table_name", "column_name", "position",
                                               "nulls", "rows")


def completeness(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, completeness_all, completeness_numeric) from one aggregate.

    completeness = 1 - NULL cells / cells; 0.0 without cells; the numeric
    variant is 1.0 when the table has no numeric column and 0.0 without rows.
    A NaN is a value, not a NULL.
    """
    cols = df.columns
    numeric = set(numeric_columns(df))
    null_all = [F.count_if(F.col(c).isNull()) for c in cols]
    null_num = [F.count_if(F.col(c).isNull()) for c in cols if c in numeric]
    total = F.count(F.lit(1))
    one = df.agg(total.alias("rows"),
                 (sum(null_all[1:], null_all[0]) if null_all else F.lit(0)).alias("nulls_all"),
                 (sum(null_num[1:], null_num[0]) if null_num else F.lit(0)).alias("nulls_num"))
    cells_all = F.col("rows") * F.lit(len(cols))
    cells_num = F.col("rows") * F.lit(len(numeric))
    comp_all = F.when(cells_all > 0, 1.0 - F.col("nulls_all") / cells_all).otherwise(0.0)
    if numeric:
        comp_num = F.when(cells_num > 0, 1.0 - F.col("nulls_num") / cells_num).otherwise(0.0)
    else:
        comp_num = F.lit(1.0)
    return one.select(F.lit(table_name).alias("table_name"),
                      comp_all.cast("double").alias("completeness_all"),
                      comp_num.cast("double").alias("completeness_numeric"))
