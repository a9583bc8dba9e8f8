"""The sieve lets every row with a wanted key pass. The unit names are made up for the test."""

from pyspark.sql import functions as F

from canopy.operators.sieve import PASSES, mark_passing


def test_sieve_passes_every_key_and_little_else(spark):
    rows = spark.range(50_000).select(F.concat(F.lit("u"), "id").alias("unit"),
                                      (F.col("id") % 24).cast("long").alias("year"))
    keys = rows.where(F.crc32("unit") % 20 == 0).withColumn("year", F.col("year").cast("int"))
    n = keys.count()
    passed = mark_passing(rows, keys, ["unit", "year"], n).where(PASSES)
    assert passed.join(keys, "unit", "left_semi").count() == n
    assert passed.count() < n + 0.03 * 50_000
    assert mark_passing(rows, keys.limit(0), ["unit", "year"], 0).where(PASSES).isEmpty()
