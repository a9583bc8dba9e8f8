"""How written facts lie in their files."""

from itertools import groupby

from pyspark.sql import functions as F

from canopy import config
from canopy.plans.facts import Panel
from canopy.sources.tables import TableStore


def test_tasks_write_the_rows_they_have(spark, tmp_path):
    rows = spark.range(400).repartition(4).select(
        (F.col("id") % 3).alias("year"), "id", F.spark_partition_id().alias("task"))
    back = TableStore(spark, str(tmp_path)).begin().write("t", rows, ["year"], as_dealt=True)
    per_file = back.groupBy(F.input_file_name()).agg(F.countDistinct("task").alias("tasks"))
    assert {r.tasks for r in per_file.collect()} == {1} and back.count() == 400
