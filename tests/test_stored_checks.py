"""Checks of written tables must see what is stored, and the stream must read whole tables."""

import os
import shutil

from canopy import jobs
from canopy.config import FACT_LOSS, FACT_PRIMARY
from tests.support import TABLES, data_dir


def _delivery(spark, tmp_path):
    """A copy of the smallest delivery whose revisions are a folder of part files."""
    source = f"{tmp_path}/delivery"
    os.mkdir(source)
    for table in TABLES:
        if table != "loss_revisions":
            shutil.copyfile(f"{data_dir('sf0.001')}/{table}.parquet", f"{source}/{table}.parquet")
    spark.read.parquet(f"{data_dir('sf0.001')}/loss_revisions.parquet").repartition(3).write.parquet(
        f"{source}/loss_revisions.parquet")
    return source


def test_stream_reads_a_folder_of_part_files(spark, tmp_path):
    source = _delivery(spark, tmp_path)
    streamed, merged = (job(spark, source) for job in (
        jobs.stream_loss_revisions, jobs.merge_loss_revisions))
    assert merged.where("last_revision_id is not null").count() > 0
    assert streamed.exceptAll(merged).count() == merged.exceptAll(streamed).count() == 0


def test_deliveries_with_similar_paths_have_their_own_tables(spark):
    paths = ["/data/a/b", "/data/a_b", "/x" * 60 + "/same", "/y" * 60 + "/same"]
    assert len({jobs.store_for(spark, p).root for p in paths}) == len(paths)
