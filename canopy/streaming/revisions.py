"""Loss corrections applied continuously as deliveries arrive.

Deliveries are Parquet files landing in a folder.  A file stream reads them
with the declared revisions schema, in arrival order (``maxFilesPerTrigger``),
and every micro-batch is merged into the stored loss fact by the same
idempotent merge as the batch job.  Progress lives in the checkpoint folder,
so a stopped query resumes where it stopped; a micro-batch that ran again
after a crash changes nothing, because a cell only takes a revision newer
than the one it holds.  No watermark is set: late rows are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from canopy.functions.names import clean_country
from canopy.plans.revisions import merge_into
from canopy.sources.sheets import REVISIONS_SCHEMA
from canopy.sources.tables import is_folder
from canopy.sources.yearly import YearlyTable


#: Part files of one delivery are applied together up to this size.
BYTES_PER_BATCH = 1 << 30


def revision_stream(spark: SparkSession, landing_dir: str, file_glob: str | None = None,
                    files_per_batch: int | None = 1) -> DataFrame:
    """Corrections in order of arrival; without ``files_per_batch`` as many files as fit a batch."""
    reader = spark.readStream.schema(REVISIONS_SCHEMA)
    reader = (reader.option("maxBytesPerTrigger", str(BYTES_PER_BATCH)) if files_per_batch is None
              else reader.option("maxFilesPerTrigger", int(files_per_batch)))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(landing_dir)


def delivered_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The revisions table of a delivery as a stream, be it one file or a folder of part files."""
    table = f"{source_dir.rstrip('/')}/loss_revisions.parquet"
    if is_folder(spark, table):
        return revision_stream(spark, table, files_per_batch=None)
    return revision_stream(spark, source_dir, "loss_revisions.parquet")


def start_revision_merge(stream: DataFrame, aliases: DataFrame, table: YearlyTable,
                         rejected_dir: str, checkpoint_location: str,
                         available_now: bool = True) -> StreamingQuery:
    """Start the merge query; each micro-batch upserts into ``table``.

    Rejected revisions of micro-batch ``n`` are written to
    ``<rejected_dir>/batch=<n>`` (replaced if the batch runs again).
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        merge_into(table, clean_country(batch, aliases), f"{rejected_dir}/batch={batch_id}")

    writer = (stream.writeStream.foreachBatch(apply)
              .option("checkpointLocation", checkpoint_location))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
