"""Running a file stream through an idempotent micro-batch function.

Every stream here uses ``foreachBatch``: each micro-batch is written through a ``TableStore``
under a tag derived from the batch id, and a tag that already committed is skipped.  With the
stream's checkpoint this gives exactly-once results: a restart replays at most the
uncommitted batch, and replaying a committed one adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trailstar.schemas import RAW_SCHEMAS
from trailstar.sources.tables import table_path


def table_stream(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the table ``<name>.parquet`` in ``folder``, one file or a folder of part files,
    with its declared schema."""
    # Only a path with a pattern may name a file as well as a folder.
    return folder_stream(spark, f"{table_path(folder, name)[:-1]}[t]", name, max_files_per_trigger)


def folder_stream(spark: SparkSession, folder: str, table: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every Parquet file that arrives in ``folder``, read with ``table``'s schema."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_until_caught_up(stream: DataFrame, batch_fn: Callable[[DataFrame, int], None],
                        checkpoint: str) -> None:
    """Process everything available now, in micro-batches, then stop."""
    query = (stream.writeStream.foreachBatch(batch_fn)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
