"""Streaming sources and the run loop shared by the streaming jobs.

Every job reads Parquet files as a stream, processes each micro-batch with
``foreachBatch`` and keeps its progress in a checkpoint folder, so a stopped
job restarted with the same folders continues after the last committed batch.
Per-batch updates are written so that replaying a batch leaves the same
result (state versions are keyed by batch id and skipped when already saved).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tessera.session import is_folder, table_path


def stream_table(spark: SparkSession, folder: str, name: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet table ``<folder>/<name>.parquet`` (a file or a folder of files).

    A file source watches a folder, so a single-file table is read from its
    parent with a file-name filter.
    """
    if is_folder(spark, table_path(folder, name)):
        return stream_folder(spark, table_path(folder, name), schema, max_files_per_trigger)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def stream_folder(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet files landing in the folder ``path``, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_batches(
    stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, until_done: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Apply ``handle(batch, batch_id)`` to each micro-batch, with progress in ``checkpoint``.

    With ``until_done`` the query processes everything available and stops
    (``availableNow``); otherwise it keeps running and the caller owns it.
    """
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if until_done:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()
