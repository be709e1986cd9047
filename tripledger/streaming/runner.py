"""Run streaming queries that commit each micro-batch to a warehouse exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripledger.sources.readers import FILE_PATH_COLUMN, validate_file_columns
from tripledger.sources.warehouse import Release, Warehouse


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[Release, DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch within a release that also records the batch ID.

    On restart, Spark replays the unfinished batch, which is skipped if its ID was already
    committed. A file with a missing column fails the stream before any of its batch is written;
    replace it with a complete file and restart. The stream must be the warehouse's only writer
    while it runs.

    If ``every`` is a trigger interval such as ``"1 minute"``, the stream runs until stopped.
    Otherwise, it processes the available data and terminates.
    """
    last_batch_key = f"stream.{name}.last_batch"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.release() as release:
            if batch_id <= release.marks.get(last_batch_key, -1):
                return
            if FILE_PATH_COLUMN in batch_df.columns:
                batch_df = validate_file_columns(
                    batch_df, batch_df.drop(FILE_PATH_COLUMN).columns
                )
            process_batch(release, batch_df)
            release.marks[last_batch_key] = batch_id

    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{warehouse.root}/_streams/{name}"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(commit_batch).start()


def await_termination(query: StreamingQuery) -> None:
    """Wait for a streaming query to terminate, and raise its error if it fails."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
