"""Starting file-stream jobs and running them over what has arrived."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def start_file_stream(spark: SparkSession, inbox: str, schema: StructType, checkpoint: str,
                      apply_batch: Callable[[DataFrame, int], None], files_per_batch: int | None = None,
                      name: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Stream Parquet files from ``inbox`` through ``apply_batch(batch_df, epoch_id)``.

    Files are taken oldest first; ``files_per_batch`` bounds a micro-batch.  With
    ``available_now`` the query processes everything present, then stops.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(inbox)
    writer = stream.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {query.exception()}")
