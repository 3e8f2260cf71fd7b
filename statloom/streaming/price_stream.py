"""Price feed files appended to a live history as they arrive, unseen months only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from statloom.plans.prices import FEED_SCHEMA, append_to_live, feed_rows
from statloom.streaming.runner import start_file_stream


def start_price_append(spark: SparkSession, inbox: str, live_path: str, checkpoint: str,
                       dataset: str = "cpi_state", files_per_batch: int | None = None) -> StreamingQuery:
    """Append each batch's months that the live table lacks; rows of loaded months are ignored.

    A month must arrive whole within one batch (one inbox file per month does that).
    """
    def apply_batch(batch: DataFrame, epoch_id: int) -> None:
        append_to_live(spark, live_path, feed_rows(batch, dataset))

    return start_file_stream(spark, inbox, FEED_SCHEMA, checkpoint, apply_batch, files_per_batch,
                             name=f"price_append_{dataset}")
