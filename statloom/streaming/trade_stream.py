"""Commodity-trade extract files ingested as they arrive, appending only months not yet loaded.

A run first stores the rows of all waiting files, in as many batches as it likes, and then reshapes them together.
So it doesn't matter in which order the files came or how the batches were cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from statloom.plans.trade import reshape
from statloom.sinks.replace import append_periods, append_rows, read_published, replace_table
from statloom.sources.grids import GRID_SCHEMA
from statloom.streaming.runner import run_to_end, start_file_stream


def start_trade_arrivals(spark: SparkSession, inbox: str, arrived: str, checkpoint: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Append the rows of each batch of extract files to the table ``arrived``.

    A batch that is replayed after a failure repeats its rows there, which changes no result.
    """
    def apply_batch(batch: DataFrame, epoch_id: int) -> None:
        append_rows(batch, arrived)

    return start_file_stream(spark, inbox, GRID_SCHEMA, checkpoint, apply_batch, files_per_batch, name="trade_arrivals")


def load_arrived(spark: SparkSession, arrived: str, live: str) -> int:
    """Append the months of ``arrived`` that the live table lacks, then empty it; returns the rows added.

    After a failure in between, the next run finds the months loaded and adds nothing.
    """
    rows = read_published(spark, arrived, GRID_SCHEMA)
    if rows is None:
        return 0
    added = append_periods(reshape(rows), live, "month")
    replace_table(rows.limit(0), arrived)
    return added


def ingest_trade(spark: SparkSession, inbox: str, live: str, checkpoint: str, files_per_batch: int | None = None) -> int:
    """One run over all waiting files: months absent from the live table are appended whole; returns the rows added.

    Lock files and files without data are skipped by the reshape.
    """
    run_to_end(start_trade_arrivals(spark, inbox, f"{live}-arrived", checkpoint, files_per_batch))
    return load_arrived(spark, f"{live}-arrived", live)
