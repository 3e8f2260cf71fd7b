"""Per-capita GDP editions applied as they arrive; a late older edition never overwrites a newer one.

The store keeps each row with its edition's recency and file name.  Every batch
publishes the merge of the store and the batch.  Merging a batch again changes nothing, so replays
and new checkpoints are safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from statloom.plans.per_capita import DEFAULT_AS_OF, extract, unreadable, with_recency
from statloom.sinks.replace import read_published, replace_table
from statloom.sources.grids import GRID_SCHEMA
from statloom.streaming.runner import start_file_stream

STORE_COLUMNS = ["State", "Year", "gdp_per_capita_rm", "gdp_per_capita_malaysia", "data_status", "recency", "file"]


def merge_editions(current: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Per State and Year keep the row of the greatest (recency, file)."""
    both = rows if current is None else current.unionByName(rows)
    best = both.groupBy("State", "Year").agg(F.max_by(F.struct(*STORE_COLUMNS[2:]), F.struct("recency", "file")).alias("b"))
    return best.select("State", "Year", *[F.col(f"b.{c}").alias(c) for c in STORE_COLUMNS[2:]])


def start_edition_upsert(spark: SparkSession, inbox: str, store: str, checkpoint: str,
                         unreadable_log: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Extract each batch's editions and merge them into the store; unreadable files are logged."""
    def apply_batch(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        extracted = extract(batch)
        rows = with_recency(extracted).select(*STORE_COLUMNS)
        replace_table(merge_editions(read_published(spark, store), rows), store)
        unreadable(batch, extracted).write.mode("overwrite").parquet(f"{unreadable_log}/epoch={epoch_id}")
        batch.unpersist()

    return start_file_stream(spark, inbox, GRID_SCHEMA, checkpoint, apply_batch, files_per_batch,
                             name="edition_upsert")


def published(spark: SparkSession, store: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """The store as the published per-capita table."""
    df = read_published(spark, store)
    if df is None:
        raise RuntimeError("no edition has been applied yet")
    return df.select(*STORE_COLUMNS[:5], F.lit(as_of).cast("int").alias("updated_as_of"))
