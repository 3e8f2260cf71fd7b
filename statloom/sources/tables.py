"""Typed Parquet feeds, addressed by table name below a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one feed; column pruning and filters are pushed into the Parquet scan by Catalyst."""
    return spark.read.parquet(table_path(base_dir, name))


def tasks_for(table: DataFrame, rows_per_task: int) -> int:
    """How many tasks the rows of a stored table need.

    Repetitive feeds compress to a byte or two per row, so the size of their files, by which Spark splits a
    scan, says little about their rows.  The count comes from the file footers.
    """
    return max(1, -(-table.count() // rows_per_task))


def spread_rows(table: DataFrame, rows_per_task: int = 500_000) -> DataFrame:
    """A stored table's rows dealt out evenly, whatever their keys, to as many tasks as they need; small tables stay as they are."""
    tasks = tasks_for(table, rows_per_task)
    return table if tasks == 1 else table.repartition(tasks, F.monotonically_increasing_id())
