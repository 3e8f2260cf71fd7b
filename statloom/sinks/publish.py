"""Publishing under printed column headers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.session import scratch_dir, stored
from statloom.sinks.replace import replace_table


def with_printed_headers(df: DataFrame, headers: dict[str, str]) -> DataFrame:
    """Rename columns to the headers readers of the published table see (``Updated as of``)."""
    return df.select(*[F.col(c).alias(headers.get(c, c)) for c in df.columns])


def publish(df: DataFrame, name: str, target: str | None, headers: dict[str, str] | None = None, even_empty: bool = False) -> DataFrame:
    """Replace the table at ``target`` with ``df`` under its printed headers; returns the rows, computed once.

    An empty result leaves the old table, unless ``even_empty`` is set.  Without a target the table goes to a
    new folder in the shared scratch space.
    """
    out = stored(df, name)
    if even_empty or not out.isEmpty():
        replace_table(with_printed_headers(out, headers or {}), target or f"{scratch_dir(df.sparkSession, name)}/published")
    return out
