"""Python functions over the rows of a document table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mapped(docs: DataFrame, run: Callable, schema: str) -> DataFrame:
    """``docs.mapInPandas(run, schema)`` with a first column ``doc_id`` that ``run`` passes on.

    It travels as text, because pandas turns whole numbers beside a null into rounded ones.
    """
    text = docs.withColumn("doc_id", F.col("doc_id").cast("long").cast("string"))
    return text.mapInPandas(run, f"doc_id string, {schema}").withColumn("doc_id", F.col("doc_id").cast("long"))
