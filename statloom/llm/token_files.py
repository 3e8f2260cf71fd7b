"""Token files: the ids of a corpus as ORC, in ascending document order.

ORC packs the ids with its integer run-length encoding, keeps the range of every 10,000 rows and a
Bloom filter on doc_id, and splits files at stripes.  A reader of a few documents therefore skips
most stripes, and a reader of all of them takes one stripe per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statloom.llm.encoding import encoder

STRIPE_BYTES = 16 << 20
CHUNK = 500  # documents encoded at a time
SCHEMA = "part int, doc_id long, first long, n_tokens long, ids array<int>"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text) and write one file per range of doc_id to the new folder ``path``.

    Every document ends with ``end_id``; a null or empty text has that id alone.  Rows with equal
    doc_id stay neighbours, in the order of their texts; null ids come first.  No rows give no files
    with rows.  Other columns are not written.
    """

    def encoded(batches: Iterator) -> Iterator:
        import pyarrow as pa

        encode, part, first = encoder(tokenizer).encode, TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        for whole in batches:
            for at in range(0, len(whole), CHUNK):
                batch = whole.slice(at, CHUNK)
                ids = [x + end for x in encode([x or "" for x in batch.column("text").to_pylist()])]
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
                yield pa.RecordBatch.from_pydict({
                    "part": np.full(len(ids), part, np.int32), "doc_id": batch.column("doc_id"), "first": first + ends[:-1],
                    "n_tokens": np.diff(ends), "ids": pa.ListArray.from_arrays(ends.astype(np.int32), np.frombuffer(b"".join(ids), "<i4"))})
                first += int(ends[-1])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encoded, SCHEMA).write.option("orc.bloom.filter.columns", "doc_id").option(
        "orc.create.index", "true").option("orc.row.index.stride", "10000").option(
        "orc.stripe.size", str(STRIPE_BYTES)).option("compression", "zstd").orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids); ``start`` counts the ids of all documents before.

    A filter on doc_id reaches the scan, which then skips files, stripes and row groups.
    """
    rows = spark.read.schema(SCHEMA).orc(path)
    # one row per file: small however large the corpus is
    totals = rows.groupBy("part").agg(F.max(F.col("first") + F.col("n_tokens")).alias("total"))
    before = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    return rows.join(F.broadcast(before), "part").select("doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids")


def with_checksum(tokens: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32): the ids as one unsigned checksum per document."""

    def checked(batches: Iterator) -> Iterator:
        from zlib import crc32

        import pyarrow as pa

        for batch in batches:
            ids = batch.column("ids")
            data, at = ids.values.to_numpy().astype("<i4", copy=False), ids.offsets.to_numpy()
            sums = pa.array([crc32(data[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], sums], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "n_tokens", "ids").mapInArrow(
        checked, "doc_id long, start long, n_tokens long, ids_crc32 long")
