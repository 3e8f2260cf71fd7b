"""Incremental ingestion on Structured Streaming.

Each job reads an inbox folder of Parquet files as a file stream and applies every micro-batch
with ``foreachBatch``.  Batch functions are idempotent, so the at-least-once replay after a
restart adds nothing: appends are keyed by unseen months, and the edition store keeps the row
of the greatest (recency, file) per key.  Progress lives in the stream checkpoint, which must
sit in shared storage.
"""
